"""Build the daily ledger of amounts payable per machine and day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    last_day,
    lit,
    struct,
    transform,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.dates import day_label, date_range, month_of, weekday_name
from kioskledger.functions.labels import machine_label
from kioskledger.functions.money import money, row_total, total
from kioskledger.operators.calendar import with_day_status
from kioskledger.operators.counts import (
    aggregate_daily_earnings,
    pivot_counts,
    with_rates,
)
from kioskledger.operators.deployment import filter_by_category, with_deployment
from kioskledger.operators.joins import deduplicate_lookup
from kioskledger.operators.timelines import (
    validate_period_length,
    fill_idle_days,
    build_machine_timelines,
    printing_days,
)
from kioskledger.schemas import LEDGER_CSV, MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.terms import STANDING_TERMS, Contract, Terms
from kioskledger.vocabulary import ARABIC_WEEKDAYS, FORMS, REPORT_TITLES

NARROW_COLUMNS = [*MACHINE_KEY, *LEDGER_CSV.names]
WIDE_COLUMNS = list(REPORT_TITLES)


def classify_days(
    timelines: DataFrame, contract: Contract, days: Column | None = None
) -> DataFrame:
    """Explode timelines into days with ``deployment``, ``machine_status`` and ``day_status``."""
    terms = contract.terms
    validated = validate_period_length(timelines, terms.max_period_days)
    machine_days = fill_idle_days(
        with_deployment(validated, contract.registry, terms.category), days
    )
    return with_machine_status(
        with_day_status(machine_days, contract.holidays, terms.weekly_off)
    )


def with_machine_status(df: DataFrame, deployment_col: str = "deployment") -> DataFrame:
    """Set ``machine_status`` from each row's ``day`` and deployment interval."""
    return df.withColumn(
        "machine_status", rules.machine_status(col("day"), col(deployment_col))
    )


def with_payable(df: DataFrame, daily_minimum: Column) -> DataFrame:
    """Set ``payable`` from each row's ``earned``, ``day_status`` and ``machine_status``."""
    return df.withColumn("payable", rules.payable(col("earned"), daily_minimum))


def settle(
    timelines: DataFrame, contract: Contract, days: Column | None = None
) -> DataFrame:
    """Convert timelines of ``earned`` amounts into ledger rows."""
    machine_days = classify_days(timelines, contract, days)
    return with_payable(machine_days, money(contract.terms.daily_minimum))


def daily_ledger(
    tally: DataFrame, contract: Contract, period: tuple[date, date] | None = None
) -> DataFrame:
    """Settle every machine that has prints, for every day of the period.

    This ledger is the input to statements and analyses. In addition to the machine key and
    ``day``, it has ``prints``, ``earned``, ``day_status``, ``machine_status``, ``payable``,
    ``deployment``, ``period_start`` and ``period_end``.
    """
    return settle(
        build_machine_timelines(
            aggregate_daily_earnings(tally, contract), period=period
        ),
        contract,
    )


def build_monthly_ledgers(tally: DataFrame, contract: Contract) -> DataFrame:
    """Settle each ``month`` independently, deriving its fleet and period from its own prints."""
    daily_earnings = aggregate_daily_earnings(tally, contract).withColumn(
        "month", month_of("day")
    )
    return settle(build_machine_timelines(daily_earnings, scope=["month"]), contract)


def select_narrow_columns(ledger: DataFrame) -> DataFrame:
    """Select the machine key followed by the eight columns used by accounting."""
    labels = {
        "machine_label": machine_label(col("machine_code"), col("location")),
        "day_label": day_label("day"),
        "day_name": weekday_name("day"),
    }
    return ledger.withColumns(labels).select(*NARROW_COLUMNS)


def select_storage_columns(ledger: DataFrame) -> DataFrame:
    """Select the columns to store: the narrow columns plus the ``month`` partition column."""
    return select_narrow_columns(ledger).withColumn("month", month_of("day"))


def build_form_timelines(tally: DataFrame, contract: Contract) -> DataFrame:
    """Build machine timelines with a separate print count for each form."""
    if contract.terms.reject_unrated:
        tally = with_rates(tally, contract.rates, contract.terms)
    return build_machine_timelines(pivot_counts(tally))


def with_form_commissions(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a commission column per form (0 if unrated), plus ``n_total`` and ``earned``."""
    form_rates = [
        total(when(col("doc_type") == title, col("rate"))).alias(token)
        for token, title in FORMS.items()
    ]
    rate_lookup = deduplicate_lookup(rates, ["doc_type"], "rate").agg(
        struct(*form_rates)
    )
    commissions = {
        f"comm_{token}": rules.commission(col(f"n_{token}"), col(f"rates.{token}"))
        for token in FORMS
    }
    row_totals = {
        "n_total": row_total(*[f"n_{token}" for token in FORMS]),
        "earned": money(row_total(*commissions)),
    }
    priced = counts.withColumn("rates", rate_lookup.scalar()).withColumns(commissions)
    return priced.withColumns(row_totals).drop("rates")


def settle_forms(timelines: DataFrame, contract: Contract) -> DataFrame:
    """Convert the output of :func:`build_form_timelines` into ledger rows with all wide columns."""
    priced = with_form_commissions(classify_days(timelines, contract), contract.rates)
    labelled = priced.withColumn("day_name", weekday_name("day", ARABIC_WEEKDAYS))
    return with_payable(labelled, money(contract.terms.daily_minimum))


def wide_ledger(tally: DataFrame, contract: Contract) -> DataFrame:
    """Build the fifteen-column ledger, with print counts and commission for each form."""
    return settle_forms(build_form_timelines(tally, contract), contract).select(
        *WIDE_COLUMNS
    )


def build_floored_ledger(ledger: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Compute each day's amount ignoring deployment dates, and the savings from applying them."""
    floored = rules.floored_commission(col("earned"), terms.daily_minimum)
    return ledger.select(
        *MACHINE_DAY_KEY,
        "day_status",
        "earned",
        floored.alias("floored"),
        "payable",
        money(floored - col("payable")).alias("saved"),
    )


def build_contracted_fleet_ledger(tally: DataFrame, contract: Contract) -> DataFrame:
    """Settle full calendar months, including registered sites that have no prints.

    Months without any prints are skipped. ``added`` flags rows that are not in the regular ledger.
    """
    timelines = materialize(
        build_machine_timelines(aggregate_daily_earnings(tally, contract))
    )
    code = col("registry_code")
    sites_without_prints = (
        filter_by_category(contract.registry, contract.terms.category)
        .filter(
            code.isNotNull() & ~rules.is_listed(code, contract.terms.excluded_codes)
        )
        .select(code.alias("machine_code"), "location")
        .join(timelines.select("location").distinct(), "location", "left_anti")
        .distinct()
    )
    months = timelines.select(
        explode(transform(printing_days(), month_of)).alias("month")
    )
    days_by_month = transform(
        collect_set("month"), lambda m: date_range(m, last_day(m))
    )
    days = months.agg(flatten(days_by_month)).scalar()
    ledger = settle(
        timelines.unionByName(sites_without_prints, allowMissingColumns=True),
        contract,
        days,
    )
    in_period = col("day").between(col("period_start"), col("period_end"))
    return ledger.select(
        *MACHINE_DAY_KEY,
        "day_status",
        "machine_status",
        "earned",
        "payable",
        coalesce(~in_period, lit(True)).alias("added"),
    )
