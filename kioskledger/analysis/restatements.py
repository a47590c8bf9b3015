"""Restate settlements to measure the impact of late-arriving prints, duplicates and misspellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.dates import month_of
from kioskledger.functions.labels import normal_form, with_ascii_digits
from kioskledger.functions.money import from_cents, money, to_cents, total
from kioskledger.operators.cleaning import get_counted_prints
from kioskledger.operators.counts import sum_earnings, with_rates
from kioskledger.operators.ledger import settle
from kioskledger.operators.timelines import build_machine_timelines
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY, PRINT_DEDUP_KEY
from kioskledger.terms import Contract


def closing_time(day: Column, grace_days: int) -> Column:
    """Return the cutoff for a day's month: midnight, ``grace_days`` full days after month end."""
    return date_add(last_day(day), 1 + grace_days).cast("timestamp_ntz")


def late_print_restatement(
    log: DataFrame, contract: Contract, grace_days: int = 1
) -> DataFrame:
    """Return the adjustment per month and machine for prints received after month-end close.

    Late prints can add machines and days to a month, so each month is fully settled twice from a
    single scan of the log: once as of the close and once with all current data.
    """
    is_late = col("received_at") >= closing_time(col("day"), grace_days)
    prints = with_rates(
        get_counted_prints(log, contract.terms), contract.rates, contract.terms
    )
    daily_totals = prints.groupBy(*MACHINE_DAY_KEY).agg(
        count_if(is_late).alias("late_prints"),
        bool_or(~is_late).alias("any_on_time"),
        sum_earnings(lit(1)).alias("earned"),
        sum_earnings((~is_late).cast("int")).alias("earned_on_time"),
    )
    at_close = col("at_close")
    snapshots = (
        daily_totals.withColumn("at_close", explode(lit([False, True])))
        .filter(~at_close | col("any_on_time"))
        .withColumn(
            "earned", when(at_close, col("earned_on_time")).otherwise(col("earned"))
        )
        .select(
            "at_close",
            month_of("day").alias("month"),
            *MACHINE_DAY_KEY,
            "late_prints",
            "earned"
        )
    )
    ledgers = settle(
        build_machine_timelines(snapshots, scope=["at_close", "month"]), contract
    )
    restated = ledgers.groupBy("month", *MACHINE_KEY).agg(
        F.sum(when(~at_close, col("late_prints"))).alias("late_prints"),
        total(when(at_close, col("payable"))).alias("payable_at_close"),
        total(when(~at_close, col("payable"))).alias("payable"),
    )
    return restated.withColumn(
        "adjustment", money(col("payable") - col("payable_at_close"))
    )


def close_delay_curve(
    prints: DataFrame, rates: DataFrame, max_grace_days: int = 30
) -> DataFrame:
    """Return the prints and commission that would miss the close, per month and ``grace_days``."""
    days_after_month = datediff(to_date("received_at"), last_day("day"))
    days_needed = least(greatest(days_after_month, lit(0)), lit(max_grace_days + 1))
    arrivals = (
        with_rates(prints, rates)
        .groupBy(month_of("day").alias("month"), days_needed.alias("days_needed"))
        .agg(count("*").alias("prints"), sum_earnings(lit(1)).alias("commission"))
    )
    late_flag = (col("days_needed") > col("grace_days")).cast("int")
    late_prints = F.sum(late_flag * col("prints"))
    return (
        arrivals.withColumn(
            "grace_days", explode(sequence(lit(0), lit(max_grace_days)))
        )
        .groupBy("month", "grace_days")
        .agg(
            late_prints.alias("late_prints"),
            total(late_flag * col("commission")).alias("late_commission"),
            (late_prints / F.sum("prints")).alias("late_share"),
        )
    )


def duplicate_overpayment(log: DataFrame, contract: Contract) -> DataFrame:
    """Return the overpayment for each machine with duplicates, relative to a deduplicated log."""
    copies = col("copies")
    prints = (
        get_counted_prints(log, contract.terms)
        .groupBy(*PRINT_DEDUP_KEY)
        .agg(count("*").alias("copies"))
        .withColumn("day", to_date("issued_at"))
    )
    daily_totals = (
        with_rates(prints, contract.rates, contract.terms)
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            F.sum(copies - 1).alias("duplicates"),
            sum_earnings(copies).alias("earned"),
            sum_earnings(lit(1)).alias("earned_once"),
        )
    )
    deduplicated_payable = rules.payable(
        col("earned_once"), contract.terms.daily_minimum
    )
    machine_totals = (
        settle(build_machine_timelines(daily_totals), contract)
        .groupBy(*MACHINE_KEY)
        .agg(
            F.sum("duplicates").alias("duplicates"),
            total("payable").alias("payable"),
            total(deduplicated_payable).alias("deduplicated_payable"),
        )
    )
    overpaid = money(col("payable") - col("deduplicated_payable"))
    return machine_totals.filter(col("duplicates") > 0).withColumn("overpaid", overpaid)


def misspelling_restatement(log: DataFrame, contract: Contract) -> DataFrame:
    """Restate each machine's payable amount after normalizing print statuses and document types.

    Settlement uses exact string matching, so a misspelt cancellation is paid and a misspelt
    document type is not. The ledger's machines and dates are unchanged. Machines without
    misspellings are omitted.
    """
    terms = contract.terms

    def normalize_label(text: Column) -> Column:
        return normal_form(with_ascii_digits(text))

    counts = (
        get_counted_prints(log, terms)
        .groupBy(*MACHINE_DAY_KEY, "doc_type", "print_status")
        .agg(count("*").alias("prints"))
    )
    normalized_rates = contract.rates.groupBy(
        normalize_label(col("doc_type")).alias("meant_type")
    ).agg(to_cents(F.min("rate")).alias("meant_cents"))
    cancelled_statuses = array(
        *[normalize_label(lit(status)) for status in terms.cancelled_statuses]
    )
    is_cancelled = rules.is_listed(
        normalize_label(col("print_status")), cancelled_statuses
    )
    valid_print_count = when(is_cancelled, 0).otherwise(col("prints"))
    is_misspelt_type = col("rate").isNull() & col("meant_cents").isNotNull()
    corrected_cents = coalesce("rate_cents", "meant_cents", lit(0))
    daily_totals = (
        with_rates(counts, contract.rates)
        .withColumns(
            {"meant_type": normalize_label(col("doc_type")), "kept": valid_print_count}
        )
        .join(normalized_rates, "meant_type", "left")
        .groupBy(*MACHINE_DAY_KEY)
        .agg(
            F.sum(col("prints") - col("kept")).alias("cancellations"),
            F.sum(is_misspelt_type.cast("int") * col("kept")).alias("types"),
            sum_earnings(col("prints")).alias("earned"),
            from_cents(F.sum(col("kept") * corrected_cents)).alias("corrected"),
        )
    )
    machine_totals = (
        settle(build_machine_timelines(daily_totals), contract)
        .groupBy(*MACHINE_KEY)
        .agg(
            F.sum("cancellations").alias("misspelt_cancellations"),
            F.sum("types").alias("misspelt_types"),
            total("payable").alias("payable"),
            total(rules.payable(col("corrected"), terms.daily_minimum)).alias(
                "meant_payable"
            ),
        )
    )
    affected = machine_totals.filter(
        col("misspelt_cancellations") + col("misspelt_types") > 0
    )
    return affected.withColumn(
        "adjustment", money(col("meant_payable") - col("payable"))
    )
