"""Cost breakdowns and what-if analysis for the guaranteed daily minimum."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.dates import month_of
from kioskledger.functions.money import from_cents, money, to_cents, total, totals
from kioskledger.schemas import MACHINE_KEY
from kioskledger.terms import STANDING_TERMS, Terms


def _earnings_histogram(ledger: DataFrame, upper_bound: Decimal | int) -> DataFrame:
    """Count guaranteed ``days`` by month and earnings ``level`` below ``upper_bound``.

    All other days are grouped under a null level, so a month has at most one row per cent below
    the bound regardless of fleet size. ``paid_earned`` sums to the month's cost with no minimum.
    """
    level = when(rules.is_guaranteed() & (col("earned") < upper_bound), col("earned"))
    return ledger.groupBy(month_of("day").alias("month"), level.alias("level")).agg(
        count(level).alias("days"),
        total(when(rules.is_paid(), col("earned"))).alias("paid_earned"),
    )


def minimum_cost_curve(
    ledger: DataFrame, minimums: Iterable[Decimal | int] = range(0, 1001, 25)
) -> DataFrame:
    """Compute the monthly cost of each candidate daily minimum."""
    minimums = sorted(set(minimums))
    scenarios = _earnings_histogram(ledger, minimums[-1]).withColumn(
        "daily_minimum", explode(array(*map(money, minimums)))
    )
    shortfall = col("daily_minimum") - col("level")
    shortfall_days = when(shortfall > 0, col("days")).otherwise(0)
    top_up = total(shortfall_days * shortfall)
    return scenarios.groupBy("month", "daily_minimum").agg(
        F.sum(shortfall_days).alias("topped_up_days"),
        top_up.alias("top_up"),
        money(top_up + total("paid_earned")).alias("payable"),
    )


def max_affordable_minimum(
    ledger: DataFrame,
    terms: Terms = STANDING_TERMS,
    budget_share: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Find each month's highest minimum, to the cent, within ``budget_share`` of its actual cost.

    The cost of topping up all days at or below a given earnings level is linear in the minimum,
    and the actual top-up is the maximum of these linear functions. The result is therefore the
    lowest minimum at which any of them reaches the budget, so no search is needed.
    """
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("level")
    cost_coefficients = _earnings_histogram(ledger, terms.daily_minimum).select(
        "month",
        F.sum(to_cents(col("paid_earned"))).over(month_window).alias("base"),
        F.sum("days").over(cumulative_window).alias("days"),
        F.sum(col("days") * to_cents(col("level")))
        .over(cumulative_window)
        .alias("covered"),
    )

    def compute_cost(minimum):
        top_up = F.max(minimum * col("days") - col("covered")).over(month_window)
        return col("base") + greatest(top_up, lit(0))

    current_minimum = to_cents(money(terms.daily_minimum))
    top_up_budget = col("budget") - col("base")
    level_budget = top_up_budget + col("covered")
    level_limit = call_function(
        "div", level_budget - pmod(level_budget, col("days")), col("days")
    )
    max_affordable = least(
        current_minimum, F.min(when(col("days") > 0, level_limit)).over(month_window)
    )
    result = (
        cost_coefficients.withColumn(
            "budget", floor(compute_cost(current_minimum) * budget_share).cast("bigint")
        )
        .withColumn(
            "minimum",
            when((top_up_budget >= 0) & (max_affordable >= 0), max_affordable),
        )
        .withColumn(
            "cost", when(col("minimum").isNotNull(), compute_cost(col("minimum")))
        )
    )
    return result.select(
        "month",
        from_cents(col("budget")).alias("budget"),
        from_cents(col("minimum")).alias("daily_minimum"),
        from_cents(col("cost")).alias("payable"),
    ).distinct()


def top_subsidised_machines(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` machines by top-up, with their share of the monthly total."""
    machine_totals = ledger.groupBy(month_of("day").alias("month"), *MACHINE_KEY).agg(
        total(rules.top_up()).alias("top_up")
    )
    fleet_totals = machine_totals.groupBy("month").agg(
        F.sum("top_up").cast("double").alias("fleet_top_up")
    )
    # Filtering on the rank lets Spark apply a per-task top-k before the window's shuffle.
    rank = row_number().over(
        Window.partitionBy("month").orderBy(desc("top_up"), *MACHINE_KEY)
    )
    ranked = machine_totals.filter(col("top_up") > 0).withColumn("place", rank)
    top_machines = ranked.filter(col("place") <= top_n).join(fleet_totals, "month")
    share = col("top_up").cast("double") / col("fleet_top_up")
    return top_machines.select(
        "month", "place", *MACHINE_KEY, "top_up", share.alias("share")
    )


def find_duplicate_guarantee_days(
    ledger: DataFrame, terms: Terms = STANDING_TERMS
) -> DataFrame:
    """Find days when a machine code or location has multiple guarantees, and the excess cost."""
    grouping_keys = create_map(
        lit("code"), col("machine_code").cast("string"), lit("location"), "location"
    )
    groups = (
        ledger.filter(rules.is_guaranteed())
        .select(
            explode(grouping_keys).alias("shared_by", "shared_value"),
            "day",
            "earned",
            "payable",
        )
        .groupBy("shared_by", "shared_value", "day")
        .agg(count("*").alias("machines"), *totals("earned", "payable"))
    )
    single_machine_payable = greatest("earned", money(terms.daily_minimum))
    duplicates = groups.filter(col("machines") > 1)
    return duplicates.withColumn(
        "excess", money(col("payable") - single_machine_payable)
    )


def fleet_idle_days(ledger: DataFrame, max_printing_share: float = 0.1) -> DataFrame:
    """Find working days when very few guaranteed machines printed, and their top-up cost.

    These indicate a service-wide outage or a holiday missing from the calendar.
    """
    daily_totals = (
        ledger.filter(rules.is_guaranteed())
        .groupBy("day")
        .agg(
            count("*").alias("machines"),
            count_if(col("prints") > 0).alias("printing"),
            total(rules.top_up()).alias("top_up"),
        )
    )
    return daily_totals.filter(col("printing") / col("machines") <= max_printing_share)
