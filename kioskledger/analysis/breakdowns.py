"""Break down the amount payable by month, cause and day status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    floor,
    lag,
    lit,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.dates import month_of
from kioskledger.functions.money import money, total, totals
from kioskledger.schemas import MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.terms import STANDING_TERMS, Terms


def payable_breakdown(ledger: DataFrame) -> DataFrame:
    """Break down each machine's monthly payable as earned plus top-up minus forfeited.

    Also reports the month-over-month change in the amount payable.
    """
    forfeited = total(when(~rules.is_paid(), col("earned")))
    is_topped_up = rules.is_paid() & (col("payable") > col("earned"))
    monthly_totals = ledger.groupBy(*MACHINE_KEY, month_of("day").alias("month")).agg(
        total("earned").alias("earned"),
        money(total("payable") - total("earned") + forfeited).alias("top_up"),
        forfeited.alias("forfeited"),
        total("payable").alias("payable"),
        count_if(is_topped_up).alias("topped_up_days"),
        count_if(~rules.is_paid()).alias("inactive_days"),
    )
    previous_payable = lag("payable").over(
        Window.partitionBy(*MACHINE_KEY).orderBy("month")
    )
    return monthly_totals.withColumn(
        "payable_change", money(col("payable") - previous_payable)
    )


def settlement_cube(ledger: DataFrame) -> DataFrame:
    """Aggregate fleet amounts by month, day status and machine status; ``all`` marks subtotals.

    The cube is computed per machine first, reusing the ledger's partitioning. This reduces the
    exact distinct count of machines to a plain count, and only the subtotals are shuffled.
    """
    dimensions = {
        "period": date_format("day", "yyyy-MM"),
        "day_status": col("day_status"),
        "machine_status": coalesce("machine_status", lit("unregistered")),
    }
    measures = [
        F.sum("machine_days").alias("machine_days"),
        *totals("earned", "payable"),
    ]
    machine_days = ledger.withColumns({**dimensions, "machine_days": lit(1)})
    cells = machine_days.groupBy(*MACHINE_KEY, *dimensions).agg(*measures)
    for dimension in dimensions:
        cells = cells.withColumn(dimension, explode(array(dimension, lit("all"))))
    machine_cube = cells.groupBy(*MACHINE_KEY, *dimensions).agg(*measures)
    fleet_cube = machine_cube.groupBy(*dimensions).agg(
        count("*").alias("machines"), *measures
    )
    return fleet_cube.select(
        *dimensions, "machine_days", "machines", "earned", "payable"
    )


def running_payable(ledger: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute month-to-date payable and a moving average of earnings for each machine-day."""
    machine_window = Window.partitionBy(*MACHINE_KEY).orderBy("day")
    month_window = Window.partitionBy(*MACHINE_KEY, month_of("day")).orderBy("day")
    rolling_window = machine_window.rowsBetween(1 - window_days, Window.currentRow)
    moving_avg = F.sum("earned").over(rolling_window).cast("double") / count("*").over(
        rolling_window
    )
    return ledger.select(
        *MACHINE_DAY_KEY,
        "payable",
        money(F.sum("payable").over(month_window)).alias("month_to_date"),
        moving_avg.alias("earned_week_mean"),
    )


def forfeited_earnings(ledger: DataFrame) -> DataFrame:
    """Sum the unpaid commission earned outside each machine's deployment period, by reason."""
    start = col("deployment.start")
    reason = (
        when(start.isNull(), "never_deployed")
        .when(col("day") < start, "before_deployment")
        .otherwise("after_removal")
    )
    unpaid = ledger.filter(~rules.is_paid() & (col("prints") > 0))
    return unpaid.groupBy(*MACHINE_KEY, reason.alias("reason")).agg(
        count("*").alias("days"),
        F.sum("prints").alias("prints"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        total("earned").alias("forfeited"),
    )


def rollout_cohorts(ledger: DataFrame, terms: Terms = STANDING_TERMS) -> DataFrame:
    """Aggregate active working days by deployment month and week in service.

    ``covered_share`` is the fraction of those days that earned at least the daily minimum.
    """
    start = col("deployment.start")
    in_service = ledger.filter(rules.is_guaranteed() & col("deployment").isNotNull())
    machine_weeks = in_service.groupBy(
        *MACHINE_KEY,
        month_of(start).alias("cohort"),
        floor(datediff("day", start) / 7).cast("int").alias("week_no"),
    ).agg(
        count("*").alias("days"),
        count_if(col("earned") >= terms.daily_minimum).alias("covered_days"),
        *totals("earned", "payable"),
    )
    return machine_weeks.groupBy("cohort", "week_no").agg(
        count("*").alias("machines"),
        F.sum("days").alias("machine_days"),
        *totals("earned", "payable"),
        (F.sum("covered_days") / F.sum("days")).alias("covered_share"),
    )
