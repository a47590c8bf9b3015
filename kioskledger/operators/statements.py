"""Build totals and statements from the daily ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    months_between,
    row_number,
    when,
)

from kioskledger.functions.dates import month_label, month_of, weekday_name
from kioskledger.functions.labels import machine_label
from kioskledger.functions.money import money, totals
from kioskledger.operators.ordering import with_global_row_number
from kioskledger.schemas import MACHINE_KEY

# Ledger columns required to build a statement.
STATEMENT_INPUT_COLUMNS = [
    *MACHINE_KEY,
    "machine_status",
    "day",
    "day_status",
    "earned",
    "payable",
]


def machine_totals(ledger: DataFrame) -> DataFrame:
    """Sum ``payable`` per machine over the whole ledger."""
    return ledger.groupBy(*MACHINE_KEY).agg(*totals("payable"))


def build_summary_sheet(ledger: DataFrame) -> DataFrame:
    """Return the machine totals with their labels, numbered in lexicographic label order."""
    label = machine_label(col("machine_code"), col("location"))
    labelled = machine_totals(ledger).select(
        *MACHINE_KEY, label.alias("machine_label"), "payable"
    )
    return with_global_row_number(labelled, "machine_label")


def aggregate_monthly_totals(ledgers: DataFrame) -> DataFrame:
    """Aggregate the day count, earnings and amount payable per ``month`` and machine."""
    return ledgers.groupBy("month", *MACHINE_KEY).agg(
        month_label("month").alias("period_label"),
        count("*").alias("days"),
        *totals("earned", "payable"),
    )


def build_machine_statements(ledger: DataFrame) -> DataFrame:
    """Build each machine's statement: numbered daily lines followed by a ``payable`` total.

    A machine's last row is exploded into its daily line and the total line, so the ledger is
    scanned once and needs no shuffle if it is already partitioned by machine.
    """
    window = Window.partitionBy(*MACHINE_KEY).orderBy("day")
    is_total = col("is_total")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ledger.withColumns(
        {
            "line_no": row_number().over(window),
            "owed": F.sum("payable").over(cumulative_window),
            "goes_on": lead(lit(True), default=False).over(window),
        }
    )
    total_flags = when(col("goes_on"), lit([False])).otherwise(lit([False, True]))
    lines = numbered.withColumn("is_total", explode(total_flags))
    detail_cols = ["machine_status", "day", "day_name", "day_status", "earned"]
    return lines.withColumn("day_name", weekday_name("day")).select(
        *MACHINE_KEY,
        (col("line_no") + is_total.cast("bigint")).alias("line_no"),
        *[when(~is_total, col(name)).alias(name) for name in detail_cols],
        when(is_total, money(col("owed"))).otherwise(col("payable")).alias("payable"),
        "is_total",
    )


def fleet_total(ledger: DataFrame) -> DataFrame:
    """Return one row with the fleet's size, period and grand totals (0 for an empty ledger).

    ``period_label`` is null unless the period falls within a single month.
    """
    machine_totals = ledger.groupBy(*MACHINE_KEY).agg(
        count("*").alias("days"),
        F.min("day").alias("start"),
        F.max("day").alias("end"),
        *totals("earned", "payable"),
    )
    return roll_up_machine_totals(machine_totals)


def roll_up_machine_totals(machine_totals: DataFrame) -> DataFrame:
    """Roll up per-machine amounts, ``days``, ``start`` and ``end`` into the fleet total.

    See :func:`fleet_total` for the result.
    """
    first_day, last_day = F.min("start"), F.max("end")
    num_months = coalesce(
        months_between(month_of(last_day), month_of(first_day)) + 1, lit(0)
    )
    return machine_totals.agg(
        count("*").alias("machines"),
        count_distinct("machine_code").alias("codes"),
        coalesce(F.sum("days"), lit(0)).alias("ledger_rows"),
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        num_months.cast("bigint").alias("months"),
        when(num_months == 1, month_label(first_day)).alias("period_label"),
        *totals("earned", "payable"),
    )
