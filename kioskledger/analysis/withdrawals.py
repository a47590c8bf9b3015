"""Trace ledger lineage to source files and calculate the payment impact of withdrawing each one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from kioskledger.functions import rules
from kioskledger.functions.money import money, totals
from kioskledger.operators.joins import build_lookup
from kioskledger.operators.postings import net_postings
from kioskledger.schemas import FILE_KEY, MACHINE_KEY, MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.terms import STANDING_TERMS, Terms

_COUNT_COLUMNS = ["lost_machines", "lost_days", "repriced_rows"]


def withdrawal_impact(
    files: DataFrame,
    postings: DataFrame,
    ledger: DataFrame,
    terms: Terms = STANDING_TERMS,
) -> DataFrame:
    """Calculate, for each file, how the ledger would change if only its postings were removed.

    Each row has the file's ``prints`` and ``earned``, the ``lost_machines`` and ``lost_days`` that
    would drop out of the ledger, the ``repriced_rows`` that would remain with a different payable
    amount, and the fleet-wide ``payable_change``. Because of the daily minimum, that change can be
    0 or much larger than the file's earnings.

    Settlement is not rerun. A machine or day can depend exclusively on at most one file, so the
    impact of all files is computed in a single pass.
    """
    source_postings = materialize(net_postings(postings, *FILE_KEY))
    file_postings = source_postings.filter(isnotnull("path"))
    lost_days = broadcast(materialize(_find_dropped_days(source_postings)))
    lost_machines = _find_exclusive_source_files(source_postings, MACHINE_KEY).filter(
        isnotnull("path")
    )

    def exclude_lost_days(df: DataFrame) -> DataFrame:
        return df.join(lost_days, [*FILE_KEY, "day"], "left_anti")

    reversal = -col("payable")
    lost_day_totals = build_lookup(ledger, ["day"], *totals("payable")).join(
        lost_days, "day"
    )
    lost_machine_rows = exclude_lost_days(ledger.join(lost_machines, MACHINE_KEY))

    remaining_postings = exclude_lost_days(file_postings).join(
        lost_machines, MACHINE_KEY, "left_anti"
    )
    remaining_rows = remaining_postings.withColumnRenamed("earned", "own").join(
        ledger.hint("merge"), MACHINE_DAY_KEY
    )
    payable_delta = reversal + rules.payable(
        money(col("earned") - col("own")), terms.daily_minimum
    )
    repriced_rows = remaining_rows.filter(payable_delta != 0)

    contributions = (
        _impact_contributions(files)
        .union(
            _impact_contributions(
                file_postings, prints=col("prints"), earned=col("earned")
            )
        )
        .union(
            _impact_contributions(
                lost_day_totals, lost_days=lit(1), payable_change=reversal
            )
        )
        .union(_impact_contributions(lost_machines, lost_machines=lit(1)))
        .union(_impact_contributions(lost_machine_rows, payable_change=reversal))
        .union(
            _impact_contributions(
                repriced_rows, repriced_rows=lit(1), payable_change=payable_delta
            )
        )
    )
    return contributions.groupBy(*FILE_KEY).agg(
        F.sum("prints").alias("prints"),
        *totals("earned"),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        *totals("payable_change"),
    )


def _impact_contributions(df: DataFrame, **metrics: Column) -> DataFrame:
    """Project rows onto the per-file impact schema, defaulting unspecified metrics to zero."""
    counts = [
        metrics.get(name, lit(0)).cast("bigint").alias(name)
        for name in ("prints", *_COUNT_COLUMNS)
    ]
    amounts = [
        money(metrics.get(name, 0)).alias(name) for name in ("earned", "payable_change")
    ]
    return df.select(*FILE_KEY, *counts, *amounts)


def _find_exclusive_source_files(postings: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's only source file, or nulls if it has several sources or only the log."""
    source = struct(*FILE_KEY)
    exclusive_source = when(F.min(source) == F.max(source), F.min(source)).alias(
        "source"
    )
    return build_lookup(postings, keys, exclusive_source).select(*keys, "source.*")


def _find_dropped_days(postings: DataFrame) -> DataFrame:
    """Return the dates that withdrawing each file would drop from the ledger period.

    Only withdrawing the exclusive source of the first print date can move the period start, up to
    the first date with prints from another source. The same applies to the period end. There are
    few enough dates to collect into a single array.
    """
    day_sources = _find_exclusive_source_files(postings, ["day"]).select(
        "day", struct(*FILE_KEY).alias("source")
    )
    calendar = day_sources.agg(
        sort_array(collect_list(struct("day", "source"))).alias("days")
    )
    first, last = (try_element_at("days", lit(index)) for index in (1, -1))
    boundary_sources = calendar.withColumn(
        "end", explode(array_distinct(array(first, last)["source"]))
    )
    remaining_days = F.filter("days", lambda entry: entry["source"] != col("end"))[
        "day"
    ]
    new_bounds = boundary_sources.filter(isnotnull("end.path")).select(
        "end.*",
        array_min(remaining_days).alias("start"),
        array_max(remaining_days).alias("end"),
        sequence(first["day"], last["day"]).alias("period"),
    )
    is_in_period = col("day").between(col("start"), col("end")).eqNullSafe(True)
    return (
        new_bounds.withColumn("day", explode("period"))
        .filter(~is_in_period)
        .select(*FILE_KEY, "day")
    )
