"""Densify daily data to one row per machine and day, without a cross join or an output shuffle.

A machine's *timeline* is an array with one entry per day on which it printed, so its length is
bounded by the number of days regardless of print volume. Machine-level lookups and sorts run on
timelines, one row per machine. Idle days are filled in last, within each partition, which keeps
the dense ledger partitioned by machine for downstream aggregations and window functions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from kioskledger.functions.dates import day_count, date_range
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.schemas import MACHINE_KEY


def printing_days() -> Column:
    """Return the dates in a timeline, in no particular order."""
    return col("timeline.day")


def build_machine_timelines(
    daily_df: DataFrame,
    scope: Sequence[str] = (),
    period: tuple[date, date] | None = None,
) -> DataFrame:
    """Aggregate one row per machine and printing day into one row per machine.

    Args:
        daily_df: The machine key, the ``day`` and any numeric measures.
        scope: Columns that group ``daily_df`` into separately settled fleets. Each fleet's date
            bounds are broadcast, so these columns must have bounded cardinality (e.g. month).
        period: First and last day to settle. Defaults to a fleet's first and last printing day.

    Returns:
        The scope and machine key columns, with ``timeline``, ``period_start`` and ``period_end``.
    """
    keys = [*scope, *MACHINE_KEY]
    measures = [name for name in daily_df.columns if name not in (*keys, "day")]
    if period:
        daily_df = daily_df.filter(col("day").between(*period))
    entries = collect_list(struct("day", *measures))
    timelines = (
        repartition_for_explode(daily_df, *MACHINE_KEY)
        .groupBy(*keys)
        .agg(entries.alias("timeline"))
    )
    if period:
        start, end = map(lit, period)
        return timelines.withColumns({"period_start": start, "period_end": end})

    # Computing the bounds from the timelines lets Spark reuse their shuffle and scan the log once.
    bounds = struct(
        F.min(array_min(printing_days())).alias("period_start"),
        F.max(array_max(printing_days())).alias("period_end"),
    ).alias("period")
    if scope:
        with_period = timelines.join(
            broadcast(timelines.groupBy(*scope).agg(bounds)), list(scope)
        )
    else:
        with_period = timelines.withColumn("period", timelines.agg(bounds).scalar())
    return with_period.select(*keys, "timeline", "period.*")


def validate_period_length(timelines: DataFrame, max_days: int | None) -> DataFrame:
    """Fail the job if the period is longer than ``max_days``; ``None`` disables the check."""
    if max_days is None:
        return timelines
    error_message = format_string(
        f"the period from %s to %s is longer than {max_days} days",
        col("period_start").cast("string"),
        col("period_end").cast("string"),
    )
    too_long = day_count("period_start", "period_end") > max_days
    validated_end = when(too_long, raise_error(error_message)).otherwise(
        col("period_end")
    )
    return timelines.withColumn("period_end", validated_end)


def fill_idle_days(timelines: DataFrame, days: Column | None = None) -> DataFrame:
    """Explode timelines into one row per machine and day, zero-filling measures on idle days.

    ``days`` is an array of the dates to cover and defaults to the whole period. A null timeline
    represents a machine that never printed.
    """
    if days is None:
        days = date_range("period_start", "period_end")
    _, *measures = timelines.schema["timeline"].dataType.elementType
    zeros = [lit(0).cast(measure.dataType).alias(measure.name) for measure in measures]
    with_idle_days = timelines.withColumn(
        "timeline", coalesce("timeline", array())
    ).withColumn("idle_days", array_except(days, printing_days()))
    idle_entries = transform("idle_days", lambda day: struct(day.alias("day"), *zeros))
    passthrough_cols = [name for name in timelines.columns if name != "timeline"]
    return with_idle_days.select(
        *passthrough_cols, inline(concat("timeline", idle_entries))
    )
