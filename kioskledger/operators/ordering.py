"""Row numbering and lag/lead that avoid processing a whole table or hot key in a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    from_json,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from kioskledger.storage.scratch import materialize


def with_global_row_number(
    df: DataFrame, *order: Column | str, name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order`` must not produce ties.

    Rows are range-partitioned, numbered within each partition and shifted by a partition offset.
    Only one summary row per partition is collected, so driver traffic is bounded by the number of
    partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted_df.groupBy("_range").agg(
        F.min("_serial").alias("first"), F.count("*").alias("n")
    )
    stats_by_partition = {
        index: (first_id, count) for index, first_id, count in stats.collect()
    }
    offsets, next_row_number = [], 1
    for index in range(max(stats_by_partition, default=0) + 1):
        first_id, count = stats_by_partition.get(index, (0, 0))
        offsets.append(next_row_number - first_id)
        next_row_number += count
    offset = get(long_array_literal(offsets), col("_range"))
    return sorted_df.select(*df.columns, (col("_serial") + offset).alias(name))


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from a single literal, avoiding one expression node per value."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def with_lag_or_lead(
    df: DataFrame,
    name: str,
    value: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    following: bool = False,
) -> DataFrame:
    """Add the lag of ``value`` per key (or the lead, if ``following``), even for skewed keys.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order``.
    Each block is sorted as its own window partition, and only its first row goes through a second
    window to get the value from the adjacent block.
    """
    direction = desc if following else asc
    block_window = Window.partitionBy(*keys, "_block").orderBy(*map(direction, order))
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_window = Window.partitionBy(*keys).orderBy(direction("_block"))
    windowed = df.withColumn("_block", block).withColumns(
        {
            name: lag(value).over(block_window),
            "_opens": row_number().over(block_window) == 1,
            "_closing": last(value).over(full_block_window),
        }
    )
    first_rows = windowed.filter("_opens").withColumn(
        name, lag("_closing").over(key_window)
    )
    return (
        windowed.filter(~col("_opens"))
        .unionByName(first_rows)
        .select(*df.columns, name)
    )
