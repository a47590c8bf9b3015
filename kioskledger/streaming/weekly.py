"""Helpers for week-partitioned tables, where a batch updates only the affected machine-days."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from kioskledger.functions.dates import truncate_to_week
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.schemas import MACHINE_DAY_KEY
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft


def with_week(df: DataFrame) -> DataFrame:
    """Add the ``week`` partition column, derived from ``day``."""
    return df.withColumn("week", truncate_to_week("day"))


def list_week_partitions(df: DataFrame) -> list[str]:
    """Return the distinct ``week`` values as partition names."""
    return df.agg(collect_set(col("week").cast("string"))).first()[0]


def read_matching_rows(
    txn: Draft, table_name: str, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the table rows matching a materialized batch's keys, scanning only the batch's weeks."""
    batch_keys = broadcast_if_small(batch.select(*keys))
    return txn.read(table_name, list_week_partitions(batch)).join(
        batch_keys, list(keys), "left_semi"
    )


def update_machine_days(
    txn: Draft,
    batch_summary: DataFrame,
    compute_results: Callable[[DataFrame], DataFrame],
    *,
    memory: str,
    results: str,
) -> None:
    """Append a batch summary to the state table and recompute the affected machine-days.

    The large state table, ``memory``, is append-only. ``compute_results`` receives all state rows
    for the affected machine-days, and its output replaces their rows in the small ``results``
    table, so a late-arriving print can also retract a result.
    """
    has_state, affected_keys = memory in txn, None
    state_df = txn.append(memory, with_week(batch_summary), "week")
    if has_state:
        affected_keys = materialize(
            state_df.select(*MACHINE_DAY_KEY, "week").distinct()
        )
        state_df = read_matching_rows(txn, memory, affected_keys, MACHINE_DAY_KEY)
    txn.upsert(
        results,
        with_week(compute_results(state_df)),
        MACHINE_DAY_KEY,
        "week",
        withdrawn=affected_keys,
    )
