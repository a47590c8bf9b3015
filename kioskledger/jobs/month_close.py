"""Close each month independently in a resumable backfill."""

import logging
from calendar import monthrange
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kioskledger.functions.dates import month_of
from kioskledger.operators.cleaning import issued_between
from kioskledger.operators.counts import daily_counts, count_prints
from kioskledger.operators.ledger import build_monthly_ledgers, select_storage_columns
from kioskledger.operators.statements import aggregate_monthly_totals
from kioskledger.storage.scratch import materialize_as_table
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import Contract

logger = logging.getLogger(__name__)

MONTHS_PER_STEP = 6


def closed_months(snapshot: Snapshot) -> list[date]:
    """Return the first day of each month that the snapshot records as closed."""
    return [
        date.fromisoformat(month) for month in snapshot.notes.get("closed_months", [])
    ]


def close_months(
    print_log: DataFrame,
    contract: Contract,
    output: str,
    months: Iterable[date] | None = None,
    months_per_step: int = MONTHS_PER_STEP,
) -> Snapshot:
    """Write each month's ``ledger`` and ``totals``, and mark the month as closed.

    By default, every open month with counted prints is processed, so rerunning an interrupted job
    resumes the backfill. A closed month whose print count has since changed is left as paid, with
    a warning. Passing ``months`` reprocesses those months and leaves all others unchanged. A month
    without counted prints is never marked as closed.

    The print log is read once and aggregated into daily counts. Months are settled from those
    counts in batches, and each batch is committed before the next begins.
    """
    snapshot = Snapshot(print_log.sparkSession, output)
    requested_months = (
        None if months is None else {month.replace(day=1) for month in months}
    )
    filtered_log = (
        print_log
        if requested_months is None
        else print_log.filter(_is_issued_in_months(requested_months))
    )
    counts = daily_counts(count_prints(filtered_log, contract.terms)).withColumn(
        "month", month_of("day")
    )
    counts = materialize_as_table(counts, partition_by="month")
    prints = dict(counts.groupBy("month").sum("prints").collect())

    pending_months = (
        prints.keys() - closed_months(snapshot)
        if requested_months is None
        else requested_months
    )
    if requested_months is None:
        _warn_on_closed_month_changes(snapshot, prints)
    for batch in batched(sorted(pending_months), months_per_step):
        snapshot = _close_month_batch(
            counts, contract, output, {month: prints.get(month, 0) for month in batch}
        )
        logger.info("settled %s", ", ".join(f"{month:%Y-%m}" for month in batch))
    # Create empty tables for downstream readers if there is nothing to close yet.
    return (
        snapshot
        if "totals" in snapshot
        else _close_month_batch(counts, contract, output, prints={})
    )


def _is_issued_in_months(months: Iterable[date]) -> Column:
    predicates = [
        issued_between(m, m.replace(day=monthrange(m.year, m.month)[1])) for m in months
    ]
    return reduce(or_, predicates, lit(False))


def _warn_on_closed_month_changes(
    snapshot: Snapshot, prints: Mapping[date, int]
) -> None:
    for month_key, count_at_close in snapshot.notes.get("prints_at_close", {}).items():
        current_count = prints.get(date.fromisoformat(month_key), 0)
        if count_at_close and current_count != count_at_close:
            logger.warning(
                "%s was closed with %d prints and now has %d",
                month_key[:7],
                count_at_close,
                current_count,
            )


def _close_month_batch(
    counts: DataFrame, contract: Contract, output: str, prints: Mapping[date, int]
) -> Snapshot:
    ledgers = select_storage_columns(
        build_monthly_ledgers(counts.filter(col("month").isin(*prints)), contract)
    )
    prints_by_partition = {month.isoformat(): count for month, count in prints.items()}
    with publishing(counts.sparkSession, output) as txn:
        stored = txn.replace("ledger", ledgers, "month", prints_by_partition)
        txn.replace(
            "totals", aggregate_monthly_totals(stored), "month", prints_by_partition
        )
        other_months = (
            set(txn.notes.get("closed_months", [])) - prints_by_partition.keys()
        )
        txn.notes["closed_months"] = sorted(
            other_months
            | {key for key in prints_by_partition if prints_by_partition[key]}
        )
        txn.notes["prints_at_close"] = (
            txn.notes.get("prints_at_close", {}) | prints_by_partition
        )
    return txn
