"""Export a stored ledger as CSV for accounting, rewriting only the changed files on later runs."""

import logging
from collections.abc import Collection
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, lit

from kioskledger.functions.dates import day_count
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.operators.increments import Period
from kioskledger.operators.joins import semi_join_values
from kioskledger.operators.statements import build_summary_sheet, roll_up_machine_totals
from kioskledger.sinks.csv_files import (
    write_ledger_csv,
    write_statements,
    write_summary,
)
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import INDEX, Draft

logger = logging.getLogger(__name__)


def log_fleet_total(total: Row) -> None:
    """Log the fleet total. Warn if the ledger spans several months, since payment is monthly."""
    period = total.period_label or f"{total.first_day} to {total.last_day}"
    logger.info(
        "%s payable to %d machines for %s", total.payable, total.machines, period
    )
    if total.months > 1:
        logger.warning("the ledger covers %d months, %s", total.months, period)


def write_summary_csv(txn: Draft, period: Period) -> None:
    """Write the ``summary`` and record the ``fleet_total``, using only the stored ``totals``."""
    totals, (start, end) = txn.read("totals"), (lit(day).cast("date") for day in period)
    machines = totals.withColumns(
        {"days": day_count(start, end), "start": start, "end": end}
    )
    total, _ = run_concurrently(
        txn.spark,
        lambda: roll_up_machine_totals(machines).first(),
        lambda: write_summary(build_summary_sheet(totals), txn.new_folder("summary")),
    )
    log_fleet_total(total)
    txn.notes["fleet_total"] = total.asDict()


def write_statement_csvs(txn: Draft, changed_rows: DataFrame | None = None) -> None:
    """Write the stored ledger as ``statements``, for all machines or those in ``changed_rows``.

    An incremental write leaves other machines' statements in place, and drops the statement of any
    machine code that no longer exists.
    """
    if changed_rows is None:
        ledger = txn.read("ledger")
        folder = txn.new_folder("statements")
    else:
        changed_codes = materialize(changed_rows.select("machine_code").distinct())
        all_codes = txn.read("totals").select("machine_code").distinct()
        to_write, kept = (
            all_codes.join(changed_codes, "machine_code", how)
            for how in ("left_semi", "left_anti")
        )
        ledger = semi_join_values(txn.read("ledger"), changed_codes)
        folder = _prepare_incremental_folder(txn, "statements", to_write, kept)
    write_statements(ledger, folder)


def issue_ledger(
    txn: Draft, months: Collection[str], kept: Collection[str] = ()
) -> None:
    """Write the given ledger ``months`` to ``ledger_csv``, retaining the months in ``kept``."""

    def to_months_df(values: Collection[str]) -> DataFrame:
        return txn.spark.createDataFrame(
            pa.table({"month": pa.array(values, pa.string())})
        )

    if kept:
        folder = _prepare_incremental_folder(
            txn, "ledger_csv", to_months_df(months), to_months_df(kept)
        )
    else:
        folder = txn.new_folder("ledger_csv")
    write_ledger_csv(txn.read("ledger", months), folder)


def _prepare_incremental_folder(
    txn: Draft, name: str, to_write: DataFrame, kept: DataFrame
) -> str:
    """Return a new folder for the ``to_write`` partitions and index them with the ``kept`` ones."""
    (column,), index_name = to_write.columns, name + INDEX

    def with_partition_path(partitions: DataFrame, folder: str) -> DataFrame:
        prefix = lit(f"{basename(folder)}/{column}=")
        return partitions.withColumn(
            "folder", concat(prefix, col(column).cast("string"))
        )

    if index_name in txn:
        kept_entries = txn.read(index_name).join(kept, column, "left_semi")
    else:
        kept_entries = with_partition_path(kept, *txn.folders(name))
    folder = txn.new_folder(name)
    txn.replace(index_name, kept_entries.union(with_partition_path(to_write, folder)))
    return folder
