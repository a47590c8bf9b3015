"""Recover records that a strict load rejected or parsed incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kioskledger.jobs.books import has_ledger
from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.ingest import load_exports
from kioskledger.jobs.loaded_files import compare_with_loaded, filter_listed_files
from kioskledger.jobs.upkeep import refresh_ledger
from kioskledger.operators.joins import broadcast_if_small, build_lookup
from kioskledger.schemas import FILE_KEY
from kioskledger.sources.exports import (
    RECORD_COLUMNS,
    RECORD_KEY,
    REJECT_KEY,
    get_recovered_records,
)
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot, publishing


def recover_exports(files: DataFrame, output: str) -> Snapshot:
    """Reprocess loaded exports with lenient parsing, and merge the recovered records.

    If the output has a ledger, recovered prints are settled under its saved contract. Otherwise,
    they are written to ``recovered`` and upserted into ``records``, replacing misparsed rows.
    Either way, they are removed from quarantine in the same commit; invalid records remain there.

    New exports are loaded too. Each export is reprocessed at most once, and is skipped if it was
    overwritten after loading, since its record numbers would then refer to different prints.
    """
    if has_ledger(Snapshot(files.sparkSession, output)):
        return refresh_ledger(files, None, output, lenient=True)

    load_exports(files, output)
    with publishing(files.sparkSession, output) as txn:
        compared = compare_with_loaded(files, txn, by_content=True)
        strict_loads = compared.filter(~col("changed") & ~col("before.lenient"))
        pending_files = materialize(
            strict_loads.select(*FILE_KEY, "modified_at", "before")
        )
        recovered = txn.replace(
            "recovered",
            get_recovered_records(filter_listed_files(files, pending_files)),
        )
        recovered_rejects = recovered.filter("was_rejected").select(*REJECT_KEY)
        empty_quarantine = txn.read("quarantine", partitions=[])
        run_concurrently(
            txn.spark,
            lambda: _merge_records(txn, recovered, pending_files),
            lambda: txn.upsert(
                "quarantine", empty_quarantine, REJECT_KEY, withdrawn=recovered_rejects
            ),
            lambda: _mark_files_examined(txn, recovered_rejects, pending_files),
        )
    return txn


def _merge_records(
    txn: Draft, recovered: DataFrame, reprocessed_files: DataFrame
) -> None:
    """Upsert each recovered record into its file's existing ``load`` partition, or a new one."""
    file_ids = broadcast_if_small(reprocessed_files.select("file_id"))
    existing_records = txn.read("records").join(file_ids, "file_id", "left_semi")
    load_lookup = build_lookup(
        existing_records, ["file_id"], F.max("load").alias("load")
    )
    updates = recovered.join(load_lookup, "file_id", "left").fillna(
        txn.version + 1, "load"
    )
    txn.upsert("records", updates.select(*RECORD_COLUMNS, "load"), RECORD_KEY, "load")


def _mark_files_examined(
    txn: Draft, recovered_rejects: DataFrame, reprocessed_files: DataFrame
) -> None:
    """Mark the files as leniently parsed, and add their recovered rejects to ``taken``.

    Otherwise a fully recovered file would appear to have no accepted records.
    """
    loads = reprocessed_files.select(*FILE_KEY, "before.*")
    loads_with_counts = loads.join(
        recovered_rejects.groupBy(*FILE_KEY).count(), FILE_KEY, "left"
    ).fillna(0, "count")
    updates = loads_with_counts.withColumns(
        {"taken": col("taken") + col("count"), "lenient": lit(True)}
    )
    txn.upsert("loaded_files", updates.drop("count"), FILE_KEY)
