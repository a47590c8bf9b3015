"""Streaming jobs for print ingestion, deduplication and alerting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from kioskledger.functions import rules
from kioskledger.functions.dates import month_of, truncate_to_week
from kioskledger.jobs.ingest import QUARANTINE_COLUMNS, summarize_decoded_records
from kioskledger.jobs.loaded_files import IncrementalLoadPlan
from kioskledger.operators.cleaning import (
    get_counted_prints,
    drop_personal_data,
    is_counted,
)
from kioskledger.operators.deployment import with_deployment
from kioskledger.operators.joins import null_safe_anti_join
from kioskledger.operators.ledger import with_machine_status
from kioskledger.schemas import MACHINE_KEY, PRINT_DEDUP_KEY, PRINT_KEYS
from kioskledger.sources.exports import decode_exports
from kioskledger.sources.inbox import WatchedInbox
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Draft, Snapshot
from kioskledger.streaming.runner import run_stream
from kioskledger.streaming.weekly import list_week_partitions
from kioskledger.terms import STANDING_TERMS, Terms


def watch_inbox(
    files: DataFrame | WatchedInbox,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
    lenient: bool = False,
) -> Snapshot:
    """Append counted prints from new exports to ``prints``, and invalid records to ``quarantine``.

    ``files`` is a stream of archived exports or a watched folder. A folder is listed on every
    trigger and compared with ``loaded_files``, so the stream reads the same files as a batch job.
    """
    is_valid = col("reason").isNull()
    table_columns = {
        "prints": ["file_id", "record_no", *PRINT_KEYS, "day", "month"],
        "quarantine": QUARANTINE_COLUMNS,
    }

    def append_exports(txn: Draft, exports: DataFrame) -> DataFrame:
        decoded = drop_personal_data(decode_exports(exports, lenient))
        filtered = decoded.filter(~is_valid | is_counted(terms)).withColumn(
            "day", to_date("issued_at")
        )
        output_df = filtered.withColumn("month", when(is_valid, month_of("day")))
        return txn.append_divided(output_df, "month", table_columns)

    if not isinstance(files, WatchedInbox):
        return run_stream(files, output, append_exports, interval)

    def poll_inbox(txn: Draft, _: DataFrame) -> None:
        listing = files.look()
        max_files = files.files_per_batch
        while True:
            load_plan = IncrementalLoadPlan(txn, listing, lenient, max_files)
            file_count = load_plan.listing.count()
            if file_count or "prints" not in txn:
                load_plan.record(
                    summarize_decoded_records(append_exports(txn, load_plan.files))
                )
            if file_count != max_files:
                return
            txn.commit()

    return run_stream(files.ticks, output, poll_inbox, interval)


def pass_unique_prints(
    log: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Deduplicate counted prints and append the new ones to ``prints``.

    The table itself is the deduplication state. Duplicates have the same issue time, so each batch
    is compared only with the week partitions in which its prints were issued.
    """

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        new_prints = batch.distinct().withColumn("week", truncate_to_week("issued_at"))
        if "prints" in txn:
            new_prints = materialize(new_prints)
            new_prints = null_safe_anti_join(
                new_prints, txn.read("prints", list_week_partitions(new_prints))
            )
        txn.append("prints", new_prints, "week")

    return run_stream(
        get_counted_prints(log, terms).select(*PRINT_DEDUP_KEY),
        output,
        process_batch,
        interval,
    )


def alert_undeployed(
    log: DataFrame,
    registry: DataFrame,
    output: str,
    terms: Terms = STANDING_TERMS,
    interval: str | None = None,
) -> Snapshot:
    """Append counted prints from unregistered or inactive sites to ``alerts``."""
    prints = with_deployment(get_counted_prints(log, terms), registry, terms.category)
    status = coalesce("machine_status", lit("unregistered"))
    alerts = (
        with_machine_status(prints)
        .filter(status != rules.ACTIVE)
        .select("export_id", "row_no", *MACHINE_KEY, "issued_at", status.alias("alert"))
    )
    return run_stream(
        alerts, output, lambda txn, batch: txn.append("alerts", batch), interval
    )
