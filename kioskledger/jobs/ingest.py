"""Ingest each inbox export exactly once, and publish cleaned prints."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, to_date, when

from kioskledger.jobs.concurrency import run_concurrently
from kioskledger.jobs.findings import export_findings, store_warnings
from kioskledger.jobs.loaded_files import IncrementalLoadPlan
from kioskledger.operators.cleaning import is_counted, get_publishable_prints
from kioskledger.operators.counts import PRINT_COUNT_KEYS
from kioskledger.schemas import FILE_KEY, PRINT_KEYS, PRINT_LOG, require_columns
from kioskledger.sources.exports import (
    IS_HEADER,
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    decode_exports,
    get_rejected_records,
)
from kioskledger.storage.scratch import materialize
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import STANDING_TERMS, Terms

QUARANTINE_COLUMNS = [*REJECT_COLUMNS, "raw"]
_FILE_COLUMNS = [*FILE_KEY, "digest", "lacking"]


class IngestResult(NamedTuple):
    """The result of ingesting a batch of exports.

    Attributes:
        counts: Counted prints, aggregated per file.
        rejects: Unreadable files and invalid records.
        outcomes: Per-file metrics: total ``records``, accepted records (``taken``) and their date
            range, ``rejected`` records, missing columns (``lacking``) and an ``unreadable`` flag.
    """

    counts: DataFrame
    rejects: DataFrame
    outcomes: DataFrame


def count_exports(
    files: DataFrame, terms: Terms = STANDING_TERMS, lenient: bool = False
) -> IngestResult:
    """Decode exports in a single pass, keeping only what settlement needs.

    Valid records are aggregated before any shuffle or write, so their personal data never
    leaves the task that read the file.
    """
    is_valid = isnull("reason")
    is_rejected = col("reason") != IS_HEADER
    decoded = decode_exports(files, lenient, headers=True).withColumn(
        "day", to_date("issued_at")
    )
    summary = materialize(
        decoded.groupBy(
            *_FILE_COLUMNS,
            when(is_valid & is_counted(terms), struct(*PRINT_COUNT_KEYS)).alias(
                "counted"
            ),
            when(is_rejected, struct(*QUARANTINE_COLUMNS)).alias("reject"),
        ).agg(count_if(col("record_no") > 0).alias("prints"))
    )
    is_accepted = col("counted").isNotNull()
    reject = col("reject")
    return IngestResult(
        counts=summary.filter(is_accepted).select(*FILE_KEY, "counted.*", "prints"),
        rejects=summary.filter(reject.isNotNull()).select("reject.*"),
        outcomes=_aggregate_file_outcomes(
            summary, col("prints"), is_accepted, col("counted.day"), reject
        ),
    )


def _aggregate_file_outcomes(
    df: DataFrame,
    record_count: Column,
    is_accepted: Column,
    day: Column,
    reject: Column,
) -> DataFrame:
    return df.groupBy(*_FILE_COLUMNS).agg(
        F.sum(record_count).alias("records"),
        F.sum(when(is_accepted, record_count).otherwise(0)).alias("taken"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        count_if(reject["record_no"] > 0).alias("rejected"),
        (count_if(reject["record_no"] == 0) > 0).alias("unreadable"),
    )


def summarize_decoded_records(decoded: DataFrame) -> DataFrame:
    """Compute :class:`IngestResult` outcomes, treating every valid decoded record as accepted."""
    is_valid = isnull("reason")
    record_count = (col("record_no") > 0).cast("int")
    day = when(is_valid, to_date("issued_at"))
    reject = when(~is_valid, struct("record_no"))
    return _aggregate_file_outcomes(decoded, record_count, is_valid, day, reject)


def load_exports(files: DataFrame, output: str, lenient: bool = False) -> Snapshot:
    """Append valid records from new exports to ``records``, and the rest to ``quarantine``."""
    with publishing(files.sparkSession, output) as txn:
        load_plan = IncrementalLoadPlan(txn, files, lenient)
        load_id = when(col("reason").isNull(), txn.version + 1)
        written = txn.append_divided(
            decode_exports(load_plan.files, lenient).withColumn("load", load_id),
            "load",
            {"records": [*RECORD_COLUMNS, "load"], "quarantine": QUARANTINE_COLUMNS},
        )
        outcomes = summarize_decoded_records(written)
        run_concurrently(
            txn.spark,
            lambda: load_plan.record(outcomes),
            lambda: store_warnings(txn, load_plan.findings, export_findings(outcomes)),
        )
    return txn


def publish_quarantine(files: DataFrame, output: str) -> Snapshot:
    """Validate an inbox without loading it, and write all rejected records to ``quarantine``."""
    with publishing(files.sparkSession, output) as txn:
        txn.replace("quarantine", get_rejected_records(decode_exports(files)))
    return txn


def publish_clean_prints(
    print_log: DataFrame, output: str, terms: Terms = STANDING_TERMS
) -> Snapshot:
    """Write the counted prints, without personal data, to ``prints``, partitioned by month."""
    required_fields = [PRINT_LOG[name] for name in (*PRINT_KEYS, "print_status")]
    require_columns(print_log, required_fields, "print log")
    with publishing(print_log.sparkSession, output) as txn:
        txn.replace("prints", get_publishable_prints(print_log, terms), "month")
    return txn
