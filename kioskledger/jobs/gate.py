"""Validate settlement input, and fail the job on issues that could make an amount incorrect."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from kioskledger.jobs.ingest import IngestResult
from kioskledger.operators.counts import find_unrated_types
from kioskledger.operators.deployment import filter_by_category, with_parsed_dates
from kioskledger.storage.store import Snapshot, publishing
from kioskledger.terms import Contract

logger = logging.getLogger(__name__)

# These issues can make an amount incorrect, not just unexpected.
FATAL_ISSUES = ("bad_registry", "unreadable_export", "missing_column", "bad_date")
_VALIDATION_FOLDER = "gate"


class InputError(ValueError):
    """Raised when the input has one of the ``FATAL_ISSUES``."""


def find_input_issues(
    ingest_result: IngestResult, skipped_documents: DataFrame, contract: Contract
) -> DataFrame:
    """Return one row per ``issue`` and ``subject``, with affected ``records`` and a ``fatal`` flag.

    The subject is a file ID (with its ``path``), a location or a document type. Locations and
    document types are reported only if they have counted prints, since they cannot affect payment
    otherwise.
    """
    null_count = lit(None).cast("bigint")
    registry = with_parsed_dates(
        filter_by_category(contract.registry, contract.terms.category)
    )
    site_counts = ingest_result.counts.groupBy("location").agg(
        F.sum("prints").alias("prints")
    )
    sites = site_counts.join(
        registry.select("location", "bad_date"), "location", "left"
    )
    issue_dfs = [
        _build_issue_rows(
            skipped_documents, "version_id", bad_registry=(lit(True), null_count)
        ),
        _build_issue_rows(
            ingest_result.outcomes,
            "file_id",
            unreadable_export=(col("unreadable"), null_count),
            missing_column=(col("lacking") != "", col("records")),
            bad_records=(col("rejected") > 0, col("rejected")),
        ),
        _build_issue_rows(
            sites,
            "location",
            unregistered=(isnull("bad_date"), col("prints")),
            bad_date=(col("bad_date"), col("prints")),
        ),
        _build_issue_rows(
            find_unrated_types(ingest_result.counts, contract.rates),
            "doc_type",
            unrated=(lit(True), col("prints")),
        ),
    ]
    return reduce(lambda a, b: a.union(b), issue_dfs)


def enforce_quality_gate(issues: DataFrame, output: str) -> None:
    """Store and log the issues, and raise :class:`InputError` if any is fatal.

    Issues are committed in a separate transaction so they remain readable if the settlement fails.
    """
    with publishing(issues.sparkSession, f"{output}/{_VALIDATION_FOLDER}") as txn:
        issue_counts = dict(
            txn.replace("findings", issues).groupBy("issue").count().collect()
        )
        fatal_issues = sorted(issue_counts.keys() & FATAL_ISSUES)
        txn.notes = {"issues": issue_counts, "passed": not fatal_issues}
    for issue, count in sorted(issue_counts.items()):
        level = logging.ERROR if issue in fatal_issues else logging.WARNING
        logger.log(level, "the gate found %d case(s) of %s", count, issue)
    if fatal_issues:
        raise InputError(
            f"nothing published: {fatal_issues}; see {txn.folders('findings')[0]}"
        )


def read_validation_report(spark: SparkSession, output: str) -> Snapshot:
    """Return a snapshot of the last strict run's ``findings``, with ``passed`` in its notes."""
    return Snapshot(spark, f"{output}/{_VALIDATION_FOLDER}")


def _build_issue_rows(
    df: DataFrame, subject_col: str, **checks: tuple[Column, Column]
) -> DataFrame:
    """Emit one row per detected issue, given checks as ``issue=(condition, record_count)``."""
    issue_structs = [
        when(
            condition, struct(lit(issue).alias("issue"), record_count.alias("records"))
        )
        for issue, (condition, record_count) in checks.items()
    ]
    path = col("path") if "path" in df.columns else lit(None).cast("string")
    return df.withColumn("fault", explode(array_compact(array(*issue_structs)))).select(
        "fault.issue",
        col(subject_col).cast("string").alias("subject"),
        "fault.records",
        col("fault.issue").isin(*FATAL_ISSUES).alias("fatal"),
        path.alias("path"),
    )
