"""Report non-fatal data quality issues that affect payment amounts."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    struct,
    to_json,
    when,
)

from kioskledger.operators.counts import find_unrated_types
from kioskledger.operators.deployment import find_malformed_dates, filter_by_category
from kioskledger.storage.store import Draft
from kioskledger.terms import Contract

logger = logging.getLogger(__name__)


def findings(
    df: DataFrame, kind: str | Column, subject_col: str, *detail_cols: str
) -> DataFrame:
    """Project rows to the ``warnings`` schema: ``kind``, ``subject`` and a JSON ``detail``."""
    return df.select(
        lit(kind).alias("kind"),
        col(subject_col).cast("string").alias("subject"),
        to_json(struct(*detail_cols)).alias("detail"),
    )


def settlement_findings(counts: DataFrame, contract: Contract) -> DataFrame:
    """Return warnings for unrated document types, malformed site dates and unregistered sites."""
    category = contract.terms.category
    unrated_types = find_unrated_types(counts, contract.rates)
    malformed_dates = find_malformed_dates(contract.registry, category)
    site_counts = counts.groupBy("location").agg(F.sum("prints").alias("prints"))
    unregistered_sites = site_counts.join(
        filter_by_category(contract.registry, category), "location", "left_anti"
    )
    return (
        findings(
            unrated_types, "unrated_type", "doc_type", "prints", "first_day", "last_day"
        )
        .union(
            findings(
                malformed_dates,
                "malformed_date",
                "location",
                "deploy_raw",
                "remove_raw",
            )
        )
        .union(
            findings(unregistered_sites, "unregistered_location", "location", "prints")
        )
    )


def export_findings(outcomes: DataFrame) -> DataFrame:
    """Return warnings for unreadable exports, rejected records and missing billing columns."""
    kinds = array(
        when(col("unreadable"), "unreadable_export"),
        when(col("rejected") > 0, "rejected_records"),
        when(col("lacking") != "", "missing_column"),
    )
    issues = outcomes.withColumn("fault", explode(array_compact(kinds)))
    return findings(
        issues, col("fault"), "path", "file_id", "taken", "rejected", "lacking"
    )


def store_warnings(txn: Draft, *warning_dfs: DataFrame) -> None:
    """Write findings to ``warnings``, record counts by kind in the notes, and log each kind."""
    stored = txn.replace("warnings", reduce(lambda a, b: a.union(b), warning_dfs))
    kind_stats = sorted(
        stored.groupBy("kind").agg(F.count("*"), F.min("subject")).collect()
    )
    txn.notes["warnings"] = {kind: count for kind, count, _ in kind_stats}
    for kind, count, example in kind_stats:
        logger.warning(
            "%d finding(s) of kind %s, such as %r; see warnings", count, kind, example
        )
