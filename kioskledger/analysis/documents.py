"""Trace individual documents through the log and sample prints for auditing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kioskledger.functions.dates import month_of, seconds_between
from kioskledger.functions.hashing import row_hash
from kioskledger.operators.cleaning import has_document_number
from kioskledger.operators.counts import sum_earnings, with_rates
from kioskledger.operators.joins import broadcast_if_small, build_lookup
from kioskledger.schemas import MACHINE_KEY, PRINT_DEDUP_KEY
from kioskledger.storage.scratch import materialize


def find_reprinted_documents(prints: DataFrame, rates: DataFrame) -> DataFrame:
    """Find documents that earned commission more than once. Duplicate rows count as one print.

    Nearly all documents are printed once. These are filtered out by comparing their min and max
    row hashes, so full rows are shuffled only for reprinted documents.
    """
    doc_prints = prints.filter(has_document_number()).select(*PRINT_DEDUP_KEY)
    print_hash = row_hash(*PRINT_DEDUP_KEY)
    reprint_flags = build_lookup(
        doc_prints,
        ["doc_number"],
        (F.min(print_hash) != F.max(print_hash)).alias("varied"),
    )
    reprinted = broadcast_if_small(materialize(reprint_flags.filter("varied")))
    distinct_prints = doc_prints.join(reprinted, "doc_number", "left_semi").distinct()
    return (
        with_rates(distinct_prints, rates)
        .groupBy("doc_number")
        .agg(
            count("*").alias("prints"),
            count_distinct(*MACHINE_KEY).alias("machines"),
            F.min("issued_at").alias("first_at"),
            F.max("issued_at").alias("last_at"),
            sum_earnings(lit(1)).alias("commission"),
        )
    )


def _explode_day_with_offset(offset: int) -> Column:
    return explode(array("day", date_add("day", offset)))


def match_cancellations_to_reprints(attempts: DataFrame) -> DataFrame:
    """Match each cancellation to the machine's next print of that document within 24 hours.

    This is a sort-based as-of join partitioned by document and day, which avoids both a self-join
    and a single-task sort for documents with many attempts. Only successful prints on the day of a
    cancellation or the next day are kept, and each is a candidate for its own and the previous day.
    """
    doc_key = [*MACHINE_KEY, "doc_number"]
    doc_attempts = attempts.filter(has_document_number()).select(
        *doc_key, "day", "issued_at", "cancelled"
    )
    cancellations = materialize(doc_attempts.filter("cancelled").distinct())
    candidate_keys = cancellations.select(
        *doc_key, _explode_day_with_offset(1).alias("day")
    ).distinct()
    candidate_reprints = (
        doc_attempts.filter(~col("cancelled"))
        .join(candidate_keys, candidate_keys.columns, "left_semi")
        .withColumn("day", _explode_day_with_offset(-1))
        .distinct()
    )
    # Sort latest first, with cancellations first on ties, so only strictly later prints match.
    lookahead_window = (
        Window.partitionBy(*doc_key, "day")
        .orderBy(desc("issued_at"), desc("cancelled"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_success = F.min(when(~col("cancelled"), col("issued_at"))).over(
        lookahead_window
    )
    within_tolerance = col("next_success") <= col("issued_at") + timedelta(hours=24)
    reprinted_at = when(within_tolerance, col("next_success"))
    return (
        cancellations.unionByName(candidate_reprints)
        .withColumn("next_success", next_success)
        .filter("cancelled")
        .select(
            *doc_key,
            col("issued_at").alias("cancelled_at"),
            reprinted_at.alias("reprinted_at"),
            seconds_between(col("issued_at"), reprinted_at).alias("wait_seconds"),
        )
    )


def sample_prints_for_audit(
    prints: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample prints uniformly without replacement, stratified by machine and month.

    Each print gets an exponentially distributed sort key derived from its row hash, and the
    smallest keys are selected, so the sample is deterministic for a given seed. Duplicate rows are
    sampled individually using order statistics: among ``n`` copies, the smallest key has mean 1/n,
    the next adds 1/(n-1), and so on (Rényi, 1953). At most ``sample_size`` copies are exploded.
    """
    stratum_key = [*MACHINE_KEY, "month"]
    sample_cols = ["export_id", "row_no", "doc_type", "issued_at"]
    row_counts = (
        prints.groupBy(*MACHINE_KEY, *sample_cols)
        .agg(count("*").alias("copies"))
        .withColumn("month", month_of("issued_at"))
    )
    populations = row_counts.groupBy(*stratum_key).agg(
        F.sum("copies").alias("population")
    )

    def add_exponential_spacing(acc: Column, copy_no: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("lot", copy_no), 11) + 1) / float(2**53)
        return acc - log(uniform) / (col("copies") - copy_no + 1)

    candidates = (
        row_counts.withColumn("lot", row_hash(*MACHINE_KEY, *sample_cols, seed=seed))
        .withColumn(
            "copy", explode(sequence(lit(1), least("copies", lit(sample_size))))
        )
        .withColumn(
            "wait",
            aggregate(sequence(lit(1), "copy"), lit(0.0), add_exponential_spacing),
        )
    )
    # Filtering on the rank lets Spark apply a per-task top-k before the window's shuffle.
    draw_no = row_number().over(
        Window.partitionBy(*stratum_key).orderBy("wait", *sample_cols)
    )
    sampled = candidates.withColumn("draw_no", draw_no).filter(
        col("draw_no") <= sample_size
    )
    return sampled.join(populations, stratum_key).select(
        *stratum_key, "draw_no", "population", *sample_cols
    )
