"""Data quality checks on the log's source exports: missing rows, duplicates and overlaps.

Rows are compared by 128-bit fingerprints, so the wide log is scanned once and never shuffled.
For ten trillion distinct rows, the probability of any collision is below 1e-12.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from kioskledger.functions.hashing import bag_fingerprint, row_fingerprint
from kioskledger.operators.joins import build_lookup
from kioskledger.operators.ordering import with_lag_or_lead
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.schemas import PRINT_DEDUP_KEY
from kioskledger.sources.exports import is_export
from kioskledger.sources.sheets import file_size
from kioskledger.storage.scratch import materialize
from kioskledger.vocabulary import SHEET_HEADERS


def find_serial_gaps(log: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find the ranges of serial numbers missing from each export, starting from 1.

    Serial numbers are packed into 64-bit bitmaps before any shuffle, and very large exports are
    processed in blocks of ``2**block_bits`` numbers.
    """
    row_no = col("row_no")
    word = col("word")
    bits = col("bits")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (row_no % 64).cast("int")
    )
    bitmaps = (
        log.filter(row_no >= 1)
        .groupBy("export_id", (row_no - row_no % 64).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"), F.max(row_no).alias("highest"))
    )
    window_args = {
        "keys": ["export_id"],
        "order": ["word"],
        "block": shiftright(word, block_bits),
    }
    lagged = with_lag_or_lead(bitmaps, "before", "highest", **window_args)

    set_bits = F.filter(sequence(lit(0), lit(63)), lambda pos: getbit(bits, pos) == 1)
    decoded = lagged.withColumn("present", transform(set_bits, lambda pos: word + pos))
    previous = array_prepend("present", coalesce("before", lit(0))).alias("previous")
    adjacent_pairs = decoded.select(
        "export_id", inline(arrays_zip(previous, "present"))
    )
    gap_size = col("present") - col("previous") - 1
    return adjacent_pairs.filter(gap_size > 0).select(
        "export_id",
        (col("previous") + 1).alias("first_missing"),
        (col("present") - 1).alias("last_missing"),
        gap_size.alias("missing"),
    )


def find_resent_exports(log: DataFrame) -> DataFrame:
    """Find exports with exactly the same rows as an earlier one, along with the original's id."""
    exports = (
        log.filter(isnotnull("export_id"))
        .select("export_id", row_fingerprint(*SHEET_HEADERS).alias("row"))
        .groupBy("export_id")
        .agg(count("*").alias("n_rows"), bag_fingerprint(col("row")).alias("content"))
    )
    duplicates = _find_duplicates(exports, "export_id", content=["n_rows", "content"])
    return duplicates.select("export_id", "original_export_id", "n_rows")


def find_duplicate_export_files(files: DataFrame) -> DataFrame:
    """Find byte-identical duplicate exports in the inbox, which would be paid twice."""
    digests = files.filter(is_export(col("path")) & (file_size(files) > 0)).select(
        "file_id",
        "path",
        file_size(files).alias("bytes"),
        sha2("content", 256).alias("digest"),
    )
    duplicates = _find_duplicates(materialize(digests), "file_id", content=["digest"])
    return duplicates.select("file_id", "path", "original_file_id", "bytes")


def _find_duplicates(df: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Return duplicates on the ``content`` columns, treating the smallest key as the original."""
    original_key = f"original_{key}"
    groups = build_lookup(
        df, content, F.min(key).alias(original_key), count("*").alias("copies")
    )
    duplicate_groups = groups.filter(col("copies") > 1)
    return df.join(duplicate_groups, content).filter(col(key) > col(original_key))


def find_overlapping_exports(
    log: DataFrame, threshold: Fraction = Fraction(4, 5), exports_per_task: int = 256
) -> DataFrame:
    """Find all export pairs whose print sets have Jaccard ``similarity`` >= ``threshold``.

    A matching pair must share one of the rarest prints of each export (prefix filtering; Chaudhuri,
    Ganti and Kaushik, 2006), so a very frequent print does not make candidates of all its exports.
    Exact similarity is then computed for each candidate. A large duplicate cluster, where every
    pair belongs in the result, is split across tasks in buckets of ``exports_per_task``.
    """
    memberships = materialize(_build_bundle_memberships(log))
    prefixes = memberships.join(
        _compute_prefix_cutoffs(memberships, threshold), "export_id"
    ).filter(col("holders") <= col("prefix_holders"))
    pair_cols = ["export_a", "size_a", "export_b", "size_b"]
    candidates = (
        _generate_candidate_pairs(prefixes, exports_per_task)
        .filter(
            _meets_threshold(
                least("size_a", "size_b"), greatest("size_a", "size_b"), threshold
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    overlaps = (
        candidates.join(_rename_for_join_side(memberships, "a"), ["export_a", "size_a"])
        .join(
            _rename_for_join_side(memberships, "b"), ["export_b", "bundle"], "left_semi"
        )
        .groupBy(*pair_cols)
        .agg(F.sum("prints").alias("common"))
    )
    intersection_size = col("common")
    union_size = col("size_a") + col("size_b") - intersection_size
    return overlaps.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        "export_a", "export_b", (intersection_size / union_size).alias("similarity")
    )


def _build_bundle_memberships(log: DataFrame) -> DataFrame:
    """Return one row per export and ``bundle``, a group of prints found in the same set of exports.

    Prints unique to one export only count towards its ``size``. Most exports therefore drop out,
    and each export in a duplicate cluster has a single row, however many prints they share.
    """
    fingerprint_cols = ["high", "low"]
    prints = log.select("export_id", row_fingerprint(*PRINT_DEDUP_KEY).alias("print"))
    export_prints = (
        prints.filter(isnotnull("export_id")).select("export_id", "print.*").distinct()
    )
    bundles = (
        export_prints.withColumn("holder", row_fingerprint("export_id"))
        .groupBy(*fingerprint_cols)
        .agg(
            count("*").alias("holders"), bag_fingerprint(col("holder")).alias("held_by")
        )
        .filter(col("holders") > 1)
        .groupBy("holders", "held_by")
        .agg(
            count("*").alias("prints"), F.min(struct(*fingerprint_cols)).alias("bundle")
        )
        .select("bundle.*", "bundle", "holders", "prints")
    )
    sizes = build_lookup(export_prints, ["export_id"], count("*").alias("size"))
    return (
        export_prints.join(bundles, fingerprint_cols)
        .join(sizes, "export_id", "left")
        .drop(*fingerprint_cols)
    )


def _compute_prefix_cutoffs(memberships: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each export's print frequency cutoff, above which too few prints remain to match."""
    histogram = memberships.groupBy("export_id", "size", "holders").agg(
        F.sum("prints").alias("prints")
    )
    frequency_window = Window.partitionBy("export_id").orderBy(desc("holders"))
    cumulative = histogram.withColumn(
        "at_least_as_common", F.sum("prints").over(frequency_window)
    )
    qualifying = cumulative.filter(
        _meets_threshold(col("at_least_as_common"), col("size"), threshold)
    )
    return build_lookup(
        qualifying, ["export_id"], F.max("holders").alias("prefix_holders")
    )


def _generate_candidate_pairs(
    memberships: DataFrame, exports_per_task: int
) -> DataFrame:
    num_buckets = ceil(col("holders") / exports_per_task)
    salted = memberships.withColumn("lot", pmod(xxhash64("export_id"), num_buckets))
    replicated = memberships.withColumn(
        "lot", explode(sequence(lit(0), num_buckets - 1))
    )
    left = repartition_for_explode(_rename_for_join_side(salted, "a"), "bundle", "lot")
    pairs = left.join(_rename_for_join_side(replicated, "b"), ["bundle", "lot"])
    return pairs.filter(col("export_a") < col("export_b"))


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _rename_for_join_side(memberships: DataFrame, side: str) -> DataFrame:
    return memberships.withColumnsRenamed(
        {"export_id": f"export_{side}", "size": f"size_{side}"}
    )
