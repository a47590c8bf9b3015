"""Fuzzy-match names within Levenshtein distance 2, using blocking to avoid a cross join.

Each name is split into eight segments. Two edits affect at most two segments, so matching names
agree on all the others, up to an offset. Each name is assigned to one bucket per choice of wildcard
segments, which are allowed to differ. If a bucket is oversized on both sides, as when many names
share a long address, its highest-cardinality wildcard segment is split in the same way. This
repeats until the bucket is small or too little text remains to distinguish the names. There are no
false negatives, and long names need only a few extra iterations.

Each bucket row stores the next segment to split as ``open`` and the other wildcard segment, if
any, as ``spare``. Both have a ``text`` and a ``growth``: its length minus that of the candidate's
segment. The fixed text is hashed to 128 bits, stored as ``bucket`` and ``check``.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    struct,
    substr,
    when,
    xxhash64,
)

from kioskledger.operators.joins import build_lookup
from kioskledger.operators.partitioning import repartition_for_explode
from kioskledger.storage.scratch import materialize_as_table

MAX_EDITS = 2
_PARTS = 8
# Edit distance takes quadratic time, so longer segments are split again even in small buckets.
_LONGEST_TO_COMPARE = 64


def near_matches(
    queries: DataFrame, candidates: DataFrame, split_threshold: int = 64
) -> DataFrame:
    """Return all ``query``/``candidate`` pairs within two edits, with ``distance`` in code points.

    Args:
        queries: Single-column DataFrame of names.
        candidates: Single-column DataFrame of names. Pass the larger dataset here.
        split_threshold: A bucket is split further when both sides have more names than this.
    """
    pending = _bucket_by_length(queries, is_query=True).unionByName(
        _bucket_by_length(candidates, is_query=False)
    )
    completed = []
    while True:
        bucketed = materialize_as_table(
            _filter_shared_buckets(
                _split_buckets(repartition_for_explode(pending, "name")),
                split_threshold,
            )
        )
        completed.append(bucketed.filter(~col("again")))
        pending = bucketed.filter("again")
        if pending.isEmpty():
            break

    return _find_pairs_within_distance(reduce(DataFrame.unionByName, completed))


def _find_pairs_within_distance(members: DataFrame) -> DataFrame:
    """Find matches in each bucket, comparing only wildcard segments as the rest is identical."""

    def compute_edit_distance(segment: str) -> Column:
        left = col(f"left.{segment}.text")
        right = col(f"right.{segment}.text")
        distance = nullif(levenshtein(left, right, MAX_EDITS), lit(-1))
        return when(left.eqNullSafe(right), 0).otherwise(distance)

    member = struct("name", "check", "open", "spare")
    queries = members.filter("is_query").select("bucket", member.alias("left"))
    candidates = members.filter(~col("is_query")).select(
        "bucket", member.alias("right")
    )
    return (
        _join_buckets(queries, candidates)
        .withColumn(
            "edits", compute_edit_distance("open") + compute_edit_distance("spare")
        )
        .filter((col("left.check") == col("right.check")) & (col("edits") <= MAX_EDITS))
        .groupBy(col("left.name").alias("query"), col("right.name").alias("candidate"))
        .agg(F.min("edits").alias("distance"))
    )


def _join_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join. Spark's size estimates miss that each name explodes into hundreds of
    # buckets, so it would otherwise choose a broadcast join.
    return left.join(right.hint("merge"), "bucket")


def _make_segment(text: Column, length_delta: Column) -> Column:
    return struct(text.alias("text"), length_delta.alias("growth"))


def _bucket_by_length(names: DataFrame, is_query: bool) -> DataFrame:
    """Assign initial buckets: a candidate's own length, or every length a query could match."""
    max_delta = MAX_EDITS if is_query else 0
    exploded = names.toDF("name").withColumn(
        "growth", explode(lit([*range(-max_delta, max_delta + 1)]))
    )
    full_segment = _make_segment(col("name"), col("growth"))
    return exploded.select(
        "name",
        lit(is_query).alias("is_query"),
        (length("name") - col("growth")).alias("bucket"),
        lit(0).alias("check"),
        full_segment.alias("open"),
        when(lit(False), full_segment).alias("spare"),
    ).filter(col("bucket") >= 0)


def _edit_segment_combinations(length_deltas: tuple[int, ...]) -> Column:
    """Return an array of every choice of one or two wildcard segments.

    Each pair appears once per value in ``length_deltas``, which applies to its first segment. A
    single segment is encoded as a pair whose second element is the empty segment past the end.
    """
    singles = [(index, _PARTS, "int(null)") for index in range(_PARTS)]
    pairs = [
        (*indices, delta)
        for indices in combinations(range(_PARTS), 2)
        for delta in length_deltas
    ]
    struct_exprs = (
        f"({first} AS first, {second} AS second, {delta} AS first_growth)"
        for first, second, delta in singles + pairs
    )
    return expr(f"array({', '.join(struct_exprs)})")


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign rows to sub-buckets by splitting ``open`` at the candidate's segment boundaries."""
    segment_choices = (
        when(col("spare").isNotNull(), _edit_segment_combinations(()))
        .when(col("is_query"), _edit_segment_combinations((-1, 0, 1)))
        .otherwise(_edit_segment_combinations((0,)))
    )
    text = col("open.text")
    length_delta = col("open.growth")
    is_pair = col("second") < _PARTS
    first_delta = coalesce("first_growth", length_delta)

    def get_offset(segment_index: Column) -> Column:
        fraction = least(segment_index, lit(_PARTS)) / _PARTS
        return floor(fraction * (col("length") - length_delta)).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    first_span = get_offset(col("first")), get_offset(col("first") + 1) + first_delta
    second_span = (
        get_offset(col("second")) + first_delta,
        get_offset(col("second") + 1) + length_delta,
    )
    fixed_segments = [
        F.left(text, first_span[0]),
        slice_text(first_span[1], second_span[0]),
        substr(text, second_span[1] + 1),
    ]
    second_segment = when(
        is_pair, _make_segment(slice_text(*second_span), length_delta - first_delta)
    )
    return (
        members.withColumn("length", length(text))
        .select("*", inline(segment_choices))
        .filter(F.abs(length_delta - first_delta) <= 1)
        .filter((first_span[0] <= first_span[1]) & (second_span[0] <= second_span[1]))
        .select(
            "name",
            "is_query",
            xxhash64("bucket", "first", "second", *fixed_segments).alias("bucket"),
            xxhash64(*fixed_segments, "bucket", "check").alias("check"),
            _make_segment(slice_text(*first_span), first_delta).alias("open"),
            second_segment.otherwise(col("spare")).alias("spare"),
        )
    )


def _filter_shared_buckets(members: DataFrame, split_threshold: int) -> DataFrame:
    """Keep rows in buckets with both queries and candidates; ``again`` flags those to split."""
    is_query = col("is_query")

    def get_candidate_length(segment: str) -> Column:
        return coalesce(when(~is_query, length(f"{segment}.text")), lit(0))

    def estimate_cardinality(segment: str) -> Column:
        return approx_count_distinct(
            when(get_candidate_length(segment) > 1, col(f"{segment}.text")), rsd=0.3
        )

    def is_too_long(segment: str) -> Column:
        return F.max(get_candidate_length(segment)) > _LONGEST_TO_COMPARE

    smaller_side_count = least(count_if(is_query), count_if(~is_query))
    is_oversized = (smaller_side_count > split_threshold) & (
        greatest(estimate_cardinality("open"), estimate_cardinality("spare")) > 1
    )
    should_swap = when(
        is_oversized, estimate_cardinality("spare") > estimate_cardinality("open")
    ).otherwise(is_too_long("spare"))
    bucket_flags = build_lookup(
        members,
        ["bucket"],
        (smaller_side_count > 0).alias("shared"),
        (is_oversized | is_too_long("open") | is_too_long("spare")).alias("again"),
        should_swap.alias("swap"),
    )
    return _join_buckets(members, bucket_flags.filter("shared")).select(
        "name",
        "is_query",
        "bucket",
        "check",
        "again",
        when(col("swap"), col("spare")).otherwise(col("open")).alias("open"),
        when(col("swap"), col("open")).otherwise(col("spare")).alias("spare"),
    )
