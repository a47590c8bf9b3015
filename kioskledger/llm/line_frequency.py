"""Remove boilerplate lines repeated across a host's documents: menus, footers and notices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    get,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from kioskledger.llm.columns import document_key, let, text_or_empty, words
from kioskledger.llm.runtime import stored, with_lookup
from kioskledger.operators.joins import build_lookup


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing frequent lines and flagging depleted documents.

    A line is removed if it appears in more than ``max_documents`` of a host's documents. It is
    also removed if it appears in more than ``max_share`` of them and that count exceeds
    ``always_allowed``. A document is depleted if it retains less than ``min_kept_share`` of its
    words, or has none left.
    """

    max_documents: int = 20
    max_share: float = 0.5
    always_allowed: int = 5
    min_kept_share: float = 0.3


def with_frequent_lines_removed(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text``, ``removed_lines``, ``removed_words`` and ``depleted``.

    Lines are compared by a hash of their lower-cased words, and lines without words are always
    kept. A line counts once per document; rows with the same ``doc_id``, including null, are one
    document. Copies under different ids count separately, so deduplicate first to keep one of
    them. Null hosts are treated as one host. A null or empty text is left unchanged and flagged
    as depleted.

    Only hashes are counted, with partial aggregation before each shuffle, so neither a large host
    nor a very common line causes skew. Texts are shuffled once, if ``clean_text`` is read.
    """
    host_hash = xxhash64(isnull(host_col), host_col)
    join_key = document_key().withField("host", host_hash)
    exploded = docs.select(
        join_key.alias("key"), posexplode(_split_lines()).alias("number", "line")
    )
    normalised = exploded.select("key", "number", words(lower("line")).alias("words"))
    lines = stored(
        normalised.select(
            "key",
            "number",
            col("key.host").alias("host"),
            xxhash64("words").alias("line"),
            size("words").alias("words"),
        )
    ).filter(col("words") > 0)

    frequent_lines = _find_frequent_lines(lines, limits).withColumn(
        "frequent", lit(True)
    )
    flagged_lines = lines.join(frequent_lines, ["host", "line"], "left")
    is_frequent = col("frequent")
    removal_stats = (
        flagged_lines.select("key", "number", "words", "frequent")
        .distinct()
        .groupBy("key")
        .agg(
            sort_array(collect_list(when(is_frequent, col("number")))).alias("numbers"),
            F.sum(when(is_frequent, col("words")).otherwise(0)).alias("removed"),
            F.sum("words").alias("words"),
        )
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        remaining_words = stats["words"] - stats["removed"]
        has_enough_words = (remaining_words > 0) & (
            remaining_words >= limits.min_kept_share * stats["words"]
        )
        clean_text = let(
            _split_lines(), lambda all_lines: _remove_lines(all_lines, stats["numbers"])
        )
        return {
            "clean_text": when(stats["removed"] > 0, clean_text).otherwise(col("text")),
            "removed_lines": coalesce(array_size(stats["numbers"]), lit(0)).cast(
                "bigint"
            ),
            "removed_words": coalesce(stats["removed"], lit(0)),
            "depleted": ~coalesce(has_enough_words, lit(False)),
        }

    return with_lookup(
        docs, join_key, stored(removal_stats).hint("merge"), build_output_columns
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    doc_count = count_distinct(
        col("key.doc_id").isNull(), coalesce("key.doc_id", lit(0))
    )
    host_counts = build_lookup(lines, ["host"], doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    candidates = line_counts.filter(
        col("documents") > min(limits.always_allowed, limits.max_documents)
    )
    threshold = least(
        lit(limits.max_documents), limits.max_share * col("host_documents")
    )
    return (
        candidates.join(host_counts, "host")
        .filter(col("documents") > threshold)
        .select("host", "line")
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Rejoin the lines, omitting those at ``line_numbers``, which must be sorted."""

    def slice_segment(index: Column) -> Column:
        start = coalesce(get(line_numbers, index - 1) + 1, lit(0))
        return F.slice(
            lines, start + 1, coalesce(get(line_numbers, index), size(lines)) - start
        )

    segments = transform(sequence(lit(0), size(line_numbers)), slice_segment)
    return array_join(flatten(segments), "\n")
