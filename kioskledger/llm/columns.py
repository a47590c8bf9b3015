"""Native column expressions for text and arrays. None uses a UDF or is quadratic in text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANDOM_BITS = 63
_UTF32_BOM = b"\x00\x00\xfe\xff"
_PREFIX_SUM_BLOCK_SIZE = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Exact duplicates share it."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("content")
    )


def seeded_random(seed: int, *values: Column | str) -> Column:
    """Return a deterministic pseudorandom integer of ``RANDOM_BITS`` bits."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 64 - RANDOM_BITS)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return size(words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an integer array."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty integer array.

    Appending to an array copies it, so sums are computed within blocks and then across blocks.
    """

    def prefix_sums(values: Column) -> Column:
        zero = array(lit(0)).cast("array<bigint>")
        return aggregate(
            values, zero, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda i: prefix_sums(F.slice(values, i, _PREFIX_SUM_BLOCK_SIZE))
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return transform(
            F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE), lambda x: offset + x
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(transform(blocks, lambda block: element_at(block, -1)))
        return flatten(zip_with(blocks, F.slice(offsets, 1, size(blocks)), add_offset))

    return let(let(numbers, scan_blocks), merge_blocks)


def split_into_runs(
    items: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into subarrays wherever ``is_boundary(previous, current)`` is true."""

    def split(items: Column) -> Column:
        def index_if_start(item: Column, index: Column) -> Column:
            return when((index == 0) | is_boundary(get(items, index - 1), item), index)

        def slice_runs(starts: Column) -> Column:
            def slice_run(start: Column, run_index: Column) -> Column:
                end = coalesce(get(starts, run_index + 1), size(items))
                return F.slice(items, start + 1, end - start)

            return transform(starts, slice_run)

        return let(F.filter(transform(items, index_if_start), isnotnull), slice_runs)

    return let(items, split)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open code point range ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans and return them sorted.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[0], bounds[1]

        def has_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
        merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
        return zip_with(merged_starts, merged_ends, span)

    bounds = let(spans, lambda s: array(sort_array(s["start"]), sort_array(s["end"])))
    return let(bounds, merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace sorted, disjoint spans with ``replacement``. A null ``spans`` array is a no-op."""

    def replace(spans: Column) -> Column:
        def join_segments(utf32_bytes: Column) -> Column:
            def get_segment_before(index: Column) -> Column:
                start = 4 * coalesce(get(spans, index - 1)["end"], lit(0))
                end = coalesce(4 * get(spans, index)["start"], length(utf32_bytes))
                segment = substring(utf32_bytes, start + 1, end - start)
                return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

            segments = transform(sequence(lit(0), size(spans)), get_segment_before)
            return array_join(segments, replacement)

        # Use fixed-width UTF-32: in UTF-8, locating each span requires a scan from the start.
        rewritten = let(encode(text, "UTF-32"), join_segments)
        return when(array_size(spans) > 0, rewritten).otherwise(text)

    return let(spans, replace)
