"""Deduplicate passages using content-defined chunking, keeping the earliest occurrence.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima.
A boundary depends only on the few bytes around it, so a passage yields the same chunks wherever it
appears, and an insertion affects only the adjacent chunks. Runs of whitespace are collapsed to a
single space, so passages match even if their line breaks differ.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
)

from kioskledger.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    combine_hashes,
    hash_strings,
    is_white_space,
    to_list_array,
    group_indices,
    positions_in_group,
)
from kioskledger.llm.columns import document_key, merge_spans, replace_spans, total
from kioskledger.llm.runtime import apply_text_udf, stored, with_lookup
from kioskledger.operators.joins import build_lookup

# Each step shifts the hash by one bit, so a 16-bit hash has a 16-byte window.
GEAR_BITS = 16
GEAR_TABLE = combine_hashes(np.uint64(0), np.arange(256)).astype(np.uint16)
_NO_BOUNDARY_HASH = np.uint16(2**GEAR_BITS - 1)
_SPACE = np.uint8(0x20)
_CHUNKS_SCHEMA = "array<struct<digest: bigint, start: int, end: int, again: boolean>>"


def with_repeats_removed(
    docs: DataFrame, radius: int = 16, min_chars: int = 170, across_only: bool = False
) -> DataFrame:
    """Add ``clean_text``, the ``removed_spans`` of the original text, and ``removed_chars``.

    The first chunk with each digest, by ``doc_id`` and then position, is kept; the others are
    duplicates. A contiguous run of duplicates is removed if it spans at least ``min_chars``, which
    by default catches 50-word passages but not stock phrases. Chunks average twice ``radius`` bytes,
    and about one chunk remains at each end of a removed passage. With ``across_only``, repetition
    confined to one text is kept, so that a downstream filter can still flag it as low quality.

    Null ids sort last. Duplicate rows are not deduplicated against each other, and get the same
    result. Null or empty text is unchanged. A task needs about 20 bytes of memory per byte of its
    longest text. Every text is shuffled once, regardless of corpus size.
    """
    chunks_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: split_into_chunks(texts, radius),
        _CHUNKS_SCHEMA,
    )
    chunked_docs = stored(
        docs.select(document_key().alias("key"), chunks_col.alias("chunks"))
    )
    chunks = chunked_docs.select("key.*", inline("chunks"))

    rank = coalesce(col("doc_id"), lit(np.iinfo(np.int64).max))
    digest_stats = build_lookup(
        chunks, ["digest"], F.min(rank).alias("owner"), count("*").alias("chunks")
    )
    shared_chunks = chunks.join(digest_stats.where(col("chunks") > 1), "digest")
    duplicates = shared_chunks.where(
        (rank > col("owner")) | (col("again") & (not across_only))
    )
    merged_spans = merge_spans(collect_set(struct("start", "end")))
    duplicate_spans = duplicates.groupBy(struct("doc_id", "content").alias("key")).agg(
        F.filter(merged_spans, lambda span: _span_length(span) >= min_chars).alias(
            "spans"
        )
    )

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        spans = coalesce(lookup_row["spans"], array())
        return {
            "clean_text": replace_spans(col("text"), spans, ""),
            "removed_spans": spans,
            "removed_chars": total(transform(spans, _span_length)),
        }

    span_lookup = stored(duplicate_spans.where(size("spans") > 0)).hint("merge")
    return with_lookup(docs, document_key(), span_lookup, build_output_columns)


def _span_length(span: Column) -> Column:
    return span["end"] - span["start"]


def split_into_chunks(texts: pa.Array, radius: int) -> pa.ListArray:
    """Split each text into chunks with a 64-bit ``digest``, ``start``, ``end`` and ``again`` flag.

    ``again`` marks a chunk that already occurred in the same text. Candidate boundaries fall after
    ASCII whitespace, or before a character of three or more bytes to support scripts without spaces.
    A candidate is selected if its hash is lower than that of all others within ``radius``.
    """
    padding = "\0" * (GEAR_BITS + radius)
    raw, raw_offsets = to_byte_buffer(
        pc.binary_join_element_wise(padding, texts.cast(pa.string()), "")
    )
    data, dropped = _collapse_whitespace(raw)
    offsets = raw_offsets - np.searchsorted(dropped, raw_offsets)
    text_starts = offsets[:-1] + len(padding)

    is_candidate = (data[:-1] == _SPACE) | (data[1:] >= 0xE0)
    # The batch's last text has no candidate boundary at its end, so the others must not have one.
    is_candidate[offsets[1:-1] - 1] = False
    hashes = np.where(is_candidate, gear_hashes(data)[:-1], _NO_BOUNDARY_HASH)
    boundaries = _sorted_unique(_local_minima(hashes, radius) + 1, text_starts, offsets)
    boundaries = _split_oversized_chunks(
        boundaries, np.flatnonzero(is_candidate) + 1, every=4 * radius
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_text = boundaries[:-1] >= text_starts[text_indices]
    text_indices = text_indices[in_text]
    digests = hash_strings(from_byte_buffer(data, boundaries))[in_text]

    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    gaps = dropped - np.arange(len(dropped))

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        dropped_counts = np.searchsorted(gaps, byte_offsets, side="right")
        return (
            byte_offsets + dropped_counts - np.searchsorted(continuations, byte_offsets)
        )

    char_offsets = to_char_offsets(boundaries)
    base_offsets = to_char_offsets(text_starts)[text_indices]
    fields = {
        "digest": digests.view(np.int64),
        "start": (char_offsets[:-1][in_text] - base_offsets).astype(np.int32),
        "end": (char_offsets[1:][in_text] - base_offsets).astype(np.int32),
        "again": pd.Index(combine_hashes(digests, text_indices)).duplicated(),
    }
    chunks = pa.record_batch(fields).to_struct_array()
    return to_list_array(chunks, np.bincount(text_indices, minlength=len(texts)))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, by window doubling."""
    hashes, window = GEAR_TABLE.take(data), 1
    while window < GEAR_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _collapse_whitespace(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each whitespace run to one space. Return the bytes and the dropped indices."""
    whitespace_mask = is_white_space(data)
    dropped = np.flatnonzero(whitespace_mask[1:] & whitespace_mask[:-1]) + 1
    return np.delete(np.where(whitespace_mask, _SPACE, data), dropped), dropped


def _local_minima(values: np.ndarray, radius: int) -> np.ndarray:
    rolling_min = np.pad(values, radius, constant_values=_NO_BOUNDARY_HASH)
    window = 1
    while window < radius:
        step = min(window, radius - window)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window = window + step
    return np.flatnonzero(
        values < np.minimum(rolling_min[: len(values)], rolling_min[radius + 1 :])
    )


def _split_oversized_chunks(
    boundaries: np.ndarray, candidates: np.ndarray, every: int
) -> np.ndarray:
    """Split chunks of at least twice ``every`` bytes, as periodic text has no strict hash minima."""
    split_counts = np.maximum(np.diff(boundaries) // every - 1, 0)
    chunk_indices = group_indices(split_counts)
    min_offsets = boundaries[chunk_indices] + every * (
        positions_in_group(split_counts) + 1
    )
    splits = np.append(candidates, boundaries[-1])[
        np.searchsorted(candidates, min_offsets)
    ]
    return _sorted_unique(boundaries, np.minimum(splits, boundaries[chunk_indices + 1]))


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    ordered = np.sort(np.concatenate(arrays), kind="stable")
    return ordered[np.diff(ordered, prepend=-1) > 0]
