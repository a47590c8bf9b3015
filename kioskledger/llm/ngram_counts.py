"""Count all n-grams in a corpus, pre-aggregating per batch and then merging per shard."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kioskledger.llm.arrays import distinct, single_row_table, to_struct_list
from kioskledger.llm.ngram_layout import ShardLayout
from kioskledger.llm.ngrams import FIRST_WORD, hash_ngrams
from kioskledger.llm.pages import (
    PAGE_SCHEMA,
    PageShuffler,
    pack,
    read_topic_rows,
    unpack_pages,
)
from kioskledger.llm.runtime import map_batches, materialize_bucketed, valid_utf8_text

_COUNTS_SCHEMA = """
    shard int, order int, ngrams binary,
    tallies array<struct<context: bigint, times: bigint, ngrams: bigint, tokens: bigint>>,
    notable array<struct<key: bigint, count: bigint>>
"""


def count_ngrams(
    docs: DataFrame, layout: ShardLayout, num_buckets: int, tallied: int
) -> DataFrame:
    """Materialize one row of packed ``ngrams`` per ``shard`` and ``order``, bucketed by shard.

    Each row also has the statistics that a model needs outside the shard. ``tallies`` aggregates
    its n-grams by count (``times``, capped at ``tallied``) and by frequent ``context`` index (-1
    if not frequent). ``notable`` holds the counts of frequent n-grams and common words.
    """
    counter = _NgramCounter(layout, PageShuffler(layout.shards), tallied)
    pages = map_batches(
        docs.select(valid_utf8_text().alias("text")), counter.count_batch, PAGE_SCHEMA
    )
    by_shard = (
        counter.post.deliver(pages).repartition(num_buckets, "shard").groupBy("shard")
    )
    counts = by_shard.applyInArrow(
        lambda pages: counter.count_shard(pages), _COUNTS_SCHEMA
    )
    return materialize_bucketed(counts, num_buckets, "shard")


def unpack_ngrams(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a stored row's n-grams and their counts."""
    rows = unpack_pages(packed)
    for low_bits in _sort_keys(rows[:-1]):
        np.cumsum(low_bits, dtype=np.uint16, out=low_bits)
    return rows[:-1], rows[-1].view(np.int64)


def pack_ngrams(ngrams: np.ndarray, counts: np.ndarray) -> bytes:
    """Sort the n-grams, delta-encode their sort keys and pack them with their counts."""
    sort_order = np.lexsort([key.copy() for key in _sort_keys(ngrams)])
    sorted_ngrams = ngrams.take(sort_order, axis=1)
    for low_bits in _sort_keys(sorted_ngrams):
        low_bits[1:] = np.diff(low_bits)
    return pack([*sorted_ngrams, counts.take(sort_order)])


def _sort_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return views of the low 16 bits of two tokens. The second-to-last is the primary sort key."""
    tokens = ngrams[-3:-1] if len(ngrams) > 2 else ngrams[::-1]
    return [row.view("<u2")[::4] for row in tokens]


def _aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    unique_indices, inverse = distinct(hash_ngrams(ngrams))
    return ngrams.take(unique_indices, axis=1), np.bincount(inverse, counts).astype(
        np.int64, copy=False
    )


@dataclass(frozen=True)
class _NgramCounter:
    """Count n-grams, deriving lower-order counts by summing higher-order n-grams by suffix.

    Unless a lower-order n-gram has a frequent context, all n-grams that end with it are in its own
    shard. Batches therefore emit lower-order counts only for frequent contexts, and each shard
    derives the rest locally.
    """

    layout: ShardLayout
    post: PageShuffler
    tallied: int

    def count_batch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ngrams, counts = _aggregate_counts(self.layout.windows(batch["text"])[0], None)
        yield self._send(ngrams, counts)
        for suffix_start in range(1, len(ngrams)):
            indices = np.flatnonzero(self._has_frequent_context(ngrams[suffix_start:]))
            yield self._send(
                *_aggregate_counts(
                    ngrams[suffix_start:].take(indices, axis=1), counts.take(indices)
                )
            )

    def count_shard(self, pages: pa.Table) -> pa.Table:
        tables = []
        local_counts = np.empty((self.layout.order + 1, 0), np.uint64)
        for order in range(self.layout.order, 0, -1):
            partial_counts = read_topic_rows(pages, order, order + 1)
            partial_counts = (
                np.hstack([partial_counts, local_counts])
                if local_counts.size
                else partial_counts
            )
            ngrams, counts = _aggregate_counts(partial_counts[:-1], partial_counts[-1])
            tables.append(self._row(pages["shard"][0].as_py(), ngrams, counts))
            is_local = ~self._has_frequent_context(ngrams[1:])
            local_counts = np.array(
                [
                    row.compress(is_local)
                    for row in (*ngrams[1:], counts.view(np.uint64))
                ]
            )
        return pa.concat_tables(tables)

    def _send(self, ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return self.post.send(
            len(ngrams), self.layout.shard_of(ngrams), [*ngrams, counts]
        )

    def _has_frequent_context(self, ngrams: np.ndarray) -> np.ndarray:
        return self.layout.frequent_place(hash_ngrams(ngrams[:-1])) >= 0

    def _row(self, shard: int, ngrams: np.ndarray, counts: np.ndarray) -> pa.Table:
        layout = self.layout
        bins_per_context = self.tallied + 1
        context_ids = layout.frequent_place(hash_ngrams(ngrams[:-1]))
        bin_ids = (context_ids + 1) * bins_per_context + np.minimum(
            counts, self.tallied
        )
        ngram_totals = np.bincount(bin_ids)
        token_totals = np.bincount(bin_ids, counts).astype(np.int64)
        nonempty_bins = np.flatnonzero(ngram_totals)
        bin_keys = {
            "context": nonempty_bins // bins_per_context - 1,
            "times": nonempty_bins % bins_per_context,
        }

        candidates = np.flatnonzero(context_ids >= 0)
        keys = hash_ngrams(ngrams.take(candidates, axis=1))
        is_common = (len(ngrams) == 1) & (
            ngrams[-1, candidates] < FIRST_WORD + len(layout.common_words)
        )
        is_notable = is_common | (layout.frequent_place(keys) >= 0)
        return single_row_table(
            shard=np.int32(shard),
            order=np.int32(len(ngrams)),
            ngrams=pack_ngrams(ngrams, counts),
            tallies=to_struct_list(
                **bin_keys,
                ngrams=ngram_totals[nonempty_bins],
                tokens=token_totals[nonempty_bins]
            ),
            notable=to_struct_list(
                key=keys[is_notable].view(np.int64),
                count=counts[candidates[is_notable]],
            ),
        )
