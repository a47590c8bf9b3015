"""Assign the n-grams of a language model to shards. The layout never affects scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, octet_length, size

from kioskledger.llm.arrays import combine_hashes, distinct, hash_words
from kioskledger.llm.ngrams import (
    END,
    FIRST_WORD,
    START,
    from_lists,
    hash_ngrams,
    to_lists,
    extract_ngrams,
)
from kioskledger.llm.runtime import map_batches, stored, valid_utf8_text

# Number of words that get small token ids. Any further frequent words get them too.
MAX_COMMON_WORDS = 2**19
_MAX_COMMON_CANDIDATES = 2**26


@dataclass(frozen=True)
class ShardLayout:
    """Shard each n-gram by the shortest suffix of its context that is not ``frequent``.

    This co-locates the n-grams of a context unless they would overload one task. In that case
    they are sharded individually, and the totals of those few contexts are shared with every task.

    ``common_words`` holds the hashes of the words that get small token ids, which pack into fewer
    bytes. Any other word uses its hash as its token id.
    """

    order: int
    shards: int
    common_words: np.ndarray
    frequent: np.ndarray

    @cached_property
    def _common_index(self) -> pd.Index:
        return pd.Index(self.common_words)

    @cached_property
    def _frequent_index(self) -> pd.Index:
        return pd.Index(hash_ngrams(self.frequent))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token, and each text's token count including ``END``."""
        hashes, counts = _hash_lowercase_words(texts)
        return (
            extract_ngrams(
                _hashes_to_tokens(hashes, self._common_index), counts, self.order
            ),
            counts + 1,
        )

    def frequent_place(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's column index in ``frequent``, or -1 if absent."""
        return self._frequent_index.get_indexer(keys)

    def shard_of(
        self, ngrams: np.ndarray, spread_by: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each n-gram's shard. If given, ``spread_by`` salts the frequent n-grams."""
        shard_keys = hash_ngrams(ngrams[-2:-1])
        hot_indices = np.flatnonzero(self.frequent_place(shard_keys) >= 0)
        for length in range(2, len(ngrams)):
            shard_keys[hot_indices] = context_keys = hash_ngrams(
                ngrams[-1 - length : -1].take(hot_indices, axis=1)
            )
            hot_indices = hot_indices.compress(self.frequent_place(context_keys) >= 0)
        shard_keys[hot_indices] = hash_ngrams(ngrams.take(hot_indices, axis=1))
        if spread_by is not None:
            hot_indices = hot_indices[self.frequent_place(shard_keys[hot_indices]) >= 0]
            shard_keys[hot_indices] = combine_hashes(
                shard_keys[hot_indices], spread_by[hot_indices]
            )
        return (shard_keys >> 32) * self.shards >> 32


def estimate_num_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Return a shard count giving at most ``shard_bytes`` of text each, and at least one per core."""
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total_bytes or 0) / shard_bytes), num_cores)


def plan_layout(docs: DataFrame, order: int, shards: int) -> ShardLayout:
    """Find the common words and frequent n-grams (heavy hitters) in one pass over all texts.

    Each batch emits the n-grams that exceed a minimum share of its own tokens. An n-gram is
    frequent if its emitted counts exceed that share of all tokens. Any n-gram with twice the
    share, or half a shard's tokens, is guaranteed to be found, and there are at most
    ``1 / min_share`` frequent n-grams of each length.
    """
    min_share = 1 / (4 * shards)

    def count_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        windows = extract_ngrams(*_hash_lowercase_words(batch["text"]), order)
        threshold = min_share * windows.shape[1]
        yield pa.record_batch(
            {"gram": to_lists(windows[:0, :1]), "count": [windows.shape[1]]}
        )
        for length in range(1, order + 1):
            unique_indices, inverse = distinct(hash_ngrams(windows[-length:]))
            counts = np.bincount(inverse)
            is_candidate = counts > (threshold if length > 1 else min(threshold, 1))
            ngrams = to_lists(windows[-length:, unique_indices[is_candidate]])
            yield pa.record_batch({"gram": ngrams, "count": counts[is_candidate]})
            windows = windows.compress((counts > threshold).take(inverse), axis=1)

    texts = docs.select(valid_utf8_text().alias("text"))
    batch_counts = map_batches(
        texts, count_candidates, "gram array<bigint>, count bigint"
    )
    ngram_counts = stored(
        batch_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    total_tokens = ngram_counts.agg(F.max("count")).first()[0] or 0

    is_word = (size("gram") == 1) & (get("gram", 0) != END)
    heavy_hitters = from_lists(
        ngram_counts.where(col("count") > min_share * total_tokens).toArrow()["gram"],
        order,
    )
    is_common = col("count") > total_tokens * min(min_share, 1 / _MAX_COMMON_CANDIDATES)
    ranked_words = ngram_counts.where(is_word & is_common).orderBy(
        desc("count"), "gram"
    )
    (common_words,) = from_lists(
        ranked_words.limit(max(MAX_COMMON_WORDS, heavy_hitters.shape[1])).toArrow()[
            "gram"
        ],
        1,
    )

    frequent = _hashes_to_tokens(heavy_hitters.ravel(), pd.Index(common_words)).reshape(
        heavy_hitters.shape
    )
    start_contexts = np.tril(np.full((order, order), START, np.uint64), -1)
    return ShardLayout(
        order,
        shards,
        common_words,
        np.unique(np.hstack([frequent, start_contexts]), axis=1),
    )


def _hashes_to_tokens(hashes: np.ndarray, common_index: pd.Index) -> np.ndarray:
    ranks = common_index.get_indexer(hashes)
    return np.where(ranks >= 0, (FIRST_WORD + ranks).astype(np.uint64), hashes)


def _hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.ascii_lower(texts))
