"""Score texts with a Katz model that is too large for a single machine.

Each token is shuffled with its context to the shard for that n-gram. On a hit, the shard adds the
n-gram's log-probability to the document's score. On a miss, it adds the context's backoff weight
and forwards the token with a shorter context. The model tables stay in place.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    nvl2,
    sequence,
    xxhash64,
)

from kioskledger.llm.arrays import combine_hashes, find, group_offsets
from kioskledger.llm.katz_model import (
    LOG_UNIT,
    SHARD_BYTES,
    Estimates,
    KatzModel,
    Shard,
    compute_totals_and_backoff_mass,
    unpack_log_weights,
)
from kioskledger.llm.ngram_layout import estimate_num_shards
from kioskledger.llm.ngrams import hash_ngrams
from kioskledger.llm.pages import (
    PAGE_SCHEMA,
    PageShuffler,
    cogroup_by_shard,
    pack,
    read_topic_rows,
    pages_to_table,
)
from kioskledger.llm.runtime import map_batches, stored, valid_utf8_text, with_lookup
from kioskledger.operators.joins import broadcast_if_small

PSEUDOCOUNT = 0.5
# Topic for per-document partial sums. Topics 1 and above carry n-grams of that order.
_SUMS_TAG = 0
_SUM_COLUMNS = ("n_tokens", "n_known", "base_cost", "cost")
_NULL_ID_SENTINEL = -(2**63)


def score_texts(
    docs: DataFrame, model: KatzModel, shard_bytes: int = 2 * SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` the in-vocabulary tokens.
    ``base_score`` is a baseline from a unigram model with ``PSEUDOCOUNT`` added to each count.

    Null or empty text is scored as just an end token. Rows are scored independently, even with
    duplicate or null ids. Other columns are ignored. A task scores about ``shard_bytes`` of text at
    a time, so shards are replicated when the input is much larger than the training corpus.
    """
    source_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    id_counts = docs.groupBy(source_id.alias("key")).count()
    duplicate_ids = stored(id_counts.where(col("count") > 1).select("key"))
    texts = docs.select(source_id.alias("own_id"), valid_utf8_text().alias("text"))
    if duplicate_ids.isEmpty():
        sums = _sum_scores_by_id(texts.toDF("doc_id", "text"), model, shard_bytes).toDF(
            "own_id", *_SUM_COLUMNS
        )
    else:
        sums = _sum_scores_by_row(texts, duplicate_ids, model, shard_bytes)
    return sums.select(
        nullif("own_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        "n_tokens",
        "n_known",
        (-col("base_cost") * LOG_UNIT).alias("base_score"),
        (-col("cost") * LOG_UNIT).alias("score"),
    )


def _sum_scores_by_row(
    texts: DataFrame, duplicate_ids: DataFrame, model: KatzModel, shard_bytes: int
) -> DataFrame:
    """Sum scores per row, keyed by id (which packs well) or by a hash if the id is duplicated."""

    def build_surrogate_key(match: Column) -> dict[str, Column]:
        return {"doc_id": nvl2(match, xxhash64("own_id", "text"), col("own_id"))}

    keyed = with_lookup(
        texts, col("own_id"), broadcast_if_small(duplicate_ids), build_surrogate_key
    )
    row_counts = keyed.groupBy("doc_id", "own_id").count()
    sums = row_counts.join(
        _sum_scores_by_id(keyed.select("doc_id", "text"), model, shard_bytes), "doc_id"
    )
    exploded = sums.withColumn("copy", explode(sequence(lit(1), "count")))
    return exploded.select(
        "own_id", *[expr(f"{name} div count").alias(name) for name in _SUM_COLUMNS]
    )


def _sum_scores_by_id(
    texts: DataFrame, model: KatzModel, shard_bytes: int
) -> DataFrame:
    """Score the texts and sum ``_SUM_COLUMNS`` by ``doc_id``."""
    layout = model.estimates.layout
    num_replicas = math.ceil(estimate_num_shards(texts, shard_bytes) / layout.shards)
    scorer = _Scorer(model.estimates, num_replicas)

    def look_up(order: int, pages: DataFrame) -> DataFrame:
        order_filter = col("order") == order
        table = model.counts.where(order_filter).join(
            model.weights.where(order_filter), "shard"
        )
        table = table.select("shard", "ngrams", "weights")
        if num_replicas > 1:
            replica_ids = sequence(
                "shard", lit(scorer.post.shards - 1), lit(layout.shards)
            )
            table = table.withColumn("shard", explode(replica_ids))
        cogrouped = cogroup_by_shard(table, scorer.post.deliver(pages))
        results = cogrouped.applyInArrow(
            lambda rows, requests: scorer.look_up(order, rows, requests), PAGE_SCHEMA
        )
        if order == 1:
            return results
        results = stored(results)
        return results.union(
            look_up(order - 1, results.where(col("topic") == order - 1))
        )

    result_pages = look_up(
        layout.order, map_batches(texts, scorer.dispatch, PAGE_SCHEMA)
    )
    partial_sums = scorer.post.deliver(
        result_pages.where(col("topic") == _SUMS_TAG)
    ).groupBy("shard")
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *_SUM_COLUMNS))
    return partial_sums.applyInArrow(_merge_partial_sums, schema)


@dataclass(frozen=True)
class _Scorer:
    estimates: Estimates
    copies: int

    @property
    def post(self) -> PageShuffler:
        return PageShuffler(self.estimates.layout.shards * self.copies)

    def dispatch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit a lookup request per token, then token counts and common-word baseline sums."""
        windows, sizes = self.estimates.layout.windows(batch["text"])
        doc_ids = batch["doc_id"].to_numpy().view(np.uint64)
        yield self._ask(windows, np.repeat(doc_ids, sizes))

        tokens = np.minimum(windows[-1], len(self.estimates.word_counts)).view(np.int64)
        sums = {
            name: np.add.reduceat(values.take(tokens), group_offsets(sizes)[:-1])
            for name, values in self._common_yardstick.items()
        }
        yield self._report(doc_ids, n_tokens=sizes, **sums)

    def look_up(self, order: int, shard_rows: pa.Table, pages: pa.Table) -> pa.Table:
        """Run one backoff step for the tokens routed to a shard."""
        rows = read_topic_rows(pages, order, order + 1)
        ngrams, doc_ids = rows[:-1], rows[-1]
        shard, weights = self._stored(order, shard_rows)
        frequent_log_probs, frequent_weights = self._frequent
        shard_log_probs = hash_ngrams(shard.grams), shard.log_probabilities()
        scores = _lookup_with_fallback(
            hash_ngrams(ngrams), [shard_log_probs, frequent_log_probs], np.nan
        )

        unseen_idx = np.flatnonzero(np.isnan(scores))
        unseen_ngrams = ngrams.take(unseen_idx, axis=1)
        tables = [frequent_weights, (shard.contexts, weights)]
        scores[unseen_idx] = _lookup_with_fallback(
            hash_ngrams(unseen_ngrams[:-1]), tables, 0.0
        )
        if order == 1:
            scores[unseen_idx] -= np.log10(self.estimates.vocabulary + 1)
        output_pages = [self._report(doc_ids, cost=_to_fixed_point_costs(scores))]
        if order > 1:
            output_pages.append(self._ask(unseen_ngrams[1:], doc_ids[unseen_idx]))
        if order == self.estimates.layout.order:
            ids, *sums = read_topic_rows(pages, _SUMS_TAG, 1 + len(_SUM_COLUMNS))
            output_pages += [
                self._send_sums(ids, sums),
                self._rare_yardstick(shard, ngrams, doc_ids),
            ]
        return pages_to_table(output_pages)

    def _stored(self, order: int, shard_rows: pa.Table) -> tuple[Shard, np.ndarray]:
        """Unpack a possibly empty shard and the log backoff weights of its contexts."""
        if not len(shard_rows):
            return Shard(pack(np.empty((order + 1, 0))), self.estimates), np.empty(0)
        (row,) = shard_rows.to_pylist()
        return Shard(row["ngrams"], self.estimates), unpack_log_weights(row["weights"])

    def _rare_yardstick(
        self, shard: Shard, ngrams: np.ndarray, doc_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Emit baseline sums for rare words, scoring each where it is a context's last token.

        That word determines the shard, so the shard's matching n-grams sum to its unigram count.
        """
        position = max(len(ngrams) - 2, 0)
        min_rare_token = len(self.estimates.word_counts)
        shard_mask = shard.grams[position] >= min_rare_token
        request_mask = ngrams[position] >= min_rare_token
        codes, words = pd.factorize(shard.grams[position][shard_mask])
        table = words, np.bincount(codes, shard.counts[shard_mask])
        counts = _lookup_with_fallback(ngrams[position][request_mask], [table], 0.0)
        return self._report(doc_ids[request_mask], **self._yardstick(counts))

    @cached_property
    def _common_yardstick(self) -> dict[str, np.ndarray]:
        """Baseline values indexed by small token id, with a trailing zero for all other tokens."""
        baseline = self._yardstick(self.estimates.word_counts)
        return {name: np.append(values, 0) for name, values in baseline.items()}

    @cached_property
    def _frequent(self) -> tuple[tuple, tuple]:
        """Lookup tables of log-probabilities and log backoff weights for frequent n-grams."""
        estimates = self.estimates
        ngrams = self.estimates.layout.frequent
        totals, _ = compute_totals_and_backoff_mass(
            estimates.context_tokens, estimates.context_losses
        )
        seen = ngrams[:, estimates.counts > 0]
        counts = estimates.counts[estimates.counts > 0]
        discounted = counts - estimates.loss(np.count_nonzero(seen, axis=0), counts)
        log_probs = np.log10(
            discounted / totals[estimates.layout.frequent_place(hash_ngrams(seen[:-1]))]
        )
        return (hash_ngrams(seen), log_probs), (
            hash_ngrams(ngrams),
            estimates.log_weights,
        )

    def _yardstick(self, counts: np.ndarray) -> dict[str, np.ndarray]:
        total = self.estimates.tokens + PSEUDOCOUNT * (self.estimates.vocabulary + 1)
        costs = _to_fixed_point_costs(np.log10((counts + PSEUDOCOUNT) / total))
        return {"n_known": (counts > 0).astype(np.int64), "base_cost": costs}

    def _ask(self, ngrams: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        layout = self.estimates.layout
        shards = layout.shard_of(ngrams, spread_by=doc_ids)
        if self.copies > 1:
            shards += combine_hashes(doc_ids, 0) % self.copies * layout.shards
        return self.post.send(len(ngrams), shards, [*ngrams, doc_ids])

    def _report(self, doc_ids: np.ndarray, **parts: np.ndarray) -> pa.RecordBatch:
        return self._send_sums(*_sums_by_document(doc_ids, parts))

    def _send_sums(self, doc_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return self.post.send(
            _SUMS_TAG, combine_hashes(doc_ids, 1) % self.post.shards, [doc_ids, *sums]
        )


def _to_fixed_point_costs(log_values: np.ndarray) -> np.ndarray:
    return np.rint(log_values / -LOG_UNIT).astype(np.int64)


def _lookup_with_fallback(
    keys: np.ndarray, tables: list[tuple], default: float
) -> np.ndarray:
    """Return each key's value from the first ``(keys, values)`` table with it, else ``default``."""
    result = np.full(len(keys), default)
    pending = np.arange(len(keys))
    for table_keys, values in tables:
        indices = find(table_keys, keys.take(pending))
        result[pending] = np.append(values, default).take(indices)
        pending = pending.compress(indices < 0)
    return result


def _sums_by_document(
    doc_ids: np.ndarray, parts: dict
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_ids = pd.factorize(doc_ids)
    sums = np.zeros((len(_SUM_COLUMNS), len(unique_ids)), np.int64)
    for name, values in parts.items():
        np.add.at(sums[_SUM_COLUMNS.index(name)], codes, values)
    return unique_ids, sums


def _merge_partial_sums(pages: pa.Table) -> pa.Table:
    doc_ids, *partial_sums = read_topic_rows(
        pages, _SUMS_TAG, 1 + len(_SUM_COLUMNS)
    ).view(np.int64)
    unique_ids, sums = _sums_by_document(doc_ids, dict(zip(_SUM_COLUMNS, partial_sums)))
    return pa.table({"doc_id": unique_ids, **dict(zip(_SUM_COLUMNS, sums))})
