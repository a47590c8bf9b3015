"""Fit a Katz backoff language model (Katz, 1987) on all n-grams in a corpus.

    P(token | context) = (count - lost(count)) / total(context)        if the n-gram was seen,
                         weight(context) * P(token | shorter context)  otherwise.

``lost`` is the Good-Turing discount for low counts. A context's backoff ``weight`` redistributes
the discounted mass to tokens never seen after it, so its probabilities sum to 1. If nothing was
discounted, its total is incremented by one to reserve some mass. The discounted unigram mass is
spread uniformly over V + 1 unseen words, where V is the vocabulary size.

Tokens are ASCII-lowercased words plus one end token per text. No n-grams are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from kioskledger.llm.arrays import distinct, find, single_row_table, to_struct_list
from kioskledger.llm.ngram_counts import count_ngrams, unpack_ngrams
from kioskledger.llm.ngram_layout import ShardLayout, plan_layout, estimate_num_shards
from kioskledger.llm.ngrams import FIRST_WORD, hash_ngrams
from kioskledger.llm.pages import (
    PAGE_SCHEMA,
    PageShuffler,
    cogroup_by_shard,
    pack,
    read_topic_rows,
    pages_to_table,
    unpack_pages,
)
from kioskledger.llm.runtime import map_batches, materialize_bucketed
from kioskledger.operators.partitioning import task_count

SHARD_BYTES = 5 * 2**20
# Log values are encoded as integer multiples of this unit, so their sums are order-independent.
LOG_UNIT = 2.0**-32
_LOWEST_LOG_WEIGHT = -32
_WEIGHTS_SCHEMA = "shard int, order int, weights binary, claims array<struct<context:bigint,mass:double>>"


@dataclass(frozen=True)
class Estimates:
    """Model statistics of bounded size, replicated to every task.

    ``lost[order, count]`` is the discount; higher counts are not discounted. ``word_counts`` is
    indexed by small token id. The other arrays have one entry per frequent n-gram in the layout.
    """

    layout: ShardLayout
    tokens: int
    vocabulary: int
    lost: np.ndarray
    word_counts: np.ndarray
    counts: np.ndarray
    context_tokens: np.ndarray
    context_losses: np.ndarray
    log_weights: np.ndarray | None = None

    def loss(self, order: int | np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return self.lost[order, np.minimum(counts, self.lost.shape[1] - 1)]


@dataclass(frozen=True)
class KatzModel:
    """Two materialized tables with one row per ``order`` and ``shard``, bucketed by shard.

    ``counts`` holds the packed ``ngrams`` with their counts, and ``weights`` the packed backoff
    ``weights`` of their contexts. :mod:`katz_tables` unpacks them into one row per n-gram.
    """

    estimates: Estimates
    counts: DataFrame
    weights: DataFrame


class Shard:
    """One unpacked row of the counts table: n-grams, their contexts and per-context totals."""

    def __init__(self, ngrams: bytes, estimates: Estimates):
        self.grams, self.counts = unpack_ngrams(ngrams)
        self.losses = estimates.loss(len(self.grams), self.counts)
        self.context_of, self.contexts = pd.factorize(hash_ngrams(self.grams[:-1]))
        self.frequent_place = idx = estimates.layout.frequent_place(self.contexts)

        def sum_by_context(values: np.ndarray, frequent_sums: np.ndarray) -> np.ndarray:
            return np.where(
                idx < 0, np.bincount(self.context_of, values), frequent_sums[idx]
            )

        self.totals, self.left_over = compute_totals_and_backoff_mass(
            sum_by_context(self.counts, estimates.context_tokens),
            sum_by_context(self.losses, estimates.context_losses),
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the log10 probability of each n-gram's last token given its context."""
        return np.log10((self.counts - self.losses) / self.totals.take(self.context_of))


def compute_totals_and_backoff_mass(
    counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's normalizing total and the probability mass reserved for backoff."""
    undiscounted = discounts == 0
    return counts + undiscounted, (discounts + undiscounted) / (counts + undiscounted)


def pack_log_weights(log_weights: np.ndarray) -> bytes:
    """Encode log10 backoff weights in fixed point. Inverse of :func:`unpack_log_weights`."""
    return pack([np.rint((log_weights - _LOWEST_LOG_WEIGHT) / LOG_UNIT)])


def unpack_log_weights(weights: bytes) -> np.ndarray:
    """Decode the log10 backoff weight of each context in a :class:`Shard`."""
    return unpack_pages(weights)[0] * LOG_UNIT + _LOWEST_LOG_WEIGHT


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Compute each count's discount from the number of n-grams with each count from 0 to k + 1.

    Counts above k are not discounted. Neither are counts whose discount ratio falls outside (0, 1),
    which happens in very small or heavily duplicated corpora.
    """
    totals = np.arange(len(counts_of_counts)) * counts_of_counts
    with np.errstate(all="ignore"):
        correction = totals[-1] / totals[1]
        ratios = (totals[2:] / totals[1:-1] - correction) / (1 - correction)
    ratios = np.where((correction < 1) & (ratios > 0) & (ratios < 1), ratios, 1)
    return np.arange(len(totals)) * (1 - np.pad(ratios, 1, constant_values=1))


def fit_katz_model(
    docs: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> KatzModel:
    """Fit a model on the full ``text`` of every row; other columns are ignored.

    Null or empty text contributes only an end token, and duplicate rows are counted each time. With
    no input rows, every token has probability 1. Each shard covers about ``shard_bytes`` of text,
    which bounds task memory.
    """
    layout = plan_layout(docs, order, estimate_num_shards(docs, shard_bytes))
    num_buckets = min(layout.shards, task_count(docs.sparkSession))
    counts = count_ngrams(docs, layout, num_buckets, tallied=max_discounted + 2)
    estimates = _collect_estimates(counts, layout, max_discounted)
    counts = counts.select("shard", "order", "ngrams")
    weights = materialize_bucketed(
        _compute_backoff_weights(counts, estimates), num_buckets, "shard"
    )

    context_mass = (
        weights.select(inline("claims")).groupBy("context").sum("mass").toArrow()
    )
    seen_mass = np.bincount(
        *(c.to_numpy() for c in context_mass.columns), minlength=len(estimates.counts)
    )
    _, backoff_mass = compute_totals_and_backoff_mass(
        estimates.context_tokens, estimates.context_losses
    )
    estimates = replace(
        estimates, log_weights=_log_backoff_weights(backoff_mass, seen_mass)
    )
    return KatzModel(estimates, counts, weights.drop("claims"))


def _log_backoff_weights(backoff_mass: np.ndarray, seen_mass: np.ndarray) -> np.ndarray:
    """Compute the log10 backoff weight of each context.

    ``seen_mass`` is the total lower-order probability of the tokens seen after the context.
    """
    return np.log10(backoff_mass / np.maximum(1 - seen_mass, np.finfo(float).eps))


def _collect_estimates(
    counts: DataFrame, layout: ShardLayout, max_discounted: int
) -> Estimates:
    """Collect the counts of counts, and the counts of frequent n-grams and common words."""
    tallies = counts.select("order", inline("tallies")).groupBy(
        "order", "context", "times"
    )
    sums = tallies.sum("ngrams", "tokens").toArrow().sort_by("times")
    order, context, frequency, ngrams, tokens = (
        column.to_numpy() for column in sums.columns
    )
    counts_of_counts = np.zeros((layout.order + 1, max_discounted + 3), np.int64)
    np.add.at(counts_of_counts, (order, frequency), ngrams)
    discounts = np.array(
        [np.append(good_turing_discounts(row[:-1]), 0) for row in counts_of_counts]
    )

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(context + 1, values, minlength=layout.frequent.shape[1] + 1)[
            1:
        ]

    frequent_counts = counts.select(inline("notable")).toArrow()

    def look_up_counts(ngrams: np.ndarray) -> np.ndarray:
        indices = find(
            frequent_counts["key"].to_numpy().view(np.uint64), hash_ngrams(ngrams)
        )
        return np.append(frequent_counts["count"].to_numpy(), 0)[indices]

    small_token_ids = np.arange(FIRST_WORD + len(layout.common_words), dtype=np.uint64)
    return Estimates(
        layout,
        tokens=int(tokens[order == 1].sum()),
        vocabulary=int(counts_of_counts[1].sum()),
        lost=discounts,
        word_counts=look_up_counts(small_token_ids[None]),
        counts=look_up_counts(layout.frequent),
        context_tokens=sum_by_context(tokens),
        context_losses=sum_by_context(ngrams * discounts[order, frequency]),
    )


def _compute_backoff_weights(counts: DataFrame, estimates: Estimates) -> DataFrame:
    """Compute the backoff weights of each shard's contexts.

    Each shard requests every distinct lower-order n-gram it backs off to, then sums their
    probabilities by context.
    """
    layout = estimates.layout
    shuffler = PageShuffler(estimates.layout.shards)

    def send_requests(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            suffixes = unpack_ngrams(row["ngrams"])[0][1:]
            suffixes = suffixes.take(distinct(hash_ngrams(suffixes))[0], axis=1)
            request_ids = np.arange(suffixes.shape[1])
            rows = [np.full(len(request_ids), row["shard"]), *suffixes, request_ids]
            yield shuffler.send(len(suffixes), layout.shard_of(suffixes), rows)

    def respond(shard_rows: pa.Table, requests: pa.Table) -> pa.Table:
        responses = []
        for row in shard_rows.to_pylist():
            order = row["order"]
            shard = Shard(row["ngrams"], estimates)
            requested = read_topic_rows(requests, order, order + 2)
            indices = find(hash_ngrams(shard.grams), hash_ngrams(requested[1:-1]))
            rows = [
                shard.counts[indices],
                shard.totals[shard.context_of[indices]],
                requested[-1],
            ]
            responses.append(shuffler.send(order + 1, requested[0], rows))
        return pages_to_table(responses)

    def compute_shard_weights(row: dict, responses: pa.Table) -> pa.Table:
        order = row["order"]
        shard = Shard(row["ngrams"], estimates)
        seen_mass = np.zeros(len(shard.contexts))
        if order > 1:
            counts, totals, request_ids = read_topic_rows(responses, order, 3).view(
                np.int64
            )
            suffix_probs = np.empty(len(request_ids))
            suffix_probs[request_ids] = (
                counts - estimates.loss(order - 1, counts)
            ) / totals
            seen_mass += np.bincount(
                shard.context_of,
                suffix_probs[distinct(hash_ngrams(shard.grams[1:]))[1]],
            )
        is_frequent = shard.frequent_place >= 0
        return single_row_table(
            shard=np.int32(row["shard"]),
            order=np.int32(order),
            weights=pack_log_weights(_log_backoff_weights(shard.left_over, seen_mass)),
            claims=to_struct_list(
                context=shard.frequent_place[is_frequent], mass=seen_mass[is_frequent]
            ),
        )

    def compute_weights(shard_rows: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.concat_tables(
            compute_shard_weights(row, responses) for row in shard_rows.to_pylist()
        )

    requests = shuffler.deliver(
        map_batches(counts.where(col("order") > 1), send_requests, PAGE_SCHEMA)
    )
    lower_order = counts.where(col("order") < layout.order)
    responses = shuffler.deliver(
        cogroup_by_shard(lower_order, requests).applyInArrow(respond, PAGE_SCHEMA)
    )
    return cogroup_by_shard(counts, responses).applyInArrow(
        compute_weights, _WEIGHTS_SCHEMA
    )
