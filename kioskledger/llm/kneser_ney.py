"""Two interpolated Kneser-Ney models, one per class, smoothed towards their pooled counts.

    P(token | context) = (kept + spared * P(token | shorter context)) / total

``kept`` is an n-gram's discounted count, and ``spared`` is its context's total discount, reserved
for the shorter context. Highest-order n-grams use document frequencies. Lower orders use
continuation counts: the number of distinct preceding tokens.

A rare n-gram's class is mostly due to chance, and that noise would outweigh the few informative
n-grams. Each count and discount is therefore a weighted average of per-class and pooled values. The
per-class weight is the posterior probability that the n-gram is class-dependent, given its document
counts. No n-grams are pruned, and every occurrence in a class shifts that class's model towards it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    greatest,
    least,
    lit,
    log,
)

from kioskledger.llm.arrays import combine_hashes, distinct, group_indices
from kioskledger.llm.ngrams import from_lists, hash_ngrams, to_lists, extract_ngrams
from kioskledger.llm.runtime import map_batches, stored, valid_utf8_text

Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
_COUNTS, _KEPT, _SPARED, _TOTALS = (
    [f"{name}_0", f"{name}_1"] for name in ("count", "kept", "spared", "total")
)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing settings. ``prior`` is the expected fraction of class-dependent n-grams.

    With a prior of 1, each class gets its own standard Kneser-Ney model. With 0, both get the
    pooled model. ``order`` must be at least 2.
    """

    order: int = 2
    discount: float = 0.75
    prior: float = 0.001


@dataclass(frozen=True)
class NgramTable:
    """Lookup from n-gram ``keys`` to rows of ``values``, with a trailing zero row for misses."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        return self.values.take(self._index.get_indexer(hash_ngrams(ngrams)), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Per-class discounted counts (``grams``), and discount sums then totals (``contexts``)."""

    order: int
    vocabulary: int
    grams: NgramTable
    contexts: NgramTable

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the per-class probability of the last token of each highest-order n-gram."""
        probs = np.full((windows.shape[1], 2), 1 / (self.vocabulary + 1))
        for length in range(1, self.order + 1):
            discounts, total = np.split(self.contexts[windows[-length:-1]], 2, axis=1)
            discounted_counts = self.grams[windows[-length:]]
            np.divide(
                discounted_counts + discounts * probs, total, out=probs, where=total > 0
            )
        return probs

    def mean_log_ratios(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each text's mean per-token log-likelihood ratio of class 1 to class 0."""
        probs_0, probs_1 = self.probabilities(
            extract_ngrams(tokens, counts, self.order)
        ).T
        return np.bincount(group_indices(counts + 1), np.log(probs_1 / probs_0)) / (
            counts + 1
        )


def fit_class_models(
    sample: DataFrame, tokenize: Tokenize, settings: Smoothing = Smoothing()
) -> ClassModels:
    """Fit both class models on a bounded sample of texts with a ``label`` of 0 or 1.

    ``tokenize`` maps a batch of texts to a flat token array and per-text token counts. The models
    are collected to the driver and sent to every worker, at 16 bytes per distinct n-gram.
    """
    order, length = settings.order, F.size("gram")
    class_sizes = dict(sample.groupBy("label").count().collect())
    class_priors = {
        label: size / sum(class_sizes.values()) for label, size in class_sizes.items()
    }
    doc_freqs = stored(_document_counts(sample, tokenize, order))
    doc_freqs = doc_freqs.withColumn("evidence", _log_likelihood_ratio(class_priors))

    highest_order = doc_freqs.where(length == order).withColumn(
        "pooled", col("count_0") + col("count_1")
    )
    lower_order = (
        doc_freqs.where(length > 1)
        .groupBy(F.slice("gram", 2, order).alias("gram"))
        .agg(
            *[count_if(col(n) > 0).alias(n) for n in _COUNTS],
            count("*").alias("pooled"),
        )
        .join(doc_freqs.where(length < order).select("gram", "evidence"), "gram")
    )
    last_token = element_at("gram", -1).alias("token")
    tokens = doc_freqs.where(length == 1).select(
        last_token, col("evidence").alias("token_evidence")
    )
    counts = (
        highest_order.unionByName(lower_order)
        .select("*", last_token)
        .join(tokens, "token")
    )
    blended = stored(
        counts.select("gram", *_blend_class_counts(class_priors, settings))
    )

    contexts = blended.groupBy(F.slice("gram", 1, length - 1).alias("gram")).agg(
        *[F.sum(name).alias(name) for name in _SPARED],
        *[
            F.sum(col(k) + col(s)).alias(total)
            for k, s, total in zip(_KEPT, _SPARED, _TOTALS)
        ],
    )
    tables = (
        _build_ngram_table(df, order)
        for df in (blended.select("gram", *_KEPT), contexts)
    )
    return ClassModels(order, tokens.count(), *tables)


def _document_counts(sample: DataFrame, tokenize: Tokenize, order: int) -> DataFrame:
    """Compute the per-class document frequency of every ``gram`` of up to ``order`` tokens."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, counts = tokenize(batch["text"])
        windows = extract_ngrams(tokens, counts, order)
        doc_idx = group_indices(counts + 1)
        for length in range(1, order + 1):
            keys = hash_ngrams(windows[-length:])
            deduped_idx, _ = distinct(combine_hashes(keys, doc_idx))
            unique_idx, inverse = distinct(keys[deduped_idx])
            bins = 2 * inverse + batch["label"].to_numpy()[doc_idx[deduped_idx]]
            class_counts = (
                np.bincount(bins, minlength=2 * len(unique_idx)).reshape(-1, 2).T
            )
            ngrams = to_lists(windows[-length:, deduped_idx[unique_idx]])
            yield pa.record_batch({"gram": ngrams, **dict(zip(_COUNTS, class_counts))})

    texts = sample.select("label", valid_utf8_text().alias("text"))
    partial_counts = map_batches(
        texts, count_batch, "gram array<bigint>, count_0 bigint, count_1 bigint"
    )
    return partial_counts.groupBy("gram").agg(
        *[F.sum(name).alias(name) for name in _COUNTS]
    )


def _log_likelihood_ratio(class_priors: dict[int, float]) -> Column:
    """Compute the log-likelihood ratio of an n-gram's class distribution to the class priors."""
    doc_freq = col("count_0") + col("count_1")
    ratio = lit(0.0)
    for label, prior in sorted(class_priors.items()):
        observed = col(_COUNTS[label])
        ratio += coalesce(observed * log(observed / (doc_freq * prior)), lit(0.0))
    return ratio


def _blend_class_counts(
    class_priors: dict[int, float], settings: Smoothing
) -> Iterator[Column]:
    """Yield each class's blended discounted count and discount, scaled to the full sample size.

    An n-gram is at least as likely to be class-dependent as its last token. Values are rounded up
    to fixed-point precision, so their sums are order-independent.
    """
    odds = settings.prior * exp(
        least(greatest("evidence", "token_evidence"), lit(100.0))
    )
    class_weight = odds / (odds + (1 - settings.prior))
    discount = settings.discount

    def blend(per_class: Column, pooled: Column | float, label: int) -> Column:
        value = (
            class_weight * per_class / class_priors.get(label, 1.0)
            + (1 - class_weight) * pooled
        )
        return ceil(value * 2**24) / 2**24

    for label, name in enumerate(_COUNTS):
        class_discount = least(name, lit(discount))
        yield blend(col(name) - class_discount, col("pooled") - discount, label).alias(
            _KEPT[label]
        )
        yield blend(class_discount, discount, label).alias(_SPARED[label])


def _build_ngram_table(df: DataFrame, order: int) -> NgramTable:
    _, *value_cols = df.columns

    def hash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = hash_ngrams(from_lists(batch["gram"], order)).view(np.int64)
        yield batch.set_column(0, "key", pa.array(keys))

    float_df = df.select("gram", *[col(name).cast("float") for name in value_cols])
    schema = ", ".join(["key bigint", *[f"{name} float" for name in value_cols]])
    keys, *columns = map_batches(float_df, hash_batch, schema).toArrow().columns
    values = np.pad(np.column_stack(columns), [(0, 1), (0, 0)])
    return NgramTable(keys.to_numpy().view(np.uint64), values)
