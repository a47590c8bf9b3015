"""Save and load a Katz model as plain Parquet tables for querying or later scoring.

A fitted model only lives as long as its Spark application. :func:`save_katz_model` persists it as:

- ``ngrams``, partitioned by ``order``: each n-gram's ``tokens``, ``count``, ``log_probability``,
  the ``log_backoff`` weight of its context, and its ``shard``. Logarithms are base 10.
- ``words``, if documents are provided: the mapping from ``token`` to ``word``.
- ``estimates``: a single row with the discounts, totals and shard layout.

A token's log-probability is that of its n-gram if present. Otherwise it is the context's log
backoff weight, if any, plus the token's log-probability given the shorter context.
"""

from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kioskledger.llm.arrays import Words, find, single_row_table
from kioskledger.llm.katz_model import (
    Estimates,
    KatzModel,
    Shard,
    pack_log_weights,
    unpack_log_weights,
)
from kioskledger.llm.ngram_counts import pack_ngrams
from kioskledger.llm.ngram_layout import ShardLayout
from kioskledger.llm.ngrams import END, START, from_lists, hash_ngrams, to_lists
from kioskledger.llm.runtime import (
    map_batches,
    prepare_workers,
    materialize_bucketed,
    valid_utf8_text,
)
from kioskledger.operators.partitioning import task_count

# Words never contain spaces, so these markers cannot collide with a real word.
MARKERS = {START: "<text start>", END: "<text end>"}
_NGRAMS_SCHEMA = """
    order int, shard int, tokens array<bigint>, count bigint,
    log_probability double, log_backoff double
"""
_SHARDS_SCHEMA = "shard int, order int, ngrams binary, weights binary"
_ROWS_PER_BATCH = 2**16


def ngram_table(model: KatzModel) -> DataFrame:
    """Return one row per n-gram in the model, matching the saved ``ngrams`` table."""
    estimates = model.estimates

    def unpack_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            shard = Shard(row["ngrams"], estimates)
            weights = unpack_log_weights(row["weights"])
            frequent_idx = shard.frequent_place
            # Frequent contexts span multiple shards, so their weights must come from the estimates.
            weights = np.where(
                frequent_idx < 0, weights, estimates.log_weights[frequent_idx]
            )
            columns = {
                "order": np.full(len(shard.counts), row["order"], np.int32),
                "shard": np.full(len(shard.counts), row["shard"], np.int32),
                "tokens": to_lists(shard.grams),
                "count": shard.counts,
                "log_probability": shard.log_probabilities(),
                "log_backoff": weights.take(shard.context_of),
            }
            yield from pa.table(columns).to_batches(_ROWS_PER_BATCH)

    shards = model.counts.join(model.weights.hint("merge"), ["shard", "order"])
    return map_batches(shards, unpack_shards, _NGRAMS_SCHEMA)


def word_table(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return the ``token`` for each distinct ``word`` in ``docs`` and for the two ``MARKERS``.

    Null and empty texts have no words. Words are deduplicated within each batch before the shuffle.
    """
    layout = model.estimates.layout

    def extract_vocab(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.of(pc.ascii_lower(batch["text"])).vocabulary
        words = words.filter(pc.not_equal(words, ""))
        if len(words):
            windows, _ = layout.windows(words)
            yield pa.record_batch(
                {"token": windows[-1, ::2].astype(np.int64), "word": words}
            )

    vocab = map_batches(
        docs.select(valid_utf8_text().alias("text")),
        extract_vocab,
        "token bigint, word string",
    )
    markers = pa.table({"token": list(MARKERS), "word": list(MARKERS.values())})
    return vocab.distinct().union(docs.sparkSession.createDataFrame(markers))


def save_katz_model(model: KatzModel, path: str, docs: DataFrame | None = None) -> None:
    """Write the model's tables under ``path``, including ``words`` if ``docs`` is provided.

    The tables must not already exist. ``estimates`` is written last, so a partially written model
    cannot be loaded.
    """
    ngram_table(model).write.parquet(f"{path}/ngrams.parquet", partitionBy="order")
    if docs is not None:
        word_table(docs, model).write.parquet(f"{path}/words.parquet")
    values = _serialize_fields(model.estimates.layout) | _serialize_fields(
        model.estimates
    )
    estimates_df = model.counts.sparkSession.createDataFrame(single_row_table(**values))
    estimates_df.write.parquet(f"{path}/estimates.parquet")


def load_katz_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a saved model. It produces exactly the same scores as the original.

    The n-grams are shuffled back into their original shards, so shard sizes are unchanged.
    """
    prepare_workers(spark)
    estimates = _deserialize_estimates(
        spark.read.parquet(f"{path}/estimates.parquet").toArrow()
    )
    num_buckets = min(estimates.layout.shards, task_count(spark))
    ngrams = (
        spark.read.schema(_NGRAMS_SCHEMA)
        .parquet(f"{path}/ngrams.parquet")
        .drop("log_probability")
    )
    by_shard = ngrams.repartition(num_buckets, "shard").groupBy("shard", "order")
    shards = by_shard.applyInArrow(
        lambda rows: _pack_shard(rows, estimates), _SHARDS_SCHEMA
    )
    table = materialize_bucketed(shards, num_buckets, "shard")
    return KatzModel(estimates, table.drop("weights"), table.drop("ngrams"))


def _pack_shard(rows: pa.Table, estimates: Estimates) -> pa.Table:
    ngrams = from_lists(rows["tokens"], rows["order"][0].as_py())
    packed_ngrams = pack_ngrams(ngrams, rows["count"].to_numpy())
    contexts = Shard(packed_ngrams, estimates).contexts
    weights = np.empty(len(contexts))
    weights[find(contexts, hash_ngrams(ngrams[:-1]))] = rows["log_backoff"].to_numpy()
    group_key = {name: rows[name][0] for name in ("shard", "order")}
    return single_row_table(
        **group_key, ngrams=packed_ngrams, weights=pack_log_weights(weights)
    )


def _non_layout_field_names(cls: type) -> list[str]:
    return [field.name for field in fields(cls) if field.name != "layout"]


def _serialize_fields(obj: ShardLayout | Estimates) -> dict[str, pa.Scalar]:
    """Serialize fields with flat arrays and signed tokens; Spark has no matrix or unsigned type."""

    def to_scalar(value: int | np.ndarray) -> pa.Scalar:
        if isinstance(value, np.ndarray):
            value = (
                value.ravel().view(np.int64)
                if value.dtype == np.uint64
                else value.ravel()
            )
        return pa.scalar(value)

    return {
        name: to_scalar(getattr(obj, name))
        for name in _non_layout_field_names(type(obj))
    }


def _deserialize_estimates(row: pa.Table) -> Estimates:
    def read_fields(cls: type) -> dict[str, int | np.ndarray]:
        scalars = {name: row[name][0] for name in _non_layout_field_names(cls)}
        return {
            name: (
                scalar.values.to_numpy()
                if isinstance(scalar, pa.ListScalar)
                else scalar.as_py()
            )
            for name, scalar in scalars.items()
        }

    layout = read_fields(ShardLayout)
    estimates = read_fields(Estimates)
    layout["common_words"] = layout["common_words"].view(np.uint64)
    layout["frequent"] = layout["frequent"].view(np.uint64).reshape(layout["order"], -1)
    estimates["lost"] = estimates["lost"].reshape(layout["order"] + 1, -1)
    return Estimates(ShardLayout(**layout), **estimates)
