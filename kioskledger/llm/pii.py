"""Detect PII with regex patterns where the format is sufficient, and a skip-chain CRF otherwise.

The model labels each token from its context and the pattern matches. Skip edges link mentions of
the same word within a document, so a name that appears once with a cue ("Dr. Okafor") is detected
at every other mention, while a word that never has a cue is left unlabelled throughout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, length

from kioskledger.llm.arrays import single_row_table, split_by_byte_size
from kioskledger.llm.columns import merge_spans, replace_spans, seeded_random
from kioskledger.llm.pii_examples import ARROW_SPANS_TYPE, SPANS_TYPE
from kioskledger.llm.pii_features import NUM_EDGE_KINDS, Span, Tokens, feature_count
from kioskledger.llm.pii_patterns import PATTERN_KINDS
from kioskledger.llm.runtime import map_batches, apply_text_udf, stored, valid_utf8_text
from kioskledger.llm.skip_chain import (
    Weights,
    log_likelihood_gradient,
    propagate_beliefs,
)

PII_KINDS = (*PATTERN_KINDS, "name", "address")
# Model-only detections of a pattern kind have not been validated, so they get a separate label.
MODEL_KINDS = tuple(
    f"likely_{kind}" if kind in PATTERN_KINDS else kind for kind in PII_KINDS
)
DEFAULT_CONFIDENCE = 0.75
_CHUNK_BYTES = 2**17


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for distributed AdaGrad training with parameter averaging.

    In each of the ``rounds``, ``shards`` tasks train on their own examples and their weights are
    averaged. ``lexicon_words`` is the number of most frequent words that get their own weights.
    """

    shards: int = 4
    rounds: int = 4
    texts_per_step: int = 8
    rate: float = 0.55
    lexicon_words: int = 2_000


@dataclass(frozen=True)
class PiiModel:
    """A PII tagger, consisting of the lexicon's word hashes and the CRF weights."""

    words: np.ndarray
    weights: Weights

    @cached_property
    def lexicon(self) -> pd.Index:
        """The word hashes as a lookup index."""
        return pd.Index(self.words)

    def find(
        self, texts: list[str], min_confidence: float = DEFAULT_CONFIDENCE
    ) -> list[list[Span]]:
        """Return each text's pattern matches, followed by the spans predicted outside them."""
        tokens = Tokens.of(texts)
        probabilities = propagate_beliefs(
            tokens.graph(self.lexicon), self.weights
        ).probabilities()
        is_model_pii = (1 - probabilities[:, 0] >= min_confidence) & (
            tokens.labels(tokens.matches, PII_KINDS) == 0
        )
        labels = np.zeros(len(probabilities), np.int64)
        labels[is_model_pii] = probabilities[is_model_pii].argmax(axis=1)
        return [
            pattern_spans
            + sorted(model_spans, key=lambda span: MODEL_KINDS.index(span[0]))
            for pattern_spans, model_spans in zip(
                tokens.matches, tokens.spans(labels, MODEL_KINDS)
            )
        ]


def fit_pii_model(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiModel:
    """Fit by maximum likelihood on full texts with ``spans`` (``kind``, ``start``, ``end``).

    If no labelled data is available, use :func:`pii_examples.generate_synthetic_examples`. Pattern
    matches are treated as labelled spans. Spans that are null, contain a null or have a kind outside
    ``PII_KINDS`` are ignored. With no examples, the model returns only the pattern matches.
    """

    def is_valid_span(span: Column) -> Column:
        in_bounds = span["start"].between(0, span["end"]) & (
            span["end"] <= length("text")
        )
        return span["kind"].isin(*PII_KINDS) & in_bounds

    labelled_df = examples_df.select(
        valid_utf8_text().alias("text"),
        coalesce(F.filter("spans", is_valid_span), array()).alias("spans"),
        seeded_random(0, "text", "spans").alias("draw"),
    )
    sharded_df = stored(
        labelled_df.withColumn("shard", (col("draw") % config.shards).cast("int"))
    )
    words = _most_frequent_words(sharded_df, config.lexicon_words)
    weights = Weights.zeros(
        feature_count(pd.Index(words)), NUM_EDGE_KINDS, len(PII_KINDS) + 1
    )
    model = PiiModel(words, weights)
    for _ in range(config.rounds if len(words) else 0):
        model = _run_training_round(sharded_df, model, config)
    return model


def _most_frequent_words(examples_df: DataFrame, limit: int) -> np.ndarray:
    def count_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = Tokens.of(batch["text"].to_pylist())
        word_counts = pa.array(tokens.words[tokens.real].view(np.int64)).value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts_df = map_batches(
        examples_df.select("text"), count_words, "word bigint, count bigint"
    )
    counts_df = partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    top_words_df = counts_df.orderBy(desc("count"), "word").limit(limit)
    return top_words_df.toArrow()["word"].to_numpy().view(np.uint64)


def _run_training_round(
    sharded_df: DataFrame, model: PiiModel, config: TrainingConfig
) -> PiiModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        """Run AdaGrad and average the iterates to reduce noise, weighting later steps more."""
        params = model.weights.table.copy()
        avg_params = np.zeros_like(model.weights.table)
        weights = Weights(params, NUM_EDGE_KINDS)
        squared_grad_sum = np.ones_like(params)
        minibatches = batched(shard.sort_by("draw").to_pylist(), config.texts_per_step)
        for step, minibatch in enumerate(minibatches, 1):
            tokens = Tokens.of([row["text"] for row in minibatch])
            spans = [
                pattern_spans
                + [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
                for row, pattern_spans in zip(minibatch, tokens.matches)
            ]
            graph = tokens.graph(model.lexicon)
            gradient = log_likelihood_gradient(
                graph,
                tokens.labels(spans, PII_KINDS),
                weights,
                propagate_beliefs(graph, weights),
            )
            squared_grad_sum += gradient**2
            params += config.rate * gradient / np.sqrt(squared_grad_sum)
            avg_params += (params - avg_params) * (2 / (step + 1))
        return single_row_table(
            shard=shard["shard"][0], table=pa.scalar(avg_params.ravel())
        )

    by_shard = sharded_df.repartitionById(config.shards, "shard").groupBy("shard")
    shard_results = by_shard.applyInArrow(
        train_shard, "shard int, table array<float>"
    ).toArrow()
    shard_params = pc.list_flatten(shard_results.sort_by("shard")["table"]).to_numpy()
    merged_params = shard_params.reshape(-1, *model.weights.table.shape).mean(axis=0)
    return PiiModel(model.words, Weights(merged_params, NUM_EDGE_KINDS))


def with_pii_spans(
    docs: DataFrame,
    model: PiiModel,
    output_col: str = "personal_data",
    min_confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Add each full text's PII spans (``kind``, ``start``, ``end``) in one pass, without a shuffle.

    Spans are ordered by kind (``PATTERN_KINDS``, then ``MODEL_KINDS``) and then by start offset.
    Matches of different patterns may overlap. The model adds any remaining tokens whose PII
    probability is at least ``min_confidence``.

    Only the text column is read, so ids may be duplicated or null. Null or empty texts have no
    spans. A task needs about 100 bytes of memory per character of its longest text.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        chunks = (
            chunk.to_pylist() for chunk in split_by_byte_size(texts, _CHUNK_BYTES)
        )
        spans_by_text = [
            spans for chunk in chunks for spans in model.find(chunk, min_confidence)
        ]
        return pa.array(spans_by_text, ARROW_SPANS_TYPE)

    return docs.withColumn(
        output_col, apply_text_udf(docs.sparkSession, detect_spans, SPANS_TYPE)
    )


def anonymise_text(
    text: Column, spans: Column, placeholder: str = "[PERSONAL]"
) -> Column:
    """Merge overlapping spans and replace each resulting range of the text with ``placeholder``."""
    return replace_spans(text, merge_spans(spans), placeholder)
