"""Corpus queries that run the operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels`` (``doc_id``, ``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Tokenizers are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os
from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
    when,
)

from kioskledger.llm.additive_model import AdditiveModel
from kioskledger.llm.chunk_dedup import with_repeats_removed
from kioskledger.llm.katz_model import fit_katz_model
from kioskledger.llm.katz_scoring import score_texts
from kioskledger.llm.line_frequency import with_frequent_lines_removed
from kioskledger.llm.mixing import assign_cyclic_weights, with_sampling_plan
from kioskledger.llm.near_duplicates import find_duplicate_clusters
from kioskledger.llm.packing import split_token_stream, build_token_stream
from kioskledger.llm.pii import fit_pii_model, with_pii_spans
from kioskledger.llm.pii_examples import generate_synthetic_examples
from kioskledger.llm.pii_patterns import PATTERN_KINDS
from kioskledger.llm.quality import fit_quality_model, with_quality
from kioskledger.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, with_secrets
from kioskledger.llm.text_statistics import (
    STATISTIC_COLUMNS,
    is_too_short_or_repetitive,
    with_text_statistics,
)
from kioskledger.llm.token_alignment import (
    SHAPE_COLUMNS,
    SUPPORT_COLUMNS,
    count_links,
    tokenize_with_both,
    with_alignment,
)
from kioskledger.llm.tokenizing import Encoder
from kioskledger.llm.toxicity import fit_toxicity_model, with_toxicity
from kioskledger.llm.vector_codes import encode_vectors, fit_quantiser, with_group_error
from kioskledger.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary

DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding a quarter of the labels out of training."""
    docs = read_documents(spark, folder)
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic", held_out)
    )
    return _select_predictions(with_toxicity(docs, model), held_out)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> AdditiveModel:
    """Train the quality model on ``docs``, holding out the labels of a fifth of the ids."""
    return fit_quality_model(
        docs, _read_training_labels(spark, folder, "quality", in_fold(0, 5))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out."""
    docs = read_documents(spark, folder)
    return _select_predictions(
        with_quality(docs, train_quality_model(spark, docs, folder)), in_fold(0, 5)
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text statistics, remove per-source boilerplate lines and flag documents to keep."""
    cleaned_df = with_frequent_lines_removed(
        with_text_statistics(read_documents(spark, folder))
    )
    failed = is_too_short_or_repetitive()
    return cleaned_df.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        failed.alias("base_failed"),
        (~failed & ~col("depleted")).alias("kept"),
        "removed_lines",
        "removed_words",
        "clean_text",
    )


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, counting and hashing the generic ones.

    Generic spans cover the whole match, so an assignment's span starts at its keyword.
    """
    generic_rules = [replace(rule, whole_match=True) for rule in GENERIC_RULES]
    secrets_df = with_secrets(
        read_documents(spark, folder), [*generic_rules, *FORMAT_RULES]
    )
    return _build_span_report(
        secrets_df, "secrets", [rule.kind for rule in generic_rules]
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII as ``kind:start:end``, counting and hashing pattern matches."""
    docs = read_documents(spark, folder)
    pii_df = with_pii_spans(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return _build_span_report(pii_df, "personal_data", PATTERN_KINDS)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences, with each segment's position, checksum and ``ids``."""
    path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    stream = build_token_stream(docs, Encoder.from_file(path, by_word=True), END_ID)
    return split_token_stream(stream, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_documents(spark, folder)).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words to sample from each document for a mixture the size of the corpus."""
    docs = read_documents(spark, folder)
    plan_df = with_sampling_plan(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    return find_duplicate_clusters(read_documents(spark, folder)).drop("digest")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report the removed spans."""
    cleaned_df = with_repeats_removed(read_documents(spark, folder), across_only=True)
    return cleaned_df.select("doc_id", "removed_chars", "removed_spans", "clean_text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = read_documents(spark, folder)
    held_out = in_fold(1, 5)
    model = fit_katz_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimates.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and piece tokens, and report pair frequency statistics."""
    corpus = tokenize_with_both(
        read_documents(spark, folder).select("doc_id", "text"),
        ByteLevelVocabulary.from_file(
            _tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir), True
        ),
        PieceVocabulary.from_file(
            _tokenizer_path(PIECE_TOKENIZER_FILE, tokenizer_dir), True
        ),
    )
    digest = (
        when(col("n_a") > 0, sha2("groups", 256)).otherwise("").alias("groups_sha256")
    )
    return with_alignment(corpus, count_links(corpus)).select(
        "doc_id", *SHAPE_COLUMNS, *SUPPORT_COLUMNS, digest
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise each valid embedding to an 8-byte code, with per-vector and per-label error."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    quantiser = fit_quantiser(vectors)
    encoded_df = encode_vectors(vectors, quantiser).select(
        "vec_id", "label", "code", "error"
    )
    codebooks_csv = ",".join(map(str, quantiser.entries.ravel()))
    return with_group_error(encoded_df, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(sha256(codebooks_csv.encode()).hexdigest()).alias("codebooks_sha256"),
    )
