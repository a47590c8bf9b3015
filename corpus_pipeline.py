"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the Spark session, the output of the previous stage and the table directory.
All stages except the last preserve the input columns, including any extra ones. See each stage's
operator for how it handles null or empty texts, null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from kioskledger.llm.mixing import assign_cyclic_weights, build_mixed_corpus
from kioskledger.llm.near_duplicates import drop_near_duplicates
from kioskledger.llm.quality import with_quality
from kioskledger.llm.queries import (
    DECISION_THRESHOLD,
    SOURCE_WEIGHTS,
    pack_documents,
    train_quality_model,
    read_documents,
)
from kioskledger.llm.runtime import stored, unique_column_name
from kioskledger.llm.secret_scan import redacted, with_secrets


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no labels."""
    score_col = unique_column_name(docs, "score")
    scored = with_quality(docs, train_quality_model(spark, docs, sf_dir), score_col)
    return scored.filter(col(score_col) >= DECISION_THRESHOLD).drop(score_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for the redacted texts."""
    secrets_col = unique_column_name(docs, "secrets")
    secrets = col(secrets_col)
    cleaned = with_secrets(docs, name=secrets_col).withColumn(
        "text", redacted(col("text"), secrets)
    )
    n_chars = when(size(secrets) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).drop(secrets_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, preserving its id, and shuffle the result."""
    return build_mixed_corpus(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences: one row per document chunk, with its position and ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
