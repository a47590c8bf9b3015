"""Cluster near-duplicate documents with MinHash LSH, and keep one document per cluster."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    unhex,
)

from kioskledger.llm.arrays import (
    combine_hashes,
    to_list_array,
    group_offsets,
    positions_in_group,
)
from kioskledger.llm.bucket_links import candidate_groups, link_within_groups
from kioskledger.llm.columns import text_or_empty
from kioskledger.llm.dart_minhash import compute_signatures, weighted_shingles
from kioskledger.llm.ngrams import hash_ngrams
from kioskledger.llm.runtime import (
    apply_text_udf,
    stored,
    unique_column_name,
    with_lookup,
)
from kioskledger.operators.joins import broadcast_if_small, build_lookup


@dataclass(frozen=True)
class LshConfig:
    """MinHash LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    They are compared if their signatures agree in all ``rows`` of one of the ``bands``. With the
    defaults, the false negative rate is 3 in a million for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return one LSH bucket key per signature band for each text."""
        signatures = compute_signatures(
            weighted_shingles(texts, self.shingle_words), self.bands * self.rows
        )
        keys = hash_ngrams(signatures.reshape(-1, self.rows).T)
        return to_list_array(keys.view(np.int64), np.full(len(texts), self.bands))

    def occurrences(self, texts: pa.Array) -> pa.ListArray:
        """Return one key per unit of shingle weight for each text.

        The Jaccard similarity of these key sets equals the weighted similarity of the shingles.
        """
        shingles = weighted_shingles(texts, self.shingle_words)
        keys = combine_hashes(
            np.repeat(shingles.elements, shingles.weights),
            positions_in_group(shingles.weights),
        )
        sizes = np.diff(group_offsets(shingles.weights)[group_offsets(shingles.counts)])
        return to_list_array(keys.view(np.int64), sizes)


def find_duplicate_clusters(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``class_id`` and ``kept`` for each input row.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its lowest id,
    and that document is kept; null ids sort last, and ties go to the lower digest. Every match is
    verified against the actual shingles. Case and whitespace are ignored, and all texts without
    words, including nulls, form one cluster. Duplicate rows get the same result. Other columns are
    ignored.

    Exact duplicates are merged first, and only texts that share a bucket are read a second time.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(_document_key().alias("identity"), "text")
    buckets = apply_text_udf(spark, config.buckets, "array<bigint>").alias("buckets")
    doc_buckets = stored(keyed_docs.select("identity", "identity.digest", buckets))
    nodes = stored(
        doc_buckets.groupBy("digest")
        .agg(F.min("identity").alias("identity"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )

    group_members = stored(
        candidate_groups(nodes.select("node", explode("buckets").alias("bucket")))
    )
    candidates = nodes.join(group_members.select("node").distinct(), "node").select(
        "node", "identity.*"
    )
    candidate_keys = broadcast_if_small(stored(candidates)).select(
        "node", struct(*candidates.columns[1:]).alias("identity")
    )
    candidate_texts = (
        keyed_docs.join(candidate_keys, "identity")
        .groupBy("node")
        .agg(first("text").alias("text"))
    )
    occurrences = apply_text_udf(spark, config.occurrences, "array<bigint>").alias(
        "items"
    )
    shingle_sets = stored(
        candidate_texts.select("node", occurrences).withColumn("size", size("items"))
    )
    roots = link_within_groups(group_members, shingle_sets, config.threshold)

    root = coalesce("root", "node").alias("root")
    components = nodes.join(roots, "node", "left").select("digest", "identity", root)
    representatives = build_lookup(
        components, ["root"], F.min("identity").alias("keeper")
    )
    clusters = components.join(representatives, "root").select("digest", "keeper")
    return doc_buckets.join(clusters, "digest").select(
        "identity.doc_id",
        "digest",
        col("keeper.doc_id").alias("class_id"),
        (col("identity") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`find_duplicate_clusters`.

    The lookup table contains only documents that are dropped or have duplicate rows. While it is
    small enough to broadcast, the corpus text is not shuffled.
    """
    clusters = find_duplicate_clusters(docs, config)
    key_counts = clusters.groupBy(
        struct("doc_id", "digest").alias("key"), "kept"
    ).count()
    duplicates = stored(key_counts.filter(~col("kept") | (col("count") > 1)))
    match_col = unique_column_name(docs, "verdict")
    join_key = struct(col("doc_id").alias("doc_id"), _text_digest())
    flagged_docs = with_lookup(
        docs, join_key, broadcast_if_small(duplicates), lambda match: {match_col: match}
    )

    unique_docs = flagged_docs.filter(isnull(match_col)).drop(match_col)
    if duplicates.filter("kept").isEmpty():
        return unique_docs
    copy_number = row_number().over(Window.partitionBy(match_col).orderBy("doc_id"))
    ranked_copies = flagged_docs.filter(col(match_col)["kept"]).withColumn(
        match_col, copy_number
    )
    return unique_docs.union(ranked_copies.filter(col(match_col) == 1).drop(match_col))


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _document_key() -> Column:
    """Build a key that identifies a document and sorts the cluster representative first."""
    return struct(
        isnull("doc_id").alias("no_id"), col("doc_id").alias("doc_id"), _text_digest()
    )
