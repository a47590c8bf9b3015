import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kioskledger.llm.orchard import Codebook
from kioskledger.llm.queries import vector_codes
from kioskledger.llm.vector_codes import (
    decode_vector,
    encode_vectors,
    fit_quantiser,
    with_group_error,
)
from tests.support import row_multiset

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def make_embeddings_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def reference_codes(table):
    """Compute expected codes using Lloyd's algorithm, brute-force search and Python integers."""

    def find_nearest(codebook, subvector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    rows = [
        (row["vec_id"], [math.floor(4096 * x) for x in row["embedding"]], row["label"])
        for row in table.sort_by("vec_id").to_pylist()
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    split_vectors = [np.reshape(vector, (8, -1)).tolist() for _, vector, _ in rows]
    codebooks = [list(subvectors[:16]) for subvectors in zip(*split_vectors)]
    for codebook, subvectors in [*zip(codebooks, zip(*split_vectors))] * 6:
        assignments = [find_nearest(codebook, subvector)[1] for subvector in subvectors]
        for cluster in set(assignments):
            members = [
                subvector
                for subvector, assigned in zip(subvectors, assignments)
                if assigned == cluster
            ]
            codebook[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]

    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    encodings = [
        [*zip(*map(find_nearest, codebooks, subvectors))]
        for subvectors in split_vectors
    ]
    error_by_label = Counter()
    for (_, _, label), (distances, _) in zip(rows, encodings):
        error_by_label[label] += sum(distances)
    return Counter(
        (
            vec_id,
            bytes(indexes).hex(),
            sum(distances),
            error_by_label[label],
            digest.hexdigest(),
        )
        for (vec_id, _, label), (distances, indexes) in zip(rows, encodings)
    )


@pytest.mark.parametrize(
    "size, width, spread", [(1, 2, 9), (16, 1, 3), (16, 8, 2), (200, 3, 50)]
)
def test_nearest_centroid_search_matches_brute_force_including_ties(
    size, width, spread
):
    rng = np.random.default_rng(size)
    centroids, points = (
        rng.integers(-spread, spread, (n, width)) for n in (size, 3_000)
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = Codebook.of(centroids).nearest(points)
    assert (result.index == distances.argmin(axis=1)).all()
    assert (result.distance == distances.min(axis=1)).all()


def test_nearest_centroid_search_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    centroids, points = (rng.integers(0, 10_000, (n, 2)) for n in (256, 1_000))
    assert Codebook.of(centroids).nearest(points).measured < 0.15 * 256 * 1_000


def test_sample_codes_match_reference_quantiser(spark, sample_dir):
    expected = reference_codes(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    assert row_multiset(vector_codes(spark, sample_dir)) == expected


@pytest.mark.parametrize("usable", [0, 5, 90])
def test_edge_case_codes_match_reference_quantiser(spark, tmp_path, usable):
    rng = random.Random(usable)
    values = [-0.5, -1e-9, 0.0, 0.25]
    rows = [
        (-i, rng.choices(values, k=16), rng.choice([0, 1, None])) for i in range(usable)
    ]
    rows += rows[:3] + [(None, vector, label) for _, vector, label in rows[:1]]
    rows += [
        (-999, [0.0] * 15 + [invalid], 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    table = make_embeddings_table([*rows, (-999, None, None)])
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert row_multiset(vector_codes(spark, str(tmp_path))) == reference_codes(table)


def test_small_dataset_round_trips_with_mixed_lengths_and_conflicting_columns(spark):
    rows = [
        (1, [0.5, -0.25, 3.0], 7),
        (2, [], 7),
        (3, [1.0], 7),
        (4, [1e30, 0.0, -1e30], 7),
    ]
    input_df = spark.createDataFrame(make_embeddings_table(rows)).selectExpr(
        "*", "1 key", "2 encoded", "3 ERROR"
    )
    quantiser = fit_quantiser(input_df, parts=2, rounds=1)
    encoded_df = with_group_error(
        encode_vectors(input_df, quantiser), "label", "of_label"
    )
    decoded_df = encoded_df.withColumn(
        "back", decode_vector(col("code"), quantiser)
    ).sort("vec_id")
    *exact_rows, clipped_row = decoded_df.collect()
    for row in exact_rows:
        assert row.back == pytest.approx((row.embedding + [0] * 4)[:4], abs=1 / 4096)
        assert (row.key, row.encoded, row.error, row.of_label) == (1, 2, 0, 0)
    assert (
        clipped_row.back[0] == pytest.approx(-clipped_row.back[2])
        and 2e4 < clipped_row.back[0] < 1e6
    )
