"""Compress vectors to one byte per subvector, using product quantisation with Orchard's search.

All arithmetic uses integers, so codebooks and codes are deterministic across partitionings and
retries. Vectors are never shuffled: in each training iteration, a task emits only partial sums.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    conv,
    flatten,
    forall,
    lit,
    sequence,
    size,
    substring,
    transform,
    try_sum,
)

from kioskledger.llm.arrays import from_byte_buffer, group_indices, positions_in_group
from kioskledger.llm.orchard import Codebook
from kioskledger.llm.runtime import (
    prepare_workers,
    stored,
    with_struct_fields,
    with_lookup,
)
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.ordering import long_array_literal


@dataclass(frozen=True)
class QuantisationGrid:
    """Maps components to ``floor(scale * x)`` and vectors to ``parts`` subvectors of size ``width``.

    Shorter vectors are zero-padded. Components are clipped so that a vector's squared error cannot
    overflow 64 bits. For 64 components at a scale of 4096, the limit is about 23,000.
    """

    scale: int
    parts: int
    width: int

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into fixed-point subvectors, with shape ``(parts, len(vectors), width)``."""
        lengths = vectors.value_lengths().to_numpy()
        dimension = self.parts * self.width
        if lengths.max(initial=0) > dimension:
            raise ValueError(
                f"the codebooks are for vectors of at most {dimension} components"
            )
        limit = math.isqrt(2**59 // dimension) // self.scale
        values = vectors.flatten().to_numpy().astype(np.float64).clip(-limit, limit)
        fixed_point = np.zeros((len(vectors), dimension), np.int64)
        fixed_point[group_indices(lengths), positions_in_group(lengths)] = np.floor(
            values * self.scale
        )
        return np.ascontiguousarray(
            fixed_point.reshape(-1, self.parts, self.width).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class ProductQuantiser:
    """One codebook per subspace. ``entries`` has shape ``(parts, num_centroids, width)``."""

    grid: QuantisationGrid
    entries: np.ndarray

    @cached_property
    def _codebooks(self) -> list[Codebook]:
        return [Codebook.of(centroids) for centroids in self.entries]

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index and squared distance for each subvector.

        ``parts`` is the output of :meth:`QuantisationGrid.cut`.
        """
        indexes, distances, _ = zip(*map(Codebook.nearest, self._codebooks, parts))
        return np.stack(indexes), np.stack(distances)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN component."""
    return coalesce(forall(vector, lambda x: F.abs(x) < math.inf), lit(False))


def fit_quantiser(
    vectors: DataFrame,
    parts: int = 8,
    num_centroids: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> ProductQuantiser:
    """Fit one codebook per subspace on all valid vectors, using Lloyd's algorithm.

    Centroids are initialised from the vectors with the lowest keys, with nulls last and ties broken
    by vector. With fewer vectors than ``num_centroids``, there is one centroid per vector, and none
    for empty input. Each iteration sets a centroid to the floored mean of its assigned subvectors,
    or leaves it unchanged if its cluster is empty. Rows are not deduplicated. The longest vector
    determines the subvector width.
    """
    if not 0 < num_centroids <= 256:
        raise ValueError("an entry's index must fit in a byte")
    prepare_workers(vectors.sparkSession)
    valid_vectors = (
        vectors.filter(is_valid_vector(vector_col))
        .select(key_col, vector_col)
        .toDF("key", "vector")
    )
    max_dimension = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
    grid = QuantisationGrid(scale, parts, math.ceil(max_dimension / parts))
    seeds = (
        valid_vectors.orderBy(asc_nulls_last("key"), "vector")
        .limit(num_centroids)
        .toArrow()
    )
    quantiser = ProductQuantiser(grid, grid.cut(seeds["vector"].combine_chunks()))
    for _ in range(rounds if len(seeds) else 0):
        quantiser = _update_centroids(quantiser, valid_vectors.select("vector"))
    return quantiser


def _update_centroids(
    quantiser: ProductQuantiser, vectors: DataFrame
) -> ProductQuantiser:
    parts, num_centroids, width = quantiser.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the component sums of each centroid's subvectors, followed by their count."""
        sums = np.zeros((parts, num_centroids, width + 1), np.int64)
        for batch in batches:
            subvectors = quantiser.grid.cut(batch["vector"])
            centroid_ids = (
                quantiser.assign(subvectors)[0]
                + num_centroids * np.arange(parts)[:, None]
            )
            with_counts = np.pad(
                subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1
            )
            flat_indexes = centroid_ids[..., None] * (width + 1) + np.arange(width + 1)
            np.add.at(sums.reshape(-1), flat_indexes.ravel(), with_counts.ravel())
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = vectors.mapInArrow(sum_partition, "place bigint, value bigint")
    totals = (
        partial_sums.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    sums, counts = np.split(
        totals["value"].to_numpy().reshape(parts, num_centroids, -1), [width], axis=2
    )
    means = np.where(counts > 0, sums // np.maximum(counts, 1), quantiser.entries)
    return ProductQuantiser(quantiser.grid, means)


def encode_vectors(
    vectors: DataFrame, quantiser: ProductQuantiser, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, adding its ``code`` and squared quantisation ``error``.

    A code has one byte per subvector, and the error is in grid units. Existing columns with those
    two names are overwritten and all others are preserved. No shuffle is required.
    """
    prepare_workers(vectors.sparkSession)

    @arrow_udf("struct<code: binary, error: bigint>")
    def encode(batch: pa.Array) -> pa.Array:
        indexes, distances = quantiser.assign(quantiser.grid.cut(batch))
        offsets = np.arange(len(batch) + 1) * len(indexes)
        codes = from_byte_buffer(indexes.T.ravel().astype(np.uint8), offsets)
        return pa.record_batch(
            {"code": codes, "error": distances.sum(axis=0)}
        ).to_struct_array()

    return with_struct_fields(
        vectors.filter(is_valid_vector(vector_col)),
        encode(vector_col),
        ["code", "error"],
    )


def decode_vector(code: Column, quantiser: ProductQuantiser) -> Column:
    """Reconstruct a vector from its code, using the midpoint of each centroid's grid cell."""
    parts, num_centroids, width = quantiser.entries.shape
    flat_centroids = long_array_literal(quantiser.entries.ravel().tolist())

    def get_centroid(part: Column) -> Column:
        index = conv(F.hex(substring(code, part + 1, 1)), 16, 10).cast("int")
        return F.slice(
            flat_centroids, (part * num_centroids + index) * width + 1, width
        )

    fixed_point = flatten(transform(sequence(lit(0), lit(parts - 1)), get_centroid))
    return transform(
        fixed_point, lambda component: (component + 0.5) / quantiser.grid.scale
    )


def with_group_error(encoded: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add the total ``error`` per ``group_col`` value, or null if the sum overflows 64 bits.

    Null keys form one group. Only partial sums are shuffled by group, so skewed groups are safe.
    """
    rows = stored(encoded)
    group_errors = stored(
        rows.groupBy(col(group_col).alias("key")).agg(try_sum("error").alias("error"))
    )
    return with_lookup(
        rows,
        col(group_col),
        broadcast_if_small(group_errors),
        lambda s: {output_col: s["error"]},
    )
