"""Count id pairs in dense vectors indexed by a minimal perfect hash.

Individual pair occurrences are never shuffled. Distinct pairs are sharded by their second id, and a
perfect hash is built for each shard. Each task then counts its own partition into one vector per
shard, and the vectors are summed by tree aggregation.

Shards are broadcast in groups called *waves*, each holding at most ``wave_pairs`` pairs based on
measured shard sizes. Two vocabularies have so few overlapping tokens that a single wave is almost
always enough; otherwise the input is scanned once per wave.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, inline, shiftright, size

from kioskledger.llm.arrays import to_list_array, group_offsets, single_row_table
from kioskledger.llm.perfect_hash import PerfectHash
from kioskledger.llm.runtime import prepare_workers, stored
from kioskledger.operators.partitioning import repartition_for_explode

PairExtractor = Callable[[pa.RecordBatch], np.ndarray]
_HASH_SCHEMA = (
    "shard int, words array<bigint>, bounds array<bigint>, keys array<bigint>"
)
_VECTOR_SCHEMA = "shard int, node int, counts array<bigint>"
_ID_MASK = 2**32 - 1


@dataclass(frozen=True)
class PairCountConfig:
    """Pairs per shard, pairs per broadcast and tree aggregation fan-in. None affects the results.

    Each pair takes about 17 bytes in a broadcast.
    """

    shard_pairs: int = 2**16
    wave_pairs: int = 2**22
    fan_in: int = 64


def encode_pair_keys(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one int64 key. Ids must be below 2**31."""
    return second_ids.astype(np.int64) << 32 | first_ids


@dataclass(frozen=True)
class Wave:
    """Perfect hashes for a group of shards whose count vectors are concatenated.

    ``shards`` is the total number of shards across all waves.
    """

    shards: int
    hashes: dict[int, PerfectHash]

    @classmethod
    def of(cls, table: pa.Table, num_shards: int) -> "Wave":
        """Build a wave from rows of the stored table, preserving their order."""
        columns = [
            [row.values.to_numpy() for row in table[name]]
            for name in ("words", "bounds", "keys")
        ]
        hashes = [
            PerfectHash(words.view(np.uint64), *rest) for words, *rest in zip(*columns)
        ]
        return cls(num_shards, dict(zip(table["shard"].to_pylist(), hashes)))

    @property
    def sizes(self) -> list[int]:
        """The number of distinct pairs in each shard."""
        return [len(shard_hash.keys) for shard_hash in self.hashes.values()]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each pair key's index in the wave's vector, or -1 if it is not in the wave."""
        slots = np.full(len(keys), -1)
        shard_ids = (keys >> 32) % self.shards
        for (shard, shard_hash), offset in zip(
            self.hashes.items(), group_offsets(self.sizes)
        ):
            key_idx = np.flatnonzero(shard_ids == shard)
            shard_slots = shard_hash.slots(keys[key_idx])
            slots[key_idx] = np.where(shard_slots >= 0, offset + shard_slots, -1)
        return slots


@dataclass(frozen=True)
class CountedWave:
    """A wave with its ``counts``. The ``best`` mask flags the most frequent pairs per second id."""

    wave: Wave
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, num_shards: int) -> "CountedWave":
        """Build from rows of the stored table, appending a sentinel slot for unknown pairs."""
        counts, keys = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("counts", "keys")
        )
        max_counts = np.zeros((keys.max(initial=0) >> 32) + 1, np.int64)
        np.maximum.at(max_counts, keys >> 32, counts)
        is_best = counts == max_counts[keys >> 32]
        return cls(
            Wave.of(table, num_shards), np.append(counts, 0), np.append(is_best, False)
        )


@dataclass(frozen=True)
class PairCounts:
    """A stored ``table`` of per-shard hashes and ``counts``, plus the shard range of each wave."""

    table: DataFrame
    shards: int
    waves: list[range]

    def load(self, shard_range: range) -> CountedWave:
        """Collect one wave to the driver for broadcasting."""
        return CountedWave.of(
            _collect_shard_group(self.table, shard_range), self.shards
        )

    def pairs(self, first_col: str, second_col: str) -> DataFrame:
        """Return one row per distinct pair, with its ids in the named columns and its ``count``."""
        return self.table.select(inline(arrays_zip("keys", "counts"))).select(
            col("keys").bitwiseAND(_ID_MASK).alias(first_col),
            shiftright("keys", 32).alias(second_col),
            col("counts").alias("count"),
        )


def count_pairs(
    df: DataFrame,
    extract_pairs: PairExtractor,
    config: PairCountConfig = PairCountConfig(),
) -> PairCounts:
    """Count the pairs that ``extract_pairs`` returns for the batches of a stored DataFrame.

    Pairs must be encoded with :func:`encode_pair_keys`.
    """
    prepare_workers(df.sparkSession)
    keys_df = stored(_distinct_keys(df, extract_pairs, config.wave_pairs))
    num_shards = max(math.ceil(keys_df.count() / config.shard_pairs), 1)
    sharded_df = keys_df.withColumn(
        "shard", (shiftright("key", 32) % num_shards).cast("int")
    )
    hashes_df = stored(
        repartition_for_explode(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(_build_shard_hash, _HASH_SCHEMA)
    )
    shard_ranges = _plan_shard_groups(
        dict(hashes_df.select("shard", size("keys")).collect()),
        num_shards,
        config.wave_pairs,
    )

    def count_wave(shard_range: range) -> DataFrame:
        vectors_df = _count_per_partition(
            df,
            extract_pairs,
            Wave.of(_collect_shard_group(hashes_df, shard_range), num_shards),
        )
        return _tree_sum(stored(vectors_df), config.fan_in)

    counts_df = reduce(lambda a, b: a.union(b), map(count_wave, shard_ranges))
    return PairCounts(
        stored(hashes_df.join(counts_df.hint("merge"), "shard")),
        num_shards,
        shard_ranges,
    )


def _distinct_keys(
    df: DataFrame, extract_pairs: PairExtractor, max_buffered_keys: int
) -> DataFrame:
    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = pa.array([], pa.int64())
        for batch in batches:
            seen = pa.chunked_array([seen, extract_pairs(batch)]).unique()
            if len(seen) > max_buffered_keys:
                yield pa.record_batch({"key": seen})
                seen = seen[:0]
        yield pa.record_batch({"key": seen})

    return df.mapInArrow(deduplicate_partition, "key bigint").distinct()


def _build_shard_hash(keys: pa.Table) -> pa.Table:
    shard_hash = PerfectHash.of(keys["key"].to_numpy())
    arrays = {
        name: pa.scalar(values.view(np.int64))
        for name, values in vars(shard_hash).items()
    }
    return single_row_table(shard=keys["shard"][0], **arrays)


def _plan_shard_groups(
    shard_sizes: dict[int, int], num_shards: int, max_pairs: int
) -> list[range]:
    """Group consecutive shards up to ``max_pairs`` pairs. An oversized shard gets its own group."""
    shard_ranges, start, num_pairs = [], 0, 0
    for shard in range(num_shards):
        if num_pairs and num_pairs + shard_sizes.get(shard, 0) > max_pairs:
            shard_ranges.append(range(start, shard))
            start, num_pairs = shard, 0
        num_pairs += shard_sizes.get(shard, 0)
    return [*shard_ranges, range(start, num_shards)]


def _collect_shard_group(df: DataFrame, shard_range: range) -> pa.Table:
    return df.filter(col("shard").between(shard_range[0], shard_range[-1])).toArrow()


def _count_per_partition(
    df: DataFrame, extract_pairs: PairExtractor, wave: Wave
) -> DataFrame:
    """Compute partial counts, with one leaf ``node`` of the aggregation tree per partition."""
    broadcast_wave = df.sparkSession.sparkContext.broadcast(wave)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = list(broadcast_wave.value.hashes)
        shard_sizes = broadcast_wave.value.sizes
        vector = np.zeros(sum(shard_sizes) + 1, np.int64)
        for batch in batches:
            keys, batch_counts = pa.array(extract_pairs(batch)).value_counts().flatten()
            vector[
                broadcast_wave.value.slots(keys.to_numpy())
            ] += batch_counts.to_numpy()
        node_ids = np.full(len(shard_ids), TaskContext.get().partitionId(), np.int32)
        counts = to_list_array(vector[:-1], shard_sizes)
        yield pa.record_batch(
            {"shard": np.int32(shard_ids), "node": node_ids, "counts": counts}
        )

    return df.mapInArrow(count_partition, _VECTOR_SCHEMA)


def _tree_sum(vectors_df: DataFrame, fan_in: int) -> DataFrame:
    def sum_children(children: pa.Table) -> pa.Table:
        counts = pa.scalar(sum(row.values.to_numpy() for row in children["counts"]))
        return single_row_table(
            shard=children["shard"][0], node=children["node"][0], counts=counts
        )

    (max_node_id,) = vectors_df.agg(F.max("node")).first()
    while max_node_id:
        parents_df = vectors_df.withColumn(
            "node", floor(col("node") / fan_in).cast("int")
        )
        vectors_df = parents_df.groupBy("shard", "node").applyInArrow(
            sum_children, _VECTOR_SCHEMA
        )
        max_node_id //= fan_in
    return vectors_df.drop("node")
