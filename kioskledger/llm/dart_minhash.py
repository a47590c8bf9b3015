"""Weighted shingling and weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element has a weight-by-rank plane of random points ("darts"), averaging one per unit area.
Darts are derived from hashes of the element, so they are identical across sets. A dart hits a set
if it lies below the set's weight for that element. Each dart maps to one signature coordinate,
which stores the minimum rank of its hits. The probability that two sets match in a coordinate
equals their weighted Jaccard similarity.

Dart generation stops once every coordinate has a hit. This takes about k ln k darts for k
coordinates, compared with k hashes per element when using one hash function per coordinate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kioskledger.llm.arrays import (
    Words,
    combine_hashes,
    distinct,
    hash_strings,
    group_offsets,
    group_indices,
    positions_in_group,
)
from kioskledger.llm.ngrams import hash_ngrams, extract_ngrams

_SETS_PER_BATCH = 128
_BAND_BITS = 6
_EMPTY_RANK = np.iinfo(np.uint64).max
_POISSON_CDF_THRESHOLDS = np.cumsum(
    [2.0**64 / math.e / math.factorial(n) for n in range(16)]
).astype("u8")


@dataclass(frozen=True)
class WeightedSets:
    """Flattened sets: distinct ``elements``, positive ``weights`` and per-set ``counts``."""

    elements: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Extract each text's shingles of ``width`` lowercased words, weighted by occurrence count.

    A shorter text yields a single shingle, and all texts with no words yield the same one.
    """
    words = Words.of(texts)
    tokens = hash_strings(pc.utf8_lower(words.vocabulary)).take(words.ids)
    sizes = np.maximum(words.counts - width + 1, 1)
    starts = group_offsets(words.counts + 1)[:-1] + np.clip(
        words.counts - 1, 0, width - 1
    )
    doc_idx = group_indices(sizes)
    shingles = hash_ngrams(extract_ngrams(tokens, words.counts, width))[
        starts[doc_idx] + positions_in_group(sizes)
    ]
    unique_idx, inverse = distinct(combine_hashes(shingles, doc_idx))
    return WeightedSets(
        shingles[unique_idx], np.bincount(inverse), np.bincount(doc_idx[unique_idx])
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a row of ``size`` ranks per set. Ranks have enough random bits to identify darts."""
    offsets = group_offsets(sets.counts)
    signatures = np.full((len(sets.counts), size), _EMPTY_RANK, np.uint64)
    for start in range(0, len(signatures), _SETS_PER_BATCH):
        rows = slice(start, min(start + _SETS_PER_BATCH, len(signatures)))
        members = slice(offsets[rows.start], offsets[rows.stop])
        batch = WeightedSets(
            sets.elements[members], sets.weights[members], sets.counts[rows]
        )
        _fill_signatures(batch, signatures[rows])
    return signatures


def _fill_signatures(sets: WeightedSets, signatures: np.ndarray) -> None:
    """Fill ``signatures`` in place with the minimum rank for each coordinate.

    Both axes are split at 1, 3, 7, 15 and so on, into weight levels and rank bands.
    """
    level_counts = np.ceil(np.log2(sets.weights + 1.0)).astype(np.int64).clip(min=1)
    element_idx, level = group_indices(level_counts), positions_in_group(level_counts)
    coverage = np.minimum(
        (sets.weights[element_idx] - (2.0**level - 1)) / 2.0**level, 1
    )
    seed, set_idx = (
        combine_hashes(sets.elements[element_idx], level),
        group_indices(sets.counts)[element_idx],
    )

    size = signatures.shape[1]
    for band in range(2**_BAND_BITS - 1):
        region, rank, bucket_hash = _generate_darts(seed, level, coverage, band)
        np.minimum.at(
            signatures.reshape(-1),
            set_idx[region] * size + (bucket_hash * size >> 32),
            rank,
        )
        incomplete = (signatures.max(axis=1) == _EMPTY_RANK)[set_idx]
        if not incomplete.any():
            return
        seed, level, coverage, set_idx = (
            arr[incomplete] for arr in (seed, level, coverage, set_idx)
        )


def _generate_darts(
    seed: np.ndarray, level: np.ndarray, coverage: np.ndarray, band: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the region, rank and 32-bit hash of darts in each region's ``coverage`` fraction.

    A region is a grid of ``2 ** band`` weight strips by ``2 ** level`` rank steps. Each cell has
    unit area, so its dart count is Poisson(1). Strips entirely above the weight are skipped.
    """
    strips = coverage * 2.0**band
    cell_counts = np.ceil(strips).astype(np.int64) << level
    cell_region = group_indices(cell_counts)
    cell_position = positions_in_group(cell_counts)
    cell_seed = combine_hashes(seed[cell_region], (cell_position << _BAND_BITS) | band)

    dart_counts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_seed)
    cell = group_indices(dart_counts)
    region = cell_region[cell]
    position = cell_position[cell]
    rank_hash = combine_hashes(cell_seed[cell], positions_in_group(dart_counts))
    weight_hash = combine_hashes(rank_hash, 0)

    dart_level = level[region]
    hit = (position >> dart_level) + (weight_hash >> 32) * 2.0**-32 < strips[region]
    band_offset = (position << (63 - dart_level) << 1).view(np.uint64) | (
        rank_hash >> dart_level.view(np.uint64)
    )
    rank = (band_offset >> _BAND_BITS) | (band << (64 - _BAND_BITS))
    return region[hit], rank[hit], (weight_hash[hit] & 0xFFFFFFFF).view(np.int64)
