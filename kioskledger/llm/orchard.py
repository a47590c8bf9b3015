"""Exact nearest-neighbour search over a codebook, without computing every distance.

If the current best entry is at distance d from a point, then by the triangle inequality no entry
more than 2d from that entry can be closer to the point. Each entry therefore stores its neighbours
sorted by distance, and the search scans the best entry's list only up to that bound (Orchard,
"A fast nearest-neighbor search algorithm").
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class NearestNeighbours(NamedTuple):
    """Each point's nearest entry and squared distance, and the total number of distances computed."""

    index: np.ndarray
    distance: np.ndarray
    measured: int


@dataclass(frozen=True)
class Codebook:
    """Integer vectors, each with its ``neighbours`` in ascending squared distance (``gaps``)."""

    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> "Codebook":
        """Build sorted neighbour lists. Each entry is last in its own, beyond any search bound."""
        pairwise_distances = _squared_norms(entries[:, None] - entries[None])
        np.fill_diagonal(pairwise_distances, np.iinfo(np.int64).max)
        neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")
        return cls(
            entries,
            neighbours,
            np.take_along_axis(pairwise_distances, neighbours, axis=1),
        )

    def nearest(self, points: np.ndarray) -> NearestNeighbours:
        """Run a vectorized search for all points, starting at entry 0. Ties go to the lowest index."""
        num_entries = len(self.entries)
        num_distances = len(points)
        best_index, cursor = np.zeros((2, len(points)), np.int64)
        best_distance = _squared_norms(points - self.entries[0])
        visited = np.zeros(len(points) * num_entries, bool)
        visited[::num_entries] = True

        active_rows = np.arange(len(points))
        while len(active_rows):
            flat_indices = best_index[active_rows] * num_entries + cursor[active_rows]
            within_bound = (
                self.gaps.take(flat_indices) <= 4 * best_distance[active_rows]
            )
            active_rows = active_rows[within_bound]
            candidates = self.neighbours.take(flat_indices[within_bound])
            cursor[active_rows] += 1

            unvisited = ~visited[active_rows * num_entries + candidates]
            rows = active_rows[unvisited]
            candidates = candidates[unvisited]
            visited[rows * num_entries + candidates] = True
            distances = _squared_norms(
                points.take(rows, 0) - self.entries.take(candidates, 0)
            )
            num_distances += len(rows)

            is_better = distances < best_distance[rows] + (
                candidates < best_index[rows]
            )
            improved = rows[is_better]
            best_index[improved], best_distance[improved], cursor[improved] = (
                candidates[is_better],
                distances[is_better],
                0,
            )
        return NearestNeighbours(best_index, best_distance, num_distances)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
