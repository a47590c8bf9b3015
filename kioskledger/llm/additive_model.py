"""A generalised additive model with pairwise interactions (Lou, Caruana et al., 2013).

The log-odds are a sum of lookup tables: one over the bins of each feature, and one over coarser
bins for each of a few feature pairs. The tables are trained by boosting shallow trees, cycling
through the terms round-robin so that no feature is favoured by its position in the order.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from kioskledger.llm.arrays import sigmoid


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. ``shrinkage`` is L2 regularisation on the leaf values."""

    bins: int = 128
    pair_coarseness: int = 8
    pairs: int = 6
    cycles: int = 40
    tree_depth: int = 2
    learning_rate: float = 0.05
    shrinkage: float = 1.0


@dataclass(frozen=True)
class Term:
    """A table of log-odds with one axis per feature, and one cell per ``coarseness`` bins."""

    features: tuple[int, ...]
    coarseness: int
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            bins[list(self.features)] // self.coarseness, self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: each feature's bin ``edges``, and the terms added to the ``intercept``."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        bins = _binned(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(bins))
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: Boosting = Boosting(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    edges = [_bin_edges(values, settings.bins) for values in features.T]
    bins = _binned(features, edges)
    intercept = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    log_odds = np.full(len(labels), intercept)

    def init_term(term_features: tuple[int, ...], coarseness: int) -> Term:
        shape = [len(edges[feature]) // coarseness + 1 for feature in term_features]
        return Term(term_features, coarseness, np.zeros(shape))

    def fit_term_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        predicted = sigmoid(log_odds)
        histograms = [
            np.bincount(cells, weights * values, term.table.size).reshape(
                term.table.shape
            )
            for values in (labels - predicted, predicted * (1 - predicted))
        ]
        return _fit_tree(*histograms, settings.tree_depth, settings.shrinkage)

    def boost(terms: list[Term]) -> list[Term]:
        term_cells = [(term, term.cells(bins)) for term in terms]
        for _ in range(settings.cycles):
            for term, cells in term_cells:
                step = settings.learning_rate * fit_term_tree(term, cells)[0]
                term.table[...] += step
                log_odds[...] += step.take(cells)
        return terms

    feature_ids = range(len(edges))
    main_effects = boost([init_term((feature,), 1) for feature in feature_ids])
    interactions = [
        init_term(pair, settings.pair_coarseness)
        for pair in combinations(feature_ids, 2)
    ]
    interactions.sort(
        key=lambda term: fit_term_tree(term, term.cells(bins))[1], reverse=True
    )
    return AdditiveModel(
        edges, intercept, main_effects + boost(interactions[: settings.pairs])
    )


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.linspace(0, len(values), num_bins * 3 // 4, endpoint=False)[1:]
    quantile_indices = np.searchsorted(np.cumsum(counts[:-2]), quantiles)
    lower_indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(distinct))[: num_bins // 4]
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features.T)
        ]
    )


def _fit_tree(
    residual: np.ndarray, hessian: np.ndarray, depth: int, shrinkage: float
) -> tuple[np.ndarray, float]:
    """Fit a regression tree to a histogram. Return each cell's Newton step and the total gain."""
    if depth == 0 or residual.size == 1:
        step = residual.sum() / (hessian.sum() + shrinkage)
        return np.full(residual.shape, step), step * residual.sum()
    axis, split_index = _find_best_split(
        residual, hessian, shrinkage, look_ahead=depth > 1
    )
    children = zip(
        np.split(residual, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    tables, gains = zip(
        *(_fit_tree(*child, depth - 1, shrinkage) for child in children)
    )
    return np.concatenate(tables, axis), sum(gains)


def _find_best_split(
    residual: np.ndarray, hessian: np.ndarray, shrinkage: float, look_ahead: bool
) -> tuple[int, int]:
    """Return the axis and index of the split with the highest gain.

    A pure interaction yields no gain from any single split. With ``look_ahead``, each split is
    therefore scored by the best four quadrants it forms with a second split on the other axis.
    """

    def left_right_sums(histogram: np.ndarray) -> np.ndarray:
        left = np.cumsum(histogram, axis=-1)
        return np.stack([left, left[..., -1:] - left])

    def quadrant_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
        grid = np.moveaxis(histogram, axis, 0).reshape(histogram.shape[axis], -1)
        grid = grid if look_ahead else grid.sum(axis=1, keepdims=True)
        return left_right_sums(left_right_sums(grid).swapaxes(1, 2))[..., :-1]

    candidates = []
    for axis in np.flatnonzero(np.array(residual.shape) > 1):
        quadrant_gains = quadrant_sums(residual, axis) ** 2 / (
            quadrant_sums(hessian, axis) + shrinkage
        )
        gains = quadrant_gains.sum(axis=(0, 1)).max(axis=0)
        # Empty bins cause ties between adjacent splits; pick the middle one to maximise the margin.
        best = np.flatnonzero(gains == gains.max())
        candidates.append((gains.max(), int(axis), int(best[len(best) // 2]) + 1))
    return max(candidates)[1:]
