"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
Features are binned. Boosting cycles through them, adding a shallow single-feature tree to each feature's
lookup table. Interaction terms are then fitted in the same way for the pairs that best explain the residuals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# L2 regularisation: shrinks the value of a leaf with few or already well-predicted rows.
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for fitting main effects and pairwise interactions."""

    bins: int = 128
    rounds: int = 40
    leaves: int = 3
    pairs: int = 6
    pair_bins: int = 16
    pair_rounds: int = 15
    learning_rate: float = 0.1


@dataclass
class Term:
    """A lookup table of log-odds contributions over the bins of one or two features."""

    features: tuple[int, ...]
    cuts: list[np.ndarray]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.cuts, strict=True)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the contribution of each term."""

    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of feature values."""
        total = np.full(len(values), self.intercept)
        for term in self.terms:
            total += term.table.ravel()[term.cells(values)]
        return total

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.log_odds(values))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit a model to a feature matrix and 0/1 labels. With no training rows, the model predicts probability 0.5."""
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    )
    if not len(labels):
        return model

    def boost(
        terms: list[Term], n_rounds: int, fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        log_odds = model.log_odds(values)
        cells_by_term = [term.cells(values) for term in terms]
        for _ in range(n_rounds):
            for term, cell_indices in zip(terms, cells_by_term, strict=True):
                step = settings.learning_rate * fit_tree(
                    _histogram(
                        cell_indices, _derivatives(labels, log_odds), term.table.shape
                    )
                )
                term.table += step
                log_odds += step.ravel()[cell_indices]
        model.terms += terms

    main_edges, pair_edges = (
        [_compute_bin_edges(column, n_bins) for column in values.T]
        for n_bins in (settings.bins, settings.pair_bins)
    )
    main_effects = [
        _empty_term((feature,), main_edges) for feature in range(values.shape[1])
    ]
    boost(
        main_effects,
        settings.rounds,
        lambda sums: _fit_single_feature_tree(sums, settings.leaves),
    )
    top_pairs = _rank_pairs(
        values, pair_edges, _derivatives(labels, model.log_odds(values))
    )[: settings.pairs]
    boost(
        [_empty_term(pair, pair_edges) for pair in top_pairs],
        settings.pair_rounds,
        _fit_interaction_tree,
    )
    return model


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent distinct values, at the quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 8]
    lower_indices = np.union1d(
        np.searchsorted(distinct, quantiles[quantiles < distinct[-1]]),
        widest_gap_indices,
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _empty_term(features: tuple[int, ...], bin_edges: Sequence[np.ndarray]) -> Term:
    return Term(
        features,
        [bin_edges[feature] for feature in features],
        np.zeros([len(bin_edges[feature]) + 1 for feature in features]),
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient (residual) and Hessian of the log loss for each row."""
    probability = sigmoid(log_odds)
    return labels - probability, probability * (1 - probability)


def _histogram(
    cell_indices: np.ndarray, derivatives: Sequence[np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + LEAF_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_single_feature_tree(sums: np.ndarray, n_leaves: int) -> np.ndarray:
    """Fit a tree to one feature's histogram, best split first, and return the leaf value for each bin."""
    prefix_sums = np.pad(np.cumsum(sums, axis=1), ((0, 0), (1, 0)))
    bounds = [0, sums.shape[1]]
    for _ in range(n_leaves - 1):
        gains = np.zeros(prefix_sums.shape[1])
        for low, high in pairwise(bounds):
            left = prefix_sums[:, low:high] - prefix_sums[:, [low]]
            parent = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low:high] = _gain(left) + _gain(parent - left) - _gain(parent)
        bounds = sorted({*bounds, int(gains.argmax())})
    return np.repeat(_leaf_value(np.diff(prefix_sums[:, bounds])), np.diff(bounds))


def _quadrant_sums(sums: np.ndarray) -> np.ndarray:
    """Return the derivative sums in the four quadrants for every pair of candidate split points."""
    low_low = sums.cumsum(axis=1).cumsum(axis=2)
    low_high = low_low[:, :, -1:] - low_low
    high_low = low_low[:, -1:, :] - low_low
    return np.stack(
        [
            low_low,
            low_high,
            high_low,
            low_low[:, -1:, -1:] - low_low - low_high - high_low,
        ],
        axis=-1,
    )


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features, and return the leaf value for each cell."""
    quadrants = _quadrant_sums(sums)
    split_row, split_column = np.unravel_index(
        _gain(quadrants).sum(axis=-1).argmax(), sums.shape[1:]
    )
    rows, columns = np.indices(sums.shape[1:])
    return _leaf_value(quadrants[:, split_row, split_column])[
        2 * (rows > split_row) + (columns > split_column)
    ]


def _rank_pairs(
    values: np.ndarray, bin_edges: list[np.ndarray], derivatives: Sequence[np.ndarray]
) -> list[tuple]:
    """Rank all feature pairs by the gain of their best interaction tree, highest first."""
    bins = [
        np.searchsorted(edges, column)
        for edges, column in zip(bin_edges, values.T, strict=True)
    ]

    def score_interaction(pair: tuple[int, int]) -> float:
        shape = [len(bin_edges[feature]) + 1 for feature in pair]
        sums = _histogram(bins[pair[0]] * shape[1] + bins[pair[1]], derivatives, shape)
        return _gain(_quadrant_sums(sums)).sum(axis=-1).max()

    return sorted(
        combinations(range(len(bin_edges)), 2), key=score_interaction, reverse=True
    )
