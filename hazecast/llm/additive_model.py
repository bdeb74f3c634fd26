"""A generalised additive model with pairwise interactions (Lou et al., KDD 2012 and 2013).

The log-odds of the positive class are a sum of lookup table entries: one table per feature,
indexed by bin, and one per selected feature pair. Training uses cyclic gradient boosting of shallow
trees. Each tree is accumulated into its term's table, so scoring needs no tree traversal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_N_BINS = 256
_N_PAIR_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters: `n_trees` per term, scaled by `learning_rate`, and `n_pairs` interactions."""

    n_trees: int = 60
    learning_rate: float = 0.05
    n_pairs: int = 8


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _table_shape(term: Term) -> tuple[int, ...]:
    return (_N_BINS,) if len(term) == 1 else (_N_PAIR_BINS, _N_PAIR_BINS)


def _cell_indices(bins: Sequence[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the flattened lookup table for `term`."""
    shape = _table_shape(term)
    return np.ravel_multi_index(
        [bins[feature] * shape[0] // _N_BINS for feature in term], shape
    )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin `edges` per feature and log-odds `tables` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term)]
        return _logistic(log_odds)


def _quantile_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return edges of roughly equal-frequency bins, each midway between two observed values."""
    sorted_values = np.sort(column)
    if not len(sorted_values):
        return sorted_values
    lower = sorted_values[np.arange(1, _N_BINS) * len(sorted_values) // _N_BINS]
    upper = np.append(sorted_values, np.inf)[
        np.searchsorted(sorted_values, lower, "right")
    ]
    return (lower + upper) / 2


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Compute leaf gain from gradient and Hessian sums stacked on the first axis."""
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _leaf_values(sums: np.ndarray) -> np.ndarray:
    return np.full(sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_PENALTY))


def _fit_single_feature_tree(sums: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a tree of at most `depth` on one feature and return its value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_values(sums)
    left_sums = np.cumsum(sums, axis=1)
    split = 1 + np.argmax(
        (_leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums))[:-1]
    )
    return np.concatenate(
        [
            _fit_single_feature_tree(child, depth - 1)
            for child in np.split(sums, [split], axis=1)
        ]
    )


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree with one split on each of two features and return its gain and per-cell values."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    gains = sum(map(_leaf_gain, quadrants))[:-1, :-1]
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    halves = np.split(sums, [row + 1], axis=1)
    leaves = [
        [_leaf_values(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
        for half in halves
    ]
    return gains[row, column], np.block(leaves)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_quantile_bin_edges(column) for column in features.T], intercept, {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def build_histogram(term: Term, cells: np.ndarray) -> np.ndarray:
        probs = _logistic(log_odds)
        shape = _table_shape(term)
        grad_hess = labels - probs, probs * (1 - probs)
        return np.stack(
            [np.bincount(cells, x, np.prod(shape)).reshape(shape) for x in grad_hess]
        )

    def boost(terms: Sequence[Term]) -> None:
        cells = {term: _cell_indices(bins, term) for term in terms}
        for term in list(terms) * boosting.n_trees:
            sums = build_histogram(term, cells[term])
            tree = (
                _fit_single_feature_tree(sums)
                if len(term) == 1
                else _fit_pair_tree(sums)[1]
            )
            step = boosting.learning_rate * tree
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.ravel()[cells[term]]

    boost([(feature,) for feature in range(len(bins))])
    pairs = list(combinations(range(len(bins)), 2))
    pairs.sort(
        key=lambda pair: -_fit_pair_tree(
            build_histogram(pair, _cell_indices(bins, pair))
        )[0]
    )
    boost(pairs[: boosting.n_pairs])
    return model
