"""Scan vectors one block of dimensions at a time (ADSampling; Gao and Long, SIGMOD 2023).

After a random rotation, the fraction of the squared distance between two vectors that falls in the
first `d` of `D` dimensions follows Beta(d / 2, (D - d) / 2). A candidate whose partial distance is
too large for a true neighbour can therefore be pruned without reading its remaining dimensions.

Inner products are converted to distances between unit vectors: a candidate with norm `n` has an
inner product of at least `p` with a unit query if and only if the squared distance between their
unit vectors is at most `2 - 2p/n`.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hazecast.llm.arrays import positions_in_runs

# Below this fraction of active pairs, per-pair evaluation is cheaper than a matrix product.
_SPARSE_FRACTION = 0.08
_ROUNDING_TOLERANCE = 1e-9


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms. Input vectors must be nonzero."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return vectors / scale / norms, (scale * norms).ravel()


def _beta_quantile(a: float, b: float, probability: float) -> float:
    edges = np.linspace(0, 1, 20_001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return edges[
        1 + np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])
    ]


@dataclass(frozen=True)
class Vectors:
    """Original vectors, plus their rotated unit vectors split into column `blocks`."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        blocks = [block[rows] for block in self.blocks]
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows], blocks)


class DimensionScan:
    """Prune candidates using a random rotation and a hypothesis test after each block.

    Each test falsely rejects a true neighbour with probability at most `significance`.
    """

    def __init__(
        self, n_dimensions: int, block_width: int, significance: float, seed: int
    ):
        gaussian = np.random.default_rng(seed).standard_normal(
            (n_dimensions, n_dimensions)
        )
        self._rotation = np.linalg.qr(gaussian).Q
        self._borders = [*range(0, n_dimensions, block_width), n_dimensions]
        self._shares = [
            _beta_quantile(
                n_scanned / 2, (n_dimensions - n_scanned) / 2, 1 - significance
            )
            for n_scanned in self._borders[1:-1]
        ] + [1.0]

    def prepare(self, ids: np.ndarray, values: np.ndarray) -> Vectors:
        """Normalize, rotate and split vectors into blocks for `survivors`."""
        normalized, norms = normalize_vectors(values)
        blocks = [
            normalized @ self._rotation[:, start:end]
            for start, end in pairwise(self._borders)
        ]
        return Vectors(ids, values, norms, blocks)

    def survivors(
        self, queries: Vectors, candidates: Vectors, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of the pairs whose inner product may reach the query's minimum score."""
        radii = (
            2
            + _ROUNDING_TOLERANCE
            - np.outer(2 * min_scores / queries.lengths, 1 / candidates.lengths)
        )
        steps = zip(queries.blocks, candidates.blocks, self._shares)
        distances, active = np.zeros(radii.shape), np.ones(radii.shape, bool)
        for left, right, max_fraction in steps:
            distances -= 2 * left @ right.T
            distances += np.vecdot(left, left)[:, None]
            distances += np.vecdot(right, right)
            active &= distances <= max_fraction * radii
            if np.count_nonzero(active) < _SPARSE_FRACTION * active.size:
                break
        (rows, columns), distances, radii = (
            np.nonzero(active),
            distances[active],
            radii[active],
        )
        for left, right, max_fraction in steps:
            differences = left[rows] - right[columns]
            distances += np.vecdot(differences, differences)
            mask = distances <= max_fraction * radii
            rows, columns, distances, radii = (
                x[mask] for x in (rows, columns, distances, radii)
            )
        return rows, columns


class TopKLists:
    """Track the top `k` scores and their ids for each query, breaking ties by lowest id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def floors(self) -> np.ndarray:
        return self.scores[:, -1]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge any number of candidates per query into the top-k lists."""
        k = self.scores.shape[1]
        affected = np.flatnonzero(np.bincount(query_idx))
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[positions_in_runs(query_idx[order]) < k].reshape(-1, k)
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]
