"""Cosine nearest-neighbor search in one bounded shard, using a kd-tree of Gaussian projections (Sun et al., 2014).

After projection, the squared distance between two unit vectors is their true squared distance times
a chi-square variable. Each query visits leaves in best-first order and scores their candidates exactly.
It stops once the remaining leaves are unlikely to contain a vector closer than its current k-th neighbor.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
QUERY_BATCH_SIZE = 2_048
# Allows for floating-point error in distances between vectors with the same direction.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Projection:
    """Random projection to ``dims`` dimensions. Each true neighbor is found with probability >= ``confidence``."""

    dims: int = 16
    confidence: float = 0.99
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dims < 2 or self.dims % 2 or not 0 < self.confidence < 1:
            raise ValueError(
                f"dims must be even and positive, and confidence between 0 and 1: {self}"
            )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Project the normalized vectors. Trailing zeros do not affect the result, so matrices may differ in width."""
        directions = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.dims)
        )
        return np.einsum("nd,dm->nm", vectors, directions) / _norms(vectors)[:, None]

    def stretch(self) -> float:
        """Return the chi-square quantile at ``confidence``, rounded up to two decimal places."""

        def chi_square_cdf(hundredths: int) -> float:
            half = hundredths / 200
            return 1 - sum(
                math.exp(j * math.log(half) - half - math.lgamma(j + 1))
                for j in range(self.dims // 2)
            )

        return (
            bisect_left(
                range(10_000 * self.dims), self.confidence, lo=1, key=chi_square_cdf
            )
            / 100
        )


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray
    points: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return self._make(column[rows] for column in self)


class TopNeighbors(NamedTuple):
    """The current top-k ids and cosine similarities per query, best first. Empty slots have a score of ``-inf``."""

    ids: np.ndarray
    scores: np.ndarray

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        improved = scores.max(axis=1) >= self.scores[query_rows, -1]
        query_rows = query_rows[improved]
        scores = scores[improved]
        ids = np.hstack([self.ids[query_rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_rows], scores])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_rows] = np.take_along_axis(ids, order, axis=1)
        self.scores[query_rows] = np.take_along_axis(scores, order, axis=1)


def kd_tree_order(points: np.ndarray) -> np.ndarray:
    """Order row indices into kd-tree leaves of ``LEAF_ROWS``, splitting near the highest-variance axis's median."""
    if len(points) <= LEAF_ROWS:
        return np.arange(len(points))
    split_index = LEAF_ROWS * math.ceil(len(points) / LEAF_ROWS / 2)
    halves = np.split(
        np.argpartition(points[:, points.var(axis=0).argmax()], split_index),
        [split_index],
    )
    return np.concatenate([half[kd_tree_order(points[half])] for half in halves])


def search(
    tree: Vectors, queries: Vectors, top_k: TopNeighbors, chi_square_quantile: float
) -> int:
    """Update ``top_k`` from a shard in :func:`kd_tree_order`. Return how many pairs passed the chi-square test."""
    leaves = [
        tree.take(slice(start, start + LEAF_ROWS))
        for start in range(0, len(tree.ids), LEAF_ROWS)
    ]
    num_verified = 0
    for start in range(0, len(queries.ids), QUERY_BATCH_SIZE):
        points = queries.points[start : start + QUERY_BATCH_SIZE]
        sq_distances = np.column_stack(
            [_squared_distance_to_box(points, leaf.points) for leaf in leaves]
        )
        # Each query visits its nearest leaves first, in rounds of doubling size, so that queries
        # visiting the same leaf can be scored in one batch.
        rounds = np.frexp(sq_distances.argsort(axis=1).argsort(axis=1))[1]
        for round_index in range(rounds.max() + 1):
            for leaf_index, leaf in enumerate(leaves):
                active = np.flatnonzero(rounds[:, leaf_index] == round_index)
                sq_radii = (
                    chi_square_quantile * (2 - 2 * top_k.scores[start + active, -1])
                    + TOLERANCE
                )
                if (in_range := sq_distances[active, leaf_index] <= sq_radii).any():
                    num_verified += _verify_candidates(
                        leaf,
                        queries,
                        start + active[in_range],
                        sq_radii[in_range],
                        top_k,
                    )
    return num_verified


def _verify_candidates(
    leaf: Vectors,
    queries: Vectors,
    rows: np.ndarray,
    sq_radii: np.ndarray,
    top_k: TopNeighbors,
) -> int:
    points = queries.points[rows]
    sq_distances = (
        _norms(points)[:, None] ** 2
        + _norms(leaf.points) ** 2
        - 2 * _dot_products(points, leaf.points)
    )
    is_candidate = (sq_distances <= sq_radii[:, None]) & (
        queries.ids[rows, None] != leaf.ids
    )
    query_mask = is_candidate.any(axis=1)
    leaf_mask = is_candidate.any(axis=0)
    if query_mask.any():
        query_vectors = queries.matrix[rows[query_mask]]
        leaf_vectors = leaf.matrix[leaf_mask]
        cosines = _dot_products(query_vectors, leaf_vectors) / np.outer(
            _norms(query_vectors), _norms(leaf_vectors)
        )
        top_k.offer(
            rows[query_mask],
            leaf.ids[leaf_mask],
            np.where(is_candidate[np.ix_(query_mask, leaf_mask)], cosines, -np.inf),
        )
    return np.count_nonzero(is_candidate)


def _squared_distance_to_box(points: np.ndarray, leaf_points: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to the bounding box of ``leaf_points``."""
    return (
        _norms(points - points.clip(leaf_points.min(axis=0), leaf_points.max(axis=0)))
        ** 2
    )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products. Unlike BLAS, rounding is independent of row position, which keeps ties exact."""
    width = min(left.shape[1], right.shape[1])
    return np.einsum("qd,nd->qn", left[:, :width], right[:, :width])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", matrix, matrix))
