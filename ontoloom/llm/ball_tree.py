"""Exact maximum inner product search over sparse integer vectors using a ball tree (Ram and Gray, 2012).

A query's inner product with any vector in a ball is at most ``query · centroid + radius × |query|``. The query norm
covers only the axes that the ball's vectors use, since the others contribute nothing. Bounds are computed in doubles
and rounded up by more than any floating-point error, while the inner products themselves are 64-bit integers.
"""

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import count
from math import ceil, sqrt
from typing import NamedTuple, Self

import numpy as np

from ontoloom.llm.batches import lengths_to_offsets, offsets_to_segment_ids

LEAF_VECTORS = 64

# The relative error of a sum of up to 2**31 non-negative doubles is less than a quarter of this margin.
_ROUNDING_MARGIN = 2.0**-20
_SPLIT_REFINEMENTS = 2
# Each child gets at least 1 / _MAX_SPLIT_IMBALANCE of its parent's vectors, which keeps the depth logarithmic.
_MAX_SPLIT_IMBALANCE = 16


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row offsets (``bounds``), sorted column indices (``axes``) and ``values``."""

    bounds: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[rows]
        offsets = lengths_to_offsets(lengths)
        indices = np.repeat(self.bounds[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return self._replace(
            bounds=offsets, axes=self.axes[indices], values=self.values[indices]
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, an array aligned with ``values``, per row. All rows must be non-empty."""
        return np.add.reduceat(entries, self.bounds[:-1])

    def times(self, dense_vector: np.ndarray) -> np.ndarray:
        return self.row_sums(dense_vector[self.axes] * self.values)


def _split_on_principal_axis(
    vectors: SparseRows, farthest_row: int
) -> list[np.ndarray]:
    """Split the row indices in two along the first principal component, estimated by power iteration.

    The split point minimizes within-group variance, since a median split would often cut through a cluster.
    """
    num_rows = len(vectors.bounds) - 1
    projections = (np.arange(num_rows) == farthest_row).astype(float)
    for _ in range(_SPLIT_REFINEMENTS + 1):
        weights = np.repeat(projections - projections.mean(), np.diff(vectors.bounds))
        projections = vectors.times(np.bincount(vectors.axes, vectors.values * weights))
    order = np.argsort(projections, kind="stable")
    min_child_size = max(num_rows // _MAX_SPLIT_IMBALANCE, LEAF_VECTORS // 2, 1)
    split_points = np.arange(min_child_size, num_rows - min_child_size + 1)
    explained_variance = np.square(
        np.cumsum(projections[order] - projections.mean())[split_points - 1]
    ) / (split_points * (num_rows - split_points))
    return np.split(
        order,
        [
            (
                split_points[explained_variance.argmax()]
                if np.ptp(projections)
                else num_rows // 2
            )
        ],
    )


class BallTree:
    """A ball tree over non-empty ``vectors`` with values from 0 to 2**31 - 1.

    For non-root nodes, ``rows`` and ``axes`` map the local indices in ``vectors`` to the tree's global indices.
    """

    def __init__(
        self,
        vectors: SparseRows,
        rows: np.ndarray | None = None,
        axes: np.ndarray | None = None,
    ):
        self.rows = np.arange(len(vectors.bounds) - 1) if rows is None else rows
        is_used = np.bincount(vectors.axes) > 0
        self.axes = (
            np.flatnonzero(is_used) if axes is None else axes[np.flatnonzero(is_used)]
        )
        vectors = vectors._replace(axes=(np.cumsum(is_used) - 1)[vectors.axes])

        self.centroid = np.bincount(vectors.axes, vectors.values) / len(self.rows)
        squared_norm_sums = (
            vectors.row_sums(np.square(vectors.values, dtype=float))
            + np.square(self.centroid).sum()
        )
        squared_distances = squared_norm_sums * (
            1 + _ROUNDING_MARGIN
        ) - 2 * vectors.times(self.centroid)
        self.radius = sqrt(squared_distances.max())

        self.children: list[BallTree] = []
        if len(self.rows) > LEAF_VECTORS:
            splits = _split_on_principal_axis(vectors, squared_distances.argmax())
            self.children = [
                type(self)(vectors.take(split), self.rows[split], self.axes)
                for split in splits
            ]
        else:
            self.values = np.zeros((len(self.axes), len(self.rows)), np.int32)
            self.values[vectors.axes, offsets_to_segment_ids(vectors.bounds)] = (
                vectors.values
            )

    def meet(
        self, axes: np.ndarray, weights: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return a query's inner product upper bound, plus the local indices and query weights of the shared axes."""
        indices = self.axes.searchsorted(axes)
        is_shared = self.axes.take(indices, mode="clip") == axes
        indices = indices[is_shared]
        weights = weights[is_shared]
        float_weights = weights.astype(float)
        upper_bound = float_weights.dot(self.centroid[indices]) + self.radius * sqrt(
            float_weights.dot(float_weights)
        )
        return ceil(upper_bound * (1 + _ROUNDING_MARGIN)), indices, weights

    def search(
        self, axes: np.ndarray, weights: np.ndarray, get_threshold: Callable[[], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(row, product)`` for each row whose inner product with the query is at least ``get_threshold()``.

        Query ``weights`` must be non-negative. Nodes are visited best-first by upper bound, and the threshold may rise
        as results are found. A node whose bound equals the threshold is visited too, so the caller can break ties.
        """
        frontier = []
        tiebreaker = count()
        pending_nodes = [self]
        while True:
            for node in pending_nodes:
                upper_bound, *overlap = node.meet(axes, weights)
                heappush(frontier, (-upper_bound, next(tiebreaker), node, *overlap))
            if not frontier or -frontier[0][0] < get_threshold():
                return
            *_, node, indices, shared_weights = heappop(frontier)
            pending_nodes = node.children
            if not pending_nodes:
                products = shared_weights @ node.values[indices]
                matches = (products >= get_threshold()).nonzero()
                yield from zip(node.rows[matches].tolist(), products[matches].tolist())
