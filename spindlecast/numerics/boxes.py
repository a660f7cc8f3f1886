"""A k-d tree of bounding boxes for pruning distance computations in nearest-neighbour search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spindlecast.numerics.geometry import (
    split_on_widest_axis,
    nearest,
    pair_distances,
    pairs_within,
    rounded_distances,
    squared_norms,
)

# Number of points compared with a leaf's centres at a time, to bound the memory used by the pairs.
_POINTS_PER_BATCH = 1024


class Box(NamedTuple):
    """A k-d tree node with its bounding box. Leaves hold ``rows``; others split along ``axis``."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    axis: int = 0
    halves: tuple["Box", ...] = ()

    def leaves(self) -> Iterator["Box"]:
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the bounding box."""
        return squared_norms(
            points - np.minimum(np.maximum(points, self.low), self.high)
        )


def build_kd_tree(
    vectors: np.ndarray, leaf_size: int = 256, rows: np.ndarray | None = None
) -> Box:
    """Build a k-d tree over the vectors, or the given ``rows``, with at most ``leaf_size`` per leaf."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= leaf_size:
        leaf_vectors = vectors[rows]
        return Box(np.sort(rows), leaf_vectors.min(axis=0), leaf_vectors.max(axis=0))
    axis, partitions = split_on_widest_axis(vectors, rows)
    left, right = children = tuple(
        build_kd_tree(vectors, leaf_size, partition) for partition in partitions
    )
    low = np.minimum(left.low, right.low)
    high = np.maximum(left.high, right.high)
    return Box(np.empty(0, int), low, high, axis, children)


def nearest_in_kd_tree(
    points: np.ndarray, centres: np.ndarray, root: Box
) -> np.ndarray:
    """Compute :func:`~spindlecast.numerics.geometry.nearest` for the centres indexed by ``root``.

    Each point searches its own leaf first, then any leaf that could hold a centre at least as close.
    """
    nearest_idx = np.zeros(len(points), int)
    min_distances = np.full(len(points), np.inf)

    def search_leaf(leaf: Box, rows: np.ndarray) -> None:
        query_points = points[rows]
        centre_idx = leaf.rows[nearest(query_points, centres[leaf.rows])]
        distances = rounded_distances(query_points, centres[centre_idx])
        is_better = (distances < min_distances[rows]) | (
            (distances == min_distances[rows]) & (centre_idx < nearest_idx[rows])
        )
        nearest_idx[rows[is_better]], min_distances[rows[is_better]] = (
            centre_idx[is_better],
            distances[is_better],
        )

    def visit(
        node: Box, local_rows: np.ndarray, external_rows: np.ndarray | None
    ) -> None:
        if not node.halves:
            return search_leaf(
                node, local_rows if external_rows is None else external_rows
            )
        left, right = node.halves
        in_left = (
            points[local_rows, node.axis]
            <= (left.high[node.axis] + right.low[node.axis]) / 2
        )
        for child, in_child in ((left, in_left), (right, ~in_left)):
            candidates = None
            if external_rows is not None:
                candidates = np.concatenate([external_rows, local_rows[~in_child]])
                candidates = candidates[
                    child.gaps(points[candidates])
                    <= min_distances[candidates] * (1 + 1e-6)
                ]
            if in_child.any() or (candidates is not None and len(candidates)):
                visit(child, local_rows[in_child], candidates)

    all_rows = np.arange(len(points))
    visit(root, all_rows, None)
    visit(root, all_rows, all_rows[:0])
    return nearest_idx


def nearest_within(
    points: np.ndarray, centres: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the rounded distance to it.

    A point with no centre within its bound gets -1 and the bound itself. Ties are broken as in
    :func:`nearest_in_kd_tree`, but only pairs within the bounds are evaluated.
    """
    nearest_idx = np.full(len(points), len(centres))
    min_distances = bounds.copy()

    def search_leaf(leaf: Box, rows: np.ndarray) -> None:
        point_idx, centre_idx = pairs_within(
            points[rows], centres[leaf.rows], min_distances[rows] * (1 + 1e-6)
        )
        point_idx = rows[point_idx]
        centre_idx = leaf.rows[centre_idx]
        distances = pair_distances(points, point_idx, centres, centre_idx)
        nearest_idx[point_idx[distances < min_distances[point_idx]]] = len(centres)
        np.minimum.at(min_distances, point_idx, distances)
        is_nearest = distances == min_distances[point_idx]
        np.minimum.at(nearest_idx, point_idx[is_nearest], centre_idx[is_nearest])

    def visit(node: Box, rows: np.ndarray) -> None:
        if not node.halves:
            for start in range(0, len(rows), _POINTS_PER_BATCH):
                batch = rows[start : start + _POINTS_PER_BATCH]
                if len(
                    candidates := batch[
                        node.gaps(points[batch]) <= min_distances[batch] * (1 + 1e-6)
                    ]
                ):
                    search_leaf(node, candidates)
        for child in node.halves if len(rows) else ():
            coords = points[rows, node.axis]
            axis_distances = np.square(
                coords - coords.clip(child.low[node.axis], child.high[node.axis])
            )
            visit(child, rows[axis_distances <= min_distances[rows] * (1 + 1e-6)])

    visit(build_kd_tree(centres), np.arange(len(points)))
    return np.where(nearest_idx < len(centres), nearest_idx, -1), min_distances
