"""A kd-tree for batched range queries over rings of increasing distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sluicebox.functions.arrays import squared_distances

LEAF_SIZE = 256


class KdTree:
    """A kd-tree that splits each node at the median of its widest dimension. All distances are squared."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None):
        rows = np.arange(len(points)) if rows is None else rows
        self._low = points.min(axis=0)
        self._high = points.max(axis=0)
        self._children = []
        if len(rows) <= LEAF_SIZE:
            self._points, self._rows = points, rows
        else:
            order = np.argpartition(
                points[:, np.argmax(self._high - self._low)], len(rows) // 2
            )
            self._children = [
                KdTree(points[half], rows[half])
                for half in np.split(order, [len(rows) // 2])
            ]

    def farthest(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the distance from each query to any point."""
        return (np.maximum(queries - self._low, self._high - queries) ** 2).sum(axis=1)

    def first_radius(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the distance from each query to the `count`-th nearest point in the leaf it falls into."""
        if not self._children:
            kth = min(count, len(self._rows)) - 1
            return np.partition(squared_distances(queries, self._points), kth, axis=1)[
                :, kth
            ]
        nearest_child = np.argmin(
            [child._gaps(queries) for child in self._children], axis=0
        )
        radii = np.empty(len(queries))
        for child_index in np.unique(nearest_child):
            radii[nearest_child == child_index] = self._children[
                child_index
            ].first_radius(queries[nearest_child == child_index], count)
        return radii

    def ring(
        self, queries: np.ndarray, inner_radii: np.ndarray, outer_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per leaf, the (query, row) index pairs whose distance is in `(inner_radii, outer_radii]`."""
        stack = [(self, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            active = active[node._gaps(queries[active]) <= outer_radii[active]]
            if len(active) and node._children:
                stack.extend((child, active) for child in node._children)
            elif len(active):
                distances = squared_distances(queries[active], node._points)
                query_indices, point_indices = np.nonzero(
                    (distances > inner_radii[active, None])
                    & (distances <= outer_radii[active, None])
                )
                yield active[query_indices], node._rows[point_indices]

    def _gaps(self, queries: np.ndarray) -> np.ndarray:
        return ((queries - queries.clip(self._low, self._high)) ** 2).sum(axis=1)
