"""An R-tree over the count vectors of sets (based on Zhang et al., "A Transformation-Based Framework for KNN Set
Similarity Search", 2020).

Shingles are hashed into groups, and each set is represented by its vector of per-group counts. The overlap of two sets
is at most the sum of their element-wise minima. A bounding box's upper corner dominates every point inside it, so a
single bound check can prune a whole subtree.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from lotledger.llm.shingles import ShingleSimilarity

# With fewer groups than shingles, unrelated sets would have similar counts and the bound would prune nothing.
GROUPS_PER_SHINGLE = 2
FAN_OUT = 8

_SAMPLED_POINTS, _SORTED_COORDINATES = 64, 3


class _Box(NamedTuple):
    points: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    greatest_size: int
    children: list["_Box"]


class CountTree:
    """An R-tree that stores count vectors for all ``sets`` and bulk-loads those at the indices in ``points``."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        points: np.ndarray,
        similarity: ShingleSimilarity,
    ):
        self._similarity = similarity
        self._sizes = np.array([len(shingles) for shingles in sets])
        n_groups = GROUPS_PER_SHINGLE * int(self._sizes.mean()) + 16
        counts = (
            np.bincount((shingles % n_groups).astype(np.intp), minlength=n_groups)
            for shingles in sets
        )
        self._counts = np.stack(
            [row.astype(np.min_scalar_type(row.max())) for row in counts]
        )
        self._root = self._pack(points)

    def search(
        self,
        queries: np.ndarray,
        query_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate point with the ``queries`` that the similarity bound does not rule out.

        ``query_filter(queries, points)`` returns a mask of the queries that still need to be compared with any of a
        box's points.
        """
        stack = [(self._root, queries)]
        while stack:
            box, queries = stack.pop()
            queries = self._within_reach(
                box, queries[query_filter(queries, box.points)]
            )
            if len(queries) and box.children:
                stack += [(child, queries) for child in box.children]
            elif len(queries):
                yield int(box.points[0]), queries

    def _within_reach(self, box: _Box, queries: np.ndarray) -> np.ndarray:
        minima_sums = np.minimum(self._counts[queries], box.upper_corner).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(minima_sums.astype(np.int64), box.greatest_size)
        return queries[
            self._similarity.reached(
                max_overlap,
                self._sizes[queries],
                np.maximum(max_overlap, box.least_size),
            )
        ]

    def _pack(self, points: np.ndarray) -> _Box:
        sizes = self._sizes[points]
        if len(points) == 1:
            return _Box(points, self._counts[points[0]], sizes[0], sizes[0], [])
        ordered_points = (
            self._neighbors_together(points) if len(points) > FAN_OUT else points
        )
        points_per_child = 1
        while points_per_child * FAN_OUT < len(points):
            points_per_child *= FAN_OUT
        children = [
            self._pack(ordered_points[start : start + points_per_child])
            for start in range(0, len(points), points_per_child)
        ]
        upper_corner = np.maximum.reduce([child.upper_corner for child in children])
        return _Box(points, upper_corner, sizes.min(), sizes.max(), children)

    def _neighbors_together(self, points: np.ndarray) -> np.ndarray:
        """Sort points by set size if size alone can rule out a match, otherwise by the highest-variance coordinates."""
        sizes = self._sizes[points]
        if sizes.min() < self._similarity.least_overlap(sizes.max()):
            return points[np.argsort(sizes, kind="stable")]
        variances = self._counts[points[:: len(points) // _SAMPLED_POINTS + 1]].var(
            axis=0, dtype=np.float32
        )
        return points[
            np.lexsort(
                self._counts[
                    np.ix_(points, np.argsort(variances)[-_SORTED_COORDINATES:])
                ].T
            )
        ]
