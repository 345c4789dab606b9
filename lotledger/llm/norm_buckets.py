"""Maximum inner product search within a single task (LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).

A query's score threshold is its k-th best score so far. In a bucket with maximum norm l, only vectors with cosine
similarity of at least ``threshold / (|query| * l)`` can reach it. This local threshold selects the search strategy.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from lotledger.llm.arrays import expand_ranges

# A bucket ends where norms fall below this fraction of its maximum norm, subject to the size bounds below.
BUCKET_RATIO = 0.9
_LEAST_BUCKET, _GREATEST_BUCKET = 64, 2048

_QUERY_BATCH_SIZE = 256
_FOCUS_COORDINATES = 3

# Below this local threshold, coordinate-based pruning eliminates almost nothing.
_MIN_PRUNING_COSINE = 0.5

# Approximate cost of a standalone inner product relative to one computed within a matrix multiplication.
_SINGLE_PRODUCT_COST = 12

# Bounds are widened by this tolerance so that rounding errors never prune a tied vector.
FLOAT_TOLERANCE = 1e-6

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1)


def min_score_for_dtype(dtype: np.dtype) -> float:
    """Return a lower bound for all scores of this dtype."""
    return -np.inf if dtype == np.float64 else np.iinfo(np.int64).min


def compute_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integers are multiplied as doubles for speed when the result is exact."""
    if (
        queries.dtype == np.int64
        and compute_norms(queries).max(initial=0)
        * compute_norms(vectors).max(initial=0)
        < 2**52
    ):
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    return queries @ vectors.T


class NormBucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.lengths = norms

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[ScoredPairs]:
        """Yield the query indices, vector ids and scores of all pairs that meet their query's threshold."""
        query_norms = compute_norms(queries)
        with np.errstate(divide="ignore", invalid="ignore"):
            min_norms = np.where(
                thresholds > 0, thresholds / query_norms * (1 - FLOAT_TOLERANCE), 0
            )
            min_cosines = min_norms / self.lengths[0]
        candidate_counts = np.searchsorted(-self.lengths, -min_norms, side="right")

        use_norm_pruning = candidate_counts > 0
        if len(
            selective_idx := np.flatnonzero(
                use_norm_pruning & (min_cosines >= _MIN_PRUNING_COSINE)
            )
        ):
            focus_coords, low, high = _compute_feasible_ranges(
                queries[selective_idx] / query_norms[selective_idx, None],
                min_cosines[selective_idx],
            )
            starts, stops = self._scan_ranges(focus_coords[:, 0], low[:, 0], high[:, 0])
            use_coord_pruning = (
                stops - starts
            ) * _SINGLE_PRODUCT_COST < candidate_counts[selective_idx]
            use_norm_pruning[selective_idx[use_coord_pruning]] = False
            query_idx, row_idx = self._by_coordinates(
                starts,
                np.where(use_coord_pruning, stops, starts),
                focus_coords,
                low,
                high,
            )
            query_idx = selective_idx[query_idx]
            scores = np.einsum("ij,ij->i", queries[query_idx], self.vectors[row_idx])
            meets_threshold = scores >= thresholds[query_idx]
            yield query_idx[meets_threshold], self.ids[
                row_idx[meets_threshold]
            ], scores[meets_threshold]
        if len(remaining_idx := np.flatnonzero(use_norm_pruning)):
            scores = compute_inner_products(
                queries[remaining_idx],
                self.vectors[: candidate_counts[remaining_idx].max()],
            )
            query_idx, row_idx = np.nonzero(scores >= thresholds[remaining_idx, None])
            yield remaining_idx[query_idx], self.ids[row_idx], scores[
                query_idx, row_idx
            ]

    @cached_property
    def _sorted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Unit vector components sorted by coordinate and value, offset by 4 per coordinate, and their row indices."""
        keys = self.vectors / np.maximum(self.lengths, 1e-300)[:, None] + 4 * np.arange(
            self.vectors.shape[1]
        )
        row_idx = np.argsort(keys.T, axis=1)
        return np.take_along_axis(keys.T, row_idx, axis=1).ravel(), row_idx.ravel()

    def _scan_ranges(
        self, coordinate: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.searchsorted(
            self._sorted_lists[0], [low + 4 * coordinate, high + 4 * coordinate]
        )

    def _by_coordinates(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        focus_coords: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each query's range of one sorted list, and keep the rows that are feasible in all focus coordinates."""
        query_idx, positions = expand_ranges(starts, stops)
        row_idx = self._sorted_lists[1][positions]
        values = self.vectors[row_idx[:, None], focus_coords[query_idx]]
        norms = self.lengths[row_idx, None]
        feasible = (
            (values >= low[query_idx] * norms) & (values <= high[query_idx] * norms)
        ).all(axis=1)
        return query_idx[feasible], row_idx[feasible]


def bucket_by_norm(ids: np.ndarray, vectors: np.ndarray) -> list[NormBucket]:
    """Group vectors into buckets by descending norm."""
    norms = compute_norms(vectors)
    order = np.lexsort((ids, -norms))
    buckets, start = [], 0
    while start < len(order):
        num_similar = np.count_nonzero(
            norms[order[start:][:_GREATEST_BUCKET]]
            >= BUCKET_RATIO * norms[order[start]]
        )
        row_idx = order[start : start + max(num_similar, _LEAST_BUCKET)]
        buckets.append(NormBucket(ids[row_idx], vectors[row_idx], norms[row_idx]))
        start += len(row_idx)
    return buckets


def find_top_k_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    buckets: list[NormBucket],
    k: int,
) -> Iterator[ScoredPairs]:
    """Yield query ids, vector ids and scores for each query's top ``k`` non-self matches that meet its threshold."""
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        batch_query_ids = query_ids[batch]
        batch_thresholds = thresholds[batch].copy()
        query_idx = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, queries.dtype)
        for bucket in buckets:
            candidates = zip(
                (query_idx, ids, scores),
                *bucket.search(queries[batch], batch_thresholds),
            )
            query_idx, ids, scores = map(np.concatenate, candidates)
            order = np.lexsort((ids, -scores, query_idx))
            order = order[ids[order] != batch_query_ids[query_idx[order]]]
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_idx = order[rank == k - 1]
            top_k_idx = order[rank < k]
            batch_thresholds[query_idx[kth_idx]] = scores[kth_idx]
            query_idx = query_idx[top_k_idx]
            ids = ids[top_k_idx]
            scores = scores[top_k_idx]
        yield batch_query_ids[query_idx], ids, scores


def _compute_feasible_ranges(
    directions: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each direction's largest-magnitude coordinates and their bounds for unit vectors meeting its min cosine."""
    focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.take_along_axis(directions, focus_coords, axis=1).clip(-1, 1)
    )
    max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
    return (
        focus_coords,
        np.cos(np.minimum(axis_angles + max_angles, np.pi)) - FLOAT_TOLERANCE,
        np.cos(np.maximum(axis_angles - max_angles, 0)) + FLOAT_TOLERANCE,
    )
