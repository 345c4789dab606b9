"""Subspace partitioning for a cosine similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. If the coordinates are split
into blocks and this distance budget is divided by block size, such a pair must be within budget in at least one block.
A random rotation first spreads each vector evenly across the blocks, so dissimilar pairs rarely pass this filter.
"""

import math
from collections.abc import Iterator

import numpy as np

from lotledger.llm.arrays import lengths_to_offsets

# Quantization steps per unit for rotated coordinates. Squared distances become integers that float32 represents
# exactly, so all tasks agree on the blocks in which a pair is within budget.
_STEPS = 1024

_ROW_BATCH_SIZE = 1024


class Subspaces:
    """Splits vectors of up to ``width`` dimensions into equal blocks of at most ``block_width`` rotated coordinates."""

    def __init__(self, width: int, block_width: int, threshold: float, seed: int = 0):
        self.threshold = threshold
        self.blocks = math.ceil(width / block_width)
        self.block_width = math.ceil(width / self.blocks)
        self.width = self.blocks * self.block_width
        self.rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(self.width, self.width))
        ).Q
        # Allow for quantization error, which moves two points apart by at most one step per coordinate.
        radius = _STEPS * math.sqrt((2 - 2 * threshold) / self.blocks) + math.sqrt(
            self.block_width
        )
        self.budget = math.ceil(radius**2) + 1

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize non-zero vectors into an array of shape (rows, blocks, block_width)."""
        vectors = _rescale_rows(vectors)
        rotated = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation
        )
        return (
            np.rint(_STEPS * rotated)
            .astype(np.int16)
            .reshape(-1, self.blocks, self.block_width)
        )

    def cells(
        self, points: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Assign points to range join cells, returning per-point offsets and the assignment columns.

        Each block is partitioned at the ``splits`` of its leading coordinates. A point has a home cell and is replicated
        as a ``visitor`` to every higher-numbered cell within budget, so a close pair is compared exactly once per block.
        """
        depth = splits.shape[1]
        deltas = (
            (points[:, :, :depth] - splits)
            .reshape(len(points) * self.blocks, depth)
            .astype(np.int64)
        )
        home_cells = (deltas > 0) @ (1 << np.arange(depth))
        source_idx = np.arange(len(home_cells))
        cell = home_cells
        sq_dist = np.zeros(len(home_cells), np.int64)
        for axis in reversed(range(depth)):
            neighbor = cell ^ (1 << axis)
            neighbor_sq_dist = sq_dist + deltas[source_idx, axis] ** 2
            mask = (neighbor_sq_dist <= self.budget) & (
                neighbor > home_cells[source_idx]
            )
            source_idx, cell, sq_dist = map(
                np.concatenate,
                (
                    [source_idx, source_idx[mask]],
                    [cell, neighbor[mask]],
                    [sq_dist, neighbor_sq_dist[mask]],
                ),
            )
        order = np.argsort(source_idx, kind="stable")
        row, block = np.divmod(source_idx[order], self.blocks)
        columns = {
            "block": block,
            "cell": cell[order],
            "visitor": order >= len(home_cells),
        }
        return lengths_to_offsets(np.bincount(row, minlength=len(points))), columns

    def links(
        self,
        block: int,
        points: np.ndarray,
        vectors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``left`` and ``right`` row pairs that meet the threshold and are first within budget in ``block``.

        Emitting a pair only from its first matching block avoids duplicates across blocks. ``left`` and ``right`` must
        be either identical or disjoint.
        """
        is_self_join = np.array_equal(left, right)
        for left_start in range(0, len(left), _ROW_BATCH_SIZE):
            for right_start in range(
                left_start if is_self_join else 0, len(right), _ROW_BATCH_SIZE
            ):
                a = left[left_start : left_start + _ROW_BATCH_SIZE]
                b = right[right_start : right_start + _ROW_BATCH_SIZE]
                pairs = self._close(points[a, block], points[b, block])
                a, b, pairs = _compact_pair_matrix(
                    a,
                    b,
                    (
                        np.triu(pairs, 1)
                        if is_self_join and left_start == right_start
                        else pairs
                    ),
                )
                for prev_block in range(block):
                    a, b, pairs = _compact_pair_matrix(
                        a,
                        b,
                        pairs
                        & ~self._close(points[a, prev_block], points[b, prev_block]),
                    )
                a_idx, b_idx = np.nonzero(
                    pairs
                    & (
                        _pairwise_cosine_similarity(vectors[a], vectors[b])
                        >= self.threshold
                    )
                )
                yield a[a_idx], b[b_idx]

    def _close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of pairs within budget, using one matrix multiplication: 2ab - |b|^2 >= |a|^2 - budget."""
        a, b = a.astype(np.float32), b.astype(np.float32)
        augmented_a = np.column_stack([2 * a, np.full(len(a), -1, np.float32)])
        augmented_b = np.column_stack([b, (b * b).sum(axis=1)])
        return (
            augmented_a @ augmented_b.T
            >= (a * a).sum(axis=1, keepdims=True) - self.budget
        )


def _compact_pair_matrix(
    a: np.ndarray, b: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns of a pair matrix that contain no candidate pairs."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs[row_mask].any(axis=0)
    return a[row_mask], b[column_mask], pairs[row_mask][:, column_mask]


def _pairwise_cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = _rescale_rows(a.astype(np.float64))
    b = _rescale_rows(b.astype(np.float64))
    return a @ b.T / np.sqrt(np.outer((a * a).sum(axis=1), (b * b).sum(axis=1)))


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )
