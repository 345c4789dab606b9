"""Allocate exact block quotas to shards by recursive multivariate hypergeometric sampling.

Each tree node has its own seed, so tasks can compute the allocation for any subset of shards without coordination and
still get consistent results (Sanders et al., "Efficient Parallel Random Sampling", 2018).
"""

import math
from collections.abc import Iterator

import numpy as np

# NumPy's sampler is exact only below a billion items.
MAX_BLOCKS = 500_000_000


def allocate_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard_ids: np.ndarray, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard id, per-source block offsets and per-source block counts for each shard in ``shard_ids``.

    Shard sizes differ by at most one block. The distribution matches shuffling all blocks and splitting them evenly.
    """
    total_blocks = int(quotas.sum())

    def allocate_range(
        start: int,
        end: int,
        shard_ids: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ):
        if len(shard_ids) and end - start == 1:
            yield start, offsets, counts
        elif len(shard_ids):
            mid = (start + end) // 2
            sample_size = (
                total_blocks * mid // num_shards - total_blocks * start // num_shards
            )
            left_counts = np.random.default_rng(
                [seed, start, end]
            ).multivariate_hypergeometric(counts, sample_size)
            yield from allocate_range(
                start, mid, shard_ids[shard_ids < mid], offsets, left_counts
            )
            yield from allocate_range(
                mid,
                end,
                shard_ids[shard_ids >= mid],
                offsets + left_counts,
                counts - left_counts,
            )

    return allocate_range(0, num_shards, shard_ids, np.zeros_like(quotas), quotas)


def generate_permutation_keys(
    quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stride and shift per quota that define the affine permutation ``(stride * index + shift) % quota``.

    Disjoint index ranges therefore map to disjoint blocks, without materializing the permutation.
    """
    strides, shifts = np.random.default_rng(seed).integers(
        np.maximum(quotas, 1), size=(2, len(quotas))
    )
    for source_idx, quota in enumerate(quotas.tolist()):
        while math.gcd(int(strides[source_idx]), quota) != 1:
            strides[source_idx] += 1
    return strides, shifts
