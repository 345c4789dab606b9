"""Bin packing over a histogram of lengths: exact fits first, then best-fit decreasing for the remaining items.

Running time depends on the capacity, not on the number of items of each length.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

Pattern = tuple[int, ...]

# Short items are scarce, so using several on a gap that one item nearly fills can be wasteful. Each of these
# tolerances (a fraction of the capacity) is tried, and the plan with the fewest sequences is chosen.
_NEAR_FIT_TOLERANCES = (0, 1 / 128, 1 / 32, 1 / 8)


def plan_patterns(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern (combination of lengths) needed to pack all items in ``counts``."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    partial_plans = (
        _pack_exact_fits(counts, capacity, int(fraction * capacity))
        for fraction in _NEAR_FIT_TOLERANCES
    )
    return min(
        (
            exact_fits + best_fit(residuals, capacity)
            for exact_fits, residuals in partial_plans
        ),
        key=Counter.total,
    )


def best_fit(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack items using best-fit decreasing. Identical sequences share one entry, so each step fills many at once."""
    bins = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern, n_sequences = bins.pop(bisect_left(bins, (length,)))
            items_per_bin = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // items_per_bin)
            remaining -= n_filled * items_per_bin
            insort(
                bins,
                (
                    free_space - items_per_bin * length,
                    pattern + (length,) * items_per_bin,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(bins, (free_space, pattern, n_sequences - n_filled))
    patterns: Counter[Pattern] = Counter()
    for _, pattern, n_sequences in bins:
        patterns[pattern] += n_sequences
    del patterns[()]
    return patterns


def _pack_exact_fits(
    counts: Mapping[int, int], capacity: int, tolerance: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Combine each item, longest first, with up to three others for an exact fit. Return the patterns and residuals.

    Pairs that leave at most ``tolerance`` free space are deferred to the residuals, to be packed by ``best_fit``.
    """
    available = Counter(counts)
    patterns = Counter()
    deferred = Counter()
    index = _SumIndex(available)
    for length in sorted(available, reverse=True):
        complements = index.complements(capacity - length, tolerance)
        while available[length] and (complement := next(complements, None)) is not None:
            required = Counter(pattern := (length, *complement))
            if n_sequences := min(
                available[item_length] // count
                for item_length, count in required.items()
            ):
                used = {
                    item_length: count * n_sequences
                    for item_length, count in required.items()
                }
                available.subtract(used)
                if sum(pattern) == capacity:
                    patterns[pattern] += n_sequences
                else:
                    deferred.update(used)
    return patterns, available + deferred


class _SumIndex:
    """Index for looking up singles, pairs and triples of available lengths by their sum.

    The pairs for each sum are cached on first use and pruned as lengths run out. Triples are built from one length and
    a pair lookup, because storing them would take memory cubic in the capacity.
    """

    def __init__(self, available: Counter[int]):
        self._stock = available
        self._lengths = sorted(available)
        self._pairs_by_sum: dict[int, list[Pattern]] = {}

    def complements(self, gap: int, tolerance: int) -> Iterator[Pattern]:
        """Yield combinations of lengths that fill ``gap``. A single item may fall short by up to ``tolerance``.

        Combinations with the fewest and most evenly sized items come first, which saves short items for gaps that
        nothing else can fill.
        """
        if gap == 0:
            yield ()
        yield from (
            (length,)
            for length in range(gap, gap - tolerance - 1, -1)
            if self._stock[length]
        )
        yield from self._pairs(gap)
        for shortest in self._in_stock(gap // 3):
            yield from (
                (*pair, shortest)
                for pair in self._pairs(gap - shortest)
                if pair[1] >= shortest
            )

    def _in_stock(self, max_length: int) -> list[int]:
        return [
            length
            for length in self._lengths[: bisect_right(self._lengths, max_length)][::-1]
            if self._stock[length]
        ]

    def _pairs(self, total: int) -> list[Pattern]:
        candidates = self._pairs_by_sum.get(total)
        if candidates is None:
            candidates = [
                (total - shorter, shorter) for shorter in self._in_stock(total // 2)
            ]
        self._pairs_by_sum[total] = [
            (a, b) for a, b in candidates if self._stock[a] and self._stock[b]
        ]
        return self._pairs_by_sum[total]
