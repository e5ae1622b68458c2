"""Bounded subset sum on a histogram of document lengths, for budgets of any size."""

from collections.abc import Iterator

import numpy as np

# Initial portion of the budget solved by the knapsack, and its growth factor on each retry.
_FIRST_REMAINDER, _WIDENING = 1 << 16, 16

# Targets with more bits than this are solved in coarser units first to keep the DP tables small.
_TABLE_BITS = 22

_UNREACHED, _CARRIED = -2, -1


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select so the total is closest to ``budget``.

    ``sizes`` must be ascending. Most of a large budget is allocated in proportion to ``counts``,
    preserving the source's length distribution, and the knapsack fills the remainder. The remainder
    grows until the result is provably optimal: either the error reaches the modular lower bound or
    the remainder covers the whole budget.
    """
    min_error = _error_lower_bound(sizes, counts, budget)
    remainder = _FIRST_REMAINDER
    while True:
        selected = _allocate_proportionally(sizes, counts, max(0, budget - remainder))
        selected += closest_subset_sum(
            sizes, counts - selected, budget - int(sizes @ selected), seed
        )
        if remainder >= budget or abs(sizes @ selected - budget) <= min_error:
            return selected
        remainder *= _WIDENING


def closest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, target: int, seed: int = 0
) -> np.ndarray:
    """Return the counts whose total size is closest to ``target``. Ties go to the lower total.

    Documents are selected in power-of-two bundles, level by level from the largest. At each level,
    all sums are multiples of that level's power of two, and a sum is pruned if the smaller bundles
    cannot bring it near the target. The size of each dynamic programming (DP) table therefore
    depends on the document lengths, not on the counts or the target.
    """
    target = min(target, int(sizes @ counts))
    slack = min(int(sizes.max(initial=0)), target)
    max_level = max(0, target.bit_length() - _TABLE_BITS)
    counts = np.minimum(counts, (target + slack) // np.maximum(sizes, 1))
    bundles = list(_iter_binary_bundles(sizes, counts, seed))
    remaining = int(sizes @ counts)

    sums, tables = np.zeros(1, np.int64), []
    for level in range(max_level, -1, -1):
        level_bundles = [
            (index, exponent)
            for index, exponent in bundles
            if min(exponent, max_level) == level
        ]
        steps = [
            int(sizes[index]) << exponent - level for index, exponent in level_bundles
        ]
        low = max(0, target - slack - remaining >> level)
        high = target + slack >> level
        # Backpointers: the index of the bundle that first reached each sum.
        table = np.full(high - low + 1, _UNREACHED, np.int32)
        table[sums[(low <= sums) & (sums <= high)] - low] = _CARRIED
        for bundle_index, step in enumerate(steps):
            reachable = table != _UNREACHED
            if level == 0 and reachable[target - low]:
                break
            table[step:][reachable[:-step] & ~reachable[step:]] = bundle_index
        tables.append((low, table, level_bundles, steps))
        sums = 2 * (low + np.flatnonzero(table != _UNREACHED))
        remaining = remaining - (sum(steps) << level)

    total = sums[np.argmin(np.abs(sums - 2 * target))]
    selected = np.zeros_like(counts)
    for low, table, level_bundles, steps in reversed(tables):
        total //= 2
        while (bundle_index := table[total - low]) != _CARRIED:
            index, exponent = level_bundles[bundle_index]
            selected[index] += 1 << exponent
            total -= steps[bundle_index]
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return counts proportional to ``counts`` whose total size is at most ``budget``."""
    selected = np.zeros_like(counts)
    total = int(sizes @ counts)
    cumulative = 0
    allocated = 0
    for index in np.flatnonzero(sizes)[::-1]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative += size * count
        selected[index] = quota = min(
            count, (budget * cumulative // total - allocated) // size
        )
        allocated += quota * size
    return selected


def _error_lower_bound(sizes: np.ndarray, counts: np.ndarray, budget: int) -> int:
    """Return a lower bound on ``|total - budget|`` from residues modulo the most common length."""
    modulus = max(1, int(sizes[np.argmax(counts * (sizes > 0))]))
    reachable = np.arange(modulus) == 0
    for index, exponent in _iter_binary_bundles(sizes, counts, 0):
        if reachable.all():
            break
        reachable |= np.roll(reachable, (int(sizes[index]) << exponent) % modulus)
    errors = (np.flatnonzero(reachable) - budget) % modulus
    return np.minimum(errors, modulus - errors).min()


def _iter_binary_bundles(
    sizes: np.ndarray, counts: np.ndarray, seed: int
) -> Iterator[tuple[int, int]]:
    """Split each count into power-of-two bundles, yielding ``(index, exponent)`` pairs.

    Lengths are shuffled by ``seed``. Each exponent appears once or twice per length, so the bundles
    can sum to any number up to the count.
    """
    for index in (
        np.random.default_rng(seed).permutation(np.flatnonzero(sizes)).tolist()
    ):
        remaining, exponent = int(counts[index]), 0
        while remaining:
            yield from [(index, exponent)] * (2 - remaining % 2)
            remaining = (remaining - 1) // 2
            exponent = exponent + 1
