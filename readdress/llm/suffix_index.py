"""In-memory leveled suffix arrays that a task maintains for its shard of the corpus.

Uses the logarithmic method of Bentley and Saxe ("Decomposable searching problems I", 1980).
"""

from bisect import bisect_right

import numpy as np

# Number of suffixes materialized per block during a merge scan.
_SCAN_BLOCK = 4096


class SuffixIndex:
    """Suffix arrays over ``data``, sorted by the first ``depth`` bytes of each suffix.

    ``levels`` maps a batch count, always a power of two, to the suffix array of those batches.
    Suffixes with the same ``depth``-byte prefix are indexed once and all flagged in ``repeated``.
    """

    def __init__(self, data: np.ndarray, depth: int):
        self._prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=1)
        self.repeated = np.zeros(len(data), bool)
        self.levels: dict[int, np.ndarray] = {}

    def add(self, starts: np.ndarray) -> None:
        """Index a batch of suffixes, match it against every level, and merge same-size levels."""
        new = self._suffix_array(starts)
        for level in self.levels.values():
            ranks, matched = self._merge_scan(level, new)
            self.repeated[new[matched]] = self.repeated[level[ranks[matched]]] = True
            new = new[~matched]

        size = 1
        while size in self.levels:
            level = self.levels.pop(size)
            new = np.insert(level, self._merge_scan(level, new)[0], new)
            size *= 2
        self.levels[size] = new

    def _suffix_array(self, starts: np.ndarray) -> np.ndarray:
        suffixes = starts[np.argsort(self._prefixes[starts], kind="stable")]
        prefixes = self._prefixes[suffixes]
        duplicates = np.flatnonzero(prefixes[1:] == prefixes[:-1]) + 1
        self.repeated[suffixes[duplicates]] = self.repeated[
            suffixes[duplicates - 1]
        ] = True
        return np.delete(suffixes, duplicates)

    def _merge_scan(
        self, level: np.ndarray, new: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each new suffix's insertion point in ``level`` and whether it has a match."""
        ranks = np.full(len(new), len(level))
        matched = np.zeros(len(new), bool)
        start = 0
        for block_start in range(0, len(level), _SCAN_BLOCK):
            block = self._prefixes[level[block_start : block_start + _SCAN_BLOCK]]
            end = bisect_right(new, block[-1], start, key=self._prefixes.__getitem__)
            probes = self._prefixes[new[start:end]]
            positions = np.searchsorted(block, probes)
            ranks[start:end], matched[start:end] = (
                block_start + positions,
                block[positions] == probes,
            )
            start = end
        return ranks, matched
