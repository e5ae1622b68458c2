"""LSH index over one block of benchmark items, which tasks query with text windows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np

from readdress.llm.arrays import expand_counts
from readdress.llm.cgk import CgkHash, fewest_edits, may_contain
from readdress.llm.windows import Haystack, WindowPlacer

# (walks, samples per key) in the order tried during calibration, most selective first.
_SETTINGS = [
    (walks, samples) for samples in (14, 12, 10, 8, 6, 4) for walks in (4, 8, 16)
]
_SETTINGS += [(42, 4), (42, 2)]

# Calibration truncates items to this many bytes. The remaining bytes would only add keys.
_TRIAL_BYTES = 1024

_INSERT, _SUBSTITUTE, _DELETE = range(3)


class ItemIndex:
    """Index for finding similar-length ``items`` in texts, allowing ``edit_rate`` edits per byte.

    Candidate items are retrieved by a window's hash keys, then verified by exact edit distance.
    """

    def __init__(
        self, items: list[bytes], edit_rate: float, recall: float, seed: int = 0
    ):
        self.items = items
        self.hash = calibrate(items, edit_rate, recall, seed)
        self._edits = _allowed_edits(items, edit_rate)
        self._placer = WindowPlacer(items, self._edits)
        item_indices, keys = map(np.concatenate, zip(*self.hash.keys(items)))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = item_indices[order].astype(np.min_scalar_type(len(items)))

    def search(self, haystack: Haystack) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance found for each matching (text index, item index)."""
        matches = {}
        for windows in self._placer.place(haystack):
            for (row, item), starts in self._candidates(haystack, windows).items():
                for segment in self._stretches(haystack.texts[row], item, starts):
                    best = matches.get((row, item), int(self._edits[item]) + 1)
                    if best and may_contain(self.items[item], segment, best - 1):
                        if (edits := fewest_edits(self.items[item], segment)) < best:
                            matches[row, item] = edits
        return matches

    def look_up(self, windows: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the (window index, item index) pairs that share a hash key."""
        for window_indices, keys in self.hash.keys(windows):
            starts = np.searchsorted(self._keys, keys)
            hits, offsets = expand_counts(
                np.searchsorted(self._keys, keys, "right") - starts
            )
            pairs = np.unique(
                window_indices[hits] * len(self.items)
                + self._owners[starts[hits] + offsets]
            )
            yield from (divmod(pair, len(self.items)) for pair in pairs.tolist())

    def _candidates(
        self, haystack: Haystack, windows: np.ndarray
    ) -> dict[tuple, list[int]]:
        """Return candidate window offsets by text and item. Duplicate windows are hashed once."""
        by_content = defaultdict(lambda: defaultdict(list))
        candidates = defaultdict(list)
        for row, start, length in windows.tolist():
            by_content[haystack.window(row, start, length)][row].append(start)
        occurrences = list(by_content.values())
        for window, item in self.look_up(list(by_content)):
            for row, starts in occurrences[window].items():
                candidates[row, item] += starts
        return candidates

    def _stretches(self, text: bytes, item: int, starts: list[int]) -> Iterator[bytes]:
        """Return non-overlapping segments of ``text`` that may contain a match near ``starts``."""
        margin = 2 * int(self._edits[item])
        size, spans = len(self.items[item]) + margin, []
        for start in sorted(starts):
            if spans and start - margin <= spans[-1][1]:
                spans[-1][1] = start + size
            else:
                spans.append([start - margin, start + size])
        # Include the spaces padding the text only for items that must match on word boundaries.
        trim = int(not self.items[item].startswith(b" "))
        return (
            text[max(trim, begin) : min(len(text) - trim, end)] for begin, end in spans
        )


def calibrate(
    items: list[bytes], edit_rate: float, recall: float, seed: int = 0
) -> CgkHash:
    """Return the most selective hash that achieves ``recall`` at the maximum edit distance.

    The target must be met for insertions, deletions, substitutions and mixed edits, at random,
    evenly spaced and contiguous positions. A setting passes if it misses none of
    ``3 / (1 - recall)`` trials per pattern, and its walk count is then increased by 50%. Raises
    ``ValueError`` if no setting passes.
    """
    random = np.random.default_rng(seed)
    n_trials = math.ceil(3 / (1 - recall))
    trial_items = [
        items[index][:_TRIAL_BYTES]
        for index in random.permutation(len(items))[:n_trials]
    ]
    edits = _allowed_edits(trial_items, edit_rate)
    if not edits.any():
        return CgkHash(*_SETTINGS[0], seed)

    edit_types = [[_INSERT], [_SUBSTITUTE], [_DELETE], [_INSERT, _SUBSTITUTE, _DELETE]]
    trials = list(
        product(
            np.arange(n_trials) % len(trial_items),
            edit_types,
            (
                _random_edit_positions,
                _evenly_spaced_edit_positions,
                _contiguous_edit_positions,
            ),
        )
    )
    mutated = Haystack(
        [_edited(trial_items[n], edits[n], *pattern, random) for n, *pattern in trials]
    )
    item_indices = np.array([n for n, *_ in trials])
    windows = np.vstack([*WindowPlacer(trial_items, edits).place(mutated)])
    windows = windows[
        windows[:, 2]
        == np.array(list(map(len, trial_items)))[item_indices[windows[:, 0]]]
    ]

    def find_missed_windows(hasher: CgkHash, candidates: np.ndarray) -> np.ndarray:
        """Return the windows of trials in which no window shares a key with the original item."""
        item_keys = np.sort(
            np.concatenate([n << 32 | keys for n, keys in hasher.keys(trial_items)])
        )
        matched = np.zeros(len(trials), bool)
        pending = random.permutation(candidates)
        while len(pending := pending[~matched[pending[:, 0]]]):
            batch, pending = np.split(pending, [len(trials)])
            for window_indices, keys in hasher.keys(
                [mutated.window(*span) for span in batch.tolist()]
            ):
                query_keys = (
                    item_indices[trial_idx := batch[window_indices, 0]] << 32 | keys
                )
                matched[
                    trial_idx[
                        item_keys.take(item_keys.searchsorted(query_keys), mode="clip")
                        == query_keys
                    ]
                ] = True
        return candidates[~matched[candidates[:, 0]]]

    # More walks only add keys, so retest just the windows missed with the same sample count.
    missed = defaultdict(lambda: windows)
    for walks, samples in _SETTINGS:
        missed[samples] = find_missed_windows(
            CgkHash(walks, samples, seed), missed[samples]
        )
        if not len(missed[samples]):
            return CgkHash(walks * 3 // 2, samples, seed)
    raise ValueError(
        f"no hash reaches a recall of {recall} at an edit rate of {edit_rate}"
    )


def _allowed_edits(items: list[bytes], edit_rate: float) -> np.ndarray:
    return np.array([int(len(item) * edit_rate) for item in items])


def _random_edit_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return random.permutation(length)[:edits]


def _evenly_spaced_edit_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return ((np.arange(edits) + random.random()) * length / max(edits, 1)).astype(int)


def _contiguous_edit_positions(
    length: int, edits: int, random: np.random.Generator
) -> np.ndarray:
    return np.arange(edits) + random.integers(length - edits + 1)


def _edited(
    item: bytes,
    edits: int,
    edit_types: list[int],
    position_fn: Callable,
    random: np.random.Generator,
) -> bytes:
    """Apply a random edit from ``edit_types`` at each position chosen by ``position_fn``."""
    data = np.frombuffer(item, np.uint8)
    positions = position_fn(len(item), edits, random)
    operations = random.choice(edit_types, edits)
    # Precede each byte with a random one, which is emitted only for an insertion or substitution.
    keep_mask = np.tile([False, True], (len(data), 1))
    keep_mask[positions] = np.column_stack(
        [operations != _DELETE, operations == _INSERT]
    )
    return np.column_stack([random.permutation(data), data])[keep_mask].tobytes()
