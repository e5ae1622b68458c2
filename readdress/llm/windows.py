"""Find candidate item-sized windows in a text using pigeonhole seed filtering.

Embedding a window at every byte offset would cost thousands of operations per byte. However, ``k``
edits leave at least ``n`` of any ``k + n`` disjoint seeds (substrings of an item) intact. Windows
are therefore placed only where ``n`` seeds match at consistent offsets, with no false negatives.
A window's hash keys then determine which item it contains, if any.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from readdress.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    flatten_strings,
    positions_to_rows,
)

_PREFILTER_BITS = 21
# Approximate number of seed hits per batch. Repetitive text matches many seeds at every byte.
_HIT_BATCH_SIZE = 1 << 19
# The seeds of an edited copy imply many nearby start offsets. At most twice this many get a window.
_STARTS_PER_COPY = 16
# Require one aligned seed per this many bytes, and at least two: long items get many chance hits.
_BYTES_PER_SEED_MATCH = 128


class Haystack:
    """Texts to search, each padded with a space on both sides so that every word is delimited."""

    def __init__(self, strings: list[bytes]):
        self.texts = [b" %b " % text for text in strings]
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        self._grams = sliding_uint64(np.frombuffer(b"\0".join(self.texts), np.uint8))
        self._slots: dict[int, np.ndarray] = {}

    def sifted(self, size: int, prefilter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the ``size``-byte substrings passing ``prefilter``."""
        if size not in self._slots:
            self._slots[size] = _slots(_mask_prefix(self._grams, size)).astype(np.int32)
        positions = np.flatnonzero(prefilter[self._slots[size]])
        return positions, _mask_prefix(self._grams[positions], size)

    def window(self, row: int, start: int, length: int) -> bytes:
        """Return ``length`` bytes of a text from ``start``, zero-padded where out of bounds."""
        substring = self.texts[row][max(0, start) : start + length]
        return (bytes(max(0, -start)) + substring).ljust(length, b"\0")


class WindowPlacer:
    """Generates candidate windows for ``items``, given the maximum ``edits`` allowed for each."""

    def __init__(self, items: list[bytes], edits: np.ndarray):
        data, offsets = flatten_strings(pa.array(items))
        self._lengths, self._edits = lengths, _ = np.diff(offsets), edits
        self._witnesses = np.where(
            edits > 0, np.maximum(2, lengths // _BYTES_PER_SEED_MATCH), 2
        )
        seed_counts = edits + self._witnesses
        # With no edits allowed, the two seeds are the item's prefix and suffix, and may overlap.
        seed_sizes = np.clip(np.where(edits > 0, lengths // seed_counts, lengths), 1, 8)
        item_ids, ordinals = expand_counts(
            np.where(edits > 0, lengths // seed_sizes, 2)
        )
        seed_offsets = (
            ordinals * np.where(edits > 0, seed_sizes, lengths - seed_sizes)[item_ids]
        )
        values = _mask_prefix(
            sliding_uint64(data)[offsets[item_ids] + seed_offsets], seed_sizes[item_ids]
        )

        self._sizes = np.unique(seed_sizes).tolist()
        all_grams = np.sort(
            np.concatenate([_mask_prefix(sliding_uint64(data), n) for n in self._sizes])
        )
        frequency = np.searchsorted(all_grams, values, "right") - np.searchsorted(
            all_grams, values
        )
        rarest = np.lexsort((frequency, item_ids))[ordinals < seed_counts[item_ids]]
        rarest = rarest[np.argsort(values[rarest], stable=True)]
        self._values = values[rarest]
        self._owners = item_ids[rarest]
        self._within = seed_offsets[rarest]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_slots(self._values)] = True

    def place(self, haystack: Haystack) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows as rows of (text index, start, length)."""
        candidates = (haystack.sifted(size, self._sieve) for size in self._sizes)
        positions, values = map(np.concatenate, zip(*candidates))
        first_seed = np.searchsorted(self._values, values)
        hits = np.stack(
            [
                positions,
                first_seed,
                np.searchsorted(self._values, values, "right") - first_seed,
            ]
        )
        positions, first_seed, hit_counts = hits[:, np.argsort(positions, stable=True)]

        overlap = 2 * self._lengths.max()
        batch_starts = np.unique(
            np.cumsum(hit_counts) // _HIT_BATCH_SIZE, return_index=True
        )[1]
        batch_starts = batch_starts[
            np.unique(positions[batch_starts] // overlap, return_index=True)[1]
        ]
        for start, end in pairwise([*batch_starts, len(positions)]):
            batch = slice(
                start, np.searchsorted(positions, positions[end - 1] + overlap)
            )
            hit_indices, ordinals = expand_counts(hit_counts[batch])
            rows = positions_to_rows(haystack.offsets, positions[batch])
            text_offsets = positions[batch] - haystack.offsets[rows]
            yield self._in_step(
                haystack,
                rows[hit_indices],
                text_offsets[hit_indices],
                first_seed[batch][hit_indices] + ordinals,
            )

    def _in_step(
        self,
        haystack: Haystack,
        rows: np.ndarray,
        text_offsets: np.ndarray,
        seed_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the windows where enough distinct seeds of an item align within its edit budget."""
        item_ids = self._owners[seed_ids]
        starts = text_offsets - self._within[seed_ids]
        overhang = starts + self._lengths[item_ids] - np.diff(haystack.offsets)[rows]
        hits = np.flatnonzero(np.maximum(-starts, overhang) <= self._edits[item_ids])
        diagonals = (rows * len(self._lengths) + item_ids << 33) + starts
        hits = hits[np.argsort(diagonals[hits], stable=True)]

        # Each hit starts a band of the hits whose diagonal is within the edit budget of its own.
        band_ends = np.searchsorted(
            diagonals[hits], diagonals[hits] + self._edits[item_ids[hits]], "right"
        )
        seed_changes = np.cumsum(np.diff(seed_ids[hits], prepend=-1) != 0)
        has_enough_seeds = (
            seed_changes[band_ends - 1] - seed_changes + 1
            >= self._witnesses[item_ids[hits]]
        )
        hits = hits[
            np.arange(len(hits)) < np.maximum.accumulate(band_ends * has_enough_seeds)
        ]

        _, unique_indices, votes = np.unique(
            diagonals[hits], return_index=True, return_counts=True
        )
        hits = hits[unique_indices][np.argsort(-votes, stable=True)]
        stride = np.maximum(1, self._edits[item_ids[hits]] // _STARTS_PER_COPY)
        hits = hits[
            np.unique(diagonals[hits] - starts[hits] % stride, return_index=True)[1]
        ]
        return np.column_stack(
            [rows[hits], starts[hits], self._lengths[item_ids[hits]]]
        )


def _mask_prefix(grams: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    return grams & ~np.uint64(0) >> np.uint64(64 - 8 * size)


def _slots(values: np.ndarray) -> np.ndarray:
    return (values * GOLDEN_RATIO_64 >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
