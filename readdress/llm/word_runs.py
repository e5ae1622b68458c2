"""Hash every word n-gram (*run*) in a text and group consecutive runs by minimizer.

A run's *anchor* is its minimizer: the lowest hash among its half-length sub-n-grams. Equal runs
therefore have equal anchors regardless of position. Consecutive runs usually share the same
minimizer and form one *stretch*, which can represent about a dozen runs.
"""

import unicodedata
from itertools import chain
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from readdress.llm.arrays import GOLDEN_RATIO_64, expand_counts, sliding_min

# Lookup table indexed by code point. No code point at or above the last entry is whitespace.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


class Runs(NamedTuple):
    """Ordered runs or stretches. Each spans from its first word to the start of the word after it."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    anchor_word: np.ndarray

    def stretches(self) -> "Runs":
        """Merge consecutive runs that share an anchor. The first and last cover all their words."""
        is_group_start = np.diff(self.anchor_word, prepend=-1) != 0
        first_indices = np.flatnonzero(is_group_start)
        last_indices = np.flatnonzero(np.roll(is_group_start, -1))
        digest = _combine_hashes(
            _combine_hashes(self.digest[first_indices], self.digest[last_indices]),
            last_indices - first_indices,
        )
        first_runs = Runs(*(column[first_indices] for column in self))
        return first_runs._replace(end=self.end[last_indices], digest=digest)


def extract_word_runs(strings: list[str], ngram_size: int) -> Runs:
    """Extract every run of ``ngram_size`` words, in a single pass over the concatenated texts."""
    words = [normalize_words(text) for text in strings]
    word_counts = np.array(list(map(len, words)), np.int64)
    rows, ordinals = expand_counts(np.maximum(0, word_counts - ngram_size + 1))
    if not len(rows):
        return Runs(*[rows] * len(Runs._fields))
    first_words = (np.cumsum(word_counts) - word_counts)[rows] + ordinals
    anchor_size = ngram_size // 2 + 1

    encoded = map(str.encode, chain.from_iterable(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64).view(np.int64)
    width = 1
    while step := min(width, anchor_size - width):
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes))
    anchor_words = (
        sliding_min(indexed_hashes, ngram_size - anchor_size + 1)[first_words]
        & 0xFFFFFFFF
    )

    starts = word_starts(" ".join(strings))
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
    start = starts[first_words]
    end = np.minimum(starts[first_words + ngram_size], text_offsets[rows + 1] - 1)
    digest = _combine_hashes(
        hashes[first_words], hashes[first_words + ngram_size - anchor_size]
    )
    return Runs(
        rows,
        start - text_offsets[rows],
        end - text_offsets[rows],
        hashes[anchor_words],
        digest,
        anchor_words,
    )


def normalize_words(text: str) -> list[str]:
    """Split the text on whitespace after NFC normalization and case folding."""
    return unicodedata.normalize("NFC", text).casefold().split()


def word_starts(text: str) -> np.ndarray:
    """Return the start offset of each word, followed by the length of the text."""
    is_space = _IS_SPACE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    return np.append(np.flatnonzero(np.diff(is_space, prepend=True))[::2], len(text))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    mixed = left.view(np.uint64) * GOLDEN_RATIO_64 + right.view(np.uint64)
    mixed = (mixed ^ mixed >> 32) * GOLDEN_RATIO_64
    return (mixed ^ mixed >> 29).view(np.int64)
