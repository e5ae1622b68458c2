"""Split texts into passages and encode each as a fixed-size, language-agnostic feature vector."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from readdress.llm.arrays import expand_counts, flatten_strings, hash_words

# ASCII character classes, whitespace first. Other symbols and non-ASCII bytes form two more.
_CHAR_CLASSES = (
    " \t",
    "\n\r\v\f",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:'\"()-",
    "!?",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Inclusive lower edge, in bytes, of each word-length bin after the first.
_LENGTH_BIN_EDGES = (2, 3, 4, 6, 8, 12, 20)
_WORD_BUCKET_BITS = 6

N_FEATURES = _N_CHAR_CLASSES**2 + len(_LENGTH_BIN_EDGES) + 1 + 2**_WORD_BUCKET_BITS + 3


def encode_passages(
    strings: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_bytes``; an empty text is one
    passage. The features are the relative frequencies of character-class bigrams, word lengths and
    hashed words, the consecutive and overall word repetition rates, and the passage length as a
    fraction of ``passage_bytes``.
    """
    data, offsets = flatten_strings(strings)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // passage_bytes))
    text_ids, positions = expand_counts(counts)
    lengths = np.diff(
        offsets[text_ids] + positions * sizes[text_ids] // counts[text_ids],
        append=len(data),
    )
    byte_passage_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def count_by_passage(
        passage_ids: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            passage_ids * n_bins + values, minlength=len(lengths) * n_bins
        )
        return flat_counts.reshape(-1, n_bins)

    classes = _BYTE_TO_CLASS[data]
    prev_classes = np.roll(classes, 1)
    next_classes = np.roll(classes, -1)
    prev_classes[offsets[:-1][sizes > 0]] = next_classes[offsets[1:][sizes > 0] - 1] = 0
    bigram_counts = count_by_passage(
        byte_passage_ids, prev_classes * _N_CHAR_CLASSES + classes, _N_CHAR_CLASSES**2
    )

    starts = np.flatnonzero((classes > 1) & (prev_classes <= 1))
    word_lengths = np.flatnonzero((classes > 1) & (next_classes <= 1)) + 1 - starts
    word_passage_ids = byte_passage_ids[starts].astype(np.int64)
    word_hashes = hash_words(data, starts, word_lengths)
    length_counts = count_by_passage(
        word_passage_ids,
        np.digitize(word_lengths, _LENGTH_BIN_EDGES),
        len(_LENGTH_BIN_EDGES) + 1,
    )
    bucket_counts = count_by_passage(
        word_passage_ids, word_hashes >> (32 - _WORD_BUCKET_BITS), 2**_WORD_BUCKET_BITS
    )
    word_keys = word_passage_ids << 32 | word_hashes
    repeats = [
        count_by_passage(keys[1:][keys[1:] == keys[:-1]] >> 32, 0, 1)
        for keys in (word_keys, np.sort(word_keys))
    ]

    n_words = np.maximum(1, length_counts.sum(axis=1, keepdims=True))
    features = [
        np.sqrt(bigram_counts / np.maximum(1, lengths)[:, None]),
        np.sqrt(length_counts / n_words),
        np.hstack([bucket_counts, *repeats]) / n_words,
        lengths[:, None] / passage_bytes,
    ]
    return np.hstack(features, dtype=np.float32), counts
