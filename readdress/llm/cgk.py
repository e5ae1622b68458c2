"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

Uses the CGK embedding (Chakraborty, Goldenberg and Koucky, 2016). At each step, a random walk emits
the current byte, then advances or stays based on a random bit determined by the step and the byte.
Walks over two similar strings diverge at an edit and soon realign, so their outputs mostly match.

Matches occur in contiguous runs, which are short when there are many edits. Each key therefore
samples its positions from one *band* of consecutive steps, and every band of the output has a key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Each walk uses a different bit of the same random integers.
MAX_WALKS = 63

_CHUNK_BYTES = 2 << 20
# After this many steps, a walk is far enough into its string for the random bits to be reused.
_RANDOM_WALK_STEPS = 4096


@dataclass(frozen=True)
class CgkHash:
    """LSH over ``walks`` CGK embeddings, each sampled at ``samples`` random positions per band."""

    walks: int
    samples: int
    seed: int = 0

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Embed rows of zero-padded bytes as a (step, row, walk) array, with two steps per byte."""
        steps = 2 * strings.shape[1]
        rng = np.random.default_rng([self.seed, 0])
        random_bits = rng.integers(
            1 << MAX_WALKS, size=(min(steps, _RANDOM_WALK_STEPS), 256)
        )
        data = np.pad(strings, ((0, 0), (0, steps // 2))).ravel()
        walk_idx = np.arange(self.walks)
        positions = np.repeat(
            np.arange(len(strings))[:, None] * steps, self.walks, axis=1
        )
        output = np.empty((steps, *positions.shape), np.uint8)
        for step in range(steps):
            output[step] = current_bytes = data.take(positions)
            positions += (
                random_bits[step % _RANDOM_WALK_STEPS].take(current_bytes) >> walk_idx
                & 1
            )
        return output

    def keys(self, strings: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (string indices, hash keys). Similar strings tend to share some keys.

        There is one key per walk and band. Bands that extend past the end of their string are
        skipped, except for the first band.
        """
        rng = np.random.default_rng([self.seed, 1])
        band_size = self.samples * 3 // 2
        mask = rng.permuted(
            np.tile(np.arange(band_size) < self.samples, (MAX_WALKS, 1)), axis=1
        )
        weights = (rng.integers(1 << 32, size=mask.shape, dtype=np.uint32) | 1) * mask
        lengths = np.array(list(map(len, strings)), np.int64)

        pending = np.argsort(-lengths)
        while len(pending):
            width = max(lengths[pending[0]], band_size)
            batch, pending = np.split(
                pending, [_CHUNK_BYTES // (2 * width * self.walks) + 1]
            )
            padded = np.array([strings[index] for index in batch], f"S{width}")
            output = self.embed(padded.view(np.uint8).reshape(-1, width))
            bands = output[: len(output) // band_size * band_size].reshape(
                -1, band_size, *output.shape[1:]
            )
            keys = np.einsum("bsnw,ws->bnw", bands, weights[: self.walks])
            is_valid = bands[:, -1] != 0
            is_valid[0] = True
            band_idx, string_idx, walk_idx = np.nonzero(is_valid)
            yield batch[string_idx], keys[is_valid] + (
                band_idx * MAX_WALKS + walk_idx
            ).astype(np.uint32)


def may_contain(pattern: bytes, text: bytes, max_edits: int) -> bool:
    """Apply a pigeonhole filter, returning False only if ``fewest_edits`` exceeds ``max_edits``.

    Any match must leave at least one of ``max_edits + 1`` pattern segments unchanged.
    """
    size = len(pattern) // (max_edits + 1)
    return any(pattern[i * size : (i + 1) * size] in text for i in range(max_edits + 1))


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``.

    Uses Myers' bit-parallel algorithm (1999).
    """
    if pattern in text:
        return 0
    match_masks = [0] * 256
    for position, byte in enumerate(pattern):
        match_masks[byte] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    best = distance = len(pattern)
    for byte in text:
        matches = match_masks[byte]
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        best = min(best, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return best
