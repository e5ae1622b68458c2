"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# 2^64 divided by the golden ratio: the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    *,
    sized_by: str = "text",
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to Arrow batch slices of about ``slice_bytes`` to limit memory usage.

    ``func`` returns a dict of column names to arrays or lists. Columns of ``schema`` that it omits
    are passed through from the slice. Rows are never split, regardless of their size.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cum_bytes = np.cumsum(
                pc.binary_length(batch[sized_by]).to_numpy(), dtype=np.int64
            )
            starts = np.unique(cum_bytes // slice_bytes, return_index=True)[1]
            for start, end in pairwise([*starts.tolist(), len(batch)]):
                rows = batch.slice(start, end - start)
                result = func(rows)
                columns = {
                    n: result[n] if n in result else rows[n] for n in arrow_schema.names
                }
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the offsets that delimit them."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each word, processing all of its bytes in 8-byte chunks."""
    word_idx, chunk_idx = expand_counts(-(-lengths // 8))
    pad_bits = 8 * np.maximum(0, 8 * (chunk_idx + 1) - lengths[word_idx])
    chunks = sliding_uint64(data)[starts[word_idx] + 8 * chunk_idx] << pad_bits.astype(
        np.uint64
    )
    mixed = (
        (chunks ^ chunks >> np.uint64(32))
        * GOLDEN_RATIO_64
        * (2 * chunk_idx + 1).astype(np.uint64)
    )
    return (
        np.add.reduceat(mixed, np.flatnonzero(chunk_idx == 0)) >> np.uint64(32)
    ).astype(np.int64)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map ``positions`` in a flattened buffer to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def build_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list of structs per row from flat ``fields`` and their sorted indices in ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )


def normalize_texts(strings: pa.Array) -> pa.Array:
    """Lowercase each text, collapse runs of non-word characters to a single space, and trim."""
    separator = r"[^\pL\pN\pM]{2,}|[^\pL\pN\pM ]"
    return pc.ascii_trim(
        pc.replace_substring_regex(pc.utf8_lower(strings), separator, " "), " "
    )
