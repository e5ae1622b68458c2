"""Find the rows that differ between two tables, using summaries sized to the difference.

Each row is reduced to its key and a digest. Each side inserts these into an invertible Bloom lookup
table (IBLT; Eppstein, Goodrich, Uyeda and Varghese, 2011): a row hashes to one cell in each of four
subtables (lanes), and each cell holds a count and XOR sums. These support partial aggregation, so a
task shuffles at most one row per cell. Subtracting one side's cells from the other's cancels all
matching rows. A cell with a single remaining row (a pure cell) can be decoded directly, and
removing that row from its other cells exposes more pure cells.

Keys are hash-partitioned into *parts*, so differences are evenly distributed even if the keys are
clustered. Every partition has an IBLT of the same bounded size and is decoded independently.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import any_of, row_hash
from readdress.operators.skew import lookup_join
from readdress.operators.stacking import union_with_label

_LANES = 4
# With four lanes, decoding needs 1.3 cells per differing row. The rest covers estimation error.
_CELLS_PER_ROW, _SPARE_CELLS = 1.6, 32
_CENSUS_CELLS = 512

_XORED = ("key", "digest", "check")

# The five XXH64 primes and the seed used by Spark's ``xxhash64``.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_SPARK_SEED = 42


@dataclass(frozen=True)
class Shape:
    """The layout of an IBLT summary. Both sides must use the same shape."""

    parts: int
    lane_cells: int
    seed: int = 0

    @classmethod
    def for_difference(cls, rows: int, part_rows: int) -> "Shape":
        """Size a shape for ``rows`` differing rows, up to about ``part_rows`` per partition."""
        parts = max(1, math.ceil(rows / part_rows))
        return cls(
            parts, math.ceil((rows / parts * _CELLS_PER_ROW + _SPARE_CELLS) / _LANES)
        )

    def halved(self, parts: DataFrame) -> tuple["Shape", DataFrame]:
        """Split each of ``parts`` in two and return the new shape and the new partition ids.

        Each new partition has as many cells as its parent, doubling the capacity for those keys.
        """
        child_parts = F.explode(F.array("part", F.col("part") + self.parts)).alias(
            "part"
        )
        return replace(self, parts=2 * self.parts, seed=self.seed + 1), parts.select(
            child_parts
        )

    @property
    def salts(self) -> range:
        """The per-lane hash salts used to assign a row to its cells."""
        return range(self.seed * _LANES, (self.seed + 1) * _LANES)


def hash_rows(
    rows: DataFrame, columns: list[str] | None = None, key: str = "entity_id"
) -> DataFrame:
    """Return each row's unique integer ``key`` and a 64-bit ``digest`` of its ``columns``.

    All columns are hashed by default. Column order does not affect the digest, but data types do.
    """
    digest = row_hash(sorted(columns or rows.columns))
    return rows.select(F.col(key).cast("long").alias("key"), digest.alias("digest"))


def build_difference_estimator(row_hashes: DataFrame) -> DataFrame:
    """Build the fixed-size sketch that ``estimate_difference`` uses to size the IBLT summaries."""
    signed_count = F.sum(F.when(F.col("check") < 0, -1).otherwise(1))
    return (
        row_hashes.withColumn("check", _checksum())
        .groupBy(F.pmod("check", F.lit(_CENSUS_CELLS)).alias("cell"))
        .agg(
            F.count("*").alias("rows"),
            signed_count.alias("tilt"),
            F.bit_xor("check").alias("check"),
        )
    )


def estimate_difference(live: DataFrame, backup: DataFrame) -> int:
    """Estimate the size of the symmetric difference from two estimators; 0 only if it is empty.

    Each unmatched row adds a random +1 or -1 to its cell's ``tilt``, so the sum of squares
    estimates the number of such rows (Alon, Matias and Szegedy, 1996). A changed row counts twice.
    """
    cells = _subtract_summaries(live, backup, ["cell"], "tilt", ["check"])
    sum_of_squares, nonzero_cells = cells.agg(
        F.sum(F.col("tilt") * F.col("tilt")), F.count("*")
    ).first()
    return max(sum_of_squares or 0, nonzero_cells)


def is_diff_complete(found: DataFrame, live: DataFrame, backup: DataFrame) -> bool:
    """Return whether the decoded rows ``found`` cover the entire difference between estimators."""
    only_live, only_backup = (
        build_difference_estimator(found.filter(F.col("sign") == sign))
        for sign in (1, -1)
    )
    adjusted_estimators = live.union(only_backup), backup.union(only_live)
    return _subtract_summaries(
        *adjusted_estimators, ["cell"], "rows", ["check"]
    ).isEmpty()


def summarize(row_hashes: DataFrame, shape: Shape, parts: DataFrame) -> DataFrame:
    """Build the IBLT cells for ``parts``: ``part``, ``cell``, a ``rows`` count and the XOR sums."""
    partitioned = row_hashes.withColumn(
        "part", F.pmod(F.xxhash64("key"), F.lit(shape.parts))
    )
    requested_rows = lookup_join(
        partitioned, parts.select("part"), "part", "left_semi", spread_by="key"
    )
    cells = (
        lane * shape.lane_cells
        + F.pmod(_checksum(F.lit(salt).cast("long")), F.lit(shape.lane_cells))
        for lane, salt in enumerate(shape.salts)
    )
    return (
        requested_rows.withColumn("check", _checksum())
        .withColumn("cell", F.explode(F.array(*cells)))
        .groupBy("part", "cell")
        .agg(
            F.count("*").alias("rows"),
            *(F.bit_xor(name).alias(name) for name in _XORED),
        )
    )


def decode(live: DataFrame, backup: DataFrame, shape: Shape) -> DataFrame:
    """Return ``part``, ``key``, ``digest`` and ``sign`` for rows present in only one summary.

    The sign is 1 for ``live`` and -1 for ``backup``. A partition with too many differences to
    decode yields only a single marker row, in which every column except ``part`` is null.
    """
    cells = _subtract_summaries(live, backup, ["part", "cell"], "rows", _XORED)
    return cells.groupBy("part").applyInArrow(
        lambda partition: _peel(partition, shape),
        "part long, sign long, key long, digest long",
    )


def _checksum(*salt: Column) -> Column:
    return F.xxhash64("key", "digest", *salt)


def _subtract_summaries(
    live: DataFrame,
    backup: DataFrame,
    group_columns: list[str],
    sum_column: str,
    xor_columns: list[str],
) -> DataFrame:
    """Subtract ``backup`` from ``live`` cell by cell and return the nonzero cells."""
    signed_sum = F.sum(F.col("sign") * F.col(sum_column)).alias(sum_column)
    return (
        union_with_label("sign", {1: live, -1: backup})
        .groupBy(group_columns)
        .agg(
            signed_sum,
            *(F.zeroifnull(F.bit_xor(name)).alias(name) for name in xor_columns),
        )
        .filter(any_of(F.col(name) != 0 for name in (sum_column, *xor_columns)))
    )


def _peel(partition: pa.Table, shape: Shape) -> pa.Table:
    """Decode one partition's IBLT by repeatedly removing rows in pure cells until none remain."""
    iblt = np.zeros((1 + len(_XORED), _LANES * shape.lane_cells), np.int64)
    iblt[:, partition["cell"].to_numpy()] = [
        partition[name].to_numpy() for name in ("rows", *_XORED)
    ]
    counts, keys, digests, checksums = iblt
    peeled = []
    while (
        is_pure := (abs(counts) == 1) & (_xxhash64(keys, digests) == checksums)
    ).any():
        entries = iblt[:, is_pure][
            :, np.unique(checksums[is_pure], return_index=True)[1]
        ]
        for lane, salt in enumerate(shape.salts):
            cells = (
                lane * shape.lane_cells
                + _xxhash64(*entries[1:3], salt) % shape.lane_cells
            )
            np.subtract.at(counts, cells, entries[0])
            np.bitwise_xor.at(iblt[1:].T, cells, entries[1:].T)
        peeled.append(entries[:3])

    columns = [pa.nulls(1, pa.int64())] * 3 if iblt.any() else list(np.hstack(peeled))
    partition_ids = pa.repeat(partition["part"][0], len(columns[0]))
    return pa.table([partition_ids, *columns], ["part", "sign", "key", "digest"])


def _xxhash64(*columns: np.ndarray | int) -> np.ndarray:
    """Compute Spark's ``xxhash64`` in NumPy for columns of 64-bit integers."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    state = np.full(len(columns[0]), _SPARK_SEED, np.uint64)
    for column in columns:
        lane = rotate_left(
            np.array(column, np.int64, ndmin=1).view(np.uint64) * _PRIME_2, 31
        )
        state = (
            rotate_left(state + _PRIME_5 + 8 ^ lane * _PRIME_1, 27) * _PRIME_1
            + _PRIME_4
        )
        state = (state ^ state >> 33) * _PRIME_2
        state = (state ^ state >> 29) * _PRIME_3
        state ^= state >> 32
    return state.view(np.int64)
