"""Shuffle-free semi-joins and anti-joins using a broadcast key bitmap.

A semi-join against a key set too large to broadcast sorts and shuffles every column of the table.
Auto-increment keys are dense, so as a bitmap they are small enough to broadcast instead. The bitmap
is exact: each word holds one bit for each of 64 consecutive keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from readdress.operators.skew import broadcast_threshold
from readdress.sources.scratch import (
    release_materialized,
    has_checkpoint_dir,
    materialize,
)

# Maximum number of bitmap words to broadcast: 32 MB of data, covering up to 134 million keys.
_MOST_WORDS = 1 << 21


@dataclass(frozen=True, eq=False)
class KeyBitmap:
    """A materialized bitmap of the non-null values of the integer column ``key``."""

    words: DataFrame
    key: str

    @classmethod
    def of(cls, rows: DataFrame, key: str = "entity_id") -> KeyBitmap | None:
        """Build a bitmap of the keys in ``rows``.

        Returns None if a regular join is needed, because bitmaps are unsupported or the keys are
        too numerous or too sparse.
        """
        if not supports_bitmap(rows, key):
            return None
        key_bits = rows.filter(F.isnotnull(key)).selectExpr(
            f"{_word(key)} _word", f"{_bit(key)} _bit"
        )
        words = materialize(
            key_bits.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
        )
        if words.count() > _MOST_WORDS:
            release_materialized(words)
            return None
        return cls(words, key)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Return the ``rows`` whose key is in the bitmap (``left_semi``) or not (``left_anti``)."""
        in_bitmap = F.expr(
            f"{_word(self.key)} = _word AND ({_bit(self.key)} & _bits) != 0"
        )
        return rows.join(F.broadcast(self.words), in_bitmap, how)

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is in the bitmap."""
        return self.join(rows, "left_semi")

    def delete(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not in the bitmap, including null keys."""
        return self.join(rows, "left_anti")


def supports_bitmap(rows: DataFrame, key: str = "entity_id") -> bool:
    """Check for an integer ``key``, a batch DataFrame, enabled broadcasts and a checkpoint dir."""
    spark, (field,) = rows.sparkSession, rows.select(key).schema
    is_batch_integer = isinstance(field.dataType, IntegralType) and not rows.isStreaming
    return (
        is_batch_integer
        and broadcast_threshold(spark) >= 0
        and has_checkpoint_dir(spark)
    )


def _word(key: str) -> str:
    return f"shiftright(bigint(`{key}`), 6)"


def _bit(key: str) -> str:
    return f"shiftleft(1L, int(bigint(`{key}`) & 63))"
