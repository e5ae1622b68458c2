"""Deduplicate rows by key.

Uses aggregates instead of window functions to handle skew: with map-side partial aggregation,
even a hot key covering a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import ColumnOrName, as_column

Key = str | Sequence[str]


def distinct_keys(
    df: DataFrame, key: ColumnOrName, output_col: str = "entity_id"
) -> DataFrame:
    """Return the distinct non-null values of ``key`` as the single column ``output_col``."""
    return (
        df.select(as_column(key).alias(output_col))
        .filter(F.isnotnull(output_col))
        .distinct()
    )


def first_per_key(df: DataFrame, key: Key, order: str, *extra: Column) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus ``extra`` aggregates of the group."""
    return _pick_per_key(df, key, order, F.min_by, extra)


def last_per_key(df: DataFrame, key: Key, order: str, *extra: Column) -> DataFrame:
    """Return the row with the highest ``order`` per key, plus ``extra`` aggregates of the group."""
    return _pick_per_key(df, key, order, F.max_by, extra)


def _pick_per_key(
    df: DataFrame,
    key: Key,
    order: str,
    agg_func: Callable[..., Column],
    extra: tuple[Column, ...],
) -> DataFrame:
    key_cols = [key] if isinstance(key, str) else list(key)
    row = F.struct(*(name for name in df.columns if name not in key_cols))
    aggregated = df.groupBy(key_cols).agg(agg_func(row, order).alias("_row"), *extra)
    return aggregated.select(
        *key_cols, "_row.*", *aggregated.columns[len(key_cols) + 1 :]
    )
