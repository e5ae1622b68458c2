"""``IN`` and ``NOT IN`` against id lists of any size.

An id list is the first column of a DataFrame. It may contain duplicates and nulls, and is never
collected to the driver. ``join_options`` are forwarded to ``lookup_join`` as keyword arguments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import any_of
from readdress.operators.dedupe import distinct_keys
from readdress.operators.skew import lookup_join

# Maximum number of keys pushed down to a scan so that it can skip non-matching files and pages.
_MAX_PUSHDOWN_KEYS = 1000


class KeyPushdownFilter:
    """Pre-filters large tables to a few integer keys, so that join cost scales with the key count.

    If there are too many keys, tables are left unfiltered. The join result is the same either way.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._keys = [
            value for (value,) in distinct_keys(rows, key).take(_MAX_PUSHDOWN_KEYS + 1)
        ]

    def __call__(self, table: DataFrame, key: str = "entity_id") -> DataFrame:
        if len(self._keys) > _MAX_PUSHDOWN_KEYS:
            return table
        in_list = ", ".join(f"{value}L" for value in self._keys)
        return table.filter(f"`{key}` IN ({in_list})" if in_list else F.lit(False))


def filter_scope(
    df: DataFrame, col: str, scope: DataFrame, **join_options
) -> DataFrame:
    """Return the rows whose ``col`` matches an ``entity_id`` in ``scope``, using a semi join."""
    ids = distinct_keys(scope, "entity_id", col)
    return lookup_join(df, ids, col, "left_semi", **join_options).select(df.columns)


def add_membership_flag(
    df: DataFrame, col: str, keys: DataFrame, flag: str, **join_options
) -> DataFrame:
    """Add a boolean column ``flag`` that is true when ``col`` is in ``keys``. Nulls never match."""
    flagged_keys = distinct_keys(keys, keys.columns[0], col).withColumn(
        flag, F.lit(True)
    )
    joined = lookup_join(df, flagged_keys, col, "left", **join_options)
    return joined.select(*df.columns, F.isnotnull(flag).alias(flag))


def add_membership_flags(
    df: DataFrame, flags: Mapping[str, str], keys: DataFrame, **join_options
) -> DataFrame:
    """Apply ``add_membership_flag`` to several columns; ``flags`` maps each to its flag name."""
    join_options.setdefault("drawn_from", df)
    for col, flag in flags.items():
        df = add_membership_flag(df, col, keys, flag, **join_options)
    return df


def not_in(col: str, flag: str, keys: DataFrame) -> Column:
    """Build SQL's ``col NOT IN (keys)`` predicate from the ``flag`` of ``add_membership_flag``.

    It is true for all rows if ``keys`` is empty, for none if ``keys`` contains a null, and
    otherwise for non-null values that are not in ``keys``. Spark's built-in ``NOT IN`` broadcasts
    the list regardless of its size; this needs only a scalar aggregate of it.
    """
    contains_null = keys.agg(F.max(F.isnull(keys.columns[0]))).scalar()
    return contains_null.isNull() | (~contains_null & F.isnotnull(col) & ~F.col(flag))


def any_not_in(
    df: DataFrame, cols: Sequence[str], keys: DataFrame, **join_options
) -> DataFrame:
    """Return the rows where ``col NOT IN (keys)`` is true for at least one of ``cols``."""
    flags = {col: f"_{col}_listed" for col in cols}
    condition = any_of(not_in(col, flag, keys) for col, flag in flags.items())
    return (
        add_membership_flags(df, flags, keys, **join_options)
        .filter(condition)
        .select(df.columns)
    )


def not_in_subquery(
    df: DataFrame, col: str, keys: DataFrame, **join_options
) -> DataFrame:
    """Return the rows where ``col NOT IN (keys)`` is true."""
    return any_not_in(df, [col], keys, **join_options)
