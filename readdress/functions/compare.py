"""Null-safe comparisons of values and rows."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from readdress.functions.values import ColumnOrName, as_column


def verdict(condition: Column) -> Column:
    """Return the string ``'True'`` if the condition is true, or ``'False'`` if false or null."""
    return F.when(condition, "True").otherwise("False")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality. The result is never null."""
    return ~F.equal_null(as_column(left), as_column(right))


def changed_columns(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``fields`` that differ between two struct columns."""
    field_exprs = ", ".join(
        f"if({left}.`{f}` <=> {right}.`{f}`, NULL, '{f}')" for f in fields
    )
    return F.expr(f"concat_ws(',', {field_exprs})")


def null_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({hash_inputs})")
