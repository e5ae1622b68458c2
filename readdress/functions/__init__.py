"""Column expressions shared by the operators, using only Spark built-in functions."""

from readdress.functions.compare import (
    all_of,
    any_of,
    changed_columns,
    differs,
    null_cells,
    row_hash,
    verdict,
)
from readdress.functions.values import (
    ColumnOrName,
    as_column,
    ascii_digits,
    bucket_of,
    empty_if_missing,
    folded,
    micros,
    null_if_missing,
    parse_id,
    total,
)

__all__ = [
    "ColumnOrName",
    "all_of",
    "any_of",
    "as_column",
    "ascii_digits",
    "bucket_of",
    "changed_columns",
    "differs",
    "empty_if_missing",
    "folded",
    "micros",
    "null_cells",
    "null_if_missing",
    "parse_id",
    "row_hash",
    "total",
    "verdict",
]
