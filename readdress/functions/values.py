"""Column expressions for parsing and normalizing spreadsheet text, and for safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readdress.schema import NULL_TOKEN

ColumnOrName = Column | str

# An optional sign followed by ASCII digits, optionally surrounded by ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def parse_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit id: ``'007'`` and ``' +7'`` become 7; ``'7.0'`` and overflows become null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def null_if_missing(text: ColumnOrName) -> Column:
    """Convert exactly ``''`` and ``'NULL'`` to null. ``'null'`` and ``' '`` are preserved."""
    text = as_column(text)
    return F.when(~text.isin("", NULL_TOKEN), text)


def empty_if_missing(text: ColumnOrName) -> Column:
    """Normalize missing values to ``''`` so that they match as join and grouping keys."""
    return F.coalesce(null_if_missing(text), F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Lowercase and trim text, preserving accents and inner spaces."""
    return F.trim(F.lower(text))


def ascii_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9, preserving leading zeros."""
    return F.regexp_replace(text, "[^0-9]+", "")


def micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, independent of the session time zone."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("long")


def bucket_of(key: str, size: int) -> Column:
    """Compute ``floor(key / size)`` in integer arithmetic to stay exact for signed 64-bit keys."""
    return F.expr(f"`{key}` div {size:d} - if(`{key}` % {size:d} < 0, 1, 0)")


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows that satisfy ``where``, returning 0 if there are none."""
    amount = as_column(amount)
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )
