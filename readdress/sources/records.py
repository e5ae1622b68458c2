"""Detect record boundaries in a CSV file so that multiple tasks can read it in parallel.

A double-quoted field may contain separators, line breaks and doubled quotes; any other quote or
backslash is literal data. A record spans multiple lines only if it is entirely well formed, with
nothing between a closing quote and the next separator. Otherwise the line with the unclosed quote
is treated as a single malformed record, and parsing restarts on the next line.

Whether a line starts a record therefore depends on the lines before and after it. Each split is
summarised for every combination of initial quote state and lookahead outcome, and
``align_splits_to_records`` resolves the actual case from those summaries. Lines are classified by
Arrow kernels and are never shuffled.
"""

import re
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readdress.schema import BOM

SPLIT_SUMMARY_FIELDS = {
    "begun": pa.list_(pa.int64()),
    "ends_inside": pa.list_(pa.bool_()),
    "closes": pa.bool_(),
    "decided_at": pa.int64(),
}

# Matches an opening quote and the text after it, excluding the closing quote.
_QUOTED_TEXT_PATTERN = '"(?:[^"]++|"")*+'


class CsvDialect:
    """CSV parsing rules for separator ``sep``. A field is an optional quoted part plus any text."""

    def __init__(self, sep: str):
        if len(sep) != 1 or not sep.isascii() or sep in '"\r\n':
            raise ValueError(f"{sep!r} cannot separate fields")
        self._sep, self._mark = sep, (escaped_sep := f"\\x{ord(sep):02x}")
        self._field = f'(?:({_QUOTED_TEXT_PATTERN})")?([^{escaped_sep}]*+)'

        quoted_text = '(?:[^"]|"")*'
        unquoted_text = f'(?:[^"{escaped_sep}][^{escaped_sep}]*)?'
        valid_field = f'(?:"{quoted_text}"|{unquoted_text})'
        # Patterns for lines that start outside quotes. Only ``leaves_open`` allows invalid quoting.
        self.leaves_open = (
            f'(?:(?:"{quoted_text}")?{unquoted_text}{escaped_sep})*"{quoted_text}'
        )
        self.opens = f'(?:{valid_field}{escaped_sep})*"{quoted_text}'
        # Patterns for lines that start inside quotes. Both require valid quoting.
        self.goes_on = f'{quoted_text}(?:"{escaped_sep}{self.opens})?'
        self.closes = f'{quoted_text}"(?:{escaped_sep}{valid_field})*\\r?\\n?'

    def names(self, header: str) -> tuple[list[str], bool]:
        """Return the header's field names and whether its quoting is valid."""
        parts = re.findall(self._field + self._mark, header + self._sep)
        names = [quoted[1:].replace('""', '"') + rest for quoted, rest in parts]
        return names, not any(map(all, parts))

    def fields(self, record: Column) -> Column:
        """Split a record into raw fields, preserving quotes."""
        terminated = F.concat(record, F.lit(self._sep))
        quote_aware_fields = F.regexp_extract_all(
            terminated, F.lit(f"({self._field}){self._mark}"), 1
        )
        return F.when(record.contains('"'), quote_aware_fields).otherwise(
            F.split(record, self._mark)
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a raw field."""
        quoted, rest = (F.regexp_extract(field, self._field, group) for group in (1, 2))
        unquoted = F.concat(
            F.replace(F.substr(quoted, F.lit(2)), F.lit('""'), F.lit('"')), rest
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)


class LineBlock:
    """A block of complete lines beginning at byte offset ``start`` of a file."""

    def __init__(self, dialect: CsvDialect, data: bytes, start: int):
        self._dialect = dialect
        self._data = np.frombuffer(data, np.uint8)
        self._start = start
        bom_length = (
            len(BOM.encode()) if start == 0 and data.startswith(BOM.encode()) else 0
        )
        line_starts = np.flatnonzero(self._data[:-1] == ord("\n")) + 1
        self._borders = np.concatenate([[bom_length], line_starts, [len(data)]])
        self._ends = self._borders[1:].copy()
        for byte in b"\n\r":
            non_empty = np.flatnonzero(self._ends > self._borders[:-1])
            self._ends[non_empty] -= self._data[self._ends[non_empty] - 1] == byte
        self._is_empty = self._ends == self._borders[:-1]

    def records(self, closes_later: bool = False) -> tuple[pa.Array, np.ndarray]:
        """Return the records without line terminators, and a mask of those with an unclosed quote.

        The block must start outside quotes. Empty lines between records are skipped.
        """
        in_quotes = self._inside(False, closes_later)
        first_lines = np.flatnonzero(~in_quotes[:-1])
        ends = self._ends[np.append(first_lines[1:], len(self._ends)) - 1]
        first_lines, ends = (
            first_lines[~self._is_empty[first_lines]],
            ends[~self._is_empty[first_lines]],
        )
        spans = np.column_stack([self._borders[first_lines], ends])
        records_and_gaps = self._cut(np.append(spans, len(self._data)))
        unclosed = (
            self._matching(self._dialect.leaves_open)[first_lines]
            & ~in_quotes[first_lines + 1]
        )
        return records_and_gaps.take(2 * np.arange(len(first_lines))), unclosed

    def summary(self) -> dict:
        """Compute the ``SPLIT_SUMMARY_FIELDS`` for this block.

        ``begun`` counts the records that start in the block for each combination of two conditions:
        whether the block starts inside quotes, and whether a quote it leaves open is validly closed
        later. ``ends_inside`` is indexed by the first condition and assumes the second is true.
        ``closes`` indicates whether the first line that does not continue an open quote closes it
        validly, and ``decided_at`` is that line's end offset.
        """
        quote_states = [
            self._inside(*case) for case in product((False, True), repeat=2)
        ]
        stats = dict.fromkeys(SPLIT_SUMMARY_FIELDS) | {
            "begun": [
                np.sum(~in_quotes[:-1] & ~self._is_empty) for in_quotes in quote_states
            ],
            "ends_inside": [in_quotes[-1] for in_quotes in quote_states[1::2]],
        }
        for line_index in np.flatnonzero(~self._goes_on)[:1]:
            stats["closes"] = self._closes[line_index]
            stats["decided_at"] = self._start + self._borders[line_index + 1]
        return stats

    @cached_property
    def _opens(self) -> np.ndarray:
        return self._matching(self._dialect.opens)

    @cached_property
    def _goes_on(self) -> np.ndarray:
        return self._matching(self._dialect.goes_on)

    @cached_property
    def _closes(self) -> np.ndarray:
        return self._matching(self._dialect.closes)

    def _inside(self, starts_inside: bool, closes_later: bool) -> np.ndarray:
        """Return whether a quote is open before each line and after the last line."""
        if not starts_inside and not self._opens.any():
            return np.zeros(len(self._borders), bool)
        valid_closes = np.append(self._closes[~self._goes_on], closes_later)
        will_close = valid_closes[np.cumsum(~self._goes_on)]
        from_outside = self._opens & will_close
        from_inside = self._goes_on & will_close

        toggled = np.cumsum(from_outside & ~from_inside) % 2 == 1
        reset_indices = (from_outside == from_inside) * np.arange(1, len(self._borders))
        base_state = np.append(starts_inside, from_outside != toggled)[
            np.maximum.accumulate(reset_indices)
        ]
        return np.append(starts_inside, base_state != toggled)

    def _matching(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(
            self._cut(self._borders), f"\\A(?:{pattern})\\z"
        )
        return matches.to_numpy(zero_copy_only=False)

    def _cut(self, offsets: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def align_splits_to_records(summaries: DataFrame) -> DataFrame:
    """Align each split's ``start`` and ``end`` to the boundaries of the records that start in it.

    Also adds ``records_before``, the number of preceding records, and ``header_end``, an upper
    bound on the end offset of the file's first record. Splits in which no record starts are
    dropped, except for each file's first split.

    Like a line, a split preserves the quote state, toggles it or resets it to a fixed value. The
    state before a split is therefore the value of the last reset (outside quotes if there was none)
    with all subsequent toggles applied.
    """
    file_window = Window.partitionBy("path")
    preceding, following = (
        file_window.orderBy(sort_order("start")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        for sort_order in (F.asc, F.desc)
    )
    closes_later = F.coalesce(
        F.last("closes", ignorenulls=True).over(following), F.lit(False)
    )
    decided_later = F.last("decided_at", ignorenulls=True).over(following)
    from_outside, from_inside = (
        F.col("ends_inside")[i] & F.col("closes_later") for i in (0, 1)
    )
    toggle_count = F.count_if(from_outside & ~from_inside).over(preceding)
    toggled = F.col("flipped")
    base_state = F.last(
        F.when(from_outside == from_inside, from_outside != toggled), ignorenulls=True
    )
    record_count = F.expr("begun[2 * int(inside) + int(closes_later)]")
    aligned_end = F.expr(
        "if(ends_inside[int(inside)] AND closes_later, decided_later, end)"
    )
    return (
        summaries.withColumns(
            {"closes_later": closes_later, "decided_later": decided_later}
        )
        .withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "inside", F.coalesce(base_state.over(preceding), F.lit(False)) != toggled
        )
        .withColumn("records_before", F.zeroifnull(F.sum(record_count).over(preceding)))
        .withColumn(
            "header_end",
            F.zeroifnull(
                F.min(F.when(record_count > 0, aligned_end)).over(file_window)
            ),
        )
        .filter((record_count > 0) | (F.col("start") == 0))
        .withColumns(
            {"start": F.expr("if(inside, decided_at, start)"), "end": aligned_end}
        )
    )
