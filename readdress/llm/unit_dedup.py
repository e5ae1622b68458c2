"""Deduplicate lines, paragraphs and copied passages, keeping the first occurrence of each.

Only digests and offsets are grouped, and the first occurrence is found by partial aggregation, so a
line present in every document costs no more than a rare one. Document text is shuffled only once.

Passages are grouped by stretch, a sequence of word runs that share an anchor (see ``word_runs``):
if a stretch is a duplicate, so are all its runs. Individual runs are compared only where different
stretches share an anchor, which happens at the boundaries of a copied passage.
"""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from readdress.llm.arrays import map_slices
from readdress.llm.corpus import KEY, stage, texts, variant
from readdress.llm.word_runs import normalize_words, extract_word_runs, word_starts
from readdress.operators.skew import lookup_join
from readdress.sources.scratch import release_materialized

# Line and paragraph delimiters. A paragraph ends with a line break followed by blank lines.
LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n(?:[ \t\r]*\n)+"

# Deduplication key. For a line or paragraph, anchor and digest are the halves of a 128-bit hash.
_CONTENT_KEY = ["anchor", "digest", "is_passage"]

# Number of salt buckets used to pre-aggregate the occurrences of a word run.
_N_SALT_BUCKETS = 4096

_RANKED_DOC_SCHEMA = "doc_id long, variant int, rank double"
_UNIT_SCHEMA = "start int, end int, anchor long, digest long"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into units for deduplication."""

    separator: str = LINE_SEPARATOR
    """Regex that terminates a unit. The match is included in the unit."""

    min_words: int = 1
    """Minimum word count. Shorter units and blank units are always kept."""

    passage_words: int | None = None
    """Also treat every run of exactly this many words as a unit, wherever it starts.

    Duplicate passages of at least this length are removed in full, even mid-line, and shorter ones
    are never removed. If a run overlaps its own first occurrence, as in periodic text, the words of
    the first occurrence are preserved.
    """

    def of(self, strings: list[str]) -> list[list[tuple[int, int, int, int, bool]]]:
        """Return the start, end and ``_CONTENT_KEY`` of each delimited unit and stretch, per text."""
        units_by_text = [list(self._separated(text)) for text in strings]
        if self.passage_words:
            stretches = extract_word_runs(strings, self.passage_words).stretches()
            for row, start, end, anchor, digest, _ in np.column_stack(
                stretches
            ).tolist():
                units_by_text[row].append((start, end, anchor, digest, True))
        return units_by_text

    def _separated(self, text: str) -> Iterator[tuple]:
        start = 0
        for end in [
            *(match.end() for match in re.finditer(self.separator, text)),
            len(text),
        ]:
            if (words := normalize_words(text[start:end])) and len(
                words
            ) >= self.min_words:
                hash_halves = struct.unpack(
                    "<2q", xxh3_128_digest(" ".join(words).encode())
                )
                yield start, end, *hash_halves, False
            start = end


def remove_duplicate_units(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, and the removed ``repeats`` and ``passages``.

    Units are compared after NFC normalization, case folding and collapsing whitespace. The first
    occurrence is kept, ordered by document ``rank`` if given (ascending, nulls last), then by id,
    then by position. All spans have a ``start`` and an ``end`` in code points of the original text:

    - ``repeats`` are the removed lines or paragraphs, with the ``kept_doc_id`` and ``kept_start``
      of their first occurrence.
    - ``passages`` are the maximal spans covered by duplicate word runs, including trailing
      whitespace. Removing a passage from the end of a line preserves the line break.
    - ``removed`` is the union of the two, which may overlap.

    Duplicate rows count as the same occurrence and get the same result. Null text becomes an empty
    string, and long text is not truncated. Rows without an id are dropped, other columns are
    ignored, and empty input gives empty output.
    """
    rank = (F.lit(0) if rank is None else rank).cast("double")
    ranked_docs = texts(
        docs, variant(), F.coalesce(rank, F.lit(float("nan"))).alias("rank")
    )
    corpus = ranked_docs.drop("rank")
    candidates = _find_candidate_units(ranked_docs, units)
    first_occurrences = stage(
        candidates.groupBy(_CONTENT_KEY).agg(F.min(_occurrence_struct()).alias("first"))
    )
    duplicates = stage(
        _find_later_occurrences(
            lookup_join(candidates, first_occurrences, _CONTENT_KEY, spread_by="doc_id")
        )
    )
    if units.passage_words:
        duplicates = duplicates.union(
            _find_later_occurrences(
                _find_duplicate_runs(corpus, first_occurrences, units.passage_words)
            )
        )
    release_materialized(candidates, first_occurrences)

    # Hint a sort-merge join: these arrays compress so well that Spark would try to broadcast them.
    duplicates_by_doc = duplicates.groupBy(KEY).agg(
        F.sort_array(F.collect_set("unit")).alias("units")
    )
    annotated_docs = corpus.join(duplicates_by_doc.hint("merge"), KEY, "left")
    repeats_type = (
        "array<struct<start: int, end: int, kept_doc_id: long, kept_start: int>>"
    )
    schema = f"doc_id long, text string, repeats {repeats_type}, passages {_SPANS_TYPE}, removed {_SPANS_TYPE}"
    return map_slices(annotated_docs, partial(_remove_spans, units), schema)


def _find_candidate_units(ranked_docs: DataFrame, units: UnitConfig) -> DataFrame:
    """Return the units whose anchor repeats. Most are unique, so this prunes them before ranking."""
    schema = (
        f"{_RANKED_DOC_SCHEMA}, units array<struct<{_UNIT_SCHEMA}, is_passage boolean>>"
    )
    hashed = map_slices(
        ranked_docs, lambda rows: {"units": units.of(rows["text"].to_pylist())}, schema
    )
    all_units = stage(hashed.select(*KEY, "rank", F.inline("units")))
    candidates = stage(_filter_shared_anchors(all_units))
    release_materialized(all_units)
    return candidates


def _filter_shared_anchors(units: DataFrame) -> DataFrame:
    shared_anchors = (
        units.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return lookup_join(units, shared_anchors, "anchor", "left_semi", spread_by="doc_id")


def _find_duplicate_runs(
    corpus: DataFrame, first_occurrences: DataFrame, ngram_size: int
) -> DataFrame:
    """Expand first-seen stretches that share an anchor into runs, each linked to any earlier copy.

    The result is not materialized, so that Spark reuses the single shuffle of ``corpus``.
    """

    def expand_stretches(rows: pa.RecordBatch) -> dict:
        doc_indices = rows["stretches"].value_parent_indices()
        strings = rows["text"].to_pylist()
        ranks, starts, ends = (
            field.to_numpy() for field in rows["stretches"].flatten().flatten()
        )
        runs = extract_word_runs(
            [strings[i][a:b] for i, a, b in zip(doc_indices.to_numpy(), starts, ends)],
            ngram_size,
        )
        columns = runs._asdict() | {
            name: rows[name].take(doc_indices.take(runs.row)) for name in KEY
        }
        doc_offsets = {
            bound: columns[bound] + starts[runs.row] for bound in ("start", "end")
        }
        return columns | doc_offsets | {"rank": ranks[runs.row]}

    candidate_stretches = stage(
        _filter_shared_anchors(
            first_occurrences.filter("is_passage").select("anchor", "first.*")
        )
        .groupBy(KEY)
        .agg(F.collect_list(F.struct("rank", "start", "end")).alias("stretches"))
    )
    runs = map_slices(
        corpus.join(candidate_stretches.hint("merge"), KEY),
        expand_stretches,
        f"{_RANKED_DOC_SCHEMA}, {_UNIT_SCHEMA}",
    )

    # Two passes limit skew: only the first row of each salt bucket is compared across buckets.
    salt = F.pmod(F.hash(*KEY), F.lit(_N_SALT_BUCKETS))
    runs = runs.withColumns({"first": _occurrence_struct(), "is_passage": F.lit(True)})
    for bucket in (salt, F.when(_occurrence_struct() != F.col("first"), salt)):
        window = Window.partitionBy("anchor", "digest", bucket)
        runs = runs.withColumn("first", F.min("first").over(window))
    return runs


def _occurrence_struct() -> Column:
    return F.struct("rank", *KEY, "start", "end")


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    """Return ``KEY`` and ``unit`` for every occurrence other than the ``first``."""
    kept_columns = (
        F.col("first")[name].alias(f"kept_{name}") for name in ("doc_id", "start")
    )
    is_same_doc = F.expr("doc_id = first.doc_id AND variant = first.variant")
    unit = F.struct(
        "start", "end", *kept_columns, "is_passage", is_same_doc.alias("kept_here")
    ).alias("unit")
    return units.filter(~is_same_doc | (F.col("start") != F.col("first.start"))).select(
        *KEY, unit
    )


def _remove_spans(units: UnitConfig, rows: pa.RecordBatch) -> dict:
    result = {"text": [], "repeats": [], "passages": [], "removed": []}
    for text, duplicates in zip(rows["text"].to_pylist(), rows["units"].to_pylist()):
        repeats = [unit for unit in duplicates or () if not unit["is_passage"]]
        runs = [unit for unit in duplicates or () if unit["is_passage"]]
        run_spans = _merged(_exclude_first_occurrences(text, runs, units.passage_words))
        passages = [_preserve_line_break(text, *span) for span in run_spans]
        removed = _merged(
            [*passages, *((unit["start"], unit["end"]) for unit in repeats)]
        )
        bounds = [0, *(bound for span in removed for bound in span), len(text)]
        remaining_text = "".join(
            text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        for column, value in zip(
            result.values(), (remaining_text, repeats, passages, removed)
        ):
            column.append(value)
    return result


def _exclude_first_occurrences(
    text: str, runs: list[dict], ngram_size: int
) -> Iterator[tuple[int, int]]:
    starts = word_starts(text) if any(run["kept_here"] for run in runs) else None
    for run in runs:
        kept_end = (
            run["kept_here"]
            and starts[starts.searchsorted(run["kept_start"]) + ngram_size]
        )
        yield max(run["start"], int(kept_end)), run["end"]


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _preserve_line_break(text: str, start: int, end: int) -> tuple[int, int]:
    last_word_end = start + len(text[start:end].rstrip())
    if start and text[start - 1] != "\n" and "\n" in text[last_word_end:end]:
        return start, last_word_end
    return start, end
