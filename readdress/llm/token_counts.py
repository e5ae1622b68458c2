"""Count a document's tokens per field or section, without encoding the sections apart.

Sections encoded on their own do not add up to what a model will see, because tokens form across
their borders. So each text is encoded once, its tokens' character spans are interval-joined to the
sections, and a stated rule decides about the tokens that touch several.
"""

import base64
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.arrays import (
    expand_counts,
    flatten_strings,
    map_slices,
    build_struct_lists,
    positions_to_rows,
)
from readdress.llm.corpus import texts

# How byte-level BPE vocabularies split a text before they merge its bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ATTRIBUTION_RULES = ("majority", "first", "proportional")

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)


class Vocabulary:
    """A byte-level BPE rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    The file is read where this is created and travels with the tasks.
    """

    def __init__(self, path: str | Path | None = None, pattern: str = SPLIT_PATTERN):
        path = path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        self._file = Path(path).read_bytes()
        self._pattern = pattern

    def token_sizes(self, text: str) -> np.ndarray:
        """The length in bytes of each of the text's tokens."""
        try:
            return self._sizes[self._encoding.encode_to_numpy(text)]
        except ValueError:
            # The encoder's own splitter gives up on about a million blanks in a row.
            whole = self._encoder("(?s).+")
            pieces = regex.findall(self._pattern, text)
            return self._sizes[
                np.concatenate([whole.encode_to_numpy(piece) for piece in pieces])
            ]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = map(bytes.split, self._file.splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _sizes(self) -> np.ndarray:
        sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        sizes[list(self._ranks.values())] = list(map(len, self._ranks))
        return sizes

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._encoder(self._pattern)

    def _encoder(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` with ``tokens``.

    ``sections`` is a list of ``(name, start, end)`` in code points, as ``join_fields`` makes it.
    Without it they are the sentences, named ``title`` in the first line and ``body`` after it.
    They are sorted and clipped to the text; where two overlap the earlier one keeps the shared
    part, and null ends mean the ends of the text. ``n_outside`` tokens touch no section, and the
    sections' ``tokens`` add up to the rest. The ``n_crossing`` that touch several go by ``rule``:

    - ``majority``: to the one with most of its characters; in a tie, to the last such section,
      since a token's leading blank belongs to what precedes it;
    - ``first``: to the first that it touches;
    - ``proportional``: to all of them, in proportion to the characters.

    A null or empty text has no tokens, a long one is encoded whole, and repeated rows get equal
    results. Rows without an id are left out, other columns are ignored, and no rows give no rows.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    given = [] if sections is None else [sections.cast(_SECTIONS_TYPE).alias("given")]
    return map_slices(
        texts(docs, *given), partial(_attribute_batch, vocabulary, rule), _RESULT_SCHEMA
    )


def concat_fields(records: DataFrame, *fields: str, separator: str = "\n") -> DataFrame:
    """``doc_id``, the ``text`` made of these ``fields`` (null: empty), and their ``sections``."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    start, sections = F.lit(0), []
    for name, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return records.select(
        "doc_id", text.alias("text"), F.array(*sections).alias("sections")
    )


def _attribute_batch(vocabulary: Vocabulary, rule: str, rows: pa.RecordBatch) -> dict:
    """All texts of a slice are laid end to end, so that one interval join serves them all."""
    data, offsets = flatten_strings(rows["text"])
    # Characters begun before each byte. A token with part of a character spans all of it.
    begun = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    sizes = [vocabulary.token_sizes(text) for text in rows["text"].to_pylist()]
    borders = np.r_[0, np.cumsum(np.concatenate(sizes))]
    token_start = begun[borders[:-1] + 1] - 1
    token_end = begun[borders[1:]]

    if "given" in rows.schema.names:
        owners, names, start, end = _normalize_sections(rows["given"], begun[offsets])
    else:
        owners, names, start, end = _split_sentences(data, offsets)
        start, end = begun[start], begun[end]

    filled = np.flatnonzero(end > start)
    first = np.searchsorted(end[filled], token_start, "right")
    touched = np.searchsorted(start[filled], token_end) - first
    tokens = np.bincount(filled[first[touched == 1]], minlength=len(start)).astype(
        float
    )

    crossing = np.flatnonzero(touched > 1)
    token, nth = expand_counts(touched[crossing])
    section = filled[first[crossing][token] + nth]
    overlap = np.minimum(token_end[crossing][token], end[section])
    overlap -= np.maximum(token_start[crossing][token], start[section])
    tokens += np.bincount(
        section, _attribution_weights(rule, token, nth, overlap), len(start)
    )

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(
            positions_to_rows(offsets, borders[chosen]), minlength=len(rows)
        )

    base = begun[offsets[owners]]
    found = build_struct_lists(
        owners, len(rows), name=names, start=start - base, end=end - base, tokens=tokens
    )
    return {
        "n_tokens": list(map(len, sizes)),
        "n_crossing": per_text(crossing),
        "n_outside": per_text(np.flatnonzero(touched == 0)),
        "sections": found,
    }


def _attribution_weights(
    rule: str, token: np.ndarray, nth: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """How much of a crossing ``token`` goes to the ``nth`` section that it touches."""
    if rule == "first":
        return nth == 0
    if rule == "proportional":
        return overlap / np.bincount(token, overlap)[token]
    claim = overlap << 32 | nth
    return claim == np.maximum.reduceat(claim, np.flatnonzero(nth == 0))[token]


def _split_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Row, name and byte span of each sentence, with the blank or line break that ends it."""
    lines = np.flatnonzero(data == ord("\n")) + 1
    stops = (
        np.flatnonzero(np.isin(data[:-1], list(b".!?")) & (data[1:] == ord(" "))) + 2
    )
    borders = np.unique(np.r_[offsets, lines, stops])
    owners = positions_to_rows(offsets, borders[:-1])
    in_body = positions_to_rows(lines, borders[:-1]) > positions_to_rows(
        lines, offsets[owners]
    )
    return (
        owners,
        pa.array(["title", "body"]).take(in_body.astype(int)),
        borders[:-1],
        borders[1:],
    )


def _normalize_sections(given: pa.ListArray, offsets: np.ndarray) -> tuple:
    """Row, name and character span of each section: in order, within its text, not overlapping."""
    owners, _ = expand_counts(given.value_lengths().fill_null(0).to_numpy())
    names, start, end = given.flatten().flatten()
    size = np.diff(offsets)[owners]
    start = np.clip(start.fill_null(0).to_numpy(), 0, size) + offsets[owners]
    end = np.clip(end.fill_null(offsets[-1]).to_numpy(), 0, size) + offsets[owners]
    order = np.lexsort((end, start, owners))
    end = np.maximum.accumulate(np.maximum(start, end)[order])
    return owners, names.take(order), np.maximum(start[order], np.r_[0, end][:-1]), end
