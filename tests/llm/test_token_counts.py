"""Test token attribution against offsets from an independent tokenizer library."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readdress.llm.token_counts import (
    ATTRIBUTION_RULES,
    Vocabulary,
    attribute_tokens,
    concat_fields,
)
from tests.llm.corpora import index_by_doc_id, documents, prose
from tests.support import frame

SECTIONED_DOCS_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def get_section_spans(row):
    return [
        (section["name"], section["start"], section["end"])
        for section in row["sections"]
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_match_brute_force(spark, rule):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    rng, rows = random.Random(1), []
    for doc_id in range(60):
        text = f"{prose(rng, 20)} 🏠家  {prose(rng, doc_id)}"
        boundaries = sorted(rng.sample(range(len(text) + 1), 30))
        sections = [
            ("part", a, b)
            for a, b in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    docs = frame(spark, SECTIONED_DOCS_SCHEMA, rows)
    actual = index_by_doc_id(attribute_tokens(docs, Vocabulary(), F.col("parts"), rule))

    for doc_id, text, sections in rows:
        expected_tokens, overlap_counts = [0.0] * len(sections), []
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets:
            overlaps = [
                (min(end, b) - max(start, a), n) for n, (_, a, b) in enumerate(sections)
            ]
            candidates = [(size, n) for size, n in overlaps if size > 0]
            overlap_counts.append(len(candidates))
            selected = {
                "majority": sorted(candidates)[-1:],
                "first": candidates[:1],
            }.get(rule, candidates)
            for size, n in selected:
                expected_tokens[n] += size / sum(size for size, _ in selected)
        row = actual[doc_id]
        assert [section["tokens"] for section in row["sections"]] == pytest.approx(
            expected_tokens
        )
        assert (row["n_tokens"], row["n_outside"]) == (
            len(overlap_counts),
            overlap_counts.count(0),
        )
        assert row["n_crossing"] == sum(count > 1 for count in overlap_counts) > 0


def test_malformed_sections_are_sorted_and_clipped(spark):
    sections = [("late", 4, 99), ("early", -3, 7), ("inner", 5, 6), ("backwards", 9, 2)]
    rows = [
        (0, "one two three", sections),
        (1, "one", None),
        (2, None, [("all", None, None)]),
    ]
    actual = index_by_doc_id(
        attribute_tokens(
            frame(spark, SECTIONED_DOCS_SCHEMA, rows), Vocabulary(), F.col("parts")
        )
    )
    assert get_section_spans(actual[0])[:2] == [("early", 0, 7), ("late", 7, 13)]
    assert [section["tokens"] for section in actual[0]["sections"]] == [2, 1, 0, 0]
    assert (actual[1]["n_outside"], actual[1]["sections"]) == (1, [])
    assert (actual[2]["n_tokens"], get_section_spans(actual[2])) == (0, [("all", 0, 0)])


def test_fields_are_tokenized_after_concatenation(spark):
    schema = "doc_id long, q string, hint string, a string"
    records = frame(spark, schema, [(1, "Hel", None, "lo you")])
    concatenated = concat_fields(records, "q", "hint", "a", separator="")
    row = index_by_doc_id(
        attribute_tokens(concatenated, Vocabulary(), F.col("sections"))
    )[1]
    assert [(s["name"], s["tokens"]) for s in row["sections"]] == [
        ("q", 1),
        ("hint", 0),
        ("a", 1),
    ]
    assert row["n_crossing"] == 1


def test_sections_default_to_sentences(spark):
    texts = ["Ça va. Hi\nOk! A b", "<|endoftext|>", " " * 1_100_000 + "x"]
    actual = index_by_doc_id(attribute_tokens(documents(spark, texts), Vocabulary()))
    expected = [("title", 0, 7), ("title", 7, 10), ("body", 10, 14), ("body", 14, 17)]
    assert get_section_spans(actual[0]) == expected
    assert actual[0]["sections"][-1]["tokens"] == 2
    assert actual[1]["n_tokens"] > 1
    assert actual[2]["n_tokens"] == 1_100_000
