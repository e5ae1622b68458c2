"""Test that text unit deduplication keeps first occurrences and reports original-text offsets."""

import random
import re

import pytest
from pyspark.sql import functions as F

from readdress.llm.unit_dedup import (
    PARAGRAPH_SEPARATOR,
    UnitConfig,
    remove_duplicate_units,
)
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, prose
from tests.support import frame, physical_plan


def test_lines_are_matched_after_normalization_and_removed_at_original_offsets(
    shuffling,
):
    texts = [
        "🏠 intro\nCafé  Straße\n\nend",
        "🏠\n CAFÉ strasse\r\n\nown\nown",
        None,
        "end",
    ]
    actual = index_by_doc_id(remove_duplicate_units(documents(shuffling, texts)))
    assert [actual[doc_id]["text"] for doc_id in range(4)] == [
        texts[0],
        "🏠\n\nown\n",
        "",
        "",
    ]
    assert [tuple(duplicate.values()) for duplicate in actual[1]["repeats"]] == [
        (2, 18, 0, 8),
        (23, 26, 1, 19),
    ]


def test_keeps_top_ranked_paragraph_and_paragraphs_below_min_words(spark):
    text = "one two\nthree\n \nThanks.\n\n"
    rows = [
        (1, text, None),
        (2, text, 5),
        (4, text, 3),
        (3, "One two three\n\nThanks.", 3),
    ]
    docs = frame(spark, "doc_id long, text string, rank int", rows)
    actual = index_by_doc_id(
        remove_duplicate_units(
            docs, UnitConfig(PARAGRAPH_SEPARATOR, min_words=2), F.col("rank")
        )
    )
    assert actual[3]["text"] == rows[3][1]
    assert {actual[doc_id]["text"] for doc_id in (1, 2, 4)} == {"Thanks.\n\n"}


def test_batched_unit_extraction_matches_per_text_extraction():
    rng = random.Random(3)
    config = UnitConfig(passage_words=50)
    edge_cases = [
        "",
        " \n",
        "la " * 90,
        "la " * 90,
        "e\u0301\u00a0Straße\u2028🏠\0 " * 40,
        "x" * 999,
    ]
    texts = [
        *edge_cases,
        *(prose(rng, n_words) for n_words in (49, 50, 51, 300, 50)),
        *edge_cases,
    ]
    assert config.of(texts) == [config.of([text])[0] for text in texts]


def test_removes_entire_duplicate_passages_within_distinct_lines(shuffling):
    rng = random.Random(1)
    passages = [prose(rng, rng.choice([50, 50, 51, 75, 400])) for _ in range(100)]
    contexts = [
        (f"{prose(rng, 60)} <{n} ", f"{n}> {prose(rng, 60)}") for n in range(200)
    ]
    texts = [
        f"{prefix}{passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2)
    ]
    texts = [text.replace("\n", " ") for text in texts]
    actual = index_by_doc_id(
        remove_duplicate_units(
            documents(shuffling, texts), UnitConfig(passage_words=50)
        )
    )
    for doc_id in range(100):
        assert actual[doc_id]["text"] == texts[doc_id]
        assert actual[doc_id + 100]["text"] == "".join(contexts[doc_id + 100]).replace(
            "\n", " "
        )


def test_passage_dedup_preserves_first_occurrence_and_line_break(spark):
    rng = random.Random(2)
    repeated, shared, phrase = (
        " ".join(prose(rng, n_words).split()) for n_words in (70, 60, 9)
    )
    texts = [
        "la " * 260,
        f"{repeated} {repeated} end",
        f"{phrase} " * 30,
        shared,
        f"🏠 {shared.upper()}\r\n  next line",
    ]
    actual = index_by_doc_id(
        remove_duplicate_units(documents(spark, texts), UnitConfig(passage_words=50))
    )
    assert actual[0]["removed"] == [{"start": 3 * 50, "end": 3 * 260}]
    assert actual[1]["text"] == f"{repeated} end"
    assert (
        texts[2].startswith(actual[2]["text"]) and len(actual[2]["text"].split()) == 50
    )
    assert [actual[doc_id]["text"] for doc_id in (3, 4)] == [
        shared,
        "🏠 \r\n  next line",
    ]


def test_keeps_duplicate_passages_below_word_threshold(spark):
    rng = random.Random(4)
    passages = [" ".join(prose(rng, n_words).split()) for n_words in (30, 40, 49) * 20]
    texts = [
        f"{f'a{n} ' * 30}{passage}{f' b{n}' * 30}"
        for n, passage in enumerate(passages * 2)
    ]
    actual = index_by_doc_id(
        remove_duplicate_units(documents(spark, texts), UnitConfig(passage_words=50))
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == texts


@pytest.mark.parametrize("size", [1, 6, 11])
def test_spans_and_text_match_brute_force_for_overlapping_passages(shuffling, size):
    rng = random.Random(size)
    words = ["a ", "A ", "b ", "b  ", "é ", "e\u0301\n", "b\n\n"]
    texts = ["".join(rng.choices(words, k=rng.randrange(120))) for _ in range(150)]
    result = remove_duplicate_units(
        documents(shuffling, texts), UnitConfig(passage_words=size)
    )
    actual = [
        (*([span[:2] for span in spans] for spans in row[2:]), row.text)
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == brute_force.repeated_units(texts, size)


def test_plan_shuffles_text_once_and_has_no_broadcast(spark, generated_tables):
    docs = spark.read.parquet(f"{generated_tables}/documents.parquet")
    result = remove_duplicate_units(docs, UnitConfig(passage_words=50))
    result.collect()
    plan = physical_plan(result).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan.*text#", plan)) == 1
    assert "ReusedExchange" in plan and "Broadcast" not in plan
