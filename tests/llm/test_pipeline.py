"""Tests for each pipeline stage on edge-case input and for the end-to-end pipeline."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from readdress.llm import queries
from readdress.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import documents, junk, prose
from tests.support import to_row_multiset, keys, records


@pytest.fixture(scope="module")
def given(awkward_corpus):
    """Return ``(doc_id, text)`` for each input document with a non-null ID."""
    rows = records(awkward_corpus, "documents")
    return [(row["doc_id"], row["text"]) for row in rows if row["doc_id"] is not None]


@pytest.fixture
def kept_by(shuffling, awkward_corpus):
    """Return a stage runner that checks rows are unmodified and counts ``(doc_id, text)`` pairs."""

    def run_stage(stage):
        docs = read_table(shuffling, awkward_corpus, "documents")
        result = stage(shuffling, docs, awkward_corpus).toArrow()
        source = docs.toArrow()
        assert result.schema == source.schema
        assert set(to_row_multiset(result)) <= set(to_row_multiset(source))
        return to_row_multiset(result, "doc_id", "text")

    return run_stage


def test_quality_stage_drops_documents_rejected_by_classifier(
    kept_by, spark, awkward_corpus
):
    scores = queries.quality_scores(spark, awkward_corpus).toArrow().to_pylist()
    id_counts = Counter(
        doc_id for doc_id, _ in kept_by(corpus_pipeline.filter_quality).elements()
    )
    assert id_counts == Counter(row["doc_id"] for row in scores if row["predicted"])
    assert len(scores) - 55 <= id_counts.total() <= len(scores) - 40


def test_quality_stage_filters_unlabelled_documents(spark, awkward_corpus):
    rng = random.Random(9)
    unlabelled = documents(spark, [prose(rng, 200), junk(rng, 200)] * 5).selectExpr(
        "doc_id + 900000 AS doc_id", "text"
    )
    filtered = corpus_pipeline.filter_quality(spark, unlabelled, awkward_corpus)
    assert keys(filtered, "doc_id") == list(range(900_000, 900_010, 2))


def test_exact_dedup_stage_keeps_highest_id_per_text(kept_by, given):
    sorted_rows = sorted(given, key=lambda row: row[0])
    last_by_text = {
        (text or "").encode().lower(): (doc_id, text) for doc_id, text in sorted_rows
    }
    assert kept_by(corpus_pipeline.remove_exact_copies) == Counter(
        last_by_text.values()
    )


def test_near_dedup_stage_keeps_lowest_id_per_cluster(kept_by, given):
    fingerprints = [(doc_id, brute_force.simhash(text or "")) for doc_id, text in given]
    actual_ids = [
        doc_id for doc_id, _ in kept_by(corpus_pipeline.remove_near_copies).elements()
    ]
    assert sorted(actual_ids) == sorted(
        set(brute_force.components(fingerprints, 4).values())
    )


def test_decontamination_stage_drops_only_contaminated_documents(
    kept_by, given, awkward_corpus
):
    items = [row["text"] for row in records(awkward_corpus, "benchmark")[:6]]
    clean_rows = [
        row for row in given if not any(item in (row[1] or "") for item in items)
    ]
    assert len(clean_rows) == len(given) - 4
    clean_rows = [
        row for row in clean_rows if not re.search(r"(?i)\bka\b", row[1] or "")
    ]
    assert kept_by(corpus_pipeline.remove_benchmark_leaks) == Counter(clean_rows)


def test_mixing_stage_repeats_documents_as_planned(kept_by, spark, awkward_corpus):
    plan = queries.source_mix(spark, awkward_corpus).toArrow().to_pylist()
    id_counts = Counter(
        doc_id for doc_id, _ in kept_by(corpus_pipeline.mix_sources).elements()
    )
    assert id_counts == Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.columns == read_table(spark, empty_corpus, "documents").columns
    assert result.isEmpty()


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, generated_tables
):
    mixed = to_row_multiset(
        corpus_pipeline.run(spark, generated_tables), "doc_id", "text"
    )
    junk_ids = {
        row["doc_id"]
        for row in records(generated_tables, "labels")
        if row["quality"] == 0
    }
    items = [row["text"] for row in records(generated_tables, "benchmark")]
    assert len(mixed) > 100 and max(mixed.values()) == 2
    assert len({text for _, text in mixed}) == len(mixed)
    assert not any(item in text for _, text in mixed for item in items)
    assert len(junk_ids & {doc_id for doc_id, _ in mixed}) <= len(junk_ids) // 5
