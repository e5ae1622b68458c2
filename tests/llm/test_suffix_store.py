"""Test that incremental substring deduplication matches a single run over all documents."""

import random

import pyarrow.parquet as pq
import pytest

from readdress.llm import suffix_store
from readdress.llm.suffix_dedup import ShardingConfig, remove_duplicate_substrings
from readdress.llm.suffix_store import SuffixStore
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, prose
from tests.support import frame, keys


def batch(spark, *rows):
    return frame(spark, "doc_id long, text string", rows)


def assert_matches_brute_force(store, texts):
    actual = index_by_doc_id(store.cleaned(documents(store.spark, texts)))
    for doc_id, (spans, kept_bytes) in enumerate(
        brute_force.repeats(texts, store.min_bytes)
    ):
        assert [
            (span["start"], span["end"]) for span in actual[doc_id]["removed"]
        ] == spans
        assert actual[doc_id]["kept"] == kept_bytes


def test_batches_match_brute_force_with_level_merges_and_hot_anchors(spark, tmp_path):
    rng = random.Random(5)
    shared_parts = [
        "a" * 45,
        "ab" * 30,
        "é\0",
        *(rng.randbytes(size).hex() for size in range(10, 40)),
    ]
    texts = []
    for batch_number, n_docs in enumerate([20, 30, 0, 150, 40], 1):
        batch_parts = [
            rng.randbytes(rng.randrange(30)).hex() for _ in range(4 * n_docs)
        ]
        new_texts = [
            "".join(
                rng.choice(rng.choice([shared_parts, batch_parts])) for _ in range(5)
            )
            for _ in batch_parts[::4]
        ]
        store = SuffixStore(
            spark, f"{tmp_path}/é [x]", 37, ShardingConfig(shard_fragments=9, crowd=4)
        )
        store.add(f"day{batch_number}", batch(spark, *enumerate(new_texts, len(texts))))
        texts += new_texts
        assert sorted(store.levels()) == [
            size for size in (1, 2, 4) if batch_number & size
        ]
        assert_matches_brute_force(store, texts)

    first_dir, *_, last_dir = (stored_batch.folder for stored_batch in store.batches())
    shard_counts = [
        pq.read_table(f"{folder}/layout")["shards"][0].as_py()
        for folder in (first_dir, last_dir)
    ]
    assert (
        shard_counts[0] < shard_counts[1]
        and pq.read_table(f"{last_dir}/crowded").num_rows
    )


def test_add_returns_affected_documents_and_searches_only_candidates(
    shuffling, tmp_path, monkeypatch
):
    rng = random.Random(6)
    existing_texts = [rng.randbytes(300).hex() for _ in range(20)]
    store = SuffixStore(shuffling, str(tmp_path))
    assert store.add("a", batch(shuffling, *enumerate(existing_texts[:10]))).isEmpty()
    assert store.add(
        "b", batch(shuffling, *enumerate(existing_texts[10:], 10))
    ).isEmpty()
    # Corrupt the files to verify that a level is never read after it has been merged.
    for path in tmp_path.glob("batch-1-*/level/*.parquet"):
        path.write_bytes(b"unreadable")
    original_grow_shard = suffix_store._grow_shard

    def grow_with_candidate_check(shard, *args):
        if not set(shard["doc_id"].to_pylist()) <= {3, 15, 20, 21}:
            raise AssertionError("a document without a common anchor reached a shard")
        return original_grow_shard(shard, *args)

    monkeypatch.setattr(suffix_store, "_grow_shard", grow_with_candidate_check)
    new_texts = [f"<{existing_texts[3][100:300]}>", f"<{existing_texts[15][100:299]}>"]
    assert keys(
        store.add("c", batch(shuffling, *enumerate(new_texts, 20))), "doc_id"
    ) == [3, 20]
    assert_matches_brute_force(store, existing_texts + new_texts)


def test_add_is_idempotent_and_edge_case_rows_match_full_run(spark, tmp_path):
    rng = random.Random(7)
    unique_text = prose(rng, 80)
    duplicated_text = prose(rng, 2000)
    first_batch = batch(
        spark,
        (1, unique_text),
        (2, duplicated_text),
        (3, None),
        (4, ""),
        (None, unique_text),
    )
    first_batch = first_batch.selectExpr("*", "7 AS offset", "'x' AS anchor")
    store = SuffixStore(spark, str(tmp_path))
    store.add("first", first_batch)
    # Simulate a failure just before the batch is committed.
    next(tmp_path.glob("*/layout/_SUCCESS")).unlink()
    assert store.batches() == []
    assert keys(store.add("first", first_batch), "doc_id") == keys(
        store.add("first", first_batch), "doc_id"
    )
    assert keys(store.add("second", first_batch.filter("doc_id = 2")), "doc_id") == [2]
    assert [stored_batch.name for stored_batch in store.batches()] == [
        "first",
        "second",
    ]

    all_docs = first_batch.union(first_batch.filter("doc_id = 2"))
    assert sorted(store.cleaned(all_docs).collect()) == sorted(
        remove_duplicate_substrings(all_docs).collect()
    )
    with pytest.raises(ValueError, match="200 bytes"):
        SuffixStore(spark, str(tmp_path), min_bytes=100)
    with pytest.raises(ValueError, match="name a batch"):
        store.add("../elsewhere", first_batch)
