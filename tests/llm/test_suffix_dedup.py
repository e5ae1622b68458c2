"""Test that byte-level substring deduplication is exact regardless of sharding."""

import random
from collections import Counter

import numpy as np
import pytest

from readdress.llm import suffix_dedup
from readdress.llm.corpus import stage
from readdress.llm.suffix_dedup import ShardingConfig, remove_duplicate_substrings
from readdress.llm.suffix_index import SuffixIndex
from readdress.sources.scratch import exists, temporary_tables
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, prose
from tests.support import physical_plan


def assert_matches_brute_force(spark, texts, min_bytes, sharding=ShardingConfig()):
    actual = index_by_doc_id(
        remove_duplicate_substrings(documents(spark, texts), min_bytes, sharding)
    )
    for doc_id, (spans, kept_bytes) in enumerate(brute_force.repeats(texts, min_bytes)):
        assert [
            (span["start"], span["end"]) for span in actual[doc_id]["removed"]
        ] == spans
        assert actual[doc_id]["kept"] == kept_bytes


def test_index_levels_merge_in_powers_of_two_and_stay_sorted():
    data = bytes(random.Random(1).choices(b"\0a\xff", k=30_000))
    index = SuffixIndex(np.frombuffer(data, np.uint8), 10)
    starts = np.arange(len(data) - 9)
    for n_batches, batch in enumerate(np.array_split(starts, 11), 1):
        index.add(batch)
        assert sorted(index.levels) == [
            size for size in (1, 2, 4, 8) if n_batches & size
        ]

    counts = Counter(data[pos : pos + 10] for pos in starts)
    assert index.repeated[starts].tolist() == [
        counts[data[pos : pos + 10]] > 1 for pos in starts
    ]
    levels = [
        [data[pos : pos + 10] for pos in level] for level in index.levels.values()
    ]
    assert all(level == sorted(level) for level in levels)
    assert sorted(sum(levels, [])) == sorted(counts)


def test_matches_respect_min_length_and_document_boundaries(spark):
    rng = random.Random(2)
    at_threshold, too_short, split = (
        rng.randbytes(100).hex()[:size] for size in (200, 199, 200)
    )
    texts = [
        f"<{at_threshold}>",
        at_threshold,
        f"({too_short})",
        f"[{too_short}]",
        split,
        split[:99],
        split[99:],
        "",
    ]
    texts += ["x" * 200, "y" * 201, "é" + at_threshold[::-1], "ĩ" + at_threshold[::-1]]
    assert_matches_brute_force(spark, texts, 200)


def test_detects_self_overlapping_duplicates_in_periodic_text(spark):
    rng = random.Random(3)
    periods = [f"{n}{rng.randbytes(rng.randrange(1, 70)).hex()}" for n in range(500)]
    texts = [
        f"<{(unit * 200)[: 200 + len(unit) + rng.randrange(-2, 40)]}>"
        for unit in periods
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("size", [16, 37])
def test_detects_overlapping_duplicates_with_small_shards_and_hot_anchors(
    shuffling, size
):
    rng = random.Random(size)
    pieces = ["a", "b", "ab" * 9, "a" * 20, "\0", "é", prose(rng, 3), prose(rng, 6)]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)]
    sharding = ShardingConfig(shard_fragments=200, batches_per_shard=5, crowd=3)
    assert_matches_brute_force(shuffling, texts, size, sharding)


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch):
    original_search_shard = suffix_dedup._search_shard

    def search_with_skew_check(shard, *args):
        if max(Counter(shard["anchor"].to_pylist()).values()) > 20:
            raise AssertionError("a crowded anchor reached a shard")
        return original_search_shard(shard, *args)

    monkeypatch.setattr(suffix_dedup, "_search_shard", search_with_skew_check)
    rng = random.Random(4)
    passage = prose(rng, 40)
    texts = [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(300)]
    assert_matches_brute_force(spark, texts, 200, ShardingConfig(crowd=20))


def test_avoids_broadcasting_per_document_lists_and_deletes_intermediate_tables(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(physical_plan(df))
        return stage(df)

    monkeypatch.setattr(suffix_dedup, "stage", capture_plan_and_stage)
    duplicate_docs = documents(spark, [prose(random.Random(1), 90)] * 50)
    with temporary_tables() as staged_tables:
        plans.append(physical_plan(remove_duplicate_substrings(duplicate_docs)))
        remaining = [
            table.columns[-1]
            for table in staged_tables
            if exists(spark, table.inputFiles()[0])
        ]
    assert remaining == ["end", "matches"]
    text_join_plans = [
        plan for plan in plans if "Join" in plan and "LocalTableScan" in plan
    ]
    assert len(text_join_plans) == 2 and not any(
        "Broadcast" in plan for plan in text_join_plans
    )
