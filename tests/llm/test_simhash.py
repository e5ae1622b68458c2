"""Test that the SimHash trie join finds the same clusters as an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from readdress.llm import simhash
from readdress.llm.hamming_trie import cluster_fingerprints
from readdress.llm.simhash import compute_fingerprints, first_masks, build_hamming_edges
from readdress.operators.graph import connected_components
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, prose
from tests.support import frame, rows


def make_clustered_fingerprints(rng, count, bits=64):
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    fingerprints = {0, 2**bits - 1}
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 7)))
        fingerprints.add(rng.choice(list(fingerprints)) ^ flip_mask)
    return sorted(fingerprints)


@pytest.mark.parametrize(("bits", "distance"), [(64, 4), (64, 0), (20, 2), (12, 1)])
def test_pruning_preserves_components_and_keeps_buckets_separate(bits, distance):
    buckets = [
        make_clustered_fingerprints(random.Random(size), size, bits)
        for size in (700, 2, 90)
    ]
    bucket_ids = np.repeat(np.arange(3), list(map(len, buckets)))
    cluster_ids = cluster_fingerprints(
        bucket_ids, np.array(sum(buckets, []), np.uint64), distance
    )
    expected = {}
    for fingerprints in buckets:
        expected |= brute_force.components(
            list(enumerate(fingerprints, len(expected))), distance
        )
    assert dict(enumerate(cluster_ids.tolist())) == expected


def assert_components_match_brute_force(spark, bucket_rows):
    fingerprints = list(enumerate(make_clustered_fingerprints(random.Random(3), 500)))
    signed = [(node, bits - (bits >> 63 << 64)) for node, bits in fingerprints]
    nodes = frame(spark, "node long, fingerprint long", signed)
    edges = build_hamming_edges(nodes, 4, bucket_rows)
    actual = dict(rows(connected_components(edges), "node", "component"))
    assert {
        node: actual.get(node, node) for node, _ in fingerprints
    } == brute_force.components(fingerprints, 4)


def test_splitting_oversized_buckets_preserves_components(shuffling):
    assert_components_match_brute_force(shuffling, bucket_rows=16)


@pytest.mark.parametrize(
    ("n_prints", "n_masks"),
    [(0, 5), (10**6, 5), (10**9, 15), (5 * 10**10, 35), (2**63, 210)],
)
def test_any_four_bit_flips_leave_at_least_one_mask_unaffected(n_prints, n_masks):
    masks = np.array(first_masks(n_prints, 4, 2048)).view(np.uint64)
    flips = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    for mask in masks:
        flips = flips[flips & mask != 0]
    assert (len(masks), len(flips)) == (n_masks, 0)


def test_large_corpus_masks_preserve_components(spark, monkeypatch):
    monkeypatch.setattr(
        simhash, "first_masks", lambda _, *args: first_masks(5 * 10**10, *args)
    )
    assert_components_match_brute_force(spark, bucket_rows=2048)


def test_edge_count_is_linear_for_dense_cluster(spark):
    nodes = spark.range(4096).selectExpr("id AS node", "id AS fingerprint")
    assert 4095 <= build_hamming_edges(nodes, 4).count() < 5 * 4096


def test_fingerprints_match_brute_force_for_short_unicode_and_long_texts(spark):
    texts = ["", " \v", "A", "a b\x1cc É", "a b c d e", prose(random.Random(1), 70_000)]
    actual = index_by_doc_id(compute_fingerprints(documents(spark, texts)))
    fingerprints = [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ]
    assert fingerprints == list(map(brute_force.simhash, texts))
