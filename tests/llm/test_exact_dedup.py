"""Tests for exact deduplication, including trie spills and data skew."""

import random
from collections import defaultdict

import pytest

from readdress.llm.exact_dedup import find_duplicate_groups
from readdress.llm.patricia import DuplicateGroup, PatriciaTrie
from tests.llm.corpora import index_by_doc_id, documents, prose


@pytest.mark.parametrize("max_bytes", [1, 20_000, 10**9])
def test_each_key_is_either_fully_in_memory_or_fully_spilled(max_bytes):
    rng = random.Random(max_bytes)
    keys = [bytes(rng.choices(b"\0ab", k=rng.randrange(6))) for _ in range(800)]
    trie = PatriciaTrie(max_bytes)
    spilled = defaultdict(list)
    ids = defaultdict(list)
    for row_id, key in reversed(list(enumerate(keys))):
        ids[key].append(row_id)
        for spilled_key, group in trie.insert(key, DuplicateGroup(row_id, 1, [row_id])):
            spilled[spilled_key] += group.members

    in_memory = dict(trie)
    assert in_memory and not in_memory.keys() & spilled.keys()
    assert bool(spilled) == (max_bytes < 10**9)
    assert all(max(in_memory) < key for key in spilled)
    assert spilled | {key: group.members for key, group in in_memory.items()} == ids
    assert all(
        (g.owner, g.size) == (min(ids[key]), len(ids[key]))
        for key, g in in_memory.items()
    )


def test_merges_spilled_subtrees_and_partial_groups_of_skewed_key(shuffling):
    rng = random.Random(2)
    distinct_texts = [prose(rng, 3) for _ in range(150)] + ["", "a", "ab", "A"]
    texts = rng.choices(distinct_texts, [100] + [1] * 153, k=1000)
    actual = index_by_doc_id(
        find_duplicate_groups(documents(shuffling, texts), trie_bytes=10_000)
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row["keep_id"], row["group_size"]) == (
            texts.index(text),
            texts.count(text),
        )
