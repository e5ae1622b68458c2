"""Tests for multi-pass list ranking and the prefix trie's nested Euler tour intervals.

All chat turns are synthetic.
"""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from readdress.llm.digests import id_list_sha256
from readdress.llm.list_ranking import rank_list
from readdress.llm.prefix_trie import build_prefix_trie
from tests.llm.brute_force import sha256
from tests.support import frame, rows

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
LINKS_SCHEMA = "element string, previous string"


def test_ranks_shuffled_list_in_multiple_passes(shuffling):
    order = [str(n) for n in random.Random(1).sample(range(10**6), 600)]
    links = frame(shuffling, LINKS_SCHEMA, sorted(zip(order, [None, *order])))
    ranked = rank_list(links, block_runs=64)
    assert rows(ranked, "position", "element") == list(enumerate(order, 1))


@pytest.mark.parametrize("links", [[], [("a", None)]])
def test_ranks_empty_and_single_element_lists(spark, links):
    assert (
        rows(rank_list(frame(spark, LINKS_SCHEMA, links))) == [("a", 1)][: len(links)]
    )


@pytest.mark.parametrize(
    ("links", "block_runs"),
    [
        ([("a", None), ("b", None)], 64),
        ([("a", None), ("b", "a"), ("c", "a")], 64),
        ([("a", None), ("b", "c"), ("c", "b")], 64),
        ([(str(n), "gone") for n in range(9)], 2),
    ],
)
def test_rejects_links_that_do_not_form_a_single_list(spark, links, block_runs):
    with pytest.raises((ValueError, PythonException), match="the links form"):
        rank_list(frame(spark, LINKS_SCHEMA, links), block_runs=block_runs)


def test_small_trie_matches_hand_computed_result(spark):
    greeting = ("user", "hi there")
    short_reply = ("assistant", "yes")
    long_reply = ("assistant", "a b c")
    other_turn = ("u", "serhi there")
    chats = {
        5: [greeting, short_reply],
        3: [greeting, long_reply, greeting],
        8: [greeting, long_reply],
        9: [other_turn],
    }
    turns = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    conv_ids = frame(spark, "conv_id long", [(2,), (2,), (5,), (None,)])
    trie = build_prefix_trie(
        frame(spark, TURNS_SCHEMA, turns), conv_ids, F.size(F.split("text", " "))
    )

    columns = (
        "conv_id depth parent_conv_id n_convs n_children n_nodes n_leaves saved_tokens"
    )
    assert rows(trie.nodes, "tour_enter", "tour_exit", *columns.split()) == [
        (1, 12, 2, 0, None, 5, 2, 6, 3, 7),
        (2, 9, 3, 1, 2, 3, 2, 4, 2, 7),
        (3, 6, 3, 2, 3, 2, 1, 2, 1, 3),
        (4, 5, 3, 3, 3, 1, 0, 1, 1, 0),
        (7, 8, 5, 2, 3, 1, 0, 1, 1, 0),
        (10, 11, 9, 1, 2, 1, 0, 1, 1, 0),
    ]
    endings = rows(trie.endings, "member", "conv_id", "depth")
    assert endings == [(2, 2, 0), (3, 3, 3), (5, 5, 2), (8, 3, 2), (9, 9, 1)]


def test_prefixes_depend_on_turn_order_and_break_ties_deterministically(spark):
    numbered = [
        (1, 0, "a"),
        (1, 1, "b"),
        (2, 0, "b"),
        (2, 1, "a"),
        (3, 0, "a"),
        (3, 1, "a"),
    ]
    tied = [(4, 0, "x"), (4, 0, "y"), (5, None, "y"), (5, None, "x")]
    turns = frame(
        spark,
        TURNS_SCHEMA,
        [(conv_id, n, None, text) for conv_id, n, text in numbered + tied],
    )
    endings = rows(build_prefix_trie(turns).endings, "member", "conv_id", "depth")
    assert endings == [(1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 4, 2), (5, 4, 2)]


def test_hashes_large_id_list_across_chunks_and_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    ids = session.range(-20_000, 50_000).withColumn(
        "group", (F.col("id") % 9000 == 0).cast("int")
    )
    expected = [
        (
            group,
            ",".join(
                str(n) for n in range(-20_000, 50_000) if (n % 9000 == 0) == group
            ),
        )
        for group in (0, 1)
    ]
    actual = rows(id_list_sha256(ids, ["group"], "id"))
    assert actual == [(group, sha256(text.encode())) for group, text in expected]
