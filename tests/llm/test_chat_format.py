"""Tests for per-reply training examples and control token escaping. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from readdress.llm.chat_format import ChatTemplate, expand_replies, extract_trained_text
from readdress.llm.reports import read_back
from tests.support import to_row_multiset, frame, physical_plan, rows


def conversations(spark, *chats):
    turns = [
        (id_, n, *turn) for id_, chat in enumerate(chats) for n, turn in enumerate(chat)
    ]
    return frame(spark, "conv_id long, turn int, role string, text string", turns[::-1])


def test_creates_one_example_per_reply_with_full_history(spark):
    chat = [("user", "🏠?"), ("assistant", "A"), ("assistant", None), ("user", "bye")]
    turns = conversations(spark, chat)
    first = "<|im_start|>user\n🏠?<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    second = f"{first}<|im_start|>assistant\n<|im_end|>\n"
    full_text = f"{second}<|im_start|>user\nbye<|im_end|>\n"
    assert rows(expand_replies(turns)) == [
        (0, 2, False, first, first.index("A"), first.index("A") + 1),
        (0, 3, False, second, len(second) - 11, len(second) - 11),
        (0, 4, True, full_text, len(full_text), len(full_text)),
    ]
    training_examples = expand_replies(turns, train_on_end=True, keep_unanswered=False)
    targets = [text[start:end] for *_, text, start, end in rows(training_examples)]
    assert targets == ["A<|im_end|>", "<|im_end|>"]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[T é]", "(/T)$", ("aab",))]
)
def test_text_round_trips_with_control_tokens_escaped(spark, template):
    rng = random.Random(1)
    fragments = [
        part for c in template.controls for part in (c[:1], c[1:], c[:-1], c[-1:])
    ]
    parts = [*template.controls, *fragments, "\\", "\\", "\n", "\r", "$1", "🏠", " "]

    def make_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    chats = [
        [(make_text(), make_text()), ("assistant", make_text())] for _ in range(500)
    ]
    examples = expand_replies(conversations(spark, *chats), template).withColumns(
        {
            "turns": template.parse(F.col("text")),
            "reply": extract_trained_text(template),
        }
    )
    actual = examples.orderBy("conv_id").collect()
    assert [list(map(tuple, row.turns)) for row in actual] == chats
    assert [row.reply for row in actual] == [chat[1][1] for chat in chats]
    controls = "|".join(map(re.escape, template.controls))
    markers = {tuple(re.findall(f"(?=({controls}))", row.text)) for row in actual}
    assert markers == {(template.start, template.end) * 2}


@pytest.mark.parametrize("end", ["#", "a\\b", "a\nb", "##", "</s><"])
def test_rejects_markers_that_cannot_be_safely_escaped(end):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", end)


def test_breaks_turn_ties_by_role_and_text(spark):
    tied_rows = [
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, None, "z"),
        (1, None, "x", ""),
    ]
    turns = frame(spark, "conv_id long, turn int, role string, text string", tied_rows)
    (example,) = (
        expand_replies(turns).select(ChatTemplate().parse(F.col("text"))).first()
    )
    assert list(map(tuple, example)) == [
        ("x", ""),
        ("", "z"),
        ("user", "a"),
        ("user", "b"),
    ]


def test_splits_long_conversation_across_partitions(shuffling):
    long_chat = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(301)]
    turns = conversations(shuffling, long_chat, long_chat[:2])
    examples = expand_replies(turns, task_bytes=10_000)
    assert to_row_multiset(examples) == to_row_multiset(expand_replies(turns))
    partition_sizes = to_row_multiset(
        examples.filter("conv_id = 0").select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 151 and max(partition_sizes.values()) < 60
    assert not re.search("Python|Arrow", physical_plan(examples))


def test_per_conversation_step_shuffles_only_long_conversation_examples(shuffling):
    long_chat = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(101)]
    turns = conversations(
        shuffling, long_chat, long_chat[:2], long_chat[:5], [(None, None)]
    )
    shuffle_counts = []

    def summarize(examples):
        summary = read_back(examples)
        shuffle_counts.append(physical_plan(summary).count("Exchange"))
        return summary

    summaries = expand_replies(turns, task_bytes=2_000, per_conversation=summarize)
    assert to_row_multiset(summaries) == to_row_multiset(
        read_back(expand_replies(turns))
    )
    assert shuffle_counts == [1, 3]
