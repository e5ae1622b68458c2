"""Tests for the recall and precision of fuzzy benchmark leak detection. All items are synthetic."""

import random
import time

import numpy as np
import pytest

from readdress.llm import decontamination, item_index
from readdress.llm.cgk import CgkHash, fewest_edits
from readdress.llm.decontamination import find_leaks
from readdress.llm.windows import Haystack, WindowPlacer
from tests.llm import brute_force
from tests.llm.corpora import documents, apply_random_edits, prose
from tests.support import frame, rows


def plain(rng, words):
    return " ".join(
        "".join(rng.choices("aeinorstlh", k=rng.randint(2, 8))) for _ in range(words)
    )


def benchmark(spark, items):
    return frame(spark, "item_id long, text string", list(enumerate(items)))


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = (
            bytes(rng.choices(b"ab\xff", k=rng.randint(n, 90))) for n in (1, 0)
        )
        assert fewest_edits(pattern, text) == brute_force.fewest_edits(pattern, text)


def test_cgk_embedding_keeps_hamming_distance_small_for_shifted_text():
    rng = random.Random(2)
    text = plain(rng, 100)[:300].encode()
    other = plain(rng, 100)[:300].encode()
    strings = np.array([list(text), list(b"x" + text[:-1]), list(other)], np.uint8)
    original, shifted, unrelated = CgkHash(63, 1).embed(strings).swapaxes(0, 1)
    assert np.mean(strings[0] != strings[1]) > 0.8
    assert np.median(np.mean(original != shifted, axis=0)) < 0.05
    assert np.mean(original != unrelated) > 0.8


@pytest.mark.parametrize("block_items", [4096, 12])
def test_recall_at_max_edit_distance(spark, block_items):
    rng = random.Random(3)
    items = [plain(rng, rng.randint(5, 70)) for _ in range(30)]
    positives = [apply_random_edits(rng, item, len(item) // 10) for item in items * 10]
    negatives = [apply_random_edits(rng, item, len(item) // 2) for item in items]
    truncated = [item[: len(item) // 2] for item in items]
    texts = [
        f"{plain(rng, 9)} {s} {plain(rng, 9)}"
        for s in positives + negatives + truncated
    ]
    texts = [" ".join(text.split()) for text in texts]

    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, items), block_items=block_items
    )
    actual = rows(leaks, "doc_id", "item_id", "edits")
    assert all(doc_id < 300 and item_id == doc_id % 30 for doc_id, item_id, _ in actual)
    assert len(actual) >= 0.96 * 300
    for doc_id, item_id, edits in actual[::6]:
        assert edits == brute_force.fewest_edits(
            items[item_id].encode(), texts[doc_id].encode()
        )


def test_handles_case_punctuation_truncation_and_long_items(spark):
    rng = random.Random(4)
    item, long_item = plain(rng, 30), plain(rng, 900)
    texts = [
        "!! ".join(item.upper().split()),
        item[5:-5],
        f"{prose(rng, 50_000)} {item}",
        item[:80],
        item[80:],
        long_item[1500:4000],
        f"{long_item[:2000]}{'q' * 300}{long_item[2000:]}",
    ]
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, [item, long_item, None, "a"])
    )
    assert rows(leaks, "doc_id", "item_id") == [(0, 0), (1, 0), (2, 0), (6, 1)]
    assert rows(leaks.filter("item_id = 1"), "edits") == [(300,)]


def test_short_items_match_whole_words_and_allow_null_ids(spark):
    texts = [
        "Quiz: who wrote FAUST",
        "who wrote faustus",
        "who wrote fast",
        "Yes.",
        "eyes",
        "?",
    ]
    items = [(1, "Who wrote Faust?"), (None, "yes"), (None, "Yes!"), (2, "?")]
    leaks = find_leaks(
        documents(spark, texts), frame(spark, "item_id long, text string", items)
    )
    assert rows(leaks, "doc_id", "item_id", "edits") == [(0, 1, 0), (3, None, 0)]


def edit_every_tenth_char(item, edit_fn):
    """Return ``item`` with ``edit_fn`` applied to every tenth character."""
    return "".join(edit_fn(c) if n % 10 == 9 else c for n, c in enumerate(item))


def test_meets_target_recall_across_edit_patterns(spark, monkeypatch):
    rng = random.Random(5)
    items = [plain(rng, words) for words in range(4, 54, 2)]
    patterns = [
        lambda item: edit_every_tenth_char(item, lambda c: ""),
        lambda item: edit_every_tenth_char(item, lambda c: c + rng.choice("aeiq")),
        lambda item: edit_every_tenth_char(item, lambda c: rng.choice("aeiq")),
        lambda item: edit_every_tenth_char(item, lambda c: rng.choice(["", f"q{c}"])),
        lambda item: item[len(item) // 10 :],
        lambda item: apply_random_edits(rng, item, len(item) // 9 + 2),
    ]
    texts = [
        f"{plain(rng, 3)} {p(item)} {plain(rng, 3)}" for p in patterns for item in items
    ]
    texts = [" ".join(text.split()) for text in texts]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := fewest_edits(item.encode(), text.encode())) <= len(item) // 10
    }
    scans, search = [], decontamination._search
    monkeypatch.setattr(
        decontamination, "_search", lambda *args: scans.append(1) or search(*args)
    )
    tables = documents(spark, texts), benchmark(spark, items)

    actual = rows(find_leaks(*tables), "doc_id", "item_id", "edits")
    assert set(actual) <= expected and len(actual) >= 0.99 * len(expected) > 120
    assert len(scans) == 1
    assert (
        rows(find_leaks(*tables, scan_bytes=5 << 20), "doc_id", "item_id", "edits")
        == actual
    )
    assert len(scans) > 2


def test_candidates_come_only_from_index_lookup(monkeypatch):
    rng = random.Random(6)
    items = [plain(rng, 60)[:200].encode() for _ in range(20)]
    index = item_index.ItemIndex(items, 0.1, 0.9)
    assert (0, 7) in index.look_up(
        [edit_every_tenth_char(items[7].decode(), lambda c: "q").encode()]
    )
    assert len(index.search(Haystack(items))) == 20
    monkeypatch.setattr(index, "look_up", lambda windows: [])
    assert not index.search(Haystack(items))


def test_calibration_raises_when_target_recall_is_unreachable(monkeypatch):
    monkeypatch.setattr(item_index, "_SETTINGS", [(1, 30)])
    with pytest.raises(ValueError, match="no hash reaches"):
        item_index.calibrate([plain(random.Random(7), 8).encode()], 0.1, 0.9)


def test_searches_large_repetitive_text_within_time_limit():
    item = b"the table reads " + b"0 " * 60 + b"and that is all there is to it"
    index = item_index.ItemIndex([item], 0.1, 0.9)
    start_time = time.process_time()
    assert index.search(Haystack([b"0 " * 500_000 + item[1:]])) == {(0, 0): 1}
    assert time.process_time() - start_time < 20


def test_very_long_item_produces_no_spurious_windows():
    rng = random.Random(8)
    item, other = (prose(rng, words).encode() for words in (5000, 50_000))
    haystack = Haystack([other, item[:20_000], other[:9] + item + other[:9]])
    placer = WindowPlacer([item], np.array([len(item) // 10]))
    assert {row for windows in placer.place(haystack) for row, _, _ in windows} == {2}
    assert item_index.ItemIndex([item], 0.1, 0.9).search(haystack) == {(2, 0): 0}
