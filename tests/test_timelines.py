"""Tests for as-of joins, interval joins and rolling windows with ties, nulls and key skew."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from readdress.operators.as_of import History, as_of_join
from readdress.operators.events import Events
from readdress.operators.frames import add_rolling_aggregates
from readdress.operators.intervals import (
    Spans,
    count_events_in_intervals,
    interval_join,
)
from readdress.operators.running import Fold
from readdress.operators.subtotals import counts_by_level
from tests.support import to_row_multiset, frame, physical_plan, rows

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def random_rows(seed, count, times=1):
    """Generate (id, key, *timestamps) rows near the epoch and a DST change, with microsecond jitter."""
    rng = random.Random(seed)

    def random_timestamp():
        base = rng.choice([datetime(1970, 1, 1), *[datetime(2025, 3, 9, 2, 30)] * 3])
        timestamp = (
            base + rng.randint(-6, 6) * HOUR + rng.choice([0, 0, 0, 1, -1]) * TICK
        )
        return rng.choice([timestamp] * 15 + [None])

    keys = rng.choices([42, 1, 2, -3, None], [12, 3, 1, 1, 1], k=count)
    return [
        (n, key, *(random_timestamp() for _ in range(times)))
        for n, key in enumerate(keys)
    ]


ROWS = random_rows(1, 300)
ENTRIES = random_rows(2, 120)
SPANS = random_rows(3, 150, times=2)


@pytest.fixture(scope="module")
def session(shuffling):
    isolated_session = shuffling.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return isolated_session


def make_events(session, records):
    return Events(
        frame(session, "id long, key long, at timestamp_ntz", records),
        "key",
        "at",
        "id",
    )


def filter_by_key(key, records):
    return [
        row for row in records if key is not None and row[1] == key and None not in row
    ]


def assert_scalable_plan(df):
    assert not re.search(
        "NestedLoop|Cartesian|Broadcast|Python|Arrow", physical_plan(df)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(session, forward):
    rules = {"plain": (True, None), "strict": (False, None), "near": (False, HOUR)}
    histories = {
        name: History(make_events(session, ENTRIES), *rule)
        for name, rule in rules.items()
    }
    joined_df = as_of_join(make_events(session, ROWS), histories, forward)

    def find_expected_match(key, event_time, inclusive, tolerance):
        def is_in_range(entry_time):
            delta = entry_time - event_time if forward else event_time - entry_time
            return TICK * (not inclusive) <= delta <= (tolerance or timedelta.max)

        candidates = sorted(
            (ts, id_)
            for id_, _, ts in filter_by_key(key, ENTRIES)
            if event_time and is_in_range(ts)
        )
        return candidates[0 if forward else -1][1] if candidates else None

    expected = [
        (*row, *(find_expected_match(*row[1:], *rule) for rule in rules.values()))
        for row in ROWS
    ]
    assert (
        rows(joined_df.withColumns({name: F.col(name)["id"] for name in rules}))
        == expected
    )
    assert_scalable_plan(joined_df)


@pytest.mark.parametrize(
    ("with_start", "with_end"), [(True, True), (False, True), (False, False)]
)
def test_interval_join_and_event_counts_match_brute_force(
    session, with_start, with_end
):
    intervals_df = frame(
        session, "id long, key long, since timestamp_ntz, until timestamp_ntz", SPANS
    )
    intervals = Spans(intervals_df, "key", "since", "until", "id", with_start, with_end)
    expected_pairs = [
        (event_id, interval_id)
        for event_id, key, ts in ROWS
        for interval_id, _, start, end in filter_by_key(key, SPANS)
        if ts and start + TICK * (not with_start) <= ts <= end - TICK * (not with_end)
    ]
    joined_df = interval_join(make_events(session, ROWS), intervals)
    assert (
        rows(joined_df.select("id", F.col("span.id").alias("span_id")))
        == expected_pairs
    )

    counts_df = count_events_in_intervals(
        intervals,
        {"held": make_events(session, ROWS), "none": make_events(session, [])},
    )
    expected_counts = Counter(interval_id for _, interval_id in expected_pairs)
    assert rows(counts_df) == [
        (*interval, expected_counts[interval[0]], 0) for interval in SPANS
    ]
    assert_scalable_plan(joined_df)
    assert_scalable_plan(counts_df)


@pytest.mark.parametrize("width", [TICK, 3 * HOUR])
def test_rolling_aggregates_match_native_range_window(session, width):
    events = make_events(session, ROWS)
    value = F.nullif(F.col("id") * 7 % 23, F.lit(0))
    aggregations = {f.__name__: Fold(f, value) for f in (F.sum, F.min, F.max)}
    event_micros = [
        (id_, (ts - datetime.min) // TICK) for id_, key, ts in ROWS if key and ts
    ]
    window = (
        Window.partitionBy("key").orderBy("ticks").rangeBetween(-(width // TICK), 0)
    )
    with_micros_df = events.rows.join(
        frame(session, "id long, ticks long", event_micros), "id"
    )
    expected_df = with_micros_df.select(
        "id", *(agg.aggregate(value).over(window) for agg in aggregations.values())
    )

    result_df = add_rolling_aggregates(events, width, aggregations)
    assert to_row_multiset(result_df) == to_row_multiset(
        events.rows.join(expected_df, "id", "left")
    )
    assert_scalable_plan(result_df)


def test_rolling_aggregates_scale_when_all_rows_share_one_key_and_window(spark):
    event_time = F.lit("2025-06-02").cast("timestamp_ntz") + F.col("id") % 3 * F.lit(
        HOUR
    )
    skewed_df = spark.range(300_000).withColumns({"key": F.lit(42), "at": event_time})
    events = Events(skewed_df, "key", "at", "id")
    result_df = add_rolling_aggregates(
        events, 24 * HOUR, {"rows": Fold(F.sum, F.lit(1))}
    )
    assert rows(result_df.groupBy("rows").count()) == [
        (n * 100_000, 100_000) for n in (1, 2, 3)
    ]


def test_grouping_sets_distinguish_nulls_from_subtotals_in_single_scan(spark):
    old_df = frame(spark, "a string, b int", [("x", 1), (None, 1)])
    new_df = frame(spark, "b int, a string", [(None, "x"), (1, "x")])
    counts_df = counts_by_level(
        {"old": old_df, "new": new_df}, {"by_b": ["b"], "by_a": ["a"]}
    )
    assert physical_plan(counts_df).count("Expand") == 1
    assert rows(counts_df, "level", "a", "b", "old", "new") == [
        ("by_a", None, None, 1, 0),
        ("by_a", "x", None, 1, 2),
        ("by_b", None, None, 0, 1),
        ("by_b", None, 1, 2, 1),
    ]
