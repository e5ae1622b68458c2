"""Match events to the time intervals that contain them, without a nested-loop join."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import micros
from readdress.operators.events import TIMELINE_COLUMNS, Events
from readdress.operators.running import Fold, add_running_aggregates
from readdress.operators.skew import lookup_join


class Spans(NamedTuple):
    """A DataFrame of time intervals with ``key``, ``start``, ``end`` and unique ``id`` columns.

    An interval is empty if its key, start or end is null, or if it ends before it starts.
    """

    rows: DataFrame
    key: str
    start: str
    end: str
    id: str
    with_start: bool = True
    with_end: bool = True

    def proper(self) -> DataFrame:
        """Return the rows whose interval is non-empty."""
        start, end = F.col(self.start), F.col(self.end)
        is_nonempty = start <= end if self.with_start and self.with_end else start < end
        return self.rows.filter(F.isnotnull(self.key) & is_nonempty)

    def holds(self, interval: Column, time: Column) -> Column:
        """Return whether ``time`` falls within ``interval``, a struct of one of the rows."""
        start = interval[self.start]
        end = interval[self.end]
        after_start = start <= time if self.with_start else start < time
        return after_start & (time <= end if self.with_end else time < end)


def count_events_in_intervals(
    intervals: Spans, events_by_name: Mapping[str, Events]
) -> DataFrame:
    """Count the same-key events in each interval, adding a column per ``events_by_name`` entry.

    Each count is the running event count at the interval's end minus the count at its start. This
    avoids generating event-interval pairs, even if every interval of a hot key contains all of
    that key's events.
    """
    starts, ends = (
        Events(intervals.proper(), intervals.key, time, intervals.id)
        for time in (intervals.start, intervals.end)
    )
    timeline = starts.marks(-1 if intervals.with_start else 1, F.lit(-1).alias("_sign"))
    timeline = timeline.union(ends.marks(1 if intervals.with_end else -1, F.lit(1)))
    for name, events in events_by_name.items():
        markers = events.marks(0, F.lit(1).alias(name)).filter(F.isnotnull("_key"))
        timeline = timeline.unionByName(markers, allowMissingColumns=True)

    aggregations = {name: Fold(F.sum, F.col(name)) for name in events_by_name}
    counts = (
        add_running_aggregates(timeline, ["_key"], TIMELINE_COLUMNS, aggregations)
        .filter(F.isnotnull("_sign"))
        .groupBy(F.col("_id").alias(intervals.id))
        .agg(
            *(
                F.sum(F.col("_sign") * F.col(name)).alias(name)
                for name in events_by_name
            )
        )
    )
    joined = intervals.rows.join(counts, intervals.id, "left")
    return joined.select(
        *intervals.rows.columns,
        *(F.zeroifnull(name).alias(name) for name in events_by_name)
    )


def interval_join(events: Events, intervals: Spans, name: str = "span") -> DataFrame:
    """Join each event to every same-key interval that contains it, added as the struct ``name``.

    Time is split into bins of 1, 4, 16, ... microseconds. Each interval uses the smallest bin size
    greater than its duration, so it overlaps at most two bins regardless of its length. Each event
    probes one bin of every size used by its key. This gives an equi-join on key, size and bin, with
    skew handling for hot bins. Timestamps must be timezone-naive.

    The result has one row per match. Use ``count_events_in_intervals`` if many intervals overlap.
    """

    def get_bin_index(time: Column | str) -> Column:
        return F.call_function("shiftright", micros(time), F.col("_bits"))

    length_bits = F.length(F.bin(micros(intervals.end) - micros(intervals.start)))
    sized_intervals = intervals.proper().select(
        F.col(intervals.key).alias("_key"),
        (length_bits + length_bits % 2).alias("_bits"),
        F.struct("*").alias(name),
    )
    interval = F.col(name)
    bins = F.explode(
        F.sequence(
            get_bin_index(interval[intervals.start]),
            get_bin_index(interval[intervals.end]),
        )
    )
    bin_sizes = sized_intervals.groupBy("_key").agg(
        F.collect_set("_bits").alias("_bits")
    )

    markers = events.marks(0, F.struct("*").alias("_row"))
    binned_events = (
        lookup_join(markers, bin_sizes, "_key", spread_by="_id")
        .withColumn("_bits", F.explode("_bits"))
        .withColumn("_bin", get_bin_index("_time"))
    )
    join_keys = ["_key", "_bits", "_bin"]
    candidates = lookup_join(
        binned_events,
        sized_intervals.withColumn("_bin", bins),
        join_keys,
        spread_by="_id",
    )
    return candidates.filter(intervals.holds(interval, F.col("_time"))).select(
        "_row.*", name
    )
