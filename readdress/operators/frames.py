"""Rolling aggregates over a trailing time window, with cost linear in the number of rows.

Spark's ``rangeBetween`` processes each key in one task and recomputes every row's frame, which is
quadratic for a hot key. This module splits time into buckets as wide as the window. Every frame is
then a suffix of one bucket plus a prefix of the next (van Herk, 1992), so it needs one forward
running aggregate over its own bucket and one backward over its overlap with the previous bucket.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import bucket_of, micros
from readdress.operators.events import TIMELINE_COLUMNS, Events
from readdress.operators.running import Fold, add_running_aggregates

# Tie-break ranks: at equal timestamps, all rows contribute their values before any result is read.
_GIVES, _TAKES = 0, 1


def add_rolling_aggregates(
    events: Events, window_size: timedelta, aggregations: Mapping[str, Fold]
) -> DataFrame:
    """Add ``aggregations`` to every row, computed per key over the trailing ``window_size``.

    Both bounds are inclusive, and all rows with the same timestamp are included. Values are never
    subtracted, so min and max work as well as sum. Rows with a null key or timestamp get null
    results. Timestamps must be timezone-naive.
    """
    window_micros = window_size // timedelta(microseconds=1)
    if window_micros < 1:
        raise ValueError("a frame must be at least a microsecond wide")
    values = (agg.value.alias(name) for name, agg in aggregations.items())
    markers = (
        events.marks(0, *values)
        .filter(F.isnotnull("_key"))
        .withColumn("_time", micros("_time"))
    )
    bucket = bucket_of("_time", window_micros)
    offset = F.pmod("_time", F.lit(window_micros))

    def build_marker(partition: Column, time: Column, rank: int) -> Column:
        return F.struct(
            partition.alias("_lane"), time.alias("_time"), F.lit(rank).alias("_rank")
        )

    # Each bucket has two window partitions (``_lane``): 2 * bucket for its own rows, and
    # 2 * bucket - 1 for its overlap with the previous bucket, in reverse time order.
    partition_markers = F.array(
        build_marker(2 * bucket, offset, _GIVES),
        build_marker(2 * bucket, offset, _TAKES),
        build_marker(2 * bucket + 1, -offset, _GIVES),
        build_marker(2 * bucket - 1, -offset, _TAKES),
    )
    timeline = markers.select("_key", "_id", *aggregations, F.inline(partition_markers))
    running_aggs = {
        name: Fold(agg.aggregate, F.when(F.col("_rank") == _GIVES, F.col(name)))
        for name, agg in aggregations.items()
    }
    results = (
        add_running_aggregates(
            timeline, ["_key", "_lane"], TIMELINE_COLUMNS, running_aggs
        )
        .filter(F.col("_rank") == _TAKES)
        .groupBy(F.col("_id").alias(events.id))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregations.items()))
    )
    return events.rows.join(results, events.id, "left").select(
        *events.rows.columns, *aggregations
    )
