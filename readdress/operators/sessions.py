"""Sessionize each buyer's feed submissions by inactivity gap.

A session has the columns ``customer_id``, ``first_at``, ``last_at``, ``first_src_order``,
``feed_rows`` and ``late_rows``. Sessions built from any split of a feed merge into those of the
full feed, so a stream can keep sessions as state instead of raw rows.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import bucket_of, micros
from readdress.operators.feed import filter_valid_buyer_ids
from readdress.operators.running import Fold, add_running_aggregates

_SESSION_AGGREGATES = {
    "first_at": F.min,
    "last_at": F.max,
    "first_src_order": F.min,
    "feed_rows": F.sum,
    "late_rows": F.sum,
}
SESSION_COLUMNS = ("customer_id", *_SESSION_AGGREGATES)

_MICROSECOND = timedelta(microseconds=1)


def filter_valid_events(feed: DataFrame) -> DataFrame:
    """Return feed rows with a parseable ``customer_id`` and a non-null ``submitted_at``."""
    return filter_valid_buyer_ids(feed).filter(F.isnotnull("submitted_at"))


def flag_late(
    events: DataFrame, delay: timedelta, prior_max_event_time: Column | None = None
) -> DataFrame:
    """Add ``is_late``: whether a row with lower ``src_order`` is at least ``delay`` newer.

    ``prior_max_event_time`` is the latest ``submitted_at`` from previous batches. The watermark
    advances per row, so the result is independent of batch boundaries.
    """
    aggregations = {"is_late": Fold(F.max, F.col("submitted_at"))}
    running_max_df = add_running_aggregates(
        events, [], ["src_order"], aggregations, inclusive=False
    )
    watermark = F.greatest("is_late", F.lit(prior_max_event_time)) - delay
    return running_max_df.withColumn(
        "is_late", F.coalesce(F.col("submitted_at") <= watermark, F.lit(False))
    )


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate ``flag_late`` output into partial sessions over tumbling windows of length ``gap``.

    A session cannot time out within one window, so this is a safe partial aggregation. It yields
    one row per buyer and window, regardless of event volume.
    """
    if gap < _MICROSECOND:
        raise ValueError("the gap must be at least a microsecond")
    single_event_sessions = events.select(
        "customer_id",
        F.col("submitted_at").alias("first_at"),
        F.col("submitted_at").alias("last_at"),
        F.col("src_order").alias("first_src_order"),
        F.lit(1).alias("feed_rows"),
        F.col("is_late").cast("int").alias("late_rows"),
        micros("submitted_at").alias("micros"),
    )
    return _merged(single_event_sessions, bucket_of("micros", gap // _MICROSECOND))


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each buyer's ``partial_sessions`` that overlap or are at most ``gap`` apart."""
    timeout_micros = micros("last_at") - micros("first_at") + gap // _MICROSECOND
    timeout = F.make_interval(secs=timeout_micros * F.lit(Decimal("0.000001")))
    return _merged(partial_sessions, F.session_window("first_at", timeout))


def _merged(partial_sessions: DataFrame, time_window: Column) -> DataFrame:
    agg_exprs = (
        aggregate(name).alias(name) for name, aggregate in _SESSION_AGGREGATES.items()
    )
    return (
        partial_sessions.groupBy("customer_id", time_window)
        .agg(*agg_exprs)
        .select(*SESSION_COLUMNS)
    )
