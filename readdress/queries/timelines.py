"""Per-buyer temporal reports: as-of joins, interval joins and rolling aggregates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.operators.as_of import History, as_of_join
from readdress.operators.events import Events
from readdress.operators.feed import with_customer_id
from readdress.operators.frames import add_rolling_aggregates
from readdress.operators.intervals import (
    Spans,
    count_events_in_intervals,
    interval_join,
)
from readdress.operators.running import Fold
from readdress.operators.sessions import (
    merge_sessions,
    build_partial_sessions,
    filter_valid_events,
)
from readdress.queries import sql
from readdress.schema import ADDRESSES, FEED, SESSION_GAP
from readdress.sources.scratch import materialize
from readdress.sources.tables import read_table, read_tables


def feed_address_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each feed row to its buyer's latest address and previous feed row.

    An address created at the submission timestamp matches; another feed row with that timestamp
    does not. Ties are broken by the highest key.
    """
    feed, addresses = read_tables(spark, sf_dir, FEED, ADDRESSES)
    submissions = _submission_events(with_customer_id(feed))
    histories = {
        "address": History(_address_creation_events(addresses, "street")),
        "previous": History(submissions, inclusive=False),
    }
    return as_of_join(submissions, histories).select(
        "src_order",
        "customer_id",
        F.col("address.entity_id").alias("address_id"),
        "address.created_at",
        "address.street",
        F.col("previous.src_order").alias("previous_src_order"),
    )


FEED_ADDRESS_AS_OF_SQL = f"""
WITH {sql.FEED}
SELECT src_order, customer_id, a.entity_id AS address_id, a.created_at, a.street,
       (SELECT p.src_order FROM feed p
        WHERE p.customer_id = f.customer_id AND p.submitted_at < f.submitted_at
        ORDER BY p.submitted_at DESC, p.src_order DESC LIMIT 1) AS previous_src_order
FROM feed f
LEFT JOIN customer_address_entity a ON parent_id = customer_id AND created_at <= submitted_at
QUALIFY row_number() OVER (PARTITION BY src_order ORDER BY created_at DESC, entity_id DESC) = 1
"""


def address_span_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the owner's new addresses and feed rows between an address's creation and last update.

    Only updated addresses are reported. One updated after newer addresses were created may still
    be in use and worth retaining.
    """
    feed, addresses = read_tables(spark, sf_dir, FEED, ADDRESSES)
    updated_addresses = addresses.filter("updated_at > created_at")
    intervals = Spans(
        updated_addresses,
        "parent_id",
        "created_at",
        "updated_at",
        "entity_id",
        with_start=False,
    )
    submissions = _submission_events(filter_valid_events(feed))
    events_to_count = {
        "newer_addresses": _address_creation_events(addresses),
        "feed_rows": submissions,
    }
    activity = count_events_in_intervals(intervals, events_to_count).filter(
        F.isnotnull("parent_id")
    )
    return activity.select("entity_id", "parent_id", *events_to_count)


ADDRESS_SPAN_ACTIVITY_SQL = f"""
WITH {sql.FEED}
SELECT entity_id, parent_id,
       (SELECT count(*) FROM customer_address_entity n WHERE n.parent_id = a.parent_id
        AND n.created_at > a.created_at AND n.created_at <= a.updated_at) AS newer_addresses,
       (SELECT count(*) FROM feed WHERE customer_id = a.parent_id
        AND submitted_at > a.created_at AND submitted_at <= a.updated_at) AS feed_rows
FROM customer_address_entity a WHERE parent_id IS NOT NULL AND updated_at > created_at
"""


def buyer_trailing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the buyer's rolling 24-hour row count at each feed row, with inclusive bounds."""
    submissions = _submission_events(
        filter_valid_events(read_table(spark, sf_dir, FEED))
    )
    return add_rolling_aggregates(
        submissions, timedelta(hours=24), {"rows_24h": Fold(F.sum, F.lit(1))}
    )


BUYER_TRAILING_COUNTS_SQL = f"""
WITH {sql.FEED}
SELECT src_order, customer_id, submitted_at,
       count(*) OVER (PARTITION BY customer_id ORDER BY submitted_at
                      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS rows_24h
FROM feed WHERE customer_id IS NOT NULL AND submitted_at IS NOT NULL
"""


def feed_row_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each feed row to its buyer's session and flag whether that session has a later row.

    A migration uses a buyer's first row, which may be a mistake if another quickly followed it.
    """
    submissions = _submission_events(
        filter_valid_events(read_table(spark, sf_dir, FEED))
    )
    partial_sessions = build_partial_sessions(
        submissions.rows.withColumn("is_late", F.lit(False)), SESSION_GAP
    )
    sessions = materialize(merge_sessions(partial_sessions, SESSION_GAP))
    intervals = Spans(sessions, "customer_id", "first_at", "last_at", "first_src_order")
    return interval_join(submissions, intervals, "session").select(
        "src_order",
        "customer_id",
        F.col("session.first_at").alias("session_start"),
        F.col("session.feed_rows").alias("session_rows"),
        (F.col("submitted_at") < F.col("session.last_at")).alias("followed_up"),
    )


FEED_ROW_SESSIONS_SQL = f"""
WITH {sql.FEED}, {sql.SESSIONS}
SELECT src_order, customer_id, min(submitted_at) OVER own AS session_start,
       count(*) OVER own AS session_rows, submitted_at < max(submitted_at) OVER own AS followed_up
FROM in_sessions WINDOW own AS (PARTITION BY customer_id, session)
"""


def _submission_events(feed: DataFrame) -> Events:
    events_df = feed.select("src_order", "customer_id", "submitted_at")
    return Events(events_df, "customer_id", "submitted_at", "src_order")


def _address_creation_events(addresses: DataFrame, *extra_columns: str) -> Events:
    events_df = addresses.select("entity_id", "parent_id", "created_at", *extra_columns)
    return Events(events_df, "parent_id", "created_at", "entity_id")
