"""Replay tables through the streaming jobs. Each job is stopped midway and resumed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.queries import sql
from readdress.queries.feeds import EXTRACT_CUSTOMERS_SQL
from readdress.schema import (
    ADDRESSES,
    WATERMARK_DELAY,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    EXPORT,
    FEED,
    LEDGER,
    LOCATION_COLUMNS,
    SCOPE,
    SESSION_GAP,
)
from readdress.sources.tables import read_table, read_tables, write_table
from readdress.streaming.changes import (
    ContinuousMigration,
    LedgerConfirmation,
    PurgeRequests,
)
from readdress.streaming.feed import (
    CustomerExtract,
    ExportUpsert,
    FeedQuarantine,
    FirstFeedRows,
    HourlyQuality,
)
from readdress.streaming.replay import replay
from readdress.streaming.sessions import BuyerSessions


def stream_migrate_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the streaming migration and return each new address with its owner's final defaults."""
    feed, customers, addresses = read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES)
    job_factory = partial(
        ContinuousMigration, spark, customers=customers, addresses=addresses
    )
    job = replay(job_factory, feed, order="src_order")
    updated_customers = write_table(job.customers(), f"{job.folder}/{CUSTOMERS}")
    defaults = updated_customers.select(
        F.col("entity_id").alias("parent_id"), *DEFAULT_ADDRESS_COLUMNS
    )
    migrated = job.new_addresses.read().join(defaults, "parent_id")
    return migrated.select(
        "parent_id",
        "src_order",
        *LOCATION_COLUMNS,
        "telephone",
        "entity_id",
        *DEFAULT_ADDRESS_COLUMNS,
    )


STREAM_MIGRATE_ADDRESSES_SQL = f"""
WITH {sql.MIGRATION}
SELECT parent_id, src_order, street, city, postcode, telephone, entity_id,
       entity_id AS default_billing, entity_id AS default_shipping
FROM new
"""


def stream_extract_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each customer once, on first appearance in the feed, and return the export."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    return replay(
        partial(CustomerExtract, spark, customers=customers), feed
    ).exported.read()


STREAM_EXTRACT_CUSTOMERS_SQL = EXTRACT_CUSTOMERS_SQL


def stream_first_feed_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each buyer's first row in an out-of-order stream and return the final state."""
    return replay(
        partial(FirstFeedRows, spark), read_table(spark, sf_dir, FEED)
    ).first_rows.read()


STREAM_FIRST_FEED_ROW_SQL = f"""
WITH {sql.FEED}
SELECT customer_id, src_order, street, city, postcode, buyer_phone,
       (SELECT count(*) FROM feed WHERE feed.customer_id = firsts.customer_id) AS feed_rows
FROM firsts
"""


def stream_feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine incoming rows with an invalid or unknown buyer id and return them."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    return replay(
        partial(FeedQuarantine, spark, customers=customers), feed
    ).quarantined.read()


STREAM_FEED_QUARANTINE_SQL = f"""
SELECT *, if({sql.number("buyer_id")} IS NULL, 'bad_key', 'unknown_customer') AS reason
FROM address_feed ANTI JOIN customer_entity ON entity_id = {sql.number("buyer_id")}
"""


def stream_feed_hourly_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the feed and return final row and data quality issue counts per submission hour."""
    return replay(
        partial(HourlyQuality, spark), read_table(spark, sf_dir, FEED)
    ).hours.read()


STREAM_FEED_HOURLY_QUALITY_SQL = f"""
WITH {sql.FEED}
SELECT date_trunc('hour', submitted_at) AS hour_start, count(*) AS feed_rows,
       {sql.count("customer_id IS NULL")} AS bad_keys,
       {sql.count("buyer_phone IS NULL")} AS no_phone,
       {sql.count("street IS NULL OR city IS NULL OR postcode IS NULL")} AS incomplete
FROM feed WHERE submitted_at IS NOT NULL GROUP BY hour_start
"""


def stream_export_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each customer's latest export row as rows arrive and return the final lookup table."""
    return replay(
        partial(ExportUpsert, spark), read_table(spark, sf_dir, EXPORT)
    ).lookup.read()


STREAM_EXPORT_UPSERT_SQL = f"""
WITH {sql.EXPORTED}
SELECT * RENAME (customer_id AS entity_id, export_order AS src_order) FROM exported
"""


def stream_ledger_confirmation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the ledger and address streams and return the confirmed ledger entries."""
    ledger, addresses = read_tables(spark, sf_dir, LEDGER, ADDRESSES)
    inserts = addresses.select("entity_id", "parent_id", "created_at")
    return replay(partial(LedgerConfirmation, spark), ledger, inserts).confirmed.read()


STREAM_LEDGER_CONFIRMATION_SQL = """
SELECT id, address_entity_id, parent_id, created_at
FROM new_address_ids JOIN customer_address_entity ON entity_id = address_entity_id
"""


def stream_purge_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply streamed purge requests, write the purged table and return counts per customer id."""
    scope, customers, addresses = read_tables(
        spark, sf_dir, SCOPE, CUSTOMERS, ADDRESSES
    )
    job = replay(
        partial(PurgeRequests, spark, customers=customers, addresses=addresses), scope
    )
    return job.report(write_table(job.addresses(), f"{job.folder}/{ADDRESSES}"))


STREAM_PURGE_REQUESTS_SQL = f"""
WITH asked AS (
    SELECT entity_id, count(*) AS requests FROM customer_scope
    WHERE entity_id IS NOT NULL GROUP BY entity_id)
SELECT r.entity_id, requests, {sql.count("a.entity_id <> default_billing")} AS deleted_addresses,
       count(a.entity_id) - deleted_addresses AS remaining_addresses
FROM asked r LEFT JOIN customer_entity c ON c.entity_id = r.entity_id
LEFT JOIN customer_address_entity a ON parent_id = r.entity_id
GROUP BY r.entity_id, requests
"""


def stream_buyer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the stream by buyer, including late rows. Return open and closed sessions."""
    job_factory = partial(BuyerSessions, spark, gap=SESSION_GAP, delay=WATERMARK_DELAY)
    job = replay(job_factory, read_table(spark, sf_dir, FEED), order="src_order")
    return job.sessions().drop("is_open")


STREAM_BUYER_SESSIONS_SQL = f"""
WITH {sql.FEED}, {sql.SESSIONS}
SELECT customer_id, min(submitted_at) AS first_at, max(submitted_at) AS last_at,
       min(src_order) AS first_src_order, count(*) AS feed_rows, {sql.count("is_late")} AS late_rows
FROM in_sessions GROUP BY customer_id, session
"""
