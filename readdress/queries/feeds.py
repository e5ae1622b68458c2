"""Profile and validate the feed and the customer export before migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.operators import feed as feed_operators
from readdress.operators import feed_reports
from readdress.operators.keys import next_id
from readdress.plans import transfer
from readdress.queries import sql
from readdress.schema import (
    ADDRESSES,
    CONTACT_COLUMNS,
    CUSTOMERS,
    EXPORT,
    FEED,
    FEED_COLUMNS,
)
from readdress.sources.csv_export import export_feed
from readdress.sources.scratch import materialize, new_scratch_path
from readdress.sources.tables import read_table, read_tables


def extract_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the customers referenced by the feed as CSV, and save their ids as a scope."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    return transfer.extract_customers(
        feed, customers, new_scratch_path(spark, "extract")
    )


EXTRACT_CUSTOMERS_SQL = f"""
WITH {sql.FEED}
SELECT * EXCLUDE (default_billing, default_shipping)
FROM customer_entity SEMI JOIN feed ON customer_id = entity_id
"""


def clean_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the feed's customer ids, normalize nulls and add the country."""
    return feed_operators.clean_feed(read_table(spark, sf_dir, FEED))


CLEAN_FEED_SQL = f"""
WITH {sql.FEED} SELECT * EXCLUDE (buyer_id, submitted_at), 'AR' AS country_id FROM feed
"""


def split_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write accepted and rejected feed rows separately and return each row's outcome."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    outcomes = transfer.quarantine_rejects(
        feed, customers, new_scratch_path(spark, "outcomes")
    )
    return outcomes.select("src_order", "customer_id", "outcome", "telephone")


SPLIT_REJECTS_SQL = f"""
WITH {sql.MIGRATION}
SELECT feed.src_order, feed.customer_id,
       CASE WHEN feed.customer_id IS NULL THEN 'bad_key'
            WHEN found.src_order IS NULL THEN 'unknown_customer'
            WHEN found.src_order < feed.src_order THEN 'duplicate'
            WHEN {sql.IS_COMPLETE} THEN 'accepted' ELSE 'missing_required' END AS outcome,
       if(outcome = 'accepted', found.telephone, NULL) AS telephone
FROM feed LEFT JOIN found ON found.customer_id = feed.customer_id
"""


def migration_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with feed row counts by outcome and the next available key after migration."""
    feed, customers, addresses = read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES)
    summary = feed_reports.feed_summary(feed, customers)
    return summary.withColumn(
        "next_id", F.col("migrated") + next_id(addresses).scalar()
    )


MIGRATION_SUMMARY_SQL = f"""
WITH {sql.MIGRATION}, outcomes AS ({SPLIT_REJECTS_SQL})
SELECT count(*) AS feed_rows, {sql.count("outcome = 'bad_key'")} AS bad_key_rows,
       {sql.count("outcome = 'unknown_customer'")} AS unknown_rows,
       {sql.count("outcome = 'duplicate'")} AS duplicate_rows,
       count(DISTINCT customer_id) AS distinct_buyers, (SELECT count(*) FROM found) AS found,
       count(telephone) AS migrated, {sql.count("outcome = 'missing_required'")} AS rejected,
       (SELECT count(*) FROM found WHERE {sql.IS_COMPLETE} AND phone_number IS NULL) used_feed_phone,
       {sql.MAX_ADDRESS_KEY} + count(telephone) + 1 AS next_id
FROM outcomes
"""


def migration_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry run: compare each customer's current billing address with its proposed replacement."""
    return feed_reports.migration_preview(
        *read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES)
    )


MIGRATION_PREVIEW_SQL = f"""
WITH {sql.MIGRATION},
old AS (SELECT entity_id, {sql.values("street", "city", "postcode")} FROM customer_address_entity)
SELECT parent_id AS customer_id,
       o.street AS old_street, o.city AS old_city, o.postcode AS old_postcode,
       n.street AS new_street, n.city AS new_city, n.postcode AS new_postcode,
       CASE WHEN o.entity_id IS NULL THEN 'no_current'
            WHEN {sql.changed("o", "n", ["street", "city", "postcode"])} = '' THEN 'same'
            ELSE 'changed' END AS effect,
       (o.street IS NOT NULL AND n.street IS NULL) OR (o.city IS NOT NULL AND n.city IS NULL)
           OR (o.postcode IS NOT NULL AND n.postcode IS NULL) AS loses_value
FROM new n JOIN customer_entity c ON c.entity_id = parent_id
LEFT JOIN old o ON o.entity_id = default_billing
"""


def feed_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed column for null tokens, untrimmed values and characters that break a load."""
    return feed_reports.feed_profile(read_table(spark, sf_dir, FEED))


FEED_PROFILE_SQL = " UNION ALL ".join(rf"""
SELECT '{name}' AS column_name, count(*) FILTER (v IS NULL) AS null_values,
       count(*) FILTER (v = '') AS empties, count(*) FILTER (v = 'NULL') AS null_tokens,
       count(*) FILTER (v <> trim(v, ' ' || chr(9))) AS padded,
       count(*) FILTER (regexp_matches(v, '["\\\r\n]')) AS unsafe,
       count(DISTINCT {sql.value("v")}) AS distinct_values, max(length(v))::INT AS max_length
FROM (SELECT {name} AS v FROM address_feed)""" for name in FEED_COLUMNS)


def feed_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find buyers with conflicting addresses in the feed."""
    return feed_reports.feed_conflicts(read_table(spark, sf_dir, FEED))


FEED_CONFLICTS_SQL = f"""
WITH {sql.FEED},
spelled AS (
    SELECT customer_id, src_order,
           [{sql.normalize_text("street")}, {sql.normalize_text("city")}, {sql.normalize_text("postcode")}] AS place,
           place = first_value(place) OVER (PARTITION BY customer_id ORDER BY src_order) AS agrees
    FROM feed WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS feed_rows, count(DISTINCT place) AS addresses,
       min(src_order) AS first_src_order, {sql.count("agrees")} AS agreeing_rows,
       min(src_order) FILTER (NOT agrees) AS first_conflict
FROM spelled GROUP BY customer_id HAVING addresses > 1
"""


def recoverable_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a retry feed for customers whose missing phone number appears in a later feed row."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    retry_feed = materialize(feed_reports.recoverable_rejects(feed, customers))
    export_feed(
        retry_feed.withColumnRenamed("customer_id", "buyer_id"),
        new_scratch_path(spark, "retry"),
    )
    return retry_feed


RECOVERABLE_REJECTS_SQL = f"""
WITH {sql.MIGRATION}
SELECT customer_id, found.src_order AS rejected_src_order,
       feed.src_order, feed.street, feed.city, feed.postcode, feed.buyer_phone
FROM found JOIN feed USING (customer_id)
WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND telephone IS NULL
    AND feed.buyer_phone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed.src_order) = 1
"""


def missed_by_text_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customers that a join on string ids would skip or match to the wrong feed row."""
    return feed_reports.missed_by_text_match(
        *read_tables(spark, sf_dir, FEED, CUSTOMERS)
    )


MISSED_BY_TEXT_MATCH_SQL = f"""
WITH {sql.FEED}, texts AS (SELECT buyer_id, min(src_order) AS text_first FROM feed GROUP BY 1)
SELECT entity_id, src_order AS numeric_first, text_first, firsts.buyer_id AS raw_buyer_id,
       if(text_first IS NULL, 'skipped', 'other_row') AS effect
FROM customer_entity JOIN firsts ON customer_id = entity_id
LEFT JOIN texts ON texts.buyer_id = entity_id::VARCHAR
WHERE src_order IS DISTINCT FROM text_first
"""


def match_unknown_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a customer by phone number for feed rows with an invalid or unknown buyer id."""
    return feed_reports.match_unknown_buyers(
        *read_tables(spark, sf_dir, FEED, CUSTOMERS)
    )


MATCH_UNKNOWN_BUYERS_SQL = f"""
WITH {sql.FEED},
strangers AS (SELECT * FROM feed ANTI JOIN customer_entity ON entity_id = customer_id),
phones AS (
    SELECT entity_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM customer_entity WHERE length(digits) >= 8)
SELECT src_order, buyer_id, count(entity_id) AS candidates,
       if(candidates = 1, min(entity_id), NULL) AS customer_id
FROM strangers LEFT JOIN phones ON digits = regexp_replace(buyer_phone, '[^0-9]', '', 'g')
GROUP BY src_order, buyer_id
"""


def stale_export_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find exported customers whose name or phone number no longer matches the live table."""
    return feed_reports.stale_export_rows(
        *read_tables(spark, sf_dir, EXPORT, CUSTOMERS)
    )


STALE_EXPORT_ROWS_SQL = f"""
WITH {sql.EXPORTED}, {sql.CONTACTS}
SELECT e.customer_id AS entity_id, export_order AS src_order,
       if(c.customer_id IS NULL, 'gone', 'stale') AS status,
       if(status = 'stale', {sql.changed("e", "c", CONTACT_COLUMNS)}, NULL) AS changed_columns
FROM exported e LEFT JOIN contacts c ON c.customer_id = e.customer_id
WHERE changed_columns IS DISTINCT FROM ''
"""
