"""Migration and purge steps as standalone queries, for inspecting a run step by step."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress import functions
from readdress.operators import (
    changes,
    checks,
    checksums,
    counts,
    dedupe,
    feed,
    keys,
    membership,
)
from readdress.operators.stacking import union_with_label
from readdress.plans.backup import SNAPSHOT_CHECKS, take_snapshots
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESSES,
    CONTACT_COLUMNS,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    EXPORT,
    FEED,
    LEDGER,
    LOCATION_COLUMNS,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
)
from readdress.sources import catalog, csv_export, tables
from readdress.sources.scratch import new_scratch_path
from readdress.sources.tables import read_table, read_tables

_ADDRESS_OUTPUT_COLUMNS = ["entity_id", "parent_id", *LOCATION_COLUMNS]
_OWNED_PLACE_SQL = ", ".join(_ADDRESS_OUTPUT_COLUMNS)
_RUN_TABLES = (CUSTOMERS, BACKUP_CUSTOMERS, ADDRESSES, BACKUP_ADDRESSES, LEDGER)


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the customer table from the database's current release."""
    return sandbox(spark, sf_dir).read(CUSTOMERS)


SCAN_TABLE_SQL = "SELECT * FROM customer_entity"


def snapshot_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the customer table into a new catalog table and return the copy."""
    target = f"{sandbox(spark, sf_dir).name}.{BACKUP_CUSTOMERS}"
    return tables.snapshot_table(read_table(spark, sf_dir, CUSTOMERS), target)


SNAPSHOT_TABLE_SQL = "SELECT * FROM customer_entity"


def create_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a ledger table in the catalog and load the previous run's entries into it."""
    target = f"{sandbox(spark, sf_dir).name}.{LEDGER}"
    return tables.store_ledger(read_table(spark, sf_dir, LEDGER), target)


CREATE_LEDGER_SQL = "SELECT * FROM new_address_ids"


def drop_run_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot customers and addresses, drop the address snapshot and return a table inventory."""
    run = catalog.Run.start(sandbox(spark, sf_dir), "backup", "backup")
    take_snapshots(run, CUSTOMERS, ADDRESSES)
    run.finish()
    catalog.drop_run_tables(run, [run.table_name(BACKUP_ADDRESSES)])
    return catalog.table_inventory(run).filter(F.col("table_name") != SNAPSHOT_CHECKS)


DROP_RUN_TABLES_SQL = f"""
SELECT '{BACKUP_CUSTOMERS}' AS table_name, true AS present, count(*) AS row_count FROM {CUSTOMERS}
UNION ALL SELECT '{BACKUP_ADDRESSES}', false, NULL
"""


def export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the customer table as CSV and read it back."""
    customers = read_table(spark, sf_dir, CUSTOMERS)
    export_dir = new_scratch_path(spark, "export")
    csv_export.export_csv(customers, export_dir)
    return csv_export.read_exported_csv(spark, export_dir, customers.schema)


EXPORT_CSV_SQL = (
    f"SELECT * REPLACE ({sql.values(*CONTACT_COLUMNS)}) FROM customer_entity"
)


def project_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the raw feed columns that a migration uses."""
    return feed.project_feed(read_table(spark, sf_dir, FEED))


PROJECT_FEED_SQL = "SELECT * EXCLUDE (submitted_at) FROM address_feed"


def normalize_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert null placeholders to nulls in the export's name and phone columns."""
    return feed.normalize_nulls(read_table(spark, sf_dir, EXPORT), CONTACT_COLUMNS)


NORMALIZE_NULLS_SQL = (
    f"SELECT * REPLACE ({sql.values(*CONTACT_COLUMNS)}) FROM customer_export"
)


def with_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the feed's location columns and add the country code."""
    return feed.with_country(
        read_table(spark, sf_dir, FEED).select("src_order", *LOCATION_COLUMNS)
    )


WITH_COUNTRY_SQL = (
    "SELECT src_order, street, city, postcode, 'AR' AS country_id FROM address_feed"
)


def distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct buyer IDs in the feed."""
    return feed.distinct_buyer_ids(read_table(spark, sf_dir, FEED))


DISTINCT_KEYS_SQL = f"WITH {sql.FEED} SELECT customer_id AS entity_id FROM firsts"


def first_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate the feed, keeping the first row for each buyer."""
    cleaned_feed = feed.clean_feed(read_table(spark, sf_dir, FEED)).filter(
        F.isnotnull("customer_id")
    )
    return dedupe.first_per_key(
        cleaned_feed.drop("country_id"), "customer_id", "src_order"
    )


FIRST_PER_KEY_SQL = f"""
WITH {sql.FEED} SELECT customer_id, src_order, street, city, postcode, buyer_phone FROM firsts
"""


def last_per_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate the export, keeping the last row for each customer."""
    return feed.build_customer_lookup(read_table(spark, sf_dir, EXPORT))


LAST_PER_KEY_SQL = f"""
WITH {sql.EXPORTED}
SELECT * RENAME (customer_id AS entity_id, export_order AS src_order) FROM exported
"""


def lookup_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the names and phone numbers of in-scope customers."""
    customers, scope = read_tables(spark, sf_dir, CUSTOMERS, SCOPE)
    return feed.lookup_customers(customers, dedupe.distinct_keys(scope, "entity_id"))


LOOKUP_CUSTOMERS_SQL = """
SELECT * EXCLUDE (default_billing, default_shipping)
FROM customer_entity SEMI JOIN customer_scope USING (entity_id)
"""


def enrich_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each matched buyer's first feed row with the customer's name and phone number."""
    customers = read_table(spark, sf_dir, CUSTOMERS)
    return feed.enrich_feed(first_per_key(spark, sf_dir), customers).drop("known")


ENRICH_FEED_SQL = f"""
WITH {sql.CONTACTS} SELECT * FROM ({FIRST_PER_KEY_SQL}) JOIN contacts USING (customer_id)
"""


def fallback_phone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each matched buyer's customer and feed phone numbers, plus their coalesced value."""
    phones = enrich_feed(spark, sf_dir).select(
        "customer_id", "phone_number", "buyer_phone"
    )
    return feed.fallback_phone(phones)


FALLBACK_PHONE_SQL = f"""
WITH {sql.MIGRATION} SELECT customer_id, phone_number, buyer_phone, telephone FROM found
"""


def assign_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive IDs to all feed rows in submission order."""
    submissions = read_table(spark, sf_dir, FEED).select("src_order", "submitted_at")
    return keys.assign_ids(
        submissions, 1, F.asc_nulls_last("submitted_at"), "src_order", name="arrival"
    )


ASSIGN_IDS_SQL = """
SELECT src_order, submitted_at,
       row_number() OVER (ORDER BY submitted_at NULLS LAST, src_order) AS arrival
FROM address_feed
"""


def next_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next available address ID."""
    return keys.next_id(read_table(spark, sf_dir, ADDRESSES))


NEXT_ID_SQL = f"SELECT {sql.MAX_ADDRESS_KEY} + 1 AS next_id"


def filter_scope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the addresses of in-scope customers."""
    addresses, scope = read_tables(spark, sf_dir, ADDRESSES, SCOPE)
    return membership.filter_scope(
        addresses.select(_ADDRESS_OUTPUT_COLUMNS), "parent_id", scope
    )


FILTER_SCOPE_SQL = f"""
SELECT {_OWNED_PLACE_SQL} FROM customer_address_entity WHERE {sql.in_scope("parent_id")}
"""


def not_in_subquery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return addresses whose ``parent_id`` is ``NOT IN`` the customer table."""
    addresses, customers = read_tables(spark, sf_dir, ADDRESSES, CUSTOMERS)
    projected_addresses = addresses.select(_ADDRESS_OUTPUT_COLUMNS)
    return membership.not_in_subquery(
        projected_addresses, "parent_id", customers.select("entity_id")
    )


NOT_IN_SUBQUERY_SQL = f"""
SELECT {_OWNED_PLACE_SQL} FROM customer_address_entity
WHERE parent_id NOT IN (SELECT entity_id FROM customer_entity)
"""


def any_not_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers with either default address ID ``NOT IN`` the address table."""
    customers, addresses = read_tables(spark, sf_dir, CUSTOMERS, ADDRESSES)
    return membership.any_not_in(
        customers, DEFAULT_ADDRESS_COLUMNS, addresses.select("entity_id")
    )


ANY_NOT_IN_SQL = """
WITH keys AS (SELECT entity_id FROM customer_address_entity)
SELECT * FROM customer_entity
WHERE default_billing NOT IN (FROM keys) OR default_shipping NOT IN (FROM keys)
"""


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows in the live tables, their backups and the ledger."""
    row_counts = map(counts.row_count, read_tables(spark, sf_dir, *_RUN_TABLES))
    return union_with_label("table_name", dict(zip(_RUN_TABLES, row_counts)))


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _RUN_TABLES
)


def compare_scalars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the address table and its backup have the same row count."""
    live_count, backup_count = map(
        counts.row_count, read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES)
    )
    return counts.compare_scalars(live_count, backup_count, operator.eq)


COMPARE_SCALARS_SQL = f"""
SELECT *, {sql.verdict("left_value = right_value")} AS verdict
FROM (SELECT count(*) AS left_value, (SELECT count(*) FROM {BACKUP_ADDRESSES}) AS right_value
      FROM {ADDRESSES})
"""


def new_addresses_added(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the address table grew since its backup and that the growth matches the ledger."""
    input_tables = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, LEDGER)
    return checks.new_addresses_added(*input_tables)


NEW_ADDRESSES_ADDED_SQL = f"""
SELECT *, {sql.verdict("growth > 0")} AS plain_verdict,
       {sql.verdict("growth = ledger_rows")} AS strict_verdict
FROM (SELECT left_value - right_value AS growth, (SELECT count(*) FROM {LEDGER}) AS ledger_rows
      FROM ({COMPARE_SCALARS_SQL}))
"""


def cardinality_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customer IDs with more than one address, regardless of scope."""
    addresses = read_table(spark, sf_dir, ADDRESSES).dropna(subset="parent_id")
    return counts.find_cardinality_violations(addresses, "parent_id")


CARDINALITY_VIOLATIONS_SQL = """
SELECT parent_id, count(*) AS row_count FROM customer_address_entity
WHERE parent_id IS NOT NULL GROUP BY 1 HAVING row_count > 1
"""


def none_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that neither the address table nor the ledger has duplicate keys."""
    addresses, ledger = read_tables(spark, sf_dir, ADDRESSES, LEDGER)
    verdicts = {
        name: counts.check_empty(counts.find_cardinality_violations(df, "entity_id"))
        for name, df in {
            ADDRESSES: addresses,
            LEDGER: changes.get_ledger_keys(ledger),
        }.items()
    }
    return union_with_label("table_name", verdicts)


NONE_EXIST_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {sql.verdict(f'count(*) = count(DISTINCT {key})')} AS verdict"
    f" FROM {name}"
    for name, key in {ADDRESSES: "entity_id", LEDGER: "address_entity_id"}.items()
)


def verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each customer's billing and shipping defaults match; nulls never match."""
    defaults_match = functions.verdict(
        F.col("default_billing") == F.col("default_shipping")
    )
    return read_table(spark, sf_dir, CUSTOMERS).select(
        "entity_id", defaults_match.alias("single_default")
    )


VERDICT_SQL = f"""
SELECT entity_id, {sql.verdict("default_billing = default_shipping")} AS single_default
FROM customer_entity
"""


def left_join_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-customer row counts for a left join of live addresses to the backup."""
    addresses, backup = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES)
    return counts.compute_left_join_counts(addresses, backup, "parent_id")


LEFT_JOIN_BACKUP_SQL = f"""
SELECT parent_id, {sql.count("live")} AS live_count, {sql.count("NOT live")} AS saved_count,
       live_count * if(parent_id IS NULL, 1, greatest(saved_count, 1)) AS paired_live,
       live_count * if(parent_id IS NULL, 0, saved_count) AS paired_saved
FROM (SELECT parent_id, true AS live FROM {ADDRESSES}
      UNION ALL SELECT parent_id, false FROM {BACKUP_ADDRESSES})
GROUP BY parent_id
"""


def group_count_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers whose live and backup join counts from ``left_join_backup`` differ."""
    join_counts = left_join_backup(spark, sf_dir).dropna(subset="parent_id")
    return counts.find_group_count_mismatches(
        join_counts, "paired_live", "paired_saved"
    )


GROUP_COUNT_MISMATCHES_SQL = f"""
SELECT * FROM ({LEFT_JOIN_BACKUP_SQL}) WHERE parent_id IS NOT NULL AND paired_live <> paired_saved
"""


def ordered_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate default address IDs per bucket of 1,000 customer IDs, as checksum input."""
    return checksums.ordered_concat(
        read_table(spark, sf_dir, CUSTOMERS), DEFAULT_ADDRESS_COLUMNS, "entity_id"
    )


ORDERED_CONCAT_SQL = sql.bucket_texts(CUSTOMERS, 1000)


def table_checksum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the checksum of all customers' default address IDs as the root of a hash tree."""
    return checksums.table_checksum(
        read_table(spark, sf_dir, CUSTOMERS), "entity_id", DEFAULT_ADDRESS_COLUMNS
    )


TABLE_CHECKSUM_SQL = sql.checksum(
    CUSTOMERS, checksums.TREE_LEVELS, 2**checksums.TREE_BITS
)


def id_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all live address IDs as delimited lists, one row per bucket."""
    return checksums.id_list(read_table(spark, sf_dir, ADDRESSES), "entity_id")


ID_LIST_SQL = sql.id_list(ADDRESSES, "entity_id", ",")


def delete_superseded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all addresses except those superseded by their customer's latest ledger entry."""
    addresses, ledger = read_tables(spark, sf_dir, ADDRESSES, LEDGER)
    latest_addresses = changes.get_latest_logged_addresses(addresses, ledger)
    return changes.delete_superseded(
        addresses.select(_ADDRESS_OUTPUT_COLUMNS), latest_addresses
    )


DELETE_SUPERSEDED_SQL = f"""
WITH latest AS (
    SELECT parent_id AS owner, arg_max(entity_id, id) AS key
    FROM new_address_ids JOIN customer_address_entity ON entity_id = address_entity_id GROUP BY 1)
SELECT {_OWNED_PLACE_SQL}
FROM customer_address_entity ANTI JOIN latest ON owner = parent_id AND key <> entity_id
"""


def delete_by_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return addresses whose IDs are not in the ledger."""
    addresses, ledger = read_tables(spark, sf_dir, ADDRESSES, LEDGER)
    return changes.delete_by_ids(addresses.select(_ADDRESS_OUTPUT_COLUMNS), ledger)


DELETE_BY_IDS_SQL = f"""
SELECT {_OWNED_PLACE_SQL} FROM customer_address_entity WHERE NOT {sql.logged("entity_id")}
"""


def restore_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the customer table with in-scope default addresses restored from the backup."""
    return changes.restore_defaults(
        *read_tables(spark, sf_dir, CUSTOMERS, BACKUP_CUSTOMERS, SCOPE)
    )


RESTORE_DEFAULTS_SQL = (
    f"WITH {sql.ROLLED_BACK} SELECT * EXCLUDE (was_saved) FROM rolled_back"
)


def purge_non_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the addresses that remain after a purge.

    In-scope customers with a default billing address keep only that address.
    """
    addresses, customers, scope = read_tables(
        spark, sf_dir, ADDRESSES, CUSTOMERS, SCOPE
    )
    projected_addresses = addresses.select(_ADDRESS_OUTPUT_COLUMNS)
    return changes.purge_non_default(
        projected_addresses, customers, scope, per_customer=True
    )


PURGE_NON_DEFAULT_SQL = f"""
WITH covered AS (
    SELECT entity_id AS owner, default_billing FROM customer_entity
    WHERE {sql.in_scope("entity_id")})
SELECT {_OWNED_PLACE_SQL}
FROM customer_address_entity ANTI JOIN covered ON owner = parent_id AND default_billing <> entity_id
"""


def restore_purged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live addresses plus any missing in-scope addresses from the backup."""
    input_tables = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, SCOPE)
    return changes.restore_purged(*input_tables).select(_ADDRESS_OUTPUT_COLUMNS)


RESTORE_PURGED_SQL = f"WITH {sql.RESTORED} SELECT {_OWNED_PLACE_SQL} FROM restored"
