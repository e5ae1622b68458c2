"""Jobs that purge obsolete addresses and repair dangling references to deleted ones."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.errors import ChecksFailedError
from readdress.operators import audits, changes
from readdress.operators.counts import row_count, with_address_count
from readdress.operators.keys import next_unused_id
from readdress.operators.membership import filter_scope, add_membership_flag
from readdress.operators.skew import lookup_join
from readdress.operators.stacking import union_with_label
from readdress.plans import maintenance, migration, purge, rollback
from readdress.plans.publishing import CHECKS
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    FEED,
    LEDGER,
    BACKUP_ADDRESSES,
    SCOPE,
)
from readdress.sources.catalog import Database, Run
from readdress.sources.tables import read_table, read_tables, snapshot_table

_RECORD_ONLY = purge.PurgeOptions(require_one_address=False)

_PURGED_CTES = f"""
covered AS (
    SELECT entity_id, default_billing FROM customer_entity
    WHERE {sql.in_scope("entity_id")} AND {sql.logged("default_billing")}),
purged AS (
    SELECT a.*, c.entity_id IS NOT NULL AS is_covered
    FROM customer_address_entity a LEFT JOIN covered c ON c.entity_id = a.parent_id
    WHERE c.entity_id IS NULL OR a.entity_id IN (SELECT default_billing FROM covered))"""


def purge_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge the migrated customers' non-default addresses and return the remaining addresses."""
    run = purge.purge(
        sandbox(spark, sf_dir),
        "purge",
        _load_migrated_customers(spark, sf_dir),
        _RECORD_ONLY,
    )
    remaining = run.table(ADDRESSES).select(
        "entity_id", "parent_id", "street", "telephone"
    )
    return add_membership_flag(remaining, "parent_id", run.table(SCOPE), "covered")


PURGE_ADDRESSES_SQL = f"""
WITH {_PURGED_CTES} SELECT entity_id, parent_id, street, telephone, is_covered AS covered FROM purged
"""


def resume_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume a purge after a simulated partial write and return address counts per customer."""
    database = sandbox(spark, sf_dir)
    interrupted_run = purge.prepare_purge(
        database, "purge", _load_migrated_customers(spark, sf_dir), _RECORD_ONLY
    )
    partial_output = purge.remaining_addresses(interrupted_run).filter(
        F.xxhash64("entity_id") < 0
    )
    snapshot_table(partial_output, interrupted_run.target(ADDRESSES))

    run = purge.resume_purge(Database(spark, database.name), "purge")
    counts = with_address_count(
        run.table(SCOPE), run.table(BACKUP_ADDRESSES), "saved_addresses"
    )
    counts = with_address_count(counts, run.table(purge.DELETED), "deleted_addresses")
    return with_address_count(counts, run.table(ADDRESSES), "remaining_addresses")


RESUME_PURGE_SQL = f"""
WITH {_PURGED_CTES},
counts AS (
    SELECT entity_id, {sql.owned("covered.entity_id")} AS saved,
           {sql.owned("covered.entity_id", "purged")} AS remaining
    FROM covered)
SELECT entity_id, saved AS saved_addresses, saved - remaining AS deleted_addresses,
       remaining AS remaining_addresses
FROM counts
"""


def migrate_without_key_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge, migrate with previously unused keys, roll back the purge and return all addresses."""
    feed, backup, ledger = read_tables(spark, sf_dir, FEED, BACKUP_ADDRESSES, LEDGER)
    database = sandbox(spark, sf_dir)
    purge_run = purge.purge(
        database, "purge", _load_migrated_customers(spark, sf_dir), _RECORD_ONLY
    )

    used_ids = (
        table.select("entity_id")
        for table in (purge_run.table(BACKUP_ADDRESSES), backup)
    )
    start_id = (
        next_unused_id(*used_ids, changes.get_ledger_keys(ledger)).first().next_id
    )
    options = migration.MigrationOptions(on_reject="skip", start=start_id)
    migration.migrate(database, "migration", feed, options)

    rollback_run = rollback.undo(database, "restore", purge_run.run_id)
    final_addresses = rollback_run.table(ADDRESSES).select(
        "entity_id", "parent_id", "street", "telephone"
    )
    restored = rollback_run.table(rollback.RESTORED_ADDRESSES).select(
        "entity_id", F.lit("restored").alias("origin")
    )
    origin = F.coalesce(
        "origin", F.when(F.col("entity_id") >= start_id, "new").otherwise("kept")
    )
    return final_addresses.join(restored, "entity_id", "left").withColumn(
        "origin", origin
    )


MIGRATE_WITHOUT_KEY_REUSE_SQL = f"""
WITH {_PURGED_CTES}, {sql.MIGRATION},
used AS (
    SELECT entity_id FROM customer_address_entity
    UNION SELECT entity_id FROM backup_customer_address_entity
    UNION SELECT address_entity_id FROM new_address_ids)
SELECT entity_id, parent_id, street, telephone,
       if(entity_id IN (SELECT entity_id FROM purged), 'kept', 'restored') AS origin
FROM customer_address_entity
UNION ALL
SELECT (SELECT coalesce(max(entity_id), 0) FROM used) + ledger_id,
       parent_id, street, telephone, 'new'
FROM new
"""


def purge_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge, retaining each customer's billing and shipping defaults. Return the deleted rows."""
    options = purge.PurgeOptions(
        per_customer=True, keep=DEFAULT_ADDRESS_COLUMNS, require_one_address=False
    )
    run = purge.purge(
        sandbox(spark, sf_dir), "purge", read_table(spark, sf_dir, SCOPE), options
    )
    deleted = changes.select_rows(run.table(BACKUP_ADDRESSES), run.table(purge.DELETED))
    billing_defaults = run.input(CUSTOMERS).selectExpr(
        "entity_id parent_id", "default_billing kept_billing"
    )
    return lookup_join(
        deleted, billing_defaults, "parent_id", drawn_from=run.table(purge.DELETED)
    ).select("entity_id", "parent_id", "street", "kept_billing")


PURGE_PER_CUSTOMER_SQL = f"""
SELECT a.entity_id, parent_id, street, default_billing AS kept_billing
FROM customer_address_entity a JOIN customer_entity c ON c.entity_id = parent_id
WHERE {sql.in_scope("parent_id")} AND a.entity_id <> default_billing
    AND a.entity_id IS DISTINCT FROM default_shipping
"""


def publish_if_valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage two purges and publish each only if it leaves exactly one address per target customer.

    ``listed`` targets the full scope. ``sound`` targets only the in-scope customers whose default
    billing address belongs to them.
    """
    customers, addresses, scope = read_tables(
        spark, sf_dir, CUSTOMERS, ADDRESSES, SCOPE
    )
    billing_owner_ids = changes.get_owner_ids(
        changes.find_own_billing_addresses(addresses, customers)
    )
    candidates = {
        "listed": scope,
        "sound": filter_scope(billing_owner_ids, "entity_id", scope),
    }

    def try_purge(customer_ids: DataFrame) -> DataFrame:
        database = sandbox(spark, sf_dir)
        with suppress(ChecksFailedError):
            purge.purge(database, "candidate", customer_ids)
        run = Run.open(database, "candidate")
        return run.table(CHECKS).select(
            F.expr(
                "figures.with_none + figures.with_one + figures.with_many AS covered_ids"
            ),
            row_count(run.table(ADDRESSES)).scalar().alias("staged_rows"),
            F.expr("figures.with_none + figures.with_many AS violations"),
            F.lit(run.finished).alias("published"),
            row_count(database.read(ADDRESSES)).scalar().alias("visible_rows"),
        )

    outcomes = concurrently(
        spark,
        *(partial(try_purge, customer_ids) for customer_ids in candidates.values()),
    )
    return union_with_label("candidate", dict(zip(candidates, outcomes)))


def _candidate_sql(name: str, condition: str) -> str:
    return f"""(
WITH covered AS (SELECT entity_id FROM scope WHERE {condition}),
kept AS (SELECT default_billing FROM customer_entity SEMI JOIN covered USING (entity_id)),
staged AS (
    SELECT * FROM customer_address_entity
    WHERE (parent_id IN (FROM covered) AND entity_id NOT IN (FROM kept)) IS NOT TRUE)
SELECT '{name}' AS candidate, count(*) AS covered_ids, (SELECT count(*) FROM staged) AS staged_rows,
       {sql.count("n <> 1")} AS violations
FROM (SELECT {sql.owned("covered.entity_id", "staged")} AS n FROM covered))"""


PUBLISH_IF_VALID_SQL = f"""
WITH {sql.SCOPE},
self_billed AS (
    SELECT c.entity_id FROM customer_entity c
    JOIN customer_address_entity a ON a.entity_id = default_billing AND parent_id = c.entity_id),
candidates AS ({_candidate_sql("listed", "true")}
    UNION ALL {_candidate_sql("sound", "entity_id IN (FROM self_billed)")})
SELECT *, violations = 0 AS published,
       if(violations = 0, staged_rows, (SELECT count(*) FROM customer_address_entity)) visible_rows
FROM candidates
"""


def purge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry run: report whether each in-scope address would be deleted under each retention rule."""
    return audits.purge_preview(
        *read_tables(spark, sf_dir, ADDRESSES, CUSTOMERS, SCOPE)
    )


PURGE_PREVIEW_SQL = f"""
WITH kept AS (SELECT default_billing FROM customer_entity WHERE {sql.in_scope("entity_id")})
SELECT a.entity_id, parent_id,
       (a.entity_id NOT IN (FROM kept)) IS TRUE AS deleted_as_written,
       (a.entity_id IN (FROM kept)) IS NOT TRUE AS deleted_ignoring_nulls,
       (a.entity_id <> default_billing) IS TRUE AS deleted_per_customer
FROM customer_address_entity a LEFT JOIN customer_entity c ON c.entity_id = parent_id
WHERE {sql.in_scope("parent_id")}
"""


def purge_collateral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry run: find the defaults that purging migrated customers' addresses would leave dangling.

    These are their shipping defaults that differ from billing, and the defaults of customers
    outside the purge scope.
    """
    customers, addresses, scope, ledger = read_tables(
        spark, sf_dir, CUSTOMERS, ADDRESSES, SCOPE, LEDGER
    )
    migrated_customers = changes.find_migrated_customers(customers, scope, ledger)
    addresses_to_delete = changes.find_non_default_addresses(
        addresses, customers, migrated_customers
    )
    return audits.find_defaults_affected_by_purge(customers, addresses_to_delete)


PURGE_COLLATERAL_SQL = f"""
WITH {_PURGED_CTES},
pointers AS (
    SELECT entity_id, unnest(['billing', 'shipping']) AS role,
           unnest([default_billing, default_shipping]) AS address_id
    FROM customer_entity)
SELECT p.*, parent_id AS owner_id
FROM pointers p JOIN customer_address_entity a ON a.entity_id = address_id
WHERE address_id NOT IN (SELECT entity_id FROM purged)
"""


def merge_duplicate_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each customer's addresses and return the removed ones with their survivor IDs."""
    return maintenance.merge_duplicates(sandbox(spark, sf_dir), "merge").table(
        maintenance.CHANGES
    )


MERGE_DUPLICATE_ADDRESSES_SQL = f"""
WITH removed AS (
    SELECT a.entity_id, parent_id, first_value(a.entity_id) OVER (
        PARTITION BY parent_id, {sql.normalize_text("street")}, {sql.normalize_text("city")},
                     {sql.normalize_text("postcode")}
        ORDER BY a.entity_id IS DISTINCT FROM default_billing,
                 a.entity_id IS DISTINCT FROM default_shipping, a.entity_id) AS survivor_id
    FROM customer_address_entity a LEFT JOIN customer_entity c ON c.entity_id = parent_id
    WHERE parent_id IS NOT NULL AND {sql.normalize_text("street")} <> ''
    QUALIFY survivor_id <> a.entity_id)
SELECT *, (SELECT count(*) FROM customer_entity WHERE default_billing = removed.entity_id)
        + (SELECT count(*) FROM customer_entity WHERE default_shipping = removed.entity_id)
          AS defaults_moved
FROM removed
"""


def repair_dangling_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair defaults that reference deleted addresses and return the updated customers."""
    return maintenance.repair_defaults(sandbox(spark, sf_dir), "repair").table(
        maintenance.CHANGES
    )


REPAIR_DANGLING_DEFAULTS_SQL = """
SELECT c.entity_id, c.default_billing AS old_billing, c.default_shipping AS old_shipping,
       if(old_billing IS NULL, NULL, coalesce(b.entity_id, s.entity_id)) AS default_billing,
       if(old_shipping IS NULL, NULL, coalesce(s.entity_id, b.entity_id)) AS default_shipping
FROM customer_entity c
LEFT JOIN customer_address_entity b ON b.entity_id = c.default_billing
LEFT JOIN customer_address_entity s ON s.entity_id = c.default_shipping
WHERE old_billing IS DISTINCT FROM b.entity_id OR old_shipping IS DISTINCT FROM s.entity_id
"""


def _load_migrated_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes.find_migrated_customers(
        *read_tables(spark, sf_dir, CUSTOMERS, SCOPE, LEDGER)
    )
