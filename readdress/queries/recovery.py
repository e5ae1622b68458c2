"""Queries for backing up tables and rolling back changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.operators import audits
from readdress.operators.counts import with_address_count
from readdress.operators.membership import filter_scope, add_membership_flag
from readdress.operators.stacking import union_with_label
from readdress.plans import backup, maintenance, rehearsal, rollback
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESS_COLUMNS,
    ADDRESSES,
    CONTACT_COLUMNS,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    FEED,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
)
from readdress.sources.tables import read_table, read_tables

_EARLIER_RUN_TABLES = (BACKUP_CUSTOMERS, BACKUP_ADDRESSES, LEDGER, SCOPE)


def backup_and_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the customer and address tables and compare each snapshot with its source."""
    report = backup.backup_tables(sandbox(spark, sf_dir), "backup").table(
        backup.SNAPSHOT_CHECKS
    )
    return report.filter(F.col("check_name").isin(CUSTOMERS, ADDRESSES)).selectExpr(
        "check_name AS table_name",
        "figures.live_rows AS source_rows",
        "figures.backup_rows AS snapshot_rows",
        "figures.backup_max_key AS max_key",
        "figures.backup_null_values AS null_values",
        "figures.differing_rows AS differing_rows",
        "plain_verdict AS counts_match",
        "strict_verdict AS rows_match",
    )


BACKUP_AND_VERIFY_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) AS snapshot_rows,
       max(entity_id) AS max_key, coalesce(sum(gaps), 0)::BIGINT AS null_values,
       0::BIGINT AS differing_rows, 'True' AS counts_match, 'True' AS rows_match
FROM (SELECT entity_id, {" + ".join(f"({c} IS NULL)::INT" for c in columns)} gaps FROM {table})"""
    for table, columns in [
        (CUSTOMERS, CONTACT_COLUMNS + DEFAULT_ADDRESS_COLUMNS),
        (ADDRESSES, ADDRESS_COLUMNS),
    ]
)


def backup_scope_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot only in-scope customers and their addresses, and return the address backup."""
    run = backup.backup_tables(
        sandbox(spark, sf_dir), "backup", read_table(spark, sf_dir, SCOPE)
    )
    return run.table(BACKUP_ADDRESSES)


BACKUP_SCOPE_ONLY_SQL = (
    f"SELECT * FROM customer_address_entity WHERE {sql.in_scope('parent_id')}"
)


def rollback_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the previous migration and return customers with their remaining address counts."""
    backup_customers, _, _, scope = previous_run_tables = read_tables(
        spark, sf_dir, *_EARLIER_RUN_TABLES
    )
    run = rollback.rollback_migration(
        sandbox(spark, sf_dir), "rollback", *previous_run_tables
    )
    customers = run.table(CUSTOMERS).select(
        "entity_id", "phone_number", *DEFAULT_ADDRESS_COLUMNS
    )
    restored_ids = filter_scope(
        backup_customers.select("entity_id"), "entity_id", scope
    )
    flagged_customers = add_membership_flag(
        customers, "entity_id", restored_ids, "restored"
    )
    return with_address_count(flagged_customers, run.table(ADDRESSES), "address_count")


ROLLBACK_MIGRATION_SQL = f"""
WITH {sql.ROLLED_BACK},
remaining AS (SELECT * FROM customer_address_entity WHERE NOT {sql.logged("entity_id")})
SELECT entity_id, phone_number, default_billing, default_shipping, was_saved AS restored,
       {sql.owned("c.entity_id", "remaining")} AS address_count
FROM rolled_back c
"""


def rollback_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the previous purge and return addresses with a restored flag and the next ID."""
    backup_addresses, scope = read_tables(spark, sf_dir, BACKUP_ADDRESSES, SCOPE)
    run = rollback.rollback_purge(
        sandbox(spark, sf_dir), "rollback", backup_addresses, scope
    )
    addresses_by_flag = {
        False: run.input(ADDRESSES),
        True: run.table(rollback.RESTORED_ADDRESSES),
    }
    next_id = run.table(rollback.NEXT_KEY).scalar().alias("next_id")
    return union_with_label("restored", addresses_by_flag).select(
        *backup_addresses.columns, "restored", next_id
    )


ROLLBACK_PURGE_SQL = f"""
WITH {sql.RESTORED}
SELECT * RENAME (was_missing AS restored), max(entity_id) OVER () + 1 AS next_id FROM restored
"""


def undo_purge_and_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back the previous purge, then its migration, and return in-scope customers' state."""
    _, backup_addresses, _, scope = previous_run_tables = read_tables(
        spark, sf_dir, *_EARLIER_RUN_TABLES
    )
    database = sandbox(spark, sf_dir)
    run = rollback.rollback_migration(
        database, "undo", *previous_run_tables, restore_deleted=True
    )
    addresses = run.table(ADDRESSES)
    customers = filter_scope(
        run.table(CUSTOMERS).select("entity_id", *DEFAULT_ADDRESS_COLUMNS),
        "entity_id",
        scope,
    )
    customers = with_address_count(customers, addresses, "address_count")
    customers = with_address_count(customers, backup_addresses, "saved_count")
    return audits.flag_existing_defaults(
        customers, addresses, drawn_from=run.table(CUSTOMERS)
    )


UNDO_PURGE_AND_MIGRATION_SQL = f"""
WITH {sql.ROLLED_BACK}, {sql.RESTORED},
remaining AS (SELECT * FROM restored WHERE NOT {sql.logged("entity_id")})
SELECT entity_id, default_billing, default_shipping,
       {sql.owned("c.entity_id", "remaining")} AS address_count,
       {sql.owned("c.entity_id", BACKUP_ADDRESSES)} AS saved_count,
       if(default_billing IS NULL, NULL, default_billing IN (SELECT entity_id FROM remaining))
           AS billing_exists,
       if(default_shipping IS NULL, NULL, default_shipping IN (SELECT entity_id FROM remaining))
           AS shipping_exists
FROM rolled_back c WHERE {sql.in_scope("entity_id")}
"""


def reset_scope_to_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reset in-scope addresses to match the backup and return the inserts, updates and deletes."""
    backup_addresses, scope = read_tables(spark, sf_dir, BACKUP_ADDRESSES, SCOPE)
    run = maintenance.reset_scope(
        sandbox(spark, sf_dir), "reset", backup_addresses, scope
    )
    changes = run.table(maintenance.CHANGES)
    return changes.select("entity_id", "action", "parent_id", "street", "updated_at")


RESET_SCOPE_TO_BACKUP_SQL = f"""
SELECT coalesce(b.entity_id, a.entity_id) AS entity_id,
       if(a.entity_id IS NULL, 'insert', if(b.entity_id IS NULL, 'delete', 'update')) AS action,
       if(b.entity_id IS NULL, a.parent_id, b.parent_id) AS parent_id,
       if(b.entity_id IS NULL, a.street, b.street) AS street,
       if(b.entity_id IS NULL, a.updated_at, b.updated_at) AS updated_at
FROM customer_address_entity a
FULL JOIN backup_customer_address_entity b ON a.entity_id = b.entity_id
WHERE ({sql.in_scope("a.parent_id")} OR {sql.in_scope("b.parent_id")})
    AND {sql.changed("a", "b", ADDRESS_COLUMNS)} <> ''
"""


def rollback_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return default address references that a rollback would overwrite or leave dangling."""
    tables = read_tables(
        spark, sf_dir, CUSTOMERS, ADDRESSES, BACKUP_CUSTOMERS, LEDGER, SCOPE
    )
    return audits.rollback_conflicts(*tables)


ROLLBACK_CONFLICTS_SQL = f"""
WITH {sql.ROLLED_BACK},
remaining AS (SELECT entity_id FROM customer_address_entity WHERE NOT {sql.logged("entity_id")}),
pointers AS (
    SELECT entity_id, unnest(['billing', 'shipping']) AS role,
           unnest([c.default_billing, c.default_shipping]) AS value_now,
           unnest([r.default_billing, r.default_shipping]) AS value_after
    FROM customer_entity c JOIN rolled_back r USING (entity_id)),
judged AS (
    SELECT *, value_now IS NOT NULL AND NOT {sql.logged("value_now")}
                  AND value_now IS DISTINCT FROM value_after AS overwrites_choice,
           value_after IS NOT NULL AND value_after NOT IN (FROM remaining) AS left_dangling
    FROM pointers)
SELECT * FROM judged WHERE overwrites_choice OR left_dangling
"""


def rehearse_full_runbook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate, purge and roll back both, comparing each stage's tables with the input tables."""
    return rehearsal.rehearse(sandbox(spark, sf_dir), read_table(spark, sf_dir, FEED))


REHEARSE_FULL_RUNBOOK_SQL = f"""
WITH {sql.MIGRATION},
facts AS (
    SELECT count(*) AS given, (SELECT count(*) FROM new) AS added,
           {sql.count("parent_id IN (SELECT parent_id FROM new)")} AS purged,
           (SELECT count(*) FROM new JOIN customer_entity c ON c.entity_id = new.parent_id
            WHERE default_billing IS DISTINCT FROM new.entity_id
               OR default_shipping IS DISTINCT FROM new.entity_id) AS repointed,
           coalesce(max(entity_id), 0) AS highest
    FROM customer_address_entity),
stages AS (
    SELECT *, unnest(['migrate', 'purge', 'undo_purge', 'undo_migration']) AS stage FROM facts)
SELECT stage,
       given + if(stage = 'undo_migration', 0, added) - if(stage = 'purge', purged, 0) address_rows,
       if(stage = 'undo_migration', 0, added) AS addresses_added,
       if(stage = 'purge', purged, 0) AS addresses_missing,
       if(stage = 'undo_migration', 0, repointed) AS customers_changed,
       highest + addresses_added + 1 AS next_id
FROM stages
"""
