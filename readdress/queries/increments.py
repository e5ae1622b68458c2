"""Incremental jobs whose writes and transfers scale with the changes rather than table size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from readdress.concurrency import concurrently
from readdress.operators.membership import add_membership_flag
from readdress.operators.patches import explode_patches
from readdress.operators.stacking import union_with_label
from readdress.plans.change_log import verify_log, record_changes, squash_logs
from readdress.plans.exchange import Exchange, reconcile
from readdress.plans.migration import MigrationOptions, migrate
from readdress.plans.ranging import (
    range_report,
    scope_range_stats,
    partition_by_key_range,
)
from readdress.plans.rehearsal import run_round_trip
from readdress.queries import sql
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESS_COLUMNS,
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    FEED,
    BACKUP_ADDRESSES,
    SCOPE,
    SNAPSHOT_TABLES,
)
from readdress.sources.ranges import RangePartitionedTable
from readdress.sources.scratch import new_scratch_path
from readdress.sources.tables import read_table, read_tables

RANGE_WIDTH = 10_000

_COMPARED_COLUMNS = {
    CUSTOMERS: list(DEFAULT_ADDRESS_COLUMNS),
    ADDRESSES: ADDRESS_COLUMNS,
}


def publish_changed_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate, purge and roll back both on range-partitioned tables, and report partition reuse.

    Returns one row per stage, table and key range that is non-empty before or after the stage.
    """
    database = sandbox(spark, sf_dir)
    partition_by_key_range(database, "split", RANGE_WIDTH)
    runs = run_round_trip(database, read_table(spark, sf_dir, FEED))
    reports = concurrently(spark, *(partial(range_report, run) for run in runs))
    return union_with_label(
        "stage", {run.run_id: report for run, report in zip(runs, reports)}
    )


PUBLISH_CHANGED_RANGES_SQL = f"""
WITH {sql.MIGRATION},
tracked AS (
    SELECT '{CUSTOMERS}' AS table_name, c.entity_id, false AS added, false AS purged,
           n.entity_id IS NOT NULL AND (default_billing IS DISTINCT FROM n.entity_id
               OR default_shipping IS DISTINCT FROM n.entity_id) AS migrated
    FROM customer_entity c LEFT JOIN new n ON n.parent_id = c.entity_id
    UNION ALL
    SELECT '{ADDRESSES}', entity_id, false,
           coalesce(parent_id IN (SELECT parent_id FROM new), false), false
    FROM customer_address_entity
    UNION ALL
    SELECT '{ADDRESSES}', entity_id, true, false, true FROM new),
staged AS (
    SELECT 'migrate' AS stage, *, true AS present, migrated AS changed FROM tracked
    UNION ALL SELECT 'purge', *, NOT purged, purged FROM tracked
    UNION ALL SELECT 'undo_purge', *, true, purged FROM tracked
    UNION ALL SELECT 'undo_migration', *, NOT added, migrated FROM tracked)
SELECT stage, table_name, {sql.bucket("entity_id", RANGE_WIDTH)} AS key_range,
       {sql.count("present")} AS row_count, {sql.count("changed")} AS changed_rows,
       changed_rows = 0 AS reused
FROM staged GROUP BY stage, table_name, key_range
"""


def scope_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the addresses by key range and report which partitions a scoped job would scan."""
    addresses, scope = read_tables(spark, sf_dir, ADDRESSES, SCOPE)
    partitioned = RangePartitionedTable.write(
        addresses, RANGE_WIDTH, new_scratch_path(spark, "ranges"), "parent_id"
    )
    return scope_range_stats(partitioned, scope)


SCOPE_RANGES_SQL = f"""
SELECT {sql.bucket("entity_id", RANGE_WIDTH)} AS key_range, count(*) AS row_count,
       bool_or(in_scope) AS opened, {sql.count("in_scope")} AS scope_rows
FROM (SELECT entity_id, {sql.in_scope("parent_id")} AS in_scope FROM customer_address_entity)
GROUP BY key_range
"""


def reconcile_from_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the keys that differ from the backups by exchanging summaries instead of rows.

    Customers are compared on their default address columns, addresses on all columns.
    """
    exchange_dir = new_scratch_path(spark, "exchange")

    def reconcile_table(table: str) -> DataFrame:
        live_and_backup = read_tables(spark, sf_dir, table, SNAPSHOT_TABLES[table])
        return reconcile(
            Exchange(spark, f"{exchange_dir}/{table}"),
            *live_and_backup,
            _COMPARED_COLUMNS[table],
        )

    diffs = concurrently(
        spark, *(partial(reconcile_table, table) for table in _COMPARED_COLUMNS)
    )
    return union_with_label("table_name", dict(zip(_COMPARED_COLUMNS, diffs)))


RECONCILE_FROM_SUMMARIES_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, coalesce(l.entity_id, b.entity_id) AS entity_id,
       l.entity_id IS NOT NULL AS in_live, b.entity_id IS NOT NULL AS in_backup
FROM {table} l FULL JOIN {SNAPSHOT_TABLES[table]} b ON l.entity_id = b.entity_id
WHERE {sql.changed("l", "b", ["entity_id", *columns])} <> ''
""" for table, columns in _COMPARED_COLUMNS.items())


def refresh_remote_backup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the address backup by comparing summaries and transferring only the changed rows.

    Returns the refreshed backup, with a ``shipped`` flag marking the transferred rows.
    """
    live, backup = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES)
    exchange = Exchange(spark, new_scratch_path(spark, "exchange"))
    reconcile(exchange, live, backup)
    transferred_ids = exchange.ship(live).select("entity_id")
    refreshed_backup = exchange.refresh(backup, new_scratch_path(spark, "backup"))
    return add_membership_flag(
        refreshed_backup, "entity_id", transferred_ids, "shipped"
    )


REFRESH_REMOTE_BACKUP_SQL = f"""
SELECT l.*, {sql.changed("l", "b", ADDRESS_COLUMNS)} <> '' AS shipped
FROM customer_address_entity l
LEFT JOIN backup_customer_address_entity b ON l.entity_id = b.entity_id
"""


def replay_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log address changes since the backup and verify the log by forward and reverse replay.

    Returns one row per address and changed column.
    """
    tables = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES)
    log_dir = new_scratch_path(spark, "change_log")
    change_log = record_changes(*tables, log_dir)
    verify_log(change_log, *tables, log_dir)
    return explode_patches(change_log)


def _cast_to_text_sql(column: str) -> str:
    is_timestamp = column.endswith("_at")
    return (
        f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"
        if is_timestamp
        else f"{column}::VARCHAR"
    )


def _changed_cells_sql(live_table: str, backup_table: str) -> str:
    cell_exprs = (
        f"['{c}', {_cast_to_text_sql(f'b.{c}')}, {_cast_to_text_sql(f'l.{c}')}]"
        for c in ADDRESS_COLUMNS
    )
    return f"""
SELECT entity_id, cell[1] AS column_name, action, cell[2] AS old_value, cell[3] AS new_value
FROM (
    SELECT coalesce(l.entity_id, b.entity_id) AS entity_id, unnest([{", ".join(cell_exprs)}]) AS cell,
           if(b.entity_id IS NULL, 'insert', if(l.entity_id IS NULL, 'delete', 'update')) AS action
    FROM {live_table} l FULL JOIN {backup_table} b ON l.entity_id = b.entity_id)
WHERE old_value IS DISTINCT FROM new_value
"""


REPLAY_CHANGE_LOG_SQL = _changed_cells_sql(ADDRESSES, BACKUP_ADDRESSES)


def squash_change_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate in replace mode and merge the run's change log with the log since the backup.

    Returns the net column-level changes from the backup to the migrated addresses.
    """
    live, backup, feed = read_tables(spark, sf_dir, ADDRESSES, BACKUP_ADDRESSES, FEED)
    log_dir = new_scratch_path(spark, "logs")
    options = MigrationOptions(on_reject="skip", replace=True)
    previous_log, run = concurrently(
        spark,
        partial(record_changes, live, backup, f"{log_dir}/earlier"),
        partial(migrate, sandbox(spark, sf_dir), "replace", feed, options),
    )
    latest_log = record_changes(run.output(ADDRESSES), live, f"{log_dir}/latest")
    return explode_patches(squash_logs([previous_log, latest_log], f"{log_dir}/both"))


SQUASH_CHANGE_LOGS_SQL = f"""
WITH {sql.MIGRATION},
replaced AS (
    SELECT * FROM customer_address_entity ANTI JOIN new USING (parent_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (ledger_id, src_order) FROM new)
{_changed_cells_sql("replaced", BACKUP_ADDRESSES)}"""
