"""Create table snapshots and validate them against their sources before use."""

from functools import partial

from pyspark.sql import DataFrame, Observation

from readdress.concurrency import concurrently
from readdress.operators.changes import get_keys_in_scope
from readdress.operators.checks import (
    checksums_match,
    content_totals,
    counts_match,
    rows_match,
    totals_match_backup,
)
from readdress.operators.membership import filter_scope
from readdress.plans.publishing import require_checks
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SNAPSHOT_TABLES,
)
from readdress.sources.catalog import Database, Run

SNAPSHOT_CHECKS = "snapshot_checks"


def take_snapshots(run: Run, *tables: str) -> None:
    """Snapshot the run's input ``tables``; fail unless row counts and content hashes match.

    A snapshot of a range-partitioned table references its existing folders, so no rows are copied.
    """
    partitioned_tables = {
        table: partitioned
        for table in tables
        if (partitioned := run.ranged_input(table))
    }
    run.store_all(
        {
            SNAPSHOT_TABLES[table]: partitioned
            for table, partitioned in partitioned_tables.items()
        }
    )
    if tables_to_copy := [table for table in tables if table not in partitioned_tables]:
        checks = concurrently(
            run.spark,
            *(partial(_snapshot_and_check, run, table) for table in tables_to_copy),
        )
        require_checks(run, dict(zip(tables_to_copy, checks)), SNAPSHOT_CHECKS)


def backup_tables(
    database: Database, run_id: str, scope: DataFrame | None = None
) -> Run:
    """Snapshot both tables, optionally filtered to ``scope``, and validate them row by row."""
    run = Run.start(database, run_id, "backup")
    customers, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    scoped_addresses, scoped_keys = addresses, None
    if scope is not None:
        customers = filter_scope(customers, "entity_id", scope)
        scoped_addresses = filter_scope(addresses, "parent_id", scope)
        scoped_keys = get_keys_in_scope(addresses, scope)
    backup_customers, backup_addresses = run.store_all(
        {BACKUP_CUSTOMERS: customers, BACKUP_ADDRESSES: scoped_addresses}
    )
    checks = {
        CUSTOMERS: rows_match(customers, backup_customers),
        ADDRESSES: rows_match(addresses, backup_addresses, only=scoped_keys),
        "checksums_match": checksums_match(customers, backup_customers),
    }
    require_checks(run, checks, SNAPSHOT_CHECKS)
    run.finish()
    return run


def _snapshot_and_check(run: Run, table: str) -> DataFrame:
    """Write one snapshot and return its check. Source totals are collected during the write."""
    source = run.input(table)
    snapshot_name = SNAPSHOT_TABLES[table]
    if run.has(snapshot_name):
        return counts_match(source, run.table(snapshot_name))
    observation = Observation()
    snapshot = run.store(
        snapshot_name, source.observe(observation, *content_totals(source.columns))
    )
    totals = run.spark.sql("SELECT :rows AS rows, :hashes AS hashes", observation.get)
    return totals_match_backup(totals, snapshot)
