"""Verify or roll back a migration and purge that ran externally and have no local journal.

Only the run's artifacts are required: two backups, a ledger and a saved id list.
These are never modified.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.errors import BadInput
from readdress.operators import changes, checks
from readdress.operators.counts import row_count
from readdress.operators.diff import diff_rows
from readdress.plans import rollback
from readdress.plans.publishing import record_checks
from readdress.plans.verification import (
    migration_checks,
    store_incorrect_defaults,
    verify_migration,
)
from readdress.schema import ADDRESSES, CUSTOMERS, DEFAULT_ADDRESS_COLUMNS
from readdress.sources.catalog import Database, Run
from readdress.sources.id_lists import read_id_list
from readdress.sources.tables import scan_table, table_exists

STATE_CHECKS = "state_checks"


class ExternalRun(NamedTuple):
    """The artifacts produced by an external run."""

    saved_customers: DataFrame
    saved_addresses: DataFrame
    ledger: DataFrame
    scope: DataFrame


def open_external_run(
    spark: SparkSession,
    backup_customers: str,
    backup_addresses: str,
    ledger: str,
    id_list: str,
) -> ExternalRun:
    """Load three catalog tables or Parquet paths and the id list; raise if any table is missing."""
    table_names = (backup_customers, backup_addresses, ledger)
    if missing_tables := [
        name for name in table_names if not table_exists(spark, name)
    ]:
        raise BadInput(f"these tables do not exist: {', '.join(missing_tables)}")
    return ExternalRun(
        *(scan_table(spark, name) for name in table_names), read_id_list(spark, id_list)
    )


def check_external_run(
    database: Database, run_id: str, external_run: ExternalRun
) -> Run:
    """Check the live tables and record how much of the external run is applied or rolled back."""
    _, backup_addresses, ledger, scope = external_run
    run = verify_migration(database, run_id, backup_addresses, ledger, scope)
    _record_state(run, external_run)
    return run


def undo_external_run(
    database: Database, run_id: str, external_run: ExternalRun, *, enforce: bool = False
) -> tuple[Run, Run]:
    """Roll back the external purge (as run ``<run_id>_purge``), then the migration.

    Each rollback writes its tables and records the resulting state. ``enforce`` applies only to the
    migration rollback, because row counts cannot match until the migrated addresses are removed.
    """
    database.require_unused(run_id)
    backup_addresses = external_run.saved_addresses
    scope = external_run.scope
    purge_rollback = rollback.rollback_purge(
        database, f"{run_id}_purge", backup_addresses, scope
    )
    _record_state(purge_rollback, external_run)
    migration_rollback = rollback.rollback_migration(
        database, run_id, *external_run, enforce=enforce
    )
    _record_state(migration_rollback, external_run)
    return purge_rollback, migration_rollback


def get_state_counts(run: Run) -> DataFrame:
    """Return one row with the counts recorded by a check or rollback of an external run."""
    metric_sources = {
        "scope_ids": ("addresses_restored", "scope_ids"),
        "address_rows": ("counts_match", "live_rows"),
        "ledger_addresses": ("ledger_addresses_removed", "violations"),
        "incorrect_defaults": ("default_addresses", "strict_offenders"),
        "changed_defaults": ("defaults_restored", "violations"),
        "count_mismatches": ("addresses_restored", "strict_violations"),
    }
    return run.table(STATE_CHECKS).agg(
        *(
            F.max(F.when(F.col("check_name") == check, F.col("figures")[metric])).alias(
                name
            )
            for name, (check, metric) in metric_sources.items()
        )
    )


def _record_state(run: Run, external_run: ExternalRun) -> None:
    backup_customers, backup_addresses, ledger, scope = external_run
    customers, addresses = map(run.output, (CUSTOMERS, ADDRESSES))
    incorrect_defaults = store_incorrect_defaults(run, customers, ledger, scope)
    ledger_addresses = changes.select_rows(
        addresses, changes.get_ledger_keys(ledger).distinct()
    )
    defaults_diff = diff_rows(
        customers.select("entity_id", *DEFAULT_ADDRESS_COLUMNS), backup_customers
    )
    restore_check = checks.addresses_restored(addresses, backup_addresses, scope)
    rollback_checks = {
        "ledger_addresses_removed": checks.no_violations(ledger_addresses),
        "defaults_restored": checks.no_violations(
            defaults_diff.filter("change = 'changed'")
        ),
        "addresses_restored": restore_check.withColumn(
            "scope_ids", row_count(scope).scalar()
        ),
        "counts_match": checks.counts_match(addresses, backup_addresses),
    }
    applied_checks = migration_checks(
        incorrect_defaults, addresses, backup_addresses, ledger
    )
    record_checks(run, applied_checks | rollback_checks, STATE_CHECKS)
