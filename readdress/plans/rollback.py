"""Roll back a migration or a purge using its snapshots, ledger and scope.

Only the target run's changes are reverted; unrelated later changes are preserved. Such changes
cause the checks against the snapshots to fail, so by default checks are recorded but not enforced.
"""

from functools import partial

from pyspark.sql import DataFrame

from readdress.concurrency import concurrently
from readdress.errors import RunConflict
from readdress.operators import changes, checks
from readdress.operators.keys import next_id
from readdress.plans import backlog, migration, purge, ranging
from readdress.plans.publishing import publish_if_valid, record_checks
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    LEDGER,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
)
from readdress.sources.catalog import Database, Run

MIGRATION_JOB = "migration_rollback"
PURGE_JOB = "purge_rollback"

_SCOPED_JOBS = (migration.JOB, backlog.JOB, purge.JOB)

INITIAL_CHECKS = "first_checks"
RESTORED_ADDRESSES = "restored_addresses"
NEXT_KEY = "next_address_key"


def rollback_migration(
    database: Database,
    run_id: str,
    backup_customers: DataFrame,
    backup_addresses: DataFrame,
    ledger: DataFrame,
    scope: DataFrame,
    *,
    restore_deleted: bool = False,
    enforce: bool = False,
    undoing: Run | None = None,
) -> Run:
    """Restore in-scope customers' default addresses from backup and delete the ledger's addresses.

    With ``restore_deleted``, missing in-scope addresses are restored first, which reverts a purge
    or a replace-mode migration in the same release. That step's check result is recorded in
    ``first_checks``. With ``enforce``, a failed check on the final tables blocks publishing.
    ``undoing`` is the run that produced the four input tables, if it belongs to this database.
    """
    run = Run.start(database, run_id, MIGRATION_JOB)
    _, addresses = run.inputs(CUSTOMERS, ADDRESSES)
    missing = addresses.limit(0)
    if restore_deleted:
        missing = run.store(
            RESTORED_ADDRESSES,
            changes.find_purged_addresses(addresses, backup_addresses, scope),
        )
        initial_check = checks.addresses_restored(
            addresses.unionByName(missing), backup_addresses, scope
        )
        record_checks(run, {"addresses_restored": initial_check}, INITIAL_CHECKS)

    def revert_addresses(df: DataFrame) -> DataFrame:
        return changes.delete_by_ids(df.unionByName(missing), ledger)

    affected_keys = changes.get_ledger_keys(ledger).union(missing.select("entity_id"))
    revert_defaults = partial(
        changes.restore_defaults, backup=backup_customers, scope=scope
    )
    addresses, customers = concurrently(
        run.spark,
        partial(run.change, ADDRESSES, affected_keys, revert_addresses, undoing),
        partial(run.change, CUSTOMERS, scope, revert_defaults, undoing),
    )
    check_results = {
        "checksums_match": checks.checksums_match(customers, backup_customers),
        "counts_match": _counts_match(run, backup_addresses, undoing),
    }
    if restore_deleted:
        restore_check = checks.addresses_restored(addresses, backup_addresses, scope)
        check_results["addresses_restored"] = restore_check
    publish_if_valid(run, check_results, enforce=enforce)
    return run


def rollback_purge(
    database: Database,
    run_id: str,
    backup_addresses: DataFrame,
    scope: DataFrame,
    *,
    enforce: bool = False,
    undoing: Run | None = None,
) -> Run:
    """Restore missing in-scope addresses with their original keys and record the next available key."""
    run = Run.start(database, run_id, PURGE_JOB)
    max_key_candidates = addresses = run.input(ADDRESSES)
    if ranged_table := run.ranged_input(ADDRESSES):
        if undoing and undoing.ranged_input(ADDRESSES):
            backup_addresses = undoing.input_near(ADDRESSES, "parent_id", scope)
        backup_keys = changes.get_keys_in_scope(backup_addresses, scope)
        max_key_candidates = ranged_table.last_rows()
        addresses = run.input_near(ADDRESSES, "entity_id", backup_keys)
    missing = run.store(
        RESTORED_ADDRESSES,
        changes.find_purged_addresses(addresses, backup_addresses, scope),
    )
    concurrently(
        run.spark,
        partial(
            run.change, ADDRESSES, missing, lambda df: df.unionByName(missing), undoing
        ),
        partial(run.store, NEXT_KEY, next_id(max_key_candidates.unionByName(missing))),
    )
    restored = run.output_near(ADDRESSES, "parent_id", scope)
    check_results = {
        "addresses_restored": checks.addresses_restored(
            restored, backup_addresses, scope
        )
    }
    publish_if_valid(run, check_results, enforce=enforce)
    return run


def undo(
    database: Database, run_id: str, target_run_id: str, *, enforce: bool = False
) -> Run:
    """Roll back the finished run ``target_run_id``. Later dependent runs must be rolled back first.

    A migration or purge is rolled back in the live tables, provided no later run on the same
    customers is still in effect. Any other job is reverted by republishing its input tables,
    provided nothing else has modified the tables since.
    """
    target_run = Run.open(database, target_run_id)
    if not target_run.finished or target_run.new_release == target_run.old_release:
        raise RunConflict(
            f"run {target_run_id} published nothing, so there is nothing to undo"
        )
    # A rollback frees the migration's keys, so a second one would delete any rows that reused them.
    if target_run.undone_by:
        raise RunConflict(
            f"run {target_run_id} was already undone by {target_run.undone_by}"
        )

    if target_run.job in _SCOPED_JOBS:
        if dependent_ids := [
            run.run_id
            for run in target_run.later_runs()
            if _depends_on(run, target_run)
        ]:
            raise RunConflict(f"undo {', '.join(dependent_ids)} before {target_run_id}")

    if target_run.job == purge.JOB:
        backup_addresses = target_run.table(BACKUP_ADDRESSES)
        scope = target_run.table(SCOPE)
        run = rollback_purge(
            database,
            run_id,
            backup_addresses,
            scope,
            enforce=enforce,
            undoing=target_run,
        )
    elif target_run.job in (migration.JOB, backlog.JOB):
        rollback_inputs = map(
            target_run.table, (BACKUP_CUSTOMERS, BACKUP_ADDRESSES, LEDGER, SCOPE)
        )
        replace_mode = target_run.settings.get("replace", False)
        run = rollback_migration(
            database,
            run_id,
            *rollback_inputs,
            restore_deleted=replace_mode,
            enforce=enforce,
            undoing=target_run,
        )
    else:
        run = Run.start(database, run_id, "reversal")
        database.switch(target_run.new_release, target_run.old_release)
        run.finish()
    target_run.mark_undone(run)
    return run


def _counts_match(
    run: Run, backup_addresses: DataFrame, undoing: Run | None
) -> DataFrame:
    """Compare address counts with the backup, reading only metadata if both are range-partitioned."""
    versions = run.ranged_versions(ADDRESSES)
    if versions and undoing and (ranged_backup := undoing.ranged_input(ADDRESSES)):
        return checks.compare_totals(versions[0].totals(), ranged_backup.totals())
    return checks.counts_match(run.table(ADDRESSES), backup_addresses)


def _depends_on(later: Run, earlier: Run) -> bool:
    """Return whether rolling back ``earlier`` would conflict with the changes made by ``later``."""
    if later.undone_by or later.job in (MIGRATION_JOB, PURGE_JOB, ranging.JOB):
        return False
    if later.job not in _SCOPED_JOBS:
        return True
    if earlier.job == purge.JOB and later.job != purge.JOB:
        # Purged addresses can be restored alongside new ones unless their keys have been reused.
        inserted = later.table(migration.NEW_ADDRESSES)
        deleted = earlier.table(purge.DELETED)
        if not changes.select_rows(deleted, inserted).isEmpty():
            return True
        if not later.settings.get("replace"):
            return False
    return not changes.select_rows(later.table(SCOPE), earlier.table(SCOPE)).isEmpty()
