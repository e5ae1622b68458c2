"""Dry-run the full migration and its rollback in a sandbox before the production run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.operators.checks import rows_match
from readdress.operators.counts import row_count
from readdress.operators.diff import diff_rows, pair_rows
from readdress.operators.stacking import union_with_label
from readdress.plans.migration import SKIP_REJECTS, migrate
from readdress.plans.publishing import require_checks
from readdress.plans.purge import purge
from readdress.plans.rollback import undo
from readdress.schema import ADDRESSES, CUSTOMERS, SCOPE
from readdress.sources.catalog import Database, Run, drop_run_tables


def rehearse(sandbox: Database, feed: DataFrame) -> DataFrame:
    """Migrate, purge and roll back both in ``sandbox``; summarize each stage's diff from the baseline.

    Raises ``ChecksFailedError`` unless every stage passes its strict checks and the final state
    matches the initial state row for row. The ledger and the snapshots are dropped at the end.
    Each stage is published, so use a ``Database.sandbox`` rather than the live database.
    """
    runs = run_round_trip(sandbox, feed)
    for run in runs[:2]:
        drop_run_tables(run)
    baseline = runs[0].inputs(CUSTOMERS, ADDRESSES)
    states = {
        run.run_id: (run.output(CUSTOMERS), run.output(ADDRESSES)) for run in runs
    }
    return union_with_label(
        "stage", {stage: _drift(*state, *baseline) for stage, state in states.items()}
    )


def run_round_trip(sandbox: Database, feed: DataFrame) -> list[Run]:
    """Run all four stages, verify that the initial state is restored exactly, and return the runs."""
    migration_run = migrate(sandbox, "migrate", feed, SKIP_REJECTS)
    purge_run = purge(sandbox, "purge", migration_run.table(SCOPE))
    undo_purge_run = undo(sandbox, "undo_purge", purge_run.run_id, enforce=True)
    final_run = undo(sandbox, "undo_migration", migration_run.run_id, enforce=True)
    round_trip_checks = {
        name: rows_match(final_run.table(name), migration_run.input(name))
        for name in (CUSTOMERS, ADDRESSES)
    }
    require_checks(final_run, round_trip_checks, "final_checks")
    return [migration_run, purge_run, undo_purge_run, final_run]


def _drift(
    customers: DataFrame,
    addresses: DataFrame,
    old_customers: DataFrame,
    old_addresses: DataFrame,
) -> DataFrame:
    address_stats = pair_rows(addresses.select("entity_id"), old_addresses).agg(
        F.count("live").alias("address_rows"),
        F.count_if(F.isnull("saved")).alias("addresses_added"),
        F.count_if(F.isnull("live")).alias("addresses_missing"),
        (F.zeroifnull(F.max("live.entity_id")) + 1).alias("next_id"),
    )
    changed_count = (
        row_count(diff_rows(customers, old_customers))
        .scalar()
        .alias("customers_changed")
    )
    return address_stats.select(
        "address_rows", "addresses_added", "addresses_missing", changed_count, "next_id"
    )
