"""End-to-end job tests covering persisted outputs, published tables, resume and rollback."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from readdress.errors import ChecksFailedError, FeedRejectedError, RunConflict
from readdress.operators import audits, changes, diff, duplicates
from readdress.plans import backup, maintenance, migration, rehearsal, rollback
from readdress.plans.migration import SKIP_REJECTS, MigrationOptions
from readdress.plans.publishing import CHECKS
from readdress.queries.inputs import sandbox
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    DEFAULT_ADDRESS_COLUMNS,
    FEED,
    LEDGER,
    LEDGER_SCHEMA,
    BACKUP_ADDRESSES,
    BACKUP_CUSTOMERS,
    SCOPE,
    SUPPLIED_COLUMNS,
)
from readdress.sources import catalog
from readdress.sources.catalog import Database, Run, drop_run_tables
from readdress.sources.tables import read_table, read_tables, snapshot_table
from tests.support import to_row_multiset, frame, ids, keys, rows

EXPECTED_NEW_ADDRESSES = [
    (16, 2, 'Calle "Sur"; 5', "Córdoba", "0500", "AR", "Bruno", "Núñez", "15-2"),
    (17, 1, "Av. Norte 1", "Rosario", None, "AR", "Ana", "D'Angelo", "011-1"),
    (18, 5, " Calle 5 ", "null", None, "AR", "Eva", "Sosa", "011-5"),
]
EXPECTED_NEW_DEFAULTS = [
    (1, 17, 17),
    (2, 16, 16),
    (3, None, None),
    (4, 14, 14),
    (5, 18, 18),
]


def state(database):
    return [to_row_multiset(table) for table in database.read_all(CUSTOMERS, ADDRESSES)]


def assert_migrated(database):
    customers, addresses = database.read_all(CUSTOMERS, ADDRESSES)
    assert (
        rows(addresses.filter("entity_id > 15"), "entity_id", *SUPPLIED_COLUMNS)
        == EXPECTED_NEW_ADDRESSES
    )
    assert (
        rows(customers, "entity_id", *DEFAULT_ADDRESS_COLUMNS) == EXPECTED_NEW_DEFAULTS
    )


def patch_table_write(monkeypatch, table_name, transform):
    """Apply ``transform`` to any DataFrame that a run writes to ``table_name``."""

    def write_snapshot(df, target, *layout):
        return snapshot_table(
            transform(df) if f".{table_name}__" in target else df, target, *layout
        )

    monkeypatch.setattr(catalog, "snapshot_table", write_snapshot)


def failing(df):
    """Add a filter that raises at execution time to simulate a failed write task."""
    return df.filter(F.raise_error("the disk is full").isNull())


def test_migration_persists_audit_and_rollback_tables(
    database, feed, customers, addresses
):
    run = migration.migrate(database, "june", feed, SKIP_REJECTS)

    assert_migrated(database)
    assert to_row_multiset(
        database.read(ADDRESSES).filter("entity_id <= 15")
    ) == to_row_multiset(addresses)
    assert to_row_multiset(
        database.read(CUSTOMERS).drop(*DEFAULT_ADDRESS_COLUMNS)
    ) == to_row_multiset(customers.drop(*DEFAULT_ADDRESS_COLUMNS))
    assert rows(run.table(LEDGER)) == [(1, 16), (2, 17), (3, 18)]
    assert keys(run.table(migration.FOUND_CUSTOMERS)) == [1, 2, 3, 5]
    assert keys(run.table(SCOPE)) == [1, 2, 5]
    assert rows(
        migration.rejected_rows(run), "src_order", "buyer_phone", "outcome"
    ) == [
        (3, "15-9", "duplicate"),
        (4, "", "missing_required"),
        (5, "15-3", "duplicate"),
        (6, "15-99", "unknown_customer"),
        (8, "15-0", "bad_key"),
    ]
    assert to_row_multiset(run.table(BACKUP_CUSTOMERS)) == to_row_multiset(customers)
    assert to_row_multiset(run.table(BACKUP_ADDRESSES)) == to_row_multiset(addresses)

    drop_run_tables(run)
    with pytest.raises(RunConflict, match="cleaned up"):
        rollback.undo(database, "too_late", "june")


def test_strict_migration_reports_reject_counts_and_writes_nothing(
    spark, database, feed
):
    with pytest.raises(FeedRejectedError) as exc_info:
        migration.migrate(database, "june", feed)
    assert (exc_info.value.bad_key, exc_info.value.missing_required) == (1, 1)
    assert [table.name for table in spark.catalog.listTables(database.name)] == [
        "release"
    ]


@pytest.mark.parametrize(
    ("table", "damage", "check"),
    [
        (
            BACKUP_ADDRESSES,
            lambda df: df.withColumn("street", F.upper("street")),
            ADDRESSES,
        ),
        (ADDRESSES, lambda df: df.filter("entity_id != 13"), "new_addresses_added"),
        (
            CUSTOMERS,
            lambda df: df.replace(17, None, "default_shipping"),
            "default_addresses",
        ),
    ],
)
def test_migration_aborts_on_corrupted_table(
    database, feed, monkeypatch, table, damage, check
):
    before = database.release()
    patch_table_write(monkeypatch, table, damage)
    with pytest.raises(ChecksFailedError) as exc_info:
        migration.migrate(database, "june", feed, SKIP_REJECTS)
    assert exc_info.value.failed == [check]
    assert database.release() == before


def test_migration_resumes_after_consecutive_stage_failures(
    spark, database, feed, monkeypatch
):
    before = database.release()
    patch_table_write(monkeypatch, migration.FEED_OUTCOMES, failing)
    with pytest.raises(SparkRuntimeException):
        migration.migrate(database, "june", feed, SKIP_REJECTS)
    with pytest.raises(RunConflict, match="pass the feed again"):
        migration.resume_migration(database, "june")

    patch_table_write(monkeypatch, LEDGER, failing)
    with pytest.raises(SparkRuntimeException):
        migration.resume_migration(database, "june", feed)
    assert database.release() == before
    finished_stages = Run.open(database, "june").tables()
    assert ADDRESSES in finished_stages and LEDGER not in finished_stages

    monkeypatch.undo()
    run = migration.resume_migration(
        Database(spark.newSession(), database.name), "june"
    )
    assert finished_stages.items() < run.tables().items()
    assert_migrated(database)


def test_rollback_of_replace_migration_restores_deleted_addresses(database, feed):
    before = state(database)
    run = migration.migrate(
        database, "june", feed, MigrationOptions("UY", "skip", replace=True)
    )
    remaining = rows(database.read(ADDRESSES), "entity_id", "country_id")
    assert remaining == [
        (13, None),
        (14, None),
        (15, None),
        (16, "UY"),
        (17, "UY"),
        (18, "UY"),
    ]

    rollback.undo(database, "undo", "june", enforce=True)
    assert state(database) == before
    rollback_inputs = map(
        run.table, (BACKUP_CUSTOMERS, BACKUP_ADDRESSES, LEDGER, SCOPE)
    )
    rollback.rollback_migration(
        database, "repeat", *rollback_inputs, restore_deleted=True, enforce=True
    )
    assert state(database) == before

    drop_run_tables(run)
    with pytest.raises(RunConflict, match="already undone"):
        rollback.undo(database, "undo_again", "june")


def test_upsert_feed_is_idempotent(spark, awkward_tables):
    database = sandbox(spark, awkward_tables)
    feed = read_table(spark, awkward_tables, FEED)
    first_run = maintenance.upsert_feed(database, "first", feed)
    changes_df = first_run.table(maintenance.CHANGES)
    after_first_run = state(database)
    assert {"inserted", "updated"} <= set(keys(changes_df, "action"))
    assert keys(first_run.table(LEDGER), "address_entity_id") == keys(
        changes_df.filter("action='inserted'")
    )
    defaults = to_row_multiset(
        database.read(CUSTOMERS), "entity_id", *DEFAULT_ADDRESS_COLUMNS
    )
    assert to_row_multiset(changes.build_defaults(changes_df)) <= defaults

    second_run = maintenance.upsert_feed(database, "second", feed)
    assert set(keys(second_run.table(maintenance.CHANGES), "action")) == {"unchanged"}
    assert state(database) == after_first_run


def test_merge_remaps_defaults_to_survivors_and_removes_duplicates(
    spark, awkward_tables
):
    database = sandbox(spark, awkward_tables)
    run = maintenance.merge_duplicates(database, "merge")
    survivor_by_id = dict(
        rows(run.table(maintenance.CHANGES), "entity_id", "survivor_id")
    )
    customers, addresses = database.read_all(CUSTOMERS, ADDRESSES)

    original = rows(run.input(CUSTOMERS), "entity_id", *DEFAULT_ADDRESS_COLUMNS)
    expected = [
        (id_, *(survivor_by_id.get(key, key) for key in defaults))
        for id_, *defaults in original
    ]
    assert (
        rows(customers, "entity_id", *DEFAULT_ADDRESS_COLUMNS) == expected != original
    )
    assert set(keys(addresses)) == set(keys(run.input(ADDRESSES))) - set(survivor_by_id)
    assert duplicates.find_duplicate_addresses(addresses, customers).isEmpty()


def test_reset_changes_only_planned_rows_and_leaves_no_diff(spark, awkward_tables):
    database = sandbox(spark, awkward_tables)
    backup_df, scope = read_tables(spark, awkward_tables, BACKUP_ADDRESSES, SCOPE)
    run = maintenance.reset_scope(database, "reset", backup_df, scope)
    plan = run.table(maintenance.CHANGES)
    addresses = database.read(ADDRESSES)
    assert set(keys(plan, "action")) == {"insert", "update", "delete"}
    assert keys(diff.diff_rows(addresses, run.input(ADDRESSES))) == keys(plan)
    assert diff.plan_reset(addresses, backup_df, scope).isEmpty()


def test_repair_fixes_dangling_default_references(spark, awkward_tables):
    database = sandbox(spark, awkward_tables)
    run = maintenance.repair_defaults(database, "repair")
    changed_df = diff.diff_rows(database.read(CUSTOMERS), run.input(CUSTOMERS))
    assert keys(changed_df) == keys(run.table(maintenance.CHANGES)) != []
    assert audits.plan_default_repairs(
        *database.read_all(CUSTOMERS, ADDRESSES)
    ).isEmpty()


def test_maintenance_jobs_roll_back_only_in_reverse_order(spark, database):
    before = database.release()
    maintenance.apply_ledger(database, "first", frame(spark, LEDGER_SCHEMA, [(1, 11)]))
    maintenance.apply_ledger(database, "second", frame(spark, LEDGER_SCHEMA, [(1, 15)]))
    with pytest.raises(RunConflict, match="changed by another run"):
        rollback.undo(database, "too_early", "first")
    rollback.undo(database, "undo_second", "second")
    rollback.undo(database, "undo_first", "first")
    assert database.release() == before


def make_row_duplicator(key):
    return lambda df: df.union(df.filter(F.col("entity_id") == key))


@pytest.mark.parametrize("scoped", [False, True])
def test_backup_fails_on_duplicate_row(spark, database, monkeypatch, scoped):
    patch_table_write(monkeypatch, BACKUP_ADDRESSES, make_row_duplicator(10))
    with pytest.raises(ChecksFailedError):
        backup.backup_tables(database, "copy", ids(spark, 1) if scoped else None)
    report = Run.open(database, "copy").table(backup.SNAPSHOT_CHECKS)
    metrics = report.filter(F.col("check_name") == ADDRESSES).first().figures
    counts = metrics["live_rows"], metrics["backup_rows"], metrics["differing_rows"]
    assert counts == ((2, 3, 1) if scoped else (6, 7, 1))


def test_dry_run_fails_on_duplicate_customer(database, feed, monkeypatch):
    patch_table_write(monkeypatch, CUSTOMERS, make_row_duplicator(4))
    with pytest.raises(ChecksFailedError):
        rehearsal.rehearse(database, feed)


def test_rollback_with_restore_records_initial_and_final_checks(
    spark, database, customers, addresses
):
    ledger = frame(spark, LEDGER_SCHEMA, [(1, 11)])
    backup_df = addresses.filter("entity_id != 11")
    run = rollback.rollback_migration(
        database,
        "undo",
        customers,
        backup_df,
        ledger,
        ids(spark, 1),
        restore_deleted=True,
    )
    reports = map(run.table, (rollback.INITIAL_CHECKS, CHECKS))
    restore_checks = (
        report.filter("check_name = 'addresses_restored'") for report in reports
    )
    assert [check.first().strict_verdict for check in restore_checks] == [
        "False",
        "True",
    ]


@pytest.mark.parametrize(
    ("job", "inputs", "table", "column"),
    [
        (maintenance.apply_ledger, [LEDGER], CUSTOMERS, "default_billing"),
        (maintenance.upsert_feed, [FEED], ADDRESSES, "entity_id"),
        (maintenance.merge_duplicates, [], ADDRESSES, "entity_id"),
        (maintenance.reset_scope, [BACKUP_ADDRESSES, SCOPE], ADDRESSES, "parent_id"),
        (maintenance.repair_defaults, [], CUSTOMERS, "default_billing"),
    ],
)
def test_maintenance_job_aborts_on_corrupted_table(
    spark, awkward_tables, monkeypatch, job, inputs, table, column
):
    database = sandbox(spark, awkward_tables)
    before = database.release()
    patch_table_write(
        monkeypatch, table, lambda df: df.withColumn(column, F.xxhash64("entity_id"))
    )
    with pytest.raises(ChecksFailedError):
        job(database, "job", *read_tables(spark, awkward_tables, *inputs))
    assert database.release() == before
