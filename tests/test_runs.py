"""Tests for run IDs, publishing and cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from readdress.concurrency import concurrently
from readdress.errors import (
    BadInput,
    ChecksFailedError,
    TableOwnershipError,
    RunConflict,
    SnapshotExistsError,
)
from readdress.operators.checks import counts_match
from readdress.plans.publishing import CHECKS, publish_if_valid
from readdress.schema import (
    ADDRESSES,
    CUSTOMERS,
    LEDGER,
    LEDGER_SCHEMA,
    BACKUP_CUSTOMERS,
)
from readdress.sources import scratch, tables
from readdress.sources.catalog import Database, Run, drop_run_tables
from tests.support import frame, ids, keys, rows


def staged(database, run_id, *customer_ids):
    run = Run.start(database, run_id, "test")
    run.store(CUSTOMERS, ids(database.spark, *customer_ids))
    return run


def test_changes_are_visible_only_after_publish(database):
    run = staged(database, "first", 7)
    assert keys(database.read(CUSTOMERS)) == [1, 2, 3, 4, 5]
    run.publish()
    assert keys(Database(database.spark, database.name).read(CUSTOMERS)) == [7]
    assert keys(run.input(CUSTOMERS)) == [1, 2, 3, 4, 5]


def test_failed_check_is_recorded_and_blocks_publish(spark, database):
    initial_release = database.release()
    run = staged(database, "first", 7)
    checks = {
        "same": counts_match(run.table(CUSTOMERS), ids(spark, 7)),
        "other": counts_match(run.table(CUSTOMERS), ids(spark)),
    }
    with pytest.raises(ChecksFailedError) as exc_info:
        publish_if_valid(run, checks)
    assert exc_info.value.failed == ["other"]
    check_results = rows(run.table(CHECKS), "check_name", "strict_verdict")
    assert check_results == [("other", "False"), ("same", "True")]
    assert database.release() == initial_release and not run.finished


def test_publish_fails_after_concurrent_modification(database):
    stale_run = staged(database, "slow", 7)
    concurrent_run = staged(database, "fast", 8)
    concurrent_run.publish()
    with pytest.raises(RunConflict, match="changed"):
        stale_run.publish()
    assert keys(database.read(CUSTOMERS)) == [8]


def test_run_resumes_after_crash_between_publish_and_finish(database, monkeypatch):
    run = staged(database, "first", 7)
    monkeypatch.setattr(run, "finish", lambda: None)
    run.publish()
    Run.resume(database, "first", "test").publish()
    assert Run.open(database, "first").finished


def test_run_id_cannot_be_reused(database):
    run = Run.start(database, "first", "test")
    with pytest.raises(RunConflict, match="already used"):
        Run.start(database, "first", "test")
    with pytest.raises(RunConflict):
        Run.resume(database, "first", "another job")
    run.finish()
    with pytest.raises(RunConflict):
        Run.resume(database, "first", "test")


@pytest.mark.parametrize("run_id", ["", "A", "a__b", "a.b", "../a", "a b"])
def test_invalid_run_id_is_rejected(database, run_id):
    with pytest.raises(ValueError):
        Run.start(database, run_id, "test")


def test_settings_round_trip_through_journal(database):
    settings = {"note": 'it\'s \\ "${env:HOME}"\nñ', "keep": ["a"], "flag": False}
    Run.start(database, "20250601", "test", settings)
    assert Run.open(database, "20250601").settings == settings


def test_database_must_be_initialized_exactly_once(spark, database):
    with pytest.raises(RunConflict, match="already set up"):
        Database.create(spark, database.name, {ADDRESSES: "elsewhere"})
    with pytest.raises(BadInput, match="not been set up"):
        Database(spark, "unheard_of").read(CUSTOMERS)


def test_snapshot_cannot_be_overwritten(spark, database):
    target = f"{database.name}.copy"
    tables.snapshot_table(ids(spark, 1), target)
    with pytest.raises(SnapshotExistsError):
        tables.snapshot_table(ids(spark, 2), target)
    assert keys(tables.scan_table(spark, target)) == [1]


def test_ledger_is_created_if_missing_and_writes_are_idempotent(spark, database):
    target = f"{database.name}.{LEDGER}"
    assert tables.create_ledger(spark, target).isEmpty()
    tables.store_ledger(frame(spark, LEDGER_SCHEMA, [(1, 16)]), target)
    ledger_df = tables.store_ledger(
        frame(spark, LEDGER_SCHEMA, [(1, 16), (2, 16)]), target
    )
    assert rows(ledger_df) == [(1, 16), (2, 16)]


def test_cleanup_drops_only_ledger_and_snapshots_owned_by_run(spark, database):
    target_run = staged(database, "mine", 7)
    other_run = Run.start(database, "other", "test")
    for run in (target_run, other_run):
        run.store_all({LEDGER: ids(spark, 1), BACKUP_CUSTOMERS: ids(spark, 2)})
    files = [Path(urlparse(uri).path) for uri in target_run.table(LEDGER).inputFiles()]
    with pytest.raises(RunConflict, match="unfinished"):
        drop_run_tables(target_run)
    target_run.publish()

    protected_tables = [target_run.table_name(CUSTOMERS), *other_run.tables().values()]
    for table in protected_tables:
        with pytest.raises(TableOwnershipError):
            drop_run_tables(target_run, [target_run.table_name(LEDGER), table])
    assert files and all(file.exists() for file in files)

    assert drop_run_tables(target_run) == [
        target_run.table_name(LEDGER),
        target_run.table_name(BACKUP_CUSTOMERS),
    ]
    assert drop_run_tables(Run.open(database, "mine")) == []
    assert not any(file.exists() for file in files)
    assert all(spark.table(table).count() == 1 for table in protected_tables)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    root = scratch.qualified_uri(spark, scratch.require_checkpoint_dir(spark))
    for uri in scratch.materialize(ids(spark, 1)).inputFiles():
        assert urlparse(uri).path.startswith(urlparse(root).path)


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_files = get_input_paths(scratch.materialize(ids(spark, 1)))
    with scratch.temporary_tables():
        temp_files, _ = concurrently(
            spark, lambda: get_input_paths(scratch.materialize(ids(spark, 2))), int
        )
    assert temp_files and not any(file.exists() for file in temp_files)
    assert all(file.exists() for file in retained_files)


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_session_without_checkpoint_dir_is_rejected(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.require_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
