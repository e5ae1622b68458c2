"""Runs on range-partitioned tables write only changed partitions and match unpartitioned runs."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from readdress.cli import main
from readdress.errors import BadInput
from readdress.operators.changes import delete_rows
from readdress.plans import maintenance, migration, rollback
from readdress.plans.ranging import range_report, partition_by_key_range
from readdress.schema import ADDRESSES, CUSTOMERS, BACKUP_ADDRESSES
from readdress.sources import ranges
from readdress.sources.catalog import Database, drop_run_tables
from readdress.sources.ranges import RangePartitionedTable
from readdress.sources.tables import prune_partitions, scan_table, table_path
from tests.support import (
    to_row_multiset,
    frame,
    ids,
    keys,
    rows,
    create_wide_table,
    measure_shuffle_bytes,
)


@pytest.fixture
def home(tmp_path):
    return tmp_path / "shop é"


@pytest.fixture
def ranged(spark, small_shop, home, request):
    """Return ``small_shop`` partitioned into two-key ranges: addresses 10-11, 12-13 and 14-15."""
    tables = {name: table_path(small_shop, name) for name in (CUSTOMERS, ADDRESSES)}
    database = Database.create(spark, request.node.name, tables, str(home))
    assert (
        main(f"split --database {database.name} --run-id once --width 2".split(), spark)
        == 0
    )
    return database


def list_stored_ranges(home):
    """Return ``(table, run_id, key_range)`` for every partition written to disk."""
    path_parts = (path.parts[-2:] for path in home.glob("*.ranges/key_range=*"))
    return {
        (*name.split(".")[0].split("__")[:2], int(partition.split("=")[1]))
        for name, partition in path_parts
    }


def get_input_files(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def test_secondary_index_resolves_partitions_per_table_version(shuffling, tmp_path):
    data = [(-3, 7), (1, 7), (2, 8), (11, None), (25, 8), (31, 2**63 - 1)]
    source_df = frame(shuffling, "entity_id long, owner long", data)
    before = RangePartitionedTable.write(source_df, 10, f"{tmp_path}/a [1]", "owner")
    after = before.changed(
        ids(shuffling, 1, 11),
        lambda df: df.withColumn("owner", F.lit(9)),
        f"{tmp_path}/a [2]",
    )

    def find_partitions(version, *owner_ids):
        return keys(
            version.ranges_with("owner", ids(shuffling, *owner_ids)), "key_range"
        )

    assert [find_partitions(version, 7, 7, None) for version in (before, after)] == [
        [-1, 0],
        [-1],
    ]
    assert [find_partitions(version, 9) for version in (before, after)] == [[], [0, 1]]
    assert (
        find_partitions(after, 2**63 - 1, *range(9, 2000)) == [0, 1, 3]
        and find_partitions(after) == []
    )
    assert keys(prune_partitions(after, "owner", ids(shuffling, 8))) == [1, 2, 25]

    unindexed = RangePartitionedTable.write(source_df, 10, f"{tmp_path}/plain")
    assert to_row_multiset(
        prune_partitions(unindexed, "owner", ids(shuffling, 8))
    ) == to_row_multiset(source_df)


def test_rollback_rewrites_only_partitions_also_changed_by_later_run(
    ranged, database, home, feed
):
    for db in (ranged, database):
        migration.migrate(db, "first", feed.filter("buyer_id IN ('1', '2')"))
        replace_options = migration.MigrationOptions(replace=True)
        replacement_feed = feed.filter("src_order = 7").withColumn(
            "buyer_id", F.lit("4")
        )
        migration.migrate(db, "second", replacement_feed, replace_options)
        migration.migrate(db, "third", feed.filter("src_order = 7"))
        rollback.undo(db, "back", "second")
    for table in (CUSTOMERS, ADDRESSES):
        assert to_row_multiset(ranged.read(table)) == to_row_multiset(
            database.read(table)
        )
    assert keys(ranged.read(ADDRESSES)) == [10, 11, 12, 13, 14, 15, 16, 17, 19]

    written = {
        (run_id, table, key_range)
        for table, run_id, key_range in list_stored_ranges(home)
    }
    assert {
        partition for partition in written if partition[0] in ("second", "back")
    } == {
        ("second", CUSTOMERS, 2),
        ("second", ADDRESSES, 9),
        ("back", CUSTOMERS, 2),
        ("back", ADDRESSES, 9),
    }


def test_job_reuses_unchanged_partitions(spark, ranged, home, addresses, capsys):
    backup_df = addresses.withColumn("city", F.lit("Azul"))
    maintenance.reset_scope(ranged, "reset", backup_df, ids(spark, 2))
    assert rows(ranged.read(ADDRESSES).dropna(subset="city"), "entity_id") == [(12,)]
    assert {
        partition for partition in list_stored_ranges(home) if "reset" in partition
    } == {(ADDRESSES, "reset", 6)}
    assert main(f"status --database {ranged.name} --run-id reset".split(), spark) == 0
    assert "reused" in capsys.readouterr().out


def test_change_reads_only_affected_partitions(spark, tmp_path):
    data = [(-(2**63), "a"), (-1, "b"), (0, None), (9, "d"), (2**63 - 1, "e")]
    table_dir = tmp_path / "odd [name]"
    table = RangePartitionedTable.write(
        frame(spark, "entity_id long, note string", data), 10, f"{table_dir}/1"
    )
    # Deliberately corrupt an unaffected partition to prove that it is never read.
    next(table_dir.glob("1/key_range=9*/*.parquet")).write_bytes(b"unreadable")

    ids_to_delete = ids(spark, -1, 9, 5, None)
    after = table.changed(
        ids_to_delete, lambda df: delete_rows(df, ids_to_delete), f"{table_dir}/2"
    )
    assert rows(after.changes_since(table)) == [
        (-(2**63) // 10, 1, 0, True),
        (-1, 0, 1, False),
        (0, 1, 1, False),
        ((2**63 - 1) // 10, 1, 0, True),
    ]
    after_noop = after.changed(ids(spark, 0), lambda df: df, f"{table_dir}/3")
    assert to_row_multiset(after_noop.ranges) == to_row_multiset(after.ranges)


def test_write_rejects_null_keys(spark, tmp_path):
    with pytest.raises(BadInput):
        RangePartitionedTable.write(ids(spark, 1, None), 10, f"{tmp_path}/table")


def test_delete_and_change_report_shuffle_only_rewritten_rows(outgrown, tmp_path):
    table = create_wide_table(outgrown, f"{tmp_path}/table", 1000)
    before = RangePartitionedTable.write(table, 400, f"{tmp_path}/before")
    ids_to_delete = ids(outgrown, *(key for key in range(800) if key % 20))

    def apply_changes(df):
        updated_note = F.expr("if(entity_id = 1, NULL, note)")
        return delete_rows(df, ids_to_delete.filter("entity_id > 2")).withColumn(
            "note", updated_note
        )

    def apply_and_report():
        return rows(
            before.changed(
                ids_to_delete, apply_changes, f"{tmp_path}/after"
            ).changes_since(before)
        )

    report_rows, shuffle_bytes = measure_shuffle_bytes(outgrown, apply_and_report)
    assert report_rows == [(0, 22, 379, False), (1, 20, 380, False), (2, 200, 0, True)]
    assert shuffle_bytes < 300_000
