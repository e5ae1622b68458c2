"""Tests for SQL script completeness, statement order and escaping. Customer data is synthetic."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from readdress.cli import main
from readdress.errors import ChecksFailedError
from readdress.plans.script import write_migration_script
from readdress.plans.undo_scripts import write_undo_scripts
from readdress.schema import ADDRESSES, CUSTOMERS, EXPORT_HEADERS, FEED_HEADERS
from readdress.sources.tables import table_path
from tests.support import ids, keys, rows


def read_script(output_dir, name="script"):
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob(f"{name}/part-*"))
    ).decode()


def test_part_files_form_single_transaction_in_feed_order(
    shuffling, feed, customers, tmp_path
):
    feed, customers = (
        shuffling.createDataFrame(df.toArrow()) for df in (feed, customers)
    )
    statements_df = write_migration_script(feed, customers, "shop", str(tmp_path))
    assert rows(statements_df, "position", "parent_id") == [(1, 2), (2, 1), (3, 5)]
    assert len(list(tmp_path.glob("script/part-*"))) > 1

    lines = [line for line in read_script(tmp_path).splitlines() if line]
    assert lines[1].startswith("CREATE TABLE shop.new_address_ids")
    assert "REPEATABLE READ" in lines[2] and lines[3] == "START TRANSACTION;"
    ledger_statements = [
        "SET @new_address_id = LAST_INSERT_ID();",
        "INSERT INTO shop.new_address_ids (address_entity_id) VALUES (@new_address_id);",
    ]
    ordered_rows = rows(statements_df, "position", "insert_sql", "update_sql")
    assert lines[4:-3] == sum(
        ([insert, *ledger_statements, update] for _, insert, update in ordered_rows), []
    )
    assert lines[-2:] == ["-- COMMIT;", "-- ROLLBACK;"]
    assert keys(shuffling.read.parquet(f"{tmp_path}/scope")) == [1, 2, 3, 4, 5]


def test_sql_literals_and_identifiers_are_escaped(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        ";".join(FEED_HEADERS) + '\n07;"a\\""); --\nb";NULL;;1\n'
    )
    (tmp_path / "export.csv").write_text(
        ",".join(EXPORT_HEADERS) + "\n7,Ana,D'Angelo,\n"
    )
    path_args = (
        f"--feed {tmp_path}/feed.csv --export {tmp_path}/export.csv --out {tmp_path}"
    )
    assert (
        main(["script", *path_args.split(), "--for-database", "my `shop`"], spark) == 0
    )
    script = read_script(tmp_path)
    assert "INSERT INTO `my ``shop```.customer_address_entity" in script
    assert (
        """(7, "a\\\\""); --\nb", NULL, NULL, "AR", "Ana", "D'Angelo", "1");"""
        in script
    )
    assert "c.entity_id IN (7);\nDELETE FROM `my ``shop```." in read_script(
        tmp_path, "rollback"
    )


def test_truncated_script_fails_validation(feed, customers, tmp_path, monkeypatch):
    original_write_text = DataFrameWriter.text
    truncated_df = feed.sparkSession.sql("SELECT 'START TRANSACTION;'")
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda _, path: original_write_text(truncated_df.write, path),
    )
    with pytest.raises(ChecksFailedError):
        write_migration_script(feed, customers, "shop", str(tmp_path))
    with pytest.raises(ChecksFailedError):
        write_undo_scripts(customers, "shop", str(tmp_path))


def test_undo_scripts_are_ordered_and_checks_detect_invalid_state(
    shuffling, small_shop, tmp_path
):
    scope_df = ids(shuffling, 3, None, 1, 1, *range(100, 140))
    statements_df = write_undo_scripts(
        scope_df, "shop", str(tmp_path), ids_per_statement=2
    )
    rollback_rows = rows(
        statements_df.filter("script = 'rollback'"), "position", "statement"
    )
    assert (
        list(enumerate(read_script(tmp_path, "rollback").splitlines(), 1))
        == rollback_rows
    )
    assert len(rollback_rows) == 22 and rollback_rows[0][1].endswith("IN (1, 3);")

    conn = duckdb.connect()
    conn.execute("CREATE SCHEMA shop; CREATE MACRO crc32(text) AS hash(text)")
    for name in (CUSTOMERS, ADDRESSES):
        conn.execute(
            f"CREATE TABLE shop.{name} AS FROM '{table_path(small_shop, name)}'"
        )

    def get_failed_checks(script_name):
        results = (
            conn.sql(line).fetchall()[0]
            for line in read_script(tmp_path, script_name).splitlines()
        )
        return [check for check, passed, *_ in results if not passed]

    conn.execute(read_script(tmp_path, "backup"))
    assert get_failed_checks("check_backup") == []
    conn.execute("CREATE TABLE shop.new_address_ids AS SELECT 16 AS address_entity_id")
    update_prefix = "UPDATE shop.customer_entity SET default_billing = 16, default_shipping = 16 WHERE"
    conn.execute(f"{update_prefix} entity_id = 1")
    assert get_failed_checks("check_migration") == [
        "default_addresses",
        "new_addresses_added",
    ]
    conn.execute(
        f"{update_prefix} entity_id = 3; INSERT INTO shop.{ADDRESSES} (entity_id) VALUES (16)"
    )
    assert get_failed_checks("check_migration") == []
    assert get_failed_checks("check_rollback") == ["checksums_match", "counts_match"]
    conn.execute(read_script(tmp_path, "cleanup"))
    assert len(conn.sql("FROM duckdb_tables()").fetchall()) == 2
