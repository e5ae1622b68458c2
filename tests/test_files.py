"""Tests for reading and writing CSV. All files are synthetic; some are deliberately malformed."""

import gzip
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from readdress.errors import BadInput, UnreadableFilesError
from readdress.operators.feed import exported_customers
from readdress.plans.migration import (
    DAMAGED_RECORDS,
    NEW_ADDRESSES,
    SKIP_REJECTS,
    migrate_files,
)
from readdress.queries.inputs import sandbox
from readdress.schema import CUSTOMERS, FEED_COLUMNS, FEED_HEADERS
from readdress.sources import delimited
from readdress.sources.csv_export import export_csv, export_feed, read_exported_csv
from readdress.sources.id_lists import read_id_list, write_id_list
from readdress.sources.scratch import materialize
from tests import brute_force, made_up
from tests.made_up import BOM, EDGE_CASE_STRINGS, render_random_csv
from tests.support import to_row_multiset, frame, ids, keys, physical_plan, rows

HEADER = ";".join(FEED_HEADERS)


def deliver(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def to_file_records(files):
    return [{"file_name": name, "content": content} for name, content in files.items()]


def test_preserves_record_order_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "_TASK_BYTES", 400)
    rng = random.Random(3)
    values = [*EDGE_CASE_STRINGS, "a\n" * 200, 'say "a";\n"b"\n', "\n", ""]
    records = [[str(n), *rng.choices(values, k=4)] for n in range(60)]
    files = {
        name: render_random_csv(rng, [list(FEED_HEADERS), *records], ";")
        for name in ("a.csv", "ñ 50%41 +.csv")
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    folder = deliver(tmp_path / "feed", files)
    assert session.read.text(folder).rdd.getNumPartitions() > 100

    feed = delimited.read_address_feed(session, folder).rows().orderBy("src_order")
    expected = brute_force.file_rows(to_file_records(files), FEED_HEADERS, ";")
    assert [tuple(row) for row in feed.drop("src_order").collect()] == expected


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_record_boundaries_match_sequential_parser_with_unbalanced_quotes(
    spark, tmp_path, monkeypatch, split_bytes
):
    rng = random.Random(split_bytes)
    headers = {name: name for name in "pqrstuvwxyz"}
    texts = ("".join(rng.choices('aa";;\n', k=60)) + 'z"' for _ in range(300))
    files = {f"{n}.csv": f"{';'.join(headers)}\n{text}" for n, text in enumerate(texts)}
    monkeypatch.setattr(delimited, "_split_bytes", lambda _: split_bytes)
    folder = deliver(tmp_path / "feed", files)
    for name, content in [*files.items()][:30]:
        files[f"{name}.gz"] = content = f"\n\n{content}"
        (tmp_path / "feed" / f"{name}.gz").write_bytes(gzip.compress(content.encode()))
    dataset = delimited.read_csv_dataset(spark, folder, headers, ";")

    expected_valid = Counter()
    expected_malformed = Counter()
    for name, content in files.items():
        for record_no, fields in enumerate(
            brute_force.parse_csv_permissive(content, ";")[1:], 1
        ):
            if fields is None:
                expected_malformed[name, record_no, "unclosed_quote"] += 1
            else:
                record = dict(zip(headers, fields))
                expected_valid[
                    name, record_no, *(record.get(header) or None for header in headers)
                ] += 1
    assert to_row_multiset(dataset.rows().drop("src_order")) == expected_valid
    assert to_row_multiset(dataset.losses()) == expected_malformed


@pytest.mark.parametrize("split_bytes", [37, 1 << 20])
def test_unclosed_quote_rejects_only_one_record_despite_later_quotes(
    spark, tmp_path, monkeypatch, split_bytes
):
    streets = {2: '"Calle 2', 50: '""', 100: '"Calle 100"'}
    lines = [f"{n};{streets.get(n, 'Calle')};Azul;7300;15" for n in range(1, 101)]
    folder = deliver(tmp_path / "feed", {"a.csv": "\n".join([HEADER, *lines])})
    tables = {CUSTOMERS: [(n, "Ana", "Paz") for n in range(1, 101)]}
    database = sandbox(spark, made_up.write(tmp_path, tables))
    monkeypatch.setattr(delimited, "_split_bytes", lambda _: split_bytes)

    with pytest.raises(
        UnreadableFilesError, match=r"^1 .* a.csv record 2 \(unclosed_quote\)"
    ):
        migrate_files(database, "june", folder)
    run = migrate_files(database, "june", folder, options=SKIP_REJECTS)
    assert keys(run.table(NEW_ADDRESSES), "parent_id") == [1, *range(3, 101)]


def test_records_and_headers_can_span_multiple_splits(spark, tmp_path):
    long_street = f"{'x' * 999_999}\n" * 68
    long_header = "a long\ntitle " * 9000
    content = f'{HEADER};"{long_header}"\n1;"{long_street}";Azul\n2;Calle 2;Salta\n'
    feed = delimited.read_address_feed(
        spark, deliver(tmp_path / "feed", {"a.csv": content})
    )
    actual = feed.rows().selectExpr("record_no", "length(street)", "city")
    assert rows(actual) == [(1, len(long_street), "Azul"), (2, 7, "Salta")]


def test_reads_hidden_and_nested_files(database, tmp_path):
    folder = tmp_path / "feed [1]"
    (folder / "_late").mkdir(parents=True)
    for buyer_id, name in {
        1: "a.csv",
        2: "_b.csv",
        4: ".c.csv",
        5: "_late/a.csv",
    }.items():
        (folder / name).write_text(f"{HEADER}\n{buyer_id};Calle 1;Azul;7300;15-1\n")
    run = migrate_files(database, "june", str(folder))
    migrated = rows(run.table(NEW_ADDRESSES), "entity_id", "file_name")
    assert migrated == [
        (16, ".c.csv"),
        (17, "_b.csv"),
        (18, "_late/a.csv"),
        (19, "a.csv"),
    ]


def test_malformed_record_fails_strict_run_and_is_logged_by_lenient_run(
    database, tmp_path
):
    path = tmp_path / "feed.csv"
    path.write_bytes(f"{HEADER}\n1;Calle 1;Junín\n4;Calle 4;Azul\n".encode("cp1252"))
    with pytest.raises(UnreadableFilesError, match=r"feed.csv record 1 \(not_utf8\)"):
        migrate_files(database, "june", str(path))
    run = migrate_files(database, "june", str(path), options=SKIP_REJECTS)
    assert keys(run.table(NEW_ADDRESSES), "parent_id") == [4]
    assert rows(run.table(DAMAGED_RECORDS), "record_no", "fault") == [(1, "not_utf8")]


def test_shuffles_only_splits_and_materializes_records_once(
    spark, tmp_path, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        delimited, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    feed = delimited.read_address_feed(
        spark, deliver(tmp_path / "feed", {"a.csv": HEADER})
    ).rows()
    (plan,) = (physical_plan(df) for df in materialized if "record_no" in df.columns)
    assert "record_no" not in plan[plan.index("Exchange") :]
    assert "Exchange" not in physical_plan(feed)


@pytest.mark.parametrize("values", [(7, -1, 7, None, 2**63 - 1), ()])
def test_id_list_round_trip(spark, tmp_path, values):
    write_id_list(ids(spark, *values), f"{tmp_path}/ids")
    expected = sorted(set(values) - {None})
    (file,) = (tmp_path / "ids").glob("part-*")
    assert (
        file.read_text()
        == f"{BOM}CUSTOMER ENTITY IDS:\n{', '.join(map(str, expected))}\n\n"
    )
    assert keys(read_id_list(spark, f"{tmp_path}/ids")) == expected


@pytest.mark.parametrize(
    "files", [{}, {"a.txt": "1, 2, x3"}, {"a.txt": "1", "_b.txt": "2"}]
)
def test_rejects_missing_or_partially_readable_id_list(spark, tmp_path, files):
    with pytest.raises(BadInput):
        read_id_list(spark, deliver(tmp_path / "ids", files))


@pytest.mark.parametrize("sep", ["|", "\t"])
def test_reads_single_gzip_file_with_custom_separator(spark, tmp_path, sep):
    path = tmp_path / "feed.csv.gz"
    path.write_bytes(gzip.compress(f'{HEADER}\n7;"a;b";c,d'.replace(";", sep).encode()))
    feed = delimited.read_address_feed(spark, str(path), sep).rows()
    assert rows(feed, "buyer_id", "street", "city") == [("7", f"a{sep}b", "c,d")]


def test_strict_migration_rejects_file_without_header(spark, database, tmp_path):
    files = {
        "a.csv": f"{HEADER}\n1;Calle 1;Azul;7300;15-1\n",
        "b.csv": "4;Calle 4;Azul;7300;\n",
    }
    with pytest.raises(BadInput, match="b.csv"):
        migrate_files(database, "june", deliver(tmp_path / "feed", files))
    assert [table.name for table in spark.catalog.listTables(database.name)] == [
        "release"
    ]


def test_csv_export_round_trips_strings_and_timestamps(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\\",
        "#",
        "\t",
        "é",
        "🏠",
        "NULL",
        BOM,
        "\0",
        "'",
    ]
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    input_rows = [
        (
            *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "abc"),
            rng.choice(timestamps),
        )
        for _ in range(5000)
    ]
    df = frame(spark, "a string, b string, c string, at timestamp_ntz", input_rows)
    folder = tmp_path / "export"
    export_csv(df, str(folder))

    expected = Counter((*map(brute_force.value, row[:3]), row[3]) for row in input_rows)
    assert to_row_multiset(read_exported_csv(spark, str(folder), df.schema)) == expected

    exported_strings = Counter()
    for file in folder.glob("*.csv"):
        header, *records = brute_force.parse_csv_records(
            file.read_bytes().decode(), ","
        )
        assert header == df.columns
        exported_strings.update(tuple(record[:3]) for record in records)
    assert exported_strings == Counter(row[:3] for row in input_rows)

    with pytest.raises(AnalysisException, match="already exists"):
        export_csv(df, str(folder))


def test_exported_feed_can_be_reingested(spark, feed, tmp_path):
    export_feed(feed, str(tmp_path / "retry"))
    reloaded = delimited.read_address_feed(spark, str(tmp_path / "retry")).rows()
    assert to_row_multiset(reloaded, *FEED_COLUMNS) == to_row_multiset(
        feed.replace("", None), *FEED_COLUMNS
    )
