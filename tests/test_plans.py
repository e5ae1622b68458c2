"""Check that physical plans scale, using a session that treats every table as large."""

import io
import re
from contextlib import redirect_stdout

import pytest

from readdress.operators.changes import purge_non_default
from readdress.queries import all_queries
from readdress.schema import ADDRESSES, CUSTOMERS, BACKUP_ADDRESSES, SCOPE
from readdress.sources.tables import read_tables
from tests.support import ids, physical_plan

QUERIES = all_queries()

REPORT_QUERIES = """
    address_count_violations address_snapshot_diff addresses_restored all_have_one_address
    any_not_in bucket_checksums counts_match customer_snapshot_diff default_pointer_audit
    customers_with_incorrect_default_addresses feed_conflicts feed_profile ledger_audit
    match_unknown_buyers migration_preview migration_summary orphan_addresses purge_non_default
    purge_preview restore_counts_by_customer rollback_conflicts stale_export_rows table_checksum
""".split()


@pytest.fixture
def plan_of(shuffling, generated_tables):
    return lambda name: physical_plan(QUERIES[name].run(shuffling, generated_tables))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_broadcasts_cross_joins_windows_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Window|Python|Arrow", plan_of(name))


def test_first_per_key_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of("first_per_key")
    assert plan.count("Exchange") == 1
    assert "partial_min_by" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "name", ["purge_preview", "addresses_restored", "ledger_audit"]
)
def test_checks_read_only_key_columns(plan_of, name):
    schemas = re.findall("ReadSchema: struct<(.*)>", plan_of(name))
    assert schemas and not any("string" in schema for schema in schemas)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("addresses_restored", 5), ("checksums_match", 2)]
)
def test_multi_snapshot_checks_scan_each_table_once(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, shuffles)


def test_clean_feed_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of("clean_feed")


def shuffled_columns(df):
    """Return the input column names of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def test_purge_shuffles_wide_rows_once_and_never_when_bucketed(
    shuffling, generated_tables
):
    addresses, *purge_inputs = read_tables(
        shuffling, generated_tables, ADDRESSES, CUSTOMERS, SCOPE
    )
    addresses.write.bucketBy(8, "entity_id").saveAsTable("bucketed_addresses")
    wide_shuffles = [
        sum(
            "street" in columns
            for columns in shuffled_columns(purge_non_default(table, *purge_inputs))
        )
        for table in (addresses, shuffling.table("bucketed_addresses"))
    ]
    assert wide_shuffles == [1, 0]
