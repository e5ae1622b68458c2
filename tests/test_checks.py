"""Test that each strict check detects the errors that its basic version misses."""

import hashlib

import pytest
from pyspark.sql import functions as F

from readdress.operators import checks
from readdress.operators.checksums import (
    compute_table_checksums,
    id_list,
    table_checksum,
)
from readdress.operators.counts import compute_left_join_counts
from readdress.queries import steps
from readdress.schema import ADDRESSES, DEFAULT_ADDRESS_COLUMNS, BACKUP_ADDRESSES
from tests import made_up
from tests.support import to_row_multiset, frame, ids, rows

ADDRESS_OWNER_SCHEMA = "entity_id bigint, parent_id bigint"
CUSTOMER_DEFAULTS_SCHEMA = (
    "entity_id bigint, default_billing bigint, default_shipping bigint"
)

PASSES = ("True", "True")
BLIND = ("True", "False")
FAILS = ("False", "False")


def get_check_results(check_df):
    (result,) = rows(check_df, *checks.VERDICT_COLUMNS)
    return result


@pytest.mark.parametrize(
    ("live", "saved", "expected"),
    [
        ([(1, 1, 23)], [(1, 1, 23)], PASSES),
        ([(1, 1, 23)], [(1, 12, 3)], BLIND),
        ([(1, 1, 23)], [(2, 1, 23)], BLIND),
        ([(1, 7, 7), (2, None, 5)], [(1, 7, 7), (2, None, 6)], BLIND),
        ([(1, 1, 23)], [(1, 1, 24)], FAILS),
        ([(1, 1, 23)], [(1, 1, 23), (1, 1, 23)], FAILS),
        ([(1, 7, 7), (2, None, 5)], [(1, 7, 7), (2, None, 5), (2, None, 5)], BLIND),
        ([], [], ("False", "True")),
    ],
)
def test_checksums_match(spark, live, saved, expected):
    check = checks.checksums_match(
        frame(spark, CUSTOMER_DEFAULTS_SCHEMA, live),
        frame(spark, CUSTOMER_DEFAULTS_SCHEMA, saved),
    )
    assert get_check_results(check) == expected


@pytest.mark.parametrize("check", [checks.counts_match, checks.rows_match])
@pytest.mark.parametrize(
    ("saved", "expected"),
    [
        ([(2, None), (1, 5)], PASSES),
        ([(1, None), (2, 5)], BLIND),
        ([(1, 5), (1, 5)], BLIND),
        ([(1, 5)], FAILS),
        ([(1, 5), (1, 5), (2, None)], FAILS),
    ],
)
def test_counts_and_rows_match(spark, check, saved, expected):
    live = frame(spark, ADDRESS_OWNER_SCHEMA, [(1, 5), (2, None)])
    assert (
        get_check_results(check(live, frame(spark, ADDRESS_OWNER_SCHEMA, saved)))
        == expected
    )


@pytest.mark.parametrize(("live", "expected"), [(5, PASSES), (3, BLIND), (2, FAILS)])
def test_new_addresses_added(spark, live, expected):
    check = checks.new_addresses_added(
        spark.range(live), spark.range(2), spark.range(3)
    )
    assert get_check_results(check) == expected


@pytest.mark.parametrize(
    ("scope", "expected"), [([1], PASSES), ([1, 2], BLIND), ([3], FAILS)]
)
def test_default_addresses_in_ledger(spark, scope, expected):
    customers = frame(
        spark, CUSTOMER_DEFAULTS_SCHEMA, [(1, 16, 16), (2, None, 16), (3, 16, 10)]
    )
    ledger = frame(spark, "id bigint, address_entity_id bigint", [(1, 16)])
    violations = checks.customers_with_incorrect_default_addresses(
        customers, ledger, ids(spark, *scope)
    )
    assert get_check_results(checks.default_addresses(violations)) == expected


@pytest.mark.parametrize(
    ("scope", "expected"), [([1, 1], PASSES), ([1, 9], BLIND), ([2], FAILS)]
)
def test_one_address_per_customer(spark, scope, expected):
    addresses = frame(spark, ADDRESS_OWNER_SCHEMA, [(10, 1), (20, 2), (21, 2)])
    assert (
        get_check_results(checks.all_have_one_address(addresses, ids(spark, *scope)))
        == expected
    )


@pytest.mark.parametrize(
    ("scope", "expected"), [([1], PASSES), ([2], BLIND), ([3], FAILS)]
)
def test_restored_addresses(spark, scope, expected):
    live = frame(spark, ADDRESS_OWNER_SCHEMA, [(10, 1), (20, 2), (30, 3)])
    backup = frame(spark, ADDRESS_OWNER_SCHEMA, [(10, 1), (20, 2), (21, 2), (22, 2)])
    assert (
        get_check_results(checks.addresses_restored(live, backup, ids(spark, *scope)))
        == expected
    )


def test_computed_counts_match_actual_left_join(spark):
    live = frame(spark, ADDRESS_OWNER_SCHEMA, enumerate([1, 1, 1, 2, None, None]))
    backup = frame(
        spark, "saved_id bigint, parent_id bigint", enumerate([1, 1, 3, None])
    )
    grouped = live.join(backup, "parent_id", "left").groupBy("parent_id")
    expected = grouped.agg(F.count("entity_id"), F.count("saved_id"))
    counts = compute_left_join_counts(live, backup, "parent_id").filter(
        "live_count > 0"
    )
    assert to_row_multiset(
        counts, "parent_id", "paired_live", "paired_saved"
    ) == to_row_multiset(expected)


def test_checksum_covers_all_buckets_in_order(shuffling):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    buckets = range(-11_000, 11_000)
    sparse_df = shuffling.range(buckets.start, buckets.stop).selectExpr(
        "id * 1000 AS entity_id", "id AS default_billing", "7 AS default_shipping"
    )
    expected = md5(",".join(md5(f"{bucket}7") for bucket in buckets))
    assert rows(
        compute_table_checksums(
            {"live": sparse_df}, "entity_id", DEFAULT_ADDRESS_COLUMNS
        )
    ) == [(expected, 0)]

    halves = (range(buckets.start, 0), range(buckets.stop))
    node_hashes = (
        md5(md5(md5(",".join(md5(f"{bucket}7") for bucket in half)))) for half in halves
    )
    assert rows(table_checksum(sparse_df, "entity_id", DEFAULT_ADDRESS_COLUMNS)) == [
        (md5(",".join(node_hashes)),)
    ]


def test_group_count_checks_ignore_null_parent_ids(spark, tmp_path):
    live = [
        {"entity_id": key, "parent_id": owner}
        for key, owner in enumerate([None, None, 1, 1])
    ]
    folder = made_up.write(tmp_path, {ADDRESSES: live, BACKUP_ADDRESSES: live[:1]})
    assert rows(steps.cardinality_violations(spark, folder)) == [(1, 2)]
    assert rows(steps.group_count_mismatches(spark, folder)) == [(1, 2, 0, 2, 0)]


def test_id_list_sorts_all_ids_numerically_and_keeps_duplicates(spark):
    id_lists = id_list(ids(spark, 10, 9, 9, 9, -1, None, 1000), "entity_id", ", ")
    assert rows(id_lists) == [(-1, 1, "-1"), (0, 4, "9, 9, 9, 10"), (1, 1, "1000")]
