"""Tests for skewed joins and ``NOT IN`` without a broadcast."""

import pytest
from pyspark.sql import functions as F

from readdress.operators import skew
from readdress.operators.membership import any_not_in, filter_scope, not_in_subquery
from readdress.operators.skew import lookup_join
from tests.support import to_row_multiset, frame, ids, keys, physical_plan

ROW_COUNT = 24_000


def make_skewed_join_inputs(session, hot_key):
    """Return a DataFrame with ``hot_key`` in a third of its rows, and a lookup of even keys."""
    join_key_expr = f"if(id % 3 = 0, {hot_key}, id) AS parent_id"
    skewed_df = session.range(ROW_COUNT).selectExpr("id AS entity_id", join_key_expr)
    return skewed_df, session.range(0, ROW_COUNT, 2).selectExpr(
        "int(id) AS parent_id", "-id AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    skewed_df, lookup_df = make_skewed_join_inputs(shuffling, 42)
    salted_df = lookup_join(skewed_df, lookup_df, "parent_id", how)
    assert "_salt" in physical_plan(salted_df)
    assert to_row_multiset(salted_df) == to_row_multiset(
        skewed_df.join(lookup_df, "parent_id", how)
    )


@pytest.mark.parametrize("hot", ["42", "NULL"])
def test_hot_key_is_spread_across_partitions(shuffling, hot):
    def max_partition_fraction(joined_df):
        return (
            max(to_row_multiset(joined_df.select(F.spark_partition_id())).values())
            / ROW_COUNT
        )

    skewed_df, lookup_df = make_skewed_join_inputs(shuffling, hot)
    assert (
        max_partition_fraction(skewed_df.join(lookup_df, "parent_id", "left")) > 1 / 3
    )
    assert (
        max_partition_fraction(lookup_join(skewed_df, lookup_df, "parent_id", "left"))
        < 0.2
    )


def test_hot_key_detection_is_cached_per_table(shuffling, monkeypatch):
    lookup_join(*make_skewed_join_inputs(shuffling, 6), "parent_id")
    monkeypatch.delattr(skew, "frequent_keys")
    assert "_salt" in physical_plan(
        lookup_join(*make_skewed_join_inputs(shuffling, 6), "parent_id", "left")
    )


def test_small_lookup_is_broadcast_and_not_salted(spark):
    plan = physical_plan(lookup_join(*make_skewed_join_inputs(spark, 42), "parent_id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*make_skewed_join_inputs(spark, 42), "parent_id", "full")


@pytest.fixture(scope="module")
def defaults(shuffling):
    data = [(1, 10, 10), (2, 10, 11), (3, None, 10), (4, None, 11), (5, 11, None)]
    return frame(shuffling, "entity_id bigint, billing bigint, shipping bigint", data)


@pytest.mark.parametrize(
    ("listed", "by_billing", "by_either"),
    [
        ([10, 10], [5], [2, 4, 5]),
        ([10, None], [], []),
        ([], [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    ],
)
def test_not_in_matches_sql_semantics_for_nulls_and_empty_lists(
    defaults, listed, by_billing, by_either
):
    keys_df = ids(defaults.sparkSession, *listed)
    unmatched_df = any_not_in(defaults, ["billing", "shipping"], keys_df)
    assert "Broadcast" not in physical_plan(unmatched_df)
    assert keys(unmatched_df) == by_either
    assert keys(not_in_subquery(defaults, "billing", keys_df)) == by_billing


def test_filter_scope_ignores_duplicate_and_null_keys(defaults):
    scope = ids(defaults.sparkSession, 10, 10, None)
    assert keys(filter_scope(defaults, "billing", scope)) == [1, 2]
