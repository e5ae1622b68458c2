"""Surrogate keys are gapless, ordered and independent of input partitioning."""

import pytest
from pyspark.sql import functions as F

from readdress.operators.dedupe import first_per_key, last_per_key
from readdress.operators.keys import assign_ids, next_id, next_unused_id
from tests.support import frame, ids, rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_across_range_partitions(shuffling, partitions):
    skewed_df = shuffling.range(0, 5000, numPartitions=partitions).selectExpr(
        "if(id % 3 = 0, xxhash64(id), id) AS position"
    )
    result_df = assign_ids(skewed_df, 2**40, "position")
    assert len(result_df.inputFiles()) > 1
    assert [key for _, key in rows(result_df)] == list(range(2**40, 2**40 + 5000))


def test_assign_ids_supports_multiple_sort_columns_and_directions(shuffling):
    df = frame(
        shuffling, "day string, n int", [("b", 1), (None, 0), ("a", 2), ("a", 1)]
    )
    result_df = assign_ids(df, 1, F.asc_nulls_last("day"), F.desc("n"))
    expected = [(1, "a", 2), (2, "a", 1), (3, "b", 1), (4, None, 0)]
    assert rows(result_df, "entity_id", "day", "n") == expected


def test_next_id_increments_max_id_and_defaults_to_one(spark):
    assert rows(next_id(ids(spark))) == [(1,)]
    assert rows(next_id(ids(spark, -9, -5))) == [(-4,)]
    assert rows(next_unused_id(ids(spark, 3), ids(spark), ids(spark, 8))) == [(9,)]


def test_deduplication_preserves_entire_row_including_nulls(spark):
    df = frame(
        spark, "k int, n int, v string", [(1, 2, "b"), (1, 1, None), (1, 3, None)]
    )
    assert rows(first_per_key(df, "k", "n", F.count("*"))) == [(1, 1, None, 3)]
    assert rows(last_per_key(df, "k", "n")) == [(1, 3, None)]
