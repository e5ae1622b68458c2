"""Running aggregates match native Spark windows and distribute skewed keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from readdress.operators.running import Fold, add_running_aggregates
from tests.support import to_row_multiset, frame, physical_plan


@pytest.fixture(scope="module")
def uneven(shuffling):
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [40, 15, *[1] * 8], k=3000)
    values = [None, *range(-50, 50)]
    rows = [
        (key, rng.choice(values), n, rng.choice(values)) for n, key in enumerate(keys)
    ]
    return frame(shuffling, "key string, time int, id long, value long", rows)


@pytest.mark.parametrize(
    ("by", "inclusive", "descending"),
    [(["key"], True, False), (["key"], False, True), ([], False, False)],
)
def test_running_aggregates_match_native_window(uneven, by, inclusive, descending):
    aggregations = {
        f.__name__: Fold(f, F.col("value")) for f in (F.sum, F.min, F.max, F.bit_xor)
    }
    sort_order = F.desc if descending else F.asc
    window = Window.partitionBy(by).orderBy(sort_order("time"), sort_order("id"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    expected_df = uneven.withColumns(
        {name: f(v).over(window) for name, (f, v) in aggregations.items()}
    )

    options = {"ties": ["id"], "inclusive": inclusive, "descending": descending}
    assert to_row_multiset(
        add_running_aggregates(uneven, by, ["time"], aggregations, **options)
    ) == to_row_multiset(expected_df)


def test_hot_key_is_distributed_across_partitions(uneven):
    result_df = add_running_aggregates(
        uneven, ["key"], ["time", "id"], {"nth": Fold(F.sum, F.lit(1))}
    )
    partitioned_rows = to_row_multiset(
        result_df.select("key", "nth", F.spark_partition_id())
    )
    partition_ids = [
        partition_id for key, _, partition_id in partitioned_rows if key == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
    assert "Broadcast" not in physical_plan(result_df)


def test_rows_with_same_timestamp_are_distributed_across_partitions(shuffling):
    skewed_df = shuffling.range(4000).selectExpr(
        "id", "TIMESTAMP_NTZ '2025-06-02 10:00:00.000007' at"
    )
    result_df = add_running_aggregates(
        skewed_df, [], ["at", "id"], {"nth": Fold(F.sum, F.lit(1))}
    )
    partition_counts = to_row_multiset(
        result_df.filter("nth = id + 1").select(F.spark_partition_id())
    )
    assert (
        partition_counts.total() == 4000 and max(partition_counts.values()) < 4000 / 3
    )


def test_uniform_keys_use_native_window_with_single_shuffle(shuffling):
    uniform_df = shuffling.range(5000).withColumn("key", F.col("id") % 2500)
    result_df = add_running_aggregates(
        uniform_df, ["key"], ["id"], {"nth": Fold(F.sum, F.lit(1))}
    )
    assert physical_plan(result_df).count("Exchange") == 1
