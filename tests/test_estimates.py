"""Test that estimates stay within their error bounds on inputs much larger than the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from readdress.functions import parse_id
from readdress.operators import sketches
from readdress.queries import analysis
from readdress.schema import CUSTOMERS, EXPORT, FEED, SCOPE
from tests import brute_force
from tests.support import to_row_multiset, records, rows


def test_daily_sketches_merge_into_running_totals(spark):
    feed = spark.range(300_000).selectExpr(
        "if(id % 100000 = 0, 'n/a', string(id - id div 100000 * 50000)) AS buyer_id",
        "timestamp_ntz '2025-06-02 23:59:59' + make_dt_interval(id div 100000) AS submitted_at",
    )
    daily_counts = rows(
        sketches.estimate_buyers_by_day(sketches.daily_buyer_sketches(feed))
    )
    assert [feed_rows for _, feed_rows, *_ in daily_counts] == [100_000] * 3
    estimates = [estimate for _, _, *pair in daily_counts for estimate in pair]
    assert estimates == pytest.approx([1e5, 1e5, 1e5, 1.5e5, 1e5, 2e5], rel=0.05)


def test_estimates_overlap_of_large_sets(spark):
    other_sets = {
        "apart": spark.range(-400_000, 0),
        "half": spark.range(200_000, 600_000),
    }
    disjoint, half_overlap = rows(
        sketches.estimate_overlaps(spark.range(400_000), other_sets)
    )
    assert disjoint[1:] == pytest.approx((400_000, 400_000, 0), rel=0.03)
    assert half_overlap[1:] == pytest.approx((400_000, 400_000, 200_000), rel=0.03)


def test_quantiles_are_within_rank_error(spark):
    customers = spark.range(60_000).toDF("entity_id")
    owners = spark.range(400_000).selectExpr(
        "bigint(pow(id / 400000, 3) * 59000) AS parent_id"
    )
    address_counts = to_row_multiset(owners)
    quantiles = rows(
        sketches.address_count_quantiles(customers, owners, customers.limit(20_000))
    )
    assert len(quantiles) == 8
    for in_scope, permille, group_size, quantile in quantiles:
        customer_ids = range(20_000) if in_scope else range(20_000, 60_000)
        counts = sorted(address_counts[id_,] for id_ in customer_ids)
        rank = permille / 1000 * group_size
        tolerance = group_size / 1000 + 1
        assert group_size == len(counts)
        min_rank = bisect_left(counts, quantile) + 1
        max_rank = bisect_right(counts, quantile)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= rank <= max_rank + tolerance
        )


def test_finds_heavy_hitters_in_high_cardinality_feed(spark):
    buyer_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2"
    buyer_expr += " WHEN id % 600 = 5 THEN -3 ELSE id END"
    feed = spark.range(600_000).selectExpr(f"string({buyer_expr}) AS buyer_id")
    heavy_hitters = rows(sketches.find_heavy_hitters(feed))
    assert [(buyer, total) for buyer, _, total in heavy_hitters] == [
        (-2, 600_000),
        (-1, 600_000),
    ]
    assert [estimate for _, estimate, _ in heavy_hitters] == pytest.approx(
        [3000, 200_000], abs=1500
    )


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(spark):
    members = spark.range(100_000).selectExpr("int(id * 2)")
    bloom = sketches.build_bloom_filter(members.union(members))
    probed = sketches.might_contain(spark.range(200_000), "id", bloom, "maybe")
    positives = to_row_multiset(
        probed.filter("maybe").select((F.col("id") % 2 == 0).alias("member"))
    )
    assert positives[True,] == 100_000
    assert positives[False,] < 500
    assert bloom.count() * 64 < 100_000 * 2.2


def test_estimates_are_exact_on_small_edge_case_tables(spark, awkward_tables):
    buyers = [
        brute_force.number(row["buyer_id"]) for row in records(awkward_tables, FEED)
    ]
    counts = Counter(buyer for buyer in buyers if buyer is not None)
    other_sets = {
        "export": {
            brute_force.number(row["entity_id"])
            for row in records(awkward_tables, EXPORT)
        },
        "scope": {row["entity_id"] for row in records(awkward_tables, SCOPE)},
    }
    assert rows(analysis.approx_scope_overlap(spark, awkward_tables)) == [
        (name, len(counts), len(ids - {None}), len(ids & set(counts)))
        for name, ids in other_sets.items()
    ]
    heavy_hitters = rows(analysis.approx_heavy_buyers(spark, awkward_tables))
    assert {(id_, n, counts.total()) for id_, n in counts.items() if n > 1} <= set(
        heavy_hitters
    )
    customer_ids = sorted(
        row["entity_id"] for row in records(awkward_tables, CUSTOMERS)
    )
    flags = rows(analysis.approx_customer_prefilter(spark, awkward_tables))
    assert flags == [(id_, id_ in counts) for id_ in customer_ids]


def test_day_with_only_invalid_ids_has_zero_buyers(feed):
    mostly_invalid_feed = feed.withColumn(
        "buyer_id", F.when(parse_id("buyer_id") == 99, "99")
    )
    daily_counts = sketches.estimate_buyers_by_day(
        sketches.daily_buyer_sketches(mostly_invalid_feed)
    )
    assert [day[1:] for day in rows(daily_counts)] == [(3, 0, 0), (3, 1, 1)]
