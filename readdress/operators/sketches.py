"""Approximate statistics for sizing a run, computed from mergeable per-task sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readdress.functions import ColumnOrName, all_of, parse_id, total
from readdress.operators.counts import with_address_count
from readdress.operators.membership import add_membership_flag
from readdress.operators.skew import frequent_keys, shard_id
from readdress.operators.stacking import union_with_label

# Standard errors: 0.8% for HLL (2**14 registers), 0.4% for theta (2**10 samples per ID shard).
_HLL_LG_K = 14
_THETA_LG_K = 10

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# A Bloom block has eight 64-bit words. At 32 IDs per block, the false positive rate is about 0.1%.
_BLOOM_WORDS = 8
_IDS_PER_BLOCK = 32


def daily_buyer_sketches(feed: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of buyers for each ``feed_day``."""
    return (
        feed.filter(F.isnotnull("submitted_at"))
        .groupBy(F.col("submitted_at").cast("date").alias("feed_day"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_agg(parse_id("buyer_id"), _HLL_LG_K).alias("buyers"),
        )
    )


def estimate_buyers_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct buyers.

    The unpartitioned window only processes one small row per day.
    """
    running_window = Window.orderBy("feed_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "feed_day",
        "feed_rows",
        F.hll_sketch_estimate("buyers").alias("day_buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(running_window)).alias(
            "buyers_so_far"
        ),
    )


def estimate_overlaps(ids: DataFrame, other_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the overlap between ``ids`` and each of ``other_sets`` using theta sketches.

    Returns the distinct counts ``ids``, ``other_ids`` and ``shared_ids`` per ``other_set``. Each
    input must have a single column; duplicates and nulls are ignored.
    """
    labeled_ids = union_with_label(
        "set", dict(enumerate(df.toDF("id") for df in (ids, *other_sets.values())))
    )
    sketches = labeled_ids.groupBy(shard_id("id")).agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("set") == n, F.col("id")), _THETA_LG_K
            ).alias(f"s{n}")
            for n in range(len(other_sets) + 1)
        )
    )

    def estimate_cardinality(sketch: ColumnOrName) -> Column:
        """Sum the per-shard estimates, which are additive because shards are disjoint."""
        return total(F.theta_sketch_estimate(sketch))

    overlap_structs = (
        F.struct(
            F.lit(name).alias("other_set"),
            estimate_cardinality("s0").alias("ids"),
            estimate_cardinality(f"s{n}").alias("other_ids"),
            estimate_cardinality(F.theta_intersection("s0", f"s{n}")).alias(
                "shared_ids"
            ),
        )
        for n, name in enumerate(other_sets, start=1)
    )
    return (
        sketches.agg(F.array(*overlap_structs).alias("sets"))
        .select(F.inline("sets"))
        .withColumn("shared_ids", F.least("shared_ids", "ids", "other_ids"))
    )


def address_count_quantiles(
    customers: DataFrame,
    addresses: DataFrame,
    scope: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of the address count per customer, inside and outside ``scope``."""
    flagged_customers = add_membership_flag(
        customers.select("entity_id"), "entity_id", scope, "in_scope"
    )
    quantiles = F.percentile_approx(
        "owned", [p / 1000 for p in permilles], _QUANTILE_ACCURACY
    )
    return (
        with_address_count(flagged_customers, addresses, "owned")
        .groupBy("in_scope")
        .agg(
            F.count("*").alias("customers"),
            F.map_from_arrays(F.lit(list(permilles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("permille", "addresses"))
        .select("in_scope", "permille", "customers", "addresses")
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all buyers with at least ``min_share`` of the rows that have a parseable buyer ID.

    Buyers below half of ``min_share`` are never returned. The threshold is midway between the two
    bounds, so sketch error cannot violate either guarantee.
    """
    buyers = feed.select(parse_id("buyer_id").alias("id")).dropna()
    return frequent_keys(buyers, min_share * 0.75).withColumnRenamed(
        "key", "customer_id"
    )


def build_bloom_filter(ids: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter from a single ID column, using about two bytes per ID.

    Each ID sets one bit in every word of one block. The filter is a DataFrame with one row per
    block, built by aggregation and probed by join, so it never has to fit on one machine.
    """
    ids = ids.toDF("id").dropna()
    distinct_count = F.hll_sketch_estimate(F.hll_sketch_agg("id"))
    num_blocks = ids.agg(distinct_count).first()[0] // _IDS_PER_BLOCK + 1
    words = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in _bloom_bits("id").items()
    )
    return (
        ids.groupBy(
            F.pmod(F.xxhash64(F.col("id").cast("bigint")), F.lit(num_blocks)).alias(
                "block"
            )
        )
        .agg(*words)
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def might_contain(
    df: DataFrame, id_col: str, bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Test the unique column ``id_col`` against ``bloom`` and add the result as ``flag_col``.

    False positives are rare, and there are no false negatives.
    """
    num_blocks = bloom.agg(F.max("blocks")).first()[0]
    if num_blocks is None:
        return df.withColumn(flag_col, F.lit(False))
    block = F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(num_blocks))
    all_bits_set = all_of(
        F.expr(f"({word} & {mask}) != 0") for word, mask in _bloom_bits(id_col).items()
    )
    joined_df = df.withColumn("block", block).join(bloom, "block", "left")
    return joined_df.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(flag_col)
    )


def _bloom_bits(id_col: str) -> dict[str, str]:
    """Return a SQL single-bit mask for each word, selected by six bits of a second hash."""
    second_hash = f"xxhash64(bigint(`{id_col}`), 1)"
    return {
        f"word{n}": f"shiftleft(1L, int(shiftright({second_hash}, {6 * n}) & 63))"
        for n in range(_BLOOM_WORDS)
    }
