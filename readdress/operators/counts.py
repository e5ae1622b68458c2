"""Compute and compare row counts for tables and groups."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import total, verdict
from readdress.operators.dedupe import distinct_keys


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def compare_scalars(
    left: DataFrame, right: DataFrame, op: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compare two scalar results with ``op``, returning both values and a ``verdict`` in one row."""
    values = left.toDF("left_value").withColumn("right_value", right.scalar())
    return values.withColumn(
        "verdict", verdict(op(F.col("left_value"), F.col("right_value")))
    )


def check_empty(violations: DataFrame) -> DataFrame:
    """Return a single-row ``verdict`` on whether ``violations`` is empty. Stops at the first row."""
    return violations.sparkSession.range(1).select(
        verdict(~violations.exists()).alias("verdict")
    )


def count_by_key(df: DataFrame, key: str, output_col: str = "row_count") -> DataFrame:
    """Count the rows for each value of ``key``."""
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def find_cardinality_violations(
    df: DataFrame, key: str, expected: int = 1
) -> DataFrame:
    """Return the groups whose row count is not ``expected``. Keys with no rows are not reported."""
    return count_by_key(df, key).filter(F.col("row_count") != expected)


def with_address_count(
    customers: DataFrame, addresses: DataFrame, output_col: str
) -> DataFrame:
    """Add each customer's address count as ``output_col``, defaulting to 0."""
    counts = count_by_key(addresses, "parent_id", output_col).withColumnRenamed(
        "parent_id", "entity_id"
    )
    return customers.join(counts, "entity_id", "left").fillna({output_col: 0})


def summarize_scope_addresses(addresses: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the address count and the minimum and maximum address key for each in-scope ID."""
    address_stats = addresses.groupBy("parent_id").agg(
        F.count("*").alias("address_count"),
        F.min("entity_id").alias("first_key"),
        F.max("entity_id").alias("last_key"),
    )
    scope_ids = distinct_keys(scope, "entity_id", "parent_id")
    return scope_ids.join(address_stats, "parent_id", "left").fillna(
        {"address_count": 0}
    )


def compute_left_join_counts(
    current: DataFrame, backup: DataFrame, key: str
) -> DataFrame:
    """Compute per-key row counts for a left join of live to backup rows without running the join.

    Joining m live rows to n backup rows yields m * n rows, or m unmatched rows if n is 0.
    ``paired_live`` counts all output rows and ``paired_saved`` counts the matched ones. Multiplying
    the counts avoids the join explosion that a single large account would cause.
    """
    combined = current.select(key, F.lit(1).alias("live")).union(
        backup.select(key, F.lit(0))
    )
    counts = combined.groupBy(key).agg(
        total("live").alias("live_count"), total(1 - F.col("live")).alias("saved_count")
    )
    match_count = F.when(F.isnotnull(key), F.col("saved_count")).otherwise(0)
    return counts.withColumns(
        {
            "paired_live": F.col("live_count") * F.greatest(match_count, F.lit(1)),
            "paired_saved": F.col("live_count") * match_count,
        }
    )


def find_group_count_mismatches(
    counts: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return the groups from ``compute_left_join_counts`` where the two count columns differ."""
    return counts.filter(F.col(left_col) != F.col(right_col))
