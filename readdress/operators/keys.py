"""Generate auto-increment surrogate keys without moving all rows to a single partition."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.sources.scratch import materialize


def next_id(df: DataFrame, key: str = "entity_id") -> DataFrame:
    """Return one row with ``next_id``: the maximum ``key`` plus 1, or 1 for an empty table."""
    return df.agg((F.coalesce(F.max(key), F.lit(0)) + 1).alias("next_id"))


def next_unused_id(*key_dfs: DataFrame) -> DataFrame:
    """Return ``next_id`` across single-column DataFrames, such as live, saved and logged keys."""
    return next_id(reduce(DataFrame.union, key_dfs).toDF("entity_id"))


def assign_ids(
    df: DataFrame, start: int | Column, *order: str | Column, name: str = "entity_id"
) -> DataFrame:
    """Assign consecutive ids from ``start``, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Spark resamples
    range boundaries on every action, so the partitions are materialized before they are read. Only
    one summary row per shuffle partition is collected, to compute the partition offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_tick"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    rows_before = 0
    for partition_id, min_monotonic_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_monotonic_id
        rows_before += row_count
    row_index = F.expr(
        f"_tick + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned.withColumn(name, row_index + start).drop("_range", "_tick")
