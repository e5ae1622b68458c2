"""Salted joins for skewed keys.

Shared accounts create hot keys in both the feed and the address table, and null is the most common
default. Adaptive query execution only splits a skewed join when both sides read directly from a
shuffle, which excludes the aggregated lookups most jobs here use. So hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT = "_salt"

# Hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
# Salt buckets are hash-partitioned, so they must be small to keep partitions balanced.
_HOT_SIZE = 1 / 4
_SLICE_SIZE = 1 / 32

# Shard sketches by key so that no single task has to merge all of them.
_SHARDS = 64
_TRACKED_PER_SHARD = 256


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "entity_id",
    drawn_from: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    If either side fits Spark's broadcast threshold, skew cannot overload a task and a plain join is
    used. Otherwise, one scan of the join key detects hot keys. Their rows are salted with a hash of
    ``spread_by``, and only their lookup rows are replicated. The result is the same either way, and
    salts are deterministic across task retries.

    If ``rows`` is the output of earlier joins, pass its source table as ``drawn_from``. Hot key
    detection then scans that table instead of recomputing the joins.

    Spark estimates a stored table's size from its compressed files. Disable ``broadcast`` for
    inputs that may be much larger in memory.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    join_keys = [on] if isinstance(on, str) else list(on)

    def join(left: DataFrame, right: DataFrame, *salt_cols: str) -> DataFrame:
        return left.join(
            right if broadcast else right.hint("merge"), [*join_keys, *salt_cols], how
        )

    if (
        spread_by in join_keys
        or broadcast
        and (fits_broadcast(lookup) or fits_broadcast(rows))
    ):
        return join(rows, lookup)

    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    salt_count = hot_key_salt_counts(
        rows if drawn_from is None else drawn_from, key_hash
    )
    if salt_count is None:
        return join(rows, lookup)
    salted_rows = rows.withColumn(_SALT, F.pmod(F.hash(spread_by), salt_count))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return join(salted_rows, replicated_lookup, _SALT).drop(_SALT)


def hot_key_salt_counts(rows: DataFrame, key_hash: Column) -> Column | None:
    """Return the salt count for each row's key (1 unless hot), or None if there are no hot keys."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = rows.select(key_hash.alias("key"))
    salt_counts = _estimate_salt_counts(
        _KeyHashes(hashes.semanticHash(), hashes), partitions
    )
    if not salt_counts:
        return None
    map_entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    return F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), key_hash), F.lit(1)
    )


def shard_id(key: str) -> Column:
    """Hash keys into a fixed number of shards whose sketches can be merged in parallel."""
    return F.pmod(F.hash(key), F.lit(_SHARDS)).alias("shard")


def frequent_keys(keys: DataFrame, share: float) -> DataFrame:
    """Find keys whose estimated fraction of the rows is at least ``share``.

    Returns ``key``, ``estimated_rows`` and ``total_rows``. ``keys`` must have a single column with
    no nulls. The estimation error is about 0.01% of the total row count.
    """
    top_k = F.expr(f"approx_top_k(key, {_TRACKED_PER_SHARD}, {_TRACKED_PER_SHARD})")
    return (
        keys.toDF("key")
        .groupBy(shard_id("key"))
        .agg(F.count("*").alias("rows"), top_k.alias("top"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.flatten(F.collect_list("top")).alias("top"),
        )
        .select(F.inline("top").alias("key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * share)
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = broadcast_threshold(df.sparkSession)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


@dataclass(frozen=True)
class _KeyHashes:
    """Cache key for a DataFrame of key hashes, compared by the semantic hash of its plan."""

    plan: int
    hashes: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _estimate_salt_counts(keys: _KeyHashes, partitions: int) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets.

    Cached because a job often joins on the same key of a table many times. A stale entry can only
    make partitions less balanced; it never changes the join result.
    """
    hot_keys = frequent_keys(keys.hashes, share=_HOT_SIZE / partitions)
    return {
        key: min(math.ceil(count / total_rows * partitions / _SLICE_SIZE), count)
        for key, count, total_rows in hot_keys.filter(
            F.col("estimated_rows") > 1
        ).collect()
    }
