"""Skew-tolerant running aggregates per key.

A plain window processes each key in one task. Here, a hot key's rows are instead range-partitioned
into slices by sort order. Each slice is partially aggregated, then prefixed with a carry-in row
that aggregates all preceding slices. Full rows are shuffled once and nothing is broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_SLICE, _GIVEN = "_slice", "_given"

# Slices are hash-partitioned, so each partition needs several to balance the load.
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8

# Slice boundaries need microsecond precision to split rows that share a timestamp.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Fold(NamedTuple):
    """An ``aggregate`` function and its input ``value``.

    The function must ignore nulls and be able to merge its own partial results, as ``F.sum``,
    ``F.min``, ``F.max`` and ``F.bit_xor`` do. Express a count as a sum of ones.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregations: Mapping[str, Fold],
    *,
    ties: Sequence[str] = (),
    inclusive: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add a running aggregate column for each entry in ``aggregations``.

    Rows are grouped by ``group_cols``, including null keys; if it is empty, the table is one group.
    They are sorted by ``order``, with null lowest, then by the tiebreakers in ``ties``. Only rows
    that differ in ``order`` can be split across tasks, so reserve ``ties`` for wide values. The
    current row is included only if ``inclusive`` is set. Aggregating no values yields null.

    The ``group_cols`` and ``order`` columns are scanned up to three extra times, so materialize
    ``df`` if it is expensive to compute.
    """
    slice_id = _slice_numbers(df, group_cols, order)
    rows = df.withColumns({name: agg.value for name, agg in aggregations.items()})
    sort_fn = F.desc if descending else F.asc
    if slice_id is None:
        partition_cols = list(group_cols)
        sort_cols = [*order, *ties]
    else:
        rows = rows.withColumn(_SLICE, slice_id)
        prefix_df = _slice_prefix_aggregates(
            rows, group_cols, aggregations, sort_fn
        ).withColumn(_GIVEN, F.lit(descending))
        input_df = rows.withColumn(_GIVEN, F.lit(not descending))
        rows = input_df.unionByName(prefix_df, allowMissingColumns=True)
        partition_cols = [*group_cols, _SLICE]
        sort_cols = [_GIVEN, *order, *ties]

    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(*map(sort_fn, sort_cols))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    rows = rows.withColumns(
        {
            name: agg.aggregate(name).over(running_window)
            for name, agg in aggregations.items()
        }
    )
    return (
        rows
        if slice_id is None
        else rows.filter(F.col(_GIVEN) != descending).drop(_SLICE, _GIVEN)
    )


def _slice_prefix_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregations: Mapping[str, Fold],
    sort_fn: Callable[[str], Column],
) -> DataFrame:
    """Return one row per slice, aggregating all preceding slices in its group."""
    prefix_window = Window.partitionBy(list(group_cols)).orderBy(sort_fn(_SLICE))
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.filter(F.isnotnull(_SLICE))
        .groupBy(*group_cols, _SLICE)
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregations.items()))
        .withColumns(
            {
                name: agg.aggregate(name).over(prefix_window)
                for name, agg in aggregations.items()
            }
        )
    )


def _slice_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> Column | None:
    """Return an expression for each row's slice number, or None if no group needs splitting.

    Slice numbers increase with ``order`` and are null for groups that are not split. As in range
    partitioning, boundaries come from a fixed-size sample per shuffle partition. They are plan
    literals, so task retries use the same ones. The choice of boundaries never affects the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE
    group_hash = F.xxhash64(F.lit(0), *group_cols)
    sort_key = F.struct(group_hash.alias("_group"), *order)
    sort_keys_df = df.select(sort_key.alias("place"))
    sample = (
        sort_keys_df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .orderBy("place")
        .limit(2 * sample_size)
        .select("place._group", F.to_json("place", _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    boundaries = [
        boundary
        for _, group_samples in groupby(sample, itemgetter(0))
        for boundary in list(group_samples)[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    if not boundaries:
        return None
    hot_groups, boundaries_json = zip(*boundaries)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries_json)}]"),
        ArrayType(sort_keys_df.schema["place"].dataType),
    )
    return F.when(
        group_hash.isin(sorted(set(hot_groups))),
        _bisect_right(sort_key, boundary_array, len(boundaries)),
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of length ``size``."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [1 << bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
