"""Partition a database's tables by key range, and report which partitions a run rewrote.

Once partitioned, jobs rewrite only the partitions they modify, snapshots are zero-copy, and a
rollback mostly just restores references to the previous partitions. Addresses are indexed by owner,
so a purge and its rollback also read and validate only the partitions with in-scope addresses.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.functions import bucket_of
from readdress.operators.changes import get_keys_in_scope
from readdress.operators.checks import counts_match
from readdress.operators.stacking import union_with_label
from readdress.plans.publishing import publish_if_valid
from readdress.schema import ADDRESSES, CUSTOMERS
from readdress.sources.catalog import Database, Run
from readdress.sources.ranges import RANGE_COLUMN, RangePartitionedTable
from readdress.sources.scratch import materialize

JOB = "split"

_TABLES = (CUSTOMERS, ADDRESSES)
_INDEX_COLUMNS = {ADDRESSES: "parent_id"}


def partition_by_key_range(database: Database, run_id: str, width: int) -> Run:
    """Publish both tables in partitions of ``width`` keys. This is their last full rewrite."""
    run = Run.start(database, run_id, JOB, {"width": width})
    inputs = dict(zip(_TABLES, run.inputs(*_TABLES)))

    def write_partitioned(name: str) -> RangePartitionedTable:
        return RangePartitionedTable.write(
            inputs[name], width, run.folder(name), _INDEX_COLUMNS.get(name)
        )

    run.store_all({name: partial(write_partitioned, name) for name in inputs})
    publish_if_valid(
        run, {name: counts_match(inputs[name], run.table(name)) for name in inputs}
    )
    return run


def range_report(run: Run) -> DataFrame | None:
    """Report final and changed row counts and ``reused`` per ``table_name`` and ``key_range``.

    Returns None unless the tables had the same range partitioning before and after the run.
    """
    versions = {name: pair for name in _TABLES if (pair := run.ranged_versions(name))}
    if not versions:
        return None
    report_tasks = (
        partial(after.changes_since, before) for after, before in versions.values()
    )
    return union_with_label(
        "table_name", dict(zip(versions, concurrently(run.spark, *report_tasks)))
    )


def scope_range_stats(addresses: RangePartitionedTable, scope: DataFrame) -> DataFrame:
    """Count total and in-scope rows per ``key_range``; flag the ranges a job on ``scope`` scans."""
    scanned_ranges = materialize(
        addresses.ranges_with("parent_id", scope).select(RANGE_COLUMN)
    )
    scoped_keys = get_keys_in_scope(addresses.rows_in(scanned_ranges), scope)
    counts = scoped_keys.groupBy(
        bucket_of("entity_id", addresses.width).alias(RANGE_COLUMN)
    ).count()
    return (
        addresses.ranges.join(
            scanned_ranges.withColumn("opened", F.lit(True)), RANGE_COLUMN, "left"
        )
        .join(counts, RANGE_COLUMN, "left")
        .select(
            RANGE_COLUMN,
            F.col("rows").alias("row_count"),
            F.isnotnull("opened").alias("opened"),
            F.zeroifnull("count").alias("scope_rows"),
        )
    )
