"""Read and write Parquet directories and catalog tables. Existing data is never overwritten."""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from readdress.concurrency import concurrently
from readdress.errors import SnapshotExistsError
from readdress.schema import LEDGER_SCHEMA
from readdress.sources.ranges import RangePartitionedTable
from readdress.sources.scratch import exists


class BucketSpec(NamedTuple):
    """The bucket count and bucketing columns of a catalog table."""

    count: int
    columns: list[str]


def open_table(spark: SparkSession, source: str) -> DataFrame | RangePartitionedTable:
    """Open ``source`` as a range-partitioned table if it is a listing, otherwise as a DataFrame."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    return RangePartitionedTable.from_listing(df) or df


def rows_of(table: DataFrame | RangePartitionedTable) -> DataFrame:
    """Return all rows of an opened table."""
    return table.rows if isinstance(table, RangePartitionedTable) else table


def prune_partitions(
    table: DataFrame | RangePartitionedTable, column: str, ids: DataFrame
) -> DataFrame:
    """Read ``table``, skipping key ranges in which ``column`` cannot match any of ``ids``."""
    if isinstance(table, RangePartitionedTable):
        return table.rows_in(table.ranges_with(column, ids))
    return table


def exclude_shared_partitions(
    spark: SparkSession, left: str, right: str
) -> list[DataFrame]:
    """Read two versions of a table, skipping shared key ranges since those are identical."""
    tables = [open_table(spark, source) for source in (left, right)]
    if all(isinstance(table, RangePartitionedTable) for table in tables):
        return [
            table.rows_apart_from(other) for table, other in zip(tables, tables[::-1])
        ]
    return list(map(rows_of, tables))


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a Parquet path (anything with a slash) or a catalog table such as ``shop.orders``."""
    return rows_of(open_table(spark, source))


def table_exists(spark: SparkSession, source: str) -> bool:
    """Return whether the path or catalog table ``source`` exists."""
    return exists(spark, source) if "/" in source else spark.catalog.tableExists(source)


def get_bucket_spec(spark: SparkSession, source: str) -> BucketSpec | None:
    """Return a catalog table's bucket spec, or None for an unbucketed table or a path."""
    if "/" in source:
        return None
    (description,) = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:t) AS JSON", {"t": source}
    ).collect()
    metadata = json.loads(description[0])
    num_buckets = metadata.get("num_buckets")
    return BucketSpec(num_buckets, metadata["bucket_columns"]) if num_buckets else None


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return scan_table(spark, table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``folder``, listing their files concurrently."""
    return concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def snapshot_table(
    df: DataFrame,
    target: str,
    partition_by: str | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Copy ``df`` into the new catalog table ``target`` and return that table."""
    spark = df.sparkSession
    if spark.catalog.tableExists(target):
        raise SnapshotExistsError(f"{target} exists and will not be overwritten")
    writer = df.write.bucketBy(*buckets) if buckets else df.write
    writer.saveAsTable(target, "parquet", "errorifexists", partition_by)
    return spark.table(target)


def write_scope(customers: DataFrame, path: str) -> DataFrame:
    """Write the distinct non-null customer ids for later checks, purges and rollbacks."""
    return write_table(customers.select("entity_id").dropna().distinct(), path)


def create_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Return the ledger table ``target``, creating an empty one if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:target) ({LEDGER_SCHEMA}) USING parquet",
        args={"target": target},
    )
    return spark.table(target)


def store_ledger(ledger: DataFrame, target: str) -> DataFrame:
    """Append only the ledger entries not already in ``target``, so the write is idempotent."""
    spark = ledger.sparkSession
    existing = create_ledger(spark, target)
    ledger.join(existing, "id", "left_anti").select(existing.columns).write.insertInto(
        target
    )
    return spark.table(target)
