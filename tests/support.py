"""Test helpers for building small DataFrames and comparing results."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from random import Random
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readdress.sources.tables import table_path


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def ids(spark: SparkSession, *values) -> DataFrame:
    """Create a scope DataFrame with ``values`` as its ``entity_id`` column."""
    return frame(spark, "entity_id bigint", [(value,) for value in values])


def to_row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but counting duplicates."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sorted(
        to_row_multiset(df, *columns).elements(),
        key=lambda row: [(v is not None, v) for v in row],
    )


def keys(df: DataFrame, column: str = "entity_id") -> list:
    """Collect the values of ``column`` in ascending order."""
    return [value for (value,) in rows(df, column)]


def records(folder: str, table: str) -> list[dict]:
    """Read a Parquet table from ``folder`` as a list of dicts, without using Spark."""
    return pq.read_table(table_path(folder, table)).to_pylist()


def run_duckdb_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_results_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_row_multiset(actual) == to_row_multiset(expected)


def create_wide_table(spark: SparkSession, path: str, num_rows: int) -> DataFrame:
    """Write and read back a table with sequential keys and a random 2,000-byte ``note`` per row."""
    notes = [(key, Random(key).randbytes(1000).hex()) for key in range(num_rows)]
    frame(spark, "entity_id long, note string", notes).write.parquet(path)
    return spark.read.parquet(path)


def measure_shuffle_bytes[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run ``action`` and return its result and the total shuffle bytes written by its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    assert stages
    return result, sum(
        store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark would start executing, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
