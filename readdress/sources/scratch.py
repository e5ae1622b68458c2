"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Directories created by ``materialize``, keyed by the DataFrame that reads them.
# ``release_materialized`` deletes only these.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Return whether the session has a checkpoint directory."""
    return bool(_checkpoint_dir(spark))


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, raising if none is configured."""
    root = _checkpoint_dir(spark)
    if not root:
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{require_checkpoint_dir(spark)}/readdress/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to scratch storage with the given Parquet ``options`` and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual size. Each call creates a unique directory, deleted at the latest on application exit.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    df.write.options(**options).parquet(staging_dir)
    filesystem, path = _hadoop_path(spark, staging_dir)
    filesystem.deleteOnExit(path)
    materialized = spark.read.schema(df.schema).parquet(staging_dir)
    _materialized_paths[materialized] = staging_dir
    if (tables := _temporary_tables.get()) is not None:
        tables.append(materialized)
    return materialized


def release_materialized(*tables: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other tables are ignored."""
    for table in tables:
        if staging_dir := _materialized_paths.pop(table, None):
            filesystem, path = _hadoop_path(table.sparkSession, staging_dir)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Yield a list tracking tables materialized in the block; release those still in it on exit."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield tables
    finally:
        _temporary_tables.reset(token)
        release_materialized(*tables)


class OwnedParquetTable:
    """A Parquet directory that this instance created and can therefore safely delete.

    Creation fails if ``folder`` exists, so pre-existing data can never be deleted.
    """

    def __init__(self, rows: DataFrame, folder: str):
        rows.write.mode("errorifexists").parquet(folder)
        self._filesystem, self._path = _hadoop_path(rows.sparkSession, folder)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.exists(path)


def escape_glob_path(location: str) -> str:
    """Escape glob metacharacters so that readers treat ``location`` as a literal path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in ``folder`` that match ``pattern``, on any file system Spark supports."""
    filesystem, path = _hadoop_path(spark, f"{escape_glob_path(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` as Spark would and return a PyArrow-compatible absolute URI."""
    filesystem, path = _hadoop_path(spark, location)
    return re.sub(
        r"^s3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


def _checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
