"""Distributed recursive file listing, one directory level at a time.

Spark's built-in listing silently skips names that begin with ``_`` or ``.``, and its scans silently
skip empty files. No input file may be dropped that way.
"""

from collections.abc import Iterator
from functools import partial, reduce
from posixpath import dirname, relpath

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readdress.errors import BadInput
from readdress.sources.scratch import exists, materialize, qualified_uri

# ``size`` is null for directories.
_FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "file_name": pa.string(), "size": pa.int64()}
)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, relative ``file_name`` and ``size`` for a file or all files under a directory.

    Only Hadoop's marker and checksum files are excluded: an empty ``_SUCCESS``, and ``.x.crc`` next
    to ``x``. The result is materialized, so files that arrive later do not change it.
    """
    if not exists(spark, path):
        raise BadInput(f"{path} does not exist")
    list_entries = partial(_entries, qualified_uri(spark, path))
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directories = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    files_by_level = []
    while True:
        observation = Observation()
        is_directory = F.isnull("size")
        entries = directories.mapInArrow(
            list_entries, from_arrow_schema(_FILE_ENTRY_SCHEMA)
        )
        level = materialize(
            entries.observe(observation, F.count_if(is_directory).alias("folders"))
        )
        files_by_level.append(level.where(~is_directory))
        if not (num_directories := observation.get["folders"]):
            return reduce(DataFrame.union, files_by_level)
        directories = level.where(is_directory).repartition(
            min(num_directories, max_tasks), "path"
        )


def _entries(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each ``path``. An empty path refers to ``uri`` itself."""
    filesystem, root = FileSystem.from_uri(uri)
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        if not path and (root_info := filesystem.get_file_info(root)).is_file:
            base_dir, entries = dirname(root), [root_info]
        else:
            base_dir, entries = root, filesystem.get_file_info(
                FileSelector(path or root)
            )
        checksum_names = {f".{entry.base_name}.crc" for entry in entries}
        directories = [entry for entry in entries if entry.type == FileType.Directory]
        files = [
            entry
            for entry in entries
            if entry.is_file and entry.base_name not in checksum_names
        ]
        rows = [
            {
                "path": entry.path,
                "file_name": relpath(entry.path, base_dir),
                "size": entry.size,
            }
            for entry in directories + files
            if entry.size != 0 or entry.base_name != "_SUCCESS"
        ]
        yield from pa.Table.from_pylist(rows, _FILE_ENTRY_SCHEMA).to_batches(10_000)
