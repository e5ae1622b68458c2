"""Delivered files archived in a table, one row per file: ``file_name`` and full ``content``."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.sources.delimited import MANIFEST
from readdress.sources.scratch import new_scratch_path, qualified_uri


def unpack_archive(archive: DataFrame) -> str:
    """Extract the files byte for byte into a new shared directory and return its path.

    Files are written on the executors. Archived names are arbitrary strings and unsafe as paths,
    so each file is stored under a hash of its name. The manifest records the original names.
    """
    output_dir = new_scratch_path(archive.sparkSession, "delivery")
    uri = qualified_uri(archive.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with filesystem.open_output_stream(f"{root}/{name}") as file:
                    file.write(content.as_buffer())
            yield batch.drop_columns("content")

    hashed_name = F.concat(F.sha2("file_name", 256), F.lit(".csv")).alias("file_name")
    files_df = archive.select(
        hashed_name, F.col("file_name").alias("given_name"), "content"
    )
    manifest_df = files_df.mapInArrow(write_files, files_df.drop("content").schema)
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST}")
    return output_dir
