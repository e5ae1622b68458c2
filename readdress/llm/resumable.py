"""Checkpoint pipeline stages to a directory so that a failed run can resume where it stopped."""

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.sources.scratch import exists, glob, temporary_tables
from readdress.sources.tables import read_table, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_TABLES = ("documents", "labels", "benchmark")
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class StageResult(NamedTuple):
    """A stage's output, its checkpoint path, and whether it was reused from an earlier run."""

    name: str
    docs: DataFrame
    path: str
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
    settings: str = "",
) -> Iterator[StageResult]:
    """Run ``stages`` on ``documents`` in ``input_dir``, checkpointing each under ``output_dir``.

    Each stage attempt writes to a new directory keyed by its upstream input. Completed checkpoints
    are reused and partial ones are ignored; nothing is overwritten or deleted. Rerunning a stage
    also reruns all downstream stages. All stages rerun if an input file's name, size or
    modification time changes, or if ``settings`` changes. That string should describe everything
    else the stages depend on.
    """
    docs = read_table(spark, input_dir, "documents")
    lineage_id = f"{_fingerprint_inputs(spark, input_dir)} {settings}"
    for stage_number, (name, stage_fn) in enumerate(stages, 1):
        stage_dir = f"{output_dir.rstrip('/')}/{stage_number}_{name}"
        cache_key = hashlib.sha256(lineage_id.encode()).hexdigest()[:16]
        if success_markers := glob(spark, stage_dir, f"{cache_key}-*/_SUCCESS"):
            lineage_id = success_markers[0].split("/")[-2]
        else:
            lineage_id = f"{cache_key}-{uuid.uuid4().hex}"
            with temporary_tables():
                result = stage_fn(spark, docs, input_dir)
                result.write.options(**_WRITE_OPTIONS).parquet(
                    f"{stage_dir}/{lineage_id}"
                )
        docs = spark.read.parquet(path := f"{stage_dir}/{lineage_id}")
        yield StageResult(name, docs, path, reused=bool(success_markers))


def _fingerprint_inputs(spark: SparkSession, input_dir: str) -> int:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    paths = [
        path
        for name in _INPUT_TABLES
        if exists(spark, path := table_path(input_dir, name))
    ]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
