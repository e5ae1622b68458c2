"""Replay static tables through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.sources.scratch import new_scratch_path
from readdress.streaming.batches import StreamJob

Job = TypeVar("Job", bound=StreamJob)


class FileStreamSource:
    """A streaming source backed by a shared directory of Parquet files."""

    def __init__(self, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._folder = new_scratch_path(self._spark, "inbox")

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the source directory as new files."""
        df.write.mode("append").parquet(self._folder)

    def stream(self) -> DataFrame:
        """Read the source directory as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(self._folder)


def replay(
    job_factory: Callable[[str], Job], *dfs: DataFrame, order: str | None = None
) -> Job:
    """Stream all rows of ``dfs`` through the job that ``job_factory`` builds from a base path.

    The input is split into two chunks. The job stops after the first, and a new instance resumes
    from the checkpoint for the second. If ``order`` names a numeric column, lower values arrive
    first; otherwise the arrival order is arbitrary.
    """
    spark = dfs[0].sparkSession
    base_path = new_scratch_path(spark, "stream")
    sources = [FileStreamSource(df) for df in dfs]
    for chunks in zip(*(_split_in_half(df, order) for df in dfs)):
        concurrently(
            spark, *(partial(source.deliver, df) for source, df in zip(sources, chunks))
        )
        job = job_factory(base_path)
        job.start(*(source.stream() for source in sources)).awaitTermination()
    return job


def _split_in_half(df: DataFrame, order: str | None) -> tuple[DataFrame, DataFrame]:
    if order is None:
        in_first_half = F.xxhash64(*df.columns) < 0
    else:
        median = df.agg(F.percentile_approx(order, 0.5, 100)).first()[0]
        in_first_half = F.coalesce(F.col(order) <= F.lit(median), F.lit(False))
    return df.filter(in_first_half), df.filter(~in_first_half)
