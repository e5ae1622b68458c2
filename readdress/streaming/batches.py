"""Exactly-once, append-only Parquet output for ``foreachBatch``."""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readdress.errors import RunConflict
from readdress.operators.membership import KeyPushdownFilter
from readdress.sources.scratch import OwnedParquetTable, exists, glob, temporary_tables

# Number of adjacent, equal-sized segments compacted into one segment at the next level.
_COMPACTION_FAN_IN = 4

# Spark's retention for superseded state, in batches. Segments use the same retention.
_MIN_BATCHES_TO_RETAIN_KEY = "spark.sql.streaming.minBatchesToRetain"


class BatchTable:
    """An append-only table written by consecutive micro-batches, starting at batch 0.

    Each batch is written as a segment. Compaction is tiered: every 4th batch compacts the last 4
    segments into one, every 16th compacts the last 4 of those, and so on. A reader opens at most 3
    segments per level and a row is rewritten once per level, so read and write amplification are
    logarithmic in the number of batches. Compacted segments are sorted by ``key`` to enable data
    skipping on lookups. ``reduce`` defines how rows from multiple segments are merged, for example
    by keeping the latest row per key.

    A replayed batch writes a new attempt. Readers use a segment's first attempt that has a
    ``_SUCCESS`` marker, so they never see partial writes or duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._segments = SegmentStore(spark, base_path)
        self._key = key
        self._reduce = reduce

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, run any compaction that is due, and return the batch's committed rows."""
        committed_df = self._write(batch_id, 1, df)
        end = batch_id + 1
        size = _COMPACTION_FAN_IN
        while end % size == 0:
            compacted_df = self._combined(self._paths(end - size, size))
            self._write(end - size, size, compacted_df.orderBy(self._key))
            size *= _COMPACTION_FAN_IN
        return committed_df

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the rows of all batches before ``batch_id``, or None for the first batch."""
        paths, size = [], 1
        while batch_id:
            while batch_id % (size * _COMPACTION_FAN_IN) == 0:
                size *= _COMPACTION_FAN_IN
            batch_id -= size
            paths += self._paths(batch_id, size)
        return self._combined(paths) if paths else None

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        if (committed_df := self.before(self._segments.count_batches())) is None:
            raise RunConflict(
                f"no batch has been stored in {self._segments.folder} yet"
            )
        return committed_df

    def unseen(
        self, batch_id: int, df: DataFrame, key_filter: KeyPushdownFilter
    ) -> DataFrame:
        """Anti-join ``df``, which has one row per key, against the keys of earlier batches."""
        if (history_df := self.before(batch_id)) is None:
            return df
        return df.join(
            key_filter(history_df, self._key).select(self._key), self._key, "left_anti"
        )

    def _write(self, start: int, size: int, df: DataFrame) -> DataFrame:
        compacted_size = size * _COMPACTION_FAN_IN
        compaction_batch_id = start - start % compacted_size + compacted_size - 1
        return self._segments.write(start, size, df, compaction_batch_id)

    def _paths(self, start: int, size: int) -> Iterator[str]:
        """Yield the paths covering ``size`` batches from ``start``, preferring compacted ones."""
        if path := self._segments.find(start, size):
            yield path
        elif size > 1:
            for child_start in range(start, start + size, size // _COMPACTION_FAN_IN):
                yield from self._paths(child_start, size // _COMPACTION_FAN_IN)
        else:
            raise RunConflict(
                f"{self._segments.folder} does not hold batch {start} on its own"
            )

    def _combined(self, paths: Iterator[str]) -> DataFrame:
        return self._reduce(self._segments.scan(*paths))


class SegmentStore:
    """Segments stored at ``<base_path>/<start>-<size>/<attempt>``, each written at least once.

    A superseded segment is deleted after ``spark.sql.streaming.minBatchesToRetain`` batches, so
    readers must finish within that window. Only segments written by this instance are deleted, so
    the last segments from before a restart are never cleaned up.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.folder = base_path
        self._schema = None
        self._own: list[tuple[int, OwnedParquetTable]] = []

    def write(
        self, start: int, size: int, df: DataFrame, superseded_by: int | None = None
    ) -> DataFrame:
        """Write a new attempt for a segment and return the rows of its first committed attempt.

        ``superseded_by`` is the last batch that reads the segment, and defaults to the next batch.
        Replays are written too, because Spark only saves streaming state when a batch is consumed.
        """
        name = self._name(start, size)
        attempt = len(glob(self._spark, self.folder, f"{name}/*"))
        table = OwnedParquetTable(df, f"{self.folder}/{name}/{attempt:04d}")
        self._own.append(
            (start + size if superseded_by is None else superseded_by, table)
        )
        self._schema = df.schema
        self._free(start + size - 1)
        return self.scan(self.find(start, size))

    def batch(self, batch_id: int) -> DataFrame:
        """Return the committed rows of a single batch."""
        if not (path := self.find(batch_id, 1)):
            raise RunConflict(f"{self.folder} does not hold batch {batch_id}")
        return self.scan(path)

    def find(self, start: int, size: int) -> str | None:
        """Return the path of the segment's first committed attempt, or None."""
        markers = glob(
            self._spark, self.folder, f"{self._name(start, size)}/*/_SUCCESS"
        )
        return markers[0].removesuffix("/_SUCCESS") if markers else None

    def count_batches(self) -> int:
        """Count committed batches, using binary search to avoid a full directory listing."""

        def is_unwritten(batch_id: int) -> bool:
            # Cleanup deletes a segment's attempts but leaves their parent directory in place.
            return not exists(self._spark, f"{self.folder}/{self._name(batch_id, 1)}")

        upper_bound = 1
        while not is_unwritten(upper_bound):
            upper_bound *= 2
        num_started = bisect_left(
            range(upper_bound), True, upper_bound // 2, key=is_unwritten
        )
        return (
            num_started - 1
            if num_started and not self.find(num_started - 1, 1)
            else num_started
        )

    def scan(self, *paths: str) -> DataFrame:
        return self._spark.read.load(list(paths), "parquet", self._schema)

    def _free(self, batch_id: int) -> None:
        """Delete superseded segments that are past the retention window.

        Spark commits each batch before starting the next, so earlier batches are never replayed.
        """
        cutoff = batch_id - max(
            1, int(self._spark.conf.get(_MIN_BATCHES_TO_RETAIN_KEY))
        )
        for superseded_by, table in self._own:
            if superseded_by <= cutoff:
                table.remove()
        self._own = [entry for entry in self._own if entry[0] > cutoff]

    @staticmethod
    def _name(start: int, size: int) -> str:
        return f"{start:010d}-{size}"


class StreamJob(ABC):
    """Base class for streaming jobs whose checkpoint and outputs live in one shared directory.

    A new instance with the same ``base_path`` resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the query. Without a ``trigger``, process all available data and then stop."""
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful operators."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, Spark retries this with the same batch."""

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.store(batch_df, batch_id)

    def _table(self, name: str, key: str, **kwargs: Callable) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", key, **kwargs)

    def _state(self, name: str) -> SegmentStore:
        """Create a small state table with a full snapshot per batch. Only the latest is read."""
        return SegmentStore(self.spark, f"{self.folder}/{name}")
