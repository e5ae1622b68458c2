"""Sessionize the feed by buyer, and correct closed sessions when late rows arrive.

``withWatermark`` would silently drop late rows, and which ones would depend on batch boundaries.
The job therefore tracks its own per-row watermark. Its only state is the open sessions, since the
maximum event time seen is always the end of one of them.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.errors import RunConflict
from readdress.operators.membership import KeyPushdownFilter
from readdress.operators.sessions import (
    SESSION_COLUMNS,
    flag_late,
    merge_sessions,
    build_partial_sessions,
    filter_valid_events,
)
from readdress.operators.stacking import union_with_label
from readdress.sources.scratch import materialize
from readdress.streaming.batches import StreamJob


class BuyerSessions(StreamJob):
    """Sessionize a feed arriving in ``src_order``. Inactivity longer than ``gap`` ends a session.

    The watermark is the maximum event time minus ``delay``. Once it is ``gap`` past a session's
    end, only a late row could change that session, so it is closed and evicted from state. Rows at
    or behind the watermark are stored raw in ``late_rows`` and still processed: they can start,
    extend, merge or reopen sessions. Rows without a parseable id or a timestamp are ignored.

    ``changes`` is a per-batch changelog. Each closed session is emitted with ``weight`` 1, and
    retracted with -1 when a late row supersedes it.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, gap: timedelta, delay: timedelta
    ):
        if delay < timedelta(0):
            raise ValueError("the delay cannot be negative")
        super().__init__(spark, base_path)
        self._gap, self._delay = gap, delay
        self._open = self._state("open_sessions")
        self.changes = self._table(
            "session_changes", "customer_id", reduce=_compute_net_changes
        )
        self.late_rows = self._table("late_rows", "src_order")

    def sessions(self) -> DataFrame:
        """Return all sessions as of the last completed batch, with an ``is_open`` flag."""
        if not (num_batches := self._open.count_batches()):
            raise RunConflict(f"no batch has been stored in {self.folder} yet")
        closed_df = self.changes.before(num_batches)
        dfs_by_status = {
            False: closed_df.drop("weight"),
            True: self._open.batch(num_batches - 1),
        }
        return union_with_label("is_open", dfs_by_status).select(
            *SESSION_COLUMNS, "is_open"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        open_df = self._open.batch(batch_id - 1) if batch_id else None
        max_event_time = open_df.agg(F.max("last_at")).scalar() if batch_id else None
        events_df = materialize(
            flag_late(filter_valid_events(batch_df), self._delay, max_event_time)
        )
        late_df = events_df.filter("is_late")

        partial_sessions_df = build_partial_sessions(events_df, self._gap)
        retracted_df = partial_sessions_df.limit(0)
        if batch_id:
            retracted_df = materialize(self._within_reach(late_df, batch_id))
            partial_sessions_df = partial_sessions_df.union(open_df).union(retracted_df)
        merged_df = materialize(merge_sessions(partial_sessions_df, self._gap))
        watermark = merged_df.agg(F.max("last_at") - self._delay).scalar()
        is_closed = F.col("last_at") + self._gap <= watermark

        changes_df = _compute_net_changes(
            union_with_label(
                "weight", {1: merged_df.filter(is_closed), -1: retracted_df}
            )
        )
        concurrently(
            self.spark,
            partial(self.changes.append, batch_id, changes_df),
            partial(self.late_rows.append, batch_id, late_df.select(batch_df.columns)),
        )
        self._open.write(batch_id, 1, merged_df.filter(~is_closed))

    def _within_reach(self, late_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the closed sessions that the late rows could affect."""
        bounds_df = late_df.groupBy("customer_id").agg(
            (F.min("submitted_at") - self._gap).alias("earliest"),
            (F.max("submitted_at") + self._gap).alias("latest"),
        )
        closed_df = KeyPushdownFilter(late_df, "customer_id")(
            self.changes.before(batch_id), "customer_id"
        )
        joined_df = closed_df.join(bounds_df, "customer_id")
        return joined_df.filter("last_at >= earliest AND first_at <= latest").select(
            *SESSION_COLUMNS
        )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights per session and drop sessions whose net weight is zero."""
    return (
        changes.groupBy(*SESSION_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
