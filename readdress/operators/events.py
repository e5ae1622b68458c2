"""Column mapping for the event tables used by the temporal operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort order of events within a key. The rank breaks ties between events with the same time.
TIMELINE_COLUMNS = ("_time", "_rank", "_id")


class Events(NamedTuple):
    """An event DataFrame and the names of its ``key``, ``time`` and unique integer ``id`` columns.

    Rows with a null key or time never match.
    """

    rows: DataFrame
    key: str
    time: str
    id: str

    def marks(self, rank: int, *extra_cols: Column) -> DataFrame:
        """Project each row to ``_key``, ``TIMELINE_COLUMNS`` and ``extra_cols``.

        ``_key`` is null if the row's key or time is null, so the row never matches.
        """
        key = F.when(F.isnotnull(self.time), F.col(self.key)).alias("_key")
        sort_cols = F.col(self.time), F.lit(rank), F.col(self.id)
        return self.rows.select(
            key,
            *(c.alias(name) for c, name in zip(sort_cols, TIMELINE_COLUMNS)),
            *extra_cols
        )
