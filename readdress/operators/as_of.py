"""As-of (point-in-time) join: match each row to the latest history entry for its key at its time.

Rows and histories are unioned into one timeline, and the latest entry of each history is
forward-filled. There is no pairwise join, so the cost is a single sort regardless of the number of
rows and entries per key or the number of histories. A hot key's timeline is split across tasks.
"""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.operators.events import TIMELINE_COLUMNS, Events
from readdress.operators.running import Fold, add_running_aggregates


class History(NamedTuple):
    """The right side of an as-of join: the entries to look up and their match conditions."""

    entries: Events

    inclusive: bool = True
    """Whether an entry at exactly the row's time can match."""

    tolerance: timedelta | float | None = None
    """Maximum time difference between a row and its match. Unlimited by default."""


def as_of_join(
    left: Events, histories: Mapping[str, History], forward: bool = False
) -> DataFrame:
    """Add a column per history with the latest entry for each row's key as of the row's time.

    Each column is named after its history and holds the whole entry as a struct, or null if there
    is no match. Ties on time go to the highest id. With ``forward``, the earliest entry from the
    row's time onward is matched instead, and ties go to the lowest id.
    """
    inclusive_rank = 1 if forward else -1
    timeline = left.marks(0, F.struct("*").alias("_row"))
    for name, (entries, inclusive, _) in histories.items():
        entry = F.struct(
            F.col(entries.time).alias("time"), entries.id, F.struct("*").alias("_row")
        )
        history_rows = entries.marks(
            inclusive_rank if inclusive else -inclusive_rank, entry.alias(name)
        )
        timeline = timeline.unionByName(
            history_rows.filter(F.isnotnull("_key")), allowMissingColumns=True
        )

    def build_match_column(name: str) -> Column:
        entry = F.col(name)
        tolerance = histories[name].tolerance
        within_tolerance = (
            tolerance is None or F.abs(F.col("_time") - entry["time"]) <= tolerance
        )
        return F.when(F.lit(within_tolerance), entry["_row"]).alias(name)

    aggregations = {
        name: Fold(F.min if forward else F.max, F.col(name)) for name in histories
    }
    filled = add_running_aggregates(
        timeline, ["_key"], TIMELINE_COLUMNS, aggregations, descending=forward
    )
    return filled.filter("_rank = 0").select(
        "_row.*", *map(build_match_column, histories)
    )
