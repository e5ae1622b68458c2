"""Input handling for conversation tables with ``conv_id``, ``turn``, ``role`` and ``text``.

- Every row is a turn, including duplicates. Turns are ordered by ``turn``, nulls first.
- Null roles and texts become empty, and invalid UTF-8 becomes U+FFFD. Texts are not truncated.
- Rows with a null ``conv_id`` are dropped, and other columns are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.operators.running import Fold, add_running_aggregates


def select_turns(conversations: DataFrame) -> DataFrame:
    """Select and clean the turn columns of rows with a ``conv_id``. Only ``turn`` may be null."""
    string_cols = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    id_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    return conversations.filter(F.isnotnull("conv_id")).select(*id_cols, *string_cols)


def with_depth(turns: DataFrame, ties: Sequence[str] = ("role", "text")) -> DataFrame:
    """Add ``depth``, the 1-based position in the conversation ordered by ``turn`` and ``ties``."""
    return add_running_aggregates(
        turns, ["conv_id"], ["turn"], {"depth": Fold(F.sum, F.lit(1))}, ties=ties
    )
