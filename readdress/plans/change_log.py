"""Record a table's changes since its backup in a log, and rebuild either state from the other.

A change log's size is proportional to the changes, so one full backup plus daily logs can replace
many full backups. Once squashed, the logs restore any day's state in a single pass over the table.
Outputs are written to new folders, and inputs are never modified.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from readdress.concurrency import concurrently
from readdress.errors import BadInput, ChecksFailedError
from readdress.operators.checks import rows_match
from readdress.operators.patches import (
    apply_patches,
    find_chain_breaks,
    compose_patches,
    make_patches,
    patch_conflicts,
    split_singleton_patches,
)
from readdress.sources.tables import write_table

LOG = "log"
FORWARDS = "rebuilt_live"
BACKWARDS = "rebuilt_backup"


def record_changes(live: DataFrame, backup: DataFrame, folder: str) -> DataFrame:
    """Write the patches from ``backup`` to ``live`` to ``folder/log`` and return the stored log."""
    return write_table(make_patches(live, backup), f"{folder}/{LOG}")


def squash_logs(logs: Sequence[DataFrame], folder: str) -> DataFrame:
    """Merge ``logs``, ordered oldest first, into one equivalent log at ``folder/log``; return it.

    Cells whose old value differs from the previous patch's new value are written to
    ``folder/breaks`` and fail the job. A missing log that shares no cells with the others cannot be
    detected here.
    """
    breaks_path = f"{folder}/breaks"
    chained_patches, singleton_patches = split_singleton_patches(logs)
    if break_count := write_table(
        find_chain_breaks(chained_patches), breaks_path
    ).count():
        raise BadInput(
            f"the logs do not follow on in {break_count} cells; they are listed in {breaks_path}"
        )
    return write_table(
        compose_patches(chained_patches).unionByName(singleton_patches),
        f"{folder}/{LOG}",
    )


def verify_log(log: DataFrame, live: DataFrame, backup: DataFrame, folder: str) -> None:
    """Rebuild each table in ``folder`` by replaying ``log`` on the other, and compare row by row.

    Raises ``ChecksFailedError`` listing the replays that do not match the expected table.
    """

    def replay_matches(name: str, source: DataFrame, expected: DataFrame) -> bool:
        rebuilt = apply_patches(source, log, backwards=name == BACKWARDS)
        check = rows_match(expected, write_table(rebuilt, f"{folder}/{name}"))
        return check.first().strict_verdict == "True"

    replays = {FORWARDS: (backup, live), BACKWARDS: (live, backup)}
    results = concurrently(
        log.sparkSession,
        *(partial(replay_matches, name, *replays[name]) for name in replays),
    )
    if failed := [name for name, passed in zip(replays, results) if not passed]:
        raise ChecksFailedError(failed)


def replay_log(
    table: DataFrame,
    log: DataFrame,
    folder: str,
    *,
    backwards: bool = False,
    force: bool = False,
) -> DataFrame:
    """Apply ``log`` to ``table``, write the result to ``folder/table`` and return it.

    Cells that no longer hold the value a patch expects are written to ``folder/conflicts``. Any
    conflict aborts the replay unless ``force`` is set, in which case the log overwrites the cell.
    """
    conflicts_path = f"{folder}/conflicts"
    conflict_count = write_table(
        patch_conflicts(table, log, backwards=backwards), conflicts_path
    ).count()
    if conflict_count and not force:
        raise BadInput(
            f"{conflict_count} cells do not fit the log; they are listed in {conflicts_path}"
        )
    return write_table(
        apply_patches(table, log, backwards=backwards), f"{folder}/table"
    )
