"""Exceptions for expected job failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_REPORTED_FAILURES = 200


class ReaddressError(Exception):
    """Base class for errors that abort a job and leave the published tables unchanged."""


class BadInput(ReaddressError):
    """An input is missing a required column or header."""


class UnreadableFilesError(BadInput):
    """Some input files or records are unreadable, so the result would be incomplete.

    The ``losses`` attribute holds all read failures, which are also stored as CSV at ``listed_at``.
    The message includes the first failures and that path.
    """

    def __init__(self, failures_df: DataFrame, report_path: str):
        first_failures = failures_df.orderBy("file_name", "record_no").take(
            _MAX_REPORTED_FAILURES
        )
        details = (
            (
                f"{file_name} record {record_no} ({reason})"
                if record_no
                else f"{file_name} ({reason})"
            )
            for file_name, record_no, reason in first_failures
        )
        super().__init__(
            f"{failures_df.count()} files or records cannot be read: {', '.join(details)};"
            f" all are listed in {report_path}"
        )
        self.losses = failures_df
        self.listed_at = report_path


class FeedRejectedError(ReaddressError):
    """An all-or-nothing migration found invalid feed rows."""

    def __init__(self, feed_rows: int, bad_key: int, missing_required: int):
        super().__init__(
            f"of {feed_rows} feed rows, {bad_key} have an unreadable buyer id and "
            f"{missing_required} would give an address without a name or telephone"
        )
        self.feed_rows = feed_rows
        self.bad_key = bad_key
        self.missing_required = missing_required


class ChecksFailedError(ReaddressError):
    """A stored change or snapshot failed validation."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"checks failed: {', '.join(failed_checks)}")
        self.failed = list(failed_checks)


class RunConflict(ReaddressError):
    """A run id is in use, a run is in the wrong state, or its tables were modified concurrently."""


class SnapshotExistsError(ReaddressError):
    """The snapshot destination already exists."""


class TableOwnershipError(ReaddressError):
    """A cleanup was asked to drop something other than its run's ledger and snapshots."""
