"""Record a run's check results and publish its tables only if the checks pass."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from readdress.errors import ChecksFailedError
from readdress.operators.checks import build_check_report
from readdress.sources.catalog import Run

CHECKS = "checks"

_log = logging.getLogger(__name__)


def record_checks(
    run: Run, checks: Mapping[str, DataFrame], table_name: str = CHECKS
) -> None:
    """Evaluate all ``checks`` and store the results. Failures are logged, not raised."""
    run.store(table_name, build_check_report(checks))
    _failed_checks(run, table_name)


def require_checks(
    run: Run, checks: Mapping[str, DataFrame], table_name: str = CHECKS
) -> None:
    """Evaluate all ``checks``, store the results and raise ``ChecksFailedError`` if any fail."""
    run.store(table_name, build_check_report(checks))
    raise_on_failed_checks(run, table_name)


def raise_on_failed_checks(run: Run, table_name: str = CHECKS) -> None:
    """Raise ``ChecksFailedError`` if any of the run's stored checks failed."""
    if failed := _failed_checks(run, table_name):
        raise ChecksFailedError(failed)


def publish_if_valid(
    run: Run, checks: Mapping[str, DataFrame], enforce: bool = True
) -> None:
    """Publish the run's tables only if all ``checks`` pass.

    Build the checks on the stored tables, so they validate the data that readers will see. With
    ``enforce=False``, the results are recorded and the tables are published regardless.
    """
    if enforce:
        require_checks(run, checks)
    else:
        record_checks(run, checks)
    run.publish()


def _failed_checks(run: Run, table_name: str) -> list[str]:
    failed = [
        row for row in run.table(table_name).collect() if row.strict_verdict != "True"
    ]
    for row in failed:
        _log.warning(
            "run %s: check %s failed: %s", run.run_id, row.check_name, row.figures
        )
    return sorted(row.check_name for row in failed)
