"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs run many short queries: cache their generated code and skip per-column call-site capture.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` sets it.

    The default settings are tuned for this library but are not required.
    """
    builder = SparkSession.builder.appName("readdress").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
