"""Load a job's input tables from a directory."""

from pyspark.sql import SparkSession

from readdress.schema import ADDRESSES, CUSTOMERS
from readdress.sources.catalog import Database
from readdress.sources.tables import table_path


def sandbox(spark: SparkSession, input_dir: str) -> Database:
    """Create a database with the directory's customer and address tables as its initial release."""
    return Database.sandbox(
        spark, {t: table_path(input_dir, t) for t in (CUSTOMERS, ADDRESSES)}
    )
