"""Round-trip CSV export: a header per file, doubled quotes and no whitespace trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from readdress.operators.feed import normalize_nulls
from readdress.schema import EXPORT_SEPARATOR, FEED_HEADERS, FEED_SEPARATOR, NULL_TOKEN

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark cannot split CSV files with quoted line breaks, so limit the rows per exported file.
_ROWS_PER_FILE = 500_000


def export_csv(df: DataFrame, path: str, sep: str = EXPORT_SEPARATOR) -> None:
    """Write ``df`` as CSV files to the new directory ``path``, encoding nulls as ``NULL``."""
    writer = df.write.options(**_CSV_OPTIONS, sep=sep, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.mode("errorifexists").csv(path)


def export_feed(feed: DataFrame, path: str) -> None:
    """Write feed rows in the source feed file format."""
    renamed_df = feed.select(
        *(F.col(column).alias(header) for header, column in FEED_HEADERS.items())
    )
    export_csv(renamed_df, path, FEED_SEPARATOR)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType, sep: str = EXPORT_SEPARATOR
) -> DataFrame:
    """Read files written by ``export_csv``, treating the strings ``''`` and ``'NULL'`` as null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=sep, multiLine=True, mode="FAILFAST"
    )
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return normalize_nulls(reader.schema(schema).csv(path), string_columns)
