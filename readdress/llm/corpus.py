"""Helpers for reading and filtering document tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readdress.sources.scratch import materialize

# Join key for documents. ``variant`` distinguishes different texts that share an id.
KEY = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols`` for all rows that have an id."""
    text = F.make_valid_utf8(_text()).alias("text")
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), text, *extra_cols
    )


def variant() -> Column:
    """Return the text hash used as the second column of ``KEY``."""
    return F.hash(_text()).alias("variant")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``KEY`` is not in ``excluded``, preserving all columns."""
    return _pack_rows(docs).join(excluded.select(KEY), KEY, "left_anti").select("row.*")


def select_documents(
    docs: DataFrame, selected: DataFrame, copies_col: str | None = None
) -> DataFrame:
    """Return one row of ``docs`` for each ``KEY`` in ``selected``, preserving all columns.

    Among rows that share a key, keep the one whose non-text columns sort first as a string. If
    ``copies_col`` names a column of ``selected``, its sum per key sets how often the row appears.
    """
    n_copies = F.sum(copies_col) if copies_col else F.lit(1)
    key_counts = (
        selected.groupBy(KEY)
        .agg(n_copies.cast("int").alias("times"))
        .filter("times > 0")
    )
    sort_key = F.col("row").dropFields("text").cast("string")
    return (
        _pack_rows(docs)
        .join(key_counts, KEY)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(KEY).orderBy(sort_key))
        )
        .filter("rank = 1")
        .select("row", F.explode(F.sequence(F.lit(1), "times")))
        .select("row.*")
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    return texts(docs, variant(), F.struct("*").alias("row")).drop("text")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
