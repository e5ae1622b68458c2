"""Ordered concatenations and checksums, bucketed by key range to limit their size."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readdress.functions import bucket_of
from readdress.operators.stacking import union_with_label

BUCKET_SIZE = 1000

# Each level merges up to 2^14 adjacent digests. With 64-bit keys, fewer than 2^14 remain after three.
TREE_BITS, TREE_LEVELS = 14, 3


def ordered_concat(
    df: DataFrame, cols: Sequence[str], key: str, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Concatenate the rows of each ``bucket`` into ``text``, ordered by the unique ``key``.

    Values within a row have no separator, and rows are comma-separated. Rows containing a null
    are skipped; ``text`` is null if every row in the bucket is skipped.
    """
    bucket = bucket_of(key, bucket_size).alias("bucket")
    return df.groupBy(bucket).agg(
        _ordered_listagg([f"`{c}`" for c in cols], key).alias("text")
    )


def table_checksum(
    df: DataFrame, key: str, cols: Sequence[str], bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return one row with ``checksum``, the Merkle root of the bucket MD5s, or null if none exist.

    Each node is the MD5 of its children's ordered, comma-separated digests. The fixed fan-in
    limits the number of digests that a task collects.
    """
    bucket_texts = ordered_concat(df, cols, key, bucket_size)
    nodes = bucket_texts.select("bucket", F.md5("text").alias("checksum"))
    parent_checksum = F.md5(_ordered_listagg(["checksum"], "bucket")).alias("checksum")
    for _ in range(TREE_LEVELS):
        parents = nodes.groupBy(F.shiftright("bucket", TREE_BITS)).agg(parent_checksum)
        nodes = parents.toDF("bucket", "checksum")
    return nodes.agg(parent_checksum)


def digest_buckets(
    tables: Mapping[str, DataFrame],
    key: str,
    cols: Sequence[str],
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Compute each table's ``<name>_text`` and ``<name>_differing`` per ``bucket`` in one shuffle.

    ``<name>_differing`` counts the keys whose rows differ from the first table. The tables are
    unioned rather than joined, so a duplicate row only affects its own table's text.
    """
    baseline, *_ = tables
    row_counts = (
        union_with_label(
            "side", {name: table.select(key, *cols) for name, table in tables.items()}
        )
        .withColumn("bucket", bucket_of(key, bucket_size))
        .repartition("bucket")
        .groupBy("bucket", key, *cols)
        .agg(
            *(
                F.count_if(F.col("side") == name).cast("int").alias(f"n_{name}")
                for name in tables
            )
        )
        .withColumn("row", F.concat(*(F.col(name).cast("string") for name in cols)))
    )
    agg_exprs = []
    for name in tables:
        repeated_rows = f"nullif(array_join(array_repeat(row, n_{name}), ','), '')"
        agg_exprs.append(
            f"listagg({repeated_rows}, ',') WITHIN GROUP (ORDER BY `{key}`, row) {name}_text"
        )
        mismatched_keys = f"collect_set(if(n_{name} != n_{baseline}, `{key}`, NULL))"
        agg_exprs.append(f"bigint(size({mismatched_keys})) AS {name}_differing")
    return row_counts.groupBy("bucket").agg(*map(F.expr, agg_exprs))


def compare_buckets(
    current: DataFrame,
    backup: DataFrame,
    key: str,
    cols: Sequence[str],
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the live text, both checksums and the exact number of differing rows per bucket."""
    return digest_buckets(
        {"live": current, "backup": backup}, key, cols, bucket_size
    ).select(
        "bucket",
        "live_text",
        F.md5("live_text").alias("live_checksum"),
        F.md5("backup_text").alias("backup_checksum"),
        F.col("backup_differing").alias("differing_rows"),
    )


def compute_table_checksums(
    tables: Mapping[str, DataFrame], key: str, cols: Sequence[str]
) -> DataFrame:
    """Return one row with each table's MD5 over all its bucket MD5s and its differing key count.

    The columns are ``<name>_checksum`` (null if there is no text) and ``<name>_differing``. MD5
    cannot be parallelized, so a single task streams the digests in constant memory. Unless this
    exact value is required, prefer ``table_checksum`` or ``compare_buckets``, which avoid that step.
    """
    names = list(tables)
    field_types = {"checksum": pa.string(), "differing": pa.int64()}
    schema = pa.schema(
        {
            f"{name}_{suffix}": dtype
            for name in names
            for suffix, dtype in field_types.items()
        }
    )

    def merge_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = {}
        row = {f"{name}_differing": 0 for name in names}
        for batch in batches:
            for name in names:
                row[f"{name}_differing"] += sum(batch[f"{name}_differing"].to_pylist())
                if digests := ",".join(batch[name].drop_null().to_pylist()).encode():
                    if name in hashers:
                        hashers[name].update(b"," + digests)
                    else:
                        hashers[name] = hashlib.md5(digests, usedforsecurity=False)
        row |= {
            f"{name}_checksum": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist([row], schema)

    return (
        digest_buckets(tables, key, cols)
        .withColumns({name: F.md5(f"{name}_text") for name in names})
        .drop(*(f"{name}_text" for name in names))
        .repartition(1)
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_digests, from_arrow_schema(schema))
        # Aggregate to guarantee one row, since Spark skips the task if all tables are empty.
        .agg(*(F.max(name).alias(name) for name in schema.names))
        .fillna(0)
    )


def id_list(
    df: DataFrame, col: str, separator: str = ",", block_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return the ID count and ascending ID list for each ``block``, including duplicates.

    Duplicates are pre-aggregated, so each block collects at most ``block_size`` small entries.
    """
    id_counts = df.where(F.isnotnull(col)).groupBy(F.col(col).alias("id")).count()
    blocks = id_counts.groupBy(bucket_of("id", block_size).alias("block")).agg(
        F.sum("count").alias("id_count"),
        F.sort_array(F.collect_list(F.struct("id", "count"))).alias("entries"),
    )

    def format_entry(entry: Column) -> Column:
        id_text = entry["id"].cast("string")
        repeats = F.repeat(
            F.concat(F.lit(separator), id_text), (entry["count"] - 1).cast("int")
        )
        return F.concat(id_text, repeats)

    formatted_ids = F.array_join(F.transform("entries", format_entry), separator)
    return blocks.select("block", "id_count", formatted_ids.alias("id_list"))


def _ordered_listagg(values: Sequence[str], key: str) -> Column:
    row_expr = " || ".join(f"string({value})" for value in values)
    return F.expr(f"listagg({row_expr}, ',') WITHIN GROUP (ORDER BY `{key}`)")
