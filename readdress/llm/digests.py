"""Compute the SHA-256 of each group's ordered values, for groups of any size.

SHA-256 cannot be parallelized, so a single task must read all of a group's bytes. The task streams
them from a sorted partition in constant memory instead of collecting them into one value.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from readdress.functions import bucket_of

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# Width of each chunk's id range. Chunks are serialized in parallel before being streamed.
_IDS_PER_CHUNK = 4096


def id_list_sha256(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Compute each group's ``sha256`` over its distinct, ascending, comma-separated decimal ids."""
    chunks = df.groupBy(
        *group_cols, bucket_of(id_col, _IDS_PER_CHUNK).alias("block")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_set(id_col)).cast("array<string>"), ","
        ).alias("piece")
    )
    is_last = (
        F.lead("block")
        .over(Window.partitionBy(list(group_cols)).orderBy("block"))
        .isNull()
    )
    sorted_chunks = chunks.withColumn("is_last", is_last).sortWithinPartitions(
        *group_cols, "block"
    )
    schema = df.select(*group_cols, F.lit(None).cast("string").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for chunk, last in zip(
                batch["piece"].to_pylist(), batch["is_last"].to_pylist()
            ):
                hasher.update(chunk.encode() if last else f"{chunk},".encode())
                if last:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            group_keys = batch.select(group_cols).filter(batch["is_last"]).columns
            yield pa.record_batch([*group_keys, digests], schema=arrow_schema)

    return sorted_chunks.mapInArrow(hash_groups, schema)
