"""Exact deduplication using a Patricia trie whose terminals store each text's canonical id.

Length and hash are used only for partitioning. Equality is checked on the full byte strings.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readdress.llm.corpus import KEY, select_documents, stage, texts, variant
from readdress.llm.patricia import DuplicateGroup, PatriciaTrie
from readdress.operators.skew import hot_key_salt_counts, lookup_join

# A terminal is ``settled`` once it has aggregated all duplicates of its text. Only partially
# aggregated terminals retain the text for the next pass.
_TERMINAL_SCHEMA = (
    "text_sha256 string, owner long, size long, "
    "members array<struct<doc_id: long, variant: int>>, settled boolean, bytes binary"
)
_BATCH_ROWS = 512


def find_duplicate_groups(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``keep_id``, ``group_size`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, after lowercasing A-Z if ``fold_case`` is set. ``keep_id`` is
    the smallest id in the group, or the largest with ``keep_largest``. Each task's trie holds about
    ``trie_bytes``. Spilled entries and salted hot keys are merged in additional passes.

    Null and empty texts are equal, long texts are compared in full, and repeated rows count as
    duplicates. Rows with a null id are dropped, other columns are ignored, and empty input produces
    empty output.
    """

    def apply_id_order(id_col: str) -> Column:
        """Reverse the id order via bitwise NOT if ``keep_largest``. Reapplying restores the ids."""
        return F.bitwise_not(id_col) if keep_largest else F.col(id_col)

    text = (
        F.translate("text", ascii_uppercase, ascii_lowercase)
        if fold_case
        else F.col("text")
    )
    df = texts(docs, variant()).select(
        text.cast("binary").alias("bytes"),
        apply_id_order("doc_id").alias("owner"),
        F.lit(1).alias("size"),
        F.array(F.struct(*KEY)).alias("members"),
    )
    partition_key = F.xxhash64(F.length("bytes"), "bytes")
    salt_counts = hot_key_salt_counts(df, partition_key)
    salted = df.withColumn("slices", F.lit(1) if salt_counts is None else salt_counts)
    first_pass = _group_with_trie(
        salted.repartition(partition_key, F.pmod(F.hash("owner"), "slices")), trie_bytes
    )

    merge_results, terminals = [], first_pass
    while (
        pending_bytes := terminals.where("NOT settled")
        .agg(F.sum(F.length("bytes") + 1000))
        .first()[0]
    ):
        pending = terminals.where("NOT settled").withColumns(
            {"members": F.slice("members", 1, 0), "slices": F.lit(1)}
        )
        terminals = _group_with_trie(
            pending.repartition(2 * pending_bytes // trie_bytes + 1, partition_key),
            trie_bytes,
        )
        merge_results.append(
            terminals.where("settled").select("text_sha256", "owner", "size")
        )

    groups = first_pass.where("settled").select(
        "text_sha256", "members", "owner", "size"
    )
    if merge_results:
        partial_groups = first_pass.where("NOT settled").select(
            "text_sha256", "members"
        )
        merged = reduce(DataFrame.union, merge_results)
        groups = groups.unionByName(
            lookup_join(partial_groups, merged, "text_sha256", spread_by="members")
        )
    return groups.select(
        F.inline("members"),
        apply_id_order("owner").alias("keep_id"),
        F.col("size").alias("group_size"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options: bool | int) -> DataFrame:
    """Keep one full row per distinct text. ``options`` are passed to ``find_duplicate_groups``."""
    return select_documents(
        docs, find_duplicate_groups(docs, **options).where("doc_id = keep_id")
    )


def _group_with_trie(df: DataFrame, trie_bytes: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_TERMINAL_SCHEMA))
    return stage(
        df.mapInArrow(
            partial(_iter_terminal_batches, schema, trie_bytes), _TERMINAL_SCHEMA
        )
    )


def _iter_terminal_batches(
    schema: pa.Schema, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for terminals in batched(_iter_terminals(batches, trie_bytes), _BATCH_ROWS):
        rows = [
            {
                **vars(group),
                "text_sha256": hashlib.sha256(key).hexdigest(),
                "settled": is_complete,
                "bytes": None if is_complete else key,
            }
            for key, group, is_complete in terminals
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_terminals(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple[bytes, DuplicateGroup, bool]]:
    """Yield each text in a partition, its duplicate group, and whether that group is complete."""
    trie = PatriciaTrie(trie_bytes)
    salted_keys = set()
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            for row in batch.slice(offset, _BATCH_ROWS).to_pylist():
                if row["slices"] > 1:
                    salted_keys.add(row["bytes"])
                entry = DuplicateGroup(row["owner"], row["size"], row["members"])
                yield from (
                    (key, group, False)
                    for key, group in trie.insert(row["bytes"], entry)
                )
    yield from ((key, group, key not in salted_keys) for key, group in trie)
