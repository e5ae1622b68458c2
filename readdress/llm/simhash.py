"""Group near-duplicates by SimHash (Charikar, 2002), using an exact Hamming distance join.

Fingerprints within ``d`` bits match on at least ``k`` of any ``d + k`` disjoint bit blocks.
Spark buckets fingerprints by these blocks, and each bucket is self-joined using a binary trie.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from readdress.llm.arrays import map_slices
from readdress.llm.corpus import KEY, select_documents, stage, texts, variant
from readdress.llm.hamming_trie import cluster_fingerprints
from readdress.operators.graph import connected_components
from readdress.operators.skew import lookup_join

_SHINGLES_AT_A_TIME = 60_000
# Maximum number of masks in the first bucketing pass. Oversized buckets are split in later passes.
_MOST_MASKS = 256


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``variant`` and the 64-bit SimHash ``fingerprint`` for every row.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def hash_texts(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            _simhash(text, shingle_words, seed) for text in batch["text"].to_pylist()
        ]
        return {"fingerprint": np.array(fingerprints, np.int64)}

    corpus = texts(docs, variant()).withColumn("text", F.col("text").cast("binary"))
    return map_slices(corpus, hash_texts, "doc_id long, variant int, fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with an added ``component_id`` column.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are connected
    if they differ in at most ``max_distance`` bits. Null and empty texts are matched like any
    other, long texts are not truncated, and rows with the same id belong to the same group. Rows
    with a null id are dropped, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        build_hamming_edges(nodes, max_distance, bucket_rows)
    )
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    grouped = lookup_join(fingerprints, groups, "fingerprint", spread_by="doc_id")
    return grouped.select(*KEY, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("doc_id = component_id")
    return select_documents(
        docs, representatives.groupBy("doc_id").agg(F.min("variant").alias("variant"))
    )


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int = 2048
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``nodes`` has one ``node`` id per distinct ``fingerprint``. Each bucket emits fewer edges than
    it has rows. Buckets larger than ``bucket_rows`` are split again on blocks of the bits that
    still vary within them, so no task processes an oversized bucket and no match is lost.
    """
    n_blocks, small_buckets = max_distance + 1, []
    initial_masks = first_masks(nodes.count(), max_distance, bucket_rows)
    masks = F.array(*(F.lit(mask).cast("long") for mask in initial_masks))
    pending = nodes.withColumns({"bucket": F.lit(0), "masks": masks})
    while True:
        bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucketed = pending.withColumn("mask", F.explode("masks")).select(
            bucket.alias("bucket"), "fingerprint", "node"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_buckets = stage(
            bucketed.groupBy("bucket")
            .agg(F.count("*").alias("rows"), varying_bits.alias("varying"))
            .filter(
                (F.col("rows") > bucket_rows) & (F.bit_count("varying") >= n_blocks)
            )
            .select("bucket", _block_masks(F.col("varying"), n_blocks).alias("masks"))
        )
        if oversized_buckets.isEmpty():
            break
        with_masks = stage(
            lookup_join(
                bucketed, oversized_buckets, "bucket", "left", spread_by="fingerprint"
            )
        )
        small_buckets.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = with_masks.filter("masks IS NOT NULL")

    return (
        reduce(DataFrame.unionByName, small_buckets, bucketed)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(partial(_iter_bucket_edges, max_distance), "a long, b long")
    )


def first_masks(n_fingerprints: int, max_distance: int, bucket_rows: int) -> list[int]:
    """Return bitmasks such that fingerprints within ``max_distance`` match under at least one.

    Each mask combines the fewest blocks needed to fit uniformly distributed fingerprints into
    buckets of ``bucket_rows`` (Manku, Jain and Das Sarma, 2007). For 50 billion fingerprints at
    distance four, the replication factor is 35. Bucketing on one block at a time would give
    factors of 5, 25 and 125 over successive passes.
    """
    for n_matching in count(1):
        n_blocks = max_distance + n_matching
        blocks = [
            sum(1 << bit for bit in range(start, 64, n_blocks))
            for start in range(n_blocks)
        ]
        masks = list(map(sum, combinations(blocks, n_matching)))
        fits_in_bucket = n_fingerprints >> min(map(int.bit_count, masks)) <= bucket_rows
        if fits_in_bucket or comb(n_blocks + 1, max_distance) > _MOST_MASKS:
            return np.array(masks, np.uint64).view(np.int64).tolist()


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_blocks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get(bits, pos) == 1
    )
    one = F.lit(1).cast("long")

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            positions, lambda _, index: index % n_blocks == block
        )
        values = F.transform(
            block_positions, lambda pos: F.call_function("shiftleft", one, pos)
        )
        return F.aggregate(values, one - 1, lambda acc, value: acc.bitwiseOR(value))

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _iter_bucket_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints, nodes in _iter_complete_buckets(batches):
        roots = nodes[
            cluster_fingerprints(buckets, fingerprints.view(np.uint64), max_distance)
        ]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, buffering the last bucket until it is complete."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_bucket_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    if buffer.size:
        yield buffer


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (chunk := np.fromiter(islice(hashes, _SHINGLES_AT_A_TIME), np.uint64)).size:
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += chunk.size
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]
