"""Remove long duplicate byte substrings from a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* (minimizer) is the minimum hash
of its fixed-size substrings. Adjacent windows usually share an anchor and form one *fragment*.
Identical windows have identical anchors, so Spark can shard fragments by anchor without missing a
match and skip shuffling fragments with a unique anchor. Each shard's fragments are then added to
a ``SuffixIndex`` in batches. ``suffix_store`` persists such an index between runs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from readdress.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    flatten_strings,
    map_slices,
    sliding_min,
    build_struct_lists,
    positions_to_rows,
)
from readdress.llm.corpus import KEY, stage, texts, variant
from readdress.llm.suffix_index import SuffixIndex
from readdress.operators.skew import lookup_join
from readdress.sources.scratch import release_materialized

# Number of windows hashed per block, small enough to fit in the CPU cache.
_HASH_BLOCK = 1 << 15

_CUT = "offset int, length int, anchor long"
_FRAGMENT = "offset int, anchor long, bytes binary, digest binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. These affect performance only, never the result."""

    shard_fragments: int = 8192
    batches_per_shard: int = 8
    # Skew threshold: an anchor with more distinct fragments is split using longer anchors.
    crowd: int = 256


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, with ``start`` and ``end`` as UTF-8
    byte offsets) and ``kept`` (the remaining bytes). A span may split a multi-byte character.

    All occurrences are removed, including overlapping ones and those within a single document, so
    no tie-breaking is needed and duplicate rows all lose their text. Matches never cross document
    boundaries. Null, empty and short texts are unchanged, and long texts are not truncated. Rows
    with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    first_anchor_size, *longer_anchor_sizes = anchor_sizes(min_bytes)
    corpus = encode_documents(docs)
    fragments = _find_candidate_fragments(corpus, min_bytes, first_anchor_size)
    with_counts = fragments.withColumn("copies", F.lit(1))
    deduplicated = remove_matches(
        corpus, _find_matches(with_counts, min_bytes, longer_anchor_sizes, sharding)
    )
    release_materialized(fragments)
    return deduplicated


def anchor_sizes(min_bytes: int) -> list[int]:
    """Return the initial anchor size, followed by the longer sizes used to split skewed anchors."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    return [min_bytes // 2, min_bytes * 7 // 8, min_bytes]


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns and UTF-8 ``bytes`` of each document."""
    return texts(docs, variant()).select(
        *KEY, F.col("text").cast("binary").alias("bytes")
    )


def extract_fragments(
    strings: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    """Return each fragment's row index and its ``offset``, ``anchor``, ``bytes`` and ``digest``."""
    row_indices, spans = _cut(strings, min_bytes, anchor_bytes)
    return row_indices, _materialize_fragments(strings, row_indices, **spans)


def remove_matches(corpus: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove matched spans from ``corpus``, the output of ``encode_documents``.

    ``matches`` has ``KEY``, ``start`` and ``end`` columns, and its spans may overlap.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("matches")
    return map_slices(
        _join_lists(corpus, stage(matches.groupBy(KEY).agg(spans)), "left"),
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        sized_by="bytes",
    )


def _find_candidate_fragments(
    corpus: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return fragments with a non-unique anchor, filtering before any text is shuffled."""

    def compute_spans(rows: pa.RecordBatch) -> dict:
        row_indices, spans = _cut(rows["bytes"], min_bytes, anchor_bytes)
        return {name: rows[name].take(row_indices) for name in KEY} | spans

    def materialize_batch(rows: pa.RecordBatch) -> dict:
        row_indices, _ = expand_counts(rows["cuts"].value_lengths().to_numpy())
        span_fields = (field.to_numpy() for field in rows["cuts"].flatten().flatten())
        keys = {name: rows[name].take(row_indices) for name in KEY}
        return keys | _materialize_fragments(rows["bytes"], row_indices, *span_fields)

    key_schema = "doc_id long, variant int"
    spans = stage(
        map_slices(corpus, compute_spans, f"{key_schema}, {_CUT}", sized_by="bytes")
    )
    duplicate_anchors = (
        spans.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidate_spans = stage(
        lookup_join(spans, duplicate_anchors, "anchor", "left_semi", spread_by="doc_id")
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("offset", "length", "anchor"))).alias(
                "cuts"
            )
        )
    )
    release_materialized(spans)
    candidate_docs = _join_lists(corpus, candidate_spans, "inner")
    fragments = stage(
        map_slices(
            candidate_docs,
            materialize_batch,
            f"{key_schema}, {_FRAGMENT}",
            sized_by="bytes",
        )
    )
    release_materialized(candidate_spans)
    return fragments


def _join_lists(corpus: DataFrame, span_lists: DataFrame, how: str) -> DataFrame:
    """Join per-document span lists to the corpus with a sort-merge join.

    Lists from heavily duplicated documents compress so well that Spark would otherwise
    underestimate their size and broadcast them.
    """
    return corpus.join(span_lists.hint("merge"), KEY, how)


def _find_matches(
    fragments: DataFrame,
    min_bytes: int,
    longer_anchor_sizes: Sequence[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Find duplicate spans, as ``start`` and ``end`` offsets into each fragment's source.

    Identical fragments are indexed once. A passage that appears in many contexts still skews its
    anchor, so those fragments are split recursively. No skew remains once the anchor is as long as
    the window.
    """
    distinct = stage(
        fragments.groupBy("digest", "anchor", "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    n_partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Shards are hash-partitioned, so use several per partition to balance the load.
    n_shards = max(8 * n_partitions, distinct.count() // sharding.shard_fragments + 1)

    def search_shards(df: DataFrame) -> DataFrame:
        sharded = df.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
        return sharded.groupBy("shard").applyInArrow(
            lambda shard: _search_shard(shard, min_bytes, sharding.batches_per_shard),
            "digest binary, start long, end long",
        )

    skewed_anchors = (
        distinct.groupBy("anchor").count().filter(F.col("count") > sharding.crowd)
    )
    if (
        not longer_anchor_sizes
        or (skewed_anchors := stage(skewed_anchors.select("anchor"))).isEmpty()
    ):
        matches = stage(search_shards(distinct))
    else:
        join_skewed = partial(
            lookup_join, distinct, skewed_anchors, "anchor", spread_by="digest"
        )
        subfragments = stage(
            _split_fragments(
                join_skewed("left_semi"), min_bytes, longer_anchor_sizes[0]
            )
        )
        subfragment_matches = _find_matches(
            subfragments, min_bytes, longer_anchor_sizes[1:], sharding
        )
        parent_matches = subfragment_matches.select("parent", "start", "end")
        matches = stage(search_shards(join_skewed("left_anti")).union(parent_matches))
        release_materialized(subfragments)
    release_materialized(distinct, skewed_anchors)

    locations = fragments.drop("anchor", "bytes", "copies")
    return lookup_join(
        locations, matches, "digest", spread_by=locations.columns[0]
    ).withColumns({bound: F.col(bound) + F.col("offset") for bound in ("start", "end")})


def _split_fragments(
    fragments: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    def split_batch(rows: pa.RecordBatch) -> dict:
        row_indices, subfragments = extract_fragments(
            rows["bytes"], min_bytes, anchor_bytes
        )
        parents = {
            "parent": rows["digest"].take(row_indices),
            "copies": rows["copies"].take(row_indices),
        }
        return parents | subfragments

    schema = f"parent binary, copies long, {_FRAGMENT}"
    return map_slices(fragments, split_batch, schema, sized_by="bytes")


def _search_shard(shard: pa.Table, min_bytes: int, batches: int) -> pa.Table:
    data, offsets = flatten_strings(shard["bytes"].combine_chunks())
    row_indices, window_offsets = expand_counts(np.diff(offsets) - min_bytes + 1)
    suffixes = offsets[row_indices] + window_offsets

    index = SuffixIndex(data, min_bytes)
    for batch in np.array_split(suffixes, batches):
        index.add(batch)
    index.repeated[suffixes[shard["copies"].to_numpy()[row_indices] > 1]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(index.repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = positions_to_rows(offsets, run_starts)
    start = run_starts - offsets[rows]
    end = run_ends - 1 + min_bytes - offsets[rows]
    return pa.table({"digest": shard["digest"].take(rows), "start": start, "end": end})


def _cut(
    strings: pa.Array, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, dict]:
    """Return the row indices and span columns of fragments that cover each window exactly once."""
    data, offsets = flatten_strings(strings)
    blocks = [
        np.zeros((3, 0), np.int64),
        *_iter_anchor_runs(data, offsets, min_bytes, anchor_bytes),
    ]
    run_starts, run_lengths, anchors = np.concatenate(blocks, axis=1)

    # Only periodic text keeps the same anchor for more windows than this.
    max_windows = min_bytes - anchor_bytes + 1
    run_indices, chunk_indices = expand_counts(-(-run_lengths // max_windows))
    rows = positions_to_rows(offsets, run_starts)[run_indices]
    return rows, {
        "offset": run_starts[run_indices] + chunk_indices * max_windows - offsets[rows],
        "length": np.minimum(
            run_lengths[run_indices] - chunk_indices * max_windows, max_windows
        )
        + min_bytes
        - 1,
        "anchor": anchors[run_indices],
    }


def _iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> Iterator[np.ndarray]:
    """Yield runs of consecutive windows with the same source text and anchor, block by block.

    Each run consists of its start offset, window count and anchor.
    """
    boundaries = np.sort(np.r_[offsets, offsets - min_bytes + 1])
    for base in range(0, len(data) - min_bytes + 1, _HASH_BLOCK):
        hashes = _hash_substrings(
            data[base : base + _HASH_BLOCK + min_bytes - 1], anchor_bytes
        )
        anchors = sliding_min(hashes, min_bytes - anchor_bytes + 1)
        is_run_start = np.r_[True, anchors[1:] != anchors[:-1]]
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        # If a run continues after its anchor leaves the window, the anchor occurs twice and the
        # run may match itself. Split the run so that the anchor is counted twice.
        recurrences = (
            np.flatnonzero(
                (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_run_start[1:]
            )
            + 1
        )
        run_ids = np.searchsorted(np.flatnonzero(is_run_start), recurrences)
        is_run_start[recurrences[np.unique(run_ids, return_index=True)[1]]] = True
        run_starts = np.flatnonzero(is_run_start)
        runs = np.stack(
            [
                base + run_starts,
                np.diff(run_starts, append=len(anchors)),
                anchors[run_starts],
            ]
        )
        yield runs[
            :, runs[0] + min_bytes <= offsets[positions_to_rows(offsets, runs[0]) + 1]
        ]


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes (at least 8), doubling the hashed width each step."""
    hashes = sliding_uint64(data)[:-7] * GOLDEN_RATIO_64
    width = 8
    while step := min(width, size - width):
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]) * GOLDEN_RATIO_64
        width = width + step
    return hashes.view(np.int64)


def _materialize_fragments(
    strings: pa.Array,
    rows: np.ndarray,
    offset: np.ndarray,
    length: np.ndarray,
    anchor: np.ndarray,
) -> dict:
    sources = strings.to_pylist()
    spans = zip(rows.tolist(), offset.tolist(), length.tolist(), strict=True)
    fragments = [sources[row][start : start + size] for row, start, size in spans]
    digests = list(map(xxh3_128_digest, fragments))
    return {"offset": offset, "anchor": anchor, "bytes": fragments, "digest": digests}


def _remove_spans(rows: pa.RecordBatch) -> dict:
    """Merge each text's sorted matches into maximal spans and remove those bytes."""
    data, offsets = flatten_strings(rows["bytes"])
    row_indices, match_indices = expand_counts(
        rows["matches"].value_lengths().fill_null(0).to_numpy()
    )
    start, end = (
        field.to_numpy() + offsets[row_indices]
        for field in rows["matches"].flatten().flatten()
    )
    max_end = np.maximum.accumulate(end)
    is_span_start = (match_indices == 0) | (start > np.roll(max_end, 1))
    row_indices, start, end = (
        row_indices[is_span_start],
        start[is_span_start],
        max_end[np.roll(is_span_start, -1)],
    )

    segment_lengths = np.diff(
        np.r_[0, np.column_stack([start, end]).ravel(), len(data)]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cumulative_removed = np.r_[0, np.cumsum(end - start)][
        np.searchsorted(row_indices, np.arange(len(offsets)))
    ]
    buffers = [
        None,
        pa.py_buffer((offsets - cumulative_removed).astype(np.int32)),
        pa.py_buffer(retained_bytes),
    ]
    base = offsets[row_indices]
    return {
        "n_bytes": np.diff(offsets),
        "removed": build_struct_lists(
            row_indices, len(rows), start=start - base, end=end - base
        ),
        "kept": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
    }
