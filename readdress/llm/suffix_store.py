"""Persistent leveled suffix arrays for incremental substring deduplication.

Each new batch of documents is sorted independently and merge-scanned against the stored levels, so
earlier texts are never re-read or re-sorted. Levels merge like a binary counter: eleven batches
give levels of size eight, two and one, and the twelfth batch merges with the last two.

A level is a table of fragments, as defined in ``suffix_dedup``. Each fragment stores the ``ranks``
of its windows in its shard's suffix array. Ranks also order any subset of a shard, so shards can
be split in half as the index grows, and levels that are not being merged can be pruned to the
anchors in the new batch before searching.
"""

import re
import uuid
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.llm.arrays import (
    expand_counts,
    flatten_strings,
    map_slices,
    build_struct_lists,
    positions_to_rows,
)
from readdress.llm.corpus import KEY, stage
from readdress.llm.suffix_dedup import (
    ShardingConfig,
    anchor_sizes,
    encode_documents,
    extract_fragments,
    remove_matches,
)
from readdress.llm.suffix_index import SuffixIndex
from readdress.operators.skew import lookup_join
from readdress.sources.scratch import glob, escape_glob_path, temporary_tables

_PLACE = "doc_id long, variant int, offset int, anchor long"
_FRAGMENT = [*KEY, "offset", "anchor", "bytes"]

# Schemas of the tables written per batch. A batch is committed once its last table is complete.
_TABLES = {
    "level": f"{_PLACE}, bytes binary, ranks array<int>",
    "matches": "doc_id long, variant int, start long, end long",
    "crowded": "anchor long",
    "layout": "min_bytes int, shards long",
}

# Sentinel rank for a window that is skipped because an identical one is indexed.
_UNRANKED = -1

_join_on_anchor = partial(lookup_join, on="anchor", spread_by="doc_id")


class Batch(NamedTuple):
    """A committed batch: its 1-based sequence ``number``, name and storage folder."""

    number: int
    name: str
    folder: str


class SuffixStore:
    """Finds duplicate substrings of ``min_bytes`` bytes across all batches added so far.

    ``folder`` is append-only, and partially written batches are never read. The store supports a
    single writer and any number of concurrent readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 200,
        sharding: ShardingConfig = ShardingConfig(),
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.min_bytes = min_bytes
        self.sharding = sharding
        self._anchor_sizes = anchor_sizes(min_bytes)
        layout = self._read("layout", self.batches()[-1:]).first()
        if layout and layout.min_bytes != min_bytes:
            raise ValueError(f"{folder} indexes strings of {layout.min_bytes} bytes")

    def batches(self) -> list[Batch]:
        """Return the committed batches in the order they were added."""
        committed = []
        for marker in glob(self.spark, self.folder, "batch-*/layout/_SUCCESS"):
            batch_dir = marker.rsplit("/", 3)[1]
            _, number, name, _ = batch_dir.split("-")
            committed.append(Batch(int(number), name, f"{self.folder}/{batch_dir}"))
        if [batch.number for batch in sorted(committed)] != list(
            range(1, len(committed) + 1)
        ):
            raise ValueError(
                f"{self.folder} lacks a batch, or two were added at the same time"
            )
        return sorted(committed)

    def levels(self) -> dict[int, Batch]:
        """Map each active level's size, in batches, to the batch that wrote it.

        The ``level`` tables of all other batches have been merged and are never read again.
        """
        batches = self.batches()
        sizes = (
            1 << bit
            for bit in range(len(batches).bit_length())
            if len(batches) >> bit & 1
        )
        return {size: batches[len(batches) // size * size - 1] for size in sizes}

    def add(self, name: str, docs: DataFrame) -> DataFrame:
        """Index ``docs`` as batch ``name``, unless a batch with that name already exists.

        Returns the ``doc_id`` of each new or existing document in which this batch found a
        duplicate. Only those documents need to be reprocessed with ``cleaned``. Input is handled
        as in ``remove_duplicate_substrings``: duplicate rows all lose their text, even across
        batches, null and short texts never match, and a batch may be empty.
        """
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"{name!r}: name a batch with letters, digits and underscores"
            )
        prior_batches = self.batches()
        if not (added := [batch for batch in prior_batches if batch.name == name]):
            number = len(prior_batches) + 1
            added = [
                Batch(
                    number,
                    name,
                    f"{self.folder}/batch-{number}-{name}-{uuid.uuid4().hex}",
                )
            ]
            with temporary_tables():
                for table, df in self._indexed(docs, prior_batches).items():
                    df.write.parquet(f"{added[0].folder}/{table}", compression="zstd")
        return self._read("matches", added).select("doc_id").distinct()

    def cleaned(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` as if ``remove_duplicate_substrings`` had run over all batches.

        Documents that were never added, or whose text has since changed, are left unchanged.
        """
        return remove_matches(
            encode_documents(docs), self._read("matches", self.batches())
        )

    def _indexed(
        self, docs: DataFrame, prior_batches: list[Batch]
    ) -> dict[str, DataFrame]:
        """Build the ``_TABLES`` for the batch that follows ``prior_batches``."""
        stored = self._read("level", []).withColumn("level", F.lit(0))
        for size, batch in self.levels().items():
            stored = stored.union(
                self._read("level", [batch]).withColumn("level", F.lit(size))
            )
        skewed_anchors = self._read("crowded", prior_batches)
        incoming, duplicate_spans, newly_skewed = self._uncrowded(
            encode_documents(docs), stored, skewed_anchors
        )

        # Exclude fragments with skewed anchors: they would match their own re-indexed subfragments.
        active = _join_on_anchor(
            stored, skewed_anchors.union(newly_skewed), how="left_anti"
        )
        merged_size = (len(prior_batches) + 1) & ~len(prior_batches)
        should_merge = F.col("level") < merged_size
        candidates = _join_on_anchor(
            active.filter(~should_merge),
            incoming.select("anchor").distinct(),
            how="left_semi",
        )
        unsorted = incoming.select(*_FRAGMENT, F.array().cast("array<int>"), F.lit(0))
        fragments = (
            active.filter(should_merge)
            .unionByName(stage(candidates))
            .select(stored.columns)
        )
        fragments = fragments.union(unsorted)

        n_shards = self._shards(fragments.count(), prior_batches)
        min_bytes = self.min_bytes
        shard_results = stage(
            fragments.groupBy(
                F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
            ).applyInArrow(
                lambda shard: _grow_shard(shard, min_bytes, merged_size),
                f"{_TABLES['level']}, spans array<struct<start: long, end: long>>",
            )
        )
        layout = F.lit(min_bytes).alias("min_bytes"), F.lit(n_shards).cast(
            "long"
        ).alias("shards")
        return {
            "level": shard_results.filter(F.isnotnull("bytes")).drop("spans"),
            "matches": shard_results.select(*KEY, F.inline("spans")).union(
                duplicate_spans
            ),
            "crowded": newly_skewed,
            "layout": self.spark.range(1, numPartitions=1).select(*layout),
        }

    def _uncrowded(
        self, corpus: DataFrame, stored: DataFrame, crowded: DataFrame
    ) -> list[DataFrame]:
        """Return distinct fragments to index, duplicate fragment spans and newly skewed anchors.

        An anchor is marked as skewed (``crowded``) permanently, so identical windows are split the
        same way in every batch. When first marked, its few stored fragments are split again along
        with the incoming ones and re-indexed.
        """
        to_index = []
        duplicate_spans = []
        newly_skewed = []
        pending = corpus.withColumn("offset", F.lit(0))
        for depth, anchor_bytes in enumerate(self._anchor_sizes):
            distinct, matches = _deduplicate_fragments(
                stage(_cut(pending, self.min_bytes, anchor_bytes, depth))
            )
            duplicate_spans.append(matches)
            if anchor_bytes == self.min_bytes:
                to_index.append(distinct)
                break
            batch_counts = distinct.groupBy("anchor").count()
            stored_counts = _join_on_anchor(
                stored, batch_counts, how="left_semi"
            ).select("anchor", F.lit(1))
            totals = (
                batch_counts.union(stored_counts)
                .groupBy("anchor")
                .agg(F.sum("count").alias("fragments"))
            )
            over_threshold = totals.filter(
                F.col("fragments") > self.sharding.crowd
            ).select("anchor")
            newly_skewed.append(
                skewed_at_depth := stage(
                    over_threshold.join(crowded, "anchor", "left_anti")
                )
            )

            join_skewed = partial(
                _join_on_anchor, distinct, crowded.union(skewed_at_depth)
            )
            to_index.append(join_skewed(how="left_anti"))
            if (pending := stage(join_skewed(how="left_semi"))).isEmpty():
                break
            to_reindex = _join_on_anchor(
                stored.select(_FRAGMENT), skewed_at_depth, how="left_semi"
            )
            pending = pending.unionByName(to_reindex)
        return [
            reduce(DataFrame.unionByName, dfs)
            for dfs in (to_index, duplicate_spans, newly_skewed)
        ]

    def _shards(self, n_fragments: int, prior_batches: list[Batch]) -> int:
        """Return the shard count for the next batch.

        It is a non-decreasing power of two, so each shard lies within one shard of every level.
        """
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        layout = self._read("layout", prior_batches[-1:]).first()
        min_shards = max(8 * n_partitions, n_fragments // self.sharding.shard_fragments)
        return max(1 << (min_shards - 1).bit_length(), layout.shards if layout else 1)

    def _read(self, table: str, batches: list[Batch]) -> DataFrame:
        paths = (escape_glob_path(f"{batch.folder}/{table}") for batch in batches)
        return self.spark.read.schema(_TABLES[table]).parquet(*paths)


def _cut(df: DataFrame, min_bytes: int, anchor_bytes: int, depth: int) -> DataFrame:
    """Split ``bytes`` into fragments, keeping each ``offset`` relative to its source document."""

    def split_batch(rows: pa.RecordBatch) -> dict:
        row_indices, fragments = extract_fragments(
            rows["bytes"], min_bytes, anchor_bytes
        )
        fragments["offset"] += rows["offset"].to_numpy()[row_indices]
        # Store the depth in the two lowest bits so anchors of different sizes cannot collide.
        fragments["anchor"] = fragments["anchor"] & ~3 | depth
        return fragments | {name: rows[name].take(row_indices) for name in KEY}

    return map_slices(
        df, split_batch, f"{_PLACE}, bytes binary, digest binary", sized_by="bytes"
    )


def _deduplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each fragment's first occurrence and the spans of all non-unique fragments."""
    groups = stage(
        fragments.groupBy("digest", "anchor", "bytes").agg(
            F.min(F.struct(*KEY, "offset")).alias("first"), F.count("*").alias("copies")
        )
    )
    locations = fragments.select(
        *KEY, "digest", F.col("offset").cast("long").alias("start")
    )
    duplicates = groups.filter("copies > 1").select(
        "digest", F.length("bytes").alias("length")
    )
    matches = lookup_join(
        locations, duplicates, "digest", spread_by="doc_id", broadcast=False
    )
    end = (F.col("start") + F.col("length")).alias("end")
    return groups.select("first.*", "anchor", "bytes"), matches.select(
        *KEY, "start", end
    )


def _grow_shard(shard: pa.Table, min_bytes: int, merged_size: int) -> pa.Table:
    """Restore a shard's levels from their ranks and add the level 0 fragments as a new batch.

    Returns fragments that have duplicate ``spans`` or belong to the new level. Only the latter
    retain their ``bytes`` and have ``ranks``.
    """
    data, offsets = flatten_strings(shard["bytes"].combine_chunks())
    window_counts = np.diff(offsets) - min_bytes + 1
    row_indices, window_offsets = expand_counts(window_counts)
    suffixes = offsets[row_indices] + window_offsets
    level_sizes = shard["level"].to_numpy()[row_indices]
    ranks = np.full(len(data), _UNRANKED, np.int32)
    ranks[suffixes[level_sizes > 0]] = pc.list_flatten(shard["ranks"]).to_numpy()

    index = SuffixIndex(data, min_bytes)
    sizes_to_merge = {1 << bit for bit in range(merged_size.bit_length() - 1)}
    for size in sizes_to_merge | set(np.unique(level_sizes[level_sizes > 0]).tolist()):
        level = suffixes[(level_sizes == size) & (ranks[suffixes] != _UNRANKED)]
        index.levels[size] = level[np.argsort(ranks[level])]
    index.add(suffixes[level_sizes == 0])

    ranks[:] = _UNRANKED
    ranks[index.levels[merged_size]] = np.arange(len(index.levels[merged_size]))
    in_new_level = np.bincount(row_indices, ranks[suffixes] != _UNRANKED) > 0
    rank_offsets = np.r_[0, np.cumsum(window_counts * in_new_level)].astype(np.int32)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(index.repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = positions_to_rows(offsets, run_starts)
    shift = shard["offset"].to_numpy()[rows] - offsets[rows]
    columns = {name: shard[name] for name in _FRAGMENT} | {
        "bytes": pc.if_else(in_new_level, shard["bytes"], None),
        "ranks": pa.ListArray.from_arrays(
            rank_offsets, ranks[suffixes[in_new_level[row_indices]]]
        ),
        "spans": build_struct_lists(
            rows,
            len(shard),
            start=run_starts + shift,
            end=run_ends - 1 + min_bytes + shift,
        ),
    }
    return pa.table(columns).filter(in_new_level | np.isin(np.arange(len(shard)), rows))
