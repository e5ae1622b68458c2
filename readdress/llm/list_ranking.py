"""Distributed list ranking: compute the position of each element in a linked list.

The list is contracted in passes. A *run* is a contiguous sublist, identified by its ``last``
element and the element ``before`` its first. Each pass hash-partitions the runs into blocks of
bounded size and merges adjacent runs within each block. A run is keyed by the lower hash of its two
endpoints, so a third of all adjacent pairs are co-located and the work per pass decreases
geometrically. The passes are then expanded in reverse order to assign each run its position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from readdress.llm.corpus import stage
from readdress.sources.scratch import release_materialized

_CONTRACTED_SCHEMA = (
    "member string, last string, behind long, before string, length long"
)


def rank_list(
    links: DataFrame, locality_key: Column | None = None, block_runs: int = 4096
) -> DataFrame:
    """Return each ``element`` of ``links`` with its 1-based ``position``.

    ``links`` has a unique string ``element`` and its ``previous`` element, null for the head.
    Elements with the same ``locality_key`` are co-located in the first pass, so a key that groups
    more adjacent elements needs fewer passes. No key value may cover many more than ``block_runs``
    elements, roughly the number a task holds at once. Neither parameter affects the result. Links
    that do not form a single list raise an error, and empty input gives empty output.
    """
    block_key = (F.col("element") if locality_key is None else locality_key).alias(
        "meeting"
    )
    runs = links.select(
        F.col("previous").alias("before"),
        F.col("element").alias("last"),
        F.lit(1).cast("long").alias("length"),
        block_key,
    )
    passes, n_runs = [], links.count()
    while n_runs > 1:
        contracted, n_remaining = _contract(
            runs, _choose_block_count(runs, n_runs, block_runs)
        )
        if n_remaining > 1 and (
            n_runs <= block_runs or (n_remaining == n_runs and _is_stalled(runs))
        ):
            raise ValueError("the links form more than one list")
        passes.append(contracted)
        endpoint_hashes = (
            F.xxhash64(F.lit(len(passes)), endpoint) for endpoint in ("before", "last")
        )
        runs = contracted.filter(F.isnotnull("length")).withColumn(
            "meeting", F.least(*endpoint_hashes)
        )
        n_runs = n_remaining

    ranked = runs.select("last", F.col("length").alias("position"))
    for contracted in reversed(passes):
        members = contracted.select("member", "last", "behind").join(ranked, "last")
        position = (F.col("position") - F.col("behind")).alias("position")
        ranked, prev_ranked = (
            stage(members.select(F.col("member").alias("last"), position)),
            ranked,
        )
        release_materialized(contracted, prev_ranked)
    return ranked.withColumnRenamed("last", "element")


def _choose_block_count(runs: DataFrame, n_runs: int, block_runs: int) -> int:
    """Return the number of blocks for a pass.

    Blocks are hashed to partitions, so each partition needs several to balance the load.
    """
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        1 if n_runs <= block_runs else max(4 * n_partitions, -(-n_runs // block_runs))
    )


def _contract(runs: DataFrame, n_blocks: int) -> tuple[DataFrame, int]:
    """Run one contraction pass and return its materialized result and the remaining run count."""
    observation = Observation()
    block = F.pmod(F.xxhash64("meeting"), F.lit(n_blocks)).alias("block")
    grouped = runs.select(block, "before", "last", "length").groupBy("block")
    merged = grouped.applyInArrow(_merge_adjacent_runs, _CONTRACTED_SCHEMA)
    return (
        stage(merged.observe(observation, F.count("length").alias("runs"))),
        observation.get["runs"],
    )


def _is_stalled(runs: DataFrame) -> bool:
    """Return whether no runs are adjacent, as opposed to merely hashed to different blocks."""
    predecessors = runs.select(F.col("before").alias("last"))
    return runs.select("last").join(predecessors, "last", "left_semi").isEmpty()


def _merge_adjacent_runs(block: pa.Table) -> pa.Table:
    """Merge the adjacent runs in a block by pointer jumping, returning one row per input run.

    ``member`` identifies the input run, ``last`` identifies the merged run, and ``behind`` counts
    the elements that follow the member within it. The row of a merged run's first member also
    carries that run's ``before`` and ``length``.
    """
    before = block["before"].combine_chunks()
    last = block["last"].combine_chunks()
    length = block["length"].to_numpy()
    indices = np.arange(len(block))
    successor = pc.index_in(last, before).fill_null(-1).to_numpy()
    has_successor = successor >= 0
    pointer = np.where(has_successor, successor, indices)
    distance = length[successor] * has_successor
    for _ in range(len(block).bit_length()):
        pointer, distance = pointer[pointer], distance + distance[pointer]
    if has_successor[pointer].any():
        raise ValueError("the links form a ring")

    has_predecessor = np.isin(indices, successor)
    return pa.table(
        {
            "member": last,
            "last": last.take(pointer),
            "behind": distance,
            "before": pc.if_else(has_predecessor, None, before),
            "length": pa.array(length + distance, mask=has_predecessor),
        }
    )
