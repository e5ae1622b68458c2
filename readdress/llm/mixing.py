"""Mix sources to target weights, matching each source's token budget with whole documents.

Each source is repeated for as many full epochs as its target allows. The remainder is a subset-sum
problem on the source's histogram of document lengths, which is small regardless of document count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readdress.llm.corpus import KEY, select_documents, stage, texts, variant
from readdress.llm.knapsack import fit_budget
from readdress.operators.keys import assign_ids


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are sorted by code point, with nulls last.
    """
    sources = docs.filter(F.isnotnull("doc_id")).select("source").distinct()
    numbered = assign_ids(sources, 0, F.asc_nulls_last("source"), name="turn")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source", weights[F.col("turn") % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``variant``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    The total, ``budget`` times the corpus size, is split across sources by ``weights``, a table of
    ``source`` and ``weight``. Each ``target`` is capped at ``max_epochs`` times its source's size,
    and the excess is redistributed to the other sources. ``size`` is a document's length in tokens
    and defaults to its word count. Each source's copies add up to its rounded target, or come as
    close as any selection of documents can.

    Documents of equal length are ordered by a hash seeded with ``seed``, then by id, so the result
    is deterministic. Null is treated as its own source, and a source without a weight gets no
    budget. Null and empty texts have size 0 and no copies, long texts are never truncated, and
    duplicate rows are counted separately. Rows with a null id are dropped, other columns are
    ignored, and empty input gives empty output.
    """
    length = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    # To avoid skew, rank equal-length documents within hash ranges, at least one per partition.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = max(8, n_partitions.bit_length())
    doc_sizes = stage(
        texts(docs, variant(), _source_key(), length.alias("size"))
        .drop("text")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("range", F.shiftright("draw", 64 - range_bits))
    )
    bucket_key = ["source", "size", "range"]
    bucket_counts = stage(doc_sizes.groupBy(bucket_key).count())
    histogram = bucket_counts.groupBy("source", "size").agg(
        F.sum("count").alias("count")
    )

    def fit_source(source_histogram: pa.Table, source_target: pa.Table) -> pa.Table:
        return _fit_source_budget(
            source_histogram.sort_by("size"), source_target.to_pylist()[0], seed
        )

    targets = _compute_source_targets(bucket_counts, weights, budget, max_epochs)
    by_source = histogram.groupBy("source").cogroup(targets.groupBy("source"))
    quotas = by_source.applyInArrow(
        fit_source,
        "source string, size long, source_size long, target double, epochs long, quota long",
    )
    running_window = Window.partitionBy("source", "size").orderBy("range")
    remaining_quota = (
        F.col("quota") - F.sum("count").over(running_window) + F.col("count")
    )
    bucket_quotas = bucket_counts.join(quotas, ["source", "size"]).withColumn(
        "places", remaining_quota
    )

    rank = F.row_number().over(Window.partitionBy(bucket_key).orderBy("draw", *KEY))
    copies = F.col("epochs") + (F.col("rank") <= F.col("places")).cast("long")
    return (
        doc_sizes.withColumn("rank", rank)
        .join(bucket_quotas, bucket_key)
        .select(*KEY, "size", "source_size", "target", copies.alias("copies"))
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` from ``plan_mix``, keeping all columns."""
    return select_documents(docs, plan, "copies")


def _fit_source_budget(histogram: pa.Table, source_target: dict, seed: int) -> pa.Table:
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    epochs, remainder = divmod(
        round(source_target["target"]), source_target["source_size"] or 1
    )
    return pa.table(
        {
            "source": histogram["source"],
            "size": sizes,
            "source_size": np.full(len(sizes), source_target["source_size"]),
            "target": np.full(len(sizes), source_target["target"]),
            "epochs": np.where(sizes > 0, epochs, 0),
            "quota": fit_budget(sizes, counts, remainder, seed),
        }
    )


def _compute_source_targets(
    bucket_counts: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Split the budget by water-filling, returning ``source``, ``source_size`` and ``target``."""
    weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stage(
        bucket_counts.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(weights, "source", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    cap = F.col("source_size") * max_epochs
    level = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * level
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = max(level, (budget * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    prefixed = F.concat(F.lit("+"), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("-")).alias("source")
