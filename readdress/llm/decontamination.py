"""Detect exact and approximate matches of benchmark items in a corpus.

Item-sized windows (``windows``) are embedded using random walks (``cgk``). Their sampled keys are
looked up in hash indexes of the items (``item_index``), and candidates are verified by exact edit
distance. The indexes are built on executors, one per block of items. The corpus is never shuffled,
and each scan searches as many blocks as fit within a configurable size limit.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.llm.arrays import map_slices, normalize_texts
from readdress.llm.corpus import KEY, stage, texts, variant, exclude_documents
from readdress.llm.item_index import ItemIndex
from readdress.llm.windows import Haystack
from readdress.sources.scratch import release_materialized

_LEAK = "doc_id long, variant int, item_id long, edits int"

# Approximate limit on the total size of the items in a block.
_BLOCK_BYTES = 1 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_rate: float = 0.1,
    recall: float = 0.99,
    exact_below: int = 16,
    block_items: int = 4096,
    scan_bytes: int = 256 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``item_id`` and ``edits`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. Both sides are compared as lowercase UTF-8, with
    single spaces between words and no punctuation. An item of any length matches if a substring of
    the document is within ``edit_rate`` edits per byte of the whole item. Items shorter than
    ``exact_below`` bytes would match by chance, so they require an exact whole-word match.

    There are no false positives, and ``edits`` is exact for the closest match found. Matches that
    use the full edit budget, in any pattern, are found at a rate of at least ``recall``. The search
    fails if no hash configuration can achieve that.

    Each task indexes about ``block_items`` items, and each scan uses up to ``scan_bytes`` of
    indexes. Null items, items with no words, and null or empty documents never match. Long
    documents are not truncated. Duplicate rows and items are reported once, and items without an id
    are reported as a single item with a null id. Documents with a null id are dropped, other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 <= edit_rate <= 0.25 or not 0 < recall < 1:
        raise ValueError(
            "edit_rate must lie from 0 to 0.25, and recall between 0 and 1"
        )

    def build_index(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("item", "ascending"), ("item_id", "ascending")]
        ).to_pydict()
        items, rate = block["item"], edit_rate
        if not block["size_class"][0]:
            items, rate = [b" %b " % item for item in items], 0
        block_index = block["item_id"], ItemIndex(items, rate, recall, seed)
        return pa.table({"tables": [cloudpickle.dumps(block_index)]})

    items = stage(_normalize_items(benchmark))
    blocks = _assign_blocks(items, exact_below, block_items).groupBy(
        "size_class", "block"
    )
    indexes = stage(blocks.applyInArrow(build_index, "tables binary"))
    corpus = texts(docs, variant())
    results = [
        stage(_search(corpus, batch))
        for batch in _iter_scan_batches(indexes, scan_bytes)
    ]
    release_materialized(items, indexes)
    leaks = reduce(
        DataFrame.union, results or [docs.sparkSession.createDataFrame([], _LEAK)]
    )
    return leaks.groupBy(*KEY, "item_id").agg(F.min("edits").alias("edits"))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` (``item_id``, ``edits``) for each row."""
    leak_list = F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias(
        "leaks"
    )
    joined = texts(docs, variant()).join(leaks.groupBy(KEY).agg(leak_list), KEY, "left")
    return joined.select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` finds a match, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))


def _normalize_items(benchmark: DataFrame) -> DataFrame:
    """Return distinct pairs of ``item_id`` and normalized ``item``, dropping empty items."""
    items = benchmark.filter(F.isnotnull("text")).select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    schema = "item_id long, item binary"
    normalized = map_slices(
        items, lambda batch: {"item": normalize_texts(batch["text"])}, schema
    )
    return normalized.filter(F.length("item") > 0).distinct()


def _assign_blocks(items: DataFrame, exact_below: int, block_items: int) -> DataFrame:
    """Add ``size_class`` (bit length of the item's size, or 0 for short items) and ``block``."""
    size = F.length("item")
    size_class = F.when(size < exact_below, 0).otherwise(F.length(F.bin(size)))
    classified = items.withColumn("size_class", size_class)
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_items, F.sum(size) / _BLOCK_BYTES)
    )
    # Safe to broadcast: there are at most 32 size classes.
    block_counts = F.broadcast(
        classified.groupBy("size_class").agg(n_blocks.alias("blocks"))
    )
    block = F.pmod(F.xxhash64("item_id", "item"), F.col("blocks"))
    # Set the partition count explicitly, or AQE would coalesce the small blocks into one task.
    n_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assigned = classified.join(block_counts, "size_class").withColumn("block", block)
    return assigned.repartition(n_partitions, "size_class", "block")


def _iter_scan_batches(indexes: DataFrame, scan_bytes: int) -> Iterator[list[bytes]]:
    """Yield serialized block indexes in batches sized to fit ``scan_bytes``."""
    batch = []
    for (serialized_index,) in indexes.toLocalIterator():
        if batch and sum(map(len, batch)) + len(serialized_index) > scan_bytes:
            yield batch
            batch = []
        batch.append(serialized_index)
    if batch:
        yield batch


def _search(corpus: DataFrame, carried: list[bytes]) -> DataFrame:
    serialized_indexes = list(carried)
    block_indexes = []

    def search_batch(batch: pa.RecordBatch) -> dict:
        while serialized_indexes:
            block_indexes.append(cloudpickle.loads(serialized_indexes.pop()))
        haystack = Haystack(
            normalize_texts(batch["text"]).cast(pa.large_binary()).to_pylist()
        )
        matches = [
            (row, item_ids[item], edits)
            for item_ids, index in block_indexes
            for (row, item), edits in index.search(haystack).items()
        ]
        row_indices, item_id, edits = zip(*matches) if matches else [()] * 3
        keys = {
            name: batch[name].take(pa.array(row_indices, pa.int64())) for name in KEY
        }
        return keys | {"item_id": item_id, "edits": edits}

    return map_slices(corpus, search_batch, _LEAK, slice_bytes=2 << 20)
