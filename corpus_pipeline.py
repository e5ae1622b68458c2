"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns rows of ``docs``, preserving all columns
regardless of name. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage reads text without truncation, treats null text as empty, drops rows with a null
``doc_id``, passes other nulls through, and returns an empty result for empty input.

When run with ``spark-submit corpus_pipeline.py --tables IN --out OUT``, the job persists each
stage's output and resumes after the last completed stage on restart.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readdress.llm import settings
from readdress.llm.corpus import stage
from readdress.llm.decontamination import decontaminate
from readdress.llm.exact_dedup import drop_exact_duplicates
from readdress.llm.mixing import apply_mix
from readdress.llm.quality import filter_by_quality
from readdress.llm.resumable import run_stages
from readdress.llm.simhash import drop_near_duplicates
from readdress.session import get_session
from readdress.sources.scratch import release_materialized, temporary_tables
from readdress.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at or above the quality threshold, treating duplicates identically.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` needs no labels.
    """
    return filter_by_quality(
        docs, settings.train_quality_model(spark, sf_dir), settings.GOOD_ENOUGH
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id, even if that row repeats."""
    return drop_exact_duplicates(docs, **settings.EXACT_COPIES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with the smallest id."""
    return drop_near_duplicates(docs, **settings.NEAR_COPIES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, treating duplicates identically."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), **settings.LEAKS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the mix plan, with seeded tie-breaking."""
    return apply_mix(docs, settings.build_mix_plan(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Once a stage's output is written, its temporary tables and the previous output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with temporary_tables() as temp_tables:
            docs, previous_docs = stage(stage_fn(spark, docs, sf_dir)), docs
            temp_tables.remove(docs)
        release_materialized(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job, printing each stage's name, row count, status and path as it completes."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="where the stages' results are kept"
    )
    args = parser.parse_args(argv)
    settings_source = inspect.getsource(settings)
    for result in run_stages(
        get_session(), STAGES, args.tables, args.out, settings_source
    ):
        status = "reused" if result.reused else "written"
        print(
            result.name, result.docs.count(), status, result.path, sep="\t", flush=True
        )


if __name__ == "__main__":
    main()
