"""Shared classifier training utilities: holdout folds, bounded sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.corpus import stage, texts

Weights = dict[str, np.ndarray]


def held_out(fold: int = 2, n_folds: int = 4) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, based on the CRC-32 of its string form."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents``, returning ``doc_id``, ``text``, ``label`` and ``draw``.

    Selects the documents with the lowest ``draw``, a hash of the id, so the sample is independent
    of partitioning. Null and negative labels, and labels without a document, are ignored. For
    duplicate ids, the highest label and the first text in sort order are used.
    """
    corpus = texts(docs)
    sampled_labels = stage(
        labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")
        )
        .filter("label >= 0")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(corpus.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    sample = corpus.join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Minimise a loss using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    weights = dict(weights)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - step / (n_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * grad**2
            weights[name] = weights[name] - step_size * first_moment[name] / (
                np.sqrt(second_moment[name]) + 1e-10
            )
    return weights
