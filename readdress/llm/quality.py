"""Score document quality using gated attention over passages.

This is attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018). Labels are
available only at the document level, and the attention learns which passages determine them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readdress.llm.arrays import map_slices
from readdress.llm.corpus import stage, texts
from readdress.llm.passages import N_FEATURES, encode_passages
from readdress.llm.training import Weights, adam, sample_labelled_documents, sigmoid

_HIDDEN, _GATES = 32, 16
_STEPS = 800
_BATCH_DOCUMENTS = 64
_RATE = 0.02
_DECAY = 1e-4


class _Activations(NamedTuple):
    """Forward-pass activations. The first four are per passage and the last two per document."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a few thousand parameters, small enough to ship in task closures."""

    weights: Weights
    passage_bytes: int

    def judge(self, strings: pa.Array) -> dict:
        """Return each text's ``score`` and the ``attention`` weights of its passages."""
        features, counts = encode_passages(strings, self.passage_bytes)
        activations = _forward(self.weights, features, counts)
        offsets = np.r_[0, np.cumsum(counts)].astype(np.int32)
        attention = pa.ListArray.from_arrays(
            offsets, activations.attention.astype(np.float32)
        )
        # Round because the last digits of a matrix product depend on which rows share a batch.
        return {"score": activations.score.round(9), "attention": attention}


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 6000,
    max_passages: int = 50_000,
    passage_bytes: int = 512,
    seed: int = 0,
) -> QualityModel:
    """Train a quality classifier on text alone, using ``labels`` where 1 is good and 0 is bad.

    Training uses a hash-based sample of at most ``max_documents`` whole documents, with at most
    ``max_passages`` passages in total. Null labels are ignored. Every text scores 1 if there are no
    negative examples, and 0 if there are only negative examples.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        features, counts = encode_passages(batch["text"], passage_bytes)
        return {
            "features": [
                part.tobytes() for part in np.split(features, np.cumsum(counts)[:-1])
            ]
        }

    sample = stage(sample_labelled_documents(docs, labels, label_col, max_documents))
    sample = _within(sample, max_passages, passage_bytes)
    bags = map_slices(sample, encode_batch, "doc_id long, label int, features binary")
    bags = bags.toArrow().sort_by("doc_id").to_pydict()
    passages = [
        np.frombuffer(bag, np.float32).reshape(-1, N_FEATURES)
        for bag in bags["features"]
    ]
    return QualityModel(
        _train(passages, np.array(bags["label"]) > 0, seed), passage_bytes
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 (bad) to 1 (good), and per-passage ``attention``.

    Runs in a single scan with no shuffle. A null or empty text is scored as one empty passage, long
    texts are not truncated, and identical texts get the same score. Rows with a null id are
    dropped, other columns are ignored, and empty input gives empty output.
    """
    schema = "doc_id long, score double, attention array<float>"
    return map_slices(texts(docs), lambda batch: model.judge(batch["text"]), schema)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, keeping all columns."""
    packed = texts(docs, F.struct("*").alias("row"))
    schema = StructType([packed.schema["row"]]).add("score", "double")
    scored = map_slices(packed, lambda batch: model.judge(batch["text"]), schema)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _within(sample: DataFrame, passage_budget: int, passage_bytes: int) -> DataFrame:
    """Greedily select documents in sampling order, skipping any that overrun ``passage_budget``."""
    sizes = sample.select("draw", "doc_id", F.octet_length("text")).collect()
    excluded_ids = []
    for _, doc_id, size in sorted(sizes):
        if (n_passages := max(1, -(-size // passage_bytes))) > passage_budget:
            excluded_ids.append(str(doc_id))
        else:
            passage_budget -= n_passages
    return (
        sample.filter(f"doc_id NOT IN ({', '.join(excluded_ids)})")
        if excluded_ids
        else sample
    )


def _forward(
    weights: Weights, features: np.ndarray, counts: np.ndarray
) -> _Activations:
    offsets = np.cumsum(counts) - counts
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    signal = np.tanh(encoded @ weights["signal"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (signal * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, offsets).repeat(counts)
    )
    attention /= np.add.reduceat(attention, offsets).repeat(counts)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _Activations(encoded, signal, gate, attention, pooled, score)


def _backward(
    weights: Weights, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the documents."""
    encoded, signal, gate, attention, pooled, score = _forward(
        weights, features, counts
    )
    d_logit = (score - labels) / len(labels)
    weighted_d_logit = d_logit.repeat(counts) * attention
    d_attention_logits = weighted_d_logit * (
        (encoded - pooled.repeat(counts, axis=0)) @ weights["output"]
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_signal = d_gated * gate * (1 - signal**2)
    d_gate = d_gated * signal * gate * (1 - gate)
    d_encoded = np.outer(weighted_d_logit, weights["output"])
    d_encoded += d_signal @ weights["signal"].T + d_gate @ weights["gate"].T
    d_encoded *= 1 - encoded**2
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "signal": encoded.T @ d_signal,
        "gate": encoded.T @ d_gate,
        "attention": (signal * gate).T @ d_attention_logits,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _train(bags: list[np.ndarray], labels: np.ndarray, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {
        "encoder": rng.normal(0, 0.1, (N_FEATURES, _HIDDEN)),
        "encoder_bias": np.zeros(_HIDDEN),
        "signal": rng.normal(0, 0.2, (_HIDDEN, _GATES)),
        "gate": rng.normal(0, 0.2, (_HIDDEN, _GATES)),
        "attention": rng.normal(0, 0.2, _GATES),
        "output": np.zeros(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    if labels.all() or not labels.any():
        return weights | {
            "output_bias": np.array([np.inf if labels.all() else -np.inf])
        }

    def compute_gradients(weights: Weights) -> Weights:
        batch = rng.integers(len(bags), size=_BATCH_DOCUMENTS)
        features = np.concatenate([bags[index] for index in batch], dtype=float)
        counts = np.array([len(bags[index]) for index in batch])
        grads = _backward(weights, features, counts, labels[batch])
        return {name: grad + _DECAY * weights[name] for name, grad in grads.items()}

    return adam(weights, compute_gradients, _STEPS, _RATE)
