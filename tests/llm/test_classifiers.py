"""Tests for training and evaluating the quality and toxicity classifiers. Insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from readdress.llm import ordinal, quality, queries
from readdress.llm.passages import N_FEATURES, encode_passages
from readdress.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from readdress.llm.training import held_out, sample_labelled_documents
from readdress.sources.tables import read_table
from tests.llm.corpora import INSULTS, index_by_doc_id, documents, junk, prose
from tests.support import to_row_multiset, frame, records


def make_labels_df(spark, label_col, values):
    return frame(spark, f"doc_id long, {label_col} int", list(enumerate(values)))


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((7, N_FEATURES))
    counts = np.array([3, 1, 3])
    labels = np.array([1, 0, 0])
    initial_weights = quality._train([], np.array([], bool), 0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }

    def loss(overrides):
        score = quality._forward(weights | overrides, features, counts).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in quality._backward(weights, features, counts, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_encoding_is_independent_of_batching():
    texts = ["ab ab", "", "ab", " ", prose(random.Random(1), 300), "🏠" * 200, ""]
    batched, counts = encode_passages(pa.array(texts), 128)
    unbatched = [encode_passages(pa.array([text]), 128)[0] for text in texts]
    assert counts.tolist() == list(map(len, unbatched))
    assert np.array_equal(batched, np.concatenate(unbatched))


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    rng = random.Random(2)

    def make_text(has_junk, before, after):
        return f"{prose(rng, before)} {junk(rng, 90) if has_junk else ''} {prose(rng, after)}"

    texts = [
        make_text(n % 2, rng.randrange(600), rng.randrange(600)) for n in range(400)
    ]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, "quality", [1, 0] * 150)
    model = quality.fit_quality(docs, labels)
    scores = index_by_doc_id(quality.score_quality(docs, model))
    assert sum((scores[n]["score"] < 0.5) == n % 2 for n in range(300, 400)) >= 95

    predictions = model.judge(
        pa.array([make_text(True, 2000, 0), make_text(False, 2000, 0)])
    )
    attention = predictions["attention"][0].as_py()
    assert predictions["score"][0] < 0.5 < predictions["score"][1]
    assert sum(attention[-3:]) > 0.5


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([1, None], 1), ([0, 0], 0)])
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, ["some text", None])
    model = quality.fit_quality(docs, make_labels_df(spark, "quality", labels))
    assert model.judge(pa.array(["", "anything"]))["score"].tolist() == [score, score]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, map(str, range(200)))
    labels = make_labels_df(spark, "y", [0, 1] * 150)
    sample = to_row_multiset(sample_labelled_documents(docs, labels, "y", 50))
    assert sample.total() == 50
    assert sample == to_row_multiset(
        sample_labelled_documents(docs.repartition(5), labels.repartition(3), "y", 50)
    )


def test_held_out_labels_do_not_leak_into_quality_scores(
    spark, generated_tables, tmp_path
):
    flipped = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_table(spark, generated_tables, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, generated_tables, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    scores = [
        to_row_multiset(queries.quality_scores(spark, str(path)))
        for path in (generated_tables, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_severity_matches_grades_regardless_of_document_length(spark):
    rng = random.Random(3)
    grades = [n % 4 if n % 3 == 0 else 0 for n in range(900)]
    texts = [
        f"{prose(rng, rng.randrange(200))} "
        + ", ".join(rng.choices(INSULTS, k=grade**2)).upper()
        for grade in grades
    ]
    docs = documents(spark, texts)
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", grades[:600]))
    assert len(model.thresholds) == 3 and np.all(np.diff(model.thresholds) > 0)
    top_words = {word for word, weight in zip(model.words, model.weights) if weight > 1}
    assert set(INSULTS) <= top_words and {w[:4] for w in top_words} == {
        i[:4] for i in INSULTS
    }

    scores = index_by_doc_id(score_toxicity(docs, model))
    assert (
        np.mean(
            [abs(scores[n]["expected_severity"] - grades[n]) for n in range(600, 900)]
        )
        < 0.1
    )
    non_toxic = prose(rng, 20_000)
    assert model.judge(pa.array(["", non_toxic, f"{non_toxic} dolt"]))[
        "grade"
    ].tolist() == [0, 0, 1]

    binary_labels = make_labels_df(
        spark, "toxic", [min(grade, 1) for grade in grades[:600]]
    )
    refined = fit_toxicity(docs, binary_labels, refine_at=(3, 6)).judge(
        pa.array(texts[600:])
    )
    assert np.mean(refined["grade"] == grades[600:]) > 0.95


def test_toxicity_model_generalizes_to_unseen_suffixes(spark):
    rng = random.Random(4)
    texts = [
        f"{prose(rng, 50)} {f'nitwit{n}' if n % 5 == 0 else ''}" for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, texts), make_labels_df(spark, "toxic", [1, 0, 0, 0, 0] * 40)
    )
    assert model.judge(pa.array(["Nitwits!", prose(rng, 50)]))["grade"].tolist() == [
        1,
        0,
    ]


@pytest.mark.parametrize(
    ("query", "column", "label", "least"),
    [
        (queries.quality_scores, "predicted", "quality", 0.97),
        (queries.toxicity_severity, "toxic", "toxic", 0.92),
    ],
)
def test_held_out_accuracy(spark, larger_tables, query, column, label, least):
    scores = index_by_doc_id(query(spark, larger_tables).filter(held_out()))
    test_labels = [
        row for row in records(larger_tables, "labels") if row["doc_id"] in scores
    ]
    assert (
        np.mean([scores[row["doc_id"]][column] == row[label] for row in test_labels])
        >= least
    )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, largest_tables):
    scores = index_by_doc_id(
        queries.toxicity_severity(spark, largest_tables).filter(held_out())
    )
    test_labels = [
        row for row in records(largest_tables, "labels") if row["doc_id"] in scores
    ]
    flagged = np.array([scores[row["doc_id"]]["toxic"] for row in test_labels])
    toxic = np.array([row["toxic"] == 1 for row in test_labels])
    assert flagged[toxic].mean() >= 0.9 and flagged[~toxic].mean() <= 0.01


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def test_quality_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(1)
    initial_weights = quality._train([], np.array([], bool), 0)
    w = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    texts = [
        None,
        "x",
        *(make(random.Random(n), 99 * n) for make in (prose, junk) for n in (1, 3)),
    ]
    scores = index_by_doc_id(
        quality.score_quality(documents(spark, texts), quality.QualityModel(w, 128))
    )

    for doc_id, text in enumerate(texts):
        passage_outputs = []
        for passage in encode_passages(pa.array([text or ""]), 128)[0].tolist():
            units = zip(w["encoder"].T, w["encoder_bias"])
            hidden = [
                math.tanh(math.sumprod(passage, weights) + bias)
                for weights, bias in units
            ]
            gated = [
                math.tanh(math.sumprod(hidden, signal))
                * sigmoid(math.sumprod(hidden, gate))
                for signal, gate in zip(w["signal"].T, w["gate"].T)
            ]
            weight = math.exp(math.sumprod(gated, w["attention"]))
            passage_outputs.append((weight, math.sumprod(hidden, w["output"])))
        pooled = math.sumprod(*zip(*passage_outputs)) / sum(
            weight for weight, _ in passage_outputs
        )
        assert scores[doc_id]["score"] == pytest.approx(
            sigmoid(pooled + w["output_bias"][0])
        )


def test_toxicity_scores_match_reference_word_and_stem_counts(spark):
    weights = {"dolt": 2.0, "nitw-": 1.5, "blödm-": 0.7, "ka------": 0.1, "absent": 9.0}
    model = ToxicityModel(
        list(weights), np.array(list(weights.values())), np.array([1.0, 3.0])
    )
    rng = random.Random(5)
    texts = [
        f"{prose(rng, 90)} {'!'.join(rng.choices(INSULTS, k=n)).upper()}"
        for n in range(12)
    ]
    scores = index_by_doc_id(score_toxicity(documents(spark, texts), model))

    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        counts = Counter(
            words + [word[:n].ljust(n + 1, "-") for word in words for n in (4, 5, 7)]
        )
        logit = sum(
            weight * math.log1p(counts[word]) for word, weight in weights.items()
        )
        tail_probs = [sigmoid(logit - threshold) for threshold in (1, 3)]
        expected = [
            doc_id,
            sum(tail_probs),
            tail_probs[0],
            sum(prob >= 0.5 for prob in tail_probs),
        ]
        assert list(scores[doc_id].values()) == pytest.approx(expected)


def test_learns_all_weights_when_vocabulary_exceeds_block_size(monkeypatch):
    num_words = 40
    grades = [1 + n % 2 for n in range(num_words)] * 4 + [0] * 200
    features = [[n % num_words] if grade else [] for n, grade in enumerate(grades)]
    values = [[1.0] * len(indices) for indices in features]
    batch = pa.record_batch({"grade": grades, "features": features, "values": values})

    def fit(block_size):
        monkeypatch.setattr(ordinal, "_BLOCK", block_size)
        return ordinal.minimise(
            lambda *args: ordinal.compute_batch_loss(batch, 1, *args),
            num_words,
            np.full(2, 80),
        )

    for params in (fit(num_words), fit(12)):
        assert (
            np.digitize(params[:num_words], params[num_words:]).tolist()
            == grades[:num_words]
        )
