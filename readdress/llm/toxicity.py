"""Grade toxicity by cumulative-link ordinal regression on word counts (McCullagh, 1980).

All grades share one weight per word: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``, with
ascending thresholds. Weights are non-negative, so adding non-toxic text cannot lower a score.
Prefix stems such as ``idio-`` are also features, so inflections of a word are learned together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.arrays import map_slices, normalize_texts
from readdress.llm.corpus import stage, texts
from readdress.llm.ordinal import fit_ordinal
from readdress.llm.training import sample_labelled_documents, sigmoid
from readdress.sources.scratch import temporary_tables

_STEM_SIZES = (4, 5, 7)
# G-test critical value for a word's association with toxicity at p = 0.001.
_CHI2_CRITICAL_VALUE = 10.83
# Minimum weight for a word to count as abusive when refining binary labels into grades. Scaled
# down because a word's weight is shared with its stems.
_ABUSIVE_WEIGHT_THRESHOLD = 1.5 / (1 + len(_STEM_SIZES))


class _SparseCounts(NamedTuple):
    """A sparse document-term count matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, np.log1p(self.count) * weights[self.column], self.n_rows
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The selected vocabulary, its weights, and the thresholds between consecutive grades."""

    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def judge(self, strings: pa.Array) -> dict:
        """Predict each text's ``expected_severity``, ``score`` (P(toxic)) and median ``grade``."""
        logits = _count_words(strings, self.words).times(self.weights)
        exceedance_probs = sigmoid(logits[:, None] - self.thresholds)
        return {
            "expected_severity": exceedance_probs.sum(axis=1),
            "score": exceedance_probs.max(axis=1, initial=0),
            "grade": (exceedance_probs >= 0.5).sum(axis=1),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    refine_at: Sequence[int] = (),
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on ordinal ``labels`` that start at 0 (non-toxic).

    For binary labels, ``refine_at`` derives ordinal grades: an initial fit identifies abusive
    words, and a toxic document gains one grade for each threshold its abusive word count reaches.

    Training uses a hash-based sample of at most ``max_documents``, which stays on the executors,
    and every word significantly associated with toxicity. If toxic documents are the minority,
    their class weight is the fourth root of the non-toxic to toxic ratio. Null labels are ignored.
    With no toxic examples, every text gets severity 0.
    """
    sample = stage(sample_labelled_documents(docs, labels, label, max_documents))
    n_toxic, n_total = sample.agg(F.count_if(F.col("label") > 0), F.count("*")).first()
    vocabulary = _select_toxic_words(sample, n_toxic, n_total)
    positive_weight = max(1.0, (n_total - n_toxic) / max(n_toxic, 1)) ** 0.25

    def fit_model(
        grade_fn: Callable[[np.ndarray, _SparseCounts], np.ndarray],
    ) -> ToxicityModel:
        def extract_features(rows: pa.RecordBatch) -> dict:
            counts = _count_words(rows["text"], vocabulary)
            row_offsets = np.searchsorted(counts.row, np.arange(len(rows) + 1)).astype(
                np.int32
            )
            return {
                "grade": grade_fn(rows["label"].to_numpy(), counts),
                "features": pa.ListArray.from_arrays(row_offsets, counts.column),
                "values": pa.ListArray.from_arrays(row_offsets, np.log1p(counts.count)),
            }

        with temporary_tables():
            schema = "grade int, features array<int>, values array<double>"
            train_df = stage(map_slices(sample, extract_features, schema))
            return ToxicityModel(
                vocabulary, *fit_ordinal(train_df, len(vocabulary), positive_weight)
            )

    if not refine_at:
        return fit_model(lambda labels, _: labels)
    is_abusive = (
        fit_model(lambda labels, _: np.minimum(labels, 1)).weights
        >= _ABUSIVE_WEIGHT_THRESHOLD
    )

    def refine_labels(labels: np.ndarray, counts: _SparseCounts) -> np.ndarray:
        return np.minimum(labels, 1) * (
            1
            + np.digitize(
                _count_marked_words(counts, is_abusive, vocabulary), refine_at
            )
        )

    return fit_model(refine_labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``score`` and ``grade`` for each row in one scan.

    ``score`` is the probability of a grade above 0, and ``grade`` is the median, with ties going to
    the higher grade. Null and empty texts score the same as texts without abusive words, long texts
    are not truncated, and duplicate rows get identical results. Rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output.
    """
    schema = "doc_id long, expected_severity double, score double, grade int"
    return map_slices(texts(docs), lambda rows: model.judge(rows["text"]), schema)


def _tokenize(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row and term id of every word or stem occurrence, plus the term dictionary."""
    token_lists = pc.ascii_split_whitespace(normalize_texts(strings))
    tokens = token_lists.flatten().dictionary_encode()
    stems = (
        pc.utf8_rpad(pc.utf8_slice_codeunits(tokens.dictionary, 0, size), size + 1, "-")
        for size in _STEM_SIZES
    )
    terms = pa.concat_arrays([tokens.dictionary, *stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(1 + len(_STEM_SIZES), -1)[
        :, tokens.indices.to_numpy()
    ]
    rows = np.tile(pc.list_parent_indices(token_lists).to_numpy(), len(term_ids))
    return rows, term_ids.ravel(), terms.dictionary


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> _SparseCounts:
    packed_coords, counts = np.unique(rows << 32 | columns, return_counts=True)
    return _SparseCounts(
        packed_coords >> 32, packed_coords & 0xFFFFFFFF, counts, n_rows
    )


def _count_words(strings: pa.Array, vocabulary: list[str]) -> _SparseCounts:
    rows, term_ids, terms = _tokenize(strings)
    vocab_indices = pc.index_in(terms, pa.array(vocabulary, terms.type)).fill_null(-1)
    columns = vocab_indices.to_numpy()[term_ids]
    return _build_count_matrix(rows[columns >= 0], columns[columns >= 0], len(strings))


def _count_marked_words(
    counts: _SparseCounts, word_mask: np.ndarray, vocabulary: list[str]
) -> np.ndarray:
    """Count the words selected by ``word_mask`` in each document, without double-counting stems."""
    stem_sizes = np.array(
        [len(word) - 1 if word.endswith("-") else 0 for word in vocabulary]
    )
    masks_by_size = (word_mask & (stem_sizes == size) for size in (0, *_STEM_SIZES))
    masked_counts = (counts.count * mask[counts.column] for mask in masks_by_size)
    return np.max(
        [np.bincount(counts.row, weights, counts.n_rows) for weights in masked_counts],
        axis=0,
    )


def _select_toxic_words(sample: DataFrame, n_toxic: int, n_total: int) -> list[str]:
    """Select words that are significantly more common in toxic documents, using a G-test."""

    def count_doc_frequencies(rows: pa.RecordBatch) -> dict:
        *coords, terms = _tokenize(rows["text"])
        counts = _build_count_matrix(*coords, len(rows))
        toxic_term_ids = counts.column[rows["label"].to_numpy()[counts.row] > 0]
        toxic_freq, doc_freq = (
            np.bincount(ids, minlength=len(terms))
            for ids in (toxic_term_ids, counts.column)
        )
        return {"word": terms, "hits": toxic_freq, "tries": doc_freq}

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = (
            n * F.log(F.try_divide(n, trials)) for n in (successes, trials - successes)
        )
        return sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    toxic_freq = F.col("hits")
    doc_freq = F.col("tries")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    significant_words = (
        map_slices(sample, count_doc_frequencies, "word string, hits long, tries long")
        .groupBy("word")
        .agg(F.sum(toxic_freq).alias("hits"), F.sum(doc_freq).alias("tries"))
        .withColumn(
            "g",
            2 * (alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_total))),
        )
        .filter(
            (toxic_freq * n_total > doc_freq * n_toxic)
            & (F.col("g") >= _CHI2_CRITICAL_VALUE)
        )
        .orderBy(F.desc("g"), "word")
    )
    return significant_words.select("word").toArrow()["word"].to_pylist()
