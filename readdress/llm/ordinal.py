"""Fit a cumulative-link (ordinal regression) model to sparse rows without collecting them.

The loss for a row of grade ``g`` is the sum of two logistic losses, "above threshold ``g``" and
"not above the next", plus a term for the gap between the two thresholds. Tasks aggregate the loss,
its gradient and a block of its Hessian. Only these sums are collected to the driver, which takes a
Newton step within the block.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readdress.llm.training import sigmoid

# L1 and L2 regularization strengths, in units of one row's log-likelihood.
_SPARSITY, _SHRINKAGE = 0.3, 0.05

# Weights updated per step: nonzero weights first, then those that would reduce the loss most.
_BLOCK = 512
_ROWS_AT_A_TIME = 2048
# The input is a bounded sample, so it never needs more tasks than this.
_MOST_TASKS = 16
# Stop when a step's predicted log-likelihood improvement is below this.
_TOLERANCE = 0.05


class LossTerms(NamedTuple):
    """The loss at a point, its gradient, and its Hessian restricted to a block of coordinates."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_ordinal(
    rows: DataFrame, width: int, emphasis: float = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights for ``width`` features and ascending thresholds between grades.

    ``rows`` must be materialized, with a 0-based ``grade`` and the array columns ``features`` and
    ``values``. Rows above grade 0 get a sample weight of ``emphasis``.
    """
    count_by_grade = dict(rows.groupBy("grade").count().collect())
    grade_counts = np.array(
        [
            count_by_grade.get(grade, 0)
            for grade in range(max(count_by_grade, default=0) + 1)
        ]
    )
    coalesced = rows.coalesce(_MOST_TASKS)
    point = minimise(
        partial(_aggregate_loss, coalesced, emphasis),
        width,
        emphasis * grade_counts[1:],
    )
    return point[:width], point[width:]


def minimise(
    loss_fn: Callable[[np.ndarray, int, np.ndarray], LossTerms],
    width: int,
    grade_counts: np.ndarray,
) -> np.ndarray:
    """Minimise the penalized loss and return the weights followed by the thresholds.

    ``grade_counts`` holds the weighted row count of each grade above 0.
    """
    threshold_idx = width + np.arange(len(grade_counts))
    point = np.r_[np.zeros(width), 1.0 + np.arange(len(grade_counts))]
    if not len(grade_counts):
        return point

    def evaluate(point: np.ndarray, block: np.ndarray) -> LossTerms:
        terms = loss_fn(point, width, block), _compute_penalties(
            point, width, block, grade_counts
        )
        return LossTerms(*map(sum, zip(*terms)))

    block = np.r_[: min(width, _BLOCK), threshold_idx]
    current = evaluate(point, block)
    was_small_step = False
    while True:
        lower_bounds = np.where(block < width, -point[block], -np.inf)
        step = np.zeros_like(point)
        step[block] = _bounded_newton_step(
            current.gradient[block], current.curvature, lower_bounds
        )
        if (is_small_step := -current.gradient @ step < _TOLERANCE) and (
            was_small_step or width <= _BLOCK
        ):
            return point
        priority = np.where(
            point + step > 0, 1 + np.abs(current.gradient), -current.gradient
        )[:width]
        block = np.r_[
            np.sort(np.argsort(-priority, stable=True)[:_BLOCK]), threshold_idx
        ]
        while np.any(np.diff((point + step)[width:]) < np.diff(point[width:]) / 4):
            step /= 2
        while (
            candidate := evaluate(point + step, block)
        ).loss > current.loss + _TOLERANCE / 100:
            step /= 2
        point, current, was_small_step = point + step, candidate, is_small_step


def compute_batch_loss(
    batch: pa.RecordBatch,
    emphasis: float,
    point: np.ndarray,
    width: int,
    block: np.ndarray,
) -> LossTerms:
    """Compute the logistic loss, gradient and Hessian block for one batch."""
    grades = batch["grade"].to_numpy()
    parent_idx = batch["features"].value_parent_indices().to_numpy()
    features, values = (
        batch[name].flatten().to_numpy() for name in ("features", "values")
    )
    scores = np.bincount(parent_idx, values * point[features], len(batch))

    is_above, row_idx = np.nonzero([grades < len(point) - width, grades > 0])
    threshold_idx = width + grades[row_idx] - is_above
    sample_weights = np.where(grades[row_idx] > 0, emphasis, 1.0)
    margin = scores[row_idx] - point[threshold_idx]
    probs = sigmoid(margin)
    residuals = sample_weights * (probs - is_above)
    row_residuals = np.bincount(row_idx, residuals, len(batch))
    gradient = np.bincount(features, values * row_residuals[parent_idx], len(point))

    # Coordinates outside the block map to an extra last column, which is dropped below.
    column_idx = np.full(len(point), -1)
    column_idx[block] = np.arange(len(block))
    dense = np.zeros((len(batch), len(block) + 1))
    dense[parent_idx, column_idx[features]] = values
    dense = dense[row_idx]
    dense[np.arange(len(row_idx)), column_idx[threshold_idx]] = -1
    dense = dense[:, :-1] * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
    loss = sample_weights @ np.logaddexp(0, np.where(is_above, -margin, margin))
    return LossTerms(
        loss,
        gradient - np.bincount(threshold_idx, residuals, len(point)),
        dense.T @ dense,
    )


def _aggregate_loss(
    rows: DataFrame, emphasis: float, point: np.ndarray, width: int, block: np.ndarray
) -> LossTerms:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(point) + len(block) ** 2)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_A_TIME):
                chunk = batch.slice(start, _ROWS_AT_A_TIME)
                sums += np.concatenate(
                    compute_batch_loss(chunk, emphasis, point, width, block), axis=None
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = sorted(part for batch in batches for part in batch["sums"].to_pylist())
        yield pa.record_batch({"sums": [sum(map(np.frombuffer, parts)).tobytes()]})

    partial_sums = rows.mapInArrow(sum_partition, "sums binary")
    [(totals,)] = (
        partial_sums.repartition(1).mapInArrow(merge_sums, "sums binary").collect()
    )
    loss, gradient, hessian = np.split(np.frombuffer(totals), [1, 1 + len(point)])
    return LossTerms(loss.item(), gradient, hessian.reshape(len(block), -1))


def _compute_penalties(
    point: np.ndarray, width: int, block: np.ndarray, grade_counts: np.ndarray
) -> LossTerms:
    """Compute the elastic net penalty on the weights and the penalty on narrow threshold gaps.

    Counts are floored so that a grade with no rows still keeps a positive gap.
    """
    weights, is_weight = point[:width], block < width
    diff_matrix = np.diff(np.eye(len(grade_counts)), axis=0)
    gaps = diff_matrix @ point[width:]
    gap_counts = np.maximum(grade_counts[:-1], 0.1)
    gap_slopes = 1 / np.expm1(gaps)

    loss = (_SPARSITY + _SHRINKAGE / 2 * weights) @ weights - gap_counts @ np.log(
        -np.expm1(-gaps)
    )
    gradient = np.r_[
        _SPARSITY + _SHRINKAGE * weights, -(gap_counts * gap_slopes) @ diff_matrix
    ]
    hessian = np.diag(np.where(is_weight, _SHRINKAGE, 1e-9))
    gap_curvature = gap_counts * gap_slopes * (1 + gap_slopes)
    hessian[np.ix_(~is_weight, ~is_weight)] += (
        diff_matrix.T * gap_curvature @ diff_matrix
    )
    return LossTerms(loss, gradient, hessian)


def _bounded_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model subject to ``step >= lower_bounds`` by an active-set method."""
    step = np.zeros_like(gradient)

    def objective(step: np.ndarray) -> float:
        return step @ (gradient + hessian @ step / 2)

    while True:
        model_gradient = gradient + hessian @ step
        is_free = (step > lower_bounds) | (model_gradient < 0)
        newton_direction = np.zeros_like(step)
        newton_direction[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -model_gradient[is_free]
        )
        directions = newton_direction, -model_gradient / hessian.diagonal()
        candidates = (
            np.maximum(lower_bounds, step + direction / 3**n)
            for direction in directions
            for n in range(12)
        )
        if (
            objective(step) - objective(best_step := min(candidates, key=objective))
            < _TOLERANCE / 100
        ):
            return step
        step = best_step
