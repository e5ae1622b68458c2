"""Deterministic PCA whitening of embeddings, independent of summation order.

Vectors are quantized to integers, so their moments are exact: any partitioning or retry produces a
bit-identical model, and a large mean is subtracted without loss of precision. Fitting and applying
take one scan each. Only a dimensions-by-dimensions matrix is shuffled and collected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readdress.llm.spectrum import leading_eigenpairs

# Limb width in bits and rows per block for multi-precision multiplication. These keep all sums
# below 2^53, where double arithmetic is exact and fast.
_LIMB_BITS, _ROWS_AT_A_TIME = 20, 1 << 12

# Bound on the magnitude of quantized values, so that their differences fit in 64 bits.
_QUANTIZATION_LIMIT = 2.0**61

_DECIMAL_PRECISION = 38
_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model: the vector count ``n``, exact ``sums`` and leading components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    """Unit eigenvectors of the covariance matrix, one per row, in descending eigenvalue order."""

    variances: np.ndarray
    """The corresponding eigenvalues, as population variances (divisor ``n``)."""

    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened rows and their exact deviations, ``sum((n * x - sums) ** 2)``."""
        mean_floor = (self.sums // self.n).astype(np.int64)
        remainder = self.sums % self.n
        offsets = vectors - mean_floor
        centred = offsets - (remainder / self.n).astype(float)
        whitened = centred @ self.components.T / np.sqrt(self.variances)

        max_offset = int(np.abs(offsets).max(initial=0))
        dtype = (
            np.int64
            if len(mean_floor) * max_offset * max(max_offset, self.n) < 2**63
            else object
        )
        offsets = offsets.astype(dtype)
        squared_norms = (offsets * offsets).sum(axis=1).astype(object)
        cross_terms = (offsets @ remainder.astype(dtype)).astype(object)
        return (
            whitened,
            self.n * (self.n * squared_norms - 2 * cross_terms) + remainder @ remainder,
        )


def quantize(embeddings: DataFrame, scale: float = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``embedding`` times ``scale``.

    Rows are dropped if the embedding is null or empty, or contains a null, a NaN, an infinity or a
    value whose scaled magnitude reaches 2^61. All other rows are kept, including duplicates and
    rows without an id. Other columns are ignored.
    """

    def apply_scale(element: Column) -> Column:
        return element.cast("double") * float(scale)

    is_valid = F.forall(
        "embedding", lambda x: F.abs(apply_scale(x)) < _QUANTIZATION_LIMIT
    )
    vector = F.transform("embedding", lambda x: F.floor(apply_scale(x))).alias("vector")
    valid_rows = embeddings.where(is_valid & (F.size("embedding") > 0))
    return valid_rows.select(F.col("vec_id").cast("long"), vector)


def fit_whitening(
    vectors: DataFrame, n_components: int, dimensions: int | None = None
) -> WhiteningModel:
    """Fit up to ``n_components`` on the integer column ``vector``, including duplicate rows.

    Vectors whose length differs from ``dimensions`` are ignored. It defaults to the most common
    length, with ties going to the larger. Zero-variance directions cannot be whitened, so the
    number of components is capped at the rank of the covariance matrix, and is zero for identical
    rows, a single row or empty input. Components with equal variance form an arbitrary but
    deterministic orthonormal basis of their eigenspace.
    """
    if dimensions is None:
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimensions = (
            length_counts.agg(F.max_by("length", F.struct("count", "length"))).first()[
                0
            ]
            or 0
        )

    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    valid_vectors = vectors.where(F.size("vector") == dimensions).select("vector")
    for shift, row, column, value in _compute_moments(
        valid_vectors, dimensions, _exact_products, _DECIMAL_TYPE
    ):
        moments[row, column] = moments[column, row] = moments[row, column] + (
            int(value) << shift
        )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)

    eigenpairs = (
        leading_eigenpairs(vectors.sparkSession, scatter, n_components) if n else []
    )
    return WhiteningModel(
        n,
        sums,
        np.array([pair.vector for pair in eigenpairs]).reshape(
            len(eigenpairs), dimensions
        ),
        np.array([pair.value / n**2 for pair in eigenpairs]),
        scatter.trace() / n**2 if n else 0.0,
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``whitened`` and ``deviation`` for each vector of the model's dimension.

    Takes a single scan. ``whitened`` is the centred vector, projected onto each component and
    divided by that component's standard deviation. ``deviation`` is exactly ``n`` squared times the
    squared distance from the mean; it is null only if it overflows 38 digits. Duplicate rows get
    the same result and other columns are ignored. The output is empty if the input is empty or the
    model was fitted on no rows.
    """
    schema = StructType.fromDDL(
        f"vec_id long, whitened array<double>, deviation {_DECIMAL_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)
    dimensions = len(model.sums)

    def whiten_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened, deviations = model.apply(_to_matrix(batch["vector"], dimensions))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            list_array = pa.ListArray.from_arrays(offsets, whitened.ravel())
            deviations[deviations >= 10**_DECIMAL_PRECISION] = None
            yield pa.record_batch(
                [batch["vec_id"], list_array, deviations], schema=arrow_schema
            )

    valid_vectors = vectors.where((F.size("vector") == dimensions) & F.lit(model.n > 0))
    return valid_vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        whiten_batches, schema
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity.

    The covariance is computed from the given rows, so on new data this shows whether the model
    still fits. Returns 0 for empty input or zero components.
    """
    moments = np.zeros((n_components + 1, n_components + 1))
    entries = _compute_moments(
        whitened.select("whitened"), n_components, _float_products, "double"
    )
    for _, row, column, value in entries:
        moments[row, column] = moments[column, row] = value
    if not (n := moments[0, 0]):
        return 0.0
    mean = moments[0, 1:] / n
    covariance = moments[1:, 1:] / n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _to_matrix(list_array: pa.Array, dimensions: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), dimensions)


def _compute_moments(
    vectors: DataFrame,
    dimensions: int,
    multiply: Callable[[np.ndarray], Iterable],
    value_type: str,
) -> Iterator[tuple]:
    """Compute the upper triangle of the summed outer products, with a 1 prepended to each vector.

    Row 0 therefore holds the count and the sums. ``multiply`` returns a block's Gram matrix as
    partial products, each with its bit shift. The result is ``(shift, row, column, value)`` tuples.
    """
    schema = StructType.fromDDL(f"shift int, row int, column int, value {value_type}")
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_shift = defaultdict(int)
        upper = np.triu_indices(dimensions + 1)
        for batch in batches:
            rows = np.pad(
                _to_matrix(batch[0], dimensions), ((0, 0), (1, 0)), constant_values=1
            )
            for start in range(0, len(rows), _ROWS_AT_A_TIME):
                for shift, partial_product in multiply(
                    rows[start : start + _ROWS_AT_A_TIME]
                ):
                    sums_by_shift[shift] += partial_product[upper].astype(object)
        for shift, values in sums_by_shift.items():
            yield pa.record_batch(
                [[shift] * len(values), *upper, values], schema=arrow_schema
            )

    totals = (
        vectors.mapInArrow(aggregate_partition, schema)
        .groupBy("shift", "row", "column")
        .sum("value")
    )
    return zip(*totals.toArrow().to_pydict().values())


def _exact_products(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    magnitudes = np.abs(rows)
    signs = np.sign(rows).astype(float)
    shifts = range(0, int(magnitudes.max()).bit_length(), _LIMB_BITS)
    limbs = {
        shift: (magnitudes >> shift) % (1 << _LIMB_BITS) * signs for shift in shifts
    }
    for shift_a, shift_b in product(shifts, repeat=2):
        yield shift_a + shift_b, (limbs[shift_a].T @ limbs[shift_b]).astype(np.int64)


def _float_products(rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [(0, rows.T @ rows)]
