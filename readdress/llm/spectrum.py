"""Compute leading eigenpairs of an integer scatter matrix from its exact characteristic polynomial.

There are three steps. The first runs on Spark in parallel by prime, and the last by component:

1. Reduce the matrix to Hessenberg form modulo each of many primes, and compute its characteristic
   polynomial by recurrence (Cohen, 1993).
2. Reconstruct the integer polynomial from the residues using the Chinese remainder theorem.
3. Isolate each root by bisection and find its null space by inverse iteration in high-precision
   decimals. All roots are real, so Descartes' rule of signs gives the exact count above any point.

Rounding is deferred to the end, so repeated, clustered or badly scaled eigenvalues are safe.
"""

import decimal
import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# For primes below this bound, the product of two residues fits in a signed 64-bit integer.
_PRIME_UPPER_BOUND = 1 << 31

# A root is isolated once zero and all other roots are 2**_MARGIN_BITS bracket widths away.
_MARGIN_BITS = 64


class Eigenpair(NamedTuple):
    """An eigenvalue and its unit eigenvector, both rounded to doubles."""

    value: float
    vector: list[float]


class RootBracket(NamedTuple):
    """An interval ``(low, high]`` containing a root, with ``above`` roots greater than ``high``."""

    low: Fraction
    high: Fraction
    above: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> list[Eigenpair]:
    """Return up to ``count`` eigenpairs by descending eigenvalue, excluding zero eigenvalues.

    ``matrix`` must be a symmetric positive semi-definite matrix of Python integers. Eigenvectors of
    a repeated eigenvalue are orthogonal, and each vector's largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    rank = max(degree for degree, coefficient in enumerate(polynomial) if coefficient)

    def compute_eigenpair(index: int) -> Eigenpair:
        bracket = isolate_root(polynomial, index + 1)
        vectors = null_space(matrix, bracket, index + 1 - bracket.above)
        return Eigenpair(float(bracket.high), vectors[-1])

    eigenpairs = _map_on_executors(
        spark, compute_eigenpair, min(count, rank), "value double, vector array<double>"
    )
    return [Eigenpair(*pair) for pair in eigenpairs]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(xI - matrix)``, highest power first."""
    # A coefficient is a sum of principal minors, each bounded by the product of its diagonal.
    primes = _select_primes(2 * math.prod(1 + entry for entry in matrix.diagonal()))

    def compute_residues(index: int) -> tuple[np.ndarray]:
        prime = primes[index]
        return (_hessenberg_polynomial(_reduce_to_hessenberg(matrix, prime), prime),)

    coefficients, modulus = np.zeros(len(matrix) + 1, object), 1
    for prime, (residues,) in zip(
        primes,
        _map_on_executors(spark, compute_residues, len(primes), "residues array<long>"),
    ):
        delta = (np.array(residues, object) - coefficients) % prime
        coefficients += delta * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [value - modulus * (2 * value > modulus) for value in coefficients[::-1]]


def isolate_root(polynomial: list[int], rank: int) -> RootBracket:
    """Bracket the ``rank``-th largest root, counting multiplicity. The root must be positive.

    Equal or nearly equal roots that fall in the same bracket all return an identical bracket.
    """
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    n_above_low = _count_roots_above(polynomial, low)
    n_above_high = 0
    while True:
        for _ in range(_MARGIN_BITS // 2):
            middle = (low + high) / 2
            if n_above_low - n_above_high == 1:
                count = n_above_high + (
                    _evaluate_scaled(polynomial, middle) * (-1) ** n_above_high < 0
                )
            else:
                count = _count_roots_above(polynomial, middle)
            if count >= rank:
                low, n_above_low = middle, count
            else:
                high, n_above_high = middle, count
        margin = (high - low) * 2**_MARGIN_BITS
        if margin < low and _count_roots_above(polynomial, low - margin) == n_above_low:
            if _count_roots_above(polynomial, high + margin) == n_above_high:
                return RootBracket(low, high, n_above_high)


def null_space(
    matrix: np.ndarray, bracket: RootBracket, n_vectors: int
) -> list[list[float]]:
    """Return ``n_vectors`` orthonormal eigenvectors for the root in ``bracket``.

    Increasing ``n_vectors`` appends vectors without changing the earlier ones. The shift lies just
    outside the bracket, so the shifted matrix is nonsingular, and each inverse iteration reduces
    the contribution of every other eigenvector by the bracket's margin factor.
    """
    width = bracket.high - bracket.low
    shift = bracket.high + width
    precision = int(matrix.trace() / width).bit_length() // 3 + 30
    initial_vectors = np.random.default_rng(0).integers(
        -(2**62), 2**62, (n_vectors, len(matrix))
    )
    with decimal.localcontext(prec=precision):
        shifted = (
            matrix * shift.denominator
            - np.eye(len(matrix), dtype=object) * shift.numerator
        )
        factors, permutation = _lu_factorize(shifted * decimal.Decimal(1))
        basis = []
        for vector in initial_vectors.astype(object) * decimal.Decimal(1):
            for _ in range(3):
                vector = _lu_solve(factors, vector[permutation])
                for basis_vector in basis:
                    vector = vector - basis_vector * (basis_vector @ vector)
                vector = vector / (vector @ vector).sqrt()
            basis.append(vector if max(vector, key=abs) > 0 else -vector)
    return [list(map(float, vector)) for vector in basis]


def _map_on_executors(
    spark: SparkSession, function: Callable[[int], tuple], count: int, schema: str
) -> list[tuple]:
    """Map ``function`` over ``range(count)`` on the executors; ``schema`` describes its output."""
    schema = StructType.fromDDL(f"id long, {schema}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield pa.record_batch(
                    [[value] for value in (index, *function(index))], arrow_schema
                )

    n_partitions = max(1, min(count, spark.sparkContext.defaultParallelism))
    rows = (
        spark.range(count, numPartitions=n_partitions)
        .mapInArrow(process_partition, schema)
        .collect()
    )
    return [row[1:] for row in sorted(rows)]


def _select_primes(bound: int) -> list[int]:
    """Select the largest primes below ``_PRIME_UPPER_BOUND`` until their product exceeds ``bound``."""
    divisors = np.arange(3, math.isqrt(_PRIME_UPPER_BOUND) + 1, 2)
    primes = []
    product = 1
    candidate = _PRIME_UPPER_BOUND - 1
    while product <= bound:
        if pow(2, candidate - 1, candidate) == 1 and np.all(candidate % divisors):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return an upper Hessenberg matrix that is similar to ``matrix`` modulo ``prime``."""
    hess = (matrix % prime).astype(np.int64)
    for column in range(len(hess) - 2):
        row, rest = column + 1, slice(column + 2, None)
        if not len(nonzero := np.flatnonzero(hess[row:, column])):
            continue
        swap = [row, row + nonzero[0]]
        hess[swap] = hess[swap[::-1]]
        hess[:, swap] = hess[:, swap[::-1]]
        factors = hess[rest, column] * pow(int(hess[row, column]), -1, prime) % prime
        hess[rest, column:] = (
            hess[rest, column:] - np.outer(factors, hess[row, column:])
        ) % prime
        hess[:, row] = (
            hess[:, row] + (hess[:, rest] * factors % prime).sum(axis=1)
        ) % prime
    return hess


def _hessenberg_polynomial(hess: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial, lowest power first, by recurrence on leading blocks."""
    size = len(hess)
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    block_polys[0, 0] = 1
    for row in range(size):
        # For each earlier row, track the product of subdiagonal entries down to the current row.
        subdiag_products[:row] = subdiag_products[:row] * hess[row, row - 1] % prime
        weights = subdiag_products[: row + 1] * hess[: row + 1, row] % prime
        minors = (weights[:, None] * block_polys[: row + 1] % prime).sum(axis=0)
        block_polys[row + 1] = (np.roll(block_polys[row], 1) - minors) % prime
    return block_polys[size]


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of ``point``, which must be a power of 2."""
    bits = point.denominator.bit_length() - 1
    return [
        coefficient << bits * degree for degree, coefficient in enumerate(polynomial)
    ]


def _synthetic_divide(polynomial: list[int], root: int) -> list[int]:
    """Divide by ``x - root`` using Horner's rule; return the quotient followed by the remainder."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * root + coefficient)
    )


def _evaluate_scaled(polynomial: list[int], point: Fraction) -> int:
    """Return an integer with the same sign as the polynomial evaluated at ``point``."""
    return _synthetic_divide(_scale_roots(polynomial, point), point.numerator)[-1]


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots above ``point`` from the sign changes in the Taylor expansion around it."""
    quotient = _scale_roots(polynomial, point)
    signs = []
    while quotient:
        *quotient, coefficient = _synthetic_divide(quotient, point.numerator)
        if coefficient:
            signs.append(coefficient > 0)
    return sum(previous != current for previous, current in pairwise(signs))


def _lu_factorize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the LU factors packed into one matrix and the row permutation from partial pivoting."""
    factors = matrix.copy()
    permutation = np.arange(len(matrix))
    for i in range(len(matrix) - 1):
        swap = [i, i + np.argmax(np.abs(factors[i:, i]))]
        rest = slice(i + 1, None)
        factors[swap], permutation[swap] = factors[swap[::-1]], permutation[swap[::-1]]
        factors[rest, i] /= factors[i, i]
        factors[rest, rest] -= np.outer(factors[rest, i], factors[i, rest])
    return factors, permutation


def _lu_solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for i in range(1, len(vector)):
        vector[i] -= factors[i, :i] @ vector[:i]
    for i in reversed(range(len(vector))):
        vector[i] /= factors[i, i]
        vector[:i] -= factors[:i, i] * vector[i]
    return vector
