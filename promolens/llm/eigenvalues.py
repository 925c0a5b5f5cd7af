"""Exact eigenvalues of an integer matrix, by its characteristic polynomial.

The polynomial is computed modulo many primes, which Spark spreads over its tasks, and put
together by the Chinese remainder theorem.  All roots of a covariance's polynomial are
real, so the sign changes of its coefficients, moved to any point, count the roots above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary places of an eigenvalue.
PLACES = 128


def primes(count: int) -> list[int]:
    """The largest primes below 2^31."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found: list[int] = []
    top = 1 << 31
    while len(found) < count:
        sieve = np.ones(1 << 16, bool)      # the numbers top - 1, top - 2, ...
        for p in small:
            sieve[(top - 1) % p::p] = False
        found += [top - 1 - int(k) for k in np.flatnonzero(sieve)]
        top -= len(sieve)
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo ``p``, lowest first, by Hessenberg reduction."""
    h, size = matrix.astype(np.int64), len(matrix)
    for m in range(1, size - 1):
        pivots = np.flatnonzero(h[m:, m - 1])
        if not len(pivots):
            continue
        i = m + int(pivots[0])
        h[[m, i]] = h[[i, m]]
        h[:, [m, i]] = h[:, [i, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)     # polynomials of the leading blocks
    minors[0, 0] = 1
    for k in range(size):
        weights, below = [0] * (k + 1), 1
        for i in range(k, -1, -1):
            weights[i] = below * int(h[i, k]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (np.array(weights)[:, None] * minors[:k + 1] % p).sum(axis=0)) % p
    return minors[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - matrix), lowest first, of a covariance-like matrix."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds that of equal eigenvalues, as those are not negative.
    bits = max(math.comb(size, k).bit_length() + k * max(-(-trace // size), 1).bit_length() for k in range(size + 1))
    moduli = primes((bits + 2) // 30 + 1)
    rows = matrix.tolist()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(rows, dtype=object)
        for batch in batches:
            numbers = batch["p"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["p"], pa.array([polynomial_modulo(whole % p, p) for p in numbers], pa.list_(pa.int64()))],
                ["p", "coefficients"])
    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in moduli], "p bigint").repartition(tasks)
             .mapInArrow(reduce, "p bigint, coefficients array<bigint>").collect())
    product = math.prod(moduli)
    total = [0] * (size + 1)
    for p, coefficients in found:
        rest = product // p
        unit = rest * pow(rest, -1, p)
        total = [t + c * unit for t, c in zip(total, coefficients)]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """Up to ``count`` positive roots in falling order, repeated ones repeated, times 2^``PLACES``.

    ``polynomial`` has real roots only, none negative.
    """
    degree = len(polynomial) - 1
    scaled = [c << (PLACES * (degree - k)) for k, c in enumerate(polynomial)]

    def above(x: int) -> int:
        moved = scaled[:]
        for k in range(degree):
            for j in range(degree - 1, k - 1, -1):
                moved[j] += x * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def sign(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return (value > 0) - (value < 0)

    roots: list[int] = []
    top = -scaled[degree - 1] + 1 if degree else 0
    pieces = [(0, top, above(0), 0)]          # (low, high, roots above low, roots above high)
    while pieces and len(roots) < count:
        low, high, more, fewer = pieces.pop()
        if more == fewer:
            continue
        if more - fewer == 1 and sign(high):
            side = sign(high)                 # one root inside: halve by the sign alone
            while high - low > 1:
                middle = (low + high) // 2
                if sign(middle) in (0, side):
                    high = middle
                else:
                    low = middle
        if high - low <= 1:
            roots += [high] * (more - fewer)
            continue
        middle = (low + high) // 2
        between = above(middle)
        pieces += [(low, middle, more, between), (middle, high, between, fewer)]
    return roots[:count]


def null_vectors(matrix: np.ndarray, root: int, times: int) -> np.ndarray:
    """Unit eigenvectors (rows) of a symmetric integer matrix for a ``times``-fold root.

    Inverse iteration finds them in doubles; corrections from exactly computed residuals
    then remove the rounding of the matrix.
    """
    size = len(matrix)
    largest = max(int(np.trace(matrix)), 1)
    near = np.array([[float((c << 64) // largest) for c in row] for row in matrix.tolist()]) / 2.0 ** 64
    value = float((root << 64 >> PLACES) // largest) / 2.0 ** 64
    vectors = np.random.default_rng(1).standard_normal((size, times))
    shifted = near - (value + 1e-14) * np.eye(size)
    for _ in range(4):
        vectors = np.linalg.qr(np.linalg.lstsq(shifted, vectors, rcond=None)[0])[0]
    shifted = near - value * np.eye(size)
    exact = (matrix << PLACES) - root * np.eye(size, dtype=int).astype(object)
    for _ in range(3):
        whole = np.array([[int(math.ldexp(v, 80)) for v in row] for row in vectors.tolist()], dtype=object)
        residual = np.array([[float((r >> PLACES - 40) // largest) for r in row] for row in exact.dot(whole).tolist()])
        bordered = np.block([[shifted, vectors], [vectors.T, np.zeros((times, times))]])
        change = np.linalg.lstsq(bordered, np.r_[-residual / 2.0 ** 120, np.zeros((times, times))], rcond=None)[0]
        vectors = np.linalg.qr(vectors + change[:size])[0]
    return vectors.T
