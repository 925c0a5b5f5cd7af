"""Whiten embeddings along the principal components of their exact covariance.

Entries become whole numbers, so that sums over any number of vectors are exact and do not
depend on the order of the tasks.  The eigenvalues come from the scatter matrix's
characteristic polynomial (``eigenvalues``).  Only matrices of the vectors' dimension reach
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from promolens.llm.eigenvalues import PLACES, characteristic_polynomial, largest_roots, null_vectors
from promolens.llm.storage import table

COMPONENTS = 16
#: An entry c becomes floor(64 c); adding a constant would not change any result.
STEPS = 64.0
#: Whole entries stay within this size.
LIMIT = 1 << 52
_DIGITS = 20


class Whitening(NamedTuple):
    """A fitted transformation; ``axes`` has one column for each component."""

    count: int              # different vectors of the fit
    sums: list[int]         # of their whole entries, by dimension
    axes: np.ndarray        # eigenvectors over the root of their eigenvalue
    explained: list[float]  # each component's share of the variance
    error: float            # largest entry of (covariance of the result - identity)


def whole_entries(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.clip(np.floor(values * STEPS), -LIMIT, LIMIT).astype(np.int64).reshape(-1, size)


def usable(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, embedding) of complete, finite vectors, and their length."""
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    complete = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & finite)
    lengths = complete.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"))
    usual = lengths.where("size > 0").orderBy(F.desc("n"), "size").first()
    size = usual["size"] if usual else 0
    return complete.where(F.size("embedding") == size), size


def _packed(whole: np.ndarray) -> list[bytes]:
    """Each row's bytes, in the narrowest type that holds it, so that equal rows are equal."""
    most = np.abs(whole).max(axis=1)
    narrow, medium = whole.astype(np.int16), whole.astype(np.int32)
    return [(narrow[i] if m < 1 << 15 else medium[i] if m < 1 << 31 else whole[i]).tobytes()
            for i, m in enumerate(most.tolist())]


def _product(whole: np.ndarray) -> np.ndarray:
    """whole.T @ whole in exact integers, by products of digits that doubles hold exactly."""
    digits, rest = [], whole
    while rest.any():
        low = ((rest + (1 << _DIGITS - 1)) & ((1 << _DIGITS) - 1)) - (1 << _DIGITS - 1)
        digits.append(low.astype(np.float64))
        rest = (rest - low) >> _DIGITS
    total = np.zeros((whole.shape[1],) * 2, dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total = total + ((a.T @ b).astype(np.int64).astype(object) << _DIGITS * (i + j))
    return total


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and sums of products of the different whole vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_packed(whole_entries(batch["embedding"], size)), pa.binary())],
                                                 ["entries"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            by_width: dict[int, list[bytes]] = {}
            for entries in batch["entries"].to_pylist():
                by_width.setdefault(len(entries) // size, []).append(entries)
            for width, rows in by_width.items():
                whole = np.frombuffer(b"".join(rows), f"<i{width}").astype(np.int64).reshape(-1, size)
                for k in range(0, len(whole), 1 << 12):
                    part = whole[k:k + (1 << 12)]
                    total = total + _product(np.c_[part, np.ones(len(part), np.int64)])
        low, high = np.triu_indices(size + 1)
        values = [int(v) for v in total[low, high]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array([str(v) for v in values])],
            ["low", "high", "value"])

    different = vectors.select("embedding").mapInArrow(pack, "entries binary").distinct()
    sums = (different.mapInArrow(add, "low int, high int, value string")
            .groupBy("low", "high").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    total = np.zeros((size + 1, size + 1), dtype=object)
    for low, high, value in sums:
        total[low, high] = total[high, low] = int(value)
    return int(total[size, size]), [int(v) for v in total[size, :size]], total[:size, :size]


def fit_whitening(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on each different vector once; components without variance are left out."""
    count, sums, products = scatter(vectors, size)
    spread = count * products - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))
    trace = int(np.trace(spread))
    if not trace:
        return Whitening(count, sums, np.zeros((size, 0)), [], 0.0)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, spread), components + 1)
    axes, values = [], []
    for root, same in groupby(roots):
        times = len(list(same))
        if len(values) < components:
            axes += list(null_vectors(spread, root, times))
            values += [root / (1 << PLACES)] * times
    axes, values = np.array(axes[:components]), values[:components]
    variance = np.array(values) / count ** 2
    scaled = (axes / np.sqrt(variance)[:, None]).T
    covariance = np.array([[v / count ** 2 for v in row] for row in spread.tolist()])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max()
    return Whitening(count, sums, scaled, [v / trace for v in values], float(error))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the components: one row per vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (different vectors fitted),
    deviation (sum of squares of n times the distance from the mean, null beyond 64 bits),
    whitened, explained and identity_error.  Vectors that are missing, hold missing or
    infinite entries, or have another length than most are left out.  Repeated rows are
    fitted once and returned each.  Without any variance there is no component and no row.
    """
    vectors, size = usable(embeddings)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(vectors, size, components) if size else Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    found = len(model.explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, dtype=object)
        for batch in batches:
            rows = batch.num_rows
            if not rows or not found:
                continue
            whole = whole_entries(batch["embedding"], size)
            about = whole * float(model.count) - sums.astype(np.float64)
            if max(np.abs(whole).max() * float(model.count), np.abs(about).max()) < 2.0 ** 61:
                apart = whole * model.count - sums.astype(np.int64)
            else:
                apart = whole.astype(object) * model.count - sums
            held = (about ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = np.zeros(rows, np.int64)
            deviation[held] = (apart[held] ** 2).sum(axis=1).astype(np.int64)
            whitened = (apart.astype(np.float64) / model.count) @ model.axes
            each = pa.array(np.repeat(np.arange(rows), found))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * found, model.count)), pa.array(deviation, mask=~held).take(each),
                 pa.array(whitened.ravel()), pa.array(np.tile(model.explained, rows)),
                 pa.array(np.full(rows * found, model.error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table along its sixteen strongest components, whitened."""
    return whiten(table(spark, folder, "embeddings"))
