"""Whitening of embeddings with an exact covariance.

Entries are put on a whole-number grid, so all sums are exact. A covariance of two
dimensions needs no product of the two: it follows from the squares of each dimension and
of their sum, as (a + b)**2 - a**2 - b**2 = 2ab. Tasks add up these squares for every
dimension and every pair; the driver assembles the matrix and finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.store import bound_batches, stored

#: Grid steps per unit, and the greatest size of an entry, which keeps all sums within 38 digits.
STEPS, LARGEST = 64, 2.0**46
COMPONENTS = 16
_BLOCK_ROWS = 4096
#: Eigenvalues below this share of their sum are rounding errors of zero.
_LEAST_SHARE = 1e-12


class Fit(NamedTuple):
    """Different vectors, their sums per dimension less ``centre`` for each, and the components."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main components of all different ones, each scaled to variance 1.

    Returns the id, ``n`` (different vectors), ``deviation`` (squared distance from the mean,
    times ``n`` squared; null beyond 64 bits), ``whitened`` and ``explained`` (arrays by
    falling share of the variance), and ``identity_error`` (how far the covariance of
    ``whitened`` is from the identity). Vectors that are null or empty, hold null, non-finite
    or enormous entries, or have another length than most different ones, have no row.
    Repeated vectors count once but all get rows. A component without variance has null in
    ``whitened``; there are at most as many as dimensions.
    """
    bound_batches(vectors.sparkSession)
    rows = vectors.select(F.col(id_column), _on_grid(F.col(vector_column)).alias("x")).where("size(x) > 0")
    different = stored(rows.select("x").distinct(), "different-vectors")
    lengths = different.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        length, fit = 0, Fit(0, *[np.zeros((0, 0))] * 4, 0.0)
    else:
        length = lengths["length"]
        fit = fitted(different.where(F.size("x") == length), lengths["count"], length, components)
    projected = rows.where(F.size("x") == length).mapInArrow(
        lambda batches: _projected(batches, fit), f"{rows.schema[id_column].name} {rows.schema[id_column].dataType.simpleString()}, deviation long, whitened array<double>"
    )
    return projected.select(
        id_column,
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit([float(share) for share in fit.explained.ravel()]).cast("array<double>").alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def _on_grid(vector: Column) -> Column:
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _totals(different: DataFrame, sums) -> np.ndarray:
    """Totals of what ``sums`` gives for blocks of rows, as Python integers."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                part = sums(batch.column(0).slice(start, _BLOCK_ROWS))
                total = part if total is None else total + part
        if total is not None:
            values = pa.array([Decimal(int(value)) for value in total], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), values], ["place", "total"])

    parts = different.mapInArrow(task, "place int, total decimal(38,0)")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()
    return np.array([int(value) for value in rows["total"]], object)


def _exact_sums(column: pa.ListArray, length: int) -> np.ndarray:
    x = _matrix(column, length)
    return (x >> 26).sum(0).astype(object) * 2**26 + (x & (2**26 - 1)).sum(0).astype(object)


def _squares(column: pa.ListArray, length: int, centre: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of the sum of every pair of dimensions."""
    x = np.ascontiguousarray((_matrix(column, length) - centre).T)
    if np.abs(x).max() >= 2**24:  # Squares of 4096 rows may pass 64 bits.
        x = x.astype(object)
    parts = [(x * x).sum(1)]
    for i in range(length - 1):
        both = x[i + 1 :] + x[i]
        parts.append(np.einsum("ij,ij->i", both, both) if x.dtype != object else (both * both).sum(1))
    return np.concatenate(parts).astype(object)


def fitted(different: DataFrame, n: int, length: int, components: int) -> Fit:
    """Mean, covariance and components of ``n`` different vectors of whole numbers."""
    totals = _totals(different, lambda column: _exact_sums(column, length))
    # Rows are centred at the whole number nearest to the mean. What is left is the same
    # for all of them, so it is taken from the totals, exactly.
    centre = np.array([(2 * int(total) + n) // (2 * n) for total in totals], np.int64)
    rest = totals - n * centre.astype(object)
    squares = _totals(different, lambda column: _squares(column, length, centre))
    own = squares[:length]
    covariance = np.empty((length, length))
    first = length
    for i in range(length):
        covariance[i, i] = int(n * own[i] - rest[i] ** 2) / n**2
        pairs = squares[first : first + length - 1 - i]
        products = (pairs - own[i + 1 :] - own[i]) // 2
        covariance[i, i + 1 :] = covariance[i + 1 :, i] = [int(value) / n**2 for value in n * products - rest[i] * rest[i + 1 :]]
        first += len(pairs)
    values, axes = np.linalg.eigh(covariance)
    values, axes = np.maximum(values[::-1][:components], 0), axes[:, ::-1][:, :components]
    spread = covariance.trace()
    real = values > _LEAST_SHARE * spread
    projection = axes / np.where(real, np.sqrt(np.where(real, values, 1)), np.nan)
    known = projection[:, real]
    error = np.abs(known.T @ covariance @ known - np.eye(real.sum())).max() if real.any() else 0.0
    return Fit(n, centre, rest, projection, values / spread if spread else values, float(error))


def _projected(batches: Iterable[pa.RecordBatch], fit: Fit) -> Iterator[pa.RecordBatch]:
    length, count = fit.projection.shape
    for batch in batches:
        if not len(batch):
            continue
        x = _matrix(batch.column(1), length) - fit.centre
        off = x - np.array([int(rest) / fit.n for rest in fit.rest])
        # Exact modulo 2**64, so exact wherever the true value is below 2**63.
        far = x * fit.n - fit.rest.astype(np.int64)
        deviation = (far * far).sum(1)
        deviation = pa.array(deviation, mask=((off * fit.n) ** 2).sum(1) >= 2.0**63)
        columns = [batch.column(0), deviation, _rows(off @ fit.projection)]
        yield pa.record_batch(columns, [batch.schema.names[0], "deviation", "whitened"])


def _rows(values: np.ndarray) -> pa.ListArray:
    flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)
