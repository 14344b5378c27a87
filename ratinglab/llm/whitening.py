"""Whitening of embeddings: principal directions on which all vectors have unit variance.

Entries are first rounded down to fixed-point whole numbers, so that equal vectors are equal
and counts and sums are exact. The directions are fitted on each distinct vector once, by
shifted CholeskyQR: a pass over the centred rows gives their Gram matrix, its Cholesky factor
R makes the rows nearly orthogonal, and two more passes over the rows, each solved through the
factors so far, make them orthogonal to rounding. The product of the factors has the singular
values and directions of the whole table, to double precision and without its squared
condition number. Only matrices of the vectors' dimension reach the driver.

Rows whose vector is null or holds null, infinite or undefined entries are left out. Repeated
rows get the same result each but count once in the fit. Directions without variance are left
out, so a table with fewer than two distinct vectors gives no rows. Vectors must all have one
length. Other columns may have any name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..sources.storage import join, shared_root

FIXED_POINT = 256
#: Directions with less than this share of the largest variance are rounding errors.
NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Fitted directions, one a row, with the ``n`` vectors fitted on and their exact ``sums``."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.n, self.sums) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times ``n`` squared; None beyond 64 bits."""
        reach = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach * reach * max(len(self.sums), 1) < 1 << 63 else object
        apart = vectors.astype(kind) * self.n - np.array(self.sums, dtype=kind)
        return [int(total) if total < 1 << 63 else None for total in (apart * apart).sum(axis=1)]


def centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    return vectors - np.array([total / n for total in sums])


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors of a column as rows."""
    if len(column) and set(column.value_lengths().unique().to_pylist()) != {length}:
        raise ValueError(f"vectors must all have {length} entries")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def fixed_point(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = FIXED_POINT) -> DataFrame:
    """``id`` and ``x``, the vector in whole units of ``1/scale``, of every row with a finite vector."""
    entries = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    broken = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return entries.where(F.col("x").isNotNull() & ~F.exists("x", broken)).select("id", F.transform("x", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def _summed(rows: DataFrame, matrices: Callable[[pa.ListArray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``x`` of a small matrix each, added up row by row on the executors."""
    schema = f"row int, cells array<{kind}>"
    numbers = np.int64 if kind == "long" else np.float64
    cells = pa.list_(pa.from_numpy_dtype(numbers))

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrices(batch.column(0)) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), cells)], names=["row", "cells"])

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        total = np.stack(parts.column("cells").to_pylist()).astype(numbers).sum(axis=0)
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([total], cells)})

    found = rows.select("x").mapInArrow(part, schema).groupBy("row").applyInArrow(add, schema).collect()
    return np.array([r.cells for r in sorted(found, key=lambda r: r.row)], numbers)


def _through(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of each triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, with the shift that keeps it positive definite."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(size)).T


def fit_whitening(points: DataFrame, components: int = 4) -> tuple[Whitening | None, float]:
    """Fit up to ``components`` directions on the distinct ``x`` of ``points``, most variance first.

    Also gives the largest deviation of the whitened vectors' covariance from the identity,
    measured in a last pass. None if the table has no vector.
    """
    spark = points.sparkSession
    path = join(shared_root(spark), "ratinglab", "whitening", uuid.uuid4().hex)
    points.select("x").distinct().write.parquet(path)
    distinct = spark.read.schema(points.select("x").schema).parquet(path)
    first = distinct.first()
    if first is None:
        return None, 0.0
    length = len(first.x)
    if not length:
        raise ValueError("vectors must have entries")
    counted = _summed(distinct, lambda x: np.append(matrix(x, length).sum(axis=0), len(x)).reshape(1, -1), "long")[0]
    *sums, n = map(int, counted)
    factors: list[np.ndarray] = []
    for step in range(3):

        def gram(x: pa.ListArray) -> np.ndarray:
            rows = _through(factors, centred(matrix(x, length), n, sums))
            return rows.T @ rows

        found = _summed(distinct, gram, "double")
        if not found.any():
            return Whitening(n, sums, np.empty((0, length)), np.empty(0), np.empty(0)), 0.0
        factors = [*factors, _cholesky(found, n, shifted=step == 0)]
    _, singular, directions = np.linalg.svd(factors[2] @ factors[1] @ factors[0])
    variances = singular**2 / n
    kept = min(components, int((variances > NO_VARIANCE * variances[0]).sum()))
    model = Whitening(n, sums, directions[:kept], variances[:kept], variances[:kept] / variances.sum())

    def covariance(x: pa.ListArray) -> np.ndarray:
        rows = model.project(matrix(x, length))
        return rows.T @ rows / n

    return model, float(np.abs(_summed(distinct, covariance, "double") - np.eye(kept)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, scale: int = FIXED_POINT) -> DataFrame:
    """One row per finite vector and direction: ``id``, ``component`` from 1, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``."""
    points = fixed_point(vectors, id_col, vector_col, scale)
    model, error = fit_whitening(points, components)
    schema = points.select("id", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("component", "int"), ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))]).schema
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    arrow, kept = to_arrow_schema(schema), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not kept or not batch.num_rows:
                continue
            rows, each = matrix(batch.column(1), len(model.sums)), np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)).cast(arrow.field(0).type),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), model.n)),
                pa.array(model.deviations(rows), pa.int64()).take(pa.array(each)),
                pa.array(model.project(rows).ravel()),
                pa.array(np.tile(model.explained, batch.num_rows)),
                pa.array(np.full(len(each), error)),
            ], schema=arrow)

    return points.mapInArrow(run, schema)
