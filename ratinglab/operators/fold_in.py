"""Taste vectors for readers whom a trained model does not know.

The model's book factors stay as they are. A reader's vector is the non-negative one that
fits their own ratings best, with the penalty used in training, so new readers need no new
training run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nonnegative_solutions(products: np.ndarray, targets: np.ndarray, tolerance: float = 1e-10, rounds: int = 20_000) -> np.ndarray:
    """For each positive definite matrix ``A`` and vector ``b``, the ``x >= 0`` with the least ``x'Ax / 2 - b'x``.

    Coordinate descent on all of them at once. Each is done when none of its entries moves by
    more than ``tolerance`` and is then left out, so a few slow ones don't hold up the others.
    """
    found, left, x = np.zeros_like(targets), np.arange(len(targets)), np.zeros_like(targets)
    waiting = np.ones(len(left), bool)
    for _ in range(rounds):
        moved = np.zeros(len(left))
        for i in range(x.shape[1]):
            slope = np.einsum("rj,rj->r", products[:, i], x) - targets[:, i]
            new = np.maximum(0.0, x[:, i] - slope / products[:, i, i])
            np.maximum(moved, np.abs(new - x[:, i]), out=moved)
            x[:, i] = new
        done = waiting & (moved <= tolerance)
        found[left[done]] = x[done]
        waiting &= ~done
        if 2 * waiting.sum() <= len(left):
            products, targets, x, left = products[waiting], targets[waiting], x[waiting], left[waiting]
            waiting = np.ones(len(left), bool)
        if not len(left):
            break
    found[left[waiting]] = x[waiting]
    return found


def fold_in_readers(ratings: DataFrame, dim: int, penalty: float = 0.1) -> DataFrame:
    """``(id, features)`` per ``user_index`` of ``ratings``, which has ``rating`` and the book's ``features``.

    Minimises the squared error over the reader's rows, repeated ones included, plus
    ``penalty`` times their number times the vector's squared length. Only sums of products
    leave each task, so a reader with very many ratings costs no more than others.
    """
    entry = lambda i: F.col("features")[i].cast("double")
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    sums = [F.sum(entry(i) * entry(j)) for i, j in pairs] + [F.sum(entry(i) * F.col("rating")) for i in range(dim)]
    normal = ratings.groupBy("user_index").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))
    rows, columns = np.array(pairs).T

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("sums").flatten().to_numpy().reshape(batch.num_rows, -1)
            products = np.zeros((len(flat), dim, dim))
            products[:, rows, columns] = products[:, columns, rows] = flat[:, : len(rows)]
            products[:, range(dim), range(dim)] += penalty * batch.column("n").to_numpy()[:, None]
            found = nonnegative_solutions(products, flat[:, len(rows) :].copy())
            yield pa.RecordBatch.from_arrays([batch.column("user_index"), pa.array(list(found), pa.list_(pa.float64()))], names=["id", "features"])

    return normal.mapInArrow(solve, "id int, features array<double>")
