"""Helpers for operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, v`` of rows with an id and a vector that has a direction, as doubles.

    Left out: vectors that are null, empty or zero or hold null or non-finite
    components. Those left can differ in length; only equally long ones compare.
    """
    return rows.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("v")
    ).where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    )


def rows_by_length(vectors: DataFrame) -> dict[int, int]:
    """How many vectors of column ``v`` there are of each length."""
    return {r.d: r.n for r in vectors.groupBy(F.size("v").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d").collect()}


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix, a row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node it reaches over the links left[i] - right[i]."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
