"""Embedding columns as usable vectors and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """((id, node, vector) of the vectors that have a direction, their length).

    Equal vectors share a ``node``. NULL and zero vectors, and those with NULL or non-finite components, are left
    out, as are vectors of another length than most (the greater of equally common ones).
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    most = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = most.length if most else 1
    return vectors.where(F.size("vector") == length).select("id", F.xxhash64("vector").alias("node"), "vector"), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """One row of doubles per vector."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
