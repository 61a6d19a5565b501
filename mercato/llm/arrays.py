"""Vectors held in array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is neither NULL nor empty and holds no NULL, NaN or infinite entry."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    bad = [float("inf"), float("-inf"), float("nan")]
    return F.coalesce(~F.exists(entries, lambda c: c.isNull() | c.isin(bad)) & (F.size(vector) > 0), F.lit(False))


def finite_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (doubles) of the finite vectors of the most frequent
    length (ties: the longest). Other columns are left out."""
    rows = vectors.filter(is_finite(vector_col)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double")).alias("v"))
    lengths = rows.groupBy(F.size("v").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("v") == (usual["length"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def array_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
