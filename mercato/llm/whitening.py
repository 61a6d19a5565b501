"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import array_column, finite_vectors, matrix
from mercato.session import materialise


@dataclass(frozen=True)
class Moments:
    """Count, sums per dimension and covariance (divisor ``n``) of a table of vectors."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


def totals(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` (``width`` numbers) over all blocks of the vectors ``v``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([array_column(total[None, :])], ["s"])

    parts = rows.select("v").mapInArrow(add, "s array<double>").select(F.posexplode("s"))
    summed = parts.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos")
    return np.array([r["s"] for r in summed.collect()])


def moments(rows: DataFrame, dim: int) -> Moments:
    """Moments of the vectors ``v`` in two passes.

    Vectors are centred before they are multiplied. The centre is the mean in
    single precision: whole numbers and single-precision entries stay exact when
    it is taken off, so their sums don't depend on how rows are dealt to tasks.
    The tiny rest of the mean is taken off the result.
    """
    first = totals(rows, dim + 1, lambda x: np.append(x.sum(0), len(x)))
    n, sums = int(first[-1]), first[:-1]
    centre = (sums / max(n, 1)).astype(np.float32).astype(float)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        return np.concatenate((x.sum(0), (x.T @ x).ravel()))

    second = totals(rows, dim + dim * dim, products).astype(np.longdouble) / max(n, 1)
    rest = second[:dim]
    return Moments(n, sums, centre, rest.astype(float), second[dim:].reshape(dim, dim) - np.outer(rest, rest))


def refined_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors (columns) of the symmetric matrix ``a`` from
    approximate eigenvectors ``x``, by the matrix-multiplication iteration of
    Ogita and Aishima in extended precision.

    Every step doubles the number of right digits, until they no longer grow.
    Eigenvalues nearer to each other than the present error form a cluster,
    whose vectors only become orthogonal to each other in this step. The small
    problem inside the cluster is then solved by itself, which parts them.
    """
    x, size, last, best = x.astype(np.longdouble), np.linalg.norm(a), np.inf, x
    while True:
        skew, turned = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(skew))
        error = 2 * (np.linalg.norm(turned - np.diag(values)) + size * np.linalg.norm(skew))
        if error >= last / 2:
            break
        gap, last, best = values - values[:, None], error, x
        near = np.abs(gap) <= error
        x = x + x @ np.where(near, skew / 2, (turned + values * skew) / np.where(near, 1, gap))
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > error) + 1):
            inner = x[:, cluster].T @ a @ x[:, cluster]
            inner -= np.eye(len(cluster)) * np.diag(inner).mean()
            scale = np.abs(inner).max()
            if len(cluster) > 1 and scale > 0:
                x[:, cluster] = x[:, cluster] @ np.linalg.eigh((inner / scale).astype(float))[1]
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    return np.einsum("ij,ij->j", best, a @ best), best


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the total variance, falling, and unit eigenvectors (columns).

    Directions without variance are left out. The largest entry of every
    eigenvector is positive.
    """
    total = np.trace(covariance)
    if not total > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    a = covariance / total
    shares, axes = refined_eigenvectors(a, np.linalg.eigh(a.astype(np.float32))[1])
    order = np.argsort(-shares)
    shares, axes = shares[order].astype(float), axes[:, order].astype(float)
    varied = shares > len(a) * np.finfo(float).eps * shares[0]
    signs = np.sign(axes[np.abs(axes).argmax(0), np.arange(len(a))])
    return shares[varied], (axes * signs)[:, varied]


@dataclass(frozen=True)
class Whitening:
    """Principal components of a table of vectors: shares of its variance and scaled axes (columns)."""

    moments: Moments
    explained: np.ndarray
    axes: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening:
    """The first principal components of all ``vectors``.

    Only sums reach the driver: their number is the square of the number of
    dimensions, however many vectors there are. Vectors that are NULL, empty or
    hold a NULL, NaN or infinite entry don't count, nor do vectors of another
    length than most. Repeated rows count as often as they occur. Directions
    without variance are no components, so a table that is empty or holds equal
    vectors only has none. Other columns are ignored.
    """
    rows = finite_vectors(vectors, vector_col, vector_col)
    first = rows.select(F.size("v")).first()
    fitted = moments(rows, first[0] if first else 0)
    shares, axes = principal_axes(fitted.covariance)
    shares = shares[:components]
    return Whitening(fitted, shares, axes[:, :components] / np.sqrt(shares * float(np.trace(fitted.covariance))))


def apply_whitening(vectors: DataFrame, fit: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``whitened`` (an array with a double for each component) of
    every vector that can count in a fit.

    Two more columns hold the same in all rows: ``explained``, each component's
    share of the variance, and ``identity_error``, the largest absolute entry of
    the covariance of the written values minus the identity. Rows without a
    component have empty arrays, and an empty table gives an empty result.
    """
    rows = finite_vectors(vectors, id_col, vector_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1)) - fit.moments.centre - fit.moments.rest
                yield pa.RecordBatch.from_arrays([batch.column(0), array_column(x @ fit.axes)], ["id", "v"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    projected = materialise(vectors.sparkSession, rows.mapInArrow(project, f"id {id_type}, v array<double>"), "whitening")
    audit = moments(projected, len(fit.explained)).covariance - np.eye(len(fit.explained))
    return projected.select(F.col("id").alias(id_col), F.col("v").alias("whitened"),
                            F.lit(fit.explained.tolist()).cast("array<double>").alias("explained"),
                            F.lit(float(np.abs(audit).max(initial=0))).alias("identity_error"))
