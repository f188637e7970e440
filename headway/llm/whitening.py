"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

Spark sums up the covariance of all vectors. Its eigenvectors are found in single
precision and then corrected in extended precision by matrix products alone, which
doubles the number of right digits each time. Eigenvalues too close to tell apart are
solved again within the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.arrow import map_slices
from headway.llm.storage import written

STEPS = 256
DIGITS = np.longdouble


def corrected(a: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Ogita-Aishima correction of approximate eigenvectors ``v`` of ``a``: vectors, values, and a cluster number each."""
    r = np.eye(len(a), dtype=DIGITS) - v.T @ v
    s = v.T @ a @ v
    values = np.diag(s) / (1 - np.diag(r))
    apart = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= apart
    correction = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gaps))
    order = np.argsort(-values, kind="stable")
    clusters = np.empty(len(a), int)
    clusters[order] = np.cumsum(np.concatenate([[0], -np.diff(values[order]) > apart]))
    return v + v @ correction, values, clusters


def refined_eigen(a: np.ndarray, most: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (columns) of a symmetric matrix, right to double precision."""
    a = a.astype(DIGITS)
    scale = np.abs(a).max() or DIGITS(1)
    a = a / scale
    v = np.linalg.eigh(a.astype(np.float32))[1].astype(DIGITS)
    for _ in range(most):
        before = v
        v, values, clusters = corrected(a, v)
        for c in np.flatnonzero(np.bincount(clusters) > 1):
            # Without what the cluster has in common, its small differences fill the whole precision.
            some = np.flatnonzero(clusters == c)
            part = v[:, some]
            inner = part.T @ a @ part - np.eye(len(some), dtype=DIGITS) * values[some].mean()
            size = np.abs(inner).max()
            if size:
                turn = np.linalg.eigh((inner / size).astype(float))[1].astype(DIGITS)
                # A turn that only swaps or flips the vectors is no correction.
                v[:, some] = part @ turn
        if np.abs(np.abs((before * v).sum(0)) - 1).max() < 1e-17 and np.abs(v.T @ v - np.eye(len(a))).max() < 1e-17:
            break
    values = np.einsum("ij,ij->j", v, a @ v) / np.einsum("ij,ij->j", v, v)
    order = np.argsort(-values, kind="stable")
    v = v[:, order] / np.sqrt((v[:, order] ** 2).sum(0))
    # The largest entry of each vector is positive, so that reruns agree.
    v = v * np.sign(v[np.abs(v).argmax(0), np.arange(len(a))])
    return (values[order] * scale).astype(float), v.astype(float)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column, which all have the same length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, column: str, sums, kind: str) -> np.ndarray | None:
    """The total over all vectors of ``sums(matrix of vectors)``, a matrix whose size doesn't depend on their number.

    Every task adds up its own; Spark adds up theirs entry by entry.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = sums(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "total": list(total)})

    rows = (vectors.select(column).mapInArrow(partial, f"row long, total array<{kind}>")
            .select("row", F.posexplode("total").alias("at", "value")).groupBy("row", "at").agg(F.sum("value").alias("value"))
            .orderBy("row", "at").collect())
    return np.array([r.value for r in rows]).reshape(rows[-1].row + 1, -1) if rows else None


def whole_steps(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of 1/256 (rounded down).

    Rows whose vector is null or empty, or has null or non-finite entries, are left out.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size(vector_col) > 0) & finite).select(
        id_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's strongest whitened components, fitted on the distinct vectors in steps of 1/256.

    One row per vector and component (from 1): ``vec_id, component, n`` (distinct vectors), ``deviation`` (squared
    distance from the mean, times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the components' covariance is from the identity at most).
    Components without variance are left out, so equal vectors, a single one or none give no rows. Repeated rows
    count once in the fit and each have their result. All vectors must have the same length.
    """
    steps = written(whole_steps(vectors, id_col, vector_col), "vector-steps")
    fit = written(steps.select("x").distinct(), "distinct-vectors")
    schema = T.StructType([steps.schema[id_col], T.StructField("component", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in ("n", "deviation")],
                           *[T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error")]])
    n = fit.count()
    if n < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = summed(fit, "x", lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = sums / n
    covariance = summed(fit, "x", lambda x: (x - mean).T @ (x - mean), "double") / n
    values, basis = refined_eigen(covariance)
    keep = np.flatnonzero(values > len(values) * np.finfo(float).eps * values[0])[:components]
    projection, explained = basis[:, keep] / np.sqrt(values[keep]), values[keep] / np.trace(covariance)
    if not len(keep):
        return vectors.sparkSession.createDataFrame([], schema)
    check = summed(fit, "x", lambda x: ((x - mean) @ projection).T @ ((x - mean) @ projection), "double") / n
    error = float(np.abs(check - np.eye(len(keep))).max())

    def work(rows: dict[str, list]) -> dict:
        x = np.array(rows["x"], np.int64).reshape(-1, len(sums))
        # Python's own integers where 64 bits might not do.
        wide = x if (np.abs(x).max(initial=0) * float(n) + np.abs(sums).max()) ** 2 * len(sums) < 2 ** 62 else x.astype(object)
        deviation = [d if d < 2 ** 63 else None for d in ((wide * n - sums) ** 2).sum(1).tolist()]
        k = len(keep)
        return {id_col: np.repeat(np.array(rows[id_col], object), k).tolist(), "component": list(range(1, k + 1)) * len(x),
                "n": [n] * k * len(x), "deviation": [d for d in deviation for _ in range(k)],
                "whitened": ((x - mean) @ projection).ravel(), "explained": np.tile(explained, len(x)),
                "identity_error": [error] * k * len(x)}

    return map_slices(steps, work, schema)
