"""Whitening of embeddings: uncorrelated components of variance one, along the directions of largest variance.

Spark counts, centres and multiplies the vectors; what comes to the driver is one covariance matrix, whose size depends
on the number of dimensions alone. Its eigenvectors are first found in single precision, then corrected by a few
matrix products in higher precision. Eigenvalues too close for that correction are separated by a small problem of
their own, within the space of their vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Entries are counted in steps of 1 / STEPS, from -OFFSET / STEPS on.
STEPS, OFFSET = 64, 1_000_000
#: Larger numbers of steps count as this many, so that sums over millions of such vectors still fit into 64 bits.
MOST_STEPS = 2.0 ** 40
#: Components with less than this share of the largest variance are rounding errors of constant directions.
LEAST_SHARE = 1e-12
MOST_CORRECTIONS = 20


def steps(vector: str | Column) -> Column:
    """Array of whole numbers for a vector; NULL for a NULL vector and for one with a NULL, NaN or infinite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    held = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))
    return F.when(usable, F.transform(vector, lambda c: F.floor(held(c)) + OFFSET))


class Whitening(NamedTuple):
    """What turns vectors of one length into components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean; whole numbers are taken off first, so that no digit is lost."""
        near = nearest_means(self.n, self.sums)
        return (x - near) - (self.sums - self.n * near) / self.n

    def components(self, x: np.ndarray) -> np.ndarray:
        """One row of components for each row of ``x``; NaN where there is no variance."""
        scale = np.where(self.variances > 0, self.variances, np.nan)
        return self.centred(x) @ self.directions / np.sqrt(scale)


def nearest_means(n: int, sums: np.ndarray) -> np.ndarray:
    """Means rounded to whole numbers."""
    return (2 * sums + n) // (2 * n)


def corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: (eigenvalues, vectors, how close eigenvalues may be told apart).

    The product with the transpose shows how far the vectors are from orthogonal, the transformed matrix how far from
    diagonal; both errors are solved for to first order, so each correction doubles the number of right digits.
    """
    lack = np.eye(len(matrix)) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    values = np.diag(turned) / (1 - np.diag(lack))
    close = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float))
                 + np.linalg.norm(values.astype(float)) * np.linalg.norm(lack.astype(float)))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
    return values, vectors + vectors @ change, close


def eigenvectors(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit vectors (as columns), to double precision.

    The largest entry of every vector is positive, so the same matrix always has the same vectors.
    """
    scale = float(np.abs(covariance).max(initial=0)) or 1.0
    matrix = (covariance / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(MOST_CORRECTIONS):
        values, vectors, close = corrected(matrix, vectors)
        order = np.argsort(-values, kind="stable")
        values, vectors = values[order], vectors[:, order]
        # Neighbours closer than that are one cluster, solved in the space that their vectors span.
        borders = np.flatnonzero(values[:-1] - values[1:] > close) + 1
        for cluster in np.split(np.arange(len(values)), borders):
            if len(cluster) > 1:
                own = vectors[:, cluster]
                middle = values[cluster].mean()
                inner = own.T @ (matrix @ own) - middle * (own.T @ own)
                size = np.abs(inner).max() or 1
                turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(float))[1]
                vectors[:, cluster] = own @ turn[:, ::-1]
        if close >= before / 2:  # the last correction changed nothing but rounding
            break
        before = close
    for _ in range(2):  # what is left of the clusters' lack of orthogonality
        vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    vectors = vectors.astype(float)
    values = np.einsum("ij,ik,kj->j", vectors, matrix.astype(float), vectors) if len(matrix) else np.zeros(0)
    vectors *= np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))] < 0, -1, 1)
    return np.maximum(values, 0) * scale, vectors


def products(rows: DataFrame, centred) -> dict[int, np.ndarray]:
    """Sum of the products of all pairs of dimensions, by length of the vectors.

    ``centred`` turns a length and a matrix of vectors into the matrix to multiply. Each task adds up its own
    vectors; Spark adds up the tasks, entry by entry.
    """
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, own in batch.groupby(batch["x"].map(len)):
                m = centred(length, np.stack(own["x"].to_list()))
                totals[length] = totals.get(length, 0) + m.T @ m
        for length, total in totals.items():
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"length": length, "i": i, "j": j, "value": total[i, j]})

    cells = (rows.select("x").mapInPandas(multiply, "length int, i int, j int, value double")
             .groupBy("length", "i", "j").agg(F.sum("value").alias("value")).toPandas())
    sums = {}
    for length, own in cells.groupby("length"):
        size = 1 + int(own["j"].max())
        sums[int(length)] = total = np.zeros((size, size))
        total[own["i"], own["j"]] = total[own["j"], own["i"]] = own["value"]
    return sums


def fit_whitening(vectors: DataFrame, components: int = 16) -> dict[int, Whitening]:
    """Learn from the distinct rows of ``x`` (see ``steps``) how to whiten vectors, by their length.

    The driver gets numbers of dimensions and squares of them, never rows.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/whitening-{uuid.uuid4()}"
    # Small whole numbers take little room in Parquet; three passes over them follow.
    vectors.where("size(x) > 0").select("x").distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    sums = (rows.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("length", "pos").toPandas())
    means = {int(length): (int(own["n"].iloc[0]), own["total"].to_numpy()) for length, own in sums.groupby("length")}
    near = {length: nearest_means(*mean) for length, mean in means.items()}
    fitted = {}
    for length, total in products(rows, lambda length, x: (x - near[length]).astype(float)).items():
        n, own = means[length]
        rest = (own - n * near[length]) / n
        covariance = total / n - np.outer(rest, rest)
        values, directions = eigenvectors(covariance)
        trace = np.trace(covariance)
        kept = values[:components]
        fitted[length] = Whitening(n, own, np.where(kept > LEAST_SHARE * values[0], kept, 0), directions[:, :components],
                                   kept / trace if trace > 0 else np.full(len(kept), np.nan), None)
    # How far the components are from uncorrelated ones of variance one is measured on the vectors themselves.
    for length, total in products(rows, lambda length, x: np.nan_to_num(fitted[length].components(x))).items():
        own = fitted[length]
        there = own.variances > 0
        error = np.abs(total / own.n - np.eye(len(total)))[np.ix_(there, there)].max(initial=0)
        fitted[length] = own._replace(identity_error=float(error) if there.any() else None)
    return fitted


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened components of every usable vector: vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries are first counted in steps (``steps``), and each distinct vector counts once when means and covariances are
    learned. One row per vector and component, component 1 along the direction of largest variance. ``n`` is the number
    of distinct vectors, ``deviation`` the exact squared distance from their mean times n², ``explained`` the component's
    share of all variance, ``identity_error`` the largest error of the components' covariance. Vectors that are NULL,
    empty, or hold NULL, NaN or infinite entries have no rows. Vectors of different lengths are whitened apart. A component
    without any variance is NULL, and so is a deviation of more than 64 bits. Repeated rows stay repeated.
    """
    rows = vectors.select("vec_id", steps(vector).alias("x")).where("size(x) > 0")
    fitted = rows.sparkSession.sparkContext.broadcast(fit_whitening(rows, components))

    @F.pandas_udf("n bigint, deviation bigint, explained array<double>, identity_error double, whitened array<double>")
    def apply(column: pd.Series) -> pd.DataFrame:
        out: list[tuple] = [()] * len(column)
        for length, own in column.groupby(column.map(len)):
            model = fitted.value[length]
            x = np.stack(own.to_list())
            whitened = model.components(x)
            far = (np.square(model.centred(x)).sum(axis=1) * float(model.n) ** 2) >= 2.0 ** 63
            # Where the sum fits into 64 bits, so does all that leads to it.
            deviation = np.square(model.n * x - model.sums).sum(axis=1)
            places = column.index.get_indexer(own.index)
            for place, is_far, distance, values in zip(places, far, deviation.tolist(), whitened):
                out[place] = (model.n, None if is_far else distance, model.explained, model.identity_error, values)
        return pd.DataFrame(out, columns=["n", "deviation", "explained", "identity_error", "whitened"]).astype(
            {"n": "int64", "deviation": "Int64"})

    known = lambda c: F.nanvl(c, F.lit(None).cast("double"))
    return (rows.withColumn("fit", apply("x"))
            .select("vec_id", "fit.*").select("*", F.posexplode("whitened").alias("place", "value"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", known(F.col("value")).alias("whitened"),
                    known(F.col("explained")[F.col("place")]).alias("explained"), "identity_error"))
