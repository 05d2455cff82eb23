"""Nearest neighbours by inner product, found in a low-dimensional projection.

Vectors are projected to a few random directions with normally distributed weights. A projected
squared distance, divided by the true one, then follows a chi-square distribution. A kd-tree
over the projections yields neighbours in order of their projected distance; their true products
are computed, and the search ends when a better neighbour further out has become unlikely.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 8  # even, for the closed form of the chi-square distribution
LEAF = 128
#: Vectors indexed together, and queries that search an index together.
INDEX_ROWS, QUERY_ROWS = 20_000, 5_000


def chi_square_quantile(chance: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with this chance (``freedom`` even)."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < chance else (low, x)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        own = points[rows]
        spread = np.ptp(own, axis=0)
        if len(rows) <= LEAF or not spread.any():
            done.append(rows)
        else:
            order = np.argsort(own[:, spread.argmax()], kind="stable")
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           k: int, radius: float, certainty: float, seed: int) -> pd.DataFrame:
    """The ``k`` best vectors found for each query, itself left out."""
    # One more coordinate gives all vectors the same length; then the nearest has the largest product.
    room = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
    turn = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
    points = vectors @ turn[:-1] + room[:, None] * turn[-1]
    scale = radius / np.sqrt((queries ** 2).sum(axis=1))
    centres = (queries * scale[:, None]) @ turn[:-1]
    tree = leaves(points)
    low, high = (np.array([f(points[rows], axis=0) for rows in tree]) for f in (np.min, np.max))
    away = np.zeros((len(queries), len(tree)))
    for d in range(DIRECTIONS):
        outside = np.maximum(low[:, d] - centres[:, d, None], centres[:, d, None] - high[:, d])
        away += np.maximum(outside, 0) ** 2
    order = np.argsort(away, axis=1, kind="stable")
    limit = chi_square_quantile(certainty, DIRECTIONS)
    best = np.full((len(queries), k), -np.inf)
    best_rows = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(tree)):
        leaf = order[active, step]
        furthest = np.maximum(2 * radius ** 2 - 2 * best[active, -1] * scale[active], 0)
        going_on = ~(away[active, leaf] > limit * furthest)
        active, leaf = active[going_on], leaf[going_on]
        if not len(active):
            break
        for one in np.unique(leaf):
            asking, rows = active[leaf == one], tree[one]
            # Products that differ only by rounding are ties, whatever the vectors' size.
            unit = scale[asking, None] / radius ** 2
            products = np.round(queries[asking] @ vectors[rows].T * unit, 12) / unit
            products[query_ids[asking][:, None] == ids[rows]] = -np.inf
            scores = np.hstack([best[asking], products])
            found = np.hstack([best_rows[asking], np.broadcast_to(rows, products.shape)])
            first = np.lexsort((ids[found], -scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(scores, first, axis=1)
            best_rows[asking] = np.take_along_axis(found, first, axis=1)
    query, place = np.nonzero(best > -np.inf)
    rows = best_rows[query, place]
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[rows],
                         "score": np.einsum("ij,ij->i", queries[query], vectors[rows])})


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors without NULL or non-finite components that are not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.98,
                       seed: int = 1) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is left out. Each true neighbour
    is found with a chance of ``certainty`` at least. Ties go to the smaller id. Vectors that are
    NULL, zero, or hold a NULL or non-finite component take no part, and a query meets vectors with as many
    components as its own. All vectors are indexed, in blocks; blocks of queries visit each.
    """
    vectors, queries = (usable(t).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                        for t in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max(squares)).first()
    blocks = -(-rows // INDEX_ROWS) or 1
    query_blocks = -(-queries.count() // QUERY_ROWS) or 1

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def find(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(np.stack(own["embedding"]), own["vec_id"].to_numpy(), np.stack(asked["asked"]),
                      asked["query_id"].to_numpy(), k, longest ** 0.5, certainty, seed)

    length = F.size("embedding").alias("length")
    indexed = vectors.select("*", length, block(blocks).alias("b"), every(query_blocks).alias("q"))
    asked = queries.select(length, F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"),
                                        block(query_blocks).alias("to_q"), every(blocks).alias("to_b"))
    found = indexed.groupBy("length", "b", "q").cogroup(asked.groupBy("length", "to_b", "to_q")).applyInPandas(
        find, "query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
