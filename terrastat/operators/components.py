"""Connected components of a link graph, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (columns ``a`` and ``b``) with the smallest node of their component.

    Returns (node, component), one row per node. Links are rewired until every node hangs on
    its component's smallest node: first each node's larger neighbours, then its smaller ones, are
    tied to the smallest node around it. Both halves of a round only aggregate and join
    by node, and a chain of n links needs about log n rounds. Links are kept in the shared
    checkpoint folder between rounds. NULL ends and links of a node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def nearest(df: DataFrame) -> DataFrame:
        # The second key gives the minima a shuffle of their own, so that a hot node can be split.
        return df.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("centre"), F.xxhash64("a").alias("deal"), "least")

    def with_nearest(df: DataFrame) -> DataFrame:
        return df.join(nearest(df), (F.col("a") == F.col("centre")) & (F.xxhash64("a") == F.col("deal")))

    # Every link points from its larger to its smaller node.
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_nearest(both).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        tied = with_nearest(larger.checkpoint())
        edges = (tied.select("a", F.col("least").alias("b"))
                 .unionByName(tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct().checkpoint())
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
