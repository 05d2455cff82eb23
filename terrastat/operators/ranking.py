"""Ordering operators: top-k and dense sequential ids at scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored


def top_k(df: DataFrame, order: list[Column | str], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (planned as a per-task top-k merged once)."""
    return df.orderBy(*order).limit(k)


def sequential_ids(df: DataFrame, order: list[str], id_col: str, start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of each row in ``order`` (the order must be total).

    A global window would put every row in one task. Instead rows are range-partitioned and
    sorted on ``order``, each row gets its position inside its partition, and a tiny table of
    per-partition row counts gives every partition its offset. The sorted, numbered rows are
    stored in the shared checkpoint folder first, so the counts and the final rows come from the
    same numbers (and a lost executor cannot renumber anything).
    """
    spark: SparkSession = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in order]
    numbered = stored(df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
                      .withColumn("__part", F.spark_partition_id())
                      .withColumn("__pos", F.monotonically_increasing_id()))
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"),
                                            F.min("__pos").alias("__first"))
    # One row per partition: a window over it is a few hundred rows in a single task.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__rows").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("__part", "__first", "__offset")),
                          on="__part")
            .withColumn(id_col, (F.col("__offset") + F.col("__pos") - F.col("__first")
                                 + F.lit(start)).cast("bigint"))
            .drop("__part", "__pos", "__first", "__offset"))
