"""Load figures that stay right when feed batches are added, sent again or withdrawn.

Each load stores, for the batches it brings, how many lines carry each value. A batch counts as its latest load left
it. So figures come from these counts alone, and no load reads the lines of a batch that didn't change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.publish import commit_folder, path_exists

#: Counted values of cleaned lines: measure -> (feed, column).
COUNTED = {"site": ("site", "site_name"), "area": ("site", "area_name"), "number": ("staff", "staff_no"), "reference": ("staff", "site_name")}


def load_folder(root: str, load: int) -> str:
    return f"{root.rstrip('/')}/loads/load={load}"


def record_load(root: str, load: int, site_lines: DataFrame, staff_lines: DataFrame, batches: DataFrame) -> bool:
    """Store load number ``load``; False, and nothing changes, if it is stored already.

    ``batches`` (feed, batch_id) names every batch that the load adds, replaces or withdraws, feed being ``site`` or ``staff``;
    ``site_lines`` and ``staff_lines`` are the cleaned lines it brings for them, none for a withdrawn batch. The load
    appears whole or not at all.
    """
    spark = batches.sparkSession
    if path_exists(spark, load_folder(root, load)):
        return False
    lines = {"site": site_lines, "staff": staff_lines}
    rows = batches.select("feed", "batch_id", F.lit(None).cast("string").alias("measure"), F.lit(None).cast("string").alias("value"),
                          F.lit(0).cast("bigint").alias("lines")).distinct()
    for measure, (feed, column) in COUNTED.items():
        rows = rows.unionByName(lines[feed].groupBy("batch_id", F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("lines"))
                                .select(F.lit(feed).alias("feed"), "batch_id", F.lit(measure).alias("measure"), "value", "lines"))
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    return commit_folder(spark, staging, load_folder(root, load))


def load_figures(spark: SparkSession, root: str, load: int) -> DataFrame:
    """One row of figures over the lines that are valid after load number ``load``.

    Lines and distinct values of both feeds, staff numbers on several lines, and staff lines whose site name no
    site line carries.
    """
    counts = spark.read.parquet(f"{root.rstrip('/')}/loads").where(F.col("load") <= load)
    latest = counts.where("measure IS NULL").groupBy("feed", "batch_id").agg(F.max("load").alias("load"))
    valid = counts.where("measure IS NOT NULL").join(latest, ["feed", "batch_id", "load"], "left_semi")
    per_value = valid.groupBy("value").agg(*(F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("lines"))), F.lit(0)).alias(m)
                                            for m in COUNTED))
    named = F.coalesce(F.col("value") != "", F.lit(False))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return per_value.agg(
        total("site").alias("site_lines"), F.count_if(named & (F.col("site") > 0)).alias("site_names"),
        F.count_if(named & (F.col("area") > 0)).alias("area_names"), total("number").alias("staff_lines"),
        F.count_if(F.col("number") > 0).alias("staff_numbers"), F.count_if(F.col("number") > 1).alias("duplicate_numbers"),
        total(F.when(named & (F.col("site") == 0), F.col("reference"))).alias("unresolved_refs")
    ).select(F.lit(load).alias("load"), "*")
