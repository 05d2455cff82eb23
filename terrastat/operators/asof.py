"""As-of join: what was known about a key at a row's own time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import null_key_spread


def as_of(rows: DataFrame, facts: DataFrame, key: str, at: Column, since: str, spread_by: str) -> DataFrame:
    """``rows`` with a column ``fact``: the newest row of ``facts`` with the same ``key`` whose ``since`` is not after ``at``.

    A join on a range of times would pair every row with all facts of its key. Here both are put in one order
    of time for each key, and the last fact is carried forward, so each row is moved once and none is repeated.
    ``fact`` is NULL where nothing was known yet, or where the key or the time is NULL; rows without a key are
    spread over many tasks by ``spread_by``. Of several facts with the same key and time any one is taken.
    """
    asked = rows.select(F.col(key).alias("key"), at.alias("time"), F.lit(1).alias("asks"), F.struct("*").alias("row"),
                        F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(null_key_spread(rows.sparkSession))))
                        .alias("spread"))
    known = facts.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("key"), F.col(since).alias("time"), F.lit(0).alias("asks"), F.struct("*").alias("fact"))
    until_now = (Window.partitionBy("key", "spread").orderBy(F.asc_nulls_first("time"), "asks")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(known, allowMissingColumns=True)
            .withColumn("fact", F.last("fact", ignorenulls=True).over(until_now))
            .where("asks = 1").select("row.*", "fact"))
