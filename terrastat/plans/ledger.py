"""Ledger of received feed batches, so a restarted load takes each batch exactly once.

One row per (feed, batch_id): the batch date written in the id, distinct lines, all rows
(re-read copies show as ``repeated_rows``), first and last receipt, and a ``late`` flag when the
first receipt is two days or more after the batch date.

The ledger lives in a folder of immutable entry sets. ``update_ledger`` computes the rows of
batches that are new in the feeds or have changed since they were recorded, writes them to a
staging folder and moves that folder into ``entries/`` in one rename. A stop before the rename
records nothing; a rerun records exactly what is missing. Of a batch's entries the latest counts. ``pending_rows`` gives the feed rows of unrecorded batches — what a load should take.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks import publish as pub

LEDGER_COLUMNS = ["feed", "batch_id", "batch_date", "lines", "rows", "repeated_rows",
                  "first_received_at", "last_received_at", "late"]
LATE_AFTER_DAYS = 2


def batch_rows(feed: DataFrame, feed_name: str) -> DataFrame:
    """Ledger rows of every batch of one feed."""
    per_batch = feed.groupBy("batch_id").agg(
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    batch_date = F.try_to_date(F.substring("batch_id", 2, 8), "yyyyMMdd")
    # Midnight UTC of the batch date plus the grace days, independent of the session time zone.
    deadline = F.timestamp_seconds((F.unix_date(batch_date) + LATE_AFTER_DAYS) * 86400)
    return per_batch.select(
        F.lit(feed_name).alias("feed"), "batch_id", batch_date.alias("batch_date"), "lines",
        "rows", (F.col("rows") - F.col("lines")).alias("repeated_rows"),
        "first_received_at", "last_received_at",
        F.coalesce(F.col("first_received_at") >= deadline, F.lit(False)).alias("late"))


def feed_batch_ledger(site_feed: DataFrame, staff_feed: DataFrame) -> DataFrame:
    """Ledger rows of both feeds ('site' and 'staff')."""
    return batch_rows(site_feed, "site").unionByName(batch_rows(staff_feed, "staff"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    entries = f"{root.rstrip('/')}/entries"
    if not pub.path_exists(spark, entries):
        return None
    latest = F.max_by(F.struct(*LEDGER_COLUMNS), F.struct("last_received_at", "rows", "lines"))
    return (spark.read.parquet(entries).groupBy("feed", "batch_id").agg(latest.alias("entry"))
            .select("entry.*"))


def unrecorded(current: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Ledger rows of batches that ``ledger`` lacks or has with other lines, rows or last receipt."""
    if ledger is None:
        return current
    return current.join(ledger, on=["feed", "batch_id", "lines", "rows", "last_received_at"],
                        how="left_anti").select(*LEDGER_COLUMNS)


def update_ledger(spark: SparkSession, root: str, site_feed: DataFrame,
                  staff_feed: DataFrame) -> DataFrame:
    """Record new and changed batches in the ledger at ``root``; return the whole ledger."""
    computed = feed_batch_ledger(site_feed, staff_feed)
    existing = read_ledger(spark, root)
    new = unrecorded(computed, existing)
    if existing is not None and new.limit(1).count() == 0:
        return existing  # every batch is already recorded: nothing to write
    staging = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    new.write.mode("error").parquet(staging)
    written = spark.read.parquet(staging)
    # Name of the entry set: an order-independent hash of its batches (one value).
    summary = written.agg(F.count(F.lit(1)).alias("n"),
                          F.bit_xor(F.xxhash64("feed", "batch_id", "rows", "last_received_at")).alias("h")).first()
    if summary["n"] > 0:
        entry = f"{summary['n']}-{summary['h'] & 0xFFFFFFFFFFFFFFFF:016x}"
        pub.commit_folder(spark, staging, f"{root.rstrip('/')}/entries/set={entry}")
    return read_ledger(spark, root)


def pending_rows(feed: DataFrame, ledger: DataFrame | None, feed_name: str) -> DataFrame:
    """Rows of ``feed`` whose batch is not yet recorded in the ledger."""
    if ledger is None:
        return feed
    done = ledger.where(F.col("feed") == feed_name).select("batch_id")
    return feed.join(done, on="batch_id", how="left_anti")


FEED_BATCH_LEDGER_SQL = """
SELECT feed, batch_id, strptime(substr(batch_id, 2, 8), '%Y%m%d')::DATE AS batch_date,
       lines, rows, rows - lines AS repeated_rows, first_received_at, last_received_at,
       first_received_at >= strptime(substr(batch_id, 2, 8), '%Y%m%d') + INTERVAL 2 DAY AS late
FROM (SELECT 'site' AS feed, batch_id, count(DISTINCT line_no) AS lines, count(*) AS rows,
             min(received_at) AS first_received_at, max(received_at) AS last_received_at
      FROM site_feed GROUP BY batch_id
      UNION ALL
      SELECT 'staff', batch_id, count(DISTINCT line_no), count(*), min(received_at),
             max(received_at)
      FROM staff_feed GROUP BY batch_id)
"""
