"""Running staff counts per named site, maintained from the staff feed read as a stream.

Pipeline (Structured Streaming):

1. file stream of staff feed Parquet files, at most 16 files per micro-batch by default;
2. trim, keep lines with a staff number and a usable site name;
3. ``dropDuplicates(batch_id, line_no)`` — a line read twice counts once. Nothing is dropped for
   lateness (no watermark): the de-duplication state keeps every line key, in the RocksDB state
   store under the checkpoint location;
4. stateful count per (site_name, staff_no) in update mode: lines and latest receipt;
5. ``foreachBatch`` writes each micro-batch's changed pairs to a staging folder and moves it to
   ``changes/epoch=<id>`` in one rename; a replayed epoch that is already there is skipped, so
   with the checkpoint every epoch lands exactly once.

The current result per site is read from the change log: the latest row of every pair, summed
per site. Every so many epochs the latest rows are written together, and older changes are not read
again (they stay on disk; how long to keep them is an operations decision). Restarting the query resumes from the checkpoint without counting anything twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from ..functions.text import is_missing_token, uni_trim
from ..plans.sql_text import trim_sql
from ..schemas import STAFF_FEED
from ..sinks import publish


def clean_stream(stream: DataFrame) -> DataFrame:
    site = uni_trim("site_name")
    number = uni_trim("staff_no")
    return (stream.select("batch_id", "line_no", "received_at",
                          number.alias("staff_no"), site.alias("site_name"))
            .where((F.col("staff_no") != "") & (F.col("site_name") != "")
                   & ~is_missing_token("site_name")))


def compacted(spark: SparkSession, work_dir: str) -> tuple[int, DataFrame | None]:
    """Last epoch that the newest compacted state covers, and that state; -1 and None before the first one."""
    version = publish.current_version(spark, work_dir, "compacted")
    if version is None:
        return -1, None
    return int(version.split("-")[0]), spark.read.parquet(publish.version_path(work_dir, "compacted", version))


def latest_pairs(spark: SparkSession, work_dir: str) -> DataFrame:
    """Newest row of every (site_name, staff_no), from the compacted state and the changes since."""
    covered, state = compacted(spark, work_dir)
    changes = spark.read.parquet(f"{work_dir.rstrip('/')}/changes").where(F.col("epoch") > covered).withColumn(
        "epoch", F.col("epoch").cast("bigint"))
    rows = changes if state is None else changes.unionByName(state)
    return rows.groupBy("site_name", "staff_no").agg(
        F.max_by(F.struct("lines", "last_received_at", "epoch"), "epoch").alias("v")).select("site_name", "staff_no", "v.*")


def compact_changes(spark: SparkSession, work_dir: str, epoch: int) -> None:
    """Write the newest rows of all pairs up to ``epoch``, the last one in the change log, as one state."""
    if compacted(spark, work_dir)[0] < epoch:
        # A run that stopped half-way leaves its own version behind, so every attempt has a new one.
        publish.publish(latest_pairs(spark, work_dir), work_dir, "compacted", f"{epoch:012d}-{uuid.uuid4().hex[:8]}")


def pair_counts(stream: DataFrame) -> DataFrame:
    """Stateful (site_name, staff_no) → distinct lines and latest receipt."""
    lines = clean_stream(stream).dropDuplicates(["batch_id", "line_no"])
    return lines.groupBy("site_name", "staff_no").agg(
        F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("last_received_at"))


def start_site_counts(spark: SparkSession, source_dir: str, file_glob: str, work_dir: str,
                      max_files_per_trigger: int = 16,
                      interval: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Start the counting stream over the staff feed files of ``source_dir``.

    With ``interval`` (e.g. '1 minute') it keeps watching the folder; without, it processes the
    files available now and stops. Either way it resumes from its checkpoint under ``work_dir``.
    The change log is compacted after every ``compact_every`` epochs.
    """
    stream = (spark.readStream.schema(STAFF_FEED)
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))
    changes = f"{work_dir.rstrip('/')}/changes"

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        final = f"{changes}/epoch={epoch_id}"
        if not publish.path_exists(spark, final):  # else a replayed epoch that was already committed
            staging = f"{work_dir.rstrip('/')}/_staging/epoch={epoch_id}-{uuid.uuid4().hex}"
            batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.parquet(staging)
            publish.commit_folder(spark, staging, final)
        if (epoch_id + 1) % compact_every == 0:
            compact_changes(spark, work_dir, epoch_id)

    writer = (pair_counts(stream).writeStream.outputMode("update")
              .foreachBatch(write_epoch)
              .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint"))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start()


def run_site_counts(spark: SparkSession, source_dir: str, file_glob: str, work_dir: str,
                    max_files_per_trigger: int = 16, compact_every: int = 50) -> None:
    """Process every staff feed file available now, then stop (restartable)."""
    start_site_counts(spark, source_dir, file_glob, work_dir, max_files_per_trigger,
                      compact_every=compact_every).awaitTermination()


def site_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current per-site result from the change log: site_name, lines, staff_numbers,
    last_received_at."""
    return latest_pairs(spark, work_dir).groupBy("site_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("staff_numbers"),
        F.max("last_received_at").alias("last_received_at"))


STAFF_FEED_STREAM_SITE_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT batch_id, line_no, received_at,
                  {trim_sql('staff_no')} AS staff_no, {trim_sql('site_name')} AS site_name
           FROM staff_feed)
SELECT site_name, count(*) AS lines, count(DISTINCT staff_no) AS staff_numbers,
       max(received_at) AS last_received_at
FROM t WHERE staff_no <> '' AND site_name <> '' AND site_name <> 'nan'
GROUP BY site_name
"""
