"""The staff directory, cut into pages that open one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import sequential_ids
from ..sinks.publish import publish, read_published

TABLE = "staff_directory"
#: Bytes of a row group: small, so that a page is found in a small part of a file.
ROW_GROUP = 4 << 20


def write_directory(staff: DataFrame, root: str, version: str, per_page: int = 50) -> DataFrame:
    """Publish all staff in name order with their ``page``, and return the index of the pages.

    Rows lie in the order of their pages, so whoever asks for a page reads the few row groups that can hold it. The
    index has one row per page: how many people are on it, and who comes first and last.
    """
    order = ["last_name", "first_name", "staff_id"]
    numbered = sequential_ids(staff, order, "__place")
    pages = numbered.withColumn("page", F.expr(f"(__place - 1) div {int(per_page)} + 1")).drop("__place")
    publish(pages, root, TABLE, version, {"parquet.block.size": str(ROW_GROUP)})
    entry = F.struct(*order)
    name = lambda end: F.concat_ws(" ", f"{end}.last_name", f"{end}.first_name")
    return (read_published(staff.sparkSession, root, TABLE).groupBy("page")
            .agg(F.count(F.lit(1)).cast("int").alias("staff"), F.min(entry).alias("first"), F.max(entry).alias("last"))
            .select("page", "staff", F.col("first.staff_id").alias("first_staff_id"), F.col("last.staff_id").alias("last_staff_id"),
                    name("first").alias("opens_with"), name("last").alias("closes_with")))


def read_page(spark: SparkSession, root: str, page: int) -> DataFrame:
    """The people on one page, with all staff columns, in order."""
    return read_published(spark, root, TABLE).where(F.col("page") == page).drop("page").orderBy("last_name", "first_name", "staff_id")


STAFF_DIRECTORY_PAGES_SQL = """
WITH placed AS (SELECT *, (row_number() OVER (ORDER BY last_name, first_name, staff_id) - 1) // 50 + 1 AS page FROM staff)
SELECT page, count(*)::INTEGER AS staff, arg_min(staff_id, (last_name, first_name, staff_id)) AS first_staff_id,
       arg_max(staff_id, (last_name, first_name, staff_id)) AS last_staff_id,
       arg_min(last_name || ' ' || first_name, (last_name, first_name, staff_id)) AS opens_with,
       arg_max(last_name || ' ' || first_name, (last_name, first_name, staff_id)) AS closes_with
FROM placed GROUP BY page
"""
