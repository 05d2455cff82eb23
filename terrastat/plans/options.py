"""Selection-menu options: distinct values of filter columns and id/name lists.

Several columns are turned into (field, value) rows in one pass (``stack``), and the distinct
is a single partially-aggregated shuffle instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..tables import Register


def field_values(df: DataFrame, fields: list[str], non_blank: bool) -> DataFrame:
    """Distinct (field, value) pairs of ``fields``; NULL always dropped, '' unless allowed."""
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    stacked = df.select(*fields).selectExpr(f"stack({len(fields)}, {pairs}) AS (field, value)")
    keep = text.non_blank("value") if non_blank else F.col("value").isNotNull()
    return stacked.where(keep).distinct().orderBy("field", "value")


def options_site(reg: Register) -> DataFrame:
    return field_values(reg.sites, ["site_type", "status"], non_blank=False)


OPTIONS_SITE_SQL = """
SELECT field, value FROM (
  SELECT DISTINCT 'site_type' AS field, site_type AS value FROM sites WHERE site_type IS NOT NULL
  UNION SELECT DISTINCT 'status', status FROM sites WHERE status IS NOT NULL)
ORDER BY field, value
"""


def options_staff(reg: Register) -> DataFrame:
    return field_values(reg.staff, ["corps", "grade", "job", "gender"], non_blank=True)


OPTIONS_STAFF_SQL = """
SELECT field, value FROM (
  SELECT 'corps' AS field, corps AS value FROM staff WHERE corps <> ''
  UNION SELECT 'grade', grade FROM staff WHERE grade <> ''
  UNION SELECT 'job', job FROM staff WHERE job <> ''
  UNION SELECT 'gender', gender FROM staff WHERE gender <> '')
ORDER BY field, value
"""


def options_staff_notnull(reg: Register) -> DataFrame:
    return field_values(reg.staff, ["corps", "grade", "job"], non_blank=False)


OPTIONS_STAFF_NOTNULL_SQL = """
SELECT field, value FROM (
  SELECT 'corps' AS field, corps AS value FROM staff WHERE corps IS NOT NULL
  UNION SELECT 'grade', grade FROM staff WHERE grade IS NOT NULL
  UNION SELECT 'job', job FROM staff WHERE job IS NOT NULL)
ORDER BY field, value
"""


def options_area_site_names(reg: Register) -> DataFrame:
    """(kind, id, name) rows for areas and sites, ordered by kind, name, id."""
    areas = reg.areas.select(F.lit("area").alias("kind"), F.col("area_id").alias("id"),
                             F.col("area_name").alias("name"))
    sites = reg.sites.select(F.lit("site").alias("kind"), F.col("site_id").alias("id"),
                             F.col("site_name").alias("name"))
    return areas.unionByName(sites).orderBy("kind", "name", "id")


OPTIONS_AREA_SITE_NAMES_SQL = """
SELECT * FROM (SELECT 'area' AS kind, area_id AS id, area_name AS name FROM areas
               UNION ALL SELECT 'site', site_id, site_name FROM sites)
ORDER BY kind, name, id
"""
