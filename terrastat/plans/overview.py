"""Dashboard headline figures and the most common site types, areas, corps, grades and jobs.

Each table is scanned once: every conditional count of a table is a ``count_if`` inside one
aggregate, and the per-table one-row aggregates are combined with a cross join of 1-row frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes, metrics, text
from ..operators.joins import child_counts
from ..operators.ranking import top_k
from ..tables import Register
from . import sql_text as q


def site_figures(sites: DataFrame, narrow_community: bool = False) -> DataFrame:
    """One row: total_sites, public_sites, private_sites, community_sites."""
    return sites.agg(
        F.count(F.lit(1)).alias("total_sites"),
        F.count_if(text.is_public()).alias("public_sites"),
        F.count_if(text.is_private()).alias("private_sites"),
        F.count_if(text.is_community(narrow=narrow_community)).alias("community_sites"),
    )


def staff_figures(staff: DataFrame) -> DataFrame:
    """One row: total_staff, male_staff, female_staff, assigned_staff (site or any service)."""
    return staff.agg(
        F.count(F.lit(1)).alias("total_staff"),
        F.count_if(codes.is_male()).alias("male_staff"),
        F.count_if(codes.is_female()).alias("female_staff"),
        F.count_if(codes.is_assigned_loose()).alias("assigned_staff"),
    )


def area_figures(areas: DataFrame) -> DataFrame:
    return areas.agg(F.count(F.lit(1)).alias("total_areas"))


def overview_stats(reg: Register) -> DataFrame:
    """Dashboard headline: totals, status classes, gender, assigned/unassigned, staff per site."""
    row = (site_figures(reg.sites).crossJoin(staff_figures(reg.staff))
           .crossJoin(area_figures(reg.areas)))
    return row.select(
        "total_sites", "total_staff", "total_areas", "public_sites", "private_sites",
        "community_sites", "male_staff", "female_staff", "assigned_staff",
        (F.col("total_staff") - F.col("assigned_staff")).alias("unassigned_staff"),
        metrics.ratio_or_zero("total_staff", "total_sites").alias("staff_per_site"),
    )


OVERVIEW_STATS_SQL = f"""
WITH s AS (SELECT count(*) AS total_sites, {q.N_PUBLIC} AS public_sites,
                  {q.N_PRIVATE} AS private_sites, {q.N_COMMUNITY} AS community_sites
           FROM sites),
     p AS (SELECT count(*) AS total_staff, {q.N_MALE} AS male_staff,
                  {q.N_FEMALE} AS female_staff,
                  count(CASE WHEN site_id IS NOT NULL OR service IS NOT NULL THEN 1 END)
                    AS assigned_staff
           FROM staff),
     a AS (SELECT count(*) AS total_areas FROM areas)
SELECT total_sites, total_staff, total_areas, public_sites, private_sites, community_sites,
       male_staff, female_staff, assigned_staff, total_staff - assigned_staff AS unassigned_staff,
       coalesce({q.ratio_sql('total_staff', 'total_sites')}, 0.0) AS staff_per_site
FROM s, p, a
"""


def overview_grades(reg: Register) -> DataFrame:
    """Indicator rates of the headline figures and their grade labels."""
    s = overview_stats(reg)
    classes = F.col("public_sites") + F.col("private_sites") + F.col("community_sites")
    raw_ratio = F.try_divide(F.col("total_staff").cast("double"),
                             F.col("total_sites").cast("double"))
    fem = metrics.rate("female_staff", "total_staff")
    return s.select(
        "staff_per_site",
        metrics.ratio_grade("staff_per_site").alias("ratio_grade"),
        metrics.kpi_ratio_grade(raw_ratio).alias("kpi_ratio_grade"),
        fem.alias("feminisation_rate"),
        metrics.feminisation_grade(fem).alias("feminisation_grade"),
        metrics.rate("assigned_staff", "total_staff").alias("assignment_rate"),
        metrics.rate("male_staff", "total_staff").alias("male_share"),
        metrics.rate("female_staff", "total_staff").alias("female_share"),
        metrics.rate("public_sites", classes).alias("public_share"),
        metrics.rate("private_sites", classes).alias("private_share"),
        metrics.rate("community_sites", classes).alias("community_share"),
    )


OVERVIEW_GRADES_SQL = f"""
WITH o AS ({OVERVIEW_STATS_SQL}),
     r AS (SELECT *, {q.rate_sql('female_staff', 'total_staff')} AS fem,
                  public_sites + private_sites + community_sites AS classes,
                  total_staff::DOUBLE / nullif(total_sites, 0) AS raw_ratio FROM o)
SELECT staff_per_site,
       CASE WHEN staff_per_site >= 3.5 THEN 'Excellent' WHEN staff_per_site >= 2.5 THEN 'Bon'
            ELSE 'À améliorer' END AS ratio_grade,
       CASE WHEN raw_ratio IS NULL THEN NULL WHEN raw_ratio >= 4.0 THEN 'Optimal'
            WHEN raw_ratio >= 3.0 THEN 'Bon' ELSE 'Insuffisant' END AS kpi_ratio_grade,
       fem AS feminisation_rate,
       CASE WHEN fem >= 45 AND fem <= 55 THEN 'Parité' WHEN fem >= 35 THEN 'Équilibré'
            ELSE 'Déséquilibré' END AS feminisation_grade,
       {q.rate_sql('assigned_staff', 'total_staff')} AS assignment_rate,
       {q.rate_sql('male_staff', 'total_staff')} AS male_share,
       {q.rate_sql('female_staff', 'total_staff')} AS female_share,
       {q.rate_sql('public_sites', 'classes')} AS public_share,
       {q.rate_sql('private_sites', 'classes')} AS private_share,
       {q.rate_sql('community_sites', 'classes')} AS community_share
FROM r
"""


def sites_by_type(reg: Register) -> DataFrame:
    """Sites per site_type (NULL and '' are separate groups), most frequent first."""
    return (reg.sites.groupBy("site_type").agg(F.count(F.lit(1)).alias("sites"))
            .orderBy(F.desc("sites"), F.asc_nulls_first("site_type")))


SITES_BY_TYPE_SQL = """
SELECT site_type, count(*) AS sites FROM sites GROUP BY site_type
ORDER BY sites DESC, site_type ASC NULLS FIRST
"""


def area_site_totals(reg: Register) -> DataFrame:
    """Areas with ``sites`` = number of sites carrying their area_id (0 when none)."""
    counts = child_counts(reg.sites, "area_id", "sites")
    return reg.areas.join(counts, on="area_id", how="left").withColumn(
        "sites", F.coalesce(F.col("sites"), F.lit(0).cast("bigint")))


def top_areas_by_sites(reg: Register, k: int = 10) -> DataFrame:
    """The ``k`` areas with the most sites (areas without sites left out)."""
    areas = area_site_totals(reg).where(F.col("sites") > 0).select("area_id", "area_name", "sites")
    return top_k(areas, [F.desc("sites"), F.asc("area_name"), F.asc("area_id")], k)


TOP_AREAS_BY_SITES_SQL = """
SELECT a.area_id, a.area_name, count(*) AS sites
FROM areas a JOIN sites s ON s.area_id = a.area_id
GROUP BY a.area_id, a.area_name
ORDER BY sites DESC, area_name, area_id LIMIT 10
"""


def _top_values(staff: DataFrame, column: str, k: int) -> DataFrame:
    rows = staff.where(text.non_blank(column))
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("staff"))
    return top_k(counts, [F.desc("staff"), F.asc(column)], k)


def staff_by_corps_top8(reg: Register, k: int = 8) -> DataFrame:
    return _top_values(reg.staff, "corps", k)


def staff_by_grade_top10(reg: Register, k: int = 10) -> DataFrame:
    return _top_values(reg.staff, "grade", k)


def staff_by_job_top8(reg: Register, k: int = 8) -> DataFrame:
    return _top_values(reg.staff, "job", k)


def _top_values_sql(column: str, k: int) -> str:
    return (f"SELECT {column}, count(*) AS staff FROM staff "
            f"WHERE {column} IS NOT NULL AND {column} <> '' GROUP BY {column} "
            f"ORDER BY staff DESC, {column} LIMIT {k}")


STAFF_BY_CORPS_TOP8_SQL = _top_values_sql("corps", 8)
STAFF_BY_GRADE_TOP10_SQL = _top_values_sql("grade", 10)
STAFF_BY_JOB_TOP8_SQL = _top_values_sql("job", 8)
