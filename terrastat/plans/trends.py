"""How the register grows: head counts by year, and indicators against their targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes, metrics
from ..tables import Register


def headcount_by_year(reg: Register) -> DataFrame:
    """Sites opened and staff joined in each year, with the totals up to then.

    Years run from the earliest to the latest one in either table, without gaps. A site opens in the year
    of ``opened_on`` or else ``founded_on``. Rows without a year count nowhere.
    """
    def per_year(df: DataFrame, year: Column, name: str) -> DataFrame:
        return df.groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias(name)).where("year IS NOT NULL")

    opened = per_year(reg.sites, F.coalesce(metrics.strict_year("opened_on"), metrics.strict_year("founded_on")),
                      "sites_opened")
    joined = per_year(reg.staff, metrics.strict_year("entry_date"), "staff_joined")
    events = opened.unionByName(joined, allowMissingColumns=True).groupBy("year").agg(
        F.sum("sites_opened").alias("sites_opened"), F.sum("staff_joined").alias("staff_joined"))
    years = (events.agg(F.min("year").alias("low"), F.max("year").alias("high")).where("low IS NOT NULL")
             .select(F.explode(F.sequence("low", "high")).alias("year")))
    # A year has four digits, so the running totals go over 10,000 rows at most.
    so_far = Window.orderBy("year")
    return (years.join(events, "year", "left").na.fill(0, ["sites_opened", "staff_joined"])
            .select("year", "sites_opened", F.sum("sites_opened").over(so_far).alias("sites_total"),
                    "staff_joined", F.sum("staff_joined").over(so_far).alias("staff_total"))
            .withColumn("staff_per_site", metrics.ratio("staff_total", "sites_total")))


HEADCOUNT_BY_YEAR_SQL = """
WITH s AS (SELECT coalesce(CASE WHEN regexp_full_match(left(opened_on, 4), '[0-9]{4}') THEN left(opened_on, 4) END,
                           CASE WHEN regexp_full_match(left(founded_on, 4), '[0-9]{4}') THEN left(founded_on, 4) END
                          )::INT AS year FROM sites),
     p AS (SELECT CASE WHEN regexp_full_match(left(entry_date, 4), '[0-9]{4}') THEN left(entry_date, 4) END::INT AS year
           FROM staff),
     bounds AS (SELECT min(year) AS low, max(year) AS high FROM (SELECT year FROM s UNION ALL SELECT year FROM p)),
     years AS (SELECT unnest(range(low, high + 1))::INT AS year FROM bounds WHERE low IS NOT NULL),
     counted AS (SELECT year, (SELECT count(*) FROM s WHERE s.year = years.year) AS sites_opened,
                        (SELECT count(*) FROM s WHERE s.year <= years.year) AS sites_total,
                        (SELECT count(*) FROM p WHERE p.year = years.year) AS staff_joined,
                        (SELECT count(*) FROM p WHERE p.year <= years.year) AS staff_total FROM years)
SELECT *, round(staff_total::DOUBLE / nullif(sites_total, 0), 1) AS staff_per_site FROM counted ORDER BY year
"""

#: Indicator, whether it is a percentage, its value in 2023, its target, and the two counts it divides.
INDICATORS = [
    ("Ratio Personnel/Établissement", False, 3.7, 4.0, "staff", "sites"),
    ("Taux de Géolocalisation (%)", True, 95.9, 100.0, "located", "sites"),
    ("Taux d'Affectation (%)", True, 54.7, 85.0, "assigned", "staff"),
    ("Couverture Communale (%)", True, 94.1, 100.0, "covered", "areas"),
]


def kpi_targets(reg: Register) -> DataFrame:
    """Four indicators with their change since 2023, the way left to their targets, and texts for print."""
    site_areas = reg.sites.select("area_id").where("area_id IS NOT NULL").distinct()
    counts = (reg.sites.agg(F.count(F.lit(1)).alias("sites"), F.count("coord_x").alias("located"))
              .crossJoin(reg.staff.agg(F.count(F.lit(1)).alias("staff"),
                                       F.count_if(codes.is_assigned_loose()).alias("assigned")))
              .crossJoin(reg.areas.agg(F.count(F.lit(1)).alias("areas")))
              .crossJoin(reg.areas.join(site_areas, "area_id", "left_semi").agg(F.count(F.lit(1)).alias("covered"))))

    def row(name: str, percent: bool, before: float, target: float, part: str, whole: str) -> Column:
        value = (metrics.rate if percent else metrics.ratio)(part, whole)
        return F.struct(
            F.lit(name).alias("indicator"), value.alias("value"),
            F.concat(F.when(value.isNull(), "0").otherwise(F.format_string("%.1f", value)),
                     F.lit("%" if percent else "")).alias("value_text"),
            F.concat_ws("/", metrics.format_thousands(part), metrics.format_thousands(whole)).alias("basis_text"),
            F.lit(before).alias("value_2023"), F.round(value - before, 1).alias("change"),
            F.lit(target).alias("target"), F.round(target - value, 1).alias("gap"))

    return counts.select(F.inline(F.array(*(row(*i) for i in INDICATORS))))
