"""Approximate profiles for very large registers: mergeable sketches, partially aggregated.

* ``approx_distinct_profile``: HyperLogLog++ distinct counts per district (relative standard
  deviation 2 %: a 5 % error is 2.5 standard deviations away, so about 99 % of estimates are
  within 5 %; halving the deviation quadruples the sketch and its cost).
* ``seniority_quantiles``: Greenwald–Khanna quantile summaries per corps (accuracy 10 000, rank
  error about 0.01 %).

Both keep a fixed-size sketch per group and merge sketches map-side, so a district or corps
holding a third of all staff costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import metrics, text
from ..tables import Register

DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10000


def approx_distinct_profile(reg: Register, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per district of staff whose site lies in an area: exact staff rows and distinct
    estimates of sites, corps, staff numbers and last names."""
    site_district = reg.sites.select("site_id", "area_id").join(
        reg.areas.select("area_id", "district"), on="area_id").select("site_id", "district")
    staff = reg.staff.select("site_id", "corps", "staff_no", "last_name").join(
        site_district, on="site_id")
    return staff.groupBy("district").agg(
        F.count(F.lit(1)).alias("staff"),
        F.approx_count_distinct("site_id", rsd).alias("sites"),
        F.approx_count_distinct("corps", rsd).alias("corps"),
        F.approx_count_distinct("staff_no", rsd).alias("staff_numbers"),
        F.approx_count_distinct("last_name", rsd).alias("last_names"))


# The exact figures the estimates approximate.
APPROX_DISTINCT_PROFILE_EXACT_SQL = """
SELECT a.district, count(*) AS staff, count(DISTINCT p.site_id) AS sites,
       count(DISTINCT p.corps) AS corps, count(DISTINCT p.staff_no) AS staff_numbers,
       count(DISTINCT p.last_name) AS last_names
FROM staff p JOIN sites s ON p.site_id = s.site_id JOIN areas a ON s.area_id = a.area_id
GROUP BY a.district
"""


def seniority_quantiles(reg: Register, as_of_year: int = 2024,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-blank corps: staff with a four-digit entry year, and approximate q25, median,
    q75 of seniority (as_of_year − year)."""
    year = metrics.strict_year("entry_date")
    rows = reg.staff.where(text.non_blank("corps") & year.isNotNull()).select(
        "corps", (F.lit(as_of_year) - year).cast("double").alias("seniority"))
    q = F.percentile_approx("seniority", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("corps").agg(F.count(F.lit(1)).alias("staff"), q.alias("q"))
            .select("corps", "staff", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q75")))
