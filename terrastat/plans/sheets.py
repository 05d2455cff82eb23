"""Printable sheets of sites: what is known about each, default texts for the rest, and its staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import default_text, format_percent
from ..operators.joins import with_area
from ..tables import Register
from . import sql_text as q
from .sites import site_staff_stats

# Printed where a value is missing; the word for some fields is feminine.
MISSING, MISSING_FEMININE = "Non défini", "Non définie"


def site_sheets(reg: Register) -> DataFrame:
    """One sheet per site: its details, number of staff by sex and their shares, number of corps."""
    placed = (F.coalesce(F.col("coord_x"), F.lit(0.0)) != 0) & (F.coalesce(F.col("coord_y"), F.lit(0.0)) != 0)
    default = {c: MISSING for c in ("site_name", "code", "site_type", "status", "district", "director", "contact_1", "director_email")}
    default["area_name"] = MISSING_FEMININE
    text = lambda c: (default_text(c, default[c]) if c in default else F.nullif(F.col(c), F.lit(""))).alias(c)
    sites = with_area(reg.sites, reg.areas, "area_name", "district").select(
        "site_id", *map(text, ["site_name", "code", "site_type", "status", "area_name", "district", "address", "director",
                               "contact_1", "contact_2", "director_email"]),
        F.when(placed, F.col("coord_y")).alias("latitude"), F.when(placed, F.col("coord_x")).alias("longitude"))
    figures = site_staff_stats(reg).select("site_id", "total", "men", "women", "corps")
    return sites.join(figures, "site_id").select(
        "*", format_percent("men", "total").alias("men_share"), format_percent("women", "total").alias("women_share"))


def sheet_staff(staff: DataFrame) -> DataFrame:
    """The staff lists of all sheets, with default texts."""
    return staff.where("site_id IS NOT NULL").select(
        "site_id", "staff_id", "last_name", "first_name", "gender", default_text("corps", MISSING).alias("corps"),
        default_text("grade", MISSING).alias("grade"), default_text("job", MISSING_FEMININE).alias("job"),
        default_text("contact", MISSING).alias("contact"))


def _share(part: str) -> str:
    """Tenths of a percent in whole numbers, halves up."""
    tenths = f"((2000 * {part} + total) // (2 * total))"
    return f"CASE WHEN total = 0 THEN '0%' ELSE {tenths} // 10 || '.' || {tenths} % 10 || '%' END"


SITE_SHEETS_SQL = f"""
WITH own AS (SELECT site_id, count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women, count(DISTINCT corps) AS corps
             FROM staff GROUP BY site_id),
     figures AS (SELECT s.site_id, coalesce(total, 0) AS total, coalesce(men, 0) AS men, coalesce(women, 0) AS women,
                        coalesce(corps, 0) AS corps FROM sites s LEFT JOIN own o ON o.site_id = s.site_id)
SELECT s.site_id, {", ".join(f"coalesce(nullif({c}, ''), '{MISSING}') AS {c}" for c in ("site_name", "code", "site_type", "status"))},
       coalesce(nullif(a.area_name, ''), '{MISSING_FEMININE}') AS area_name, coalesce(nullif(a.district, ''), '{MISSING}') AS district,
       nullif(address, '') AS address, coalesce(nullif(director, ''), '{MISSING}') AS director,
       coalesce(nullif(contact_1, ''), '{MISSING}') AS contact_1, nullif(contact_2, '') AS contact_2,
       coalesce(nullif(director_email, ''), '{MISSING}') AS director_email,
       CASE WHEN coord_x <> 0 AND coord_y <> 0 THEN coord_y END AS latitude,
       CASE WHEN coord_x <> 0 AND coord_y <> 0 THEN coord_x END AS longitude,
       total, men, women, corps, {_share("men")} AS men_share, {_share("women")} AS women_share
FROM sites s JOIN figures USING (site_id) LEFT JOIN areas a ON a.area_id = s.area_id
"""
