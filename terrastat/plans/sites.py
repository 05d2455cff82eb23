"""Site reports: status and completeness profiles, per-type and per-area analyses, listings,
searches, map positions, detail records and staff rosters.

Staff are always pre-aggregated per site before they meet sites, so a site is never repeated per
staff member and the hot central site is collapsed map-side. Paged listings cut the page from the
sites first and attach staff counts only for the page's rows (at most ``per_page`` ids, a bounded
broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes, metrics, text
from ..operators.joins import child_counts, staff_per_site, with_area, with_child_counts
from ..operators.paging import page_info, page_of
from ..schemas import SITE, STAFF, columns
from ..tables import Register
from . import sql_text as q
from .reports import area_rollup


def _zero():
    return F.lit(0).cast("bigint")


def site_type_stats(reg: Register, site_type: str = "moyen_second") -> DataFrame:
    """For one site type (exact): total, public, private and geolocated sites."""
    rows = reg.sites.where(F.col("site_type") == F.lit(site_type))
    return rows.agg(
        F.lit(site_type).alias("site_type"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(text.is_public()).alias("public"),
        F.count_if(text.is_private()).alias("private"),
        F.count_if(F.col("coord_x").isNotNull()).alias("geolocated"),
    )


SITE_TYPE_STATS_SQL = f"""
SELECT 'moyen_second' AS site_type, count(*) AS total, {q.N_PUBLIC} AS public,
       {q.N_PRIVATE} AS private, {q.N_GEO} AS geolocated
FROM sites WHERE site_type = 'moyen_second'
"""


def site_stats(reg: Register) -> DataFrame:
    """Site page summary with the narrow community class and completeness counts."""
    s = reg.sites.agg(
        F.count(F.lit(1)).alias("total_sites"),
        F.count_if(text.is_public()).alias("public_sites"),
        F.count_if(text.is_private()).alias("private_sites"),
        F.count_if(text.is_community(narrow=True)).alias("community_sites"),
        F.count_if(F.col("coord_x").isNotNull()).alias("geolocated"),
        F.count_if(text.non_blank("director")).alias("with_director"),
        F.count_if(text.non_blank("contact_1")).alias("with_contact"),
    )
    a = reg.areas.agg(F.count(F.lit(1)).alias("total_areas"))
    return s.crossJoin(a).select("total_sites", "total_areas", "public_sites", "private_sites",
                                 "community_sites", "geolocated", "with_director",
                                 "with_contact")


SITE_STATS_SQL = f"""
SELECT count(*) AS total_sites, (SELECT count(*) FROM areas) AS total_areas,
       {q.N_PUBLIC} AS public_sites, {q.N_PRIVATE} AS private_sites,
       {q.N_COMMUNITY_NARROW} AS community_sites,
       {q.N_GEO} AS geolocated,
       count(CASE WHEN director IS NOT NULL AND director <> '' THEN 1 END) AS with_director,
       count(CASE WHEN contact_1 IS NOT NULL AND contact_1 <> '' THEN 1 END) AS with_contact
FROM sites
"""


def site_type_profile(reg: Register) -> DataFrame:
    """Per site type (NULL and '' are groups): sites, public, private."""
    return (reg.sites.groupBy("site_type")
            .agg(F.count(F.lit(1)).alias("sites"), F.count_if(text.is_public()).alias("public"),
                 F.count_if(text.is_private()).alias("private"))
            .orderBy(F.desc("sites"), F.asc_nulls_first("site_type")))


SITE_TYPE_PROFILE_SQL = f"""
SELECT site_type, count(*) AS sites, {q.N_PUBLIC} AS public,
       {q.N_PRIVATE} AS private
FROM sites GROUP BY site_type ORDER BY sites DESC, site_type ASC NULLS FIRST
"""


def site_completeness(reg: Register) -> DataFrame:
    """How complete site records are, as counts and rates."""
    counts = reg.sites.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("coord_x").isNotNull()).alias("with_coordinates"),
        F.count_if(text.non_blank("director")).alias("with_director"),
        F.count_if(text.non_blank("contact_1")).alias("with_contact"),
        F.count_if(text.non_blank("director_email")).alias("with_email"),
    )
    return counts.select(
        "*",
        metrics.rate("with_coordinates", "total").alias("coordinates_rate"),
        metrics.rate("with_director", "total").alias("director_rate"),
        metrics.rate("with_contact", "total").alias("contact_rate"),
        metrics.rate("with_email", "total").alias("email_rate"),
    )


SITE_COMPLETENESS_SQL = f"""
WITH c AS (SELECT count(*) AS total, {q.N_GEO} AS with_coordinates,
                  {q.count_where("director IS NOT NULL AND director <> ''")} AS with_director,
                  {q.count_where("contact_1 IS NOT NULL AND contact_1 <> ''")} AS with_contact,
                  {q.count_where("director_email IS NOT NULL AND director_email <> ''")}
                    AS with_email
           FROM sites)
SELECT *, {q.rate_sql('with_coordinates', 'total')} AS coordinates_rate,
       {q.rate_sql('with_director', 'total')} AS director_rate,
       {q.rate_sql('with_contact', 'total')} AS contact_rate,
       {q.rate_sql('with_email', 'total')} AS email_rate
FROM c
"""


def site_type_analysis(reg: Register) -> DataFrame:
    """Per non-NULL site type: totals, three status classes, mean staff, geolocated share."""
    sites = staff_per_site(reg.sites.where(F.col("site_type").isNotNull()), reg.staff)
    return (sites.groupBy("site_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(text.is_public()).alias("public"),
        F.count_if(text.is_private()).alias("private"),
        F.count_if(text.is_community()).alias("community"),
        F.avg("n").alias("mean_staff"),
        F.count_if(F.col("coord_x").isNotNull()).alias("geolocated"))
        .withColumn("geolocated_rate", metrics.rate("geolocated", "total")))


SITE_TYPE_ANALYSIS_SQL = f"""
WITH {q.SITE_N}
SELECT site_type, count(*) AS total, {q.N_PUBLIC} AS public,
       {q.N_PRIVATE} AS private, {q.N_COMMUNITY} AS community,
       avg(n) AS mean_staff, {q.N_GEO} AS geolocated,
       {q.rate_sql(q.N_GEO, 'count(*)')} AS geolocated_rate
FROM site_n WHERE site_type IS NOT NULL GROUP BY site_type
"""


def area_analysis_asis(reg: Register) -> DataFrame:
    """Per area, sites counted once per staff member as the published figures do."""
    r = area_rollup(reg)
    return (r.select("area_id", "area_name", "district", "site_rows", "site_types", "staff",
                     metrics.ratio("staff", "site_rows").alias("ratio"))
            .orderBy(F.desc("site_rows"), "area_name", "area_id"))


AREA_ANALYSIS_ASIS_SQL = f"""
WITH {q.SITE_N}
SELECT a.area_id, a.area_name, a.district, sum(greatest(n, 1))::BIGINT AS site_rows,
       count(DISTINCT s.site_type) AS site_types, sum(n)::BIGINT AS staff,
       {q.ratio_sql('sum(n)', 'sum(greatest(n, 1))')} AS ratio
FROM areas a JOIN site_n s ON s.area_id = a.area_id
GROUP BY a.area_id, a.area_name, a.district
ORDER BY site_rows DESC, area_name, area_id
"""


def area_analysis(reg: Register) -> DataFrame:
    """Per area: sites, site types, staff and staff per site, each site counted once."""
    r = area_rollup(reg)
    return r.select("area_id", "area_name", "district", "sites", "site_types", "staff",
                    metrics.ratio("staff", "sites").alias("ratio"))


AREA_ANALYSIS_SQL = f"""
WITH {q.SITE_N}
SELECT a.area_id, a.area_name, a.district, count(*) AS sites,
       count(DISTINCT s.site_type) AS site_types, sum(n)::BIGINT AS staff,
       {q.ratio_sql('sum(n)', 'count(*)')} AS ratio
FROM areas a JOIN site_n s ON s.area_id = a.area_id
GROUP BY a.area_id, a.area_name, a.district
"""


def site_type_performance(reg: Register) -> DataFrame:
    """Per non-NULL site type: sites, mean staff, sites with a director, supervision rate."""
    sites = staff_per_site(reg.sites.where(F.col("site_type").isNotNull()), reg.staff)
    return (sites.groupBy("site_type").agg(
        F.count(F.lit(1)).alias("sites"), F.avg("n").alias("mean_staff"),
        F.count_if(F.col("director").isNotNull()).alias("with_director"))
        .withColumn("director_rate", metrics.rate("with_director", "sites"))
        .orderBy(F.desc("mean_staff"), "site_type"))


SITE_TYPE_PERFORMANCE_SQL = f"""
WITH {q.SITE_N}
SELECT site_type, count(*) AS sites, avg(n) AS mean_staff,
       count(CASE WHEN director IS NOT NULL THEN 1 END) AS with_director,
       {q.rate_sql('count(CASE WHEN director IS NOT NULL THEN 1 END)', 'count(*)')} AS director_rate
FROM site_n WHERE site_type IS NOT NULL GROUP BY site_type
ORDER BY mean_staff DESC, site_type
"""


def area_site_counts(reg: Register) -> DataFrame:
    """Every area with its number of sites (0 when none)."""
    counts = child_counts(reg.sites, "area_id", "sites")
    return (with_child_counts(reg.areas.select("area_id", "area_name", "district", "department"),
                              "area_id", counts, "sites")
            .orderBy("area_name", "area_id"))


AREA_SITE_COUNTS_SQL = """
SELECT a.area_id, a.area_name, a.district, a.department, count(s.site_id) AS sites
FROM areas a LEFT JOIN sites s ON s.area_id = a.area_id
GROUP BY a.area_id, a.area_name, a.district, a.department
ORDER BY area_name, area_id
"""


def site_geo(reg: Register) -> DataFrame:
    """Sites with both coordinates, with their area name."""
    sites = reg.sites.where(F.col("coord_x").isNotNull() & F.col("coord_y").isNotNull())
    return with_area(sites.select("site_id", "site_name", "site_type", "status", "coord_x",
                                  "coord_y", "area_id"), reg.areas, "area_name", spread_by=None
                     ).drop("area_id").select("site_id", "site_name", "site_type", "status",
                                              "coord_x", "coord_y", "area_name")


SITE_GEO_SQL = """
SELECT s.site_id, s.site_name, s.site_type, s.status, s.coord_x, s.coord_y, a.area_name
FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
WHERE s.coord_x IS NOT NULL AND s.coord_y IS NOT NULL
"""


SHEET_SAMPLE_EVERY = 97


def sample_sites(col: str = "site_id") -> Column:
    """The printable-sheet sample of sites: every site whose id is a multiple of 97."""
    return F.col(col) % SHEET_SAMPLE_EVERY == 0


def select_by_ids(df: DataFrame, key: str, ids: DataFrame | list[int] | None,
                  default: Column) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, or matching ``default`` when ids is None.

    A list of ids becomes an ``IN`` filter pushed to the Parquet scan (row groups whose key range
    misses every id are skipped), a DataFrame a semi-join; pass long lists as a DataFrame.
    """
    if ids is None:
        return df.where(default)
    if isinstance(ids, DataFrame):
        return df.join(ids.select(key).distinct(), on=key, how="left_semi")
    return df.where(F.col(key).isin([int(i) for i in ids]))


def site_detail(reg: Register, site_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Full records of the given sites with area name and district (a semi-join on the ids)."""
    sites = select_by_ids(reg.sites, "site_id", site_ids, sample_sites())
    return with_area(sites, reg.areas, "area_name", "district", spread_by=None).select(
        *columns(SITE), "area_name", "district")


SITE_DETAIL_SQL = """
SELECT s.*, a.area_name, a.district
FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
WHERE s.site_id % 97 = 0
"""


def site_roster(reg: Register, site_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Full records of the staff of each given site, in name order (default: of every site)."""
    staff = select_by_ids(reg.staff, "site_id", site_ids, F.col("site_id").isNotNull())
    return staff.select(*columns(STAFF)).orderBy("site_id", "last_name", "first_name", "staff_id")


SITE_ROSTER_SQL = f"""
SELECT {", ".join(columns(STAFF))}
FROM staff WHERE site_id IS NOT NULL
ORDER BY site_id, last_name, first_name, staff_id
"""

SHEET_COLUMNS = ["site_id", "staff_id", "last_name", "first_name", "gender", "corps", "grade", "job",
                 "degree_academic", "degree_professional", "contact", "entry_date"]


def site_roster_sheet(reg: Register, site_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Printable staff sheet of each given site, by corps, grade and name, NULL first (default: of every site)."""
    staff = select_by_ids(reg.staff, "site_id", site_ids, F.col("site_id").isNotNull())
    return staff.select(*SHEET_COLUMNS).orderBy("site_id", "corps", "grade", "last_name", "first_name", "staff_id")


SITE_ROSTER_SHEET_SQL = """
SELECT site_id, staff_id, last_name, first_name, gender, corps, grade, job, degree_academic,
       degree_professional, contact, entry_date
FROM staff WHERE site_id IS NOT NULL
ORDER BY site_id, corps NULLS FIRST, grade NULLS FIRST, last_name NULLS FIRST, first_name NULLS FIRST, staff_id
"""


def site_staff_stats(reg: Register) -> DataFrame:
    """Staff profile of every site (zeros for sites without staff).

    Staff are first reduced to one row per (site, corps, grade, job) with their counts, so the
    three distinct counts run over these combinations rather than over every staff row.
    """
    combos = (reg.staff.where(F.col("site_id").isNotNull())
              .groupBy("site_id", "corps", "grade", "job").agg(
                  F.count(F.lit(1)).alias("n"),
                  F.count_if(codes.is_male()).alias("m"),
                  F.count_if(codes.is_female()).alias("w"),
                  F.count_if(text.non_blank("contact")).alias("c")))
    per_site = combos.groupBy("site_id").agg(
        F.sum("n").alias("total"), F.sum("m").alias("men"), F.sum("w").alias("women"),
        F.sum("c").alias("with_contact"),
        F.count_distinct("corps").alias("corps"),
        F.count_distinct("grade").alias("grades"),
        F.count_distinct("job").alias("jobs"),
    )
    measures = ["total", "men", "women", "with_contact", "corps", "grades", "jobs"]
    joined = reg.sites.select("site_id").join(per_site, on="site_id", how="left")
    return joined.select("site_id", *[F.coalesce(F.col(m).cast("bigint"), _zero()).alias(m)
                                      for m in measures])


SITE_STAFF_STATS_SQL = f"""
SELECT s.site_id, count(p.staff_id) AS total, count(CASE WHEN p.{q.MALE} THEN 1 END) AS men,
       count(CASE WHEN p.{q.FEMALE} THEN 1 END) AS women,
       count(CASE WHEN p.contact IS NOT NULL AND p.contact <> '' THEN 1 END) AS with_contact,
       count(DISTINCT p.corps) AS corps, count(DISTINCT p.grade) AS grades,
       count(DISTINCT p.job) AS jobs
FROM sites s LEFT JOIN staff p ON p.site_id = s.site_id
GROUP BY s.site_id
"""


def _attach_staff_counts(rows: DataFrame, reg: Register, name: str = "staff_count") -> DataFrame:
    """``rows`` (a bounded set of sites, e.g. one page) plus their staff counts.

    Staff are semi-joined to the row ids first, so only the staff of those sites are counted.
    """
    ids = rows.select("site_id").distinct()
    counts = child_counts(reg.staff.join(ids, on="site_id", how="left_semi"), "site_id", name)
    return with_child_counts(rows, "site_id", counts, name)


def sites_of_type(reg: Register, site_type: str = "daara") -> DataFrame:
    """Sites of one type with area name and staff count, in name order."""
    sites = reg.sites.where(F.col("site_type") == F.lit(site_type)).select(
        "site_id", "site_name", "status", "area_id")
    sites = with_area(sites, reg.areas, "area_name", spread_by=None).drop("area_id")
    counts = child_counts(reg.staff, "site_id", "staff_count")
    return (with_child_counts(sites, "site_id", counts, "staff_count")
            .select("site_id", "site_name", "status", "area_name", "staff_count")
            .orderBy("site_name", "site_id"))


SITES_OF_TYPE_SQL = """
SELECT s.site_id, s.site_name, s.status, a.area_name,
       (SELECT count(*) FROM staff p WHERE p.site_id = s.site_id) AS staff_count
FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
WHERE s.site_type = 'daara' ORDER BY site_name, site_id
"""


# ---- filtered listings -------------------------------------------------------------------

def site_filter(search: str | None = None, site_type: str | None = None,
                area_id: str | None = None, status: str | None = None,
                search_cols: tuple[str, ...] = ("site_name", "code")) -> Column:
    """Conjunction of the supplied site filters; blank parameters are ignored."""
    cond = F.lit(True)
    if text.is_given(search):
        cond = cond & text.any_contains(list(search_cols), search.strip())
    if text.is_given(site_type):
        cond = cond & F.coalesce(F.col("site_type") == F.lit(site_type), F.lit(False))
    if text.is_given(area_id):
        cond = cond & F.coalesce(text.key_equals("area_id", area_id), F.lit(False))
    if text.is_given(status):
        cond = cond & F.coalesce(text.contains_ci("status", status), F.lit(False))
    return cond


# Listing columns: the site record without its timestamp, coordinates last.
LISTING_COLUMNS = [c for c in columns(SITE, exclude=("created_at", "coord_x", "coord_y"))] + [
    "coord_x", "coord_y"]


def site_listing_page(reg: Register, search: str = "ka", site_type: str = "elementaire",
                      area_id: str = "", status: str = "public", page: int = 2,
                      per_page: int = 50) -> DataFrame:
    """One page of the filtered site listing in name order, with area name and staff count."""
    sites = reg.sites.where(site_filter(search, site_type, area_id, status))
    rows = page_of(sites.select(*LISTING_COLUMNS), ["site_name", "site_id"], page, per_page)
    rows = with_area(rows, reg.areas, "area_name", spread_by=None)
    out = _attach_staff_counts(rows, reg)
    return out.select(*LISTING_COLUMNS, "area_name", "staff_count").orderBy("site_name",
                                                                           "site_id")


SITE_LISTING_PAGE_SQL = f"""
SELECT s.site_id, s.site_name, s.code, s.site_type, s.cycle, s.status, s.status_type, s.area_id,
       s.zone, s.address, s.director, s.contact_1, s.contact_2, s.director_email, s.founded_on,
       s.opened_on, s.notes, s.coord_x, s.coord_y, a.area_name,
       (SELECT count(*) FROM staff p WHERE p.site_id = s.site_id) AS staff_count
FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
WHERE ({q.like_ci('s.site_name', 'ka')} OR {q.like_ci('s.code', 'ka')})
  AND s.site_type = 'elementaire' AND {q.like_ci('s.status', 'public')}
ORDER BY s.site_name, s.site_id LIMIT 50 OFFSET 50
"""


def site_listing_count(reg: Register, search: str = "ka", site_type: str = "elementaire",
                       area_id: str = "", status: str = "public", page: int = 2,
                       per_page: int = 50) -> DataFrame:
    """Total and page metadata of the filtered site listing."""
    total = reg.sites.where(site_filter(search, site_type, area_id, status)).agg(
        F.count(F.lit(1)).alias("total"))
    return page_info(total, page, per_page)


SITE_LISTING_COUNT_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM sites s
           WHERE ({q.like_ci('s.site_name', 'ka')} OR {q.like_ci('s.code', 'ka')})
             AND s.site_type = 'elementaire' AND {q.like_ci('s.status', 'public')})
SELECT total, ceil(total / 50)::BIGINT AS pages, 2 AS page, 50 AS per_page, true AS has_prev,
       2 < ceil(total / 50) AS has_next
FROM t
"""


def site_search(reg: Register, search: str = "mbe", site_type: str = "", area_id: str = "",
                status: str = "", page: int = 1, per_page: int = 20) -> tuple[DataFrame, DataFrame]:
    """Data-service site search over site name, director and area name: one page, and its metadata."""
    sites = reg.sites.select("site_id", "site_name", "site_type", "status", "area_id",
                             "director")
    sites = with_area(sites, reg.areas, "area_name", "district", spread_by=None)
    matching = sites.where(site_filter(search, site_type, area_id, status,
                                       search_cols=("site_name", "director", "area_name")))
    total = matching.agg(F.count(F.lit(1)).alias("total"))
    rows = page_of(matching, ["site_name", "site_id"], page, per_page)
    rows = _attach_staff_counts(rows, reg)
    rows = rows.select("site_id", "site_name", "site_type", "status", "area_id", "area_name",
                       "district", "staff_count")
    return rows.orderBy("site_name", "site_id"), page_info(total, page, per_page)


def site_search_page(reg: Register, **params) -> DataFrame:
    """One page of ``site_search`` with the totals on every row."""
    rows, info = site_search(reg, **params)
    return rows.crossJoin(info.select("total", "pages")).orderBy("site_name", "site_id")


SITE_SEARCH_PAGE_SQL = f"""
WITH m AS (SELECT s.site_id, s.site_name, s.site_type, s.status, s.area_id, a.area_name,
                  a.district
           FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
           WHERE {q.like_ci('s.site_name', 'mbe')} OR {q.like_ci('s.director', 'mbe')}
              OR {q.like_ci('a.area_name', 'mbe')}),
     t AS (SELECT count(*) AS total FROM m)
SELECT m.*, (SELECT count(*) FROM staff p WHERE p.site_id = m.site_id) AS staff_count,
       t.total, ceil(t.total / 20)::BIGINT AS pages
FROM m, t ORDER BY site_name, site_id LIMIT 20
"""


def view_site_complete(reg: Register) -> DataFrame:
    """Every site with area name, district and staff count."""
    sites = with_area(reg.sites, reg.areas, "area_name", "district", spread_by=None)
    return staff_per_site(sites, reg.staff, "staff_count").select(
        *columns(SITE), "area_name", "district", "staff_count")


VIEW_SITE_COMPLETE_SQL = """
SELECT s.*, a.area_name, a.district,
       (SELECT count(*) FROM staff p WHERE p.site_id = s.site_id) AS staff_count
FROM sites s LEFT JOIN areas a ON s.area_id = a.area_id
"""
