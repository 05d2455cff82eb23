"""Staff reports: listings and searches, corps/grade/job profiles, placement (site, central
service, unassigned), seniority, district rollups and detail records.

Up to half of all staff have no site and one central site holds about a tenth of them, so:
per-site and per-group counts are partial aggregations (hot keys collapse map-side), lookups of
site and area attributes salt NULL site keys (see ``operators.joins``), and listings cut the page
from the staff table before attaching site and area columns to the page's rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes, metrics, text
from ..operators.joins import left_lookup, staff_with_site, with_area
from ..operators.paging import page_info, page_of
from ..operators.ranking import top_k
from ..schemas import STAFF, columns
from ..tables import Register
from . import sql_text as q
from .sites import select_by_ids

NAME_ORDER = ["last_name", "first_name", "staff_id"]


def staff_filter(search: str | None = None, corps: str | None = None, grade: str | None = None,
                 job: str | None = None, gender: str | None = None, site_id: str | None = None,
                 male_macro: bool = False) -> Column:
    """Conjunction of the supplied staff filters; blank parameters are ignored.

    With ``male_macro`` a gender 'M' selects every male code ('M' or 'H').
    """
    cond = F.lit(True)
    if text.is_given(search):
        cond = cond & text.any_contains(["last_name", "first_name", "staff_no"], search.strip())
    for name, value in (("corps", corps), ("grade", grade), ("job", job)):
        if text.is_given(value):
            cond = cond & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    if text.is_given(gender):
        g = codes.gender_filter("gender", gender) if male_macro else F.col("gender") == gender
        cond = cond & F.coalesce(g, F.lit(False))
    if text.is_given(site_id):
        cond = cond & F.coalesce(text.key_equals("site_id", site_id), F.lit(False))
    return cond


def _with_site_area(rows: DataFrame, reg: Register, site_cols: tuple[str, ...],
                    area_cols: tuple[str, ...]) -> DataFrame:
    return staff_with_site(rows, reg.sites, *site_cols, areas=reg.areas, area_cols=area_cols)


LISTING_COLUMNS = columns(STAFF, exclude=("created_at",))


def staff_listing_page(reg: Register, search: str = "KA", corps: str = "", grade: str = "",
                       gender: str = "F", site_id: str = "", page: int = 2,
                       per_page: int = 50) -> DataFrame:
    """One page of the filtered staff listing in name order, with site and area."""
    staff = reg.staff.where(staff_filter(search, corps, grade, None, gender, site_id))
    rows = page_of(staff.select(*LISTING_COLUMNS), NAME_ORDER, page, per_page)
    out = _with_site_area(rows, reg, ("site_name", "site_type"), ("area_name",))
    return out.select(*LISTING_COLUMNS, "site_name", "site_type", "area_name").orderBy(
        *NAME_ORDER)


STAFF_LISTING_PAGE_SQL = f"""
SELECT p.staff_id, p.staff_no, p.last_name, p.first_name, p.gender, p.birth_date, p.birth_place,
       p.id_card_no, p.corps, p.grade, p.job, p.specialty, p.site_id, p.service, p.contact,
       p.email, p.degree_academic, p.degree_professional, p.entry_date, p.post_date,
       p.marital_status, p.children, s.site_name, s.site_type, a.area_name
FROM staff p LEFT JOIN sites s ON p.site_id = s.site_id LEFT JOIN areas a ON s.area_id = a.area_id
WHERE ({q.like_ci('p.last_name', 'ka')} OR {q.like_ci('p.first_name', 'ka')}
       OR {q.like_ci('p.staff_no', 'ka')}) AND p.gender = 'F'
ORDER BY p.last_name, p.first_name, p.staff_id LIMIT 50 OFFSET 50
"""


def staff_listing_count(reg: Register, search: str = "KA", corps: str = "", grade: str = "",
                        gender: str = "F", site_id: str = "", page: int = 2,
                        per_page: int = 50) -> DataFrame:
    total = reg.staff.where(staff_filter(search, corps, grade, None, gender, site_id)).agg(
        F.count(F.lit(1)).alias("total"))
    return page_info(total, page, per_page)


STAFF_LISTING_COUNT_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM staff p
           WHERE ({q.like_ci('p.last_name', 'ka')} OR {q.like_ci('p.first_name', 'ka')}
                  OR {q.like_ci('p.staff_no', 'ka')}) AND p.gender = 'F')
SELECT total, ceil(total / 50)::BIGINT AS pages, 2 AS page, 50 AS per_page, true AS has_prev,
       2 < ceil(total / 50) AS has_next
FROM t
"""


def staff_search(reg: Register, site_id: str = "", corps: str = "Professeur", grade: str = "Classe 1",
                 job: str = "", gender: str = "", search: str = "", page: int = 1,
                 per_page: int = 25) -> tuple[DataFrame, DataFrame]:
    """Data-service staff search, five equality filters and a name search: one page, and its metadata."""
    matching = reg.staff.where(staff_filter(search, corps, grade, job, gender, site_id,
                                            male_macro=True))
    total = matching.agg(F.count(F.lit(1)).alias("total"))
    cols = ["staff_id", "staff_no", "last_name", "first_name", "gender", "corps", "grade", "job",
            "site_id"]
    rows = page_of(matching.select(*cols), NAME_ORDER, page, per_page)
    rows = _with_site_area(rows, reg, ("site_name",), ("area_name", "district"))
    rows = rows.select(*cols, "site_name", "area_name", "district")
    return rows.orderBy(*NAME_ORDER), page_info(total, page, per_page)


def staff_search_page(reg: Register, **params) -> DataFrame:
    """One page of ``staff_search`` with the totals on every row."""
    rows, info = staff_search(reg, **params)
    return rows.crossJoin(info.select("total", "pages")).orderBy(*NAME_ORDER)


STAFF_SEARCH_PAGE_SQL = """
WITH m AS (SELECT * FROM staff WHERE corps = 'Professeur' AND grade = 'Classe 1'),
     t AS (SELECT count(*) AS total FROM m)
SELECT m.staff_id, m.staff_no, m.last_name, m.first_name, m.gender, m.corps, m.grade, m.job,
       m.site_id, s.site_name, a.area_name, a.district, t.total, ceil(t.total / 25)::BIGINT AS pages
FROM m LEFT JOIN sites s ON m.site_id = s.site_id LEFT JOIN areas a ON s.area_id = a.area_id, t
ORDER BY m.last_name, m.first_name, m.staff_id LIMIT 25
"""


def staff_of_corps(reg: Register, corps: str = "Inspecteur") -> DataFrame:
    """Staff of one corps with site and area, in name order."""
    cols = ["staff_id", "staff_no", "last_name", "first_name", "gender", "grade", "job",
            "site_id"]
    rows = reg.staff.where(F.col("corps") == F.lit(corps)).select(*cols)
    out = _with_site_area(rows, reg, ("site_name", "site_type"), ("area_name",))
    return out.select(*cols, "site_name", "site_type", "area_name").orderBy(*NAME_ORDER)


STAFF_OF_CORPS_SQL = """
SELECT p.staff_id, p.staff_no, p.last_name, p.first_name, p.gender, p.grade, p.job, p.site_id,
       s.site_name, s.site_type, a.area_name
FROM staff p LEFT JOIN sites s ON p.site_id = s.site_id LEFT JOIN areas a ON s.area_id = a.area_id
WHERE p.corps = 'Inspecteur' ORDER BY p.last_name, p.first_name, p.staff_id
"""


def _gender_counts() -> list[Column]:
    return [F.count_if(codes.is_male()).alias("men"),
            F.count_if(codes.is_female()).alias("women")]


def corps_stats(reg: Register, corps: str = "Instituteur") -> DataFrame:
    """For one corps: total, men, women, staff at a site, distinct grades."""
    rows = reg.staff.where(F.col("corps") == F.lit(corps))
    return rows.agg(F.lit(corps).alias("corps"), F.count(F.lit(1)).alias("total"),
                    *_gender_counts(), F.count_if(codes.at_site()).alias("at_site"),
                    F.count_distinct("grade").alias("grades"))


CORPS_STATS_SQL = f"""
SELECT 'Instituteur' AS corps, count(*) AS total, {q.N_MALE} AS men,
       {q.N_FEMALE} AS women, {q.N_AT_SITE} AS at_site,
       count(DISTINCT grade) AS grades
FROM staff WHERE corps = 'Instituteur'
"""


def corps_grades(reg: Register, corps: str = "Instituteur") -> DataFrame:
    """Grade distribution within one corps ('' is a grade, NULL is left out)."""
    rows = reg.staff.where((F.col("corps") == F.lit(corps)) & F.col("grade").isNotNull())
    return (rows.groupBy("grade").agg(F.count(F.lit(1)).alias("staff"))
            .orderBy(F.desc("staff"), "grade"))


CORPS_GRADES_SQL = """
SELECT grade, count(*) AS staff FROM staff
WHERE corps = 'Instituteur' AND grade IS NOT NULL
GROUP BY grade ORDER BY staff DESC, grade
"""

SHORT_COLUMNS = ["staff_id", "staff_no", "last_name", "first_name", "gender", "corps", "grade",
                 "job", "contact"]


def staff_unassigned(reg: Register) -> DataFrame:
    """Staff with neither a site nor a service, in name order."""
    return (reg.staff.where(codes.is_unassigned()).select(*SHORT_COLUMNS)
            .orderBy(*NAME_ORDER))


UNASSIGNED = "site_id IS NULL AND (service IS NULL OR service = '')"

STAFF_UNASSIGNED_SQL = f"""
SELECT staff_id, staff_no, last_name, first_name, gender, corps, grade, job, contact
FROM staff WHERE {UNASSIGNED} ORDER BY last_name, first_name, staff_id
"""


def staff_unassigned_stats(reg: Register) -> DataFrame:
    """Profile of unassigned staff. Rows are first reduced to (corps, grade) combinations, so
    the two distinct counts run over those rather than over every unassigned staff row."""
    combos = (reg.staff.where(codes.is_unassigned()).groupBy("corps", "grade")
              .agg(F.count(F.lit(1)).alias("n"), *_gender_counts()))
    return combos.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
                      F.coalesce(F.sum("men"), F.lit(0)).cast("bigint").alias("men"),
                      F.coalesce(F.sum("women"), F.lit(0)).cast("bigint").alias("women"),
                      F.count_distinct("corps").alias("corps"),
                      F.count_distinct("grade").alias("grades"))


STAFF_UNASSIGNED_STATS_SQL = f"""
SELECT count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women,
       count(DISTINCT corps) AS corps, count(DISTINCT grade) AS grades
FROM staff WHERE {UNASSIGNED}
"""


def central_staff(reg: Register) -> DataFrame:
    """Central-office staff (non-blank service), ordered by job then name."""
    cols = ["staff_id", "staff_no", "last_name", "first_name", "gender", "job", "service",
            "site_id"]
    return (reg.staff.where(codes.at_service()).select(*cols)
            .orderBy(F.asc_nulls_first("job"), *NAME_ORDER))


CENTRAL_STAFF_SQL = """
SELECT staff_id, staff_no, last_name, first_name, gender, job, service, site_id
FROM staff WHERE service IS NOT NULL AND service <> ''
ORDER BY job NULLS FIRST, last_name, first_name, staff_id
"""


def central_staff_stats(reg: Register) -> DataFrame:
    rows = reg.staff.where(codes.at_service())
    return rows.agg(F.count(F.lit(1)).alias("total"), *_gender_counts(),
                    F.count_distinct("job").alias("jobs"))


CENTRAL_STAFF_STATS_SQL = f"""
SELECT count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women,
       count(DISTINCT job) AS jobs
FROM staff WHERE service IS NOT NULL AND service <> ''
"""


def central_staff_jobs(reg: Register) -> DataFrame:
    rows = reg.staff.where(codes.at_service())
    return (rows.groupBy("job").agg(F.count(F.lit(1)).alias("staff"))
            .orderBy(F.desc("staff"), F.asc_nulls_first("job")))


CENTRAL_STAFF_JOBS_SQL = """
SELECT job, count(*) AS staff FROM staff WHERE service IS NOT NULL AND service <> ''
GROUP BY job ORDER BY staff DESC, job NULLS FIRST
"""


def staff_totals(reg: Register) -> DataFrame:
    """One-row staff summary; assigned_sum counts a person with site and service twice."""
    row = reg.staff.agg(
        F.count(F.lit(1)).alias("total"), *_gender_counts(),
        F.count_if(codes.at_site()).alias("at_site"),
        F.count_if(codes.at_service()).alias("at_service"),
        F.count_if(codes.is_unassigned()).alias("unassigned"))
    return row.withColumn("assigned_sum", F.col("at_site") + F.col("at_service"))


STAFF_TOTALS_SQL = f"""
SELECT count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women,
       {q.N_AT_SITE} AS at_site,
       count(CASE WHEN service IS NOT NULL AND service <> '' THEN 1 END) AS at_service,
       count(CASE WHEN {UNASSIGNED} THEN 1 END) AS unassigned,
       {q.N_AT_SITE} + count(CASE WHEN service IS NOT NULL AND service <> '' THEN 1 END)
         AS assigned_sum
FROM staff
"""


def staff_by_corps_gender_top8(reg: Register, k: int = 8) -> DataFrame:
    counts = (reg.staff.where(text.non_blank("corps")).groupBy("corps")
              .agg(F.count(F.lit(1)).alias("staff"), *_gender_counts()))
    return top_k(counts, [F.desc("staff"), "corps"], k)


STAFF_BY_CORPS_GENDER_TOP8_SQL = f"""
SELECT corps, count(*) AS staff, {q.N_MALE} AS men, {q.N_FEMALE} AS women
FROM staff WHERE corps IS NOT NULL AND corps <> '' GROUP BY corps
ORDER BY staff DESC, corps LIMIT 8
"""


def corps_analysis(reg: Register, as_of_year: int = 2024) -> DataFrame:
    """Per non-blank corps: gender, placement, distinct sites and mean seniority."""
    seniority = F.when(F.col("entry_date").isNotNull(),
                       F.lit(as_of_year) - metrics.year_of("entry_date"))
    return (reg.staff.where(text.non_blank("corps")).groupBy("corps").agg(
        F.count(F.lit(1)).alias("total"), *_gender_counts(),
        F.count_if(codes.at_site()).alias("at_site"),
        F.count_if(codes.at_service()).alias("at_service"),
        F.count_distinct("site_id").alias("sites"),
        F.avg(seniority).alias("mean_seniority"))
        .orderBy(F.desc("total"), "corps"))


YEAR_SQL = ("coalesce(TRY_CAST(regexp_extract(substr(entry_date, 1, 4), "
            "'^[ \\t\\n\\r\\f\\v]*([+-]?[0-9]+)', 1) AS BIGINT), 0)")

CORPS_ANALYSIS_SQL = f"""
SELECT corps, count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women,
       {q.N_AT_SITE} AS at_site,
       count(CASE WHEN service IS NOT NULL AND service <> '' THEN 1 END) AS at_service,
       count(DISTINCT site_id) AS sites,
       avg(CASE WHEN entry_date IS NOT NULL THEN 2024 - {YEAR_SQL} END) AS mean_seniority
FROM staff WHERE corps IS NOT NULL AND corps <> '' GROUP BY corps
ORDER BY total DESC, corps
"""


def job_analysis(reg: Register) -> DataFrame:
    return (reg.staff.where(text.non_blank("job")).groupBy("job").agg(
        F.count(F.lit(1)).alias("total"), *_gender_counts(),
        F.count_if(codes.at_site()).alias("at_site"))
        .withColumn("at_site_rate", metrics.rate("at_site", "total"))
        .orderBy(F.desc("total"), "job"))


JOB_ANALYSIS_SQL = f"""
SELECT job, count(*) AS total, {q.N_MALE} AS men, {q.N_FEMALE} AS women,
       {q.N_AT_SITE} AS at_site,
       {q.rate_sql(q.N_AT_SITE, 'count(*)')} AS at_site_rate
FROM staff WHERE job IS NOT NULL AND job <> '' GROUP BY job ORDER BY total DESC, job
"""


def grade_analysis(reg: Register) -> DataFrame:
    return (reg.staff.where(text.non_blank("grade")).groupBy("grade").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(codes.at_site()).alias("at_site"))
        .withColumn("at_site_rate", metrics.rate("at_site", "total"))
        .orderBy(F.desc("total"), "grade"))


GRADE_ANALYSIS_SQL = f"""
SELECT grade, count(*) AS total, {q.N_AT_SITE} AS at_site,
       {q.rate_sql(q.N_AT_SITE, 'count(*)')} AS at_site_rate
FROM staff WHERE grade IS NOT NULL AND grade <> '' GROUP BY grade ORDER BY total DESC, grade
"""


def qualification_top15(reg: Register, k: int = 15) -> DataFrame:
    counts = (reg.staff.where(text.non_blank("degree_academic")).groupBy("degree_academic")
              .agg(F.count(F.lit(1)).alias("staff"), *_gender_counts()))
    return top_k(counts, [F.desc("staff"), "degree_academic"], k)


QUALIFICATION_TOP15_SQL = f"""
SELECT degree_academic, count(*) AS staff, {q.N_MALE} AS men,
       {q.N_FEMALE} AS women
FROM staff WHERE degree_academic IS NOT NULL AND degree_academic <> ''
GROUP BY degree_academic ORDER BY staff DESC, degree_academic LIMIT 15
"""


def district_staff(reg: Register) -> DataFrame:
    """Per district: staff at its sites, all its sites, distinct corps, staff per site.

    Staff are first reduced to (site, corps) counts, so the district aggregation sees at most
    one row per site and corps however many staff a site has.
    """
    site_district = reg.sites.select("site_id", "area_id").join(
        reg.areas.select("area_id", "district"), on="area_id").select("site_id", "district")
    site_corps = (reg.staff.where(F.col("site_id").isNotNull()).groupBy("site_id", "corps")
                  .agg(F.count(F.lit(1)).alias("c")))
    staff_part = (site_corps.join(site_district, on="site_id").groupBy("district")
                  .agg(F.sum("c").cast("bigint").alias("staff"),
                       F.count_distinct("corps").alias("corps")))
    site_part = site_district.groupBy("district").agg(F.count(F.lit(1)).alias("sites"))
    joined = staff_part.join(site_part, staff_part["district"].eqNullSafe(site_part["district"]))
    return (joined.select(staff_part["district"], "staff", "sites", "corps",
                          metrics.ratio("staff", "sites").alias("ratio"))
            .where(F.col("staff") > 0).orderBy(F.desc("staff"), "district"))


DISTRICT_STAFF_SQL = f"""
WITH {q.SITE_N}
SELECT a.district, sum(s.n)::BIGINT AS staff, count(*) AS sites,
       (SELECT count(DISTINCT p.corps) FROM staff p JOIN sites s2 ON p.site_id = s2.site_id
        JOIN areas a2 ON s2.area_id = a2.area_id
        WHERE a2.district IS NOT DISTINCT FROM a.district) AS corps,
       {q.ratio_sql('sum(s.n)', 'count(*)')} AS ratio
FROM site_n s JOIN areas a ON s.area_id = a.area_id
GROUP BY a.district HAVING sum(s.n) > 0 ORDER BY staff DESC, district NULLS FIRST
"""


DETAIL_SAMPLE_EVERY = 1009


def sample_staff(col: str = "staff_id") -> Column:
    """The detail-sheet sample of staff: every staff whose id is a multiple of 1009."""
    return F.col(col) % DETAIL_SAMPLE_EVERY == 0


def staff_detail(reg: Register, staff_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Full staff records of the given ids with site name, type, status, area and district."""
    rows = select_by_ids(reg.staff, "staff_id", staff_ids, sample_staff())
    sites = reg.sites.select("site_id", "site_name", "site_type",
                             F.col("status").alias("site_status"), "area_id")
    site_dim = with_area(sites, reg.areas, "area_name", "district", spread_by=None).drop(
        "area_id")
    return left_lookup(rows, site_dim, "site_id", spread_by="staff_id").select(
        *columns(STAFF), "site_name", "site_type", "site_status", "area_name", "district")


STAFF_DETAIL_SQL = """
SELECT p.*, s.site_name, s.site_type, s.status AS site_status, a.area_name, a.district
FROM staff p LEFT JOIN sites s ON p.site_id = s.site_id LEFT JOIN areas a ON s.area_id = a.area_id
WHERE p.staff_id % 1009 = 0
"""


def view_staff_complete(reg: Register) -> DataFrame:
    """Every staff row with its site name and type and the site's area name and district."""
    out = _with_site_area(reg.staff, reg, ("site_name", "site_type"), ("area_name", "district"))
    return out.select(*columns(STAFF), "site_name", "site_type", "area_name", "district")


VIEW_STAFF_COMPLETE_SQL = """
SELECT p.*, s.site_name, s.site_type, a.area_name, a.district
FROM staff p LEFT JOIN sites s ON p.site_id = s.site_id LEFT JOIN areas a ON s.area_id = a.area_id
"""
