"""What successive staff files say about a person: assignment periods, and the newest facts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators.asof import as_of
from ..operators.joins import left_lookup
from ..operators.ranking import sequential_ids
from ..schemas import STAFF
from ..session import stored
from ..sources.feeds import STAFF_FEED_CLEAN_SQL
from .load import site_name_index

#: Fields of a staff line that replace those of the register.
UPDATED = ["last_name", "first_name", "gender", "specialty", "grade", "job", "contact", "corps", "service",
           "entry_date"]


def file_date() -> Column:
    """Date in a batch id: the eight digits after its first letter; NULL if they are no date."""
    digits = F.regexp_extract("batch_id", "^[^A-Za-z]*[A-Za-z]([0-9]{8})", 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def named_site() -> Column:
    return F.when((F.col("site_name") != "") & ~text.is_missing_token("site_name"), F.col("site_name"))


def with_site_id(rows: DataFrame, sites: DataFrame, spread_by: str) -> DataFrame:
    """Add the largest ``site_id`` that carries exactly the row's ``site_name``."""
    return left_lookup(rows, site_name_index(sites), "site_name", spread_by=spread_by)


def assignment_periods(staff_clean: DataFrame) -> DataFrame:
    """Each staff member's periods at a named site or service: staff_no, start_date, end_date, site_name, service, job.

    One line counts per person and date, the last one. A period starts where the place (site name
    and service) changes and ends when the next one starts; periods without any place are left
    out, but end the one before.
    """
    lines = (staff_clean.withColumn("date", file_date()).where("date IS NOT NULL").withColumn("site_name", named_site())
             .groupBy("staff_no", "date").agg(F.max_by(
                 F.struct(F.struct("site_name", "service").alias("place"), "job"),
                 F.struct("batch_id", "line_no")).alias("line")).select("staff_no", "date", "line.*"))
    person = Window.partitionBy("staff_no").orderBy("date")
    starts = (lines.withColumn("before", F.lag("place").over(person))
              .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("place"))))
    return (starts.withColumn("end_date", F.lead("date").over(person))
            .select("staff_no", F.col("date").alias("start_date"), "end_date", "place.*", "job")
            .where("site_name IS NOT NULL OR service IS NOT NULL"))


def staff_assignment_history(staff_clean: DataFrame, sites: DataFrame) -> DataFrame:
    """``assignment_periods`` with the id of each site."""
    return with_site_id(assignment_periods(staff_clean), sites, "staff_no").select(
        "staff_no", "start_date", "end_date", "site_id", "site_name", "service", "job")


STAFF_ASSIGNMENT_HISTORY_SQL = f"""
WITH clean AS ({STAFF_FEED_CLEAN_SQL}),
     dated AS (SELECT *, try_strptime(regexp_extract(batch_id, '^[^A-Za-z]*[A-Za-z]([0-9]{{8}})', 1), '%Y%m%d')::DATE AS date,
                      CASE WHEN site_name NOT IN ('', 'nan') THEN site_name END AS site FROM clean),
     lines AS (SELECT * FROM dated WHERE date IS NOT NULL QUALIFY row_number() OVER (
                 PARTITION BY staff_no, date ORDER BY batch_id DESC, line_no DESC) = 1),
     marked AS (SELECT *, lag(date) OVER w IS NULL OR lag(site) OVER w IS DISTINCT FROM site
                          OR lag(service) OVER w IS DISTINCT FROM service AS starts
                FROM lines WINDOW w AS (PARTITION BY staff_no ORDER BY date)),
     periods AS (SELECT *, lead(date) OVER (PARTITION BY staff_no ORDER BY date) AS end_date FROM marked WHERE starts)
SELECT staff_no, date AS start_date, end_date, (SELECT max(site_id) FROM sites s WHERE s.site_name = p.site) AS site_id,
       site AS site_name, service, job
FROM periods p WHERE site IS NOT NULL OR service IS NOT NULL
"""


def staff_place_on_date(staff: DataFrame, sites: DataFrame, staff_clean: DataFrame, date: str | None = None) -> DataFrame:
    """Where the staff files place every registered person on ``date``, beside the site in the register.

    Without a date, each person is looked up on the day of their own registration. ``agrees`` says whether
    files and register name the same site, or both none; it is NULL where the files know no place on that day.
    """
    day = F.to_date("created_at") if date is None else F.lit(date).cast("date")
    asked = staff.select("staff_id", "staff_no", day.alias("date"), "site_id")
    found = as_of(asked, staff_assignment_history(staff_clean, sites), "staff_no", F.col("date"), "start_date", "staff_id")
    there = F.col("fact").isNotNull() & (F.col("fact.end_date").isNull() | (F.col("fact.end_date") > F.col("date")))
    place = F.when(there, F.col("fact"))
    return found.select("staff_id", "staff_no", "date", "site_id", place["site_id"].alias("file_site_id"),
                        place["site_name"].alias("file_site_name"), place["service"].alias("file_service"),
                        F.when(there, F.col("site_id").eqNullSafe(F.col("fact.site_id"))).alias("agrees"))


STAFF_PLACE_ON_DATE_SQL = f"""
SELECT s.staff_id, s.staff_no, s.created_at::DATE AS date, s.site_id, p.site_id AS file_site_id, p.site_name AS file_site_name,
       p.service AS file_service, CASE WHEN p.staff_no IS NOT NULL THEN s.site_id IS NOT DISTINCT FROM p.site_id END AS agrees
FROM staff s LEFT JOIN ({STAFF_ASSIGNMENT_HISTORY_SQL}) p
  ON s.staff_no = p.staff_no AND s.created_at::DATE >= p.start_date AND (p.end_date IS NULL OR s.created_at::DATE < p.end_date)
"""


def site_staffing_by_month(staff_clean: DataFrame) -> DataFrame:
    """Staff of each named site at the end of every month in which someone joined or left.

    site_name, month (its first day), staff, joined, departed. Someone who comes and goes within a month isn't seen at
    its end, and a new service or job at the same site is no change, so neither is carried along. Each period is two events, and
    those that meet in a month cancel out; a site's months are few.
    """
    sites_only = staff_clean.withColumns({c: F.lit(None).cast("string") for c in ("service", "job")})
    periods = assignment_periods(sites_only).where("site_name IS NOT NULL")
    event = lambda date, change: F.struct(F.trunc(date, "month").alias("month"), F.lit(change).alias("change"))
    changes = (periods.select("site_name", "staff_no", F.inline(F.array(event("start_date", 1), event("end_date", -1))))
               .where("month IS NOT NULL")
               .groupBy("site_name", "staff_no", "month").agg(F.sum("change").alias("change")))
    monthly = changes.where("change <> 0").groupBy("site_name", "month").agg(
        F.count_if(F.col("change") > 0).alias("joined"), F.count_if(F.col("change") < 0).alias("departed"))
    so_far = Window.partitionBy("site_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("site_name", "month", F.sum(F.col("joined") - F.col("departed")).over(so_far).alias("staff"),
                          "joined", "departed")


SITE_STAFFING_BY_MONTH_SQL = f"""
WITH periods AS (SELECT * FROM ({STAFF_ASSIGNMENT_HISTORY_SQL}) WHERE site_name IS NOT NULL),
     months AS (SELECT unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(greatest(start_date, end_date)))
                                              + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::DATE AS month FROM periods),
     there AS (SELECT DISTINCT site_name, staff_no, month FROM periods JOIN months
               ON start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month))),
     moves AS (SELECT site_name, month, 1 AS joined, 0 AS departed FROM there t
               WHERE NOT EXISTS (FROM there b WHERE (b.site_name, b.staff_no, b.month) = (t.site_name, t.staff_no, (t.month - INTERVAL 1 MONTH)::DATE))
               UNION ALL
               SELECT site_name, (month + INTERVAL 1 MONTH)::DATE, 0, 1 FROM there t
               WHERE month < (SELECT max(month) FROM months) AND NOT EXISTS (
                 FROM there b WHERE (b.site_name, b.staff_no, b.month) = (t.site_name, t.staff_no, (t.month + INTERVAL 1 MONTH)::DATE)))
SELECT site_name, month, (SELECT count(*) FROM there t WHERE t.site_name = m.site_name AND t.month = m.month) AS staff,
       sum(joined)::BIGINT AS joined, sum(departed)::BIGINT AS departed
FROM moves m GROUP BY site_name, month
"""


def staff_register_merge(staff: DataFrame, sites: DataFrame, staff_clean: DataFrame,
                         loaded_at: datetime | None = None) -> DataFrame:
    """The staff register with each person's newest line merged in, and the ``action`` taken on every row.

    Newest is the line with the latest file date, then the greatest batch and line. Known staff
    numbers take its fields, NULLs included; unknown ones are added after the largest id. The newest
    lines are found once and stored, together with whether the register knows their numbers.
    """
    newest = (staff_clean.withColumn("site_name", named_site()).groupBy("staff_no")
              .agg(F.max_by(F.struct("site_name", *UPDATED), F.struct(file_date(), "batch_id", "line_no")).alias("line"))
              .select("staff_no", "line.*"))
    registered = staff.select("staff_no").distinct().withColumn("known", F.lit(True))
    lines = stored(with_site_id(newest.join(registered, "staff_no", "left"), sites, "staff_no").select(
        "staff_no", "known", F.struct("site_id", *UPDATED).alias("new")))
    newest = lines.where("known").drop("known")
    changed = {c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)) for c in ["site_id", *UPDATED]}
    merged = left_lookup(staff, newest, "staff_no", spread_by="staff_id").withColumns(
        changed | {"action": F.when(F.col("new").isNotNull(), "updated").otherwise("kept")})
    unknown = lines.where("known IS NULL").drop("known")
    last = staff.agg(F.coalesce(F.max("staff_id"), F.lit(0)).alias("last"))
    added = (sequential_ids(unknown, ["staff_no"], "place").crossJoin(last)
             .select((F.col("last") + F.col("place")).alias("staff_id"), "staff_no", "new.*",
                     F.lit(loaded_at or datetime.now(timezone.utc)).cast("timestamp").alias("created_at"),
                     F.lit("added").alias("action")))
    return merged.select(*STAFF.names, "action").unionByName(added, allowMissingColumns=True)


STAFF_REGISTER_MERGE_SQL = f"""
WITH clean AS ({STAFF_FEED_CLEAN_SQL}),
     newest AS (SELECT *, (SELECT max(site_id) FROM sites s WHERE s.site_name = c.site_name
                           AND c.site_name NOT IN ('', 'nan')) AS new_site
                FROM clean c QUALIFY row_number() OVER (PARTITION BY staff_no ORDER BY try_strptime(
                  regexp_extract(batch_id, '^[^A-Za-z]*[A-Za-z]([0-9]{{8}})', 1), '%Y%m%d') DESC NULLS LAST,
                  batch_id DESC, line_no DESC) = 1)
SELECT s.staff_id, s.staff_no,
       {", ".join(f"CASE WHEN n.staff_no IS NULL THEN s.{c} ELSE n.{c} END AS {c}" for c in UPDATED)},
       CASE WHEN n.staff_no IS NULL THEN s.site_id ELSE n.new_site END AS site_id,
       CASE WHEN n.staff_no IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM staff s LEFT JOIN newest n ON s.staff_no = n.staff_no
UNION ALL
SELECT (SELECT coalesce(max(staff_id), 0) FROM staff) + row_number() OVER (ORDER BY staff_no), staff_no,
       {", ".join(UPDATED)}, new_site, 'added'
FROM newest WHERE staff_no NOT IN (SELECT staff_no FROM staff WHERE staff_no IS NOT NULL)
"""
