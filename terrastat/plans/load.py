"""The register load: feeds → area dimension → sites → staff, with guards and profiles.

Stages (each a DataFrame function, composed by ``register_full_refresh``):

1. clean the two feeds (``sources.feeds``), rejects kept apart;
2. ``area_dimension``: one row per area name, smallest district wins, ids by name order;
3. ``site_load``: ids by (batch_id, line_no) order, area key resolved by exact area name;
4. ``staff_load``: ids likewise, site key = the largest site id carrying the typed site name;
5. guards: duplicate staff numbers (a non-empty result stops the staff table), unresolved site
   names, NOT NULL / uniqueness counts; profiles of what was loaded.

Surrogate ids come from ``operators.ranking.sequential_ids`` (range-partitioned, no global
window). Name lookups join to pre-aggregated, unique-keyed frames; keys that can never match
('' or 'nan') are turned into NULL and salted so they do not pile up in one task.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import metrics, text
from ..operators.joins import left_lookup
from ..operators.ranking import sequential_ids
from ..schemas import AREA, SITE, SITE_FEED, STAFF, STAFF_FEED
from ..session import checkpoint_dir, stored
from ..sinks import publish as pub
from ..sources import delimited, feeds
from ..tables import Register, read_table
from . import ledger, reports

# Department of the register's territory, written on every area row.
DEFAULT_DEPARTMENT = "Tivaro"


# ---- dimension ---------------------------------------------------------------------------

def area_pairs(site_clean: DataFrame) -> DataFrame:
    """Distinct (area_name, district) pairs of kept site lines with a non-empty area name."""
    return (site_clean.where(F.col("area_name") != "").select("area_name", "district")
            .distinct())


def _area_rows(site_clean: DataFrame) -> DataFrame:
    """One row per area name with its smallest district (code-point order, '' smallest)."""
    return (site_clean.where(F.col("area_name") != "").groupBy("area_name")
            .agg(F.min("district").alias("district")))


def area_dimension(site_clean: DataFrame, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Area table built from the site feed: ids = rank of the area name."""
    ranked = sequential_ids(_area_rows(site_clean), ["area_name"], "area_id")
    return ranked.select("area_id", "area_name", "district",
                         F.lit(department).alias("department"))


def area_dimension_append(areas: DataFrame, site_clean: DataFrame,
                          department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """Existing areas unchanged plus the feed's new area names, numbered after the largest id.

    Applying it to its own output adds nothing: every name is then already present.
    """
    existing = areas.select("area_id", "area_name", "district", "department")
    new = _area_rows(site_clean).join(existing.select("area_name"), on="area_name",
                                      how="left_anti")
    base = existing.agg(F.coalesce(F.max("area_id"), F.lit(0)).cast("bigint").alias("__base"))
    ranked = sequential_ids(new, ["area_name"], "__rank")
    added = ranked.crossJoin(base).select(
        (F.col("__base") + F.col("__rank")).alias("area_id"), "area_name", "district",
        F.lit(department).alias("department"))
    return existing.unionByName(added)


# ---- facts -------------------------------------------------------------------------------

SITE_LOAD_COLUMNS = ["site_id", "batch_id", "line_no", "site_name", "site_type", "area_id",
                     "area_name", "zone", "status", "status_type", "director", "contact_1",
                     "director_email"]


def site_load(site_clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Kept site lines with ids by (batch_id, line_no) and the area resolved by exact name."""
    ranked = sequential_ids(site_clean, ["batch_id", "line_no"], "site_id")
    keyed = ranked.withColumn("__area_key", F.nullif(F.col("area_name"), F.lit(""))).drop(
        "area_name")
    dim = areas.select(F.col("area_name").alias("__area_key"), "area_id",
                       F.col("area_name"))
    return left_lookup(keyed, dim, "__area_key", spread_by="site_id").select(
        *SITE_LOAD_COLUMNS)


def site_ids(site_clean: DataFrame) -> DataFrame:
    """(site_id, site_name) of kept site lines: the ids ``site_load`` gives, without resolving
    areas — all that name-to-site resolution needs."""
    return sequential_ids(site_clean.select("batch_id", "line_no", "site_name"),
                          ["batch_id", "line_no"], "site_id").select("site_id", "site_name")


def conform(rows: DataFrame, schema: StructType, loaded_at: datetime | None = None) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``: absent ones are NULL, ``created_at`` is the load's time."""
    absent = {f.name: F.lit(None) for f in schema.fields if f.name not in rows.columns}
    if "created_at" in absent:
        absent["created_at"] = F.lit(loaded_at or datetime.now(timezone.utc))
    return rows.select(*[absent.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def site_table(site_rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """``site_load`` rows conformed to the register's site schema."""
    return conform(site_rows, SITE, loaded_at)


STAFF_LOAD_COLUMNS = ["staff_id", "batch_id", "line_no", "staff_no", "last_name", "first_name",
                      "gender", "specialty", "grade", "job", "contact", "corps", "service",
                      "entry_date", "site_name", "site_id"]


def site_name_index(sites: DataFrame) -> DataFrame:
    """site_name → the largest site_id carrying it (the last site of a name wins)."""
    return sites.groupBy("site_name").agg(F.max("site_id").alias("site_id"))


def _resolvable_name() -> Column:
    name = F.col("site_name")
    return F.when((name == "") | text.is_missing_token(name), F.lit(None)).otherwise(name)


def staff_load(staff_clean: DataFrame, sites: DataFrame) -> DataFrame:
    """Kept staff lines with ids by (batch_id, line_no) and the site resolved by exact name.

    Lines without a usable name match no site: they stay out of the join, which may shuffle its rows.
    """
    ranked = sequential_ids(staff_clean.drop("status"), ["batch_id", "line_no"], "staff_id")
    named = _resolvable_name().isNotNull()
    # With ``spread_by`` both sides are shuffled for the join alone, so that a hot name can be split.
    resolved = left_lookup(ranked.where(named), site_name_index(sites), "site_name", spread_by="staff_id")
    return resolved.unionByName(ranked.where(~named).withColumn("site_id", F.lit(None))).select(*STAFF_LOAD_COLUMNS)


def staff_table(staff_rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """``staff_load`` rows conformed to the register's staff schema."""
    return conform(staff_rows, STAFF, loaded_at)


# ---- guards ------------------------------------------------------------------------------

def staff_number_duplicates(staff_clean: DataFrame) -> DataFrame:
    """Staff numbers found on two or more distinct lines (exact comparison)."""
    return (staff_clean.groupBy("staff_no")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("last_name").alias("distinct_last_names"))
            .where(F.col("occurrences") > 1))


def staff_unresolved_sites(staff_clean: DataFrame, site_clean: DataFrame) -> DataFrame:
    """Non-empty typed site names (including 'nan') matching no cleaned site name.

    Lines are counted per name first (the hot central-site name collapses map-side), then the
    per-name counts are anti-joined with the distinct site names.
    """
    per_name = (staff_clean.where(F.col("site_name") != "").groupBy("site_name")
                .agg(F.count(F.lit(1)).alias("lines")))
    known = site_clean.select("site_name").distinct()
    return per_name.join(known, on="site_name", how="left_anti")


def register_integrity_checks(reg: Register) -> DataFrame:
    """Six NOT NULL / uniqueness counts over the register tables, zeros included."""
    def dup_values(df: DataFrame, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1")
                .agg(F.count(F.lit(1)).alias("v")))

    area_nulls = reg.areas.agg(F.count_if(F.col("area_name").isNull()).alias("v"))
    site_nulls = reg.sites.agg(F.count_if(F.col("site_name").isNull()).alias("v"))
    staff_nulls = reg.staff.agg(F.count_if(F.col("last_name").isNull()).alias("a"),
                                F.count_if(F.col("first_name").isNull()).alias("b"))

    def row(df: DataFrame, table: str, check: str, column: str, value: str = "v") -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         F.lit(column).alias("column_name"),
                         F.col(value).cast("bigint").alias("violations"))

    parts = [row(area_nulls, "areas", "not_null", "area_name"),
             row(dup_values(reg.areas, "area_name"), "areas", "unique", "area_name"),
             row(site_nulls, "sites", "not_null", "site_name"),
             row(staff_nulls, "staff", "not_null", "last_name", "a"),
             row(staff_nulls, "staff", "not_null", "first_name", "b"),
             row(dup_values(reg.staff, "staff_no"), "staff", "unique", "staff_no")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REGISTER_INTEGRITY_CHECKS_SQL = """
SELECT 'areas' AS table_name, 'not_null' AS check_name, 'area_name' AS column_name,
       count(CASE WHEN area_name IS NULL THEN 1 END) AS violations FROM areas
UNION ALL SELECT 'areas', 'unique', 'area_name', count(*) FROM
  (SELECT area_name FROM areas WHERE area_name IS NOT NULL GROUP BY area_name HAVING count(*) > 1)
UNION ALL SELECT 'sites', 'not_null', 'site_name',
                 count(CASE WHEN site_name IS NULL THEN 1 END) FROM sites
UNION ALL SELECT 'staff', 'not_null', 'last_name',
                 count(CASE WHEN last_name IS NULL THEN 1 END) FROM staff
UNION ALL SELECT 'staff', 'not_null', 'first_name',
                 count(CASE WHEN first_name IS NULL THEN 1 END) FROM staff
UNION ALL SELECT 'staff', 'unique', 'staff_no', count(*) FROM
  (SELECT staff_no FROM staff WHERE staff_no IS NOT NULL GROUP BY staff_no HAVING count(*) > 1)
"""


# ---- profiles ----------------------------------------------------------------------------

def line_counts(lines: DataFrame, *keys: list[str]) -> list[DataFrame]:
    """For each list of columns a table of its values and their number of ``lines``, all from one scan.

    NULL is a value like others, so every table adds up to the number of all lines.
    """
    names = [name for key in keys for name in key]
    counts = stored(lines.groupingSets(keys, *names).agg(
        F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("__absent")))
    # One bit for each column, the first one highest: set where the column is not part of the key.
    absent = [sum(1 << place for place, name in enumerate(reversed(names)) if name not in key) for key in keys]
    return [counts.where(F.col("__absent") == bits).select(*key, "lines") for key, bits in zip(keys, absent)]


def all_lines(counts: DataFrame, name: str) -> DataFrame:
    """One row with the sum of ``line_counts``."""
    return counts.agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias(name))


def load_profile_sites(site_clean: DataFrame) -> DataFrame:
    """Kept site lines per non-empty type, with the total and the number of area pairs."""
    types, pairs = line_counts(site_clean, ["site_type"], ["area_name", "district"])
    return (types.where(F.col("site_type") != "").withColumnRenamed("lines", "sites")
            .crossJoin(all_lines(types, "total_sites"))
            .crossJoin(pairs.agg(F.count_if(F.col("area_name") != "").alias("area_pairs")))
            .orderBy(F.desc("sites"), "site_type"))


def load_profile_staff(staff_clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent specialties of kept staff lines, with totals."""
    specialties, names = line_counts(staff_clean, ["specialty"], ["site_name"])
    top = specialties.where(F.col("specialty").isNotNull()).orderBy(F.desc("lines"), "specialty").limit(k)
    # ``top`` has at most k rows: numbering them in one task is bounded work.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("lines"), "specialty")).cast("int"))
    named = names.agg(F.count_if((F.col("site_name") != "") & ~text.is_missing_token("site_name")).alias("site_names"))
    return (ranked.crossJoin(all_lines(specialties, "total_staff")).crossJoin(named)
            .select("rank", "specialty", "lines", "total_staff", "site_names").orderBy("rank"))


def load_final_stats(reg: Register) -> DataFrame:
    """Sites per type with the three table counts and staff per site on every row."""
    per_type = reg.sites.groupBy("site_type").agg(F.count(F.lit(1)).alias("sites"))
    counts = (reg.areas.agg(F.count(F.lit(1)).alias("area_count"))
              .crossJoin(reg.sites.agg(F.count(F.lit(1)).alias("site_count")))
              .crossJoin(reg.staff.agg(F.count(F.lit(1)).alias("staff_count"))))
    return (per_type.crossJoin(counts)
            .withColumn("staff_per_site", metrics.ratio_or_zero("staff_count", "site_count"))
            .orderBy(F.desc("sites"), F.asc_nulls_first("site_type")))


LOAD_FINAL_STATS_SQL = """
SELECT site_type, count(*) AS sites, (SELECT count(*) FROM areas) AS area_count,
       (SELECT count(*) FROM sites) AS site_count, (SELECT count(*) FROM staff) AS staff_count,
       coalesce(round((SELECT count(*) FROM staff)::DOUBLE
                      / nullif((SELECT count(*) FROM sites), 0), 1), 0.0) AS staff_per_site
FROM sites GROUP BY site_type ORDER BY sites DESC, site_type ASC NULLS FIRST
"""


# ---- the full refresh --------------------------------------------------------------------

def new_version() -> str:
    """A fresh version name: UTC time of the run plus a random suffix (never reused)."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def register_full_refresh(spark: SparkSession, site_feed: DataFrame, staff_feed: DataFrame,
                          target: str, version: str,
                          department: str = DEFAULT_DEPARTMENT,
                          loaded_at: datetime | None = None) -> DataFrame:
    """Rebuild areas, sites and staff from the feeds under ``target`` and report the load.

    Tables are replaced by publishing a new version (never appended, never overwritten in
    place: ``version`` must be new, see ``new_version``). Rejects of both feeds are published to
    quarantine tables. The staff table is published only when no staff number repeats; areas
    and sites are published regardless. A rerun after a failure publishes the same content
    under a new version; readers switch to a version only once it is fully written and recorded.
    """
    # Each feed is de-duplicated once; clean rows and rejects are split from that one result.
    site_flagged = stored(feeds.flag_site_lines(site_feed))
    staff_flagged = stored(feeds.flag_staff_lines(staff_feed))
    site_clean = feeds.clean_site_lines(site_flagged)
    staff_clean = feeds.clean_staff_lines(staff_flagged)

    areas = area_dimension(site_clean, department)
    pub.publish(conform(areas, AREA, loaded_at), target, "areas", version)
    areas = pub.read_published(spark, target, "areas")

    site_rows = site_load(site_clean, areas)
    pub.publish(site_table(site_rows, loaded_at), target, "sites", version)
    sites = pub.read_published(spark, target, "sites")

    pub.publish(feeds.rejected_site_lines(site_flagged), target, "site_rejects", version)
    pub.publish(feeds.rejected_staff_lines(staff_flagged), target, "staff_rejects", version)

    dup_count = staff_number_duplicates(staff_clean).count()
    if dup_count == 0:
        staff_rows = staff_load(staff_clean, sites)
        pub.publish(staff_table(staff_rows, loaded_at), target, "staff", version)

    unresolved = staff_unresolved_sites(staff_clean, site_clean).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("unresolved_site_refs"))
    counts = [
        pub.read_published(spark, target, "areas").agg(F.count(F.lit(1)).alias("areas")),
        pub.read_published(spark, target, "sites").agg(F.count(F.lit(1)).alias("sites")),
        staff_clean.agg(F.count(F.lit(1)).alias("staff_rows")),
        pub.read_published(spark, target, "site_rejects").agg(
            F.count(F.lit(1)).alias("sites_rejected")),
        pub.read_published(spark, target, "staff_rejects").agg(
            F.count(F.lit(1)).alias("staff_rejected")),
        unresolved,
    ]
    row = counts[0]
    for c in counts[1:]:
        row = row.crossJoin(c)
    return row.select(
        "areas", "sites", "staff_rows", "sites_rejected", "staff_rejected",
        "unresolved_site_refs",
        F.lit(dup_count).cast("bigint").alias("duplicate_staff_numbers"),
        F.lit(dup_count == 0).alias("staff_written"))


def register_from_files(spark: SparkSession, lines: DataFrame, target: str, version: str) -> DataFrame:
    """Load raw lines of site and staff files into a new register under ``target``; key figures of what was published.

    Lines with too few fields, and those that cleaning rejects, go to quarantine tables beside the
    register. If a staff number repeats, the staff table is published empty.
    """
    malformed, loaded = [], []
    for read, schema, name in ((delimited.read_site_lines, SITE_FEED, "site_lines"),
                               (delimited.read_staff_lines, STAFF_FEED, "staff_lines")):
        rows, quarantine = read(lines)
        pub.publish(quarantine, target, f"{name}_malformed", version)
        malformed.append(pub.read_published(spark, target, f"{name}_malformed").select("line_no"))
        # Every field is text that may be absent; the load expects blanks then.
        feed = conform(rows.withColumnRenamed("file_name", "batch_id"), schema)
        pub.publish(feed.na.fill("", [c for c in schema.names if c != "batch_id"]), target, name, version)
        loaded.append(pub.read_published(spark, target, name))
    report = register_full_refresh(spark, *loaded, target, version).first()
    if not report.staff_written:
        pub.publish(spark.createDataFrame([], STAFF), target, "staff", version)
    register = Register.read(spark, target)
    quarantined = report.sites_rejected + report.staff_rejected + sum(df.count() for df in malformed)
    return (reports.report_key_figures(register)
            .crossJoin(register.sites.agg(F.count("area_id").alias("sites_with_area")))
            .crossJoin(register.staff.agg(F.count("site_id").alias("staff_at_site")))
            .withColumns({"duplicate_staff_numbers": F.lit(report.duplicate_staff_numbers).cast("bigint"),
                          "lines_quarantined": F.lit(quarantined).cast("bigint")}))


def full_refresh_from_folder(spark: SparkSession, data_dir: str, target: str | None = None,
                             department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    """``register_full_refresh`` over the feeds of a data folder.

    Without ``target`` the tables are published under the session's shared checkpoint folder,
    in a sub-folder named after the input folder.
    """
    if target is None:
        key = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
        target = f"{checkpoint_dir(spark).rstrip('/')}/register-{key}"
    site_feed = read_table(spark, data_dir, "site_feed")
    staff_feed = read_table(spark, data_dir, "staff_feed")
    # The load is stamped with the latest receipt time of its input, so a rerun over the same
    # feeds writes identical tables.
    stamp = site_feed.select("received_at").unionByName(staff_feed.select("received_at")).agg(
        F.max("received_at")).first()[0]
    return register_full_refresh(spark, site_feed, staff_feed, target, new_version(),
                                 department, loaded_at=stamp)



# ---- defining SQL over ``site_feed``, ``staff_feed`` and ``areas`` ------------------------

_SITE_CLEAN = f"site_clean AS ({feeds.SITE_FEED_CLEAN_SQL})"
_STAFF_CLEAN = f"staff_clean AS ({feeds.STAFF_FEED_CLEAN_SQL})"
_AREA_DIM = f"""area_dim AS (
  SELECT row_number() OVER (ORDER BY area_name)::BIGINT AS area_id, area_name, district,
         '{DEFAULT_DEPARTMENT}' AS department
  FROM (SELECT area_name, min(district) AS district FROM site_clean
        WHERE area_name <> '' GROUP BY area_name))"""
_SITE_LOAD = """site_rows AS (
  SELECT row_number() OVER (ORDER BY c.batch_id, c.line_no)::BIGINT AS site_id, c.batch_id,
         c.line_no, c.site_name, c.site_type, a.area_id, a.area_name, c.zone, c.status,
         c.status_type, c.director, c.contact_1, c.director_email
  FROM site_clean c LEFT JOIN area_dim a ON c.area_name = a.area_name)"""

AREA_DIMENSION_SQL = f"WITH {_SITE_CLEAN}, {_AREA_DIM} SELECT * FROM area_dim"

AREA_DIMENSION_APPEND_SQL = f"""
WITH {_SITE_CLEAN},
     new AS (SELECT area_name, min(district) AS district FROM site_clean
             WHERE area_name <> '' AND area_name NOT IN (SELECT area_name FROM areas)
             GROUP BY area_name)
SELECT area_id, area_name, district, department FROM areas
UNION ALL
SELECT (SELECT coalesce(max(area_id), 0) FROM areas)
         + row_number() OVER (ORDER BY area_name), area_name, district, '{DEFAULT_DEPARTMENT}'
FROM new
"""

SITE_LOAD_SQL = f"WITH {_SITE_CLEAN}, {_AREA_DIM}, {_SITE_LOAD} SELECT * FROM site_rows"

STAFF_LOAD_SQL = f"""
WITH {_SITE_CLEAN}, {_AREA_DIM}, {_SITE_LOAD}, {_STAFF_CLEAN},
     idx AS (SELECT site_name, max(site_id) AS site_id FROM site_rows GROUP BY site_name)
SELECT row_number() OVER (ORDER BY p.batch_id, p.line_no)::BIGINT AS staff_id, p.batch_id,
       p.line_no, p.staff_no, p.last_name, p.first_name, p.gender, p.specialty, p.grade, p.job,
       p.contact, p.corps, p.service, p.entry_date, p.site_name, i.site_id
FROM staff_clean p LEFT JOIN idx i ON p.site_name = i.site_name AND p.site_name NOT IN ('', 'nan')
"""

STAFF_NUMBER_DUPLICATES_SQL = f"""
WITH {_STAFF_CLEAN}
SELECT staff_no, count(*) AS occurrences, count(DISTINCT last_name) AS distinct_last_names
FROM staff_clean GROUP BY staff_no HAVING count(*) > 1
"""

STAFF_UNRESOLVED_SITES_SQL = f"""
WITH {_SITE_CLEAN}, {_STAFF_CLEAN}
SELECT site_name, count(*) AS lines FROM staff_clean
WHERE site_name <> '' AND site_name NOT IN (SELECT site_name FROM site_clean)
GROUP BY site_name
"""

LOAD_PROFILE_SITES_SQL = f"""
WITH {_SITE_CLEAN}
SELECT site_type, count(*) AS sites, (SELECT count(*) FROM site_clean) AS total_sites,
       (SELECT count(*) FROM (SELECT DISTINCT area_name, district FROM site_clean
                              WHERE area_name <> '')) AS area_pairs
FROM site_clean WHERE site_type <> '' GROUP BY site_type ORDER BY sites DESC, site_type
"""

LOAD_PROFILE_STAFF_SQL = f"""
WITH {_STAFF_CLEAN},
     top AS (SELECT specialty, count(*) AS lines FROM staff_clean WHERE specialty IS NOT NULL
             GROUP BY specialty ORDER BY lines DESC, specialty LIMIT 5)
SELECT row_number() OVER (ORDER BY lines DESC, specialty)::INTEGER AS rank, specialty, lines,
       (SELECT count(*) FROM staff_clean) AS total_staff,
       (SELECT count(DISTINCT site_name) FROM staff_clean
        WHERE site_name <> '' AND site_name <> 'nan') AS site_names
FROM top ORDER BY rank
"""


def refresh_when_new_batches(spark: SparkSession, site_feed: DataFrame, staff_feed: DataFrame,
                             target: str, ledger_root: str,
                             department: str = DEFAULT_DEPARTMENT) -> DataFrame | None:
    """Rebuild the register only when the feeds hold batches that the ledger lacks, or lines
    that came to a batch after it was recorded.

    Returns the load report, or None when every batch was already loaded. Batches are recorded
    after the tables are published: a stop in between makes the next run rebuild the same
    tables once more (the content is the same) and then record them, so no batch is ever
    recorded without its tables.
    """
    recorded = ledger.read_ledger(spark, ledger_root)
    if recorded is not None:
        current = ledger.feed_batch_ledger(site_feed, staff_feed)
        if ledger.unrecorded(current, recorded).limit(1).count() == 0:
            return None
    stamp = site_feed.select("received_at").unionByName(staff_feed.select("received_at")).agg(
        F.max("received_at")).first()[0]
    report = register_full_refresh(spark, site_feed, staff_feed, target, new_version(),
                                   department, loaded_at=stamp).checkpoint(eager=True)
    ledger.update_ledger(spark, ledger_root, site_feed, staff_feed)
    return report
