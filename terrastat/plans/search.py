"""One search over sites and staff, for many texts at once.

``write_index`` prepares a register once: every run of three letters of a record's searchable fields points to the record.
A text is then looked up by its rarest run, and only what that finds is compared with the whole text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE, ascii_lower, fold_text, like_pattern
from ..sinks.publish import publish, read_published
from ..tables import Register
from . import sql_text as q

RUN = 3
#: Up to so many records are read by their ids; for more, all records are read once.
FEW_RECORDS = 1000
FOUND = "search_text string, pattern string"


def searchable(reg: Register) -> DataFrame:
    """Sites and staff as records: kind, id, label, and the fields in which texts are sought (A-Z in lower case)."""
    fields = lambda *names: F.array_compact(F.array(*map(ascii_lower, names))).alias("fields")
    sites = reg.sites.select(F.lit("site").alias("kind"), F.col("site_id").alias("id"), F.col("site_name").alias("label"),
                             fields("site_name", "code", "director"))
    return sites.unionByName(reg.staff.select(
        F.lit("staff").alias("kind"), F.col("staff_id").alias("id"), F.concat_ws(" ", "last_name", "first_name").alias("label"),
        fields("last_name", "first_name", "staff_no")))


def write_index(reg: Register, root: str, version: str) -> None:
    """Publish records, runs and how many records hold each run, sorted so that a lookup reads a small part."""
    spark = reg.sites.sparkSession
    publish(searchable(reg).orderBy("kind", "id"), root, "search_records", version)
    runs = F.flatten(F.transform("fields", lambda f: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(f) - (RUN - 1), F.lit(1))), lambda i: F.substring(f, i, F.lit(RUN)))))
    postings = read_published(spark, root, "search_records").select(F.explode(F.array_distinct(runs)).alias("run"), "kind", "id")
    publish(postings.where(F.length("run") == RUN).orderBy("run", "kind", "id"), root, "search_runs", version)
    publish(read_published(spark, root, "search_runs").groupBy("run").agg(F.count(F.lit(1)).alias("records")).orderBy("run"),
            root, "search_run_counts", version)


def search(spark: SparkSession, root: str, texts: list[str]) -> DataFrame:
    """Records that hold a text in one of their fields: search_text, kind, id, label.

    Texts are trimmed; blank ones find nothing and equal ones count once. Letters A-Z match in either case, ``%`` stands for
    any run of characters and ``_`` for one. Texts without three fixed characters in a row are compared with every record.
    """
    texts = sorted({t.strip(WHITESPACE) for t in texts} - {""})
    runs = {t: {part[i:i + RUN] for part in re.split("[%_]", fold_text(t)) for i in range(len(part) - RUN + 1)} for t in texts}
    records = read_published(spark, root, "search_records")
    wanted = sorted(set().union(*runs.values())) if runs else []
    known = {r.run: r.records for r in read_published(spark, root, "search_run_counts").where(F.col("run").isin(wanted)).collect()}
    # A run that no record holds rules its text out.
    rarest = {t: min(own, key=lambda r: (known[r], r)) for t, own in runs.items() if own and own <= known.keys()}
    holds = F.expr("exists(fields, f -> f LIKE pattern)")

    looked_up = spark.createDataFrame([(t, like_pattern(t), run) for t, run in rarest.items()], f"{FOUND}, run string")
    candidates = (read_published(spark, root, "search_runs").where(F.col("run").isin(sorted(set(rarest.values()))))
                  .join(looked_up, "run").drop("run"))
    within = records
    if sum(known[run] for run in set(rarest.values())) <= FEW_RECORDS:
        within = records.where(F.col("id").isin([r.id for r in candidates.select("id").distinct().collect()]))
    found = within.join(candidates, ["kind", "id"]).where(holds)
    short = [F.struct(F.lit(t).alias("search_text"), F.lit(like_pattern(t)).alias("pattern")) for t in texts if not runs[t]]
    if short:
        every = records.select("*", F.inline(F.array(*short))).where(holds)
        found = found.unionByName(every)
    return found.select("search_text", "kind", "id", "label")


REGISTER_SEARCH_SQL = f"""
WITH texts AS (SELECT DISTINCT {q.trim_sql("area_name")} AS search_text FROM areas),
     records AS (SELECT 'site' AS kind, site_id AS id, site_name AS label, [site_name, code, director] AS fields FROM sites
                 UNION ALL
                 SELECT 'staff', staff_id, last_name || ' ' || first_name, [last_name, first_name, staff_no] FROM staff),
     fields AS (SELECT kind, id, label, unnest(fields) AS field FROM records)
SELECT DISTINCT search_text, kind, id, label FROM fields JOIN texts
ON {q.fold("field")} LIKE '%' || {q.fold("search_text")} || '%' WHERE search_text <> ''
"""
