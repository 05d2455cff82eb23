"""Cleaning of the site and staff feeds (rows of the delimited files, every field text).

A line read twice (same batch_id and line_no) is one line: copies are removed with one
shuffle on the line key. Every text field is trimmed of Unicode white space at both ends; the
token 'nan' and the empty string are mapped to missing values field by field, the way the
register loader always has. Lines that cannot be loaded are not dropped silently: they form a
reject frame with a reason, and clean + rejects partition the distinct lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, is_missing_token, uni_trim

LINE_KEY = ["batch_id", "line_no"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no); copies of a line are identical, any one is kept."""
    return feed.dropDuplicates(LINE_KEY)


def _trim_or_null(name: str) -> Column:
    return blank_to_null(uni_trim(name))


def _site_name_missing() -> Column:
    name = uni_trim("site_name")
    return (name == "") | is_missing_token(name)


REJECT = "__reject_reason"


def flag_site_lines(site_feed: DataFrame) -> DataFrame:
    """Distinct site lines with the reason each one cannot be loaded (NULL when it can).

    One de-duplication serves both the clean rows and the rejects; checkpoint the result when
    both are needed, so the feed is shuffled once.
    """
    return distinct_lines(site_feed).withColumn(
        REJECT, F.when(_site_name_missing(), F.lit("missing site name")))


def clean_site_lines(flagged: DataFrame) -> DataFrame:
    area = uni_trim("area_name")
    return flagged.where(F.col(REJECT).isNull()).select(
        "batch_id", "line_no",
        uni_trim("site_name").alias("site_name"),
        uni_trim("site_type").alias("site_type"),
        F.when(is_missing_token(area), F.lit("")).otherwise(area).alias("area_name"),
        uni_trim("district").alias("district"),
        _trim_or_null("zone").alias("zone"),
        _trim_or_null("status").alias("status"),
        _trim_or_null("status_type").alias("status_type"),
        _trim_or_null("director_name").alias("director"),
        _trim_or_null("contact_1").alias("contact_1"),
        _trim_or_null("site_email").alias("director_email"),
    )


def rejected_site_lines(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(REJECT).isNotNull()).select(
        "batch_id", "line_no", "site_name", F.col(REJECT).alias("reason"))


def site_feed_clean(site_feed: DataFrame) -> DataFrame:
    """Distinct site lines with a usable site name, trimmed and renamed to register fields."""
    # Copies of a line are identical, so lines are chosen before copies are removed.
    return clean_site_lines(flag_site_lines(site_feed.where(~_site_name_missing())))


def site_feed_rejects(site_feed: DataFrame) -> DataFrame:
    """Distinct site lines without a usable site name ('' or 'nan' once trimmed)."""
    return rejected_site_lines(flag_site_lines(site_feed.where(_site_name_missing())))


def _staff_reject_reason() -> Column:
    return (F.when(uni_trim("staff_no") == "", F.lit("missing staff number"))
            .when(uni_trim("last_name") == "", F.lit("missing last name")))


def flag_staff_lines(staff_feed: DataFrame) -> DataFrame:
    """Distinct staff lines with the reason each one cannot be loaded (NULL when it can)."""
    return distinct_lines(staff_feed).withColumn(REJECT, _staff_reject_reason())


def clean_staff_lines(flagged: DataFrame) -> DataFrame:
    specialty = uni_trim("specialty")
    return flagged.where(F.col(REJECT).isNull()).select(
        "batch_id", "line_no",
        uni_trim("staff_no").alias("staff_no"),
        uni_trim("last_name").alias("last_name"),
        uni_trim("first_name").alias("first_name"),
        _trim_or_null("gender").alias("gender"),
        uni_trim("site_name").alias("site_name"),
        F.when((specialty == "") | is_missing_token(specialty), F.lit(None).cast("string"))
        .otherwise(specialty).alias("specialty"),
        *[_trim_or_null(c).alias(c) for c in ("grade", "job", "contact", "status", "corps",
                                              "service", "entry_date")],
    )


def rejected_staff_lines(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col(REJECT).isNotNull()).select(
        "batch_id", "line_no", "staff_no", "last_name", F.col(REJECT).alias("reason"))


def staff_feed_clean(staff_feed: DataFrame) -> DataFrame:
    """Distinct staff lines with a staff number and a last name, trimmed field by field."""
    return clean_staff_lines(flag_staff_lines(staff_feed.where(_staff_reject_reason().isNull())))


def staff_feed_rejects(staff_feed: DataFrame) -> DataFrame:
    """Distinct staff lines lacking a staff number or, failing that, a last name."""
    return rejected_staff_lines(flag_staff_lines(staff_feed.where(_staff_reject_reason().isNotNull())))


# Defining SQL of the cleaning steps, over the tables ``site_feed`` and ``staff_feed``.
def _t(expr: str) -> str:
    from ..plans.sql_text import trim_sql
    return trim_sql(expr)


def _null_if_blank(expr: str) -> str:
    return f"nullif({_t(expr)}, '')"


SITE_FEED_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM site_feed)
SELECT batch_id, line_no, {_t('site_name')} AS site_name, {_t('site_type')} AS site_type,
       CASE WHEN {_t('area_name')} = 'nan' THEN '' ELSE {_t('area_name')} END AS area_name,
       {_t('district')} AS district, {_null_if_blank('zone')} AS zone,
       {_null_if_blank('status')} AS status, {_null_if_blank('status_type')} AS status_type,
       {_null_if_blank('director_name')} AS director, {_null_if_blank('contact_1')} AS contact_1,
       {_null_if_blank('site_email')} AS director_email
FROM d WHERE {_t('site_name')} NOT IN ('', 'nan')
"""

SITE_FEED_REJECTS_SQL = f"""
SELECT DISTINCT batch_id, line_no, site_name, 'missing site name' AS reason
FROM site_feed WHERE {_t('site_name')} IN ('', 'nan')
"""

STAFF_FEED_CLEAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM staff_feed)
SELECT batch_id, line_no, {_t('staff_no')} AS staff_no, {_t('last_name')} AS last_name,
       {_t('first_name')} AS first_name, {_null_if_blank('gender')} AS gender,
       {_t('site_name')} AS site_name,
       CASE WHEN {_t('specialty')} IN ('', 'nan') THEN NULL ELSE {_t('specialty')} END AS specialty,
       {_null_if_blank('grade')} AS grade, {_null_if_blank('job')} AS job,
       {_null_if_blank('contact')} AS contact, {_null_if_blank('status')} AS status,
       {_null_if_blank('corps')} AS corps, {_null_if_blank('service')} AS service,
       {_null_if_blank('entry_date')} AS entry_date
FROM d WHERE {_t('staff_no')} <> '' AND {_t('last_name')} <> ''
"""

STAFF_FEED_REJECTS_SQL = f"""
SELECT DISTINCT batch_id, line_no, staff_no, last_name,
       CASE WHEN {_t('staff_no')} = '' THEN 'missing staff number' ELSE 'missing last name' END
         AS reason
FROM staff_feed WHERE {_t('staff_no')} = '' OR {_t('last_name')} = ''
"""
