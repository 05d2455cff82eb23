"""Numeric column expressions: rates, ratios, years from text dates, bands and grade labels.

Every rate is rounded to one decimal with halves away from zero and is NULL when its
denominator is zero (never an error, never infinity).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def ratio(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """num / den rounded to ``digits``; NULL when den is 0 or NULL."""
    return F.round(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")), digits)


def rate(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """100 · num / den rounded to ``digits``; NULL when den is 0 or NULL."""
    return F.round(F.try_divide(F.lit(100.0) * col_of(num).cast("double"),
                                col_of(den).cast("double")), digits)


def ratio_or_zero(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """Like ``ratio`` but 0 when there is nothing to divide by."""
    return F.coalesce(ratio(num, den, digits), F.lit(0.0))


# Leading integer of a text: optional ASCII spaces, optional sign, digits.
_LEADING_INT = r"^[ \t\n\r\f\u000b]*([+-]?[0-9]+)"


def year_of(text: str | Column) -> Column:
    """Year of a text date the lenient way: the leading integer of its first four characters.

    '' and text without a leading number give 0, '20x4-09-01' gives 20, '01/02/2003' gives 1;
    NULL stays NULL.
    """
    head = F.substring(col_of(text), 1, 4)
    digits = F.regexp_extract(head, _LEADING_INT, 1)
    return F.when(col_of(text).isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint")))


def strict_year(text: str | Column) -> Column:
    """Year when the first four characters are all digits, else NULL."""
    head = F.substring(col_of(text), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


SENIORITY_BANDS = ("Non renseigné", "Moins de 10 ans", "10-20 ans", "20-30 ans", "Plus de 30 ans")


def seniority_band(entry_date: str | Column, as_of_year: int = 2024) -> Column:
    """Seniority band of a text entry date; edges at as_of_year − 9, − 19 and − 29."""
    year = year_of(entry_date)
    return (F.when(col_of(entry_date).isNull(), F.lit(SENIORITY_BANDS[0]))
            .when(year >= as_of_year - 9, F.lit(SENIORITY_BANDS[1]))
            .when(year >= as_of_year - 19, F.lit(SENIORITY_BANDS[2]))
            .when(year >= as_of_year - 29, F.lit(SENIORITY_BANDS[3]))
            .otherwise(F.lit(SENIORITY_BANDS[4])))


def ratio_grade(rounded_ratio: str | Column) -> Column:
    """Dashboard card grade of the rounded staff-per-site ratio."""
    r = col_of(rounded_ratio)
    return (F.when(r >= 3.5, F.lit("Excellent")).when(r >= 2.5, F.lit("Bon"))
            .otherwise(F.lit("À améliorer")))


def kpi_ratio_grade(raw_ratio: str | Column) -> Column:
    """Indicator-panel grade of the unrounded staff-per-site ratio (NULL stays NULL)."""
    r = col_of(raw_ratio)
    return (F.when(r.isNull(), F.lit(None).cast("string")).when(r >= 4.0, F.lit("Optimal"))
            .when(r >= 3.0, F.lit("Bon")).otherwise(F.lit("Insuffisant")))


def feminisation_grade(rate_col: str | Column) -> Column:
    r = col_of(rate_col)
    return (F.when((r >= 45) & (r <= 55), F.lit("Parité")).when(r >= 35, F.lit("Équilibré"))
            .otherwise(F.lit("Déséquilibré")))


def coverage_grade(coverage: str | Column) -> Column:
    """Traffic-light grade of a coverage percentage; NULL coverage is 'red'."""
    c = col_of(coverage)
    return (F.when(c >= 80, F.lit("green")).when(c >= 60, F.lit("yellow"))
            .otherwise(F.lit("red")))


def format_thousands(c: str | Column) -> Column:
    """1234567 → '1 234 567'; NULL → '0'."""
    return F.coalesce(F.replace(F.format_number(col_of(c).cast("double"), 0), F.lit(","),
                                F.lit(" ")), F.lit("0"))


def format_percent(num: str | Column, den: str | Column) -> Column:
    """'12.5%' from a part and a total, halves rounded away from zero; '0%' when the total is 0."""
    return F.when(F.coalesce(col_of(den), F.lit(0)) == 0, F.lit("0%")).otherwise(
        F.concat(rate(num, den).cast("decimal(20,1)").cast("string"), F.lit("%")))


def default_text(c: str | Column, text: str) -> Column:
    """The value, or ``text`` when it is NULL or ''."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(text))


def display_timestamp(ts: str | Column) -> Column:
    """Timestamp as 'dd/MM/yyyy à HH:mm'."""
    return F.date_format(col_of(ts), "dd/MM/yyyy 'à' HH:mm")
