"""Paged listings: validated page parameters, one page of a sorted listing, page metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PER_PAGE = 500


def validate_page(page: int, per_page: int, max_per_page: int = MAX_PER_PAGE) -> None:
    """Reject page < 1 and per_page outside 1..max_per_page (no negative offsets or limits)."""
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(per_page, int) or not 1 <= per_page <= max_per_page:
        raise ValueError(f"per_page must be within 1..{max_per_page}, got {per_page!r}")


def page_of(df: DataFrame, order: list[Column | str], page: int, per_page: int,
            max_per_page: int = MAX_PER_PAGE) -> DataFrame:
    """Rows (page−1)·per_page+1 .. page·per_page of ``df`` in ``order``.

    Planned as a top-(page·per_page) per task merged once; for deep pages prefer
    ``keyset_page``, which does not carry the skipped rows.
    """
    validate_page(page, per_page, max_per_page)
    return df.orderBy(*order).offset((page - 1) * per_page).limit(per_page)


def keyset_page(df: DataFrame, order: list[str], after: tuple | None, per_page: int,
                max_per_page: int = MAX_PER_PAGE) -> DataFrame:
    """The ``per_page`` rows that follow the row whose sort values are ``after`` (ascending,
    non-NULL sort columns); ``after=None`` gives the first page."""
    validate_page(1, per_page, max_per_page)
    rows = df
    if after is not None:
        cond = None
        for i in range(len(order) - 1, -1, -1):
            here = F.col(order[i]) > F.lit(after[i])
            if cond is not None:
                here = here | ((F.col(order[i]) == F.lit(after[i])) & cond)
            cond = here
        rows = rows.where(cond)
    return rows.orderBy(*order).limit(per_page)


def page_info(total: DataFrame, page: int, per_page: int, total_col: str = "total",
              max_per_page: int = MAX_PER_PAGE) -> DataFrame:
    """One row: total, pages = ceil(total/per_page), page, per_page, has_prev, has_next."""
    validate_page(page, per_page, max_per_page)
    pages = F.ceil(F.col(total_col) / F.lit(per_page)).cast("bigint")
    return (total.select(F.col(total_col).cast("bigint").alias("total"))
            .withColumn("pages", pages)
            .withColumn("page", F.lit(page).cast("int"))
            .withColumn("per_page", F.lit(per_page).cast("int"))
            .withColumn("has_prev", F.lit(page > 1))
            .withColumn("has_next", F.lit(page) < F.col("pages")))
