"""Pieces of portable SQL text used to write the defining SQL kept beside each report.

The defining SQL states, in plain SQL over the tables ``areas``, ``sites`` and ``staff``, what a
report returns; tests run it in an embedded SQL engine and compare with the Spark result.
"""

from __future__ import annotations


def fold(expr: str) -> str:
    """SQL for lower-casing A–Z only."""
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def like_ci(expr: str, text: str) -> str:
    """SQL for 'expr contains text' with A–Z folding and LIKE wildcards."""
    return f"({fold(expr)} LIKE '%{text}%')"


def rate_sql(num: str, den: str) -> str:
    return f"round(100.0::DOUBLE * ({num}) / nullif(({den}), 0), 1)"


def ratio_sql(num: str, den: str) -> str:
    return f"round(({num})::DOUBLE / nullif(({den}), 0), 1)"


PUBLIC = like_ci("status", "public")
PRIVATE = like_ci("status", "privé")
COMMUNITY = f"({like_ci('status', 'com_ass')} OR {like_ci('status', 'communautaire')})"
COMMUNITY_NARROW = like_ci("status", "com_ass")
MALE = "gender IN ('M', 'H')"
FEMALE = "gender = 'F'"


def count_where(cond: str) -> str:
    """SQL counting the rows where ``cond`` holds (0, not NULL, over no rows)."""
    return f"count(CASE WHEN {cond} THEN 1 END)"


N_PUBLIC = count_where(PUBLIC)
N_PRIVATE = count_where(PRIVATE)
N_COMMUNITY = count_where(COMMUNITY)
N_COMMUNITY_NARROW = count_where(COMMUNITY_NARROW)
N_MALE = count_where(MALE)
N_FEMALE = count_where(FEMALE)
N_AT_SITE = count_where("site_id IS NOT NULL")
N_GEO = count_where("coord_x IS NOT NULL")

# Staff rows per site, every site kept (0 when none).
SITE_N = """site_n AS (
  SELECT s.*, coalesce(c.n, 0) AS n
  FROM sites s LEFT JOIN (SELECT site_id, count(*) AS n FROM staff
                          WHERE site_id IS NOT NULL GROUP BY site_id) c
  ON s.site_id = c.site_id)"""


def trim_sql(expr: str) -> str:
    """SQL trimming the characters of ``functions.text.WHITESPACE`` at both ends."""
    from ..functions.text import WHITESPACE
    return f"trim({expr}, '{WHITESPACE}')"
