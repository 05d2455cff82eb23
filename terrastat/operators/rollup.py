"""Parent/child/grandchild rollups (area ← site ← staff) counted without join fan-out.

Joining staff to sites and then counting sites counts a site once per staff member. Some
published figures use exactly that ("as-is" counts), so both forms are offered:

* corrected: ``children`` = number of child rows, ``grandchildren`` = Σ n;
* as-is: ``child_rows`` = Σ max(n, 1) — the rows the fan-out join would have produced.

Both come from one pass over the child rows after ``n`` (grandchildren per child) has been
pre-aggregated, so no fan-out rows are ever materialised or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_children(children: DataFrame, keys: list[str], n: str = "n",
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Per ``keys``: children, child_rows (as-is), grandchildren, plus ``extra`` aggregates."""
    aggs = [
        F.count(F.lit(1)).alias("children"),
        F.sum(F.greatest(F.col(n), F.lit(1))).cast("bigint").alias("child_rows"),
        F.sum(F.col(n)).cast("bigint").alias("grandchildren"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return children.groupBy(*keys).agg(*aggs)
