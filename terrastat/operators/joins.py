"""Joins along the register hierarchy (staff → site → area) without fan-out or hot tasks.

Design rules:

* Every join is an equi LEFT join from a fact to a dimension keyed by a unique column, so a fact
  row is never lost or repeated.
* Broadcast is left to Spark's size checks (``autoBroadcastJoinThreshold`` at planning time and
  the adaptive switch on measured shuffle sizes at run time); beyond them Spark falls back to a
  sort-merge join, where adaptive execution splits a hot key's partition.
* Fact rows whose key is NULL can never match. In a shuffle join they would all hash to one task
  (up to half of all staff have no site), so they get a spread-out salt instead.
* Counts of children are aggregated before they are joined to parents (partial aggregation
  collapses hot keys map-side), so no parent is ever repeated per child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_NULL_KEY_SPREAD = 64
_SALT = "__null_key_salt"


def null_key_spread(spark) -> int:
    """Salt values for NULL keys: as many as the session's shuffle partitions (at least 64), so
    NULL-key rows spread like any other key however large the table."""
    return max(MIN_NULL_KEY_SPREAD, int(spark.conf.get("spark.sql.shuffle.partitions")))


def left_lookup(fact: DataFrame, dim: DataFrame, key: str, spread_by: str | Column | None = None,
                buckets: int | None = None) -> DataFrame:
    """Left join ``fact`` to ``dim`` on the column ``key`` present in both.

    ``dim`` must be unique on ``key`` (a dimension, or a pre-aggregate keyed by it). When
    ``spread_by`` is given, fact rows with a NULL key are salted by a hash of that column so a
    shuffle join spreads them over ``buckets`` tasks (default ``null_key_spread``); matching
    rows keep salt 0 on both sides.
    """
    if spread_by is None:
        return fact.join(dim, on=key, how="left")
    buckets = buckets or null_key_spread(fact.sparkSession)
    spread = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread), F.lit(buckets)) + 1
                  ).otherwise(F.lit(0))
    salted_fact = fact.withColumn(_SALT, salt)
    # The dimension's salt is 0 for every row, written as an expression over its key: a literal
    # 0 would be folded into a filter by the optimizer and stop being a join (shuffle) key.
    salted_dim = dim.withColumn(_SALT,
                                F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key)) * 0))
    return salted_fact.join(salted_dim, on=[key, _SALT], how="left").drop(_SALT)


def area_attrs(areas: DataFrame, *cols: str) -> DataFrame:
    """Area dimension projected to its key and ``cols`` (e.g. area_name, district)."""
    return areas.select("area_id", *cols)


def with_area(sites: DataFrame, areas: DataFrame, *cols: str,
              spread_by: str | None = "site_id") -> DataFrame:
    """Sites with the given area columns (NULL when the area is missing or unknown)."""
    return left_lookup(sites, area_attrs(areas, *cols), "area_id", spread_by)


def child_counts(child: DataFrame, fk: str, name: str = "n",
                 where: Column | None = None) -> DataFrame:
    """Rows of ``child`` per non-NULL ``fk`` (partial aggregation absorbs hot keys)."""
    rows = child.where(F.col(fk).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(fk).agg(F.count(F.lit(1)).alias(name))


def with_child_counts(parent: DataFrame, key: str, counts: DataFrame, name: str = "n",
                      fk: str | None = None) -> DataFrame:
    """``parent`` plus column ``name`` = number of children (0 when none)."""
    counts = counts if fk in (None, key) else counts.withColumnRenamed(fk, key)
    return parent.join(counts, on=key, how="left").withColumn(
        name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def staff_per_site(sites: DataFrame, staff: DataFrame, name: str = "n") -> DataFrame:
    """Every site with ``name`` = number of staff rows carrying its site_id."""
    return with_child_counts(sites, "site_id", child_counts(staff, "site_id", name), name)


def staff_with_site(staff: DataFrame, sites: DataFrame, *site_cols: str,
                    areas: DataFrame | None = None, area_cols: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Staff rows with columns of their site and of the site's area (NULL when unknown)."""
    site_dim = sites.select("site_id", *site_cols, *(("area_id",) if areas is not None else ()))
    if areas is not None:
        if "area_id" in site_cols:
            raise ValueError("area_id is carried implicitly when areas are given")
        site_dim = with_area(site_dim, areas, *area_cols, spread_by="site_id")
        site_dim = site_dim.drop("area_id")
    return left_lookup(staff, site_dim, "site_id", spread_by="staff_id")
