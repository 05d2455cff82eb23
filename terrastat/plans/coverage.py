"""Territorial coverage: how far every elementary school is from a secondary school."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: The cube around the globe is cut into this many cells a side, level by level; the last ones measure 400 m.
LEVELS = (8, 64, 512, 4096, 32768)
#: Levels with so few cells on the globe's surface (some 20,000 at most) that they can be broadcast.
SMALL_LEVELS = (8, 64)


def placed(sites: DataFrame) -> DataFrame:
    """Sites with valid coordinates, and their place as a point x, y, z on a globe of radius 1."""
    lon, lat = F.radians("coord_x"), F.radians("coord_y")
    return sites.where("coord_x BETWEEN -180 AND 180 AND coord_y BETWEEN -90 AND 90").withColumns({
        "x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def steps(axis: str, cells: int) -> Column:
    """Which of ``cells`` slices of an axis a coordinate lies in."""
    return F.least(F.floor((F.col(axis) + 1) * (cells / 2)), F.lit(cells - 1))


def cell(cells: int) -> Column:
    return (steps("x", cells) * cells + steps("y", cells)) * cells + steps("z", cells)


def straight(other: dict[str, Column]) -> Column:
    """Distance from x, y, z to another point, straight through the globe."""
    return F.sqrt(sum(((F.col(a) - c) * (F.col(a) - c) for a, c in other.items()), F.lit(0.0)))


def nearest_secondary_school(sites: DataFrame, origin: str = "elementaire", goal: str = "moyen_second") -> DataFrame:
    """For every placed elementary school its nearest secondary school and the distance in km.

    Both are NULL if there is no secondary school. Schools at the same point are searched for once. The search
    goes down a tree of cells: of the cells that hold secondary schools, a place keeps those that can
    be nearer than the nearest school known so far. So it never meets all schools of a region, and
    it finds the nearest one however far away it is.
    """
    located = placed(sites.select("site_id", "area_id", "site_type", "coord_x", "coord_y"))
    asking = located.where(F.col("site_type") == origin)
    goals = located.where(F.col("site_type") == goal).groupBy("x", "y", "z").agg(F.max("site_id").alias("site_id"))
    near = asking.select("x", "y", "z").distinct().withColumn("cell", cell(1))
    place, above = Window.partitionBy("x", "y", "z"), 1
    for level in LEVELS:
        inner = goals.groupBy(cell(above).alias("cell"), cell(level).alias("inner"),
                              *(steps(a, level).alias(f"step_{a}") for a in "xyz")).agg(
            F.min(F.struct("x", "y", "z")).alias("one"))
        if level in SMALL_LEVELS:
            inner = F.broadcast(inner)
        side = 2 / level
        centre = {a: (F.col(f"step_{a}") + 0.5) * side - 1 for a in "xyz"}
        near = (near.join(inner, "cell")
                .withColumn("known", F.min(straight({a: F.col("one")[a] for a in "xyz"})).over(place))
                # Half a cell's diagonal, and a little for rounding.
                .where(straight(centre) <= F.col("known") + side * 3 ** 0.5 / 2 + 1e-12)
                .select("x", "y", "z", F.col("inner").alias("cell")))
        above = level
    ends = goals.select(cell(above).alias("cell"), "site_id", F.struct("x", "y", "z").alias("one"))
    found = near.join(ends, "cell").groupBy("x", "y", "z").agg(
        F.min(F.struct(straight({a: F.col("one")[a] for a in "xyz"}).alias("away"), "site_id")).alias("best"))
    half = F.col("best.away") / 2
    return asking.join(found, ["x", "y", "z"], "left").select(
        "site_id", "area_id", F.col("best.site_id").alias("nearest_site_id"),
        (2 * EARTH_RADIUS_KM * F.asin(F.when(half > 1, 1.0).otherwise(half))).alias("distance_km"))
