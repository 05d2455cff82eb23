"""Proposals of a site for staff who have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_unassigned
from ..operators.joins import staff_per_site
from ..operators.ranking import sequential_ids

#: Places of one site that are listed at once.
PLACES_AT_ONCE = 10_000


def placement_proposal(sites: DataFrame, staff: DataFrame) -> DataFrame:
    """A site for everyone without site and service: staff_id, site_id, strength.

    In the order of their ids, people go to the site with the fewest staff at that moment, of equal ones to the smallest
    id; ``strength`` is the site's number of staff from then on. Taken one by one that would be a long loop. But the
    places are filled in a fixed order, by strength and site id, up to a level that follows from how many sites
    have how many staff. So places and people are numbered side by side, and equal numbers meet.
    """
    waiting = staff.where(is_unassigned()).select("staff_id")
    strengths = staff_per_site(sites.select("site_id"), staff, "strength")
    # One row per distinct strength, far fewer than sites or staff.
    up_to_here = Window.orderBy("strength").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (strengths.groupBy("strength").agg(F.count(F.lit(1)).alias("n")).select(
        "strength", F.sum("n").over(up_to_here).alias("sites"), F.sum(F.col("n") * F.col("strength")).over(up_to_here).alias("there")))
    # The last strength that all weaker sites reach before everyone is placed, and the level that they reach then.
    top = (levels.crossJoin(waiting.agg(F.count(F.lit(1)).alias("people")))
           .where("sites * strength - there < people")
           .agg(F.max_by(F.expr("(people + there + sites - 1) div sites"), "strength").alias("top")))
    places = (strengths.crossJoin(top).where("strength < top")
              .select("site_id", "top", F.explode(F.expr(f"sequence(strength + 1, top, {PLACES_AT_ONCE}L)")).alias("first"))
              .select("site_id", F.explode(F.expr(f"sequence(first, least(top, first + {PLACES_AT_ONCE - 1}))")).alias("strength")))
    return (sequential_ids(waiting, ["staff_id"], "place").join(sequential_ids(places, ["strength", "site_id"], "place"), "place")
            .select("staff_id", "site_id", "strength"))


PLACEMENT_PROPOSAL_SQL = """
WITH own AS (SELECT s.site_id, count(p.staff_id) AS n FROM sites s LEFT JOIN staff p ON p.site_id = s.site_id GROUP BY s.site_id),
     people AS (SELECT staff_id, row_number() OVER (ORDER BY staff_id) AS place FROM staff
                WHERE site_id IS NULL AND (service IS NULL OR service = '')),
     top AS (SELECT ((SELECT count(*) FROM people) + sum(n)) // count(*) + 2 AS top FROM own),
     places AS (SELECT site_id, unnest(range(n + 1, (SELECT top FROM top)::BIGINT)) AS strength FROM own)
SELECT staff_id, site_id, strength
FROM people JOIN (SELECT *, row_number() OVER (ORDER BY strength, site_id) AS place FROM places) USING (place)
"""
