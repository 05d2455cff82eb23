"""As-of join, and the places of staff on a date."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same, duck

from terrastat import jobs
from terrastat.operators.asof import as_of
from terrastat.plans import history


def test_equals_a_search_through_all_facts(spark):
    rng = random.Random(3)
    facts = [(rng.choice(["a", "b", None]), rng.choice([None, *range(0, 40, 2)]), i) for i in range(60)]
    # One fact per key and time, so that the answer is unique.
    facts = list({fact[:2]: fact for fact in facts}.values())
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-3, 45)])) for i in range(200)]
    found = as_of(spark.createDataFrame(rows, "id int, name string, fact int"), spark.createDataFrame(
        facts, "name string, since int, value int"), "name", F.col("fact"), "since", "id").toDF("id", "name", "moment", "fact")

    def newest(name, moment):
        known = [(since, value) for key, since, value in facts
                 if None not in (key, since, name, moment) and key == name and since <= moment]
        return max(known)[1] if known else None

    assert {(r.id, r.fact and r.fact.value) for r in found.collect()} == {(i, newest(name, at)) for i, name, at in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_places_equal_their_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(jobs.staff_place_on_date(spark, data_dir), duck(data_dir), history.STAFF_PLACE_ON_DATE_SQL, ordered=False)


def test_places_on_a_given_date_without_a_range_join(spark, sf0001):
    found = jobs.staff_place_on_date(spark, sf0001, "2024-06-30")
    periods = jobs.staff_assignment_history(spark, sf0001).where(
        "start_date <= '2024-06-30' AND (end_date IS NULL OR end_date > '2024-06-30')")
    known = {r.staff_no: r.site_name for r in periods.collect()}
    rows = found.collect()
    assert {r.date for r in rows} == {datetime.date(2024, 6, 30)} and known
    assert all(r.file_site_name == known.get(r.staff_no) for r in rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
