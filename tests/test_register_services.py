"""Placement, monthly staffing, sheets, directory pages, search and incremental loads."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_same, duck

from terrastat import jobs
from terrastat.plans import directory, history, increments, placement, search, sheets
from terrastat.schemas import AREA, SITE, STAFF
from terrastat.tables import Register

QUERIES = [(jobs.placement_proposal, placement.PLACEMENT_PROPOSAL_SQL), (jobs.site_staffing_by_month, history.SITE_STAFFING_BY_MONTH_SQL),
           (jobs.site_sheets, sheets.SITE_SHEETS_SQL), (jobs.staff_directory_pages, directory.STAFF_DIRECTORY_PAGES_SQL),
           (jobs.register_search, search.REGISTER_SEARCH_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_equals_its_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=False)


@pytest.mark.parametrize("seed", range(4))
def test_placement_equals_placing_one_by_one(spark, monkeypatch, seed):
    """A made-up register with few or many sites, some of them far stronger than others."""
    monkeypatch.setattr(placement, "PLACES_AT_ONCE", 7)
    rnd = random.Random(seed)
    sites = rnd.sample(range(100), [1, 5, 30, 0][seed])
    staff = [(i, rnd.choice([None, None, None, *sites[:3], 999]), rnd.choice([None, "", " "])) for i in rnd.sample(range(500), 200)]
    strength = {s: sum(r[1] == s for r in staff) for s in sites}
    expected = []
    for i, site, service in sorted(staff, key=lambda r: r[0]):
        if site is None and not service and sites:
            best = min(sites, key=lambda s: (strength[s], s))
            strength[best] += 1
            expected.append((i, best, strength[best]))
    found = placement.placement_proposal(spark.createDataFrame([(s,) for s in sites], "site_id bigint"),
                                         spark.createDataFrame(staff, "staff_id bigint, site_id bigint, service string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_a_page_opens_alone(spark, sf001, tmp_path):
    index = jobs.staff_directory_pages(spark, sf001, target=str(tmp_path), per_page=20)
    assert index.agg(F.sum("staff")).first()[0] == spark.read.parquet(os.path.join(sf001, "staff.parquet")).count()
    for number in (1, 17):
        page = directory.read_page(spark, str(tmp_path), number)
        listed = jobs.staff_listing_page(spark, sf001, search="", gender="", page=number, per_page=20)
        rows, entry = page.collect(), index.where(F.col("page") == number).first()
        assert (rows[0].staff_id, rows[-1].staff_id, len(rows)) == (entry.first_staff_id, entry.last_staff_id, entry.staff)
        assert page.columns == STAFF.names
        assert [r.staff_id for r in listed.collect()] == [r.staff_id for r in rows]
    plan = page._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,17)]" in plan


def test_search_rules(spark, tmp_path):
    """A made-up register with names that only differ in case, accents, wildcards and backslashes."""
    names = ["École KA", "ecole ka", "K_A", "a\\b", "100%", "Kaolack", None, "x"]
    site = lambda i, n: tuple({"site_id": i, "site_name": n or "", "code": None if n else "ka1", "director": n}.get(c) for c in SITE.names)
    register = Register(spark.createDataFrame([], AREA), spark.createDataFrame([site(i, n) for i, n in enumerate(names)], SITE),
                        spark.createDataFrame([], STAFF))
    search.write_index(register, str(tmp_path), "1")
    texts = ["KA", "École", "école", "k_a", "\\", "0%", "  kaolack ", "Kaolack", "", " ", "nowhere", "ol%ck", "%", "___________"]
    together = {tuple(r) for r in search.search(spark, str(tmp_path), texts).collect()}
    one_by_one = {tuple(r) for t in texts for r in search.search(spark, str(tmp_path), [t]).collect()}
    assert together == one_by_one
    found = {t: {i for text, _, i, _ in together if text == t} for t in texts}
    assert found["KA"] == {0, 1, 5, 6} and found["École"] == {0} and found["école"] == set() and found["k_a"] == {2}
    assert found["\\"] == {3} and found["0%"] == {4} and found["Kaolack"] == found["ol%ck"] == {5} and found["%"] == set(range(8))
    assert found["nowhere"] == found["___________"] == set()


def test_only_changed_batches_are_read(spark, tmp_path):
    """Made-up lines: a batch is added, one is sent again with fewer lines, one is withdrawn."""
    def record(load, site_lines, staff_lines, batches):
        return increments.record_load(str(tmp_path), load, spark.createDataFrame(site_lines, "batch_id string, site_name string, area_name string"),
                                      spark.createDataFrame(staff_lines, "batch_id string, staff_no string, site_name string"),
                                      spark.createDataFrame(batches, "feed string, batch_id string"))

    assert record(1, [("s1", "A", "Mama"), ("s1", "B", ""), ("s2", "C", "Mama")],
                  [("p1", "1", "A"), ("p1", "2", "C"), ("p2", "2", "nan"), ("p2", "3", "")],
                  [("site", "s1"), ("site", "s2"), ("staff", "p1"), ("staff", "p2")])
    assert record(2, [("s3", "D", "Kasi")], [("p1", "2", "C")], [("site", "s2"), ("site", "s3"), ("staff", "p1")])
    assert not record(2, [("s4", "E", "Kasi")], [], [("site", "s4")])
    figures = [tuple(increments.load_figures(spark, str(tmp_path), load).first()) for load in (1, 2)]
    assert figures == [(1, 3, 3, 1, 4, 3, 1, 1), (2, 3, 3, 2, 3, 2, 1, 2)]


def test_shares_and_default_texts(spark):
    from terrastat.functions import metrics
    parts = spark.createDataFrame([(1, 16), (5, 11), (0, 3), (0, 0), (7, 7), (1, 2000)], "a bigint, b bigint")
    assert [r[0] for r in parts.select(metrics.format_percent("a", "b")).collect()] == ["6.3%", "45.5%", "0.0%", "0%", "100.0%", "0.1%"]
    texts = spark.createDataFrame([(None,), ("",), (" ",), ("x",)], "t string").select(metrics.default_text("t", "-")).collect()
    assert [r[0] for r in texts] == ["-", "-", " ", "x"]
