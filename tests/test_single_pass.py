"""Feeds and files are read once: what a job returns comes from tables that it has stored, never from its input again."""

import pytest
from pyspark.sql import functions as F

from terrastat import jobs
from terrastat.plans import history, load
from terrastat.session import stored
from terrastat.sources.records import read_records
from terrastat.tables import Register


@pytest.mark.parametrize("name", ["site_load", "staff_load", "load_profile_sites", "load_profile_staff", "csv_read_sites",
                                  "csv_read_staff", "site_feed_rejects", "staff_feed_rejects"])
def test_results_do_not_read_the_input_again(spark, sf0001, name):
    files = getattr(jobs, name)(spark, sf0001).inputFiles()
    assert files and not any(file.startswith(f"file://{sf0001}") for file in files)


def test_staff_lines_are_deduplicated_once_for_numbering(spark, sf0001, monkeypatch):
    read = []
    monkeypatch.setattr(load, "staff_load", lambda lines, sites, f=load.staff_load: read.extend(lines.inputFiles()) or f(lines, sites))
    assert jobs.staff_load(spark, sf0001).count() == jobs.staff_feed_clean(spark, sf0001).count()
    assert read and not any("staff_feed" in file for file in read)


def test_only_lines_with_a_site_name_are_joined_to_sites(spark, monkeypatch):
    """Made-up lines: names that are missing in several ways, unknown, or borne by two sites, and a missing line number."""
    names = [None, "", "nan", "NaN", "unknown", "A", "A", "B", "A"]
    lines = spark.createDataFrame([("b", i or None, name) for i, name in enumerate(names)], "batch_id string, line_no bigint, site_name string")
    others = [c for c in load.STAFF_LOAD_COLUMNS if c not in ("staff_id", "site_id", *lines.columns)]
    lines = lines.select("*", *(F.lit("x").alias(c) for c in [*others, "status"]))
    sites = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, "nan"), (5, ""), (6, None)], "site_id bigint, site_name string")
    joined = []
    monkeypatch.setattr(load, "left_lookup", lambda fact, *rest, f=load.left_lookup, **more: joined.append(fact.count()) or f(fact, *rest, **more))
    rows = load.staff_load(lines, sites)
    assert rows.columns == load.STAFF_LOAD_COLUMNS and dict(rows.dtypes)["site_id"] == "bigint"
    assert [(r.staff_id, r.site_name, r.site_id) for r in rows.orderBy("staff_id").collect()] == [
        (i + 1, name, {"A": 3, "B": 2}.get(name)) for i, name in enumerate(names)]
    assert joined == [6]
    # The second key keeps a frequent name from being tied to the shuffle that groups the sites.
    join = next(line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line)
    assert join.count("__null_key_salt") == 2


def test_exports_return_what_they_wrote(spark, sf0001, tmp_path):
    staff = jobs.report_bundle_export(spark, sf0001, out_root=str(tmp_path))
    assert staff.inputFiles() == []
    names = [tuple(r) for r in staff.select("last_name", "first_name", "staff_id").collect()]
    assert names == sorted(names, key=lambda r: (r[0].encode(), r[1].encode(), r[2])) and names


def test_line_counts_of_odd_rows(spark):
    lines = spark.createDataFrame([("a", "x", "1"), ("a", "x", "2"), (None, "x", "1"), ("", None, None), ("a", "x", "1")],
                                  "kind string, area string, district string")
    kinds, areas = load.line_counts(lines, ["kind"], ["area", "district"])
    assert {tuple(r) for r in kinds.collect()} == {("a", 3), (None, 1), ("", 1)}
    assert {tuple(r) for r in areas.collect()} == {("x", "1", 3), ("x", "2", 1), (None, None, 1)}
    assert load.all_lines(kinds, "n").first().n == load.all_lines(areas, "n").first().n == 5
    nothing, _ = load.line_counts(lines.limit(0), ["kind"], ["area"])
    assert nothing.isEmpty() and load.all_lines(nothing, "n").first().n == 0


def test_stored_tables_may_be_empty(spark):
    empty = stored(spark.createDataFrame([], "id long, name string"))
    assert empty.columns == ["id", "name"] and empty.isEmpty()


def test_quotes_of_a_file_are_matched_once_and_lines_stay_in_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name;note\n"x";"1\n2"\n"y";"3"\n')
    read = read_records(spark, str(tmp_path / "a.csv"))
    assert not any(file.endswith("a.csv") for file in read.inputFiles())
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_newest_lines_are_found_once_for_a_merge(spark, sf0001):
    reg = Register.read(spark, sf0001)
    merged = history.staff_register_merge(reg.staff, reg.sites, jobs.staff_feed_clean(spark, sf0001))
    assert not any("staff_feed" in file for file in merged.inputFiles())


def test_staffing_by_month_reads_the_periods_once(spark, sf0001):
    plan = jobs.site_staffing_by_month(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "job#" not in plan.split("Relation [")[0]


def test_names_are_compared_once_and_only_similar_pairs_are_shuffled(spark, sf0001):
    plan = jobs.staff_site_name_matching(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    compared = [line for line in plan.splitlines() if "Join" in line and "rarer#" in line]
    assert len(compared) == 1
