"""Physical-plan properties: salted NULL keys are shuffle keys, scans are pruned and filtered,
no Python UDF runs in any register report, and hot keys are pre-aggregated before joins."""

import pytest

from terrastat import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = (spark.conf.get("spark.sql.autoBroadcastJoinThreshold"),
           spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old[0])
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", old[1])


def test_null_site_keys_are_spread_in_shuffle_joins(spark, sf001, no_broadcast):
    text = plan_text(jobs.view_staff_complete(spark, sf001))
    assert "SortMergeJoin" in text
    assert "hashpartitioning(site_id" in text and "__null_key_salt" in text.split(
        "hashpartitioning(site_id")[1].split(")")[0]


def test_staff_is_pre_aggregated_before_meeting_sites(spark, sf001, no_broadcast):
    text = plan_text(jobs.area_analysis_asis(spark, sf001))
    # partial aggregation on the staff side (map-side combine) precedes the first shuffle
    assert "partial_count" in text


@pytest.mark.parametrize("name", ["overview_stats", "site_listing_page", "staff_listing_page",
                                  "view_staff_complete", "district_staff", "report_kpis",
                                  "site_search_page", "corps_analysis"])
def test_no_python_udf(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.staff_by_job_top8(spark, sf001)
    scans = [ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan parquet" in ln]
    assert scans and all("ReadSchema: struct<job:string>" in ln for ln in scans)


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(jobs.sites_of_type(spark, sf001))
    assert "PushedFilters: [IsNotNull(site_type), EqualTo(site_type,daara)]" in text


def test_hot_site_is_split_by_adaptive_skew_join(spark, no_broadcast):
    from terrastat.operators.joins import staff_with_site
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # A third of all staff rows at site 1, the rest spread over 200 sites.
        staff = spark.range(0, 30000).selectExpr(
            "id AS staff_id", "CASE WHEN id % 3 = 0 THEN 1 ELSE id % 200 + 2 END AS site_id",
            "concat('name', id) AS last_name")
        sites = spark.range(1, 203).selectExpr("id AS site_id", "concat('site ', id) AS site_name")
        out = staff_with_site(staff, sites, "site_name")
        assert len(out.collect()) == 30000
        final = out._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["view_staff_complete", "view_site_complete", "site_staff_stats",
                                  "options_area_site_names", "staff_unassigned", "site_geo"])
def test_large_outputs_never_pass_through_one_partition(spark, sf001, no_broadcast, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "SinglePartition" not in text
