"""The register load: every stage against its defining SQL, the full refresh and its guards."""

import pytest

from terrastat import jobs
from terrastat.plans import ledger, load
from terrastat.sinks import publish
from terrastat.sources import feeds
from terrastat.streaming import site_counts

from sqlcheck import assert_same, duck

CASES = [
    ("site_feed_clean", feeds.SITE_FEED_CLEAN_SQL, False),
    ("site_feed_rejects", feeds.SITE_FEED_REJECTS_SQL, False),
    ("staff_feed_clean", feeds.STAFF_FEED_CLEAN_SQL, False),
    ("staff_feed_rejects", feeds.STAFF_FEED_REJECTS_SQL, False),
    ("area_dimension", load.AREA_DIMENSION_SQL, False),
    ("area_dimension_append", load.AREA_DIMENSION_APPEND_SQL, False),
    ("site_load", load.SITE_LOAD_SQL, False),
    ("staff_load", load.STAFF_LOAD_SQL, False),
    ("staff_number_duplicates", load.STAFF_NUMBER_DUPLICATES_SQL, False),
    ("staff_unresolved_sites", load.STAFF_UNRESOLVED_SITES_SQL, False),
    ("load_profile_sites", load.LOAD_PROFILE_SITES_SQL, True),
    ("load_profile_staff", load.LOAD_PROFILE_STAFF_SQL, True),
    ("load_final_stats", load.LOAD_FINAL_STATS_SQL, True),
    ("register_integrity_checks", load.REGISTER_INTEGRITY_CHECKS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_load_stage_matches_sql(spark, data_root, folder, name, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_clean_and_rejects_partition_distinct_lines(spark, sf001):
    from terrastat.tables import read_table
    for feed_name, clean, rejects in (("site_feed", feeds.site_feed_clean,
                                       feeds.site_feed_rejects),
                                      ("staff_feed", feeds.staff_feed_clean,
                                       feeds.staff_feed_rejects)):
        feed = read_table(spark, sf001, feed_name)
        distinct = feed.select("batch_id", "line_no").distinct().count()
        assert clean(feed).count() + rejects(feed).count() == distinct


def test_append_is_idempotent(spark, sf001):
    from terrastat.tables import read_table
    site_clean = feeds.site_feed_clean(read_table(spark, sf001, "site_feed"))
    once = load.area_dimension_append(read_table(spark, sf001, "areas"), site_clean)
    twice = load.area_dimension_append(once, site_clean)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_full_refresh_publishes_and_guards(spark, sf001, tmp_path):
    target = str(tmp_path / "register")
    row = jobs.register_full_refresh(spark, sf001, target=target).first()
    assert row.areas == publish.read_published(spark, target, "areas").count()
    assert row.sites == publish.read_published(spark, target, "sites").count()
    dups = jobs.staff_number_duplicates(spark, sf001).count()
    assert row.duplicate_staff_numbers == dups
    assert row.staff_written == (dups == 0)
    if dups:
        assert publish.current_version(spark, target, "staff") is None
    unresolved = jobs.staff_unresolved_sites(spark, sf001).groupBy().sum("lines").first()[0]
    assert row.unresolved_site_refs == (unresolved or 0)
    old_sites = publish.read_published(spark, target, "sites")
    old_rows = sorted(old_sites.collect())
    again = jobs.register_full_refresh(spark, sf001, target=target).first()
    assert again == row
    # the previous version stays readable and the new one has the same content
    assert sorted(old_sites.collect()) == old_rows
    assert sorted(publish.read_published(spark, target, "sites").collect()) == old_rows


def test_staff_table_written_when_numbers_are_unique(spark, tmp_path):
    from datetime import datetime
    from terrastat.schemas import SITE_FEED, STAFF_FEED
    at = datetime(2024, 5, 2, 8, 0)
    # Made-up feed rows for the test.
    site_rows = [("S20240501-0", 2, at, " École A ", "elementaire", "Mama", "Tivaro", "", "Public",
                  "", "Dir A", "77 1", ""),
                 ("S20240501-0", 3, at, "École B", "elementaire", "mama", "Garlo", "", "Privé",
                  "", "", "", "")]
    staff_rows = [("P20240501-0", 2, at, "1/A", "DIOP", "Awa", "F", "École A", "", "", "", "", "",
                   "", "", ""),
                  ("P20240501-0", 3, at, "2/B", "FALL", "Ali", "M", "Ailleurs", "", "", "", "", "",
                   "", "", "")]
    site_feed = spark.createDataFrame(site_rows, SITE_FEED)
    staff_feed = spark.createDataFrame(staff_rows, STAFF_FEED)
    target = str(tmp_path / "reg")
    row = load.register_full_refresh(spark, site_feed, staff_feed, target, "v1").first()
    assert row.staff_written and row.duplicate_staff_numbers == 0
    staff = publish.read_published(spark, target, "staff").orderBy("staff_id").collect()
    assert [s.site_id for s in staff] == [1, None]
    assert row.unresolved_site_refs == 1


def test_ledger_restart_records_each_batch_once(spark, sf0001, tmp_path):
    root = str(tmp_path / "ledger")
    first = jobs.feed_batch_ledger(spark, sf0001, ledger_root=root)
    second = jobs.feed_batch_ledger(spark, sf0001, ledger_root=root)
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.count() == first.select("feed", "batch_id").distinct().count()
    assert_same(first, duck(sf0001), ledger.FEED_BATCH_LEDGER_SQL, ordered=False)


def test_stream_restart_counts_once(spark, sf0001, tmp_path):
    work = str(tmp_path / "stream")
    first = jobs.staff_feed_stream_site_counts(spark, sf0001, work_dir=work)
    rows = sorted(first.collect())
    again = jobs.staff_feed_stream_site_counts(spark, sf0001, work_dir=work)
    assert sorted(again.collect()) == rows
    assert_same(again, duck(sf0001), site_counts.STAFF_FEED_STREAM_SITE_COUNTS_SQL,
                ordered=False)


def test_ledger_flags_late_batches_in_any_time_zone(spark, data_root):
    from terrastat.tables import read_table
    data_dir = f"{data_root}/sf0.1"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Pacific/Honolulu", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = ledger.feed_batch_ledger(read_table(spark, data_dir, "site_feed"),
                                            read_table(spark, data_dir, "staff_feed"))
            assert sorted((r.feed, r.batch_id, r.late) for r in rows.collect()) == sorted(
                (r[0], r[1], r[8]) for r in duck(data_dir).execute(
                    ledger.FEED_BATCH_LEDGER_SQL).fetchall())
            assert rows.where("late").count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pending_rows_skip_recorded_batches(spark, sf0001, tmp_path):
    from terrastat.tables import read_table
    site_feed = read_table(spark, sf0001, "site_feed")
    staff_feed = read_table(spark, sf0001, "staff_feed")
    root = str(tmp_path / "ledger")
    recorded = ledger.update_ledger(spark, root, site_feed.limit(0), staff_feed)
    assert ledger.pending_rows(staff_feed, recorded, "staff").count() == 0
    assert ledger.pending_rows(site_feed, recorded, "site").count() == site_feed.count()
    recorded = ledger.update_ledger(spark, root, site_feed, staff_feed)
    assert ledger.pending_rows(site_feed, recorded, "site").count() == 0
    assert recorded.count() == recorded.select("feed", "batch_id").distinct().count()


def test_stream_resumes_across_files_without_double_counting(spark, sf0001, tmp_path):
    import shutil
    from pyspark.sql import functions as F
    feed = spark.read.parquet(f"{sf0001}/staff_feed.parquet")
    batches = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    first = feed.where(F.col("batch_id") == batches[0])
    # the second file repeats a slice of the first one's lines: they must count once
    second = feed.where(F.col("batch_id") != batches[0]).unionByName(first.limit(50))
    staging = tmp_path / "staging"
    first.coalesce(1).write.parquet(str(staging / "a"))
    second.coalesce(1).write.parquet(str(staging / "b"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def part(name):
        return next(p for p in (staging / name).iterdir() if p.name.endswith(".parquet"))

    shutil.copy(part("a"), inbox / "feed-1.parquet")
    work = str(tmp_path / "work")
    site_counts.run_site_counts(spark, str(inbox), "*.parquet", work)
    shutil.copy(part("b"), inbox / "feed-2.parquet")
    site_counts.run_site_counts(spark, str(inbox), "*.parquet", work)
    got = site_counts.site_counts(spark, work)
    assert_same(got, duck(sf0001), site_counts.STAFF_FEED_STREAM_SITE_COUNTS_SQL, ordered=False)


def test_refresh_runs_only_for_new_batches(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from terrastat.tables import read_table
    site_feed = read_table(spark, sf001, "site_feed")
    staff_feed = read_table(spark, sf001, "staff_feed")
    target, root = str(tmp_path / "reg"), str(tmp_path / "ledger")
    first_batch = sorted(r.batch_id for r in site_feed.select("batch_id").distinct().collect())[0]
    partial = site_feed.where(F.col("batch_id") == first_batch)
    assert load.refresh_when_new_batches(spark, partial, staff_feed, target, root) is not None
    assert load.refresh_when_new_batches(spark, partial, staff_feed, target, root) is None
    report = load.refresh_when_new_batches(spark, site_feed, staff_feed, target, root)
    assert report is not None
    assert report.first().sites == publish.read_published(spark, target, "sites").count()
    assert load.refresh_when_new_batches(spark, site_feed, staff_feed, target, root) is None
