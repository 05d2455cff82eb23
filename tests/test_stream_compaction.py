"""The stream's change log is compacted without changing what it says."""

from sqlcheck import assert_same, duck

from terrastat.streaming import site_counts
from terrastat.tables import read_table


def test_compacted_log_gives_the_same_counts(spark, sf0001, tmp_path):
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    read_table(spark, sf0001, "staff_feed").repartition(5).write.parquet(inbox)
    site_counts.run_site_counts(spark, inbox, "*.parquet", work, max_files_per_trigger=1, compact_every=2)
    covered, state = site_counts.compacted(spark, work)
    assert covered == 3 and state.select("epoch").distinct().count() > 1
    assert state.count() == state.select("site_name", "staff_no").distinct().count()
    counts = site_counts.site_counts(spark, work)
    assert_same(counts, duck(sf0001), site_counts.STAFF_FEED_STREAM_SITE_COUNTS_SQL, ordered=False)
    # Of the changes only those after the compacted ones are read.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(epoch" in plan and "> 3)]" in plan

    site_counts.compact_changes(spark, work, 3)
    assert site_counts.compacted(spark, work)[1].inputFiles() == state.inputFiles()
    site_counts.compact_changes(spark, work, 4)
    assert site_counts.compacted(spark, work)[0] == 4
    assert_same(site_counts.site_counts(spark, work), duck(sf0001), site_counts.STAFF_FEED_STREAM_SITE_COUNTS_SQL, ordered=False)
