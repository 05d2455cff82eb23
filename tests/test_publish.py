"""Table publication: immutable versions, the latest recorded version is current, a version is
never written twice, and readers of an older version are not disturbed."""

import pytest

from terrastat.sinks import publish


def test_versions_and_current(spark, tmp_path):
    root = str(tmp_path / "tables")
    assert publish.current_version(spark, root, "t") is None
    with pytest.raises(FileNotFoundError):
        publish.read_published(spark, root, "t")
    publish.publish(spark.range(3), root, "t", "20240101T000000-a")
    old = publish.read_published(spark, root, "t")
    publish.publish(spark.range(5), root, "t", "20240102T000000-b")
    assert publish.current_version(spark, root, "t") == "20240102T000000-b"
    assert publish.read_published(spark, root, "t").count() == 5
    assert old.count() == 3
    with pytest.raises(Exception):
        publish.publish(spark.range(1), root, "t", "20240101T000000-a")
    assert publish.read_published(spark, root, "t").count() == 5


def test_failed_write_publishes_nothing(spark, tmp_path):
    from pyspark.sql import functions as F
    root = str(tmp_path / "tables")
    publish.publish(spark.range(2), root, "t", "v1")
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish.publish(bad, root, "t", "v2")
    assert publish.current_version(spark, root, "t") == "v1"
    assert publish.read_published(spark, root, "t").count() == 2


def test_commit_folder_moves_once(spark, tmp_path):
    staging, final = str(tmp_path / "staging"), str(tmp_path / "final" / "x")
    spark.range(4).write.parquet(staging)
    assert publish.commit_folder(spark, staging, final)
    assert spark.read.parquet(final).count() == 4
    spark.range(1).write.parquet(staging)
    assert not publish.commit_folder(spark, staging, final)
    assert spark.read.parquet(final).count() == 4
