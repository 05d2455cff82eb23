"""Writing tables so that readers never see a half-written one, and nothing is ever deleted.

A table ``<root>/<name>`` is a set of immutable versions ``<root>/<name>/v=<version>``. A job
writes a new version completely, then records it by creating the marker file
``<root>/<name>/_published/<version>`` (written under a temporary name and renamed into place,
so it appears whole or not at all). The current version is the greatest recorded version name;
version names start with the UTC time of the run, so the latest publication wins. Until the
marker exists readers keep reading the previous version; a failed job leaves no marker; a rerun
publishes a new version. Old versions are kept (their retention is an operations decision).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file atomically: a temporary file renamed to ``path``."""
    fs, target, jvm = file_system(spark, path)
    fs.mkdirs(target.getParent())
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"._tmp-{uuid.uuid4().hex}")
    fs.create(tmp, False).close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not record {path}")


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, target, _ = file_system(spark, folder)
    if not fs.exists(target):
        return []
    return [st.getPath().getName() for st in fs.listStatus(target)
            if not st.getPath().getName().startswith(".")]


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def publish(df: DataFrame, root: str, name: str, version: str, options: dict[str, str] | None = None) -> str:
    """Write ``df`` as the new version ``version`` of table ``name``, then make it current.

    A version is written once: an existing version folder is an error, never overwritten, so
    readers of older versions are never disturbed.
    """
    path = version_path(root, name, version)
    df.write.mode("errorifexists").options(**options or {}).parquet(path)
    _create_marker(df.sparkSession, f"{root.rstrip('/')}/{name}/_published/{version}")
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = _list_names(spark, f"{root.rstrip('/')}/{name}/_published")
    return max(versions) if versions else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has no published version under {root}")
    return spark.read.parquet(version_path(root, name, version))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = file_system(spark, path)
    return bool(fs.exists(target))


def commit_folder(spark: SparkSession, staging: str, final: str) -> bool:
    """Move a fully written folder into place (one rename). False if ``final`` exists."""
    fs, src, jvm = file_system(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))
