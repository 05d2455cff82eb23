"""Loading the register (areas, sites, staff) and the feeds as Parquet-backed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS
from .sinks.publish import current_version, version_path


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; Catalyst prunes columns and pushes filters.

    ``data_dir`` is a folder of Parquet tables or one that a load has published tables to; of these
    the current version is read.
    """
    version = current_version(spark, data_dir, name)
    path = table_path(data_dir, name) if version is None else version_path(data_dir, name, version)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class Register:
    """The three register tables. Every report is a function of one ``Register``."""

    areas: DataFrame
    sites: DataFrame
    staff: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Register":
        return cls(read_table(spark, data_dir, "areas"), read_table(spark, data_dir, "sites"),
                   read_table(spark, data_dir, "staff"))
