"""Backup of the register as one delimited file per table, and the way back.

Fields are separated by ``;``. Texts are always quoted, so an empty text differs from a missing value, and separators, quotes
(doubled) and line breaks inside them stay. Numbers keep every digit; times carry their microseconds and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from ..schemas import AREA, SITE, STAFF
from ..sources.delimited import split_fields, unquote
from ..sources.records import read_records
from ..tables import Register
from .publish import publish
from .single_file import write_one_file

TABLES = {"areas": AREA, "sites": SITE, "staff": STAFF}


def as_field(name: str, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        text = F.concat(F.lit('"'), F.replace(F.col(name), F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(kind, TimestampType):
        text = F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit(""))


def back_up(table: DataFrame, path: str) -> str:
    """Write ``table`` to the new file ``path``, with its column names in the first line."""
    fields = [as_field(f.name, f.dataType) for f in table.schema]
    return write_one_file(table.select(F.concat_ws(";", *fields).alias("line")), ";".join(table.columns), path)


def restore(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table in a file that ``back_up`` wrote; columns are found by name, absent ones are NULL."""
    first = spark.read.option("lineSep", "\n").text(path).where("_metadata.file_block_start = 0").first()
    names = first.value.rstrip("\r").split(";") if first else []
    fields = read_records(spark, path, "UTF-8").where("line_no > 1").select(
        F.transform(split_fields("line_text"), lambda field: F.when(field != "", unquote(field))).alias("fields"))
    value = lambda f: F.col("fields")[names.index(f.name)] if f.name in names else F.lit(None)
    return fields.select(*(value(f).cast(f.dataType).alias(f.name) for f in schema))


def back_up_register(register: Register, folder: str) -> dict[str, str]:
    """One file for each table of the register; returns their paths by table."""
    return {name: back_up(getattr(register, name), f"{folder.rstrip('/')}/{name}.csv") for name in TABLES}


def restore_register(spark: SparkSession, folder: str, target: str, version: str) -> Register:
    """Publish the tables of a backup as a register under ``target``."""
    for name, schema in TABLES.items():
        publish(restore(spark, f"{folder.rstrip('/')}/{name}.csv", schema), target, name, version)
    return Register.read(spark, target)
