"""Size of the batches in which texts go to Python workers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows of a batch. Texts can be long, so a batch of Spark's default 10,000 could fill a worker's memory; and
#: an executor keeps a core busy while it waits for a worker that has its last batch.
BATCH_ROWS = 256


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` unchanged; its session sends Arrow batches of at most ``BATCH_ROWS`` from now on."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return texts


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside sends Arrow batches of at most ``rows``; for rows of several MB each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
