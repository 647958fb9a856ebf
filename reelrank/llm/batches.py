"""Bounds what whole texts take of memory on their way to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import new_work_dir

BATCH_ROWS = 1000  # Spark's own default is 10,000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send texts in batches of ``BATCH_ROWS``, which bounds buffers on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Compute what Python makes of texts once, in small batches, and read it back from the shared folder."""
    spark = frame.sparkSession
    location = new_work_dir(spark, name)
    with small_batches(spark):
        frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)
