"""Live per-movie, per-day, per-kind action counts from the action stream.

Each micro-batch writes additive partial counts (actions, rating sum and
rating count) per (movie, UTC day, kind); the sink sums them.  No
watermark bounds the groups, so a row that arrives days late still counts
in its own day; the only streaming state is the seq de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.numeric import utc_date
from reelrank.operators.merge import RATE
from reelrank.session import new_work_dir
from reelrank.streaming import source
from reelrank.sources.tables import table_path

DELTA = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("kind", T.StringType()), T.StructField("actions", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()), T.StructField("rating_count", T.LongType()),
])


def batch_delta(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("movie_id").isNotNull())
            .groupBy("movie_id", utc_date(F.col("event_time")).alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("actions"), F.sum("rating").alias("rating_sum"),
                 F.count("rating").alias("rating_count")))


def start_movie_activity(spark: SparkSession, actions_source: str, root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    source.use_rocksdb_state(spark)
    stream = source.distinct_actions(source.action_stream(spark, actions_source, max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        source.write_delta(batch_delta(batch), root, batch_id)

    return source.start(stream, root, on_batch, available_now)


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """Fold deltas into one row per (movie, day, kind) by summing."""
    return deltas.groupBy("movie_id", "day", "kind").agg(
        F.sum("actions").cast("bigint").alias("actions"), F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").cast("bigint").alias("rating_count"))


def compact_movie_activity(spark: SparkSession, root: str) -> int | None:
    return source.compact(spark, root, DELTA, merge_deltas)


def read_movie_activity(spark: SparkSession, root: str) -> DataFrame:
    totals = source.read_state(spark, root, DELTA, merge_deltas)
    mean = F.when(F.col("kind") == RATE, F.try_divide(F.col("rating_sum"), F.col("rating_count")))
    return totals.select("movie_id", "day", "kind", F.col("actions").cast("bigint").alias("actions"),
                         mean.alias("mean_rating"))


def stream_movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-movie-activity")
    start_movie_activity(spark, table_path(data_dir, "web_actions"), root).awaitTermination()
    return read_movie_activity(spark, root)
