"""Latest rating per (user, movie) from rate actions read as a stream.

Each micro-batch writes, per pair it touches, the batch's highest-seq rate
action and its number of distinct rate actions.  Reading the sink keeps
the highest seq over all batches and sums the counts, so the result does
not depend on arrival order or batch size, and a late event_time never
changes the winner (seq decides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.numeric import epoch_seconds
from reelrank.operators.merge import RATE
from reelrank.session import new_work_dir
from reelrank.streaming import source
from reelrank.sources.tables import table_path

DELTA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("last", T.StructType([T.StructField("seq", T.LongType()),
                                        T.StructField("rating", T.DoubleType()),
                                        T.StructField("event_time", T.TimestampType())])),
    T.StructField("actions", T.LongType()),
])


def batch_delta(batch: DataFrame) -> DataFrame:
    return (batch.filter(F.col("kind") == RATE).groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("seq", "rating", "event_time")).alias("last"),
                 F.count(F.lit(1)).alias("actions")))


def start_rating_upserts(spark: SparkSession, actions_source: str, root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    source.use_rocksdb_state(spark)
    stream = source.distinct_actions(source.action_stream(spark, actions_source, max_files_per_trigger)
                                     .filter(F.col("kind") == RATE))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        source.write_delta(batch_delta(batch), root, batch_id)

    return source.start(stream, root, on_batch, available_now)


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """Fold deltas into one row per pair: highest-seq action, summed counts."""
    return deltas.groupBy("user_id", "movie_id").agg(F.max("last").alias("last"),
                                                     F.sum("actions").cast("bigint").alias("actions"))


def compact_rating_upserts(spark: SparkSession, root: str) -> int | None:
    return source.compact(spark, root, DELTA, merge_deltas)


def read_rating_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The current (user, movie) -> latest rating table."""
    merged = source.read_state(spark, root, DELTA, merge_deltas)
    return merged.select("user_id", "movie_id", F.col("last.rating").alias("rating"),
                         epoch_seconds(F.col("last.event_time")).alias("rated_at"),
                         F.col("last.seq").alias("last_seq"), F.col("actions").cast("bigint").alias("actions"))


def stream_rating_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the action table until caught up; return the sink."""
    root = new_work_dir(spark, "stream-rating-upserts")
    start_rating_upserts(spark, table_path(data_dir, "web_actions"), root).awaitTermination()
    return read_rating_upserts(spark, root)
