"""Comment actions appended to the comments table as they arrive.

Each micro-batch writes its new comment rows (stripped, blanks dropped,
author name looked up) as one delta; the table is the stored comments
plus every delta.  The seq de-duplication state and the batch-id keyed
deltas make the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.merge import COMMENT, new_comments
from reelrank.session import new_work_dir
from reelrank.streaming import source
from reelrank.sources.tables import SCHEMAS, read_table, table_path


def start_comment_append(spark: SparkSession, actions_source: str, accounts: DataFrame, root: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    source.use_rocksdb_state(spark)
    stream = source.distinct_actions(source.action_stream(spark, actions_source, max_files_per_trigger)
                                     .filter(F.col("kind") == COMMENT))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        source.write_delta(new_comments(batch, accounts), root, batch_id)

    return source.start(stream, root, on_batch, available_now)


def compact_comments(spark: SparkSession, root: str) -> int | None:
    return source.compact(spark, root, SCHEMAS["movie_comments"], lambda df: df)


def read_comments(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    appended = source.read_state(spark, root, SCHEMAS["movie_comments"], lambda df: df)
    cols = ["comment_id", "user_id", "username", "movie_id", "text", "created_at"]
    return stored.select(*cols).unionByName(appended.select(*cols))


def stream_comment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-comments")
    accounts = read_table(spark, data_dir, "accounts")
    start_comment_append(spark, table_path(data_dir, "web_actions"), accounts, root).awaitTermination()
    return read_comments(spark, read_table(spark, data_dir, "movie_comments"), root)
