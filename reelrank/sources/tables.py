"""Declared schemas of the service's tables and reads that use them.

Reading with a declared ``StructType`` skips schema inference, fails fast
when a file drifts, and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("poster", T.StringType()),
    T.StructField("backdrop", T.StringType()),
    T.StructField("overview", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("password_hash", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("added_at", T.LongType()),
])

MOVIE_COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WEB_ACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("body", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
])

RECOMMENDATIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("predicted_rating", T.DoubleType()),
    T.StructField("raw_prediction", T.DoubleType()),
    T.StructField("generated_at", T.TimestampType()),
])

MOVIE_METADATA = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("match_rank", T.IntegerType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("overview", T.StringType()),
])

DAT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "users": USERS,
    "accounts": ACCOUNTS,
    "ratings": RATINGS,
    "watchlist": WATCHLIST,
    "movie_comments": MOVIE_COMMENTS,
    "web_actions": WEB_ACTIONS,
    "recommendations": RECOMMENDATIONS,
    "movie_metadata": MOVIE_METADATA,
    "dat_lines": DAT_LINES,
}

# The service's tables, in the order reports list them.
TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Scan one table of the data set with its declared schema.

    ``fmt`` and ``options`` pass through to ``DataFrameReader`` so a
    connector-backed source can be read the same way.
    """
    reader = spark.read.format(fmt).schema(SCHEMAS[name])
    if options:
        reader = reader.options(**options)
    if fmt == "parquet":
        return reader.load(table_path(data_dir, name))
    return reader.load()


class Tables:
    """Lazy, cached-by-name access to the tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]
