"""Data-quality queries and the preparation of model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profile, ratings as rating_ops
from reelrank.sources.tables import SCHEMAS, TABLE_NAMES, Tables

# Prepared ratings in SQL: cleanup, then the newest row per pair
# (greatest timestamp, null lowest, then higher rating).
PREPARED_RATINGS_CTE = """
clean AS (
  SELECT CAST(user_id AS INT) AS user_id, CAST(movie_id AS INT) AS movie_id,
         CAST(rating AS FLOAT) AS rating, timestamp
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
    AND rating BETWEEN 1 AND 5
    AND user_id BETWEEN -2147483648 AND 2147483647 AND movie_id BETWEEN -2147483648 AND 2147483647),
prepared AS (
  SELECT user_id, movie_id, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY timestamp DESC NULLS LAST, rating DESC) AS rn FROM clean)
  WHERE rn = 1)"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table of the data set, ranked largest first."""
    t = Tables(spark, data_dir)
    return profile.table_counts({name: getattr(t, name) for name in TABLE_NAMES})


TABLE_COUNTS_SQL = """
WITH c AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in TABLE_NAMES) + """)
SELECT table_name, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, table_name) AS INT) AS rank FROM c"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and row count of every column of every table."""
    t = Tables(spark, data_dir)
    return profile.null_profile({name: getattr(t, name) for name in TABLE_NAMES})


NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) - count({f.name}) AS null_count, "
    f"count(*) AS total_rows FROM {t}"
    for t in TABLE_NAMES for f in SCHEMAS[t].fields)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated key values on the catalog, users, accounts and ratings,
    ratings both raw and prepared."""
    t = Tables(spark, data_dir)
    checks = [
        ("movies", ["movie_id"], "raw", t.movies),
        ("users", ["user_id"], "raw", t.users),
        ("accounts", ["user_id"], "raw", t.accounts),
        ("accounts", ["email"], "raw", t.accounts),
    ]
    ratings = profile.rating_duplicate_keys(t.ratings, rating_ops.usable())
    return profile.duplicate_keys(checks).unionByName(ratings)


def _duplicates_sql(table: str, keys: str, stage: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{keys}' AS key_columns, '{stage}' AS stage, "
            f"(SELECT count(*) FROM (SELECT {keys} FROM {source} GROUP BY {keys} HAVING count(*) > 1)) "
            f"AS duplicate_keys")


DUPLICATE_KEYS_SQL = "WITH " + PREPARED_RATINGS_CTE + "\n" + "\nUNION ALL ".join(
    [_duplicates_sql("movies", "movie_id", "raw", "movies"), _duplicates_sql("users", "user_id", "raw", "users"),
     _duplicates_sql("accounts", "user_id", "raw", "accounts"), _duplicates_sql("accounts", "email", "raw", "accounts")]
    + [_duplicates_sql("ratings", keys, stage, "ratings" if stage == "raw" else "prepared")
       for keys in ("movie_id", "user_id", "user_id,movie_id") for stage in ("raw", "prepared")])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of rating ids, values and rows per user."""
    return profile.numeric_summary(Tables(spark, data_dir).ratings)


NUMERIC_SUMMARY_SQL = """
WITH s AS (
  SELECT 'user_id' AS series, CAST(user_id AS DOUBLE) AS value FROM ratings
  UNION ALL SELECT 'movie_id', CAST(movie_id AS DOUBLE) FROM ratings
  UNION ALL SELECT 'rating', CASE WHEN isnan(rating) THEN NULL ELSE rating END FROM ratings
  UNION ALL SELECT 'user_activity', CAST(count(*) AS DOUBLE) FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT series, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM s GROUP BY series"""


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary with exact interpolated quartiles of rows per user and of well-rated movies' statistics."""
    return profile.quartile_summary(Tables(spark, data_dir).ratings)


QUARTILE_SUMMARY_SQL = """
WITH ms AS (SELECT movie_id, count(rating) FILTER (WHERE NOT isnan(rating)) AS c,
                   avg(rating) FILTER (WHERE NOT isnan(rating)) AS m
            FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
s AS (
  SELECT 'ratings_per_user' AS series, CAST(count(*) AS DOUBLE) AS value FROM ratings
    WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'movie_rating_count', CAST(c AS DOUBLE) FROM ms WHERE c >= 50
  UNION ALL SELECT 'movie_mean_rating', m FROM ms WHERE c >= 50)
SELECT series, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM s GROUP BY series"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in 50 equal-width bins of raw rows per user."""
    return profile.activity_histogram(Tables(spark, data_dir).ratings)


ACTIVITY_HISTOGRAM_SQL = """
WITH a AS (SELECT count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
b0 AS (SELECT CAST(min(n) AS DOUBLE) AS lo, CAST(max(n) AS DOUBLE) AS hi FROM a),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT lo, hi, (hi - lo) / 50 AS width FROM b),
c AS (SELECT CAST(least(floor((a.n - w.lo) / w.width), 49) AS INT) AS bin, count(*) AS users FROM a, w GROUP BY 1)
SELECT CAST(r.bin AS INT) AS bin, w.lo + r.bin * w.width AS lower, w.lo + (r.bin + 1) * w.width AS upper,
       coalesce(c.users, 0) AS users
FROM (SELECT range AS bin FROM range(50)) r CROSS JOIN w LEFT JOIN c ON c.bin = r.bin"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows the model can use, ids as int and rating as float."""
    return rating_ops.clean_ratings(Tables(spark, data_dir).ratings)


CLEAN_RATINGS_SQL = "WITH " + PREPARED_RATINGS_CTE + "\nSELECT * FROM clean"


def prepared_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable rating of every (user, movie) pair."""
    return rating_ops.prepared_ratings(Tables(spark, data_dir).ratings)


PREPARED_RATINGS_SQL = "WITH " + PREPARED_RATINGS_CTE + "\nSELECT * FROM prepared"


def rating_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows per cleanup reason, 'superseded' and 'kept'."""
    return rating_ops.cleanup_report(Tables(spark, data_dir).ratings).select("reason", "rows")


RATING_CLEANUP_REPORT_SQL = "WITH " + PREPARED_RATINGS_CTE + """,
tagged AS (
  SELECT CASE WHEN user_id IS NULL THEN 'null_user' WHEN movie_id IS NULL THEN 'null_movie'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'out_of_range'
              WHEN user_id NOT BETWEEN -2147483648 AND 2147483647
                OR movie_id NOT BETWEEN -2147483648 AND 2147483647 THEN 'id_overflow' END AS reason
  FROM ratings),
counts AS (
  SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'superseded', (SELECT count(*) FROM clean) - (SELECT count(*) FROM prepared)
  UNION ALL SELECT 'kept', (SELECT count(*) FROM prepared)),
reasons AS (SELECT * FROM (VALUES ('null_user'), ('null_movie'), ('null_rating'), ('out_of_range'),
                                  ('id_overflow'), ('superseded'), ('kept')) v(reason))
SELECT reason, CAST(coalesce(rows, 0) AS BIGINT) AS rows FROM reasons LEFT JOIN counts USING (reason)"""


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least five prepared ratings, with their count."""
    return rating_ops.eligible_users(rating_ops.prepared_ratings(Tables(spark, data_dir).ratings))


ELIGIBLE_USERS_SQL = "WITH " + PREPARED_RATINGS_CTE + """
SELECT user_id, count(*) AS prepared_count FROM prepared GROUP BY user_id HAVING count(*) >= 5"""


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings with their seeded hash bucket and train/test part."""
    return rating_ops.split_ratings(rating_ops.prepared_ratings(Tables(spark, data_dir).ratings))


SPLIT_RATINGS_SQL = "WITH " + PREPARED_RATINGS_CTE + """,
h AS (SELECT *, CAST(CAST('0x' || substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 8)
                     AS BIGINT) % 100 AS INT) AS bucket FROM prepared)
SELECT user_id, movie_id, rating, timestamp, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS part
FROM h"""



def user_recommendation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who get no personal recommendations, with their raw and prepared counts."""
    return rating_ops.recommendation_gate(Tables(spark, data_dir).ratings)


USER_RECOMMENDATION_GATE_SQL = "WITH " + PREPARED_RATINGS_CTE + """,
raw AS (SELECT user_id, count(*) AS raw_ratings FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
prep AS (SELECT CAST(user_id AS BIGINT) AS user_id, count(*) AS n FROM prepared GROUP BY user_id)
SELECT raw.user_id, raw.raw_ratings, coalesce(prep.n, 0) AS prepared_ratings
FROM raw LEFT JOIN prep USING (user_id) WHERE coalesce(prep.n, 0) < 5"""
