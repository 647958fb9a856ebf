"""Rating cleanup, de-duplication and the reproducible train/test split.

Reports read raw ratings; only the recommender reads prepared ones.  No
operator cleans its input implicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import MAX_RATING, MIN_RATING, fits_int32, in_scale

PREPARED_COLUMNS = ("user_id", "movie_id", "rating", "timestamp")

# Reasons a raw rating row does not reach the model, in the order they are
# checked, followed by the two outcomes of the per-pair de-duplication.
CLEANUP_REASONS = ("null_user", "null_movie", "null_rating", "out_of_range",
                   "id_overflow", "superseded", "kept")


def usable(low: float = MIN_RATING, high: float = MAX_RATING):
    """Cleanup predicate: ids present and within 32 bits, rating in [low, high]."""
    return (F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
            & fits_int32(F.col("user_id")) & fits_int32(F.col("movie_id"))
            & in_scale(F.col("rating"), low, high))


def clean_ratings(ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """Rows the model can use: ids present and within 32 bits, rating in [low, high].

    Repeats are kept; the timestamp passes through and may be null.
    """
    return ratings.filter(usable(low, high)).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("rating").cast("float").alias("rating"),
        F.col("timestamp"))


def latest_per_pair(cleaned: DataFrame) -> DataFrame:
    """Newest row per (user, movie): greatest timestamp, then higher rating.

    A null timestamp ranks below every number.  Written as an aggregation
    of ``max(struct(timestamp, rating))`` rather than a window, so repeated
    rows collapse map-side and a pair with very many copies never lands
    whole in one task.
    """
    newest = F.max(F.struct(F.col("timestamp"), F.col("rating"))).alias("_newest")
    return (cleaned.groupBy("user_id", "movie_id").agg(newest)
            .select("user_id", "movie_id",
                    F.col("_newest.rating").alias("rating"),
                    F.col("_newest.timestamp").alias("timestamp")))


def prepared_ratings(ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """Cleanup, then the newest valid rating of each pair."""
    return latest_per_pair(clean_ratings(ratings, low, high))


def split_bucket(seed: int = 42):
    """Bucket 0-99 from the first 8 hex digits of md5('seed:user:movie')."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"),
                       F.col("movie_id").cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(100)).cast("int")


def split_ratings(prepared: DataFrame, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Tag each prepared row with its bucket and part ('train' or 'test').

    The hash of the pair decides, so the split does not depend on
    partitioning or row order, unlike ``randomSplit``.
    """
    bucket = split_bucket(seed)
    return (prepared.withColumn("bucket", bucket)
            .withColumn("part", F.when(F.col("bucket") < train_percent, "train").otherwise("test")))


def eligible_users(prepared: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Users with at least ``min_ratings`` prepared ratings."""
    return (prepared.groupBy("user_id").agg(F.count(F.lit(1)).alias("prepared_count"))
            .filter(F.col("prepared_count") >= min_ratings))


def cleanup_report(ratings: DataFrame, low: float = MIN_RATING, high: float = MAX_RATING) -> DataFrame:
    """One row per reason with the number of raw rows it accounts for.

    Each raw row gets the first reason that applies.  Valid rows are
    'kept' once per pair and 'superseded' otherwise, so 'kept' equals the
    number of prepared ratings.
    """
    reason = (F.when(F.col("user_id").isNull(), "null_user")
              .when(F.col("movie_id").isNull(), "null_movie")
              .when(F.col("rating").isNull(), "null_rating")
              .when(~in_scale(F.col("rating"), low, high), "out_of_range")
              .when(~(fits_int32(F.col("user_id")) & fits_int32(F.col("movie_id"))), "id_overflow"))
    tagged = ratings.select(reason.alias("reason"))
    dropped = tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    # Valid rows: kept = distinct pairs, superseded = valid rows - distinct pairs.
    valid = clean_ratings(ratings, low, high)
    pairs = valid.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("valid"), F.count(F.lit(1)).alias("kept"))
    outcomes = totals.select(F.explode(F.array(
        F.struct(F.lit("superseded").alias("reason"), (F.col("valid") - F.col("kept")).alias("rows")),
        F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")))).alias("r")).select("r.*")
    spark = ratings.sparkSession
    reasons = spark.createDataFrame([(r, i + 1) for i, r in enumerate(CLEANUP_REASONS)],
                                    "reason string, reason_order int")
    counted = dropped.unionByName(outcomes)
    return (reasons.join(counted, "reason", "left")
            .select("reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "reason_order"))


def recommendation_gate(ratings: DataFrame, min_ratings: int = 5, low: float = MIN_RATING,
                        high: float = MAX_RATING) -> DataFrame:
    """Users of raw ratings who stay below the recommendation threshold.

    Per non-null user_id: raw_ratings = all raw rows, prepared_ratings =
    distinct (user, movie) pairs with a usable row (the prepared ratings),
    kept when prepared_ratings < ``min_ratings``.  One aggregation to pairs,
    then one to users.
    """
    pairs = (ratings.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n"), F.max(usable(low, high).cast("int")).alias("c")))
    users = pairs.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("raw_ratings"),
                                         F.sum("c").cast("bigint").alias("prepared_ratings"))
    return users.filter(F.col("prepared_ratings") < min_ratings)
