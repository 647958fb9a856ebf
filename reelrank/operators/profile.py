"""Data-quality and distribution profiles of the service's tables.

Every profile is one aggregation pass per table; wide tables are
unpivoted into (series, value) rows so a single ``groupBy`` covers all of
their columns.  Exact quantiles are found by a distributed sort instead of
collecting a whole column into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import counted_rating
from reelrank.operators.numbering import running_total
from reelrank.operators.stats import movie_rating_stats


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, ranked by count desc then name."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    # At most one row per table, so an unpartitioned window is bounded.
    order = Window.orderBy(F.col("row_count").desc(), F.col("table_name").asc())
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nulls per column of every table.  NaN and blank strings are values."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        sums = df.agg(F.count(F.lit(1)).alias("_total"),
                      *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        one = sums.selectExpr(f"'{name}' as table_name",
                              f"stack({len(cols)}, {stack}) as (column_name, null_count)",
                              "_total as total_rows")
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values found on more than one row; null is a value."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.count_if(F.col("_n") > 1).alias("duplicate_keys")))


def duplicate_keys(checks: Sequence[tuple[str, Sequence[str], str, DataFrame]]) -> DataFrame:
    """Run (table_name, key columns, stage, frame) checks into one table."""
    out = None
    for table_name, keys, stage, df in checks:
        one = duplicate_key_count(df, keys).select(
            F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            F.lit(stage).alias("stage"), "duplicate_keys")
        out = one if out is None else out.unionByName(one)
    return out


def rating_duplicate_keys(ratings: DataFrame, is_valid) -> DataFrame:
    """Duplicated movie_id, user_id and pair values of ratings, raw and prepared.

    ``is_valid`` is the cleanup predicate: prepared ratings hold exactly one
    row per pair that has a valid row.  One aggregation to pairs (count of
    rows, whether any row is valid) feeds every check, so the rating table
    is shuffled once instead of once per key and stage; partial aggregation
    collapses a hot movie or a pile of copies before that shuffle.
    Returns (table_name, key_columns, stage, duplicate_keys).
    """
    pairs = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(is_valid.cast("int")).alias("c"))
    per_pair = pairs.agg(F.count_if(F.col("n") > 1).alias("raw"),
                         F.count_if(F.col("c") > 1).alias("prepared")).select(
        F.lit("user_id,movie_id").alias("key_columns"), "raw", "prepared")
    per_key = (pairs.select(F.explode(F.array(
                   F.struct(F.lit("movie_id").alias("key_columns"), F.col("movie_id").alias("id"), "n", "c"),
                   F.struct(F.lit("user_id").alias("key_columns"), F.col("user_id").alias("id"), "n", "c"),
               )).alias("k")).select("k.*")
               .groupBy("key_columns", "id").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
               .groupBy("key_columns").agg(F.count_if(F.col("n") > 1).alias("raw"),
                                           F.count_if(F.col("c") > 1).alias("prepared")))
    both = per_key.unionByName(per_pair)
    return both.select(F.lit("ratings").alias("table_name"), "key_columns", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("duplicate_keys")),
        F.struct(F.lit("prepared").alias("stage"), F.col("prepared").alias("duplicate_keys")))).alias("s")) \
        .select("table_name", "key_columns", "s.stage", "s.duplicate_keys")


def _summary_aggs():
    v = F.col("value")
    return [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def rows_per_user(ratings: DataFrame) -> DataFrame:
    return (ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("activity")))


def numeric_summary(ratings: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min, max of ids, ratings and activity."""
    columns = ratings.select(
        F.explode(F.array(
            F.struct(F.lit("user_id").alias("series"), F.col("user_id").cast("double").alias("value")),
            F.struct(F.lit("movie_id").alias("series"), F.col("movie_id").cast("double").alias("value")),
            F.struct(F.lit("rating").alias("series"), counted_rating(F.col("rating")).alias("value")),
        )).alias("s")).select("s.*")
    activity = rows_per_user(ratings).select(F.lit("user_activity").alias("series"),
                                             F.col("activity").cast("double").alias("value"))
    return columns.unionByName(activity).groupBy("series").agg(*_summary_aggs())


def exact_quantiles(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``series``.

    Quantile p sits at 0-based position p*(n-1) of the sorted values and
    blends its two neighbours linearly.  Equal values are counted first; running
    totals of the counts tell which value holds a position.  Values of one
    thousandth are totalled in one task.  Returns (series, p, quantile).
    """
    counts = (values.filter(F.col("value").isNotNull()).groupBy("series", "value")
              .agg(F.count(F.lit(1)).alias("_rows")))
    upto = running_total(counts, F.col("_rows"), ["value"], by=["series"],
                         step=F.floor(F.col("value") * 1000), name="_upto")
    wanted = (counts.groupBy("series").agg(F.sum("_rows").alias("_n"))
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])))
              .withColumn("_pos", F.col("p") * (F.col("_n") - 1)))
    # A value may hold the position below, the one above or both.
    low, high = F.floor("_pos"), F.ceil("_pos")

    def holds(position):
        return (position >= F.col("_upto") - F.col("_rows")) & (position < F.col("_upto"))

    return (upto.join(wanted, "series").where(holds(low) | holds(high))
            .groupBy("series", "p", "_pos").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
            .select("series", "p", (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
                    .alias("quantile")))


def quartile_summary(ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Summary with exact quartiles of activity and of well-rated movies' stats."""
    activity = rows_per_user(ratings).select(F.lit("ratings_per_user").alias("series"),
                                             F.col("activity").cast("double").alias("value"))
    stats = movie_rating_stats(ratings, min_ratings)
    movie_series = stats.select(F.explode(F.array(
        F.struct(F.lit("movie_rating_count").alias("series"), F.col("rating_count").cast("double").alias("value")),
        F.struct(F.lit("movie_mean_rating").alias("series"), F.col("mean_rating").alias("value")),
    )).alias("s")).select("s.*")
    values = activity.unionByName(movie_series)
    summary = values.groupBy("series").agg(*_summary_aggs())
    quartiles = (exact_quantiles(values, (0.25, 0.5, 0.75))
                 .groupBy("series").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
                 .toDF("series", "q25", "q50", "q75"))
    return (summary.join(quartiles, "series", "left")
            .select("series", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"))


def activity_histogram(ratings: DataFrame, bins: int = 50) -> DataFrame:
    """Users in ``bins`` equal-width bins of raw rows per user.

    The two bounds are the only values brought to the driver.
    """
    activity = rows_per_user(ratings)
    bounds = activity.agg(F.min("activity").alias("lo"), F.max("activity").alias("hi")).first()
    spark = ratings.sparkSession
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col("activity") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = activity.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("users"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")))


# Percentiles reported by the approximate activity profile.
APPROX_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_activity_quartiles(ratings: DataFrame, percentiles: Sequence[float] = APPROX_PERCENTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of rows per user from mergeable sketches."""
    activity = rows_per_user(ratings)
    ps = [float(p) for p in percentiles]
    agg = activity.agg(F.count(F.lit(1)).alias("users"),
                       F.percentile_approx("activity", ps, accuracy).alias("_values"))
    return agg.select(F.posexplode("_values").alias("_i", "value"), "users").select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"),
        "users", F.col("value").cast("bigint").alias("value"))


def approx_distinct_raters(ratings: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct raters per movie, within about 1 %.

    The sketch of a movie grows with its raters, up to 2 ** log_buckets buckets.
    """
    return (ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("raters")))


def approx_rating_quantiles(ratings: DataFrame, min_ratings: int = 50, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each well-rated movie's valid ratings."""
    rating = counted_rating(F.col("rating"))
    q = (ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
         .agg(F.count(rating).alias("rating_count"),
              F.percentile_approx(rating, [0.25, 0.5, 0.75], accuracy).alias("_q"))
         .filter(F.col("rating_count") >= min_ratings))
    return q.select("movie_id", "rating_count", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
