"""Rating and catalog reports.

Per-movie and per-user statistics are aggregated before any join, so the
popular movie that holds a tenth of all ratings is reduced map-side by
partial aggregation and never skews a join.  Counts and means of ratings
use only non-null, non-NaN values; row counts count every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import titles
from reelrank.functions.numeric import counted_rating, round_half_up
from reelrank.operators.numbering import number_rows

# Rating-count bands of the analytics page: (label, lowest count, highest
# count inclusive, or None for open-ended).
ACTIVITY_BANDS = (
    ("1-50", 1, 50),
    ("51-100", 51, 100),
    ("101-250", 101, 250),
    ("251-500", 251, 500),
    ("501+", 501, None),
)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per non-null movie_id: rating_count and rating_sum of valid ratings.

    The additive form of the movie statistics: jobs compute it once and
    derive every per-movie and per-genre report from it.
    """
    rating = counted_rating(F.col("rating"))
    return (ratings.filter(F.col("movie_id").isNotNull())
            .groupBy("movie_id")
            .agg(F.count(rating).alias("rating_count"), F.sum(rating).alias("rating_sum")))


def movie_rating_stats(ratings: DataFrame | None, min_ratings: int = 0,
                       totals: DataFrame | None = None) -> DataFrame:
    """rating_count and mean_rating per non-null movie_id of raw ratings."""
    totals = movie_totals(ratings) if totals is None else totals
    stats = totals.select("movie_id", "rating_count",
                          F.try_divide(F.col("rating_sum"), F.col("rating_count")).alias("mean_rating"))
    if min_ratings > 0:
        stats = stats.filter(F.col("rating_count") >= min_ratings)
    return stats


def ranked_movie_rating_stats(ratings: DataFrame | None, min_ratings: int = 0,
                              totals: DataFrame | None = None) -> DataFrame:
    """movie_rating_stats numbered by rating_count desc, movie_id asc."""
    stats = movie_rating_stats(ratings, min_ratings, totals)
    return number_rows(stats, [F.col("rating_count").desc(), F.col("movie_id").asc()], name="rank")


def _top(df: DataFrame, order, limit: int) -> DataFrame:
    """Global top-k numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-task top-k
    merged on one node), and the numbering window then sees at most k rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated_movies(ratings: DataFrame | None, movies: DataFrame, min_ratings: int = 50,
                     limit: int | None = 10, totals: DataFrame | None = None) -> DataFrame:
    """Highest mean among movies with at least ``min_ratings`` ratings.

    The catalog join comes before the limit so unknown movies never take
    a place.  ``limit=None`` returns the whole ordered list.
    """
    stats = movie_rating_stats(ratings, min_ratings, totals)
    joined = stats.join(movies.select("movie_id", "title", "genres"), "movie_id")
    order = [F.col("mean_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    ranked = _top(joined, order, limit) if limit is not None else number_rows(joined, order, name="rank")
    return ranked.select("rank", "movie_id", "title", "genres", "rating_count", "mean_rating")


def most_rated_movies(ratings: DataFrame | None, movies: DataFrame, limit: int = 10,
                      totals: DataFrame | None = None) -> DataFrame:
    stats = movie_rating_stats(ratings, totals=totals)
    joined = stats.join(movies.select("movie_id", "title", "genres"), "movie_id")
    order = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    return _top(joined, order, limit).select("rank", "movie_id", "title", "genres", "rating_count")


def trending_movies(ratings: DataFrame, movies: DataFrame, limit: int = 10) -> DataFrame:
    """By rating count, then unrounded mean; over all time (no window)."""
    stats = movie_rating_stats(ratings)
    catalog = movies.select("movie_id", titles.display_title(F.col("title")).alias("display_title"))
    joined = stats.join(catalog, "movie_id")
    order = [F.col("rating_count").desc(), F.col("mean_rating").desc(), F.col("movie_id").asc()]
    return _top(joined, order, limit).select(
        "rank", "movie_id", "display_title", "rating_count",
        round_half_up(F.col("mean_rating"), 2).alias("mean_rating"))


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per non-null user: rating_count (valid ratings) and rows (all rows)."""
    return (ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(counted_rating(F.col("rating"))).alias("rating_count"),
                 F.count(F.lit(1)).alias("rows")))


def most_active_users(ratings: DataFrame | None, limit: int = 10,
                      user_counts: DataFrame | None = None) -> DataFrame:
    counts = (user_rating_counts(ratings) if user_counts is None else user_counts).select("user_id", "rating_count")
    order = [F.col("rating_count").desc(), F.col("user_id").asc()]
    return _top(counts, order, limit).select("rank", "user_id", "rating_count")


def activity_bands(ratings: DataFrame | None, bands: Sequence[tuple] = ACTIVITY_BANDS,
                   user_counts: DataFrame | None = None) -> DataFrame:
    """Users per band of valid-rating count; every band present, 0 if empty."""
    counts = user_rating_counts(ratings) if user_counts is None else user_counts
    band = F.lit(None).cast("string")
    for label, low, high in reversed(bands):
        cond = F.col("rating_count") >= low
        if high is not None:
            cond = cond & (F.col("rating_count") <= high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    per_band = (counts.select(band.alias("band")).filter(F.col("band").isNotNull())
                .groupBy("band").agg(F.count(F.lit(1)).alias("users")))
    # The band list is a handful of literal rows built on the JVM side.
    labels = counts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("band"), F.lit(i + 1).alias("band_order"))
        for i, (label, _, _) in enumerate(bands)])))
    return (F.broadcast(labels).join(per_band, "band", "left")
            .select("band", "band_order", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")))


def matrix_sparsity(ratings: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct users and movies (null counts as one value), rows and density.

    One aggregation pass.  ``approximate`` swaps exact distinct counts for
    HyperLogLog++ sketches, which keep constant memory per task.
    """
    if approximate:
        users = (F.approx_count_distinct("user_id", rsd)
                 + F.max(F.col("user_id").isNull().cast("int")))
        movies = (F.approx_count_distinct("movie_id", rsd)
                  + F.max(F.col("movie_id").isNull().cast("int")))
    else:
        users = F.count_distinct(F.struct("user_id"))
        movies = F.count_distinct(F.struct("movie_id"))
    base = ratings.agg(F.coalesce(users, F.lit(0)).cast("bigint").alias("users"),
                       F.coalesce(movies, F.lit(0)).cast("bigint").alias("movies"),
                       F.count(F.lit(1)).alias("ratings"))
    possible = F.col("users") * F.col("movies")
    density = F.when(F.col("possible") == 0, F.lit(0.0)).otherwise(F.col("ratings") / F.col("possible"))
    return (base.withColumn("possible", possible.cast("bigint"))
            .withColumn("density", density)
            .withColumn("sparsity", F.lit(1.0) - F.col("density")))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per raw rating value; null and NaN each form one group."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))


def dashboard_stats(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """One row: catalog rows, imported users, raw rating rows, mean rating.

    The three tables are tagged and unioned so one aggregation yields all
    figures.
    """
    tagged = (movies.select(F.lit("m").alias("_t"), F.lit(None).cast("double").alias("_r"))
              .unionByName(users.select(F.lit("u").alias("_t"), F.lit(None).cast("double").alias("_r")))
              .unionByName(ratings.select(F.lit("r").alias("_t"), counted_rating(F.col("rating")).alias("_r"))))
    return tagged.agg(
        F.count_if(F.col("_t") == "m").alias("movies"),
        F.count_if(F.col("_t") == "u").alias("users"),
        F.count_if(F.col("_t") == "r").alias("ratings"),
        round_half_up(F.avg("_r"), 2).alias("mean_rating"))


def user_activity(ratings: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Raw rating rows of every known user or account, 0 when none."""
    known = users.select("user_id").unionByName(accounts.select("user_id")).filter(
        F.col("user_id").isNotNull()).distinct()
    rows = ratings.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    return (known.join(rows, "user_id", "left")
            .select("user_id", F.coalesce(F.col("ratings"), F.lit(0)).alias("ratings")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per genre token with its 1-based position in the string."""
    return movies.select("movie_id", F.posexplode(titles.genre_tokens(F.col("genres"))).alias("pos", "genre")) \
        .select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def rating_by_genre(ratings: DataFrame | None, movies: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Mean over individual ratings per genre token.

    Ratings are summed per movie first (one row per movie), then spread to
    the movie's tokens, so the join input is catalog-sized.
    """
    per_movie = (movie_totals(ratings) if totals is None else totals).filter(F.col("rating_count") > 0)
    joined = per_movie.join(movie_genres(movies), "movie_id")
    per_genre = joined.groupBy("genre").agg(
        F.sum("rating_count").alias("rating_count"),
        (F.sum("rating_sum") / F.sum("rating_count")).alias("mean_rating"))
    ranked = number_rows(per_genre, [F.col("mean_rating").desc(), F.col("genre").asc()], name="rank")
    return ranked.select("genre", "rating_count", "mean_rating", "rank")


def movies_by_year(movies: DataFrame) -> DataFrame:
    return (movies.select(titles.first_year(F.col("title")).alias("year"))
            .filter(F.col("year").isNotNull())
            .groupBy("year").agg(F.count(F.lit(1)).alias("movies")))


def movies_by_decade(movies: DataFrame) -> DataFrame:
    year = titles.first_year(F.col("title"))
    return (movies.select(year.alias("year")).filter(F.col("year") > 0)
            .select((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"))
            .groupBy("decade").agg(F.count(F.lit(1)).alias("movies")))


def genre_distribution(movies: DataFrame) -> DataFrame:
    counts = movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    return number_rows(counts, [F.col("movies").desc(), F.col("genre").asc()], name="rank")
