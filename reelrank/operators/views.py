"""Per-user and per-movie page views, computed for all keys at once.

Pages of the service show one user or one movie at a time; here each view
is a table over every key, so a page is a filtered read.  Positions are
counted in steps of the order (a day, a block of movie ids), so a very active
user or a movie with a tenth of all comments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import titles
from reelrank.functions.numeric import is_value
from reelrank.operators.catalog import with_listing_stats
from reelrank.operators.numbering import running_total
from reelrank.operators.ratings import prepared_ratings


def user_movie_state(ratings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Own prepared rating (0 if none) and watchlist membership per pair."""
    prepared = prepared_ratings(ratings).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("own_rating"))
    saved = watchlist.select("user_id", "movie_id").distinct().withColumn("on_watchlist", F.lit(True))
    return (prepared.join(saved, ["user_id", "movie_id"], "full")
            .select("user_id", "movie_id", F.coalesce(F.col("own_rating"), F.lit(0.0)).alias("own_rating"),
                    F.coalesce(F.col("on_watchlist"), F.lit(False)).alias("on_watchlist")))


def _favorite_rows(ratings: DataFrame, movies: DataFrame, min_rating: float) -> DataFrame:
    liked = ratings.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                           & is_value(F.col("rating")) & (F.col("rating") >= min_rating))
    return liked.join(movies.select("movie_id", "title", "genres"), "movie_id")


def _favorite_order():
    return [F.col("rating").desc(), F.col("movie_id").asc(), F.col("timestamp").desc_nulls_last()]


def user_favorites(ratings: DataFrame, movies: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Raw ratings of ``min_rating`` or more with catalog details, numbered per user."""
    rows = _favorite_rows(ratings, movies, min_rating)
    step = F.struct((-F.col("rating")).alias("below"), F.floor(F.col("movie_id") / 1000).alias("block"))
    numbered = running_total(rows, F.lit(1), _favorite_order(), by=["user_id"], step=step, name="position")
    return numbered.select("user_id", F.col("position").cast("int").alias("position"), "movie_id", "rating", "timestamp", "title", "genres")


def top_favorites(ratings: DataFrame, movies: DataFrame, n: int = 10, min_rating: float = 4.0) -> DataFrame:
    """The first ``n`` favourites per user.

    A row_number filtered against a literal plans as WindowGroupLimit, which
    cuts every group to n rows before the shuffle.
    """
    rows = _favorite_rows(ratings, movies, min_rating)
    w = Window.partitionBy("user_id").orderBy(*_favorite_order())
    return (rows.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
            .select("user_id", F.col("position").cast("int").alias("position"), "movie_id", "rating",
                    "timestamp", "title", "genres"))


def watchlist_view(watchlist: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Watchlist rows of catalog movies with listing statistics, newest first."""
    rows = watchlist.join(movies.select("movie_id", "title", "genres"), "movie_id")
    numbered = running_total(rows, F.lit(1), [F.col("added_at").desc(), F.col("movie_id").asc()], by=["user_id"],
                             step=F.floor(F.col("added_at") / 86400), name="position", falling=True)
    return with_listing_stats(numbered, ratings).select(
        "user_id", F.col("position").cast("int").alias("position"), "movie_id",
        titles.display_title(F.col("title")).alias("display_title"), "genres", "rating_count", "mean_rating",
        "added_at")


def comments_with_rating(comments: DataFrame, ratings: DataFrame) -> DataFrame:
    """Comments newest first per movie with the author's current prepared rating.

    Prepared ratings have one row per pair, so the left join never
    multiplies comments.
    """
    current = prepared_ratings(ratings).select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("author_rating"))
    numbered = running_total(comments, F.lit(1), [F.col("created_at").desc(), F.col("comment_id").desc()],
                             by=["movie_id"], step=F.col("created_at").cast("date"), name="position", falling=True)
    rows = numbered.join(current, ["user_id", "movie_id"], "left")
    return rows.select("comment_id", "movie_id", F.col("position").cast("int").alias("position"), "user_id", "username", "text",
                           "created_at", "author_rating")


def recommendation_view(recommendations: DataFrame, movies: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` stored rows per user by position, then catalog-joined.

    Movies missing from the catalog are dropped after the limit, so
    positions keep their gaps.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("position").asc())
    first = (recommendations.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit))
    catalog = movies.select("movie_id", titles.display_title(F.col("title")).alias("display_title"), "genres")
    return (first.join(catalog, "movie_id")
            .select("user_id", "position", "movie_id", "display_title", "genres",
                    F.coalesce(F.col("predicted_rating"), F.lit(0.0)).alias("predicted_rating"),
                    "generated_at"))


def favorites_vs_recommendations(ratings: DataFrame, movies: DataFrame, recommendations: DataFrame,
                                 n: int = 10) -> DataFrame:
    """Top favourites beside stored recommendations, aligned by row number."""
    fav = top_favorites(ratings, movies, n).select(
        "user_id", F.col("position").alias("row"), F.col("movie_id").alias("favorite_movie_id"),
        F.col("title").alias("favorite_title"), F.col("rating").alias("favorite_rating"))
    recs = recommendation_view(recommendations, movies, n)
    w = Window.partitionBy("user_id").orderBy(F.col("position").asc())
    recs = recs.select("user_id", F.row_number().over(w).cast("int").alias("row"),
                       F.col("movie_id").alias("recommended_movie_id"),
                       F.col("display_title").alias("recommended_title"), "predicted_rating")
    return (fav.join(recs, ["user_id", "row"], "full")
            .select("user_id", "row", "favorite_movie_id", "favorite_title", "favorite_rating",
                    "recommended_movie_id", "recommended_title", "predicted_rating"))


def accounts_by_email(accounts: DataFrame, emails: DataFrame) -> DataFrame:
    """Accounts whose email equals a requested address exactly."""
    keys = emails.select("email").filter(F.col("email").isNotNull()).distinct()
    return accounts.join(keys, "email").select("email", "user_id", "username")


def recommendation_coverage(recommendations: DataFrame) -> DataFrame:
    return recommendations.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))


def recommendation_freshness(accounts: DataFrame, recommendations: DataFrame) -> DataFrame:
    latest = recommendations.groupBy("user_id").agg(F.max("generated_at").alias("last_generated_at"))
    return accounts.select("user_id").distinct().join(latest, "user_id", "left")


def account_profile_summary(accounts: DataFrame, ratings: DataFrame, watchlist: DataFrame,
                            comments: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One row per account with its activity across the service.

    Each table is reduced to one row per user before the joins.
    """
    r = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    w = watchlist.groupBy("user_id").agg(F.count_distinct("movie_id").alias("watchlist_movies"))
    c = comments.groupBy("user_id").agg(F.count(F.lit(1)).alias("comments"))
    rec = recommendations.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommendations"),
                                                 F.max("generated_at").alias("last_generated_at"))
    out = accounts.select("user_id", "username", "email")
    for part in (r, w, c, rec):
        out = out.join(part, "user_id", "left")
    return out.select("user_id", "username", "email",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("ratings", "watchlist_movies", "comments", "recommendations")],
                      "last_generated_at")
