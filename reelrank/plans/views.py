"""Page views over all users and movies, and the model-free ranking steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import merge, recommend, views
from reelrank.operators.ratings import prepared_ratings
from reelrank.plans.catalog import DISPLAY_TITLE_SQL
from reelrank.plans.quality import PREPARED_RATINGS_CTE
from reelrank.sources.tables import Tables

_STATS_CTE = """
movie_stats AS (
  SELECT movie_id,
         count(rating) FILTER (WHERE NOT isnan(rating)) AS rating_count,
         avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)"""


def user_movie_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own prepared rating (0 if none) and watchlist membership of every rated or saved pair."""
    t = Tables(spark, data_dir)
    return views.user_movie_state(t.ratings, t.watchlist)


USER_MOVIE_STATE_SQL = "WITH " + PREPARED_RATINGS_CTE + """,
w AS (SELECT DISTINCT user_id, movie_id FROM watchlist),
p AS (SELECT CAST(user_id AS BIGINT) AS user_id, CAST(movie_id AS BIGINT) AS movie_id,
             CAST(rating AS DOUBLE) AS rating FROM prepared)
SELECT coalesce(p.user_id, w.user_id) AS user_id, coalesce(p.movie_id, w.movie_id) AS movie_id,
       coalesce(p.rating, 0.0) AS own_rating, w.user_id IS NOT NULL AS on_watchlist
FROM p FULL JOIN w ON p.user_id = w.user_id AND p.movie_id = w.movie_id"""


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings of 4 or more of catalog movies, numbered per user highest first."""
    t = Tables(spark, data_dir)
    return views.user_favorites(t.ratings, t.movies)


USER_FAVORITES_SQL = """
WITH f AS (SELECT r.user_id, r.movie_id, r.rating, r.timestamp, m.title, m.genres
           FROM ratings r JOIN movies m USING (movie_id)
           WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating >= 4)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id,
                                         timestamp DESC NULLS LAST) AS INT) AS position,
       movie_id, rating, timestamp, title, genres FROM f"""


def watchlist_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist rows of catalog movies with listing statistics, numbered per user newest first."""
    t = Tables(spark, data_dir)
    return views.watchlist_view(t.watchlist, t.movies, t.ratings)


WATCHLIST_VIEW_SQL = f"""
WITH {_STATS_CTE},
w AS (SELECT w.user_id, w.movie_id, w.added_at, {DISPLAY_TITLE_SQL} AS display_title, m.genres,
             coalesce(s.rating_count, 0) AS rating_count, floor(s.mean_rating * 100 + 0.5) / 100 AS mean_rating
      FROM watchlist w JOIN movies m USING (movie_id) LEFT JOIN movie_stats s USING (movie_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY added_at DESC, movie_id) AS INT) AS position,
       movie_id, display_title, genres, rating_count, mean_rating, added_at FROM w"""


def comments_with_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment, numbered per movie newest first, with its author's current rating."""
    t = Tables(spark, data_dir)
    return views.comments_with_rating(t.movie_comments, t.ratings)


COMMENTS_WITH_RATING_SQL = "WITH " + PREPARED_RATINGS_CTE + """
SELECT c.comment_id, c.movie_id,
       CAST(row_number() OVER (PARTITION BY c.movie_id ORDER BY c.created_at DESC, c.comment_id DESC) AS INT) AS position,
       c.user_id, c.username, c.text, c.created_at, CAST(p.rating AS DOUBLE) AS author_rating
FROM movie_comments c LEFT JOIN prepared p ON p.user_id = c.user_id AND p.movie_id = c.movie_id"""


def recommendation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first ten stored recommendations with catalog details."""
    t = Tables(spark, data_dir)
    return views.recommendation_view(t.recommendations, t.movies)


RECOMMENDATION_VIEW_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY position) AS n FROM recommendations)
SELECT r.user_id, r.position, r.movie_id, {DISPLAY_TITLE_SQL} AS display_title, m.genres,
       coalesce(r.predicted_rating, 0.0) AS predicted_rating, r.generated_at
FROM r JOIN movies m USING (movie_id) WHERE r.n <= 10"""


def favorites_vs_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten favourites beside top ten stored recommendations per user, row by row."""
    t = Tables(spark, data_dir)
    return views.favorites_vs_recommendations(t.ratings, t.movies, t.recommendations)


FAVORITES_VS_RECOMMENDATIONS_SQL = f"""
WITH f AS (SELECT r.user_id, r.movie_id, r.rating, m.title,
                  row_number() OVER (PARTITION BY r.user_id ORDER BY r.rating DESC, r.movie_id,
                                     r.timestamp DESC NULLS LAST) AS row
           FROM ratings r JOIN movies m USING (movie_id)
           WHERE r.user_id IS NOT NULL AND r.rating IS NOT NULL AND NOT isnan(r.rating) AND r.rating >= 4),
rv AS (SELECT r.user_id, r.position, r.movie_id, {DISPLAY_TITLE_SQL} AS display_title,
              coalesce(r.predicted_rating, 0.0) AS predicted_rating
       FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY position) AS n FROM recommendations) r
       JOIN movies m USING (movie_id) WHERE r.n <= 10),
rr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY position) AS row FROM rv)
SELECT coalesce(f.user_id, rr.user_id) AS user_id, CAST(coalesce(f.row, rr.row) AS INT) AS row,
       f.movie_id AS favorite_movie_id, f.title AS favorite_title, f.rating AS favorite_rating,
       rr.movie_id AS recommended_movie_id, rr.display_title AS recommended_title, rr.predicted_rating
FROM (SELECT * FROM f WHERE row <= 10) f FULL JOIN rr ON f.user_id = rr.user_id AND f.row = rr.row"""


def accounts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing accounts for the emails used in the batch's registrations."""
    t = Tables(spark, data_dir)
    emails = t.web_actions.filter(F.col("kind") == merge.REGISTER).select("email")
    return views.accounts_by_email(t.accounts, emails)


ACCOUNTS_BY_EMAIL_SQL = """
SELECT a.email, a.user_id, a.username FROM accounts a
WHERE a.email IN (SELECT email FROM web_actions WHERE kind = 'register' AND email IS NOT NULL)"""


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with stored recommendations and stored rows."""
    return views.recommendation_coverage(Tables(spark, data_dir).recommendations)


RECOMMENDATION_COVERAGE_SQL = "SELECT count(DISTINCT user_id) AS users, count(*) AS rows FROM recommendations"


def recommendation_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest generation time of every account's stored recommendations (null if none)."""
    t = Tables(spark, data_dir)
    return views.recommendation_freshness(t.accounts, t.recommendations)


RECOMMENDATION_FRESHNESS_SQL = """
SELECT a.user_id, (SELECT max(generated_at) FROM recommendations r WHERE r.user_id = a.user_id) AS last_generated_at
FROM (SELECT DISTINCT user_id FROM accounts) a"""


def account_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with its ratings, watchlist movies, comments and recommendations."""
    t = Tables(spark, data_dir)
    return views.account_profile_summary(t.accounts, t.ratings, t.watchlist, t.movie_comments, t.recommendations)


ACCOUNT_PROFILE_SUMMARY_SQL = """
SELECT a.user_id, a.username, a.email,
       (SELECT count(*) FROM ratings r WHERE r.user_id = a.user_id) AS ratings,
       (SELECT count(DISTINCT movie_id) FROM watchlist w WHERE w.user_id = a.user_id) AS watchlist_movies,
       (SELECT count(*) FROM movie_comments c WHERE c.user_id = a.user_id) AS comments,
       (SELECT count(*) FROM recommendations r WHERE r.user_id = a.user_id) AS recommendations,
       (SELECT max(generated_at) FROM recommendations r WHERE r.user_id = a.user_id) AS last_generated_at
FROM accounts a"""


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recommendations less the movies the user has a prepared rating for."""
    t = Tables(spark, data_dir)
    return recommend.exclude_seen(t.recommendations, prepared_ratings(t.ratings))


EXCLUDE_SEEN_SQL = "WITH " + PREPARED_RATINGS_CTE + """
SELECT r.* FROM recommendations r
WHERE NOT EXISTS (SELECT 1 FROM prepared p WHERE p.user_id = r.user_id AND p.movie_id = r.movie_id)"""


# Recommendations kept per user by the stored-candidate ranking query.
TOP_N_TEST_SIZE = 5


def top_n_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best five stored candidates per user by raw score, clamped for display."""
    t = Tables(spark, data_dir)
    return recommend.top_n_per_user(t.recommendations.select("user_id", "movie_id", "raw_prediction"),
                                    n=TOP_N_TEST_SIZE)


TOP_N_PER_USER_SQL = """
WITH r AS (SELECT user_id, movie_id, raw_prediction,
                  row_number() OVER (PARTITION BY user_id ORDER BY raw_prediction DESC, movie_id) AS position
           FROM recommendations WHERE raw_prediction IS NOT NULL AND NOT isnan(raw_prediction))
SELECT user_id, CAST(position AS INT) AS position, movie_id,
       least(5.0, greatest(1.0, raw_prediction)) AS predicted_rating, raw_prediction
FROM r WHERE position <= 5"""
