"""Rating and catalog reports as named queries over a data directory.

Each query reads the tables it needs with declared schemas and returns a
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their names; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import profile, stats
from reelrank.sources.tables import Tables

# Statistics of every movie in raw ratings, shared by several reports.
_MOVIE_STATS_CTE = """
movie_stats AS (
  SELECT movie_id,
         count(rating) FILTER (WHERE NOT isnan(rating)) AS rating_count,
         avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)"""


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog movies with the best mean among those with 50+ ratings."""
    t = Tables(spark, data_dir)
    return stats.top_rated_movies(t.ratings, t.movies)


TOP_RATED_MOVIES_SQL = f"""
WITH {_MOVIE_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, title, genres, rating_count, mean_rating
FROM movie_stats JOIN movies USING (movie_id)
WHERE rating_count >= 50
ORDER BY mean_rating DESC, rating_count DESC, movie_id LIMIT 10"""


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog movies with the most valid ratings."""
    t = Tables(spark, data_dir)
    return stats.most_rated_movies(t.ratings, t.movies)


MOST_RATED_MOVIES_SQL = f"""
WITH {_MOVIE_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INT) AS rank,
       movie_id, title, genres, rating_count
FROM movie_stats JOIN movies USING (movie_id)
ORDER BY rating_count DESC, movie_id LIMIT 10"""


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog movies by rating count then mean, over all time, mean shown to 2 places."""
    t = Tables(spark, data_dir)
    return stats.trending_movies(t.ratings, t.movies)


TRENDING_MOVIES_SQL = f"""
WITH {_MOVIE_STATS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, mean_rating DESC, movie_id) AS INT) AS rank,
       movie_id, regexp_replace(title, '[ \\t\\r\\n]*\\([0-9]{{4}}\\)\\z', '') AS display_title,
       rating_count, floor(mean_rating * 100 + 0.5) / 100 AS mean_rating
FROM movie_stats JOIN movies USING (movie_id)
ORDER BY rating_count DESC, mean_rating DESC, movie_id LIMIT 10"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten users with the most valid ratings."""
    return stats.most_active_users(Tables(spark, data_dir).ratings)


MOST_ACTIVE_USERS_SQL = """
WITH u AS (SELECT user_id, count(rating) FILTER (WHERE NOT isnan(rating)) AS rating_count
           FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, user_id) AS INT) AS rank, user_id, rating_count
FROM u ORDER BY rating_count DESC, user_id LIMIT 10"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of every rated movie, ranked by count."""
    out = stats.ranked_movie_rating_stats(Tables(spark, data_dir).ratings)
    return out.select("movie_id", "rating_count", "mean_rating", "rank")


MOVIE_RATING_STATS_SQL = f"""
WITH {_MOVIE_STATS_CTE}
SELECT movie_id, rating_count, mean_rating,
       CAST(row_number() OVER (ORDER BY rating_count DESC, movie_id) AS INT) AS rank
FROM movie_stats"""


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per band of valid-rating count (five bands, each present)."""
    return stats.activity_bands(Tables(spark, data_dir).ratings)


ACTIVITY_BANDS_SQL = """
WITH u AS (SELECT user_id, count(rating) FILTER (WHERE NOT isnan(rating)) AS c
           FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT * FROM (VALUES ('1-50', 1, 1, 50), ('51-100', 2, 51, 100), ('101-250', 3, 101, 250),
                            ('251-500', 4, 251, 500), ('501+', 5, 501, NULL)) v(band, band_order, lo, hi))
SELECT band, CAST(band_order AS INT) AS band_order,
       (SELECT count(*) FROM u WHERE c >= lo AND (hi IS NULL OR c <= hi)) AS users
FROM b"""


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies, rows, possible cells, density and sparsity of raw ratings."""
    return stats.matrix_sparsity(Tables(spark, data_dir).ratings)


MATRIX_SPARSITY_SQL = """
WITH c AS (SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
                  count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS movies,
                  count(*) AS ratings FROM ratings)
SELECT CAST(coalesce(users, 0) AS BIGINT) AS users, CAST(coalesce(movies, 0) AS BIGINT) AS movies, ratings,
       CAST(coalesce(users, 0) * coalesce(movies, 0) AS BIGINT) AS possible,
       CASE WHEN coalesce(users, 0) * coalesce(movies, 0) = 0 THEN 0.0
            ELSE ratings / (users * movies) END AS density,
       1 - CASE WHEN coalesce(users, 0) * coalesce(movies, 0) = 0 THEN 0.0
            ELSE ratings / (users * movies) END AS sparsity
FROM c"""


def approx_matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """matrix_sparsity with HyperLogLog++ distinct counts."""
    return stats.matrix_sparsity(Tables(spark, data_dir).ratings, approximate=True)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows per rating value, null and NaN included."""
    return stats.rating_distribution(Tables(spark, data_dir).ratings)


RATING_DISTRIBUTION_SQL = "SELECT rating, count(*) AS rows FROM ratings GROUP BY rating"


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows, imported users, raw rating rows and the mean valid rating."""
    t = Tables(spark, data_dir)
    return stats.dashboard_stats(t.ratings, t.movies, t.users)


DASHBOARD_STATS_SQL = """
SELECT (SELECT count(*) FROM movies) AS movies, (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FROM ratings) AS ratings,
       (SELECT floor(avg(rating) FILTER (WHERE NOT isnan(rating)) * 100 + 0.5) / 100 FROM ratings) AS mean_rating"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows of every known user and account, 0 for none."""
    t = Tables(spark, data_dir)
    return stats.user_activity(t.ratings, t.users, t.accounts)


USER_ACTIVITY_SQL = """
WITH known AS (SELECT user_id FROM users WHERE user_id IS NOT NULL
               UNION SELECT user_id FROM accounts WHERE user_id IS NOT NULL),
r AS (SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT k.user_id, coalesce(r.n, 0) AS ratings FROM known k LEFT JOIN r USING (user_id)"""


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean over individual ratings per genre token, ranked by mean."""
    t = Tables(spark, data_dir)
    return stats.rating_by_genre(t.ratings, t.movies)


RATING_BY_GENRE_SQL = """
WITH g AS (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
p AS (SELECT g.genre, r.rating FROM ratings r JOIN g USING (movie_id)
      WHERE r.rating IS NOT NULL AND NOT isnan(r.rating)),
a AS (SELECT genre, count(*) AS rating_count, avg(rating) AS mean_rating FROM p GROUP BY genre)
SELECT genre, rating_count, mean_rating,
       CAST(row_number() OVER (ORDER BY mean_rating DESC, genre) AS INT) AS rank FROM a"""


def movies_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per first release year in the title."""
    return stats.movies_by_year(Tables(spark, data_dir).movies)


MOVIES_BY_YEAR_SQL = """
SELECT CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INT) AS year, count(*) AS movies
FROM movies WHERE regexp_extract(title, '\\(([0-9]{4})\\)', 1) <> '' GROUP BY 1"""


def movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per decade of the first release year."""
    return stats.movies_by_decade(Tables(spark, data_dir).movies)


MOVIES_BY_DECADE_SQL = """
WITH y AS (SELECT CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INT) AS year FROM movies)
SELECT CAST(floor(year / 10) * 10 AS INT) AS decade, count(*) AS movies FROM y WHERE year > 0 GROUP BY 1"""


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per genre token, ranked most common first."""
    return stats.genre_distribution(Tables(spark, data_dir).movies)


GENRE_DISTRIBUTION_SQL = """
WITH g AS (SELECT unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS movies FROM g GROUP BY genre)
SELECT genre, movies, CAST(row_number() OVER (ORDER BY movies DESC, genre) AS INT) AS rank FROM c"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of every movie, with its position."""
    return stats.movie_genres(Tables(spark, data_dir).movies)


MOVIE_GENRES_SQL = """
SELECT movie_id, CAST(generate_subscripts(string_split(genres, '|'), 1) AS INT) AS position,
       unnest(string_split(genres, '|')) AS genre
FROM movies WHERE genres IS NOT NULL"""


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (HyperLogLog++)."""
    return profile.approx_distinct_raters(Tables(spark, data_dir).ratings)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each movie with 50+ ratings."""
    return profile.approx_rating_quantiles(Tables(spark, data_dir).ratings)


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of rows per user."""
    return profile.approx_activity_quartiles(Tables(spark, data_dir).ratings)
