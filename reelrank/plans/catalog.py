"""Catalog queries: titles, facets, listings, detail pages, search, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog
from reelrank.sources.tables import Tables

# The title rules in SQL, shared by the statements below.
DISPLAY_TITLE_SQL = "regexp_replace(title, '[ \\t\\r\\n]*\\([0-9]{4}\\)\\z', '')"
FIRST_YEAR_SQL = "CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INT)"
TRAILING_YEAR_SQL = "CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)\\z', 1), '') AS INT)"
MATCH_PATTERN_SQL = "'(?s)^(.+)[ \\t\\r\\n]\\(([0-9]{4})\\)'"
MATCH_NAME_SQL = (f"CASE WHEN regexp_matches(title, {MATCH_PATTERN_SQL}) "
                  f"THEN regexp_extract(title, {MATCH_PATTERN_SQL}, 1) ELSE title END")
MATCH_YEAR_SQL = f"CAST(nullif(regexp_extract(title, {MATCH_PATTERN_SQL}, 2), '') AS INT)"

_STATS_CTE = """
movie_stats AS (
  SELECT movie_id,
         count(rating) FILTER (WHERE NOT isnan(rating)) AS rating_count,
         avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
  FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)"""


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title, first and trailing year, lookup name and year per movie."""
    return catalog.normalize_titles(Tables(spark, data_dir).movies)


NORMALIZE_TITLES_SQL = f"""
SELECT movie_id, title, {DISPLAY_TITLE_SQL} AS display_title, {FIRST_YEAR_SQL} AS first_year,
       {TRAILING_YEAR_SQL} AS trailing_year, {MATCH_NAME_SQL} AS match_name, {MATCH_YEAR_SQL} AS match_year
FROM movies"""


def genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre tokens of non-empty genre strings, exactly as written, ranked by code point."""
    return catalog.genre_facets(Tables(spark, data_dir).movies)


GENRE_FACETS_SQL = """
WITH g AS (SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies
           WHERE genres IS NOT NULL AND genres <> '')
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INT) AS rank FROM g"""


def year_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trailing release years of the catalog, ranked newest first."""
    return catalog.year_facets(Tables(spark, data_dir).movies)


YEAR_FACETS_SQL = f"""
WITH y AS (SELECT DISTINCT {TRAILING_YEAR_SQL} AS year FROM movies)
SELECT year, CAST(row_number() OVER (ORDER BY year DESC) AS INT) AS rank FROM y WHERE year IS NOT NULL"""


def catalog_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog movie with display title, valid-rating count (0 if none) and mean to 2 places (null if none)."""
    t = Tables(spark, data_dir)
    return catalog.catalog_with_stats(t.movies, t.ratings)


CATALOG_WITH_STATS_SQL = f"""
WITH {_STATS_CTE}
SELECT movie_id, title, {DISPLAY_TITLE_SQL} AS display_title, genres,
       coalesce(rating_count, 0) AS rating_count, floor(mean_rating * 100 + 0.5) / 100 AS mean_rating
FROM movies LEFT JOIN movie_stats USING (movie_id)"""


def movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog movie with display title, genre list, rating count and mean to 1 place (0.0 if unrated)."""
    t = Tables(spark, data_dir)
    return catalog.movie_detail(t.movies, t.ratings)


MOVIE_DETAIL_SQL = f"""
WITH {_STATS_CTE}
SELECT movie_id, {DISPLAY_TITLE_SQL} AS display_title, string_split(genres, '|') AS genre_list,
       coalesce(rating_count, 0) AS rating_count,
       coalesce(floor(mean_rating * 10 + 0.5) / 10, 0.0) AS mean_rating
FROM movies LEFT JOIN movie_stats USING (movie_id)"""


# The search list run by the catalog-search query: (search_id, query, genre, year).
SEARCHES = (
    (1, "the", "", ""),
    (2, "", " HORROR ", ""),
    (3, " E ", "ACTION", ""),
    (4, "", "", "2019"),
)


def search_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search list against the catalog, 100 matches per search."""
    t = Tables(spark, data_dir)
    return catalog.search_movies(t.movies, t.ratings, SEARCHES)


SEARCH_MOVIES_SQL = f"""
WITH {_STATS_CTE},
s AS (SELECT * FROM (VALUES (1, 'the', '', ''), (2, '', ' HORROR ', ''), (3, ' E ', 'ACTION', ''),
                            (4, '', '', '2019')) v(search_id, q, g, y)),
s2 AS (SELECT search_id, lower(trim(q, ' \t\r\n')) AS q, lower(trim(g, ' \t\r\n')) AS g,
              trim(y, ' \t\r\n') AS y FROM s),
m AS (SELECT s2.search_id, movies.movie_id, movies.title, movies.genres FROM movies, s2
      WHERE (s2.q = '' OR contains(lower(movies.title), s2.q))
        AND (s2.g = '' OR coalesce(list_contains(string_split(lower(movies.genres), '|'), s2.g), false))
        AND (s2.y = '' OR ends_with(movies.title, '(' || s2.y || ')'))),
f AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY movie_id) AS n FROM m)
SELECT CAST(search_id AS INT) AS search_id, movie_id, title, {DISPLAY_TITLE_SQL} AS display_title, genres,
       coalesce(rating_count, 0) AS rating_count, mean_rating
FROM f LEFT JOIN movie_stats USING (movie_id) WHERE n <= 100"""


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per title or genre defect (eight issues, each present even when 0)."""
    return catalog.catalog_quality_report(Tables(spark, data_dir).movies)


CATALOG_QUALITY_REPORT_SQL = f"""
WITH t AS (SELECT movie_id, genre, count(*) AS times
           FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies WHERE genres IS NOT NULL)
           GROUP BY movie_id, genre),
spell AS (SELECT lower(genre) AS lg, count(DISTINCT genre) AS spellings FROM t GROUP BY 1),
tf AS (SELECT t.movie_id,
              max(CASE WHEN s.spellings > 1 THEN 1 ELSE 0 END) AS case_variant_token,
              max(CASE WHEN regexp_matches(t.genre, '^[ \t\r\n]|[ \t\r\n]$') THEN 1 ELSE 0 END) AS padded_token,
              max(CASE WHEN t.times > 1 THEN 1 ELSE 0 END) AS repeated_token
       FROM t JOIN spell s ON s.lg = lower(t.genre) GROUP BY t.movie_id),
f AS (SELECT m.movie_id,
             CASE WHEN {FIRST_YEAR_SQL} IS NULL THEN 1 ELSE 0 END AS no_year,
             CASE WHEN len(regexp_extract_all(title, '\\(([0-9]{{4}})\\)', 1)) >= 2 THEN 1 ELSE 0 END AS several_years,
             CASE WHEN {FIRST_YEAR_SQL} IS NOT NULL AND {TRAILING_YEAR_SQL} IS NULL THEN 1 ELSE 0 END AS year_not_trailing,
             CASE WHEN genres IS NULL THEN 1 ELSE 0 END AS null_genres,
             CASE WHEN genres = '' THEN 1 ELSE 0 END AS empty_genres,
             coalesce(tf.case_variant_token, 0) AS case_variant_token, coalesce(tf.padded_token, 0) AS padded_token,
             coalesce(tf.repeated_token, 0) AS repeated_token
      FROM movies m LEFT JOIN tf USING (movie_id))
SELECT 'no_year' AS issue, sum(no_year) AS movies FROM f
UNION ALL SELECT 'several_years', sum(several_years) FROM f
UNION ALL SELECT 'year_not_trailing', sum(year_not_trailing) FROM f
UNION ALL SELECT 'null_genres', sum(null_genres) FROM f
UNION ALL SELECT 'empty_genres', sum(empty_genres) FROM f
UNION ALL SELECT 'case_variant_token', sum(case_variant_token) FROM f
UNION ALL SELECT 'padded_token', sum(padded_token) FROM f
UNION ALL SELECT 'repeated_token', sum(repeated_token) FROM f"""


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings of every catalog movie (the default request)."""
    t = Tables(spark, data_dir)
    return catalog.movie_ratings(t.ratings, t.movies.select("movie_id"))


MOVIE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timestamp FROM ratings
WHERE movie_id IN (SELECT movie_id FROM movies)"""


def enriched_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with images and overview from the first metadata hit."""
    t = Tables(spark, data_dir)
    return catalog.enrich_movie_catalog(t.movies, t.movie_metadata)


ENRICH_MOVIE_CATALOG_SQL = f"""
WITH n AS (SELECT *, {MATCH_NAME_SQL} AS mname, {MATCH_YEAR_SQL} AS myear FROM movies),
c AS (SELECT n.movie_id, md.*, row_number() OVER (PARTITION BY n.movie_id
          ORDER BY md.match_rank, md.query_year NULLS FIRST) AS k
      FROM n JOIN movie_metadata md ON md.query_name = n.mname
          AND (n.myear IS NULL OR md.query_year = n.myear)),
h AS (SELECT * FROM c WHERE k = 1),
j AS (SELECT n.movie_id, n.title, n.genres, n.poster, n.backdrop, n.overview,
             h.poster_path, h.backdrop_path, h.overview AS hit_overview,
             coalesce(h.poster_path, '') <> '' OR coalesce(h.backdrop_path, '') <> '' AS use_hit
      FROM n LEFT JOIN h USING (movie_id))
SELECT movie_id, title, genres,
       CASE WHEN use_hit THEN CASE WHEN coalesce(poster_path, '') <> ''
            THEN 'https://img.example.net/w500' || poster_path END ELSE poster END AS poster,
       CASE WHEN use_hit THEN CASE WHEN coalesce(backdrop_path, '') <> ''
            THEN 'https://img.example.net/original' || backdrop_path END ELSE backdrop END AS backdrop,
       CASE WHEN use_hit THEN hit_overview ELSE overview END AS overview
FROM j"""
