"""Catalog jobs: title normalisation, facets, listings, search and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import titles
from reelrank.functions.numeric import round_half_up
from reelrank.operators.numbering import number_rows
from reelrank.operators.stats import movie_genres, movie_rating_stats

# URL prefixes the image service serves posters and backdrops under.
POSTER_URL_PREFIX = "https://img.example.net/w500"
BACKDROP_URL_PREFIX = "https://img.example.net/original"

# Catalog defects counted by the quality report, in report order.
CATALOG_ISSUES = ("no_year", "several_years", "year_not_trailing", "null_genres",
                  "empty_genres", "case_variant_token", "padded_token", "repeated_token")


def normalize_titles(movies: DataFrame) -> DataFrame:
    t = F.col("title")
    return movies.select(
        "movie_id", "title",
        titles.display_title(t).alias("display_title"),
        titles.first_year(t).alias("first_year"),
        titles.trailing_year(t).alias("trailing_year"),
        titles.match_name(t).alias("match_name"),
        titles.match_year(t).alias("match_year"))


def genre_facets(movies: DataFrame) -> DataFrame:
    tokens = (movies.filter(F.col("genres").isNotNull() & (F.col("genres") != ""))
              .select(F.explode(titles.genre_tokens(F.col("genres"))).alias("genre"))
              .distinct())
    return number_rows(tokens, [F.col("genre").asc()], name="rank")


def year_facets(movies: DataFrame) -> DataFrame:
    years = (movies.select(titles.trailing_year(F.col("title")).alias("year"))
             .filter(F.col("year").isNotNull()).distinct())
    return number_rows(years, [F.col("year").desc()], name="rank")


def with_listing_stats(rows: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add to rows with a movie_id its rating_count (0 if none) and
    mean_rating, rounded to 2 places (null if none)."""
    stats = movie_rating_stats(ratings)
    return (rows.join(stats, "movie_id", "left")
            .withColumn("rating_count", F.coalesce(F.col("rating_count"), F.lit(0)))
            .withColumn("mean_rating", round_half_up(F.col("mean_rating"), 2)))


def catalog_with_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every catalog movie with its display title and listing statistics."""
    listed = movies.select("movie_id", "title", titles.display_title(F.col("title")).alias("display_title"), "genres")
    return with_listing_stats(listed, ratings)


def movie_detail(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Detail page: display title, genre list, count and mean to 1 place (0.0 if unrated)."""
    stats = movie_rating_stats(ratings)
    return (movies.select("movie_id", titles.display_title(F.col("title")).alias("display_title"),
                          titles.genre_tokens(F.col("genres")).alias("genre_list"))
            .join(stats, "movie_id", "left")
            .select("movie_id", "display_title", "genre_list",
                    F.coalesce(F.col("rating_count"), F.lit(0)).alias("rating_count"),
                    F.coalesce(round_half_up(F.col("mean_rating"), 1), F.lit(0.0)).alias("mean_rating")))


def _stripped(value) -> str:
    return "" if value is None else str(value).strip(" \t\r\n")


def search_movies(movies: DataFrame, ratings: DataFrame, searches, limit: int = 100) -> DataFrame:
    """Run a list of catalog searches at once.

    ``searches`` holds (search_id, query, genre, year) request tuples.
    Values are stripped; empty ones are ignored and the rest must all hold:
    case-insensitive literal substring of the title, case-insensitive whole
    genre token, title ending in '(year)'.  Each search keeps its first
    ``limit`` matches by movie_id, then gains rating statistics.

    One scan tests every search on each movie, and the first matches are cut
    before the shuffle.
    """
    found = []
    for number, (_, query, genre, year) in enumerate(searches):
        q, g, y = _stripped(query).lower(), _stripped(genre).lower(), _stripped(year)
        cond = F.lit(True)
        if q:
            cond = cond & F.contains(F.col("_title"), F.lit(q))
        if g:
            cond = cond & F.array_contains("_genres", F.lit(g))
        if y:
            cond = cond & F.col("title").endswith(f"({y})")
        found.append(F.when(cond, F.lit(number)))
    first = Window.partitionBy("_search").orderBy("movie_id")
    ids = F.lit([int(search[0]) for search in searches]).cast("array<int>")
    matches = (movies.select("movie_id", "title", "genres", F.lower("title").alias("_title"),
                             F.transform(titles.genre_tokens(F.col("genres")), F.lower).alias("_genres"))
               .select("movie_id", "title", "genres",
                       F.explode(F.array_compact(F.array(*found).cast("array<int>"))).alias("_search"))
               .withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= limit)
               .select(F.get(ids, F.col("_search")).alias("search_id"), "movie_id", "title", "genres"))
    return (matches.join(movie_rating_stats(ratings), "movie_id", "left")
            .select("search_id", "movie_id", "title",
                    titles.display_title(F.col("title")).alias("display_title"), "genres",
                    F.coalesce(F.col("rating_count"), F.lit(0)).alias("rating_count"), "mean_rating"))


def catalog_quality_report(movies: DataFrame) -> DataFrame:
    """Movies per title or genre defect; all issues present, 0 if none."""
    t = F.col("title")
    years = F.regexp_extract_all(t, F.lit(titles.ANY_YEAR), 1)
    tokens = movie_genres(movies)
    # Tokens whose lower-case form is written more than one way in the catalog.
    variants = (tokens.select("genre").distinct()
                .groupBy(F.lower("genre").alias("_lower"))
                .agg(F.count(F.lit(1)).alias("_spellings"))
                .filter(F.col("_spellings") > 1))
    token_flags = (tokens.join(variants, F.lower(tokens["genre"]) == variants["_lower"], "left")
                   .groupBy("movie_id", "genre")
                   .agg(F.count(F.lit(1)).alias("_times"),
                        F.max(F.col("_spellings").isNotNull().cast("int")).alias("_variant"))
                   .groupBy("movie_id")
                   .agg(F.max("_variant").alias("case_variant_token"),
                        F.max((F.col("genre").rlike(r"^[ \t\r\n]|[ \t\r\n]$")).cast("int")).alias("padded_token"),
                        F.max((F.col("_times") > 1).cast("int")).alias("repeated_token")))
    flags = movies.select(
        "movie_id",
        titles.first_year(t).isNull().cast("int").alias("no_year"),
        (F.size(years) >= 2).cast("int").alias("several_years"),
        (titles.first_year(t).isNotNull() & titles.trailing_year(t).isNull()).cast("int").alias("year_not_trailing"),
        F.col("genres").isNull().cast("int").alias("null_genres"),
        (F.col("genres") == "").cast("int").alias("empty_genres"),
    ).join(token_flags, "movie_id", "left")
    sums = flags.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in CATALOG_ISSUES])
    stack = ", ".join(f"'{c}', {c}" for c in CATALOG_ISSUES)
    return sums.selectExpr(f"stack({len(CATALOG_ISSUES)}, {stack}) as (issue, movies)")


def movie_ratings(ratings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Every raw rating of the requested movies (a semi-join on movie_id)."""
    keys = movie_ids.select("movie_id").filter(F.col("movie_id").isNotNull())
    return ratings.join(keys, "movie_id", "left_semi").select("user_id", "movie_id", "rating", "timestamp")


def enrich_movie_catalog(movies: DataFrame, metadata: DataFrame,
                         poster_prefix: str = POSTER_URL_PREFIX,
                         backdrop_prefix: str = BACKDROP_URL_PREFIX) -> DataFrame:
    """Attach images and overview from the first search hit that has an image.

    Candidate hits match the title's match_name exactly and, when the title
    has a match_year, that year.  The hit is the lowest match_rank, then
    lowest query_year (null first).  Titles with a year join on
    (name, year); titles without one join on the name alone, so both are
    equi-joins on metadata pre-reduced to one best hit per key.
    """
    names = movies.select("*", titles.match_name(F.col("title")).alias("_name"),
                          titles.match_year(F.col("title")).alias("_year"))
    hit = F.struct(F.col("match_rank"), F.col("query_year").isNotNull().alias("_has_year"),
                   F.col("query_year"), F.col("poster_path"), F.col("backdrop_path"), F.col("overview"))
    by_name_year = (metadata.filter(F.col("query_year").isNotNull())
                    .groupBy(F.col("query_name").alias("_name"), F.col("query_year").alias("_year"))
                    .agg(F.min(hit).alias("_hit")))
    by_name = metadata.groupBy(F.col("query_name").alias("_name")).agg(F.min(hit).alias("_hit"))
    with_year = names.filter(F.col("_year").isNotNull()).join(by_name_year, ["_name", "_year"], "left")
    without_year = names.filter(F.col("_year").isNull()).join(by_name, ["_name"], "left")
    joined = with_year.unionByName(without_year)
    poster = F.col("_hit.poster_path")
    backdrop = F.col("_hit.backdrop_path")
    has_poster = poster.isNotNull() & (poster != "")
    has_backdrop = backdrop.isNotNull() & (backdrop != "")
    use = F.coalesce(has_poster | has_backdrop, F.lit(False))
    return joined.select(
        "movie_id", "title", "genres",
        F.when(use, F.when(has_poster, F.concat(F.lit(poster_prefix), poster))).otherwise(F.col("poster")).alias("poster"),
        F.when(use, F.when(has_backdrop, F.concat(F.lit(backdrop_prefix), backdrop))).otherwise(F.col("backdrop")).alias("backdrop"),
        F.when(use, F.col("_hit.overview")).otherwise(F.col("overview")).alias("overview"))
