"""Hand-written rows with the awkward cases of titles, genres and ratings.

The titles, users and ratings below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.operators import catalog, stats
from reelrank.operators.ratings import cleanup_report, clean_ratings, prepared_ratings

MOVIES = [
    (1, "Harbor Lights (1995)", "Drama|Comedy"),
    (2, 'Café "Nord", Le (1989)', "Drama"),
    (3, "Orbit (2001) Revisited (1968)", "Sci-Fi"),
    (4, "Untitled", "Docudrama"),
    (5, "C++ Story (1995)", None),
    (6, "Trailing Blank (1999) ", ""),
    (7, "Twice (1990)(1991)", " drama|DRAMA|Drama|Drama"),
]
RATINGS = [
    (1, 1, 3.0, 100), (1, 1, 5.0, 200), (1, 2, 4.0, 100), (1, 2, 9.0, 300),
    (2, 1, 2.0, 100), (2, 1, 4.0, 100), (2, 3, 1.0, None), (3, 3, None, 100),
    (3, 99, 5.0, 100), (None, 2, 2.0, 100), (4, 1, float("nan"), 50),
    (5, 4, 4.0, None), (5, 4, 3.0, None), (6, 2, 3.5, 10), (6, 2, 3.5, 10),
    (7, 3_000_000_000, 4.0, 1),
]


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(MOVIES, "movie_id long, title string, genres string").withColumn(
        "poster", F.lit(None).cast("string")).withColumn("backdrop", F.lit(None).cast("string")).withColumn(
        "overview", F.lit(None).cast("string"))


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, timestamp long")


def test_clean_keeps_valid_rows_only(ratings):
    rows = clean_ratings(ratings).collect()
    assert len(rows) == 11
    assert all(1 <= r["rating"] <= 5 for r in rows)
    assert dict(clean_ratings(ratings).dtypes) == {"user_id": "int", "movie_id": "int", "rating": "float",
                                                   "timestamp": "bigint"}


def test_prepared_keeps_newest_valid_row(ratings):
    got = {(r.user_id, r.movie_id): (r.rating, r.timestamp) for r in prepared_ratings(ratings).collect()}
    assert got == {(1, 1): (5.0, 200), (1, 2): (4.0, 100), (2, 1): (4.0, 100), (2, 3): (1.0, None),
                   (3, 99): (5.0, 100), (5, 4): (4.0, None), (6, 2): (3.5, 10)}


def test_cleanup_report_accounts_for_every_row(ratings):
    got = {r.reason: r.rows for r in cleanup_report(ratings).collect()}
    assert got == {"null_user": 1, "null_movie": 0, "null_rating": 1, "out_of_range": 2,
                   "id_overflow": 1, "superseded": 4, "kept": 7}
    assert sum(got.values()) == len(RATINGS)


def test_movie_stats_count_valid_ratings(ratings):
    got = {r.movie_id: (r.rating_count, r.mean_rating) for r in stats.movie_rating_stats(ratings).collect()}
    assert got[1] == (4, 3.5)
    assert got[2] == (5, (4 + 9 + 2 + 3.5 + 3.5) / 5)
    assert got[3][0] == 1 and got[99] == (1, 5.0)


def test_top_rated_joins_catalog_before_limit(ratings, movies):
    rows = stats.top_rated_movies(ratings, movies, min_ratings=1).collect()
    assert [r.movie_id for r in rows] == [2, 1, 4, 3]
    assert [r.rank for r in rows] == [1, 2, 3, 4]


def test_sparsity_counts_null_as_a_value(ratings):
    r = stats.matrix_sparsity(ratings).first()
    assert (r.users, r.movies, r.ratings) == (8, 6, len(RATINGS))
    assert math.isclose(r.density, len(RATINGS) / 48)


def test_decades_skip_titles_without_year(movies):
    got = {r.decade: r.movies for r in stats.movies_by_decade(movies).collect()}
    assert got == {1980: 1, 1990: 4, 2000: 1}


def test_rating_by_genre_is_over_ratings(ratings, movies):
    got = {r.genre: (r.rating_count, r.mean_rating) for r in stats.rating_by_genre(ratings, movies).collect()}
    assert got["Comedy"] == (4, 3.5)
    assert got["Sci-Fi"] == (1, 1.0)
    assert got["Docudrama"] == (2, 3.5)


def test_title_rules(movies):
    got = {r.movie_id: r for r in catalog.normalize_titles(movies).collect()}
    three = got[3]
    assert three.display_title == "Orbit (2001) Revisited"
    assert (three.first_year, three.trailing_year) == (2001, 1968)
    assert (three.match_name, three.match_year) == ("Orbit (2001) Revisited", 1968)
    assert got[4].display_title == "Untitled" and got[4].first_year is None and got[4].match_name == "Untitled"
    six = got[6]
    assert six.display_title == "Trailing Blank (1999) " and six.trailing_year is None
    assert (six.match_name, six.match_year) == ("Trailing Blank", 1999)
    seven = got[7]
    assert seven.first_year == 1990 and seven.trailing_year == 1991
    assert seven.display_title == "Twice (1990)"


def test_genre_tokens_kept_exactly(movies):
    counts = {r.genre: r.movies for r in stats.genre_distribution(movies).collect()}
    assert counts["Drama"] == 4 and counts["DRAMA"] == 1 and counts[" drama"] == 1 and counts[""] == 1
    facets = [r.genre for r in catalog.genre_facets(movies).orderBy("rank").collect()]
    assert "" not in facets and facets == sorted(facets)


def test_quality_report_flags(movies):
    got = {r.issue: r.movies for r in catalog.catalog_quality_report(movies).collect()}
    assert got == {"no_year": 1, "several_years": 2, "year_not_trailing": 1, "null_genres": 1,
                   "empty_genres": 1, "case_variant_token": 3, "padded_token": 1, "repeated_token": 1}


def test_search_rules(spark, movies, ratings):
    searches = [(1, "", "drama", ""), (2, "c++", "", ""), (3, "", "", "2001"), (4, " ", " ", " ")]
    got = {}
    for r in catalog.search_movies(movies, ratings, searches).collect():
        got.setdefault(r.search_id, []).append(r.movie_id)
    assert sorted(got[1]) == [1, 2, 7]
    assert got[2] == [5]
    assert 3 not in got
    assert sorted(got[4]) == [1, 2, 3, 4, 5, 6, 7]


def test_unrated_movie_in_listing_and_detail(movies, ratings):
    listing = {r.movie_id: r for r in catalog.catalog_with_stats(movies, ratings).collect()}
    detail = {r.movie_id: r for r in catalog.movie_detail(movies, ratings).collect()}
    assert listing[6].rating_count == 0 and listing[6].mean_rating is None
    assert detail[6].rating_count == 0 and detail[6].mean_rating == 0.0
    assert detail[5].genre_list is None and detail[6].genre_list == [""]
