"""Each query with a SQL statement of its result must match it in DuckDB,
on a regular data set and on the one with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from reelrank.plans import accounts, catalog, quality, reports
from tests.oracle import assert_same, duck

CASES = [
    (accounts.merge_duplicate_accounts, accounts.MERGE_DUPLICATE_ACCOUNTS_SQL),
    (reports.top_rated_movies, reports.TOP_RATED_MOVIES_SQL),
    (reports.most_rated_movies, reports.MOST_RATED_MOVIES_SQL),
    (reports.trending_movies, reports.TRENDING_MOVIES_SQL),
    (reports.most_active_users, reports.MOST_ACTIVE_USERS_SQL),
    (reports.movie_rating_stats, reports.MOVIE_RATING_STATS_SQL),
    (reports.activity_bands, reports.ACTIVITY_BANDS_SQL),
    (reports.matrix_sparsity, reports.MATRIX_SPARSITY_SQL),
    (reports.rating_distribution, reports.RATING_DISTRIBUTION_SQL),
    (reports.dashboard_stats, reports.DASHBOARD_STATS_SQL),
    (reports.user_activity, reports.USER_ACTIVITY_SQL),
    (reports.rating_by_genre, reports.RATING_BY_GENRE_SQL),
    (reports.movies_by_year, reports.MOVIES_BY_YEAR_SQL),
    (reports.movies_by_decade, reports.MOVIES_BY_DECADE_SQL),
    (reports.genre_distribution, reports.GENRE_DISTRIBUTION_SQL),
    (reports.movie_genres, reports.MOVIE_GENRES_SQL),
    (catalog.normalize_titles, catalog.NORMALIZE_TITLES_SQL),
    (catalog.genre_facets, catalog.GENRE_FACETS_SQL),
    (catalog.year_facets, catalog.YEAR_FACETS_SQL),
    (catalog.catalog_with_stats, catalog.CATALOG_WITH_STATS_SQL),
    (catalog.movie_detail, catalog.MOVIE_DETAIL_SQL),
    (catalog.search_movies, catalog.SEARCH_MOVIES_SQL),
    (catalog.movie_ratings, catalog.MOVIE_RATINGS_SQL),
    (catalog.enriched_catalog, catalog.ENRICH_MOVIE_CATALOG_SQL),
    (quality.table_counts, quality.TABLE_COUNTS_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (catalog.catalog_quality_report, catalog.CATALOG_QUALITY_REPORT_SQL),
    (quality.numeric_summary, quality.NUMERIC_SUMMARY_SQL),
    (quality.quartile_summary, quality.QUARTILE_SUMMARY_SQL),
    (quality.activity_histogram, quality.ACTIVITY_HISTOGRAM_SQL),
    (quality.clean_ratings, quality.CLEAN_RATINGS_SQL),
    (quality.prepared_ratings, quality.PREPARED_RATINGS_SQL),
    (quality.rating_cleanup_report, quality.RATING_CLEANUP_REPORT_SQL),
    (quality.eligible_users, quality.ELIGIBLE_USERS_SQL),
    (quality.split_ratings, quality.SPLIT_RATINGS_SQL),
    (quality.user_recommendation_gate, quality.USER_RECOMMENDATION_GATE_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, data):
    from tests.conftest import data_dir
    path = data_dir(data)
    assert_same(query(spark, path), duck(path), sql)


from reelrank.plans import merges, views

MORE_CASES = [
    (views.user_movie_state, views.USER_MOVIE_STATE_SQL),
    (views.user_favorites, views.USER_FAVORITES_SQL),
    (views.watchlist_view, views.WATCHLIST_VIEW_SQL),
    (views.comments_with_rating, views.COMMENTS_WITH_RATING_SQL),
    (views.recommendation_view, views.RECOMMENDATION_VIEW_SQL),
    (views.favorites_vs_recommendations, views.FAVORITES_VS_RECOMMENDATIONS_SQL),
    (views.accounts_by_email, views.ACCOUNTS_BY_EMAIL_SQL),
    (views.recommendation_coverage, views.RECOMMENDATION_COVERAGE_SQL),
    (views.recommendation_freshness, views.RECOMMENDATION_FRESHNESS_SQL),
    (views.account_profile_summary, views.ACCOUNT_PROFILE_SUMMARY_SQL),
    (views.exclude_seen, views.EXCLUDE_SEEN_SQL),
    (views.top_n_per_user, views.TOP_N_PER_USER_SQL),
    (merges.upsert_ratings, merges.UPSERT_RATINGS_SQL),
    (merges.apply_watchlist_changes, merges.APPLY_WATCHLIST_CHANGES_SQL),
    (merges.toggle_watchlist, merges.TOGGLE_WATCHLIST_SQL),
    (merges.append_comments, merges.APPEND_COMMENTS_SQL),
    (merges.register_accounts, merges.REGISTER_ACCOUNTS_SQL),
    (merges.prune_rated_recommendations, merges.PRUNE_RATED_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", MORE_CASES, ids=[q.__name__ for q, _ in MORE_CASES])
def test_views_and_merges_match_sql(spark, query, sql, data):
    from tests.conftest import data_dir
    path = data_dir(data)
    assert_same(query(spark, path), duck(path), sql)
