"""Physical-plan checks: built-in expressions only, no pair-emitting joins,
pruned scans and per-group limits applied before the shuffle."""

from __future__ import annotations

import pytest

from reelrank.operators.catalog import search_movies
from reelrank.plans import catalog, merges, quality, reports, views
from reelrank.sources.tables import Tables

PLANNED = [
    reports.top_rated_movies, reports.most_rated_movies, reports.trending_movies, reports.most_active_users,
    reports.movie_rating_stats, reports.activity_bands, reports.matrix_sparsity, reports.dashboard_stats,
    reports.user_activity, reports.rating_by_genre, reports.genre_distribution,
    catalog.normalize_titles, catalog.catalog_with_stats, catalog.movie_detail, catalog.search_movies,
    catalog.catalog_quality_report, catalog.enriched_catalog,
    quality.null_profile, quality.duplicate_keys, quality.numeric_summary, quality.quartile_summary,
    quality.prepared_ratings, quality.rating_cleanup_report, quality.split_ratings,
    views.user_movie_state, views.user_favorites, views.watchlist_view, views.comments_with_rating,
    views.recommendation_view, views.favorites_vs_recommendations, views.account_profile_summary,
    views.exclude_seen, views.top_n_per_user,
    merges.upsert_ratings, merges.toggle_watchlist, merges.append_comments, merges.register_accounts,
    merges.prune_rated_recommendations,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_no_python_udf_or_pair_join(spark, tiny, query):
    plan = plan_of(query(spark, tiny))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_report_scan_reads_only_needed_columns(spark, tiny):
    plan = plan_of(reports.most_active_users(spark, tiny))
    scan = [line for line in plan.splitlines() if "ratings.parquet" in line][0]
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in scan


def test_filters_reach_the_scan(spark, tiny):
    plan = plan_of(views.favorites_vs_recommendations(spark, tiny))
    scan = [line for line in plan.splitlines() if "ratings.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in scan


def test_top_n_limits_each_group_before_the_shuffle(spark, tiny):
    plan = plan_of(views.top_n_per_user(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_one_catalog_scan_for_any_number_of_searches(spark, tiny):
    tables = Tables(spark, tiny)
    searches = [(n, f"word {n}", "", 1990 + n) for n in range(20)]
    plan = plan_of(search_movies(tables.movies, tables.ratings, searches))
    assert sum("FileScan" in line and "movies.parquet" in line for line in plan.splitlines()) == 1
    assert search_movies(tables.movies, tables.ratings, []).count() == 0


@pytest.mark.parametrize("view, key", [
    (views.user_favorites, "user_id"), (views.watchlist_view, "user_id"), (views.comments_with_rating, "movie_id")])
def test_page_views_run_nothing_early_and_pass_filters_on(spark, tiny, view, key):
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(view.__name__, "building a view")
    page = view(spark, tiny).where(f"{key} = 7")
    assert not status.getJobIdsForGroup(view.__name__)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # shows all pushed filters
    plan = plan_of(page)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"EqualTo({key},7)" in plan
