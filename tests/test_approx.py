"""Sketch-based queries stay within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.plans import reports
from reelrank.sources.tables import Tables


def test_approx_sparsity_within_five_percent(spark, sf001):
    approx = reports.approx_matrix_sparsity(spark, sf001).first()
    exact = reports.matrix_sparsity(spark, sf001).first()
    assert abs(approx.users - exact.users) <= 0.05 * exact.users
    assert abs(approx.movies - exact.movies) <= 0.05 * exact.movies
    assert approx.ratings == exact.ratings
    assert abs(approx.density - exact.density) <= 0.12 * exact.density


def test_approx_distinct_raters(spark, sf001):
    ratings = Tables(spark, sf001).ratings
    exact = (ratings.filter(F.col("movie_id").isNotNull()).groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = reports.approx_distinct_raters(spark, sf001).join(exact, "movie_id", "full")
    bad = joined.filter(F.col("raters").isNull() | F.col("exact").isNull()
                        | (F.abs(F.col("raters") - F.col("exact")) > F.greatest(F.lit(1.0), 0.05 * F.col("exact"))))
    assert joined.count() > 0 and bad.count() == 0


def test_approx_quantiles_are_close_in_rank(spark, sf001):
    ratings = Tables(spark, sf001).ratings
    valid = ratings.filter(F.col("rating").isNotNull() & ~F.isnan("rating") & F.col("movie_id").isNotNull())
    q = reports.approx_rating_quantiles(spark, sf001)
    assert q.count() > 0
    for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        ranks = (valid.join(q.select("movie_id", "rating_count", F.col(col).alias("v")), "movie_id")
                 .groupBy("movie_id", "rating_count", "v")
                 .agg(F.count_if(F.col("rating") < F.col("v")).alias("below"),
                      F.count_if(F.col("rating") <= F.col("v")).alias("upto"),
                      F.count_if(F.col("rating") == F.col("v")).alias("hits")))
        tol = 0.01 * F.col("rating_count") + 1
        target = F.lit(p) * F.col("rating_count")
        bad = ranks.filter((F.col("hits") == 0) | (F.col("below") - tol > target) | (F.col("upto") + tol < target))
        assert bad.count() == 0, col


def test_approx_activity_percentiles(spark, sf001):
    out = reports.approx_activity_quartiles(spark, sf001).collect()
    assert [r.p for r in out] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    activity = (Tables(spark, sf001).ratings.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").count().select("count").collect())
    values = sorted(r["count"] for r in activity)
    n = len(values)
    for r in out:
        assert r.users == n
        assert r.value in values
        lo = values.index(r.value)
        hi = n - 1 - values[::-1].index(r.value)
        target = r.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n
