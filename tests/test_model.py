"""Invariants of the factor model and the recommendation steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import recommend
from reelrank.plans import model


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def test_factors_are_nonnegative_with_rank_components(spark, data):
    factors = model.latent_factors(spark, data)
    per_id = factors.groupBy("side", "id").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"))
    assert per_id.filter(F.col("n") != recommend.DEFAULT_RANK).count() == 0
    assert per_id.agg(F.min("lo")).first()[0] >= 0
    train = model.training_part(spark, data)
    users = train.select(F.col("user_id").alias("id")).distinct()
    trained = factors.filter(F.col("side") == "user").select("id").distinct()
    assert users.exceptAll(trained).count() == 0 and trained.exceptAll(users).count() == 0


def test_prediction_is_dot_product(spark, data):
    m = model.fitted_model(spark, data, "train")
    preds = model.predict_ratings(spark, data).limit(200)
    u = m.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("uf"))
    i = m.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("mf"))
    dot = F.aggregate(F.zip_with("uf", "mf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    checked = preds.join(u, "user_id").join(i, "movie_id").select((F.abs(F.col("prediction") - dot)).alias("d"))
    assert checked.agg(F.max("d")).first()[0] < 1e-4


def test_rmse_beats_mean_and_counts_add_up(spark, data):
    e = model.evaluate_als(spark, data).first()
    assert e.rmse < e.baseline_rmse
    assert e.test_rows == e.evaluated + e.cold_start_dropped
    s = model.train_als(spark, data).first()
    assert s.train_rmse < e.baseline_rmse


def test_recommendations_follow_their_laws(spark, data):
    recs = model.recommend_all_users(spark, data)
    assert recs.count() > 0
    prepared = model.prepared(spark, data)
    seen = recs.join(prepared.select(F.col("user_id").cast("bigint").alias("user_id"),
                                     F.col("movie_id").cast("bigint").alias("movie_id")),
                     ["user_id", "movie_id"], "left_semi")
    assert seen.count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("mx"),
                                           F.min("position").alias("mn"))
    assert per_user.filter((F.col("n") > 10) | (F.col("mx") != F.col("n")) | (F.col("mn") != 1)).count() == 0
    assert recs.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("position")
    drops = recs.withColumn("prev", F.lag("raw_prediction").over(w)).filter(F.col("prev") < F.col("raw_prediction"))
    assert drops.count() == 0


def test_candidates_have_k_rows_per_user(spark, data):
    cand = model.recommend_candidates(spark, data)
    movies = model.fitted_model(spark, data, "all").itemFactors.count()
    k = min(recommend.CANDIDATES, movies)
    assert cand.count() > 0
    assert cand.groupBy("user_id").count().filter(F.col("count") != k).count() == 0
    assert cand.filter(F.col("raw_score") < 0).count() == 0


def test_top_n_clamps_after_ranking(spark):
    # Made-up scores for three users, with ties, NaN and null.
    rows = [(1, 10, 6.5), (1, 11, 6.5), (1, 12, 0.2), (1, 13, None), (1, 14, float("nan")),
            (2, 10, 3.0), (3, 12, -1.0)]
    cands = spark.createDataFrame(rows, "user_id long, movie_id long, raw_prediction double")
    got = [(r.user_id, r.position, r.movie_id, r.predicted_rating, r.raw_prediction)
           for r in recommend.top_n_per_user(cands, n=2).orderBy("user_id", "position").collect()]
    assert got == [(1, 1, 10, 5.0, 6.5), (1, 2, 11, 5.0, 6.5), (2, 1, 10, 3.0, 3.0), (3, 1, 12, 1.0, -1.0)]


def test_popularity_baseline_skips_seen(spark):
    baseline = spark.createDataFrame([(i, 100 + i, 5.0 - i / 10) for i in range(1, 8)],
                                     "list_position int, movie_id long, mean_rating double")
    seen = spark.createDataFrame([(1, 101), (1, 103), (2, 101), (2, 102), (2, 103), (2, 104), (2, 105),
                                  (2, 106), (2, 107)], "user_id int, movie_id int")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id int")
    got = {}
    for r in recommend.popularity_baseline(baseline, seen, users, n=3).collect():
        got.setdefault(r.user_id, []).append((r.position, r.movie_id))
    assert sorted(got[1]) == [(1, 102), (2, 104), (3, 105)]
    assert 2 not in got
    assert sorted(got[3]) == [(1, 101), (2, 102), (3, 103)]


def test_sweep_and_selection_agree(spark, tiny):
    sweep = model.rank_sweep(spark, tiny).collect()
    assert [r["rank"] for r in sweep] == list(recommend.SWEEP_RANKS)
    assert len({r.prediction_count for r in sweep}) == 1
    best = model.select_best_model(spark, tiny).first()
    lowest = min(sweep, key=lambda r: (r.rmse, recommend.SWEEP_RANKS.index(r["rank"])))
    assert best["rank"] == lowest["rank"] and best.rmse == lowest.rmse
    assert best.evaluated == lowest.prediction_count
    assert best.training_rows + best.test_rows == model.prepared(spark, tiny).count()


def test_requested_users_get_unseen_recommendations(spark, tiny):
    recs = model.recommend_for_users(spark, tiny)
    assert recs.count() > 0
    accounts = model.Tables(spark, tiny).accounts.select(F.col("user_id").cast("int").alias("user_id"))
    assert recs.join(accounts, "user_id", "left_anti").count() == 0
    prepared = model.prepared(spark, tiny)
    assert recs.join(prepared, ["user_id", "movie_id"], "left_semi").count() == 0
    assert recs.filter((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0


class _Factors:
    """A fitted model as candidates need it, with factors made up for the test."""

    def __init__(self, spark, users, movies):
        from pyspark.ml.recommendation import ALS
        rows = spark.createDataFrame([(1, 1, 1.0)], "user_id int, movie_id int, rating float")
        fitted = ALS(rank=2, maxIter=1, userCol="user_id", itemCol="movie_id").fit(rows)
        frames = [spark.createDataFrame(list(side.items()), "id int, features array<float>")
                  for side in (users, movies)]
        # MLlib has no public way to build a model from given factors.
        java = spark._jvm.org.apache.spark.ml.recommendation.ALSModel(
            "made", 2, *[frame._jdf for frame in frames])
        fitted._java_obj.copyValues(java, fitted._java_obj.extractParamMap())
        self.model = type(fitted)(java)


def _ranked(candidates) -> dict:
    out = {}
    for row in candidates.orderBy("user_id", "candidate_rank").collect():
        out.setdefault(row.user_id, []).append((row.movie_id, row.raw_score))
    return out


def test_ties_at_the_cut_go_to_the_lowest_ids(spark):
    # User 1 scores nothing, user 2 ties on equal vectors, user 3 has one
    # movie above zero and user 4 has no tie.
    users = {1: [0.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [1.0, 2.0]}
    movies = {m: [1.0, 0.0] for m in range(20, 40)} | {7: [2.0, 0.0], 50: [0.0, 3.0], 60: [0.5, 0.0]}
    got = _ranked(recommend.recommend_candidates(_Factors(spark, users, movies).model, 3))
    assert got[1] == [(7, 0.0), (20, 0.0), (21, 0.0)]
    assert got[2] == [(7, 2.0), (20, 1.0), (21, 1.0)]
    assert got[3] == [(50, 3.0), (7, 0.0), (20, 0.0)]
    assert got[4] == [(50, 6.0), (7, 2.0), (20, 1.0)]


def test_candidates_match_a_plain_calculation(spark, tiny):
    import numpy as np
    fitted = model.fitted_model(spark, tiny, "all")
    items = {r.id: np.array(r.features) for r in fitted.itemFactors.collect()}
    got = _ranked(recommend.recommend_candidates(fitted, 20))
    users = fitted.userFactors.collect()
    assert users and got.keys() == {r.id for r in users}
    for user in users[:50]:
        want = sorted((float(np.dot(user.features, vector)) for vector in items.values()), reverse=True)[:20]
        assert [score for _, score in got[user.id]] == pytest.approx(want, abs=1e-4)
        assert [score for _, score in got[user.id]] == pytest.approx(
            [float(np.dot(user.features, items[movie])) for movie, _ in got[user.id]], abs=1e-4)


def test_evaluation_of_fixed_scores(spark):
    # Made-up ratings; the last pair has no prediction.
    test = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0)], "user_id int, movie_id int, rating float")
    scores = spark.createDataFrame([(1, 1, 3.0), (1, 2, 2.0)], "user_id int, movie_id int, prediction float")
    got = recommend.evaluate_predictions(test, scores, 3.0).first()
    assert (got.test_rows, got.evaluated, got.cold_start_dropped) == (3, 2, 1)
    assert got.rmse == pytest.approx(0.5 ** 0.5) and got.baseline_rmse == pytest.approx(1.0)


def test_candidates_keep_wide_catalog_ids(spark, tiny, monkeypatch):
    movies = model.Tables(spark, tiny).movies
    wide = movies.limit(1).withColumn("movie_id", F.lit(2 ** 40))
    monkeypatch.setattr(model.Tables, "movies", property(lambda tables: movies.union(wide)), raising=False)
    assert model.recommend_candidates(spark, tiny).where("title is not null").count() > 0


def test_blocks_follow_the_number_of_ratings():
    assert [recommend.blocks_for(n) for n in (0, 5_000, 100_000_000, 100_000_001, 10**10)] == [10, 10, 10, 11, 1000]


def test_different_movies_that_tie_at_the_cut_go_to_the_lowest_ids(spark):
    # Every movie scores 1 for user 1, though their vectors differ.
    movies = {m: [m / 64, 1 - m / 64] for m in range(1, 64)}
    got = _ranked(recommend.recommend_candidates(_Factors(spark, {1: [1.0, 1.0]}, movies).model, 3))
    assert got[1] == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_a_fit_lets_go_of_what_earlier_iterations_sent(spark, monkeypatch):
    monkeypatch.setattr(recommend.ALS, "fit", lambda als, rows: als)
    rows = spark.createDataFrame([(1, 1, 4.0)], "user_id int, movie_id int, rating float")
    assert 0 < recommend.train_als(rows).getCheckpointInterval() <= 2


def test_first_unseen_fills_up_from_the_rest_of_the_list(spark):
    # Made-up lists: user 1 has seen two movies, one of them twice, user 2 none, user 3 all; one score is NaN.
    lists = spark.createDataFrame([(1, [9, 7, 8, 5], [4.0, 3.0, 3.0, 1.0]), (2, [9, 7, 8], [float("nan"), 2.0, 1.0]), (3, [9], [1.0])],
                                  "user_id int, movie_ids array<int>, scores array<float>")
    seen = spark.createDataFrame([(1, 9), (1, 8), (1, 8), (3, 9), (3, 1), (4, 7)], "user_id int, movie_id int")
    got = {tuple(row) for row in recommend.first_unseen(lists, seen, 2).collect()}
    assert got == {(1, 7, 3.0), (1, 5, 1.0), (2, 7, 2.0), (2, 8, 1.0)}


def test_ratings_are_prepared_once(spark, tiny):
    model.prepared(spark, tiny)
    rows = model.prepared(spark, tiny)
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.exceptAll(model.prepared_ratings(model.Tables(spark, tiny).ratings)).isEmpty()


def test_changed_ratings_are_prepared_again(spark, tmp_path):
    folder = str(tmp_path / "ratings.parquet")
    for rating in (2.0, 3.0):  # made-up ratings
        spark.createDataFrame([(1, 1, rating, int(rating))], "user_id long, movie_id long, rating double, timestamp long"
                              ).write.mode("append").parquet(folder)
        assert [row.rating for row in model.prepared(spark, str(tmp_path)).collect()] == [rating]


def test_models_do_not_hold_on_to_what_their_fit_shuffled(spark, tiny):
    fitted = model.fitted_model(spark, tiny, "train")
    assert fitted.userFactors.inputFiles() and fitted.itemFactors.inputFiles()


def test_evaluation_scores_test_rows_in_place(spark):
    # Made-up factors and ratings; user 9 and movie 8 were never trained.
    fitted = _Factors(spark, {1: [1.0, 0.0], 2: [0.0, 2.0]}, {5: [4.0, 1.0], 6: [1.0, 1.0]}).model
    test = spark.createDataFrame([(1, 5, 3.0), (1, 6, 1.0), (2, 5, 5.0), (9, 5, 4.0), (2, 8, 1.0)],
                                 "user_id int, movie_id int, rating float")
    fitted.setColdStartStrategy("drop")
    got = recommend.evaluate_model(fitted, test, 3.0)
    assert got.first() == recommend.evaluate_predictions(test, recommend.predict(fitted, test), 3.0).first()
    assert (got.first().test_rows, got.first().evaluated, got.first().cold_start_dropped) == (5, 3, 2)
    # One join finds the users' vectors and one the movies'.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
    assert fitted.getColdStartStrategy() == "drop"
