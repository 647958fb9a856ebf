"""Factor-model queries: fit, inspect, evaluate, sweep and recommend.

Fitted models are shared per (application, data directory, training part,
settings), so the queries of one session fit each model once.  They and the
prepared ratings are kept in the shared folder: whoever reads them neither
cleans all ratings again nor holds on to what the fit shuffled.
"""

from __future__ import annotations

import gc
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import recommend
from reelrank.operators.ratings import eligible_users, prepared_ratings, split_ratings
from reelrank.operators.recommend import AlsSettings
from reelrank.operators.stats import top_rated_movies
from reelrank.plans.quality import PREPARED_RATINGS_CTE
from reelrank.session import ensure_checkpoint_dir, new_work_dir
from reelrank.sources.tables import Tables, table_path

# Time stamped on recommendations when the caller gives none.
DEFAULT_GENERATED_AT = datetime(2027, 1, 1, tzinfo=timezone.utc)

_MODELS: dict[tuple, ALSModel] = {}
_PREPARED: dict[tuple, str] = {}


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings of the data directory (cleanup, then the newest row per pair).

    They are computed once for the same rating files and read from the shared folder.
    """
    key = (spark.sparkContext.applicationId, data_dir, _rating_files(spark, data_dir))
    rows = prepared_ratings(Tables(spark, data_dir).ratings)
    if key not in _PREPARED:
        _forget_others(_PREPARED, key)
        location = new_work_dir(spark, "prepared-ratings")
        rows.write.parquet(location)
        _PREPARED[key] = location
    return spark.read.schema(rows.schema).parquet(_PREPARED[key])


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings tagged with their hash bucket and part ('train' or 'test')."""
    return split_ratings(prepared(spark, data_dir))


def training_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows of the split."""
    return split(spark, data_dir).filter(F.col("part") == "train").drop("bucket", "part")


def test_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out rows of the split."""
    return split(spark, data_dir).filter(F.col("part") == "test").drop("bucket", "part")


def _rating_files(spark: SparkSession, data_dir: str) -> tuple:
    """What tells one state of the ratings table from another: its files, sizes and times.

    Files are listed, not read.
    """
    files = spark.read.format("binaryFile").load(table_path(data_dir, "ratings")).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def _forget_others(kept: dict[tuple, object], key: tuple) -> None:
    """Drop what was made from rating files of the data directory that are no longer there."""
    for old in [k for k in kept if k[:2] == key[:2] and k[2] != key[2]]:
        del kept[old]


def fitted_model(spark: SparkSession, data_dir: str, scope: str = "train",
                 settings: AlsSettings = AlsSettings()) -> ALSModel:
    """The model fit on the training part (``scope='train'``) or on all
    prepared ratings (``scope='all'``), fit once for the same rating files."""
    key = (spark.sparkContext.applicationId, data_dir, _rating_files(spark, data_dir), scope, settings)
    if key not in _MODELS:
        _forget_others(_MODELS, key)
        ensure_checkpoint_dir(spark)
        rows = training_part(spark, data_dir) if scope == "train" else prepared(spark, data_dir)
        # Parquet knows the number of raw ratings without reading them; prepared ones are no more.
        blocks = settings.blocks or recommend.blocks_for(Tables(spark, data_dir).ratings.count())
        location = new_work_dir(spark, "factor-model")
        recommend.train_als(rows, replace(settings, blocks=blocks)).save(location)
        # Spark deletes cached vectors and shuffled files once nothing in the driver's JVM names them.
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        _MODELS[key] = ALSModel.load(location)
    return _MODELS[key]


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the model fit on the training part."""
    settings = AlsSettings()
    model = fitted_model(spark, data_dir, "train", settings)
    fit = recommend.predict(model, training_part(spark, data_dir))
    # Every training user and movie is trained, so the fit keeps every row.
    return fit.agg(
        F.lit(settings.rank).alias("rank"), F.lit(settings.max_iter).alias("max_iter"),
        F.lit(settings.reg_param).alias("reg_param"), F.count(F.lit(1)).alias("training_rows"),
        F.count_distinct("user_id").alias("users_trained"), F.count_distinct("movie_id").alias("movies_trained"),
        recommend.rmse_of(fit).alias("train_rmse"))


def latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every component of every user and movie vector of the model fit on the training part."""
    return recommend.latent_factors(fitted_model(spark, data_dir, "train"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped predictions for held-out pairs whose user and movie were trained."""
    model = fitted_model(spark, data_dir, "train")
    out = recommend.predict(model, test_part(spark, data_dir))
    return out.select("user_id", "movie_id", "rating", F.col("prediction").cast("float").alias("prediction"))


def _training_mean(spark: SparkSession, data_dir: str) -> float | None:
    return training_part(spark, data_dir).agg(F.avg("rating").alias("m")).first()["m"]


def _evaluate(spark: SparkSession, data_dir: str, model: ALSModel, mean: float | None) -> DataFrame:
    return recommend.evaluate_model(model, test_part(spark, data_dir), mean)


def evaluate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the training-part model, rows evaluated, cold-start losses and the mean baseline."""
    model = fitted_model(spark, data_dir, "train")
    return _evaluate(spark, data_dir, model, _training_mean(spark, data_dir))


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error for each rank of the sweep on the same split."""
    mean = _training_mean(spark, data_dir)
    out = None
    for rank in recommend.SWEEP_RANKS:
        model = fitted_model(spark, data_dir, "train", AlsSettings(rank=rank))
        one = _evaluate(spark, data_dir, model, mean).select(
            F.lit(rank).alias("rank"), "rmse", F.col("evaluated").alias("prediction_count"))
        out = one if out is None else out.unionByName(one)
    return out


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest sweep error (first listed on a tie) with its settings and counts.

    The error is optimistic: the rank is chosen on the test part.
    """
    sweep = rank_sweep(spark, data_dir).collect()
    best = min(sweep, key=lambda r: (r["rmse"], recommend.SWEEP_RANKS.index(r["rank"])))
    settings = AlsSettings(rank=best["rank"])
    counts = split(spark, data_dir).agg(
        F.count_if(F.col("part") == "train").alias("training_rows"),
        F.count_if(F.col("part") == "test").alias("test_rows"))
    return counts.select(F.lit(settings.rank).alias("rank"), F.lit(settings.max_iter).alias("max_iter"),
                         F.lit(settings.reg_param).alias("reg_param"), F.lit(float(best["rmse"])).alias("rmse"),
                         "training_rows", "test_rows",
                         F.lit(int(best["prediction_count"])).cast("bigint").alias("evaluated"))


def recommend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 best-scored movies per user from the model fit on all prepared ratings."""
    model = fitted_model(spark, data_dir, "all")
    titles = Tables(spark, data_dir).movies.select("movie_id", "title")
    return (recommend.recommend_candidates(model, recommend.CANDIDATES)
            .withColumn("movie_id", F.col("movie_id").cast("bigint"))
            .join(titles, "movie_id", "left")
            .select("user_id", "candidate_rank", F.col("movie_id").cast("int").alias("movie_id"), "raw_score", "title"))


def recommend_for_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Ten unseen recommendations for the requested users (default: every account)."""
    t = Tables(spark, data_dir)
    model = fitted_model(spark, data_dir, "all")
    wanted = users if users is not None else t.accounts.select("user_id")
    wanted = wanted.filter(F.col("user_id").between(-2147483648, 2147483647))
    return recommend.recommend_unseen(model, prepared(spark, data_dir), wanted).select(
        "user_id", "position", "movie_id", "predicted_rating", "raw_prediction")


def _stamped(recs: DataFrame, generated_at: datetime) -> DataFrame:
    return recs.select(F.col("user_id").cast("bigint").alias("user_id"),
                       F.col("movie_id").cast("bigint").alias("movie_id"), "position",
                       "predicted_rating", "raw_prediction",
                       F.lit(generated_at).cast("timestamp").alias("generated_at"))


def recommend_all_users(spark: SparkSession, data_dir: str,
                        generated_at: datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    """Ten unseen recommendations for every user of the prepared ratings."""
    model = fitted_model(spark, data_dir, "all")
    return _stamped(recommend.recommend_unseen(model, prepared(spark, data_dir)), generated_at)


def train_and_recommend(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                        generated_at: datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    """New recommendation rows for every eligible requested user.

    Requested users default to everyone in the prepared ratings; those
    below the eligibility threshold get no rows.
    """
    rows = prepared(spark, data_dir)
    targets = eligible_users(rows).select("user_id")
    if users is not None:
        targets = targets.join(users.select(F.col("user_id").cast("int").alias("user_id")), "user_id", "left_semi")
    model = fitted_model(spark, data_dir, "all")
    return _stamped(recommend.recommend_unseen(model, rows, targets), generated_at)


def popularity_baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-rated well-known movies each eligible user has not rated, ten per user."""
    t = Tables(spark, data_dir)
    baseline = (top_rated_movies(t.ratings, t.movies, limit=None)
                .select(F.col("rank").alias("list_position"), "movie_id", "mean_rating"))
    rows = prepared(spark, data_dir)
    users = eligible_users(rows).select("user_id")
    return recommend.popularity_baseline(baseline, rows, users)


POPULARITY_BASELINE_RECOMMENDATIONS_SQL = "WITH " + PREPARED_RATINGS_CTE + """,
ms AS (SELECT movie_id, count(rating) FILTER (WHERE NOT isnan(rating)) AS c,
              avg(rating) FILTER (WHERE NOT isnan(rating)) AS m
       FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
l AS (SELECT ms.movie_id, ms.m AS mean_rating, row_number() OVER (ORDER BY ms.m DESC, ms.c DESC, ms.movie_id) AS lp
      FROM ms JOIN movies USING (movie_id) WHERE ms.c >= 50),
e AS (SELECT user_id FROM prepared GROUP BY user_id HAVING count(*) >= 5),
u AS (SELECT e.user_id, l.movie_id, l.mean_rating, l.lp FROM e, l
      WHERE NOT EXISTS (SELECT 1 FROM prepared p WHERE p.user_id = e.user_id AND p.movie_id = l.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY lp) AS position FROM u)
SELECT user_id, CAST(position AS INT) AS position, movie_id, mean_rating FROM r WHERE position <= 10"""
