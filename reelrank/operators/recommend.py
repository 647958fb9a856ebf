"""Recommendation building blocks: ALS fit, scoring, candidate pruning.

The model-free steps (``exclude_seen``, ``top_n_per_user``,
``evaluate_predictions``) take plain DataFrames so that fixed scores give
them exact tests.  Candidates come from ``top_scores``; a users x movies
table is never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numeric import clamp, is_value
from reelrank.operators.top_scores import best_movies

# Settings of the service's factor model: explicit ratings, non-negative
# factors, rank 10, 10 iterations, regularisation 0.1, seed 42.
DEFAULT_RANK = 10
DEFAULT_MAX_ITER = 10
DEFAULT_REG_PARAM = 0.1
DEFAULT_SEED = 42
# Ranks compared by the sweep.
SWEEP_RANKS = (5, 10, 15, 20, 25)
# Candidates drawn from the model per user, and recommendations kept.
CANDIDATES = 50
RECOMMENDATIONS = 10
# User and movie blocks of a fit.  Each task of the set-up holds blocks x blocks
# parts, so the number follows the ratings, not the cores.
LEAST_BLOCKS = 10
RATINGS_A_BLOCK = 10_000_000
# Every iteration sends all vectors across; a checkpoint lets Spark delete what
# earlier ones sent, which otherwise stays on disk until the fit ends or longer.
CHECKPOINT_ITERATIONS = 2


@dataclass(frozen=True)
class AlsSettings:
    rank: int = DEFAULT_RANK
    max_iter: int = DEFAULT_MAX_ITER
    reg_param: float = DEFAULT_REG_PARAM
    seed: int = DEFAULT_SEED
    blocks: int | None = None  # follows the number of ratings unless given


def blocks_for(ratings: int) -> int:
    """One block for every ten million ratings, ten at least."""
    return max(LEAST_BLOCKS, -(-ratings // RATINGS_A_BLOCK))


def train_als(training: DataFrame, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit explicit, non-negative ALS on (user_id int, movie_id int, rating float)."""
    blocks = settings.blocks or blocks_for(training.count())
    als = ALS(rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg_param,
              seed=settings.seed, nonnegative=True, implicitPrefs=False,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              numUserBlocks=blocks, numItemBlocks=blocks,
              coldStartStrategy="drop", checkpointInterval=CHECKPOINT_ITERATIONS)
    return als.fit(training.select("user_id", "movie_id", "rating"))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Unclamped predictions; pairs with an untrained user or movie drop out."""
    return model.transform(pairs)


def latent_factors(model: ALSModel) -> DataFrame:
    """(side, id, k, value) for every component of every learned vector."""
    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(F.lit(name).alias("side"), F.col("id").cast("int").alias("id"),
                            F.posexplode("features").alias("k", "value"))
    out = side(model.userFactors, "user").unionByName(side(model.itemFactors, "movie"))
    return out.select("side", "id", F.col("k").cast("int").alias("k"), F.col("value").cast("float").alias("value"))


def rmse_of(predictions: DataFrame, prediction: str = "prediction", label: str = "rating"):
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return F.sqrt(F.avg(err * err))


def evaluate_predictions(test: DataFrame, predictions: DataFrame, train_mean) -> DataFrame:
    """One row: test rows, evaluated rows, cold-start losses, RMSE and the
    RMSE of predicting ``train_mean`` (a number) for every evaluated row.

    The test part is left-joined to its predictions on the pair, so one
    aggregation counts both sides.
    """
    mean = F.lit(float(train_mean)) if train_mean is not None else F.lit(None).cast("double")
    pred = predictions.select("user_id", "movie_id", F.col("prediction").cast("double").alias("_p"))
    return _errors(test.select("user_id", "movie_id", F.col("rating").cast("double").alias("_r"))
                   .join(pred, ["user_id", "movie_id"], "left"), mean)


def evaluate_model(model: ALSModel, test: DataFrame, train_mean) -> DataFrame:
    """The row of ``evaluate_predictions`` for a model: it scores every test row in place, so pairs are not joined."""
    mean = F.lit(float(train_mean)) if train_mean is not None else F.lit(None).cast("double")
    # This strategy gives NaN for an untrained user or movie instead of leaving the row out.
    scored = model.copy().setColdStartStrategy("nan").transform(test)
    return _errors(scored.select(F.col("rating").cast("double").alias("_r"),
                                 F.when(is_value(F.col("prediction")), F.col("prediction").cast("double")).alias("_p")), mean)


def _errors(joined: DataFrame, mean: Column) -> DataFrame:
    err = F.col("_p") - F.col("_r")
    base = F.when(F.col("_p").isNotNull(), mean - F.col("_r"))
    return joined.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count("_p").alias("evaluated"),
        (F.count(F.lit(1)) - F.count("_p")).alias("cold_start_dropped"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"))


def candidate_lists(model: ALSModel, k: int = CANDIDATES, users: DataFrame | None = None) -> DataFrame:
    """The k best-scored movies of each trained user in one row: (user_id, movie_ids, scores), best first."""
    trained = model.userFactors
    if users is not None:
        trained = trained.join(users.select(F.col("user_id").cast("int").alias("id")), "id", "left_semi")
    return best_movies(trained, model.itemFactors, k)


def recommend_candidates(model: ALSModel, k: int = CANDIDATES, users: DataFrame | None = None) -> DataFrame:
    """The k best-scored movies per trained user, seen ones included.

    Returns (user_id, candidate_rank, movie_id, raw_score); equal scores are
    ordered by movie_id, at the cut too.
    """
    return (candidate_lists(model, k, users)
            .select("user_id", F.posexplode(F.arrays_zip("movie_ids", "scores")).alias("place", "movie"))
            .select("user_id", (F.col("place") + 1).alias("candidate_rank"), F.col("movie.movie_ids").alias("movie_id"),
                    F.col("movie.scores").alias("raw_score")))


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates whose (user_id, movie_id) appears in ``seen``."""
    pairs = seen.select(F.col("user_id").cast("bigint").alias("user_id"),
                        F.col("movie_id").cast("bigint").alias("movie_id"))
    keyed = candidates.withColumn("_u", F.col("user_id").cast("bigint")).withColumn("_m", F.col("movie_id").cast("bigint"))
    return (keyed.join(pairs, (keyed["_u"] == pairs["user_id"]) & (keyed["_m"] == pairs["movie_id"]), "left_anti")
            .drop("_u", "_m"))


def first_unseen(lists: DataFrame, seen: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """The first ``n`` movies of each list of ``candidate_lists`` that the user has not seen.

    Does what ``exclude_seen`` does for single candidates, but one row a user
    is shuffled instead of one a candidate.  What a user has seen is at most
    the catalog, so it fits a row too.  Returns (user_id, movie_id,
    raw_prediction) without scores that are null or NaN.
    """
    known = seen.groupBy("user_id").agg(F.collect_set(F.col("movie_id").cast("int")).alias("_seen"))
    unseen = F.filter(F.arrays_zip("movie_ids", "scores"), lambda movie: is_value(movie["scores"])
                      & ~F.coalesce(F.array_contains("_seen", movie["movie_ids"]), F.lit(False)))
    return (lists.join(known, "user_id", "left").select("user_id", F.inline(F.slice(unseen, 1, n)))
            .toDF("user_id", "movie_id", "raw_prediction"))


def top_n_per_user(candidates: DataFrame, n: int = RECOMMENDATIONS, score: str = "raw_prediction") -> DataFrame:
    """Best ``n`` candidates per user by raw score (ties by movie_id).

    Scores that are null or NaN are dropped first.  The rank is taken on
    the raw score and only then is the shown score clamped to [1, 5].
    ``row_number() <= n`` plans as WindowGroupLimit, so each user is cut
    to n rows before the shuffle.
    """
    valid = candidates.filter(is_value(F.col(score)))
    w = Window.partitionBy("user_id").orderBy(F.col(score).desc(), F.col("movie_id").asc())
    ranked = valid.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("user_id", F.col("position").cast("int").alias("position"), "movie_id",
                         clamp(F.col(score).cast("double")).alias("predicted_rating"),
                         F.col(score).cast("double").alias("raw_prediction"))


def recommend_unseen(model: ALSModel, prepared: DataFrame, users: DataFrame | None = None,
                     k: int = CANDIDATES, n: int = RECOMMENDATIONS) -> DataFrame:
    """k model candidates, less the user's prepared ratings, best n kept."""
    return top_n_per_user(first_unseen(candidate_lists(model, k, users), prepared, n), n)


def popularity_baseline(baseline: DataFrame, seen: DataFrame, users: DataFrame,
                        n: int = RECOMMENDATIONS) -> DataFrame:
    """First ``n`` movies of an ordered baseline list each user has not seen.

    ``baseline`` has (list_position 1.., movie_id, mean_rating).  A user's
    first n unseen movies lie within list positions 1 .. n + s, where s is
    how many listed movies the user has seen, so only those positions are
    generated: the work grows with n per user plus the seen rows, never
    with users x list.
    """
    listed_seen = (seen.select(F.col("user_id"), F.col("movie_id").cast("bigint").alias("movie_id"))
                   .join(baseline.select("movie_id", "list_position"), "movie_id"))
    seen_counts = listed_seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    # Positions beyond the end of the list find no movie in the final join.
    reach = (users.select("user_id").join(seen_counts, "user_id", "left")
             .select("user_id", (F.lit(n) + F.coalesce(F.col("_seen"), F.lit(0))).alias("_reach")))
    slots = (reach
             .select("user_id", F.explode(F.sequence(F.lit(1), F.col("_reach").cast("int"))).alias("list_position")))
    unseen = slots.join(listed_seen.select("user_id", "list_position"), ["user_id", "list_position"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("list_position")
    first = unseen.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return (first.join(baseline, "list_position")
            .select("user_id", F.col("position").cast("int").alias("position"), "movie_id", "mean_rating"))


def sweep_ranks(training: DataFrame, test: DataFrame, ranks: Sequence[int] = SWEEP_RANKS,
                settings: AlsSettings = AlsSettings()):
    """Fit one model per rank on the same split; yields (rank, model)."""
    for rank in ranks:
        yield rank, train_als(training, replace(settings, rank=rank))
