"""Mean-based rating predictors: the bias baseline, its fallback form and k-fold error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.splitting import DEFAULT_SEED, fold_of
from ratecraft.operators.evaluation import rmse_by
from ratecraft.operators.means import MeanModel
from ratecraft.schema import ITEM, RATING, USER
from ratecraft.workspace import fresh_path, save_table

BOTH = "both"
USER_ONLY = "user"
MOVIE_ONLY = "movie"
GLOBAL = "global"


def bias_predictions(test: DataFrame, model: MeanModel, output: str = "prediction") -> DataFrame:
    """Warm test rows with ``user_mean``, ``item_mean`` and ``user_mean + item_mean - mu``."""
    return model.attach(test, "inner").withColumn(output, model.baseline())


def fallback_predictions(test: DataFrame, model: MeanModel) -> DataFrame:
    """Every test row predicted from training means, with the ``basis`` it used.

    ``user_mean + item_mean - mu`` ('both') when user and movie have training rows, else
    the user mean ('user'), else the movie mean ('movie'), else ``mu`` ('global').
    """
    joined = model.attach(test, "left")
    u, i = F.col("user_mean"), F.col("item_mean")
    has_u, has_i = u.isNotNull(), i.isNotNull()
    prediction = (
        F.when(has_u & has_i, model.baseline()).when(has_u, u).when(has_i, i).otherwise(model.mu_col)
    )
    basis = (
        F.when(has_u & has_i, F.lit(BOTH))
        .when(has_u, F.lit(USER_ONLY))
        .when(has_i, F.lit(MOVIE_ONLY))
        .otherwise(F.lit(GLOBAL))
    )
    return joined.withColumn("prediction", prediction).withColumn("basis", basis)


def _per_fold(rows: DataFrame, key: str, folds: int, prefix: str) -> DataFrame:
    """One row per id: its rating sum and count in each fold (``{prefix}_s{f}``,
    ``{prefix}_n{f}``), zero where it has no row."""
    pivoted = rows.groupBy(key).pivot("fold", list(range(folds))).agg(
        F.sum(RATING).alias("s"), F.count(F.lit(1)).alias("n")
    )
    return pivoted.select(
        key,
        *[F.coalesce(F.col(f"{f}_s"), F.lit(0.0)).alias(f"{prefix}_s{f}") for f in range(folds)],
        *[F.coalesce(F.col(f"{f}_n"), F.lit(0)).cast("bigint").alias(f"{prefix}_n{f}") for f in range(folds)],
    )


def _other_folds(prefix: str, folds: int) -> F.Column:
    """Sum of the per-fold columns ``prefix0..`` except the one of this row's fold."""
    total = sum((F.col(f"{prefix}{f}") for f in range(1, folds)), F.col(f"{prefix}0"))
    own = F.when(F.col("fold") == 0, F.col(f"{prefix}0"))
    for f in range(1, folds):
        own = own.when(F.col("fold") == f, F.col(f"{prefix}{f}"))
    return total - own


def kfold_bias_rmse(ratings: DataFrame, seed: int = DEFAULT_SEED, folds: int = 5) -> DataFrame:
    """Cross-validated error of the bias baseline: one row per fold with ``n_scored`` and
    ``rmse`` (null when the fold has no predicted row).

    A row's fold is its hash bucket modulo ``folds``; for fold ``f`` the other folds are
    training. Instead of refitting ``folds`` times, one pass builds per-user and per-movie
    sums and counts for every fold, and each row's training means come from leaving out
    its own fold. The per-movie table is stored, so the planner sees its size and
    broadcasts it when small (a bounded catalogue); the per-user table stays an aggregate
    already partitioned by ``userId``, the key the rows are shuffled on to meet it.
    """
    spark = ratings.sparkSession
    rows = ratings.select(USER, ITEM, RATING, fold_of(seed, folds).alias("fold"))
    users = _per_fold(rows, USER, folds, "u")
    items = save_table(_per_fold(rows, ITEM, folds, "i"), fresh_path(spark, "fold_movie_sums"))
    totals = rows.groupBy("fold").agg(F.sum(RATING).alias("s"), F.count(F.lit(1)).alias("n"))
    fold_list = rows.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    # ``folds`` rows: the training mean of each fold from the other folds' totals.
    per_fold = fold_list.join(F.broadcast(totals), "fold", "left").select(
        "fold", F.coalesce("s", F.lit(0.0)).alias("s"), F.coalesce("n", F.lit(0).cast("bigint")).alias("n")
    )
    # ``per_fold`` has exactly ``folds`` rows, so a window over all of them is tiny.
    everything = Window.partitionBy()
    mu = per_fold.select(
        "fold", ((F.sum("s").over(everything) - F.col("s")) / (F.sum("n").over(everything) - F.col("n"))).alias("mu")
    )

    scored = (
        rows.join(users, USER, "left")
        .join(items, ITEM, "left")
        .join(F.broadcast(mu), "fold", "left")
        .select(
            "fold",
            RATING,
            "mu",
            _other_folds("u_s", folds).alias("us"),
            _other_folds("u_n", folds).alias("un"),
            _other_folds("i_s", folds).alias("is"),
            _other_folds("i_n", folds).alias("in"),
        )
    )
    warm = (F.col("un") > 0) & (F.col("in") > 0)
    prediction = F.when(warm, F.col("us") / F.col("un") + F.col("is") / F.col("in") - F.col("mu"))
    errors = rmse_by(scored.withColumn("prediction", prediction), ["fold"])
    return fold_list.join(F.broadcast(errors), "fold", "left").select(
        "fold", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse"
    )
