"""Replaying history: each month's ratings predicted from everything rated before it.

Histories are running sums over one row per (user, month) and per (movie, month), so the
predictor of every month comes from one pass over the ratings instead of one fit per month,
and no window ever holds more rows than there are months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.timeparts import utc_month_start_of_seconds
from ratecraft.schema import ITEM, RATING, TS, USER

MONTH = "month_start"


def _earlier(rows: DataFrame, keys: list[str], mean: str, count: str) -> DataFrame:
    """Per key and month with a rating: the mean and number of the key's ratings in earlier
    months (a null mean and 0 if it has none)."""
    monthly = rows.groupBy(*keys, MONTH).agg(F.sum(RATING).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("_n").over(before), F.lit(0))
    return monthly.select(*keys, MONTH, F.try_divide(F.sum("_sum").over(before), n).alias(mean), n.alias(count))


def monthly_backtest(ratings: DataFrame) -> DataFrame:
    """One row per UTC month with a rating: the error of ``user_mean + item_mean - mu`` on that
    month's ratings, all three means taken over all earlier months.

    Ratings whose user or movie has no earlier rating are cold and only counted. ``rmse`` and
    ``global_mean_rmse`` (predicting ``mu``) cover the warm ones and are null without any.
    Ratings without a time are left out.
    """
    rows = ratings.where(F.col(TS).isNotNull()).select(USER, ITEM, RATING, utc_month_start_of_seconds(F.col(TS)).alias(MONTH))
    users = _earlier(rows, [USER], "_user", "_user_n").drop("_user_n")
    movies = _earlier(rows, [ITEM], "_movie", "_movie_n").drop("_movie_n")
    overall = F.broadcast(_earlier(rows, [], "_mu", "n_train"))  # one row per calendar month
    joined = rows.join(users, [USER, MONTH]).join(movies, [ITEM, MONTH]).join(overall, MONTH)
    error = F.col(RATING) - (F.col("_user") + F.col("_movie") - F.col("_mu"))  # null for cold rows
    flat = F.when(error.isNotNull(), F.col(RATING) - F.col("_mu"))
    return joined.groupBy(MONTH).agg(
        F.first("n_train").alias("n_train"),
        F.count(error).alias("n_scored"),
        F.count_if(error.isNull()).alias("n_cold"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(flat * flat)).alias("global_mean_rmse"),
    )
