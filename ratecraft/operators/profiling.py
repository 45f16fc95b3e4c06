"""Descriptive statistics of a ratings table.

All of these are aggregations: Spark combines partial results on each partition before
the shuffle, so a very popular movie or a very active user costs no more than any other
key. Distinct counts group by (key, distinct value) first, which spreads a hot key's rows
over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.timeparts import utc_month_start_of_seconds
from ratecraft.schema import ITEM, RATING, TS, USER

#: Rows that one task groups by pair, on average, which bounds its memory.
TASK_ROWS = 500_000


def _dealt_by_pair(ratings: DataFrame) -> DataFrame:
    """The rows with those of a pair together, in as many tasks as their number needs."""
    least = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ratings.repartition(max(least, math.ceil(ratings.count() / TASK_ROWS)), USER, ITEM)


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n_rows, share``: how often each rating value occurs."""
    total = ratings.select(F.count(F.lit(1))).scalar()
    return ratings.groupBy(RATING).agg(F.count(F.lit(1)).alias("n_rows")).select(
        RATING, "n_rows", (F.col("n_rows") / total).alias("share")
    )


def ratings_profile(ratings: DataFrame) -> DataFrame:
    """One row: sizes, distinct users, movies, pairs and whole rows, repeats, missing
    times, rating and time ranges, and the largest share of rows held by one movie."""
    # The rows are shuffled once, by pair; equal rows and pairs are then counted in place, and
    # only one row per pair goes on to be counted by movie.
    rows = _dealt_by_pair(ratings).groupBy(USER, ITEM, RATING, TS).agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.groupBy(USER, ITEM).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.when(F.col(TS).isNull(), F.col("n")).otherwise(0)).alias("n_null_ts"),
        F.min(RATING).alias("min_rating"),
        F.max(RATING).alias("max_rating"),
        F.sum(F.col(RATING) * F.col("n")).alias("sum_rating"),
        F.min(TS).alias("min_ts"),
        F.max(TS).alias("max_ts"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_distinct_rows", "n_null_ts", "sum_rating")]
    ranges = [F.min(c).alias(c) for c in ("min_rating", "min_ts")] + [F.max(c).alias(c) for c in ("max_rating", "max_ts")]
    movies = pairs.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_pairs"), *sums, *ranges)
    stats = movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.max("n_rows").alias("top_movie_rows"),
        F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_pairs"),
        *sums,
        *ranges,
    )
    n_users = ratings.select(USER).distinct().select(F.count(F.lit(1))).scalar()
    stats = stats.withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("n_rows", "n_distinct_rows", "n_null_ts")}
        | {"n_users": n_users, "mean_rating": F.try_divide("sum_rating", "n_rows")}
    )
    return stats.select(
        "n_rows",
        "n_users",
        "n_movies",
        "n_pairs",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeat_rows"),
        "n_null_ts",
        "min_rating",
        "max_rating",
        "mean_rating",
        "min_ts",
        "max_ts",
        F.try_divide("top_movie_rows", "n_rows").alias("top_movie_share"),
    )


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows: ``n_rows, n_distinct_ratings,
    min_rating, max_rating`` and ``exact_repeats`` (all rows identical, null ts equal to
    null ts)."""
    grouped = _dealt_by_pair(ratings).groupBy(USER, ITEM).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(RATING).alias("n_distinct_ratings"),
        F.min(RATING).alias("min_rating"),
        F.max(RATING).alias("max_rating"),
        F.count(TS).alias("_n_ts"),
        F.min(TS).alias("_min_ts"),
        F.max(TS).alias("_max_ts"),
    )
    same_rating = F.col("min_rating").eqNullSafe(F.col("max_rating"))
    same_ts = (F.col("_n_ts") == 0) | ((F.col("_n_ts") == F.col("n_rows")) & (F.col("_min_ts") == F.col("_max_ts")))
    return grouped.where(F.col("n_rows") >= 2).select(
        USER,
        ITEM,
        "n_rows",
        "n_distinct_ratings",
        "min_rating",
        "max_rating",
        (same_rating & same_ts).alias("exact_repeats"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ``n_ratings, n_movies`` (distinct), ``mean_rating``, ``first_ts, last_ts``."""
    return ratings.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct(ITEM).alias("n_movies"),
        F.avg(RATING).alias("mean_rating"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )


def movie_popularity(ratings: DataFrame) -> DataFrame:
    """Per movie: ``n_ratings, n_users`` (distinct), ``mean_rating`` and ``share`` of all
    rows."""
    total = ratings.select(F.count(F.lit(1))).scalar()
    return ratings.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct(USER).alias("n_users"), F.avg(RATING).alias("mean_rating")
    ).select(ITEM, "n_ratings", "n_users", "mean_rating", (F.col("n_ratings") / total).alias("share"))


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of ``ts``: ``month_start, n_ratings, n_users, mean_rating``;
    rows with a null ``ts`` form one row with a null ``month_start``."""
    month = utc_month_start_of_seconds(F.col(TS)).alias("month_start")
    return ratings.groupBy(month).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.countDistinct(USER).alias("n_users"), F.avg(RATING).alias("mean_rating")
    )


def top_movies_by_mean(ratings: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``k`` movies with the highest mean rating among those with at least
    ``min_ratings`` rows: ``rank, movieId, n_ratings, mean_rating``. Ties go to more
    ratings, then the smaller movie id.

    The ``limit`` right after the sort is a top-k; ranks are numbered on the ``k``
    surviving rows only.
    """
    order = [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col(ITEM).asc()]
    best = (
        ratings.groupBy(ITEM)
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(RATING).alias("mean_rating"))
        .where(F.col("n_ratings") >= min_ratings)
        .orderBy(*order)
        .limit(k)
    )
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), ITEM, "n_ratings", "mean_rating"
    )
