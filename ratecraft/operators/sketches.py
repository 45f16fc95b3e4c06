"""Approximate statistics of a ratings table, each in a single scan.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are mergeable aggregation buffers: every partition builds its own and only
the small buffers are shuffled, so memory per task stays fixed however large the table
or a single group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.splitting import row_draw
from ratecraft.schema import ITEM, RATING, USER


# Relative standard deviation of the HyperLogLog++ distinct counts: 8192 registers, so a
# 5% error is about four standard deviations. Finer settings enlarge every aggregation
# buffer and slow the scan several times over.
DISTINCT_RSD = 0.015
# Quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_counts(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact ``n_rows`` and HyperLogLog++ estimates of the distinct users,
    movies and (user, movie) pairs."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(USER, rsd).alias("approx_users"),
        F.approx_count_distinct(ITEM, rsd).alias("approx_movies"),
        F.approx_count_distinct(F.struct(USER, ITEM), rsd).alias("approx_pairs"),
    )


def approx_user_activity_quantiles(
    ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row: ``n_users`` and the approximate 50th, 90th and 99th percentiles of the
    number of ratings per user (each an observed count)."""
    per_user = ratings.groupBy(USER).agg(F.count(F.lit(1)).alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.agg(F.count(F.lit(1)).alias("n_users"), q.alias("q")).select(
        "n_users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all rows, with their row count.

    One scan: per-movie counts are combined on each partition, so what is shuffled is
    one partial count per movie and partition, and the counts are exact.
    """
    counts = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.select(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= F.lit(min_share) * total)


def sampled_mean(ratings: DataFrame, fraction: float = 0.01, seed: int = 123) -> DataFrame:
    """One row: ``n_sampled`` and ``mean_estimate`` from a seeded Bernoulli sample in
    which each row enters independently with probability ``fraction``. ``ratings`` must be
    read from files; the same stored table and seed give the same sample."""
    return ratings.where(row_draw(seed) < F.lit(fraction)).agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg(RATING).alias("mean_estimate")
    )


def approx_movie_medians(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per movie: exact ``n_ratings`` and an approximate ``median_rating`` (an observed
    rating). The quantile summary is merged from per-partition buffers, so a blockbuster
    never has to be gathered in one task."""
    return ratings.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.percentile_approx(RATING, 0.5, accuracy).alias("median_rating")
    )
