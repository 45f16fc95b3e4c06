"""Global, user and movie means, and the bias decomposition of ratings.

A rating ``r`` is split into the training mean ``mu``, the user mean ``u``, the movie mean
``i`` and the interaction residual ``r - (u + i - mu)``. Means are plain means over
training rows (no damping; a row's own rating counts, repeats count separately, movie
means use raw ratings).

``MeanModel.fit`` computes all three in one scan with grouping sets and stores them as
tables. Partial aggregation collapses hot keys (a blockbuster movie, very active users)
before the shuffle. Because the stored tables have a known size, Spark's planner
broadcasts the small ones (the movie catalogue) and shuffles the large ones (users) when
they are joined back to rating rows, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.schema import ITEM, RATING, USER
from ratecraft.workspace import fresh_path


def global_mean(ratings: DataFrame, rating: str = RATING) -> DataFrame:
    """One row: ``global_mean`` over every row (not a mean of means) and ``n_ratings``."""
    return ratings.agg(F.avg(rating).alias("global_mean"), F.count(F.lit(1)).alias("n_ratings"))


def user_means(train: DataFrame, rating: str = RATING) -> DataFrame:
    """``userId, user_mean, n_train``: plain mean and count of each user's training rows."""
    return train.groupBy(USER).agg(F.avg(rating).alias("user_mean"), F.count(F.lit(1)).alias("n_train"))


def item_means(train: DataFrame, rating: str = RATING) -> DataFrame:
    """``movieId, item_mean, n_train``: plain mean and count of each movie's raw training
    ratings."""
    return train.groupBy(ITEM).agg(F.avg(rating).alias("item_mean"), F.count(F.lit(1)).alias("n_train"))


def interaction(rating: Column, user_mean: Column, item_mean: Column, mu: Column) -> Column:
    """Residual left after the bias baseline: ``rating - (user_mean + item_mean - mu)``."""
    return rating - (user_mean + item_mean - mu)


def reconstruct(prediction: Column, user_mean: Column, item_mean: Column, mu: Column) -> Column:
    """A predicted residual turned back into a rating: ``p + user_mean + item_mean - mu``."""
    return prediction + user_mean + item_mean - mu


_STATS_SCHEMA = T.StructType(
    [
        T.StructField(USER, T.LongType()),
        T.StructField(ITEM, T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("level", T.StringType()),
    ]
)


@dataclass
class MeanModel:
    """Training means: ``mu`` and ``n_train`` overall, plus per-user and per-movie tables.

    ``user_means`` has ``userId, user_mean, n_train``; ``item_means`` has
    ``movieId, item_mean, n_train``.
    """

    mu: float | None
    n_train: int
    user_means: DataFrame
    item_means: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, path: str | None = None, rating: str = RATING) -> "MeanModel":
        """Compute and store all training means in one pass over ``train``."""
        spark = train.sparkSession
        path = path or fresh_path(spark, "mean_model")
        gid = F.grouping_id()
        stats = train.groupingSets([[USER], [ITEM], []], USER, ITEM).agg(
            F.avg(rating).alias("mean"), F.count(F.lit(1)).alias("n_train"), gid.alias("gid")
        )
        level = F.when(F.col("gid") == 1, "user").when(F.col("gid") == 2, "movie").otherwise("all")
        stats.select(USER, ITEM, "mean", "n_train", level.alias("level")).write.mode("errorifexists").partitionBy(
            "level"
        ).parquet(path)

        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeanModel":
        """The means that :meth:`fit` stored at ``path``."""
        stored = spark.read.schema(_STATS_SCHEMA).parquet(path)
        overall = stored.where(F.col("level") == "all").select("mean", "n_train").collect()
        if not overall:
            empty_users = spark.createDataFrame([], "userId bigint, user_mean double, n_train bigint")
            empty_items = spark.createDataFrame([], "movieId bigint, item_mean double, n_train bigint")
            return cls(None, 0, empty_users, empty_items)
        users = spark.read.parquet(f"{path}/level=user").select(USER, F.col("mean").alias("user_mean"), "n_train")
        items = spark.read.parquet(f"{path}/level=movie").select(ITEM, F.col("mean").alias("item_mean"), "n_train")
        return cls(overall[0]["mean"], overall[0]["n_train"], users, items)

    @property
    def mu_col(self) -> Column:
        return F.lit(self.mu).cast("double")

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """``df`` with ``user_mean`` and ``item_mean`` of its user and movie.

        ``how="inner"`` keeps only rows whose user and movie both have training rows (warm
        rows); ``how="left"`` keeps every row with null for an unseen id.
        """
        users = self.user_means.select(USER, "user_mean")
        items = self.item_means.select(ITEM, "item_mean")
        joined = df.join(users, USER, how).join(items, ITEM, how)
        return joined.select(*df.columns, "user_mean", "item_mean")

    def residuals(self, train: DataFrame, rating: str = RATING) -> DataFrame:
        """Training rows decomposed: ``userId, movieId, rating, user_mean, item_mean,
        user_item_interaction``. The residuals sum to zero over all training rows."""
        joined = self.attach(train)
        return joined.select(
            USER,
            ITEM,
            rating,
            "user_mean",
            "item_mean",
            interaction(F.col(rating), F.col("user_mean"), F.col("item_mean"), self.mu_col).alias(
                "user_item_interaction"
            ),
        )

    def baseline(self, user_mean: Column | None = None, item_mean: Column | None = None) -> Column:
        """The bias baseline prediction ``user_mean + item_mean - mu``."""
        u = F.col("user_mean") if user_mean is None else user_mean
        i = F.col("item_mean") if item_mean is None else item_mean
        return u + i - self.mu_col

    def restore(self, prediction: Column) -> Column:
        """A predicted residual turned back into a rating with this model's means."""
        return reconstruct(prediction, F.col("user_mean"), F.col("item_mean"), self.mu_col)
