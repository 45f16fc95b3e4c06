"""Train/test splits of a ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.splitting import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, is_train, row_draw

TRAIN = "train"
TEST = "test"


def label_hash_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = DEFAULT_TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` ('train' or 'test') by the seeded hash of (userId, movieId).

    A narrow projection: no shuffle, no sort, and the label of a row depends on nothing
    but its own pair and the seed.
    """
    label = F.when(is_train(seed, train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return ratings.withColumn("split", label)


def hash_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = DEFAULT_TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` under the seeded hash split; two filters over the same input."""
    flag = is_train(seed, train_fraction)
    return ratings.where(flag), ratings.where(~flag)


def label_random_split(ratings: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Add ``split`` by an independent seeded draw per row ('train' with ``train_fraction``).

    ``ratings`` must be read from files: a row's draw depends on the seed and its place in
    them, so the same stored table and seed give the same labels on any cluster.
    """
    label = F.when(row_draw(seed) < F.lit(train_fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))
    return ratings.withColumn("split", label)
