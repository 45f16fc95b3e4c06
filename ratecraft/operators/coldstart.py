"""Warm and cold test rows: whether a rating's user and movie occur in training.

A factor or bias model can score a test rating only when both its user and its movie
have training rows. These operators use the per-id training tables (one row per id), not
the raw training rows, so the join build side is as small as it can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.schema import ITEM, USER

WARM = "warm"
COLD_USER = "cold_user"
COLD_MOVIE = "cold_movie"
COLD_BOTH = "cold_both"
STATUSES = [WARM, COLD_USER, COLD_MOVIE, COLD_BOTH]


def training_ids(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct training users and movies."""
    return train.select(USER).distinct(), train.select(ITEM).distinct()


def keep_warm(test: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Test rows whose user is in ``users`` and movie is in ``items`` (two semi-joins)."""
    warm = test.join(users.select(USER), USER, "left_semi").join(items.select(ITEM), ITEM, "left_semi")
    return warm.select(*test.columns)


def cold_status(test: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Test rows with ``status``: 'warm', 'cold_user' (only the movie seen), 'cold_movie'
    (only the user seen) or 'cold_both'."""
    u = users.select(USER, F.lit(True).alias("_user_seen"))
    i = items.select(ITEM, F.lit(True).alias("_item_seen"))
    joined = test.join(u, USER, "left").join(i, ITEM, "left")
    user_seen = F.col("_user_seen").isNotNull()
    item_seen = F.col("_item_seen").isNotNull()
    status = (
        F.when(user_seen & item_seen, F.lit(WARM))
        .when(item_seen, F.lit(COLD_USER))
        .when(user_seen, F.lit(COLD_MOVIE))
        .otherwise(F.lit(COLD_BOTH))
    )
    return joined.select(*test.columns, status.alias("status"))
