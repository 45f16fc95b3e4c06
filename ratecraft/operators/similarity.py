"""Movies that the same users rate alike.

The similarity of two movies is the sum, over the users who rated both, of the product of
their deviations from the user's mean, divided by the movies' norms. All users count, also
those who rated most of the catalogue: their ratings would make a square number of pairs, so
pairs are never listed. Each user's ratings are stored once, in one row. Movies are dealt into
blocks instead, and a task reads all users' rows and adds up the products of its own movies with all
others in a matrix of bounded size. So nothing but the ratings is shuffled or stored, and all of a
movie's similarities are known where its best ones are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.schema import ITEM, RATING, USER
from ratecraft.workspace import fresh_path, save_table

#: Movies in a block at most, and pairs of them with any movie (12 bytes each).
BLOCK_MOVIES = 1_500
BLOCK_CELLS = 30_000_000
#: Ratings that a task gathers by user, on average, and products that a task forms at once.
TASK_RATINGS = 500_000
STEP_PRODUCTS = 2_000_000


def deviations(current: DataFrame) -> DataFrame:
    """``userId, movieId, deviation`` of each rating from the mean of its user."""
    means = current.groupBy(USER).agg(F.avg(RATING).alias("_mean"))
    return current.join(means, USER).select(USER, ITEM, (F.col(RATING) - F.col("_mean")).alias("deviation"))


def _most_alike(movies, block: int, blocks: int, k: int, min_common: int):
    """For each movie of a block its ``k`` most similar others, from the ratings of all users.

    ``movies`` has the sorted ids and their norms. The task adds products up in a matrix with a row for
    each of its own movies and a column for every movie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, norms = movies.value
        own = np.arange(block, len(ids), blocks)
        total, common = np.zeros(len(own) * len(ids)), np.zeros(len(own) * len(ids), np.int32)
        for batch in batches:
            rated, x = batch["movies"].flatten().to_numpy(), batch["deviations"].flatten().to_numpy()
            sizes = batch["movies"].value_lengths().to_numpy()
            mine = np.flatnonzero(rated % blocks == block)
            ends = np.cumsum(sizes)
            user = np.searchsorted(ends, mine, "right")
            sizes, ends = sizes[user], ends[user]
            made = np.cumsum(sizes)
            start = 0
            while start < len(mine):
                before = made[start] - sizes[start]
                stop = max(start + 1, int(np.searchsorted(made, before + STEP_PRODUCTS, "right")))
                at, met = mine[start:stop], sizes[start:stop]
                left = np.repeat(at, met)
                right = np.arange(len(left)) + np.repeat(ends[start:stop] - made[start:stop] + before, met)
                cell = rated[left] // blocks * len(ids) + rated[right]
                np.add.at(total, cell, x[left] * x[right])
                np.add.at(common, cell, 1)
                start = stop
        for row, movie in enumerate(own):
            span = slice(row * len(ids), (row + 1) * len(ids))
            near = np.flatnonzero((common[span] >= min_common) & (norms > 0) & (total[span] > 0))
            near = near[near != movie]
            if norms[movie] > 0 and len(near):
                alike = total[span][near] / (norms[movie] * norms[near])
                # Rounding to 6 decimals can make others equal to the k-th; it is done once the table is made.
                kept = near[alike >= np.partition(alike, len(alike) - min(k, len(alike)))[len(alike) - min(k, len(alike))] - 2e-6]
                columns = [np.full(len(kept), ids[movie]), ids[kept], total[span][kept] / (norms[movie] * norms[kept]), common[span][kept].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["movieId", "similar_movieId", "alike", "n_common"])

    return run


def similar_items(current: DataFrame, k: int = 10, min_common: int = 5) -> DataFrame:
    """For each movie the ``k`` most similar others: ``movieId, rank, similar_movieId,
    similarity, n_common``.

    ``current`` has one rating per user and movie. Similarities are rounded to 6 decimals; those of 0 or
    less, of movies that everybody rates at their own mean, and of fewer than ``min_common``
    common users are left out. Ties go to the smaller movie id.
    """
    spark = current.sparkSession
    rated = save_table(deviations(current), fresh_path(spark, "deviations"))
    norms = rated.groupBy(ITEM).agg(F.sqrt(F.sum(F.col("deviation") * F.col("deviation"))).alias("norm")).toArrow().sort_by(ITEM)
    ids = norms[ITEM].to_numpy()
    movies = spark.sparkContext.broadcast((ids, norms["norm"].to_numpy()))
    numbers = spark.createDataFrame(pd.DataFrame({ITEM: ids, "number": np.arange(len(ids), dtype=np.int32)}), f"{ITEM} long, number int")
    entry = F.struct("number", "deviation")
    gathering = max(1, -(-rated.count() // TASK_RATINGS))
    users = rated.join(F.broadcast(numbers), ITEM).repartition(gathering, USER).groupBy(USER).agg(F.collect_list(entry).alias("rated"))
    users = users.where(F.size("rated") > 1).select(F.col("rated.number").alias("movies"), F.col("rated.deviation").alias("deviations"))
    users = save_table(users, fresh_path(spark, "rated_movies"))
    tasks = min(spark.sparkContext.defaultParallelism, len(ids))
    blocks = max(1, tasks, -(-len(ids) // BLOCK_MOVIES), -(-(len(ids) ** 2) // BLOCK_CELLS))
    schema = f"{ITEM} long, similar_movieId long, alike double, n_common long"
    # The empty table keeps the union from gathering tables of one partition in one task.
    found = spark.range(0).selectExpr(f"id AS {ITEM}", "id AS similar_movieId", "CAST(id AS DOUBLE) AS alike", "id AS n_common")
    for block in range(blocks):
        found = found.unionByName(users.coalesce(1).mapInArrow(_most_alike(movies, block, blocks, k, min_common), schema))
    found = save_table(found, fresh_path(spark, "similar_movies"))
    alike = found.select(ITEM, "similar_movieId", F.round("alike", 6).alias("similarity"), "n_common").where("similarity > 0")
    order = Window.partitionBy(ITEM).orderBy(F.desc("similarity"), "similar_movieId")
    ranked = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(ITEM, "rank", "similar_movieId", "similarity", "n_common")
