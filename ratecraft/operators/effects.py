"""How well movies are liked once the strictness of their raters is taken out.

Every user and every movie has an effect on its ratings. Together the effects minimise the squared
error of ``mu + user effect + movie effect`` plus a penalty on their squares. The users' effects
follow from the movies', which leaves one equation per movie; these are solved by conjugate
gradients, scaled by each movie's number of ratings, whose steps are two joins and aggregations over the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.schema import ITEM, RATING, USER
from ratecraft.workspace import fresh_path, save_table


def movie_effects(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9, steps: int = 500) -> DataFrame:
    """``movieId, effect`` of every rated movie; repeated ratings count each time.

    Stops once the equations hold to ``tolerance`` of their right side. Each step stores its table,
    so a lost executor costs one step at most."""
    spark = ratings.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return save_table(df, fresh_path(spark, "movie_effects"))

    mu = ratings.select(F.avg(RATING)).scalar()
    cells = stored(
        ratings.groupBy(F.col(USER).alias("u"), F.col(ITEM).alias("i")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col(RATING) - mu).alias("above")
        )
    )
    users = stored(cells.groupBy("u").agg((F.sum("n") + penalty).alias("weight"), F.sum("above").alias("above")))
    movies = stored(cells.groupBy("i").agg((F.sum("n") + penalty).alias("weight"), F.sum("above").alias("above")))

    def explained(per_user: DataFrame) -> DataFrame:
        """``i, part``: what the users' sums ``u, total``, over their weight, explain of each movie."""
        effect = per_user.join(users.select("u", "weight"), "u").select("u", (F.col("total") / F.col("weight")).alias("a"))
        return cells.join(effect, "u").groupBy("i").agg(F.sum(F.col("n") * F.col("a")).alias("part"))

    def size(state: DataFrame) -> float:
        return state.agg(F.sum(F.col("r") * F.col("r") / F.col("weight"))).first()[0] or 0.0

    right = movies.join(explained(users.select("u", F.col("above").alias("total"))), "i")
    state = stored(
        right.select("i", "weight", F.lit(0.0).alias("x"), (F.col("above") - F.col("part")).alias("r"))
        .withColumn("p", F.col("r") / F.col("weight"))
    )
    left = first = size(state)
    for _ in range(steps):
        if left <= tolerance**2 * first:
            break
        per_user = cells.join(state.select("i", "p"), "i").groupBy("u").agg(F.sum(F.col("n") * F.col("p")).alias("total"))
        applied = stored(
            state.join(explained(per_user), "i").withColumn("q", F.col("weight") * F.col("p") - F.col("part")).drop("part")
        )
        step = left / applied.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = applied.select(
            "i", "weight", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p"
        )
        before, left = left, size(moved)
        state = stored(moved.withColumn("p", F.col("r") / F.col("weight") + left / before * F.col("p")))
    return state.select(F.col("i").alias(ITEM), F.col("x").alias("effect"))
