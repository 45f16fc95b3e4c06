"""What was known just before each rating: counts and means of all earlier ratings.

An as-of join against running totals. Ratings are first added up per second, then per hour.
Running totals go over the hours of a key and, separately, over the seconds within each hour, so
that no task ever holds more than one hour of a popular movie, or of all ratings together. A user's own
ratings are few and almost never share a second, so they are passed once in the order of time instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratecraft.schema import ITEM, RATING, TS, USER
from ratecraft.workspace import fresh_path, save_table

#: Seconds whose running totals are formed in one task.
SPAN_SECONDS = 3600


def totals_before(ratings: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, ts, n, total``: the number and sum of the ratings of the same ``keys`` with a
    smaller ``ts``, for every ``ts`` that occurs. With no keys, of all ratings."""
    moments = ratings.where(F.col(TS).isNotNull()).groupBy(*keys, TS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(RATING).alias("_sum")
    )
    moments = moments.withColumn("_span", F.floor(F.col(TS) / SPAN_SECONDS))
    moments = save_table(moments, fresh_path(ratings.sparkSession, "rating_moments"))

    def before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    spans = moments.groupBy(*keys, "_span").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    by_span = Window.partitionBy(*keys).orderBy("_span")
    earlier = spans.select(*keys, "_span", before("_n", by_span).alias("_n0"), before("_sum", by_span).alias("_sum0"))
    within = Window.partitionBy(*keys, "_span").orderBy(TS)
    return moments.join(earlier, [*keys, "_span"]).select(
        *keys, TS, (F.col("_n0") + before("_n", within)).alias("n"), (F.col("_sum0") + before("_sum", within)).alias("total")
    )


def with_prior_means(ratings: DataFrame) -> DataFrame:
    """Every rating with the count and mean of all earlier ones of its user (``n_user,
    user_mean``), of its movie (``n_movie, item_mean``) and of all (``n_all, global_mean``).

    Earlier means a smaller ``ts``: ratings of the same second, copies included, do not count for
    each other, and a rating without ``ts`` has no earlier ones and is earlier than none. A mean over no
    rows is null. Later ratings change no row.
    """
    earlier = Window.partitionBy(USER).orderBy(TS).rangeBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col(TS).isNotNull(), F.col(RATING))
    joined = ratings.select(
        USER, ITEM, RATING, TS,
        F.when(F.col(TS).isNotNull(), F.count(dated).over(earlier)).otherwise(0).alias("n_user"),
        F.when(F.col(TS).isNotNull(), F.avg(dated).over(earlier)).alias("user_mean"),
    )
    for keys, n, mean in (([ITEM], "n_movie", "item_mean"), ([], "n_all", "global_mean")):
        known = totals_before(ratings, keys).select(
            *keys, TS, F.col("n").alias(n), (F.col("total") / F.nullif(F.col("n"), F.lit(0))).alias(mean)
        )
        joined = joined.join(known, [*keys, TS], "left").withColumn(n, F.coalesce(F.col(n), F.lit(0)))
    return joined.select(USER, ITEM, RATING, TS, "n_user", "user_mean", "n_movie", "item_mean", "n_all", "global_mean")


def level_shifts(ratings: DataFrame, min_side: int = 10) -> DataFrame:
    """For each movie the moment that parts its ratings into the two most different levels:
    ``movieId, shift_ts, n_before, mean_before, n_after, mean_after, strength``.

    Ratings of ``shift_ts`` itself count as after it; both sides have at least ``min_side`` ratings,
    and movies without such a moment are left out, as are ratings without ``ts``. Of equally good
    moments the earliest counts. ``strength`` is the share of the ratings' squared deviations that the shift explains,
    null if all ratings are equal.
    """
    dated = ratings.where(F.col(TS).isNotNull())
    whole = dated.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("_all"), F.sum(RATING).alias("_sum"), F.sum(F.col(RATING) * F.col(RATING)).alias("_squares")
    )
    cuts = totals_before(dated, [ITEM]).join(whole.where(F.col("_all") >= 2 * min_side), ITEM).select(
        ITEM, TS, F.col("n").alias("n_before"), (F.col("_all") - F.col("n")).alias("n_after"),
        (F.col("total") / F.nullif("n", F.lit(0))).alias("mean_before"),
        ((F.col("_sum") - F.col("total")) / F.nullif(F.col("_all") - F.col("n"), F.lit(0))).alias("mean_after"),
        (F.col("_squares") - F.col("_sum") * F.col("_sum") / F.col("_all")).alias("_spread"),
    )
    cuts = cuts.where((F.col("n_before") >= min_side) & (F.col("n_after") >= min_side))
    apart = F.col("mean_after") - F.col("mean_before")
    gain = F.round(F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * apart * apart, 6)
    best = F.max(F.struct(gain.alias("gain"), (-F.col(TS)).alias("early"), "n_before", "mean_before", "n_after", "mean_after", "_spread"))
    found = cuts.groupBy(ITEM).agg(best.alias("b")).select(ITEM, "b.*")
    strength = F.when(F.col("_spread") > 1e-9, F.least(F.col("gain") / F.col("_spread"), F.lit(1.0)))
    return found.select(
        ITEM, (-F.col("early")).alias("shift_ts"), "n_before", "mean_before", "n_after", "mean_after", strength.alias("strength")
    )
