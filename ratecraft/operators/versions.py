"""Collapsing repeated rows and keeping the current version of each rating.

Every operator here is one keyed aggregation. Picking the winner of a group is a ``max``
over a struct whose fields are the tie-break order, aggregated partially before the
shuffle: no window and no per-group collection. A struct buffer is not hash-aggregatable,
so Spark aggregates these by sorting within each task, which spills to disk when a task's
rows exceed its memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.timeparts import epoch_seconds_floor, utc_day_start
from ratecraft.schema import ITEM, RATING, TS, USER

LATE_AFTER_SECONDS = 24 * 3600
TABLE = "table"
STREAM = "stream"


def dedupe_rows(ratings: DataFrame) -> DataFrame:
    """One row per distinct ``(userId, movieId, rating, ts)`` with ``n_copies``; grouping
    treats a null ``ts`` as equal to another null ``ts``."""
    return ratings.groupBy(USER, ITEM, RATING, TS).agg(F.count(F.lit(1)).alias("n_copies"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating of every (user, movie): the row with the greatest ``ts`` (a null
    ``ts`` is older than any time), ties to the greater rating; ``n_versions`` rows."""
    newest = F.max(F.struct(F.col(TS).isNotNull().alias("has_ts"), F.col(TS), F.col(RATING)))
    return ratings.groupBy(USER, ITEM).agg(newest.alias("w"), F.count(F.lit(1)).alias("n_versions")).select(
        USER, ITEM, F.col("w")[RATING].alias(RATING), F.col("w")[TS].alias(TS), "n_versions"
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the payload and the earliest ``arrival_time`` among its
    redelivered copies, in the column order of ``events``. The payload is every other
    column, so selecting fewer columns first keeps the scan to those columns."""
    payload = [c for c in events.columns if c not in ("event_id", "arrival_time")]
    first = F.min(F.struct("arrival_time", *payload))
    return events.groupBy("event_id").agg(first.alias("e")).select(
        *[F.col(c) if c == "event_id" else F.col("e")[c].alias(c) for c in events.columns]
    )


def is_late(event_time: Column | None = None, arrival_time: Column | None = None) -> Column:
    """An event is late when it arrived more than 24 hours after it happened."""
    et = F.col("event_time") if event_time is None else event_time
    at = F.col("arrival_time") if arrival_time is None else arrival_time
    return (F.unix_micros(at) - F.unix_micros(et)) > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def with_source(ratings: DataFrame, source: str = TABLE) -> DataFrame:
    """A ratings table in the current-ratings shape ``userId, movieId, rating, ts, source``."""
    return ratings.select(USER, ITEM, RATING, TS, F.lit(source).alias("source"))


def merge_events(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert rating events into a current-ratings table keyed by (user, movie).

    ``current`` has ``userId, movieId, rating, ts, source``; ``events`` are raw rating
    events, redelivered copies included. An event is timed by ``event_time`` floored to
    whole epoch seconds. For each pair the winner is the candidate with the greatest time
    (a null ``ts`` is older than any time); on a tie an event beats a table row, then the
    greater rating wins. Pairs found on one side only are kept.

    Copies of one event are identical candidates, so they need no separate dedupe, and
    merging the same events again leaves the result unchanged. The union of both sides is
    grouped once by pair.
    """
    return newest_of([current, event_ratings(events)])


def event_ratings(events: DataFrame) -> DataFrame:
    """Rating events in the current-ratings shape, timed by ``event_time`` in whole seconds."""
    return with_source(events.select(USER, ITEM, RATING, epoch_seconds_floor(F.col("event_time")).alias(TS)), STREAM)


def _candidates(sources: list[DataFrame]) -> DataFrame:
    """The rows of all ``sources`` with ``_priority``, their table's place in the list."""
    sides = [
        table.select(USER, ITEM, RATING, TS, F.lit(priority).alias("_priority"), "source")
        for priority, table in enumerate(sources)
    ]
    return reduce(DataFrame.unionByName, sides)


def newest_of(sources: list[DataFrame]) -> DataFrame:
    """Current rating of every pair over several tables in the current-ratings shape: the row
    with the greatest ``ts`` (a null ``ts`` is older than any time); on a tie a later table in
    ``sources`` beats an earlier one, then the greater rating wins."""
    winner = F.max(
        F.struct(F.col(TS).isNotNull().alias("has_ts"), F.col(TS), "_priority", F.col(RATING), "source")
    )
    return _candidates(sources).groupBy(USER, ITEM).agg(winner.alias("w")).select(
        USER, ITEM, F.col("w")[RATING].alias(RATING), F.col("w")[TS].alias(TS), F.col("w")["source"].alias("source")
    )


def all_versions(sources: list[DataFrame]) -> DataFrame:
    """Every version of each pair's rating over several tables in the current-ratings shape, with
    its period: ``userId, movieId, version, rating, source, valid_from, valid_to``.

    Ratings of one pair with the same ``ts`` are one version, won as in :func:`newest_of`; those
    without ``ts`` are one version before all others. Repeated rows change nothing. A pair's last
    version is its current rating.
    """
    winner = F.max(F.struct("_priority", RATING, "source")).alias("w")
    times = _candidates(sources).groupBy(USER, ITEM, TS).agg(winner)
    in_time = Window.partitionBy(USER, ITEM).orderBy(F.col(TS).asc_nulls_first())
    return times.select(
        USER, ITEM, F.row_number().over(in_time).cast("long").alias("version"), F.col("w")[RATING].alias(RATING),
        F.col("w")["source"].alias("source"), F.col(TS).alias("valid_from"), F.lead(TS).over(in_time).alias("valid_to"),
    )


def rating_differences(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Pairs whose ratings differ between two tables, repeats counted: ``userId, movieId,
    difference`` and both sides' sorted ratings (an empty list where there are none).

    Ratings are counted by value on both sides first; only the few pairs that differ gather lists."""
    sides = left.select(USER, ITEM, RATING, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(USER, ITEM, RATING, F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    counts = sides.groupBy(USER, ITEM, RATING).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))

    def values(side: str) -> Column:
        repeated = F.flatten(F.collect_list(F.array_repeat(RATING, F.col(side).cast("int"))))
        return F.array_sort(repeated)

    pairs = counts.groupBy(USER, ITEM).agg(
        F.bool_or(F.col("l") != F.col("r")).alias("differs"), F.sum("l").alias("n_l"), F.sum("r").alias("n_r")
    )
    differing = pairs.where("differs").select(USER, ITEM, "n_l", "n_r")
    lists = counts.join(differing, [USER, ITEM]).groupBy(USER, ITEM, "n_l", "n_r").agg(
        values("l").alias(f"{names[0]}_ratings"), values("r").alias(f"{names[1]}_ratings")
    )
    difference = (
        F.when(F.col("n_r") == 0, f"only_in_{names[0]}").when(F.col("n_l") == 0, f"only_in_{names[1]}").otherwise("ratings_differ")
    )
    return lists.select(USER, ITEM, difference.alias("difference"), f"{names[0]}_ratings", f"{names[1]}_ratings")


def changed_pairs(current: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of the current-ratings table that merging ``events`` (see ``merge_events``) adds or
    changes. Only pairs with an event are compared."""
    touched = current.join(events.select(USER, ITEM).distinct(), [USER, ITEM], "left_semi")
    return merge_events(touched, events).subtract(touched)


def daily_movie_stats(events: DataFrame, include_late: bool) -> DataFrame:
    """Per movie and UTC day of ``event_time``: ``n_events``, ``n_late`` and
    ``mean_rating`` over distinct events (late ones only when ``include_late``)."""
    needed = events.select("event_id", ITEM, RATING, "event_time", "arrival_time")
    distinct = distinct_events(needed).withColumn("_late", is_late())
    if not include_late:
        distinct = distinct.where(~F.col("_late"))
    return distinct.groupBy(ITEM, utc_day_start(F.col("event_time")).alias("day_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("n_late"),
        F.avg(RATING).alias("mean_rating"),
    )


def daily_movie_windows(events: DataFrame) -> DataFrame:
    """Per movie and UTC day of ``event_time``, in one aggregation: ``n_events, n_late,
    mean_rating`` over all distinct events, and ``on_time_mean`` over those not late."""
    needed = events.select("event_id", ITEM, RATING, "event_time", "arrival_time")
    distinct = distinct_events(needed).withColumn("_late", is_late())
    return distinct.groupBy(ITEM, utc_day_start(F.col("event_time")).alias("day_start")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("_late").alias("n_late"),
        F.avg(RATING).alias("mean_rating"),
        F.avg(F.when(~F.col("_late"), F.col(RATING))).alias("on_time_mean"),
    )


def changed_windows(corrected: DataFrame, published: DataFrame) -> DataFrame:
    """Rows of ``corrected`` whose (movie, day) window is missing from ``published`` or
    holds different values there: the only windows a backfill has to replace."""
    keys = [ITEM, "day_start"]
    same = corrected.join(
        published.select(*keys, F.col("n_events").alias("_n"), F.col("mean_rating").alias("_m")), keys, "left"
    ).where(~(F.col("_n").eqNullSafe(F.col("n_events")) & F.col("_m").eqNullSafe(F.col("mean_rating"))))
    return same.select(*corrected.columns)


def client_profile(events: DataFrame) -> DataFrame:
    """Per ``client``: ``n_copies`` delivered, ``n_events`` distinct, ``n_redelivered``
    (events with several copies), ``n_late`` and ``mean_rating`` over distinct events.
    Two keyed aggregations: per event, then per client."""
    first = F.min(F.struct("arrival_time", "event_time", "client", RATING)).alias("e")
    per_event = events.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("n_copies"))
    late = is_late(F.col("e")["event_time"], F.col("e")["arrival_time"])
    return per_event.groupBy(F.col("e")["client"].alias("client")).agg(
        F.sum("n_copies").alias("n_copies"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("n_copies") > 1).alias("n_redelivered"),
        F.count_if(late).alias("n_late"),
        F.avg(F.col("e")[RATING]).alias("mean_rating"),
    )
