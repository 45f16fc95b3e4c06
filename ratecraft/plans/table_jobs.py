"""Jobs that profile, sketch, deduplicate and version the ratings table, and check uploads.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that maintain a table
write it under the shared folder (``ratecraft.workspace``) and return the stored table.
Constants ending in ``_SQL`` state the exact results in SQL (DuckDB dialect) and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators import history, profiling, sketches, uploads, versions
from ratecraft.operators.effects import movie_effects
from ratecraft.schema import ITEM, RATING, USER
from ratecraft.sources.tables import read_movie_ratings, read_rating_events, read_upload_lines
from ratecraft.streaming.changelog import append_changes, read_current
from ratecraft.workspace import fresh_path, save_table

SEED = 123


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movie_ratings(spark, data_dir, with_ts=True)


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY rating
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating value occurs, and its share of all rows."""
    return profiling.rating_histogram(_ratings(spark, data_dir))


RATINGS_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
       (SELECT count(*) FROM (SELECT DISTINCT userId, movieId FROM movie_ratings)) AS n_pairs,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, ts FROM movie_ratings))
         AS n_repeat_rows,
       count(*) - count(ts) AS n_null_ts, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating, min(ts) AS min_ts, max(ts) AS max_ts,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM movie_ratings GROUP BY movieId)) / count(*)
         AS top_movie_share
FROM movie_ratings
"""


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: sizes, distinct users, movies and pairs, repeats, missing times."""
    return profiling.ratings_profile(_ratings(spark, data_dir))


DUPLICATE_PAIRS_SQL = """
SELECT userId, movieId, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(rating) AS min_rating, max(rating) AS max_rating,
       count(DISTINCT (rating, coalesce(ts, -1), ts IS NULL)) = 1 AS exact_repeats
FROM movie_ratings GROUP BY userId, movieId HAVING count(*) >= 2
"""


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-movie pairs rated more than once and how their ratings disagree."""
    return profiling.duplicate_pairs(_ratings(spark, data_dir))


LATEST_RATING_PER_PAIR_SQL = """
SELECT userId, movieId, arg_max(rating, (ts IS NOT NULL, coalesce(ts, 0), rating)) AS rating,
       max(ts) AS ts, count(*) AS n_versions
FROM movie_ratings GROUP BY userId, movieId
"""


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating of every user-movie pair (its newest row), stored as a table."""
    latest = versions.latest_per_pair(_ratings(spark, data_dir))
    return save_table(latest, fresh_path(spark, "current_ratings"))


USER_ACTIVITY_SQL = """
SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM movie_ratings GROUP BY userId
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating volume, distinct movies, mean and active period."""
    return profiling.user_activity(_ratings(spark, data_dir))


MOVIE_POPULARITY_SQL = """
SELECT movieId, count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating,
       count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY movieId
"""


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating count, distinct raters, mean rating and share of all rows."""
    return profiling.movie_popularity(_ratings(spark, data_dir))


MONTHLY_RATING_TREND_SQL = """
SELECT CASE WHEN ts IS NULL THEN NULL ELSE date_trunc('month', to_timestamp(ts)) END AS month_start,
       count(*) AS n_ratings, count(DISTINCT userId) AS n_users, avg(rating) AS mean_rating
FROM movie_ratings GROUP BY 1
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating volume, active users and mean rating per UTC calendar month."""
    return profiling.monthly_rating_trend(_ratings(spark, data_dir))


TOP_MOVIES_BY_MEAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, movieId) AS INTEGER) AS rank,
       movieId, n_ratings, mean_rating
FROM (SELECT movieId, count(*) AS n_ratings, avg(rating) AS mean_rating FROM movie_ratings
      GROUP BY movieId HAVING count(*) >= 50)
ORDER BY rank LIMIT 10
"""


def top_movies_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies among those with at least 50 ratings."""
    return profiling.top_movies_by_mean(_ratings(spark, data_dir), 10, 50)


DEDUPE_RATINGS_SQL = """
SELECT userId, movieId, rating, ts, count(*) AS n_copies FROM movie_ratings GROUP BY userId, movieId, rating, ts
"""


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored copy of the ratings table with exact repeats collapsed and counted."""
    return save_table(versions.dedupe_rows(_ratings(spark, data_dir)), fresh_path(spark, "deduped_ratings"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and HyperLogLog++ estimates of distinct users, movies and pairs."""
    return sketches.approx_distinct_counts(_ratings(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ratings per user."""
    return sketches.approx_user_activity_quantiles(_ratings(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all ratings, found in one scan."""
    return sketches.heavy_movies(_ratings(spark, data_dir), 0.01)


def sampled_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean rating estimated from a seeded 1% Bernoulli sample."""
    return sketches.sampled_mean(_ratings(spark, data_dir), 0.01, SEED)


def approx_movie_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating of every movie."""
    return sketches.approx_movie_medians(_ratings(spark, data_dir))


MERGE_EVENTS_INTO_RATINGS_SQL = """
WITH candidates AS (
  SELECT userId, movieId, rating, ts, 0 AS priority, 'table' AS source FROM movie_ratings
  UNION ALL
  SELECT userId, movieId, rating, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT), 1, 'stream'
  FROM rating_events
)
SELECT userId, movieId,
       arg_max(rating, (ts IS NOT NULL, coalesce(ts, 0), priority, rating)) AS rating,
       arg_max(ts, (ts IS NOT NULL, coalesce(ts, 0), priority, rating)) AS ts,
       arg_max(source, (ts IS NOT NULL, coalesce(ts, 0), priority, rating)) AS source
FROM candidates GROUP BY userId, movieId
"""


def merged_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating of every pair after upserting the events into the ratings table."""
    current = versions.with_source(_ratings(spark, data_dir), versions.TABLE)
    return versions.merge_events(current, read_rating_events(spark, data_dir))


def merge_events_into_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the rating events into the current-ratings table at ``table``, keyed by user and
    movie, and return the table.

    A table that does not exist yet (the default: a new one) starts from the ratings table.
    Later runs write only the pairs that the events change, so a rerun with the same events
    changes nothing.
    """
    table = table or fresh_path(spark, "merged_ratings")
    current = read_current(spark, table, [USER, ITEM])
    if current is None:
        return append_changes(merged_current_ratings(spark, data_dir), table)
    append_changes(versions.changed_pairs(current, read_rating_events(spark, data_dir)), table, [USER, ITEM])
    return read_current(spark, table, [USER, ITEM])


DAILY_MOVIE_STATS_BACKFILL_SQL = """
WITH events AS (
  SELECT event_id, any_value(movieId) AS movieId, any_value(rating) AS rating, any_value(event_time) AS event_time,
         min(arrival_time) AS arrival_time
  FROM rating_events GROUP BY event_id
)
SELECT movieId, time_bucket(INTERVAL 1 DAY, event_time) AS day_start, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 86400000000) AS n_late,
       avg(rating) AS mean_rating
FROM events GROUP BY 1, 2
"""


def daily_movie_stats_backfill(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Correct the published per-movie daily counts and means at ``table`` with late events.

    A table that does not exist yet (the default: a new one) is first published with the
    on-time events, as a stream that closes its windows would. Only windows whose values
    change are then replaced, so a rerun with the same events replaces none.
    """
    table, keys = table or fresh_path(spark, "daily_movie_stats"), [ITEM, "day_start"]
    windows = save_table(versions.daily_movie_windows(read_rating_events(spark, data_dir)), fresh_path(spark, "daily_windows"))
    published = read_current(spark, table, keys)
    if published is None:
        on_time = (F.col("n_events") - F.col("n_late")).alias("n_events")
        first = windows.where("n_events > n_late").select(
            *keys, on_time, F.lit(0).cast("long").alias("n_late"), F.col("on_time_mean").alias("mean_rating")
        )
        published = append_changes(first, table)
    append_changes(versions.changed_windows(windows.drop("on_time_mean"), published), table, keys)
    return read_current(spark, table, keys)


UPLOAD_SQL_PREFIX = """
WITH parts AS (SELECT *, string_split(value, '::') AS f FROM upload_lines),
fields AS (SELECT *, len(f) AS nf, trim(f[1]) AS a, trim(f[2]) AS b, trim(f[3]) AS c FROM parts),
parsed AS (
  SELECT upload_id, uploaded_at, line_no, value,
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS movieId,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c AS DOUBLE)
         WHEN regexp_full_match(lower(c), '[+-]?nan') THEN CAST('nan' AS DOUBLE)
         WHEN regexp_full_match(lower(c), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE)
         WHEN regexp_full_match(lower(c), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) END AS rating,
    nf
  FROM fields
),
checked AS (
  SELECT *, CASE WHEN nf < 3 THEN 'too_few_fields' WHEN userId IS NULL THEN 'bad_user_id'
                 WHEN movieId IS NULL THEN 'bad_movie_id' WHEN rating IS NULL THEN 'bad_rating' END AS reason
  FROM parsed
),
verdicts AS (
  SELECT upload_id, max(uploaded_at) AS uploaded_at, count(*) AS n_lines, count(reason) AS n_bad,
         min(CASE WHEN reason IS NOT NULL THEN line_no END) AS first_bad_line, count(reason) = 0 AS accepted
  FROM checked GROUP BY upload_id
),
accepted AS (
  SELECT c.upload_id, c.line_no, c.userId, c.movieId, c.rating, c.uploaded_at
  FROM checked c JOIN verdicts v ON c.upload_id = v.upload_id WHERE v.accepted
)
"""

UPLOAD_VALIDATION_SQL = UPLOAD_SQL_PREFIX + "SELECT * FROM verdicts"


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: line count, malformed lines, first bad line and the verdict;
    the verdicts are stored as a table."""
    verdicts = uploads.upload_verdicts(read_upload_lines(spark, data_dir))
    return save_table(verdicts, fresh_path(spark, "upload_verdicts"))


UPLOAD_QUARANTINE_SQL = UPLOAD_SQL_PREFIX + """
SELECT upload_id, line_no, value, reason FROM checked WHERE reason IS NOT NULL
"""


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed uploaded line with the reason it failed, stored as a table."""
    bad = uploads.quarantine(read_upload_lines(spark, data_dir))
    return save_table(bad, fresh_path(spark, "upload_quarantine"))


UPLOAD_ACCEPTED_RATINGS_SQL = UPLOAD_SQL_PREFIX + "SELECT * FROM accepted"


def upload_accepted_ratings(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Typed ratings of every accepted upload, appended oldest files first to the ratings table
    at ``table`` (default: a new one), which is returned. Files that the table holds already are
    not appended again."""
    table = table or fresh_path(spark, "uploaded_ratings")
    accepted = uploads.accepted_ratings(read_upload_lines(spark, data_dir))
    uploads.append_accepted(accepted, table)
    stored = uploads.stored_uploads(spark, table)
    return accepted.where(F.lit(False)) if stored is None else stored


UPLOAD_RATING_SCALE_CHECK_SQL = UPLOAD_SQL_PREFIX + """
SELECT upload_id, line_no, rating,
       CASE WHEN isnan(rating) THEN 'not_a_number' WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
            ELSE 'off_grid' END AS reason
FROM accepted
WHERE isnan(rating) OR rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2)
"""


def upload_rating_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploaded ratings off the half-star scale, with the reason, stored as a table."""
    flagged = uploads.scale_violations(uploads.accepted_ratings(read_upload_lines(spark, data_dir)))
    return save_table(flagged, fresh_path(spark, "upload_scale_flags"))


UPLOAD_REPEATED_PAIRS_SQL = UPLOAD_SQL_PREFIX + """,
current AS (
  SELECT userId, movieId, arg_max(rating, (ts IS NOT NULL, coalesce(ts, 0), rating)) AS table_rating,
         max(ts) AS table_ts, count(*) AS n_table_versions
  FROM movie_ratings GROUP BY userId, movieId
)
SELECT a.upload_id, a.line_no, a.userId, a.movieId, a.rating, c.table_rating, c.table_ts, c.n_table_versions,
       a.rating = c.table_rating AS same_rating
FROM accepted a JOIN current c ON a.userId = c.userId AND a.movieId = c.movieId
"""


def upload_repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted uploaded ratings of pairs the ratings table already holds, with the pair's
    current table rating, so a reviewer sees which uploads re-rate a pair (and whether they
    change it) before they are appended."""
    accepted = uploads.accepted_ratings(read_upload_lines(spark, data_dir))
    return uploads.already_rated(accepted, _ratings(spark, data_dir))


EVENT_CLIENT_PROFILE_SQL = """
WITH events AS (
  SELECT event_id, first(client ORDER BY arrival_time) AS client, count(*) AS n_copies,
         first(rating ORDER BY arrival_time) AS rating,
         epoch_us(min(arrival_time)) - epoch_us(first(event_time ORDER BY arrival_time)) > 86400000000 AS late
  FROM rating_events GROUP BY event_id
)
SELECT client, sum(n_copies) AS n_copies, count(*) AS n_events, count(*) FILTER (WHERE n_copies > 1) AS n_redelivered,
       count(*) FILTER (WHERE late) AS n_late, avg(rating) AS mean_rating
FROM events GROUP BY client
"""


def event_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client of the event stream (null when unknown): delivered copies, distinct
    events, events delivered more than once, late events and mean rating, to see which
    client redelivers or delays events."""
    return versions.client_profile(read_rating_events(spark, data_dir))


RATING_VERSIONS_SQL = """
WITH candidates AS (
  SELECT userId, movieId, rating, ts, 0 AS priority, 'table' AS source FROM movie_ratings
  UNION ALL SELECT userId, movieId, rating, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT), 1, 'stream' FROM rating_events
),
versions AS (
  SELECT userId, movieId, ts, arg_max(rating, (priority, rating)) AS rating, arg_max(source, (priority, rating)) AS source
  FROM candidates GROUP BY userId, movieId, ts
)
SELECT userId, movieId, row_number() OVER w AS version, rating, source, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY userId, movieId ORDER BY ts NULLS FIRST)
"""


def rating_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Every version of each pair's rating, from table and stream, with its period of validity.

    Kept at ``table`` (default: a new one), where a run writes only versions that are new or
    changed, so a rerun with the same input leaves the table as it is."""
    table, keys = table or fresh_path(spark, "rating_versions"), [USER, ITEM, "version"]
    sources = [versions.with_source(_ratings(spark, data_dir)), versions.event_ratings(read_rating_events(spark, data_dir))]
    found, stored = versions.all_versions(sources), read_current(spark, table, keys)
    if stored is None:
        return append_changes(found, table)
    changed = save_table(found.exceptAll(stored.select(*found.columns)), fresh_path(spark, "changed_versions"))
    if not changed.isEmpty():
        append_changes(changed, table, keys)
    return read_current(spark, table, keys)


MOVIE_RATING_SHIFTS_SQL = """
WITH dated AS (SELECT movieId, ts, rating FROM movie_ratings WHERE ts IS NOT NULL),
moments AS (SELECT movieId, ts, count(*) AS n, sum(rating) AS s FROM dated GROUP BY movieId, ts),
totals AS (SELECT movieId, count(*) AS n_all, sum(rating) AS s_all, sum(rating * rating) - sum(rating) * sum(rating) / count(*) AS spread FROM dated GROUP BY movieId),
cuts AS (
  SELECT movieId, ts, sum(n) OVER w AS n_before, sum(s) OVER w AS s_before
  FROM moments WINDOW w AS (PARTITION BY movieId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
sides AS (
  SELECT movieId, ts, CAST(n_before AS BIGINT) AS n_before, s_before / n_before AS mean_before, CAST(n_all - n_before AS BIGINT) AS n_after,
         (s_all - s_before) / (n_all - n_before) AS mean_after, spread
  FROM cuts JOIN totals USING (movieId) WHERE n_before >= 10 AND n_all - n_before >= 10
),
gains AS (SELECT *, round(n_before * n_after / (n_before + n_after) * (mean_after - mean_before) ** 2, 6) AS gain FROM sides)
SELECT movieId, ts AS shift_ts, n_before, mean_before, n_after, mean_after,
       CASE WHEN spread > 1e-9 THEN least(gain / spread, 1) END AS strength
FROM gains QUALIFY row_number() OVER (PARTITION BY movieId ORDER BY gain DESC, ts) = 1
"""


def movie_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every movie the moment at which its ratings changed level most, to spot vote campaigns
    and re-releases that distort its mean."""
    return history.level_shifts(_ratings(spark, data_dir))


def fair_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All movies ranked by their mean once the strictness of their raters is taken out:
    ``rank, movieId, n_ratings, mean_rating, fair_mean``."""
    ratings = read_movie_ratings(spark, data_dir)
    effects = movie_effects(ratings)
    means = ratings.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(RATING).alias("mean_rating"))
    fair = means.join(effects, ITEM).select(
        ITEM, "n_ratings", "mean_rating", (F.col("effect") + ratings.select(F.avg(RATING)).scalar()).alias("fair_mean")
    )
    # Ranks without gaps over the catalogue, one row per movie.
    place = F.row_number().over(Window.orderBy(F.desc("fair_mean"), ITEM)).cast("long")
    return fair.select(place.alias("rank"), ITEM, "n_ratings", "mean_rating", "fair_mean")
