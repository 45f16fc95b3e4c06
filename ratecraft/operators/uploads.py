"""Validation of uploaded rating files and the append of accepted files.

An upload is one file (``upload_id``) of ``userId::movieId::rating[::...]`` lines. A
file with any malformed line is rejected whole, the same rule that fails the ingest of a
ratings file. Parsing uses the shared line rules of ``ratecraft.functions.parsing``.
Verdicts are one aggregation per file; lines meet their verdict through a semi-join on
``upload_id``, so a very large file never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.parsing import parsed_columns
from ratecraft.functions.timeparts import utc_month_start_of_seconds
from ratecraft.operators.versions import latest_per_pair
from ratecraft.schema import ITEM, RATING, TS, USER
from ratecraft.streaming.changelog import append_changes, batch_ids, read_batches
from ratecraft.workspace import fresh_path, save_table

NOT_A_NUMBER = "not_a_number"
OUT_OF_RANGE = "out_of_range"
OFF_GRID = "off_grid"
SCALE_MIN = 0.5
SCALE_MAX = 5.0

ACCEPTED_COLUMNS = ["upload_id", "line_no", USER, ITEM, RATING, "uploaded_at"]


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Upload lines with parsed ``userId, movieId, rating`` and the ``reason`` a line is
    malformed (null when well formed)."""
    parsed = parsed_columns("value")
    return lines.select(
        "upload_id", "uploaded_at", "line_no", "value",
        parsed[USER].alias(USER), parsed[ITEM].alias(ITEM), parsed[RATING].alias(RATING),
        parsed["reason"].alias("reason"),
    )


def upload_verdicts(lines: DataFrame) -> DataFrame:
    """One row per upload: ``uploaded_at, n_lines, n_bad, first_bad_line, accepted``."""
    parsed = parse_upload_lines(lines)
    bad = F.col("reason").isNotNull()
    return parsed.groupBy("upload_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(bad, F.lit(1))).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("accepted", F.col("n_bad") == 0)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every malformed line, unchanged, with the first check it failed."""
    return parse_upload_lines(lines).where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "value", "reason"
    )


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings from every line of accepted uploads (rejected files contribute
    nothing): ``upload_id, line_no, userId, movieId, rating, uploaded_at``."""
    parsed = parse_upload_lines(lines)
    rejected = parsed.where(F.col("reason").isNotNull()).select("upload_id").distinct()
    return parsed.join(rejected, "upload_id", "left_anti").select(*ACCEPTED_COLUMNS)


def scale_fault(rating: Column) -> Column:
    """Why a rating is off the half-star scale 0.5, 1.0, ..., 5.0: 'not_a_number',
    'out_of_range' (infinities included) or 'off_grid'; null if it is on it."""
    return (
        F.when(F.isnan(rating), F.lit(NOT_A_NUMBER))
        .when((rating < SCALE_MIN) | (rating > SCALE_MAX), F.lit(OUT_OF_RANGE))
        .when(rating * 2 != F.floor(rating * 2), F.lit(OFF_GRID))
    )


def scale_violations(accepted: DataFrame) -> DataFrame:
    """Accepted ratings off the half-star scale, with the reason (see :func:`scale_fault`)."""
    reason = scale_fault(F.col(RATING)).alias("reason")
    return accepted.select("upload_id", "line_no", RATING, reason).where(F.col("reason").isNotNull())


def already_rated(accepted: DataFrame, ratings: DataFrame) -> DataFrame:
    """Accepted upload rows whose (user, movie) pair already has a rating in ``ratings``,
    beside the pair's current rating there: ``upload_id, line_no, userId, movieId, rating,
    table_rating, table_ts, n_table_versions, same_rating``.

    Only table rows of uploaded pairs are versioned: a semi-join keeps them, and the
    latest-version aggregation then runs on the partitioning of that join, so the whole
    table is shuffled once by pair and never aggregated in full.
    """
    pairs = accepted.select(USER, ITEM).distinct()
    touched = ratings.select(USER, ITEM, RATING, TS).join(pairs, [USER, ITEM], "left_semi")
    current = latest_per_pair(touched).select(
        USER, ITEM, F.col(RATING).alias("table_rating"), F.col(TS).alias("table_ts"),
        F.col("n_versions").alias("n_table_versions"),
    )
    joined = accepted.join(current, [USER, ITEM])
    return joined.select(
        "upload_id", "line_no", USER, ITEM, RATING, "table_rating", "table_ts", "n_table_versions",
        (F.col(RATING) == F.col("table_rating")).alias("same_rating"),
    )


def stored_uploads(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The rows that :func:`append_accepted` has appended at ``table_path``; None if there are none."""
    stored = batch_ids(spark, table_path)
    return read_batches(spark, table_path, stored).select(*ACCEPTED_COLUMNS) if stored else None


def append_accepted(accepted: DataFrame, table_path: str, max_batches: int | None = None) -> int:
    """Append accepted upload rows to the ratings table at ``table_path``, oldest files
    first, each file exactly once.

    Files go in batches by UTC month of ``uploaded_at``, in order, each into a folder of its own
    that readers see once it is complete. Files whose ``upload_id`` is already in the table are
    skipped, so a rerun after a stop, even in the middle of a batch, (or after ``max_batches``
    batches) continues where it left off, loses no line and appends no file twice. Returns the
    number of batches written.
    """
    spark = accepted.sparkSession
    landed = stored_uploads(spark, table_path)
    pending = accepted if landed is None else accepted.join(landed.select("upload_id").distinct(), "upload_id", "left_anti")
    month = utc_month_start_of_seconds(F.unix_seconds(F.col("uploaded_at")))
    pending = pending.withColumn("_batch", F.unix_seconds(month))
    # Parsed and checked once; each batch then reads only its own month.
    pending = save_table(pending, fresh_path(spark, "pending_uploads"), partition_by=["_batch"])
    # One value per calendar month of uploads: a short list that orders the appends.
    months = [row["_batch"] for row in pending.select("_batch").distinct().orderBy("_batch").collect()]
    for month in months[:max_batches]:
        append_changes(pending.where(F.col("_batch") == F.lit(month)).select(*ACCEPTED_COLUMNS), table_path)
    return len(months[:max_batches])
