"""Jobs with a fixed table: stopped and started again, they end as one uninterrupted run does,
and the stored files hold nothing twice."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from support import assert_rows_match, data_dir, duck
from ratecraft.operators import uploads
from ratecraft.plans import table_jobs
from ratecraft.sources.tables import read_rating_events, read_upload_lines
from ratecraft.streaming.changelog import ChangelogSink, append_changes, batch_ids, read_current
from ratecraft.workspace import fresh_path


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """The odd-rows events in three files, in order of arrival."""
    events = read_rating_events(spark, data_dir("odd"))
    arrived = F.unix_micros("arrival_time")
    low, high = events.select(F.percentile_approx(arrived, [0.4, 0.7])).first()[0]
    files = []
    for index, part in enumerate((arrived <= low, (arrived > low) & (arrived <= high), arrived > high)):
        folder = str(tmp_path_factory.mktemp("arrivals"))
        events.where(part).coalesce(1).write.mode("append").parquet(folder)
        (name,) = [n for n in os.listdir(folder) if n.endswith(".parquet")]
        os.utime(os.path.join(folder, name), (1_000_000 + index, 1_000_000 + index))
        files.append(os.path.join(folder, name))
    return files


def test_snapshots_leave_the_table_as_it_is(spark, tmp_path, arrivals):
    sink, plain = ChangelogSink(fresh_path(spark, "t"), ["userId"], snapshot_every=2), ChangelogSink(fresh_path(spark, "t"))
    for number in range(5):
        changes = spark.range(number, number + 3).select(F.col("id").alias("userId"), F.lit(number).alias("value"))
        sink(changes, number)
        plain(changes, number)
    assert batch_ids(spark, f"{sink.path}/_snapshots") == [1, 3]
    assert_rows_match(read_current(spark, sink.path, ["userId"]).collect(), read_current(spark, plain.path, ["userId"]).collect())


def test_scheduled_changes_are_read_from_the_newest_snapshot(spark):
    table = fresh_path(spark, "t")
    for number in range(5):
        changes = spark.range(number, number + 3).select(F.col("id").alias("userId"), F.lit(number).alias("value"))
        append_changes(changes, table, ["userId"], snapshot_every=2)
    assert batch_ids(spark, f"{table}/_snapshots") == [1, 3]
    current = read_current(spark, table, ["userId"])
    assert_rows_match(current.collect(), [(i, min(i, 4)) for i in range(7)])
    assert not any("/batch_id=0/" in f or "/batch_id=2/" in f for f in current.inputFiles())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [table_jobs.merge_events_into_ratings, table_jobs.daily_movie_stats_backfill])
def test_upsert_rerun_changes_nothing(spark, folder, job):
    table = fresh_path(spark, "upsert")
    first = job(spark, data_dir(folder), table=table).collect()
    batches = len(batch_ids(spark, table))
    assert_rows_match(job(spark, data_dir(folder), table=table).collect(), first)
    (newest,) = batch_ids(spark, table)[batches:]
    assert spark.read.parquet(f"{table}/batch_id={newest}").isEmpty()


def test_merge_writes_only_changed_pairs(spark, tmp_path, arrivals):
    table, folder = fresh_path(spark, "merged"), tmp_path / "rating_events.parquet"
    folder.mkdir()
    shutil.copy(os.path.join(data_dir("odd"), "movie_ratings.parquet"), tmp_path)
    for path in arrivals:
        shutil.copy2(path, folder)
        merged = table_jobs.merge_events_into_ratings(spark, str(tmp_path), table=table)
    expected = duck(data_dir("odd")).execute(table_jobs.MERGE_EVENTS_INTO_RATINGS_SQL).fetchall()
    assert_rows_match(merged.collect(), expected)
    assert spark.read.parquet(f"{table}/batch_id=2").count() < len(expected)


def test_upload_append_rerun_adds_nothing(spark):
    table = fresh_path(spark, "uploads")
    first = table_jobs.upload_accepted_ratings(spark, data_dir("odd"), table=table).collect()
    assert_rows_match(table_jobs.upload_accepted_ratings(spark, data_dir("odd"), table=table).collect(), first)


def test_upload_append_loses_no_line_after_a_stop_within_a_batch(spark):
    table = fresh_path(spark, "uploads")
    whole = table_jobs.upload_accepted_ratings(spark, data_dir("odd")).collect()
    accepted = uploads.accepted_ratings(read_upload_lines(spark, data_dir("odd")))
    assert uploads.append_accepted(accepted, table, max_batches=1) == 1
    # What a run leaves that stops while it stores its second batch: part of the files, unfinished.
    accepted.where("line_no % 2 = 0").write.parquet(f"{table}/batch_id=1")
    os.remove(os.path.join(f"{table}/batch_id=1".removeprefix("file:"), "_SUCCESS"))
    assert_rows_match(table_jobs.upload_accepted_ratings(spark, data_dir("odd"), table=table).collect(), whole)
