"""Sketch error bounds, sampling, dedupe and merge laws, and the ordered upload append."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from support import data_dir
from ratecraft.operators import profiling, sketches, uploads, versions
from ratecraft.sources.tables import read_movie_ratings, read_rating_events, read_upload_lines
from ratecraft.workspace import fresh_path


def _ratings(spark, folder="sf0.01"):
    return read_movie_ratings(spark, data_dir(folder), with_ts=True)


def test_distinct_estimates_within_five_percent(spark):
    ratings = _ratings(spark)
    est = sketches.approx_distinct_counts(ratings).first()
    exact = ratings.agg(
        F.count("*").alias("n"),
        F.countDistinct("userId").alias("u"),
        F.countDistinct("movieId").alias("m"),
        F.countDistinct("userId", "movieId").alias("p"),
    ).first()
    assert est.n_rows == exact.n
    for approx, true in [(est.approx_users, exact.u), (est.approx_movies, exact.m), (est.approx_pairs, exact.p)]:
        assert abs(approx - true) <= 0.05 * true


def test_activity_quantiles_are_observed_and_ranked(spark):
    ratings = _ratings(spark)
    q = sketches.approx_user_activity_quantiles(ratings).first()
    counts = sorted(r.c for r in ratings.groupBy("userId").agg(F.count("*").alias("c")).collect())
    n = len(counts)
    assert q.n_users == n and q.p50 <= q.p90 <= q.p99
    for value, p in [(q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)]:
        assert value in counts
        lo = sum(c < value for c in counts)
        hi = sum(c <= value for c in counts)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_movies_bounds(spark):
    ratings = _ratings(spark)
    n = ratings.count()
    heavy = {r.movieId: r.approx_count for r in sketches.heavy_movies(ratings).collect()}
    exact = {r.movieId: r.c for r in ratings.groupBy("movieId").agg(F.count("*").alias("c")).collect()}
    assert 2571 in heavy
    for movie, count in exact.items():
        if count >= 0.01 * n:
            assert movie in heavy
        if count < 0.009 * n:
            assert movie not in heavy
    assert all(abs(heavy[m] - exact[m]) <= 0.001 * n for m in heavy)


def test_sampled_mean_is_repeatable_and_close(spark):
    ratings = _ratings(spark, "sf0.1")
    first = sketches.sampled_mean(ratings).first()
    assert first == sketches.sampled_mean(ratings).first()
    stats = ratings.agg(F.count("*").alias("n"), F.avg("rating").alias("m"), F.stddev_pop("rating").alias("s")).first()
    assert abs(first.n_sampled - 0.01 * stats.n) <= 4 * math.sqrt(0.0099 * stats.n)
    assert abs(first.mean_estimate - stats.m) <= 4 * stats.s / math.sqrt(first.n_sampled)


def test_movie_medians_rank_bound(spark):
    ratings = _ratings(spark)
    medians = {r.movieId: (r.n_ratings, r.median_rating) for r in sketches.approx_movie_medians(ratings).collect()}
    values: dict[int, list] = {}
    for r in ratings.select("movieId", "rating").collect():
        values.setdefault(r.movieId, []).append(r.rating)
    for movie, ratings_of_movie in values.items():
        ratings_of_movie.sort()
        n, median = medians[movie]
        assert n == len(ratings_of_movie) and median in ratings_of_movie
        middle = math.ceil(n / 2)
        lo = sum(x < median for x in ratings_of_movie) + 1
        hi = sum(x <= median for x in ratings_of_movie)
        assert lo - (0.01 * n + 1) <= middle <= hi + (0.01 * n + 1)


def test_dedupe_is_idempotent(spark):
    ratings = _ratings(spark, "odd")
    once = versions.dedupe_rows(ratings)
    assert once.agg(F.sum("n_copies")).first()[0] == ratings.count()
    twice = versions.dedupe_rows(once.drop("n_copies"))
    assert twice.where("n_copies <> 1").count() == 0


def test_merge_twice_changes_nothing(spark):
    ratings = _ratings(spark, "odd")
    events = read_rating_events(spark, data_dir("odd"))
    once = versions.merge_events(versions.with_source(ratings), events).cache()
    twice = versions.merge_events(once, events)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    shuffled = versions.merge_events(versions.with_source(ratings), events.orderBy(F.rand(7)).repartition(3))
    assert once.exceptAll(shuffled).count() == 0
    pairs = ratings.select("userId", "movieId").union(events.select("userId", "movieId")).distinct().count()
    assert once.count() == pairs


def test_upload_append_resumes_without_repeats(spark):
    lines = read_upload_lines(spark, data_dir("sf0.01"))
    accepted = uploads.accepted_ratings(lines)
    table = fresh_path(spark, "test_uploaded_ratings")
    assert uploads.append_accepted(accepted, table, max_batches=1) == 1
    partial = spark.read.parquet(table).count()
    uploads.append_accepted(accepted, table)
    uploads.append_accepted(accepted, table)
    stored = spark.read.parquet(table)
    assert partial < stored.count() == accepted.count()
    assert stored.groupBy("upload_id", "line_no").count().where("count > 1").count() == 0
    verdicts = uploads.upload_verdicts(lines)
    assert verdicts.where("accepted").agg(F.sum("n_lines")).first()[0] == stored.count()


def test_already_rated_uses_the_current_table_rating(spark):
    ratings = spark.createDataFrame(
        [
            (1, 10, 3.0, 100),
            (1, 10, 4.0, 200),  # re-rated later: the current rating
            (1, 10, 4.0, 200),  # exact repeat
            (2, 20, 5.0, None),
            (2, 20, 1.0, 50),  # a known time beats an unknown one
            (3, 30, 2.0, None),
            (4, 40, 2.0, 10),
        ],
        "userId bigint, movieId bigint, rating double, ts bigint",
    )
    accepted = spark.createDataFrame(
        [
            (7, 1, 1, 10, 4.0),
            (7, 2, 1, 10, 2.5),  # the same pair twice in one upload
            (8, 1, 2, 20, 1.0),
            (8, 2, 3, 30, float("nan")),
            (8, 3, 5, 50, 3.0),  # a pair the table lacks
        ],
        "upload_id bigint, line_no bigint, userId bigint, movieId bigint, rating double",
    )
    got = uploads.already_rated(accepted, ratings)
    rows = {(r.upload_id, r.line_no): r for r in got.collect()}
    assert sorted(rows) == [(7, 1), (7, 2), (8, 1), (8, 2)]
    assert (rows[7, 1].table_rating, rows[7, 1].table_ts, rows[7, 1].n_table_versions) == (4.0, 200, 3)
    assert rows[7, 1].same_rating and not rows[7, 2].same_rating
    assert (rows[8, 1].table_rating, rows[8, 1].table_ts, rows[8, 1].same_rating) == (1.0, 50, True)
    assert rows[8, 2].table_ts is None and rows[8, 2].same_rating is False


def test_pairs_are_grouped_in_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TASK_ROWS", 10)
    rows = [(i % 45, i % 5, 3.0, i) for i in range(90)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, ts long")
    found = profiling.duplicate_pairs(ratings)
    assert found.count() == 45
    assert found.rdd.getNumPartitions() == 9
    assert profiling._dealt_by_pair(ratings).rdd.getNumPartitions() == 9
    row = profiling.ratings_profile(ratings).first()
    assert (row.n_rows, row.n_pairs, row.n_repeat_rows) == (90, 45, 0)
