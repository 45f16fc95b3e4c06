"""Versions, level shifts, fair rankings and reconciliation beyond their SQL statements."""

from __future__ import annotations

import numpy as np
import pytest

from support import assert_rows_match, data_dir
from ratecraft.operators import effects, history, versions
from ratecraft.plans import table_jobs
from ratecraft.streaming.changelog import batch_ids
from ratecraft.workspace import fresh_path


def test_fair_means_solve_the_least_squares_problem(spark):
    rows = [r for r in spark.read.parquet(f"{data_dir('sf0.001')}/movie_ratings.parquet").select("userId", "movieId", "rating").collect()]
    users, u = np.unique([r.userId for r in rows], return_inverse=True)
    movies, m = np.unique([r.movieId for r in rows], return_inverse=True)
    stars = np.array([r.rating for r in rows])
    a = np.zeros((len(users) + len(movies),) * 2)
    n = np.zeros((len(users), len(movies)))
    np.add.at(n, (u, m), 1)
    a[: len(users), len(users) :], a[len(users) :, : len(users)] = n, n.T
    a += np.diag(np.r_[n.sum(axis=1), n.sum(axis=0)] + 5.0)
    above = stars - stars.mean()
    effect = np.linalg.solve(a, np.r_[np.bincount(u, above), np.bincount(m, above)])[len(users) :]
    got = table_jobs.fair_movie_ranking(spark, data_dir("sf0.001")).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(movies) + 1))
    expected = dict(zip(movies.tolist(), (stars.mean() + effect).tolist()))
    assert {r.movieId: r.fair_mean for r in got} == pytest.approx(expected, rel=1e-7)
    assert [(-r.fair_mean, r.movieId) for r in got] == sorted((-r.fair_mean, r.movieId) for r in got)


def test_movie_effects_of_few_or_no_ratings(spark):
    schema = "userId long, movieId long, rating double"
    assert effects.movie_effects(spark.createDataFrame([], schema)).count() == 0
    equal = effects.movie_effects(spark.createDataFrame([(1, 1, 3.0), (2, 1, 3.0), (2, 2, 3.0)], schema)).collect()
    assert {r.movieId: r.effect for r in equal} == {1: 0.0, 2: 0.0}


def test_last_versions_are_the_merged_ratings(spark):
    table = fresh_path(spark, "versions")
    first = table_jobs.rating_versions(spark, data_dir("odd"), table=table)
    newest = first.groupBy("userId", "movieId").agg({"version": "max"}).withColumnRenamed("max(version)", "version")
    last = first.join(newest, ["userId", "movieId", "version"]).select("userId", "movieId", "rating", "valid_from", "source")
    assert_rows_match(last.collect(), table_jobs.merged_current_ratings(spark, data_dir("odd")).collect())
    again = table_jobs.rating_versions(spark, data_dir("odd"), table=table)
    assert_rows_match(again.collect(), first.collect())
    assert batch_ids(spark, table) == [0]


def test_totals_do_not_depend_on_the_span(spark, monkeypatch):
    ratings = spark.read.parquet(f"{data_dir('odd')}/movie_ratings.parquet")
    whole = history.totals_before(ratings, ["movieId"]).collect()
    monkeypatch.setattr(history, "SPAN_SECONDS", 30 * 86_400)
    assert_rows_match(history.totals_before(ratings, ["movieId"]).collect(), whole)


def test_a_users_earlier_ratings_need_no_stored_table(spark, monkeypatch):
    rows = [(1, 10, 4.0, 5), (1, 11, 2.0, 7), (1, 12, 5.0, 7), (1, 13, 1.0, None), (2, 10, 3.0, 6)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, ts long")
    stored, save = [], history.save_table
    monkeypatch.setattr(history, "save_table", lambda df, path: stored.append(df.columns) or save(df, path))
    got = {(r.userId, r.movieId): (r.n_user, r.user_mean) for r in history.with_prior_means(ratings).collect()}
    assert got == {(1, 10): (0, None), (1, 11): (1, 4.0), (1, 12): (1, 4.0), (1, 13): (0, None), (2, 10): (0, None)}
    assert len(stored) == 2 and not any("userId" in columns for columns in stored)
