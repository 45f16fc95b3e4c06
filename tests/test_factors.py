"""Factor-model invariants: normal equations, dot products, learnable data and top-k."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecraft import workspace
from ratecraft.operators import factors, split

SETTINGS = factors.FactorSettings()


@pytest.fixture(scope="module")
def planted(spark):
    """Ratings of a planted low-rank structure that ALS can learn."""
    rows = [
        (u, i, (12 + 2 * (u % 3 - 1) + 2 * (i % 3 - 1) + (u % 5 - 2) * (i % 5 - 2)) / 4.0)
        for u in range(120)
        for i in range(90)
    ]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    train, test = split.hash_split(ratings)
    return train.cache(), test.cache()


@pytest.fixture(scope="module")
def fitted(planted):
    train, _ = planted
    return factors.fit_factors(train, SETTINGS)


def test_user_vectors_solve_their_normal_equations(planted, fitted):
    train, _ = planted
    table = factors.factor_table(fitted, train)
    vectors = {(r.side, r.id): np.array(r.features, dtype=np.float64) for r in table.collect()}
    assert all(len(v) == 70 and np.all(np.isfinite(v)) for v in vectors.values())
    by_user: dict[int, list] = {}
    for r in train.collect():
        by_user.setdefault(r.userId, []).append((r.movieId, r.rating))
    for user in sorted(by_user)[:15]:
        q = np.stack([vectors[("movie", m)] for m, _ in by_user[user]])
        r = np.array([x for _, x in by_user[user]])
        n = len(r)
        lhs = (q.T @ q + SETTINGS.reg_param * n * np.eye(SETTINGS.rank)) @ vectors[("user", user)]
        rhs = q.T @ r
        assert np.linalg.norm(lhs - rhs) <= 1e-4 * max(np.linalg.norm(rhs), 1.0)


def test_predictions_are_dot_products(planted, fitted):
    _, test = planted
    users = {r.id: np.array(r.features) for r in fitted.user_factors.collect()}
    items = {r.id: np.array(r.features) for r in fitted.item_factors.collect()}
    for r in factors.score(fitted, test).limit(200).collect():
        expected = float(users[r.userId] @ items[r.movieId])
        assert abs(r.prediction - expected) <= 1e-5 * max(abs(expected), 1.0)


def test_factor_table_counts_training_rows(planted, fitted):
    train, _ = planted
    table = factors.factor_table(fitted, train)
    counts = {r.userId: r.n for r in train.groupBy("userId").agg(F.count("*").alias("n")).collect()}
    got = {r.id: r.n_train for r in table.where("side = 'user'").collect()}
    assert got == counts


def test_recommendations_match_brute_force(fitted):
    recs = factors.recommend(fitted, 10).collect()
    users = {r.id: np.array(r.features) for r in fitted.user_factors.collect()}
    items = {r.id: np.array(r.features) for r in fitted.item_factors.collect()}
    ids = sorted(items)
    by_user: dict[int, list] = {}
    for r in recs:
        by_user.setdefault(r.userId, []).append(r)
    assert set(by_user) == set(users)
    for user, rows in list(by_user.items())[:20]:
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert len({r.movieId for r in rows}) == 10
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        all_scores = np.array([users[user] @ items[i] for i in ids])
        tenth = np.sort(all_scores)[-10]
        assert rows[-1].score >= tenth - 1e-4 * max(abs(tenth), 1.0)


def test_cold_rows_are_not_scored(spark, fitted):
    pairs = spark.createDataFrame([(0, 0, 3.0), (10_000, 0, 3.0), (0, 10_000, 3.0)], "userId long, movieId long, rating double")
    assert [(r.userId, r.movieId) for r in factors.score(fitted, pairs).collect()] == [(0, 0)]


def test_ids_beyond_32_bits_fit_like_small_ones(spark):
    """The fit treats ids as names: shifting them changes only the random start."""
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(12) for i in range(8)]
    shift = 3_000_000_000
    large = spark.createDataFrame([(u + shift, i + shift, r) for u, i, r in rows], "userId long, movieId long, rating double")
    settings = factors.FactorSettings(rank=3, max_iter=2)
    model = factors.fit_factors(large, settings)
    assert {r.id for r in model.user_factors.collect()} == {u + shift for u in range(12)}
    split = factors.fit_factors(large, factors.FactorSettings(rank=3, max_iter=2, shard_rows=5))
    vectors = {r.id: r.features for r in model.item_factors.collect()}
    for row in split.item_factors.collect():
        assert row.features == pytest.approx(vectors[row.id], rel=1e-3, abs=1e-3)


# Small shards, so the planted ids are split over several groups.
SHARDED = factors.FactorSettings(shard_rows=25)


@pytest.fixture(scope="module")
def hot(spark):
    """Planted ratings plus movie 999, rated ten times by every user: a quarter of all rows."""
    rows = [
        (u, i, (12 + 2 * (u % 3 - 1) + 2 * (i % 3 - 1) + (u % 5 - 2) * (i % 5 - 2)) / 4.0)
        for u in range(120)
        for i in range(30)
    ]
    rows += [(u, 999, 1.0 + (u % 9) / 2.0) for u in range(120) for _ in range(10)]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double").cache()


def test_hot_movie_is_split_over_shards(hot):
    settings = factors.FactorSettings(shard_rows=100)
    obs = factors.prepare(hot, settings=settings)
    assert obs.has_split_items and not obs.has_split_users
    shards = {r.i: r.n for r in obs.rows.groupBy("i").agg(F.countDistinct("i_shard").alias("n")).collect()}
    assert shards[999] == 12 and all(n == 2 for i, n in shards.items() if i != 999)
    assert obs.rows.count() == hot.count()


@pytest.mark.parametrize("broadcast_bytes", [factors.BROADCAST_VECTOR_BYTES, 0])
def test_sharded_sweep_solves_movies_from_the_start_vectors(spark, hot, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(factors, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    settings = factors.FactorSettings(rank=8, max_iter=1, shard_rows=100)
    model = factors.fit_factors(hot, settings)
    start = factors.start_vectors(hot.select(F.col("userId").alias("id")).distinct(), 8, settings.seed)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in start.collect()}
    assert all(abs(np.linalg.norm(v) - 1.0) < 1e-6 for v in users.values())
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.item_factors.collect()}
    by_item: dict[int, list] = {}
    for r in hot.collect():
        by_item.setdefault(r.movieId, []).append((r.userId, r.rating))
    assert set(items) == set(by_item)
    for item, seen in by_item.items():
        q = np.stack([users[u] for u, _ in seen])
        r = np.array([x for _, x in seen])
        expected = np.linalg.solve(q.T @ q + settings.reg_param * len(r) * np.eye(8), q.T @ r)
        assert np.allclose(items[item], expected, rtol=1e-4, atol=1e-5)


def test_null_ratings_fail_the_fit(spark):
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 2, None)], "userId long, movieId long, rating double")
    with pytest.raises(Exception, match="null id or rating"):
        factors.fit_factors(rows, factors.FactorSettings(rank=2, max_iter=1))


def test_recommendations_do_not_depend_on_slice_or_chunk_size(fitted, monkeypatch):
    whole = {(r.userId, r.rank, r.movieId, r.score) for r in factors.recommend(fitted, 10).collect()}
    monkeypatch.setattr(factors, "SCORES_PER_SLICE", 200)
    monkeypatch.setattr(factors, "ITEM_BLOCK", 25)
    monkeypatch.setattr(factors, "USER_BLOCK", 40)
    sliced = {(r.userId, r.rank, r.movieId, r.score) for r in factors.recommend(fitted, 10).collect()}
    assert sliced == whole


def test_lists_score_no_movies_that_are_too_short_to_be_among_the_best():
    rng = np.random.default_rng(5)
    ids, vectors = rng.permutation(5_000), rng.normal(size=(5_000, 8)).astype(np.float32)
    vectors[500:] *= 1e-3
    users = pd.DataFrame({"id": np.arange(40), "features": list(rng.normal(size=(40, 8)).astype(np.float32))})
    users["seen"] = [None if u % 2 else rng.permutation(ids[:500])[:100] for u in range(40)]
    scores = factors._MovieScores(ids, vectors, 10, np.float32)
    scores.rough = scores.rough.copy()
    scores.rough[3_000:] = np.inf  # would lead every list if it was looked at
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(factors, "SCORES_PER_SLICE", 40 * 600)
        found = scores.top(users)
    for user in users.itertuples():
        exact = vectors.astype(np.float64) @ user.features
        if user.seen is not None:
            exact[np.isin(ids, user.seen)] = -np.inf
        assert found["movieId"][found["userId"] == user.id].tolist() == ids[np.argsort(-exact)[:10]].tolist()


def test_equal_scores_order_by_movie_id_in_bounded_slices(monkeypatch):
    monkeypatch.setattr(factors, "SCORES_PER_SLICE", 60)
    scores = factors._MovieScores(np.arange(300)[::-1], np.ones((300, 2), np.float32), 3, np.float32)
    users = pd.DataFrame({"id": [7, 8], "features": [np.zeros(2), np.ones(2)], "seen": [np.array([0, 2, 999]), None]})
    assert scores.top(users)["movieId"].tolist() == [1, 3, 4, 0, 1, 2]


def test_recommended_scores_equal_pair_scores(fitted):
    recs = factors.recommend(fitted, 5)
    scored = factors.score(fitted, recs.select("userId", "movieId"), output="again")
    joined = recs.join(scored, ["userId", "movieId"]).collect()
    assert len(joined) == recs.count()
    assert all(r.score == r.again for r in joined)


def test_ids_over_several_batches_are_solved_as_a_whole(spark, hot):
    """Batches of seven rows cut almost every id's rows, in both ways of bringing vectors."""
    settings = factors.FactorSettings(rank=8, max_iter=1, shard_rows=100)
    whole = {r.id: r.features for r in factors.fit_factors(hot, settings).item_factors.collect()}
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        for bound in (factors.BROADCAST_VECTOR_BYTES, 0):
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(factors, "BROADCAST_VECTOR_BYTES", bound)
                cut = {r.id: r.features for r in factors.fit_factors(hot, settings).item_factors.collect()}
            assert set(cut) == set(whole)
            assert all(cut[i] == pytest.approx(whole[i], rel=1e-4, abs=1e-5) for i in whole)
    finally:
        spark.conf.set(name, before)


def test_movies_with_few_and_many_rows_are_solved_in_one_sweep(spark):
    """The rank lies between the row counts of the movies."""
    rows = [(u, i, float((u * i) % 5 + 1)) for u in range(40) for i in range(12) if u % 12 <= i]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    settings = factors.FactorSettings(rank=20, max_iter=1)
    starts = factors.start_vectors(ratings.select(F.col("userId").alias("id")).distinct(), 20, settings.seed)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in starts.collect()}
    items = {r.id: np.array(r.features) for r in factors.fit_movie_vectors(ratings, settings).collect()}
    assert set(items) == set(range(12))
    for item in items:
        q = np.stack([users[u] for u, i, _ in rows if i == item])
        r = np.array([x for _, i, x in rows if i == item])
        expected = np.linalg.solve(q.T @ q + settings.reg_param * len(r) * np.eye(20), q.T @ r)
        assert np.allclose(items[item], expected, rtol=1e-4, atol=1e-5)


def test_rarely_rated_movies_take_no_more_room_than_their_rows():
    """The room decides how often the users' rows are read in a movie half-sweep."""
    cells = factors._held_cells(np.array([2, 69, 70, 5000]), factors.Equations(SETTINGS))
    assert cells.tolist() == [2 * 35, 69 * 35, 70 * 70, 70 * 70]


@pytest.mark.parametrize("broadcast_bytes", [factors.BROADCAST_VECTOR_BYTES, 0])
def test_movie_vectors_are_fitted_without_a_table_of_users(hot, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(factors, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    settings = factors.FactorSettings(rank=4, max_iter=2)
    want = {r.id: r.features for r in factors.fit_factors(hot, settings).item_factors.collect()}
    got = {r.id: r.features for r in factors.fit_movie_vectors(hot, settings).collect()}
    assert want.keys() == got.keys()
    assert all(got[i] == pytest.approx(want[i], rel=1e-3, abs=1e-4) for i in want)


def test_a_fit_leaves_no_table_of_an_earlier_sweep(spark, hot, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "shared_dir", lambda _: str(tmp_path))
    model = factors.fit_factors(hot, factors.FactorSettings(rank=4, max_iter=3))
    # The users' rows, stored once, and one table of vectors for each side.
    assert [len(list(tmp_path.glob(f"ratecraft/factor-{name}/*"))) for name in ("user-rows", "user-vectors", "movie-vectors")] == [1, 1, 1]
    assert model.user_factors.count() == 120 and model.item_factors.count() == 31


def test_few_rows_and_many_rows_solve_the_same_equations():
    rng = np.random.default_rng(3)
    vectors, ratings = rng.normal(size=(400, 6)), rng.normal(size=400)
    counts = rng.integers(1, 13, 60)
    starts = np.cumsum(counts) - counts
    solved = factors.Equations(factors.FactorSettings(rank=6)).solve_rows(starts, counts, ratings, lambda rows: vectors[rows])
    for start, n, got in zip(starts, counts, solved):
        q, r = vectors[start : start + n], ratings[start : start + n]
        assert np.allclose(got, np.linalg.solve(q.T @ q + 0.01 * n * np.eye(6), q.T @ r), rtol=1e-4, atol=1e-5)


def test_nonnegative_solutions_are_optimal():
    rng = np.random.default_rng(4)
    q, r = rng.normal(size=(50, 30, 8)), rng.normal(size=(50, 30))
    lhs = q.transpose(0, 2, 1) @ q + 0.3 * np.eye(8)
    rhs = (q.transpose(0, 2, 1) @ r[:, :, None])[:, :, 0]
    x = factors.nonnegative_solution(lhs, rhs)
    slope = (lhs @ x[:, :, None])[:, :, 0] - rhs
    assert (x >= 0).all() and (x == 0).any()
    assert np.abs(slope[x > 0]).max() < 1e-4 and slope[x == 0].min() > -1e-4


@pytest.mark.parametrize("variant", [{}, {"nonnegative": True}, {"implicit": True}])
def test_users_too_many_to_broadcast_fit_like_few(spark, monkeypatch, variant):
    """Few movies and many users, some with their rows in several stored rows or tasks."""
    # Ratings made up for the test.
    rows = [(u, 7 * i, 1.0 if "implicit" in variant else float((u * i) % 5 + 1)) for u in range(60) for i in range(12) if u < 3 or (u + i) % 3]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    settings = factors.FactorSettings(rank=4, max_iter=3, reg_param=0.1, shard_rows=11, **variant)
    few = factors.fit_factors(ratings, settings)
    monkeypatch.setattr(factors, "BROADCAST_VECTOR_BYTES", 30 * (16 + 4 * 4))
    monkeypatch.setattr(factors, "_half_sweep", _never_from_users(factors._half_sweep))
    many = factors.fit_factors(ratings, settings)
    for a, b in ((few.user_factors, many.user_factors), (few.item_factors, many.item_factors)):
        want, got = ({r.id: r.features for r in t.collect()} for t in (a, b))
        assert want.keys() == got.keys()
        assert all(np.allclose(want[i], got[i], atol=1e-3) for i in want)


def _never_from_users(half_sweep):
    """Fails where a movie half-sweep would shuffle the users' vectors."""

    def run(obs, vectors, solve_items, settings, broadcast_vectors):
        assert not solve_items and broadcast_vectors
        return half_sweep(obs, vectors, solve_items, settings, broadcast_vectors)

    return run


@pytest.mark.parametrize("variant", [{}, {"nonnegative": True}, {"implicit": True}])
def test_users_vectors_are_stored_once_and_score_as_in_a_fit_by_joins(spark, monkeypatch, variant):
    # Ratings made up for the test; users 0 to 2 have their rows in several tasks.
    rows = [(u, 7 * i, 1.0 if "implicit" in variant else float((u * i) % 5 + 1)) for u in range(60) for i in range(12) if u < 3 or (u + i) % 3 == 0]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    settings = factors.FactorSettings(rank=6, max_iter=3, reg_param=0.1, shard_rows=11, **variant)
    stored, save = [], factors.save_table
    monkeypatch.setattr(factors, "save_table", lambda df, path: stored.append(save(df, path)) or stored[-1])
    model = factors.fit_factors(ratings, settings)
    numbers = sum(t.where("features IS NOT NULL").select(F.sum(F.size("features"))).first()[0] or 0 for t in stored if "features" in t.columns)
    assert numbers <= 6 * (60 + 4 * 12 + 3 * 2 * 3)
    monkeypatch.setattr(factors, "BROADCAST_VECTOR_BYTES", 0)
    joined = factors.fit_factors(ratings, settings)
    pairs = ratings.select("userId", "movieId").distinct()
    got, want = ({(r.userId, r.movieId): r.prediction for r in factors.score(m, pairs).collect()} for m in (model, joined))
    assert got.keys() == want.keys() and all(got[p] == pytest.approx(want[p], abs=2e-3) for p in want)


def test_nonnegative_coefficients_make_up_the_optimal_vectors():
    rng = np.random.default_rng(5)
    q, r = rng.normal(size=(200, 5, 12)), rng.normal(size=(200, 5)) + 2
    a = factors.nonnegative_coefficients(q, r, 0.05)
    x = np.maximum((a[:, None, :] @ q)[:, 0], 0)
    exact = factors.nonnegative_solution(q.transpose(0, 2, 1) @ q + 0.05 * np.eye(12), (r[:, None, :] @ q)[:, 0])
    assert np.allclose(x, exact, atol=1e-6) and (x == 0).any()


def test_lists_of_few_movies_need_no_copies_of_vectors(fitted, monkeypatch):
    """One shuffle of the users brings the same lists as blocks of users and movies."""
    seen = fitted.user_factors.selectExpr("id AS userId", "id % 90 AS movieId")
    lists = factors.recommend(fitted, 10, seen=seen)
    assert "FlatMapCoGroupsInPandas" not in lists._jdf.queryExecution().toString()
    monkeypatch.setattr(factors, "BROADCAST_VECTOR_BYTES", 0)
    monkeypatch.setattr(factors, "ITEM_BLOCK", 25)
    monkeypatch.setattr(factors, "USER_BLOCK", 40)
    assert {tuple(r) for r in lists.collect()} == {tuple(r) for r in factors.recommend(fitted, 10, seen=seen).collect()}
