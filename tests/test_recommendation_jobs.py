"""Similar movies, recommendation lists and their quality, against brute force and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from ratecraft.operators import factors, similarity

FOLDER = "sf0.001"


def _vectors(table) -> dict[int, np.ndarray]:
    return {r.id: np.array(r.features, dtype=np.float64) for r in table.collect()}


def test_implicit_vectors_solve_the_weighted_equations(spark):
    pairs = [(u, m) for u in range(30) for m in range(12) if (u * m + u) % 3 == 0]
    rows = spark.createDataFrame([(u, m, 1.0) for u, m in pairs], "userId long, movieId long, rating double")
    settings = factors.FactorSettings(rank=5, implicit=True)
    model = factors.fit_factors(rows, settings)
    users, movies = _vectors(model.user_factors), _vectors(model.item_factors)
    for user, vector in users.items():
        lhs, rhs, n = np.zeros((5, 5)), np.zeros(5), 0
        for movie, q in movies.items():
            rated = (user, movie) in pairs
            weight = 2.0 if rated else 1.0
            lhs, rhs, n = lhs + weight * np.outer(q, q), rhs + weight * rated * q, n + rated
        assert np.allclose((lhs + 0.01 * n * np.eye(5)) @ vector, rhs, atol=1e-4)


def test_similar_movies_store_no_copies_of_ratings(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_MOVIES", 3)
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(40) for m in range(12)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    stored, save = [], similarity.save_table
    monkeypatch.setattr(similarity, "save_table", lambda df, path: stored.append(save(df, path)) or stored[-1])
    assert similarity.similar_items(ratings, 3).count() > 0
    assert max(t.count() for t in stored) == len(rows)
