"""Factor-model jobs checked against direct fits, SQL counts and their own laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from support import data_dir, duck
from ratecraft.operators import factors, split
from ratecraft.operators.means import MeanModel
from ratecraft.plans import ratings_jobs
from ratecraft.sources.tables import read_movie_ratings

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def sides(spark):
    return split.hash_split(read_movie_ratings(spark, data_dir(FOLDER)))


def _warm_count(spark):
    return ratings_jobs.cold_start_drop(spark, data_dir(FOLDER)).count()


def test_means_of_biased_fit_match_training(spark, sides):
    train, _ = sides
    model = MeanModel.fit(train)
    con = duck(data_dir(FOLDER))
    mu = con.execute(ratings_jobs.HASH_SPLIT_SQL_PREFIX + "SELECT mu FROM mu").fetchall()[0][0]
    assert math.isclose(model.mu, mu, rel_tol=1e-12)
