"""Hash and random splits, the bias decomposition on a hand-checkable matrix, and RMSE."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from support import data_dir
from ratecraft.functions.splitting import split_bucket, train_threshold
from ratecraft.operators import baseline, coldstart, split
from ratecraft.operators.means import MeanModel
from ratecraft.workspace import fresh_path
from ratecraft.sources.tables import read_movie_ratings

# Hand-checkable training matrix: (user, movie, rating, user_mean, item_mean, residual);
# the global mean is 3.0.
TRAIN = [
    (1, 10, 5.0, 4.0, 4.5, -0.5),
    (1, 20, 3.0, 4.0, 2.0, 0.0),
    (2, 10, 4.0, 3.0, 4.5, -0.5),
    (2, 30, 2.0, 3.0, 2.5, -0.5),
    (3, 20, 1.0, 2.0, 2.0, 0.0),
    (3, 30, 3.0, 2.0, 2.5, 1.5),
]
TEST = [(1, 30, 4.0), (2, 20, 1.0), (4, 10, 5.0), (3, 40, 3.0)]


@pytest.fixture(scope="module")
def matrix(spark):
    train = spark.createDataFrame([r[:3] for r in TRAIN], "userId long, movieId long, rating double")
    test = spark.createDataFrame(TEST, "userId long, movieId long, rating double")
    return train, test, MeanModel.fit(train)


def test_bucket_matches_md5_in_duckdb(spark):
    pairs = [(1, 2), (5033551, 379421), (2**31 - 1, 1), (0, 0)]
    df = spark.createDataFrame(pairs, "userId long, movieId long").select(split_bucket(123).alias("b"))
    got = [r.b for r in df.collect()]
    con = duckdb.connect()
    expected = [
        con.execute(f"SELECT CAST('0x' || substr(md5('123:{u}:{m}'), 1, 8) AS BIGINT)").fetchall()[0][0]
        for u, m in pairs
    ]
    assert got == expected
    assert train_threshold(0.8) == 3435973836


def test_hash_split_ignores_order_and_partitioning(spark):
    ratings = read_movie_ratings(spark, data_dir("sf0.001"))
    a = split.label_hash_split(ratings).groupBy("userId", "movieId", "rating", "split").count()
    b = split.label_hash_split(ratings.repartition(7).orderBy(F.rand(3))).groupBy(
        "userId", "movieId", "rating", "split"
    ).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    per_pair = split.label_hash_split(ratings).groupBy("userId", "movieId").agg(F.countDistinct("split").alias("n"))
    assert per_pair.where("n > 1").count() == 0
    share = split.label_hash_split(ratings).select(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.03


def test_hash_split_sides_are_disjoint_and_complete(spark):
    ratings = read_movie_ratings(spark, data_dir("sf0.001"))
    train, test = split.hash_split(ratings)
    assert train.count() + test.count() == ratings.count()
    assert train.unionAll(test).exceptAll(ratings).count() == 0


def test_random_draws_do_not_depend_on_partitions(spark):
    path = fresh_path(spark, "test_draws")
    spark.range(4000).selectExpr("id AS userId", "id AS movieId", "3.0D AS rating").repartition(4).write.parquet(path)
    labels = []
    for size in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        labels.append(sorted(map(tuple, split.label_random_split(spark.read.parquet(path), 123).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert labels[0] == labels[1]


def test_files_of_one_name_in_two_partitions_draw_apart(spark, tmp_path):
    rows = spark.range(800).selectExpr("id div 2 AS userId", "id div 2 AS movieId", "1.0D AS rating", "id % 2 AS part")
    rows.coalesce(1).write.partitionBy("part").parquet(str(tmp_path / "t"))
    names = [f.rpartition("/")[2] for f in spark.read.parquet(str(tmp_path / "t")).inputFiles()]
    assert len(names) == 2 and len(set(names)) == 1
    labelled = split.label_random_split(spark.read.parquet(str(tmp_path / "t")), 123)
    sides = labelled.groupBy("userId").agg(F.countDistinct("split").alias("n"))
    assert sides.where("n = 2").count() > 50


def test_random_split_is_repeatable_and_near_share(spark):
    ratings = read_movie_ratings(spark, data_dir("sf0.01"))
    first = split.label_random_split(ratings, 123).collect()
    second = split.label_random_split(ratings, 123).collect()
    assert first == second
    n = len(first)
    share = sum(r.split == "train" for r in first) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n) + 0.001
    assert sorted(tuple(r)[:3] for r in first) == sorted(tuple(r) for r in ratings.collect())


def test_means_and_residuals_by_hand(matrix):
    train, _, model = matrix
    assert model.mu == 3.0 and model.n_train == 6
    got = sorted(tuple(r) for r in model.residuals(train).collect())
    assert got == sorted(TRAIN)
    total = model.residuals(train).agg(F.sum("user_item_interaction")).first()[0]
    assert abs(total) < 1e-12


def test_reconstruction_inverts_the_residual(matrix):
    train, _, model = matrix
    restored = model.attach(model.residuals(train).drop("user_mean", "item_mean")).select(
        "rating", model.restore(F.col("user_item_interaction")).alias("back")
    )
    assert all(abs(r.rating - r.back) < 1e-12 for r in restored.collect())


def test_test_ratings_change_no_mean(spark, matrix):
    train, test, model = matrix
    changed = test.withColumn("rating", F.lit(0.5))
    a = baseline.bias_predictions(test, model).select("userId", "movieId", "prediction")
    b = baseline.bias_predictions(changed, model).select("userId", "movieId", "prediction")
    assert sorted(a.collect()) == sorted(b.collect())


def test_fallback_and_cold_status(matrix):
    _, test, model = matrix
    got = {(r.userId, r.movieId): (r.prediction, r.basis) for r in baseline.fallback_predictions(test, model).collect()}
    assert got == {(1, 30): (3.5, "both"), (2, 20): (2.0, "both"), (4, 10): (4.5, "movie"), (3, 40): (2.0, "user")}
    status = {
        (r.userId, r.movieId): r.status
        for r in coldstart.cold_status(test, model.user_means, model.item_means).collect()
    }
    assert status == {(1, 30): "warm", (2, 20): "warm", (4, 10): "cold_user", (3, 40): "cold_movie"}
    kept = coldstart.keep_warm(test, model.user_means, model.item_means).collect()
    assert sorted((r.userId, r.movieId) for r in kept) == [(1, 30), (2, 20)]


def test_empty_training_set(spark):
    empty = spark.createDataFrame([], "userId long, movieId long, rating double")
    model = MeanModel.fit(empty)
    assert model.mu is None and model.n_train == 0 and model.user_means.count() == 0


def test_cold_start_matches_brute_force(spark):
    ratings = read_movie_ratings(spark, data_dir("sf0.001"))
    train, test = split.hash_split(ratings)
    # Remove every tenth user and movie from training so that some test rows turn cold.
    cold_train = train.where((F.col("userId") % 10 != 0) & (F.col("movieId") % 10 != 0))
    users, items = coldstart.training_ids(cold_train)
    kept = sorted(tuple(r) for r in coldstart.keep_warm(test, users, items).collect())
    seen_u = {r.userId for r in cold_train.collect()}
    seen_i = {r.movieId for r in cold_train.collect()}
    expected = sorted(tuple(r) for r in test.collect() if r.userId in seen_u and r.movieId in seen_i)
    assert kept == expected and 0 < len(kept) < test.count()
    status = coldstart.cold_status(test, users, items).groupBy("status").count().collect()
    assert sum(r["count"] for r in status) == test.count()
