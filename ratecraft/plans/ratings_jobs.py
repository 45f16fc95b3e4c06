"""Jobs over the typed ratings table: splits, training means and mean-based predictors.

Every job takes ``(spark, data_dir)``, reads ``movie_ratings`` from the data folder and
returns a DataFrame. Repeated rows and repeated (user, movie) pairs count as separate
ratings throughout. Unless stated otherwise, the split is the seeded hash split (seed 123,
80% training) of ``ratecraft.functions.splitting``.

Constants ending in ``_SQL`` state each result in SQL (DuckDB dialect, tables as views
under their own names); the test suite runs them as independent oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import backtest, baseline, coldstart, evaluation, history, means, ordering, split
from ratecraft.operators.means import MeanModel
from ratecraft.schema import ITEM, RATING, TRIPLE, USER
from ratecraft.sources.tables import read_movie_ratings
from ratecraft.workspace import fresh_path, save_table

SEED = 123
TRAIN_FRACTION = 0.8
HEAD_ROWS = 100

def split_sql_ctes(source: str) -> str:
    """SQL common table expressions for the hash split of ``source`` and its training means:
    ``labeled``, ``train``, ``test``, ``mu``, ``um`` (user means), ``im`` (movie means) and
    ``warm`` (warm test rows with the bias-baseline ``prediction``)."""
    return f"""
labeled AS (
  SELECT userId, movieId, rating,
         CAST('0x' || substr(md5(concat_ws(':', 123, userId, movieId)), 1, 8) AS BIGINT) < 3435973836 AS is_train
  FROM {source}
),
train AS (SELECT userId, movieId, rating FROM labeled WHERE is_train),
test AS (SELECT userId, movieId, rating FROM labeled WHERE NOT is_train),
mu AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train),
um AS (SELECT userId, avg(rating) AS user_mean, count(*) AS n_train FROM train GROUP BY userId),
im AS (SELECT movieId, avg(rating) AS item_mean, count(*) AS n_train FROM train GROUP BY movieId),
warm AS (
  SELECT test.userId, test.movieId, test.rating, um.user_mean, im.item_mean, mu.mu,
         um.user_mean + im.item_mean - mu.mu AS prediction
  FROM test JOIN um ON test.userId = um.userId JOIN im ON test.movieId = im.movieId CROSS JOIN mu
)
"""


HASH_SPLIT_SQL_PREFIX = "WITH " + split_sql_ctes("movie_ratings")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_movie_ratings(spark, data_dir)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split.hash_split(_ratings(spark, data_dir), SEED, TRAIN_FRACTION)


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, MeanModel]:
    train, test = _split(spark, data_dir)
    return train, test, MeanModel.fit(train)


SPLIT_HASH_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT userId, movieId, rating, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM labeled
"""


def split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating labelled 'train' or 'test' by the seeded hash of its user and movie."""
    return split.label_hash_split(_ratings(spark, data_dir), SEED, TRAIN_FRACTION)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating labelled by an independent seeded 80/20 draw, as the original jobs split."""
    return split.label_random_split(_ratings(spark, data_dir), SEED, TRAIN_FRACTION)


GLOBAL_MEAN_SQL = "SELECT avg(rating) AS global_mean, count(*) AS n_ratings FROM movie_ratings"


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating over all rows and the row count."""
    return means.global_mean(_ratings(spark, data_dir))


USER_MEANS_SQL = HASH_SPLIT_SQL_PREFIX + "SELECT userId, user_mean, n_train FROM um"


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and training count of every user."""
    train, _ = _split(spark, data_dir)
    return means.user_means(train)


ITEM_MEANS_SQL = HASH_SPLIT_SQL_PREFIX + "SELECT movieId, item_mean, n_train FROM im"


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw training rating and training count of every movie."""
    train, _ = _split(spark, data_dir)
    return means.item_means(train)


JOIN_USER_MEAN_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT train.userId, train.movieId, train.rating, um.user_mean FROM train JOIN um ON train.userId = um.userId
"""


def join_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training rating with its user's mean."""
    train, _, model = _fitted(spark, data_dir)
    return train.join(model.user_means.select(USER, "user_mean"), USER).select(*TRIPLE, "user_mean")


JOIN_ITEM_MEAN_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT train.userId, train.movieId, train.rating, im.item_mean FROM train JOIN im ON train.movieId = im.movieId
"""


def join_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training rating with its movie's mean (the blockbuster included)."""
    train, _, model = _fitted(spark, data_dir)
    return train.join(model.item_means.select(ITEM, "item_mean"), ITEM).select(*TRIPLE, "item_mean")


INTERACTION_RESIDUALS_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT train.userId, train.movieId, train.rating, um.user_mean, im.item_mean,
       train.rating - (um.user_mean + im.item_mean - mu.mu) AS user_item_interaction
FROM train JOIN um ON train.userId = um.userId JOIN im ON train.movieId = im.movieId CROSS JOIN mu
"""


def interaction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training rating decomposed into user mean, movie mean and interaction
    residual; the table is written to the shared folder and returned from there."""
    train, _, model = _fitted(spark, data_dir)
    return save_table(model.residuals(train), fresh_path(spark, "interaction_residuals"))


ORDERED_HEAD_SQL = "SELECT userId, movieId, rating FROM movie_ratings ORDER BY userId, movieId, rating LIMIT 100"


def ordered_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 100 ratings by user, movie and rating."""
    return ordering.ordered_head(_ratings(spark, data_dir), HEAD_ROWS)


GLOBAL_MEAN_PREDICTIONS_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT test.userId, test.movieId, test.rating, mu.mu AS prediction FROM test CROSS JOIN mu
"""


def global_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test rating predicted as the training mean (cold rows included)."""
    train, test = _split(spark, data_dir)
    mu = train.select(F.avg(RATING)).scalar()
    return test.select(*TRIPLE, mu.alias("prediction"))


JOIN_HOLDOUT_MEANS_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT userId, movieId, rating, user_mean, item_mean FROM warm
"""


def join_holdout_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm test ratings with their training user and movie means."""
    _, test, model = _fitted(spark, data_dir)
    return model.attach(test).select(*TRIPLE, "user_mean", "item_mean")


RATING_RECONSTRUCTION_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT userId, movieId, rating,
       (((userId + movieId) % 5) - 2) / 4.0 + user_mean + item_mean - mu AS predicted_rating
FROM warm
"""


def stand_in_residual() -> F.Column:
    """A fixed stand-in for a predicted residual: ``((userId + movieId) mod 5 - 2) / 4``."""
    return (F.pmod(F.col(USER) + F.col(ITEM), F.lit(5)) - 2) / 4.0


def rating_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm test ratings with a stand-in predicted residual turned back into a rating."""
    _, test, model = _fitted(spark, data_dir)
    return model.attach(test).select(*TRIPLE, model.restore(stand_in_residual()).alias("predicted_rating"))


COLD_START_DROP_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT userId, movieId, rating FROM test
WHERE userId IN (SELECT userId FROM train) AND movieId IN (SELECT movieId FROM train)
"""


def cold_start_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user and movie both have training rows."""
    _, test, model = _fitted(spark, data_dir)
    return coldstart.keep_warm(test, model.user_means, model.item_means).select(*TRIPLE)


COLD_START_COUNTS_SQL = HASH_SPLIT_SQL_PREFIX + """
, statuses AS (
  SELECT CASE
           WHEN userId IN (SELECT userId FROM train) AND movieId IN (SELECT movieId FROM train) THEN 'warm'
           WHEN movieId IN (SELECT movieId FROM train) THEN 'cold_user'
           WHEN userId IN (SELECT userId FROM train) THEN 'cold_movie'
           ELSE 'cold_both' END AS status
  FROM test
), labels AS (SELECT * FROM (VALUES ('warm'), ('cold_user'), ('cold_movie'), ('cold_both')) t(status))
SELECT labels.status, count(statuses.status) AS n_rows
FROM labels LEFT JOIN statuses ON labels.status = statuses.status GROUP BY labels.status
"""


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows counted by status: warm, cold_user, cold_movie, cold_both (all four)."""
    _, test, model = _fitted(spark, data_dir)
    counts = coldstart.cold_status(test, model.user_means, model.item_means).groupBy("status").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return labels(spark, "status", coldstart.STATUSES).join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


BIAS_BASELINE_PREDICTIONS_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT userId, movieId, rating, prediction AS predicted_rating FROM warm
"""


def bias_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm test ratings predicted as user mean + movie mean - global mean."""
    _, test, model = _fitted(spark, data_dir)
    return baseline.bias_predictions(test, model, "predicted_rating").select(*TRIPLE, "predicted_rating")


BIAS_BASELINE_RMSE_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS n_scored FROM warm
"""


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the user-plus-movie-mean predictor on warm test ratings."""
    _, test, model = _fitted(spark, data_dir)
    return evaluation.rmse(baseline.bias_predictions(test, model))


PER_USER_BASELINE_ERROR_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT warm.userId, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       count(*) AS n_scored, any_value(um.n_train) AS n_train
FROM warm JOIN um ON warm.userId = um.userId GROUP BY warm.userId
"""


def per_user_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user RMSE of the bias baseline on warm test ratings, with the user's training count."""
    _, test, model = _fitted(spark, data_dir)
    errors = evaluation.rmse_by(baseline.bias_predictions(test, model), [USER])
    return errors.join(model.user_means.select(USER, "n_train"), USER).select(USER, "rmse", "n_scored", "n_train")


RMSE_BY_MOVIE_SUPPORT_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT CASE WHEN im.n_train = 1 THEN '1' WHEN im.n_train < 10 THEN '2-9'
            WHEN im.n_train < 100 THEN '10-99' ELSE '100+' END AS support,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse, count(*) AS n_scored
FROM warm JOIN im ON warm.movieId = im.movieId GROUP BY 1
"""


def support_bucket(n: F.Column) -> F.Column:
    """Training-count bucket of a movie: '1', '2-9', '10-99' or '100+'."""
    return F.when(n == 1, "1").when(n < 10, "2-9").when(n < 100, "10-99").otherwise("100+")


def rmse_by_movie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-baseline RMSE on warm test ratings, by the movie's training-count bucket."""
    _, test, model = _fitted(spark, data_dir)
    support = model.item_means.select(ITEM, support_bucket(F.col("n_train")).alias("support"))
    scored = baseline.bias_predictions(test, model).join(support, ITEM)
    return evaluation.rmse_by(scored, ["support"])


FALLBACK_SQL_PREFIX = HASH_SPLIT_SQL_PREFIX + """
, fallback AS (
  SELECT test.userId, test.movieId, test.rating,
         CASE WHEN um.user_mean IS NOT NULL AND im.item_mean IS NOT NULL THEN um.user_mean + im.item_mean - mu.mu
              WHEN um.user_mean IS NOT NULL THEN um.user_mean
              WHEN im.item_mean IS NOT NULL THEN im.item_mean
              ELSE mu.mu END AS prediction,
         CASE WHEN um.user_mean IS NOT NULL AND im.item_mean IS NOT NULL THEN 'both'
              WHEN um.user_mean IS NOT NULL THEN 'user'
              WHEN im.item_mean IS NOT NULL THEN 'movie'
              ELSE 'global' END AS basis
  FROM test LEFT JOIN um ON test.userId = um.userId LEFT JOIN im ON test.movieId = im.movieId CROSS JOIN mu
)
"""

FALLBACK_BASELINE_PREDICTIONS_SQL = FALLBACK_SQL_PREFIX + """
SELECT userId, movieId, rating, prediction, basis FROM fallback
"""


def fallback_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test rating predicted from training means, falling back to the user, movie or
    global mean for unseen ids."""
    _, test, model = _fitted(spark, data_dir)
    return baseline.fallback_predictions(test, model).select(*TRIPLE, "prediction", "basis")


FALLBACK_BASELINE_RMSE_SQL = FALLBACK_SQL_PREFIX + """
SELECT basis, count(*) AS n_scored, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse
FROM fallback GROUP BY basis
UNION ALL
SELECT 'all', count(*), sqrt(avg((rating - prediction) * (rating - prediction))) FROM fallback
"""


def fallback_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the fallback predictor over all test ratings ('all') and by basis.

    One grouping-sets aggregation gives both the per-basis rows and the overall row.
    """
    _, test, model = _fitted(spark, data_dir)
    scored = baseline.fallback_predictions(test, model)
    err = F.col(RATING) - F.col("prediction")
    out = scored.groupingSets([["basis"], []], "basis").agg(
        F.grouping_id().alias("gid"), F.count(err).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
    return out.select(
        F.when(F.col("gid") == 1, F.lit("all")).otherwise(F.col("basis")).alias("basis"), "n_scored", "rmse"
    )


BIAS_BASELINE_KFOLD_RMSE_SQL = """
WITH rows AS (
  SELECT userId, movieId, rating,
         CAST(CAST('0x' || substr(md5(concat_ws(':', 123, userId, movieId)), 1, 8) AS BIGINT) % 5 AS INTEGER) AS fold
  FROM movie_ratings
), folds AS (SELECT range::INTEGER AS fold FROM range(5)),
scored AS (
  SELECT r.fold, r.rating,
    (SELECT avg(t.rating) FROM rows t WHERE t.fold <> r.fold AND t.userId = r.userId)
    + (SELECT avg(t.rating) FROM rows t WHERE t.fold <> r.fold AND t.movieId = r.movieId)
    - (SELECT avg(t.rating) FROM rows t WHERE t.fold <> r.fold) AS prediction
  FROM rows r
)
SELECT folds.fold, count(s.prediction) AS n_scored,
       sqrt(avg((s.rating - s.prediction) * (s.rating - s.prediction))) AS rmse
FROM folds LEFT JOIN scored s ON folds.fold = s.fold GROUP BY folds.fold
"""


def bias_baseline_kfold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated RMSE of the bias baseline, folds by the hash bucket."""
    return baseline.kfold_bias_rmse(_ratings(spark, data_dir), SEED, 5)


SPLIT_SUMMARY_SQL = HASH_SPLIT_SQL_PREFIX + """
, sides AS (SELECT * FROM (VALUES ('train'), ('test')) t(split)),
stats AS (
  SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS split, count(*) AS n_rows,
         count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating
  FROM labeled GROUP BY 1
)
SELECT sides.split, coalesce(n_rows, 0) AS n_rows, coalesce(n_users, 0) AS n_users,
       coalesce(n_movies, 0) AS n_movies, mean_rating,
       CASE WHEN sides.split = 'test'
            THEN (SELECT count(DISTINCT userId) FROM test WHERE userId NOT IN (SELECT userId FROM train)) ELSE 0 END
         AS new_users,
       CASE WHEN sides.split = 'test'
            THEN (SELECT count(DISTINCT movieId) FROM test WHERE movieId NOT IN (SELECT movieId FROM train)) ELSE 0 END
         AS new_movies
FROM sides LEFT JOIN stats ON sides.split = stats.split
"""


def labels(spark: SparkSession, name: str, values: list[str]) -> DataFrame:
    """A fixed one-column table of labels, built in the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and movies and mean rating of each side of the hash split, and
    the test users and movies unseen in training.

    Three single-pass aggregations: rows by side, then per user and per movie whether it
    occurs on each side (combined on each partition before the shuffle), each reduced to
    counts.
    """
    labeled = split.label_hash_split(_ratings(spark, data_dir), SEED, TRAIN_FRACTION)
    in_train = F.col("split") == split.TRAIN
    rows = labeled.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.avg(RATING).alias("mean_rating"))

    def presence(key: str) -> DataFrame:
        per_id = labeled.groupBy(key).agg(F.max(in_train).alias("tr"), F.max(~in_train).alias("te"))
        return per_id.agg(
            F.count_if(F.col("tr")).alias("train"),
            F.count_if(F.col("te")).alias("test"),
            F.count_if(F.col("te") & ~F.col("tr")).alias("new"),
        )

    users, movies = presence(USER), presence(ITEM)
    is_test = F.col("split") == split.TEST
    zero = F.lit(0).cast("bigint")

    def side_count(table: DataFrame) -> F.Column:
        return F.when(is_test, table.select("test").scalar()).otherwise(table.select("train").scalar())

    sides = labels(spark, "split", [split.TRAIN, split.TEST])
    return sides.join(F.broadcast(rows), "split", "left").select(
        "split",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce(side_count(users), zero).alias("n_users"),
        F.coalesce(side_count(movies), zero).alias("n_movies"),
        "mean_rating",
        F.when(is_test, F.coalesce(users.select("new").scalar(), zero)).otherwise(zero).alias("new_users"),
        F.when(is_test, F.coalesce(movies.select("new").scalar(), zero)).otherwise(zero).alias("new_movies"),
    )


MONTHLY_BACKTEST_SQL = """
WITH r AS (SELECT userId, movieId, rating, date_trunc('month', to_timestamp(ts)) AS m FROM movie_ratings WHERE ts IS NOT NULL),
months AS (SELECT DISTINCT m FROM r),
mu AS (SELECT a.m, avg(b.rating) AS mu, count(b.rating) AS n_train FROM months a LEFT JOIN r b ON b.m < a.m GROUP BY a.m),
um AS (SELECT a.m, b.userId, avg(b.rating) AS um FROM months a JOIN r b ON b.m < a.m GROUP BY a.m, b.userId),
im AS (SELECT a.m, b.movieId, avg(b.rating) AS im FROM months a JOIN r b ON b.m < a.m GROUP BY a.m, b.movieId),
scored AS (
  SELECT r.m, n_train, rating, mu, um + im - mu AS prediction
  FROM r JOIN mu ON r.m = mu.m LEFT JOIN um ON r.m = um.m AND r.userId = um.userId
  LEFT JOIN im ON r.m = im.m AND r.movieId = im.movieId
)
SELECT m AS month_start, n_train, count(prediction) AS n_scored, count(*) - count(prediction) AS n_cold,
       sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse,
       sqrt(avg((rating - mu) * (rating - mu)) FILTER (WHERE prediction IS NOT NULL)) AS global_mean_rmse
FROM scored GROUP BY m, n_train
"""


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ratings predicted from the means of all earlier months, to see how the
    mean-based predictor would have done in use and whether it decays."""
    return backtest.monthly_backtest(read_movie_ratings(spark, data_dir, with_ts=True))


MEAN_PREDICTOR_RMSE_SQL = HASH_SPLIT_SQL_PREFIX + """
SELECT 'global_mean' AS model, sqrt(avg((rating - mu) * (rating - mu))) AS rmse, count(*) AS n_scored FROM warm
UNION ALL
SELECT 'user_mean', sqrt(avg((rating - user_mean) * (rating - user_mean))), count(*) FROM warm
UNION ALL
SELECT 'item_mean', sqrt(avg((rating - item_mean) * (rating - item_mean))), count(*) FROM warm
UNION ALL
SELECT 'bias_baseline', sqrt(avg((rating - prediction) * (rating - prediction))), count(*) FROM warm
"""


def mean_predictor_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on the same warm test ratings of the four mean-based predictors: the global
    mean, the user mean, the movie mean and user mean + movie mean - global mean, to show
    how much each effect explains. One aggregation scores all four."""
    _, test, model = _fitted(spark, data_dir)
    warm = model.attach(test)
    predictors = {
        "global_mean": model.mu_col,
        "user_mean": F.col("user_mean"),
        "item_mean": F.col("item_mean"),
        "bias_baseline": model.baseline(),
    }
    sq = {name: F.avg((F.col(RATING) - p) * (F.col(RATING) - p)) for name, p in predictors.items()}
    totals = warm.agg(F.count(F.lit(1)).alias("n"), *[v.alias(k) for k, v in sq.items()])
    rows = F.array(
        *[F.struct(F.lit(k).alias("model"), F.sqrt(F.col(k)).alias("rmse"), F.col("n").alias("n_scored")) for k in sq]
    )
    return totals.select(F.inline(rows))


PRIOR_RATING_FEATURES_SQL = """
WITH dated AS (SELECT * FROM movie_ratings WHERE ts IS NOT NULL)
SELECT userId, movieId, rating, ts, count(*) OVER u AS n_user, avg(rating) OVER u AS user_mean,
       count(*) OVER m AS n_movie, avg(rating) OVER m AS item_mean, count(*) OVER a AS n_all, avg(rating) OVER a AS global_mean
FROM dated
WINDOW u AS (PARTITION BY userId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       a AS (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL SELECT userId, movieId, rating, ts, 0, NULL, 0, NULL, 0, NULL FROM movie_ratings WHERE ts IS NULL
"""


def prior_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the counts and means of its user, its movie and all ratings as they
    stood just before it: training features that do not leak the future."""
    return history.with_prior_means(read_movie_ratings(spark, data_dir, with_ts=True))
