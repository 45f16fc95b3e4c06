"""Matrix-factorisation (ALS) models of ratings.

The model is ALS with weighted-lambda regularisation: every sweep first solves each movie
vector, then each user vector, from
``(Q'Q + reg_param * n * I) p = Q'r`` where ``Q`` stacks the other side's vectors of the
id's ``n`` training rows (repeats included) and ``r`` holds their ratings. The seed fixes
the random start. Settings also give two variants: vectors without negative components, and
a model of which movies users rate at all.

Every fit runs the same sweeps, whatever the size of the data:

* The training rows are written once to the shared folder, each with a stored random draw.
  An id with more than ``shard_rows`` training rows is split into
  ``ceil(n / shard_rows)`` shards by that draw; every other id is one shard. So a movie
  holding a third of all ratings is worked on by thousands of tasks, never one.
* Where the movies' vectors are under ``BROADCAST_VECTOR_BYTES`` (checked from their count), as
  for any usual catalogue, no vector is shuffled, however many users there are. Each user's rows
  are packed once. A user half-sweep looks the movies up in a broadcast matrix and stores, beside
  the rows, the coefficients that make the user's vector up from the movies' vectors: one number per
  row, where the vector itself would be many times larger. In a movie half-sweep every task reads
  them once and adds up the equations of its own movies.
* Otherwise a half-sweep brings each row the other side's vector: looked up in a broadcast matrix
  if that side is small, else by a shuffle join on (id, shard) in which the vector of a split id is
  repeated once per shard, so the join spreads evenly, with the joined rows clustered afterwards.
* One ``mapInPandas`` pass per partition solves the ids in slices, so its memory depends
  neither on how many ids a batch holds nor on how many rows an id has. An id with fewer
  rows than the rank is solved by the equally large system of its rows. Ids whose rows lie in several
  tasks emit partial sums; a native aggregation adds them cell by cell (combined map-side)
  before they are solved.
* User vectors start as seeded Gaussian unit vectors computed from the id, so the start
  never depends on partitioning or task order.
* Each half-sweep's result is written to the shared folder and read back, which cuts the
  lineage: a lost executor costs at most the half-sweep in flight.

The model is two tables of ``id, features``. Ratings and ids must be non-null (the fit fails
otherwise); ids may be any 64-bit integers.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ratecraft.operators.means import MeanModel
from ratecraft.schema import ITEM, RATING, TRIPLE, USER
from ratecraft.workspace import ReplacedTable, fresh_path, save_table

# Most training rows whose normal equations one task accumulates for a single id.
SHARD_ROWS = 200_000
# The table of split ids is broadcast up to this many ids (16 bytes each), else shuffled.
BROADCAST_SPLIT_IDS = 2_000_000
# A side's vectors are broadcast to the half-sweep solving the other side up to this size.
BROADCAST_VECTOR_BYTES = 256 * 1024 * 1024
# Users and movies that meet in one task when recommending, the users it looks at together, and the
# most user-by-movie scores it holds at once.
USER_BLOCK = 10_000
ITEM_BLOCK = 20_000
USERS_PER_SLICE = 1_000
SCORES_PER_SLICE = 2_000_000

# Most ratings of an id in one packed row, so that a batch of rows stays small.
PACKED_ROWS = 4_000
# Numbers in the equations that a task solves at once.
SOLVED_CELLS = 4_000_000
# Numbers that one task holds for its movies while it reads the users' rows, on average, the rows it
# gathers before it deals them to the movies, and the bytes of users' rows it looks at together.
SUMMED_CELLS = 30_000_000
SUMMED_ROWS = 500_000
READ_BYTES = 16 * 1024 * 1024
# Most tasks that read all users' rows, unless the movies' equations need more.
READING_TASKS = 32

# Stored draws that deal the rows of a split id into shards.
DRAWS = 1 << 15
# Gaussian vectors of which the start vector of a user is the sum of two.
START_VECTORS = 1 << 13

_SOLVED = "id long, features array<float>, n long, gram array<double>, rhs array<double>"


@dataclass(frozen=True)
class FactorSettings:
    """ALS settings; the defaults are the ones every explicit factor job uses.

    ``nonnegative`` keeps negative components out of all vectors. ``implicit`` fits whether a
    user rated a movie at all: each training row must be a different pair with the rating 1, all other
    pairs count as 0, and ``weight`` says how much more a rated pair weighs than another.
    """

    rank: int = 70
    max_iter: int = 5
    reg_param: float = 0.01
    seed: int = 123
    shard_rows: int = SHARD_ROWS
    nonnegative: bool = False
    implicit: bool = False
    weight: float = 2.0


DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class Observations:
    """Training rows ``u, i, r`` with each row's shard on both sides (``u_shard``,
    ``i_shard``) and whether its id is split (``u_split``, ``i_split``), and the split ids of
    each side (``id, shards``). ``packed`` keeps the rows as half-sweeps read them, by solved
    side, and ``by_user`` the users' rows with numbered movies, once they are needed."""

    rows: DataFrame
    split_users: DataFrame
    split_items: DataFrame
    has_split_users: bool
    has_split_items: bool
    packed: dict[str, DataFrame] = field(default_factory=dict)
    by_user: list[UserRows] = field(default_factory=list)


@dataclass(frozen=True)
class UserRows:
    """Training rows packed by user, where the movies are few: ``id, others, ratings, total``.

    ``movies`` has the sorted movie ids, and ``others`` places in it; ``counts`` has the movies'
    training rows. ``single`` holds users with all rows in one packed row, ``parts`` the few others, or None."""

    movies: np.ndarray
    counts: np.ndarray
    single: DataFrame
    parts: DataFrame | None


@dataclass(frozen=True)
class FactorModel:
    """Fitted vectors: ``user_factors`` (None if not asked for) and ``item_factors``, each ``id, features``."""

    user_factors: DataFrame | None
    item_factors: DataFrame
    rank: int


def _split_ids(pairs: DataFrame, key: str, shard_rows: int) -> tuple[DataFrame, bool]:
    counts = pairs.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    split = counts.where(F.col("n") > shard_rows).select(
        "id", F.ceil(F.col("n") / F.lit(shard_rows)).cast("int").alias("shards")
    )
    stored = save_table(split, fresh_path(pairs.sparkSession, "factor-split-ids"))
    size = stored.count()
    return (F.broadcast(stored) if size <= BROADCAST_SPLIT_IDS else stored), size > 0


def prepare(train: DataFrame, rating: str = RATING, settings: FactorSettings = DEFAULT_SETTINGS) -> Observations:
    """Training rows ``u, i, r`` and the ids with more than ``settings.shard_rows`` rows;
    ``rating`` may name a residual column. The rows are stored once, with their shards (from a stored random draw per row, so they never change on recompute)."""
    spark = train.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return save_table(df, fresh_path(spark, "factor-rows"))

    bad = F.col(USER).isNull() | F.col(ITEM).isNull() | F.col(rating).isNull()
    pairs = train.select(
        F.col(USER).cast("bigint").alias("u"),
        F.col(ITEM).cast("bigint").alias("i"),
        F.when(bad, F.raise_error(F.lit("factor model input has a null id or rating")))
        .otherwise(F.col(rating).cast("double"))
        .alias("r"),
    )
    pairs = stored(pairs.withColumn("draw", F.floor(F.rand(settings.seed) * DRAWS).cast("short")))
    split_users, any_users = split_items, any_items = spark.createDataFrame([], "id long, shards int"), False
    if pairs.count() > settings.shard_rows:  # else no id can have as many
        split_users, any_users = _split_ids(pairs, "u", settings.shard_rows)
        split_items, any_items = _split_ids(pairs, "i", settings.shard_rows)
    rows = pairs
    for key, split, present in (("u", split_users, any_users), ("i", split_items, any_items)):
        if present:
            shards = split.select(F.col("id").alias(key), F.col("shards").alias("_shards"))
            rows = rows.join(shards, key, "left").withColumns(
                {
                    f"{key}_shard": F.floor(F.col("draw") * F.coalesce("_shards", F.lit(1)) / DRAWS).cast("int"),
                    f"{key}_split": F.col("_shards").isNotNull(),
                }
            ).drop("_shards")
        else:
            rows = rows.withColumns({f"{key}_shard": F.lit(0), f"{key}_split": F.lit(False)})
    columns = ["u", "i", "r", "u_shard", "i_shard", "u_split", "i_split"]
    return Observations(rows.select(*columns), split_users, split_items, any_users, any_items)


@cache
def _start_table(rank: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed % 2**64).normal(size=(START_VECTORS, rank)).astype(np.float32)


def start_matrix(ids: np.ndarray, settings: FactorSettings) -> np.ndarray:
    """Gaussian unit vectors (their sizes, if ``nonnegative``), a pure function of seed and id."""
    mixed = ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    table, last = _start_table(settings.rank, settings.seed), np.uint64(START_VECTORS - 1)
    raw = table[(mixed >> np.uint64(8)) & last] + table[(mixed >> np.uint64(40)) & last]
    if settings.nonnegative:
        raw = np.abs(raw)
    return raw / np.sqrt(np.einsum("ij,ij->i", raw, raw))[:, None]


def start_vectors(ids: DataFrame, rank: int, seed: int, nonnegative: bool = False) -> DataFrame:
    """``id, features``: the vectors from which the users start."""
    settings = FactorSettings(rank=rank, seed=seed, nonnegative=nonnegative)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _vector_batch(batch["id"], start_matrix(batch["id"].to_numpy(), settings))

    return ids.select(F.col("id").cast("long")).mapInArrow(draw, "id long, features array<float>")


def _vector_batch(ids: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    features = pa.ListArray.from_arrays(ends, np.ascontiguousarray(vectors, np.float32).ravel())
    return pa.RecordBatch.from_arrays([ids, features], ["id", "features"])


@dataclass(frozen=True)
class Equations:
    """Solves ids from the vectors and ratings of their training rows.

    ``common`` is the sum of ``q q'`` over all vectors of the other side, which the implicit
    model needs. ``axes`` is its diagonal where all else in it is 0.

    The vector of an id with ``n`` rows, fewer than the rank, is made up from the vectors of its rows:
    ``coefficients`` solves an equally large system for one number ``a`` per row, and ``made_up`` turns
    ``Q'a`` into the vector."""

    settings: FactorSettings
    common: np.ndarray | None = None
    axes: np.ndarray | None = None

    def coefficients(self, q: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """One number per row, for ids with equally many rows."""
        settings, n = self.settings, q.shape[1]
        if settings.implicit:
            kernel = (settings.weight - 1) * (q / (self.axes + settings.reg_param * n)) @ q.transpose(0, 2, 1)
            return np.linalg.solve(kernel + np.eye(n), settings.weight * ratings[:, :, None])[:, :, 0]
        if settings.nonnegative:
            return nonnegative_coefficients(q, ratings, settings.reg_param * n)
        kernel = q @ q.transpose(0, 2, 1) + settings.reg_param * n * np.eye(n)
        return np.linalg.solve(kernel, ratings[:, :, None])[:, :, 0]

    def made_up(self, a: np.ndarray, q: np.ndarray) -> np.ndarray:
        """The vectors that have the coefficients ``a``."""
        sums = (a[:, None, :] @ q)[:, 0]
        if self.settings.implicit:
            return sums / (self.axes + self.settings.reg_param * q.shape[1]).astype(sums.dtype)
        return np.maximum(sums, 0) if self.settings.nonnegative else sums

    def from_rows(self, counts: np.ndarray) -> np.ndarray:
        """Whether ids with ``counts`` rows are solved by the system of their rows."""
        return (counts < self.settings.rank) & (self.axes is not None or not self.settings.implicit)

    def alike(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Ids with fewer rows than the rank: their number of rows, and where they are."""
        order = np.argsort(counts, kind="stable")
        few = int(np.searchsorted(counts[order], self.settings.rank))
        edges = np.r_[0, np.flatnonzero(np.diff(counts[order[:few]])) + 1, few]
        for begin, end in zip(edges[:-1], edges[1:]):
            n = int(counts[order[begin]]) if end > begin else 0
            step = max(1, SOLVED_CELLS // (self.settings.rank * max(n, 1)))
            for lo in range(begin, end, step):
                yield n, order[lo : min(end, lo + step)]

    def sums(self, start: int, end: int, ratings: np.ndarray, vectors_of: Callable) -> tuple[np.ndarray, np.ndarray]:
        """``Q'Q`` and ``Q'r`` of the rows from ``start`` to ``end``, some rows at a time."""
        rank = self.settings.rank
        gram, rhs = np.zeros((rank, rank)), np.zeros(rank)
        step = SOLVED_CELLS // rank
        for lo in range(start, end, step):
            q = vectors_of(np.arange(lo, min(end, lo + step)))
            gram += q.T @ q
            rhs += q.T @ ratings[lo : lo + len(q)]
        return gram, rhs

    def solve(self, grams: np.ndarray, rhs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Vectors of ids with the given sums over ``counts`` training rows each."""
        settings = self.settings
        if settings.implicit:
            grams, rhs = self.common + (settings.weight - 1) * grams, settings.weight * rhs
        lhs = grams + (settings.reg_param * counts)[:, None, None] * np.eye(settings.rank)[None, :, :]
        if settings.nonnegative:
            return nonnegative_solution(lhs, rhs).astype(np.float32)
        return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0].astype(np.float32)

    def solve_rows(self, starts: np.ndarray, counts: np.ndarray, ratings: np.ndarray, vectors_of: Callable) -> np.ndarray:
        """Vectors of ids whose rows begin at ``starts``; ``vectors_of`` gives rows' vectors."""
        settings = self.settings
        solved = np.empty((len(counts), settings.rank), np.float32)
        many = np.arange(len(counts))
        if self.axes is not None or not settings.implicit:
            for n, at in self.alike(counts):
                rows = starts[at][:, None] + np.arange(n)
                q = vectors_of(rows)
                solved[at] = self.made_up(self.coefficients(q, ratings[rows]), q)
            many = np.flatnonzero(counts >= settings.rank)
        step = max(1, SOLVED_CELLS // settings.rank**2)
        for lo in range(0, len(many), step):
            at = many[lo : lo + step]
            sums = [self.sums(starts[i], starts[i] + counts[i], ratings, vectors_of) for i in at]
            solved[at] = self.solve(np.stack([g for g, _ in sums]), np.stack([r for _, r in sums]), counts[at])
        return solved


def nonnegative_coefficients(q: np.ndarray, ratings: np.ndarray, ridge: float) -> np.ndarray:
    """For each ``q`` and its ``ratings`` the ``a`` for which ``x = max(Q'a, 0)`` is the ``x >= 0`` that
    minimises ``|Qx - r|^2 + ridge * |x|^2``: there ``ridge * a = r - Qx``.

    Each step solves for the components that were above 0 in the last one, until they stay the same.
    The few systems that don't settle are solved by ``nonnegative_solution``."""
    a, free = np.zeros(ratings.shape), np.ones((len(q), q.shape[2]), bool)
    active, eye = np.arange(len(q)), np.eye(q.shape[1])
    for _ in range(20):
        part = q[active]
        kernel = (part * free[active][:, None, :]) @ part.transpose(0, 2, 1) + ridge * eye
        a[active] = np.linalg.solve(kernel, ratings[active][:, :, None])[:, :, 0]
        above = (a[active][:, None, :] @ part)[:, 0] > 0
        changed = (above != free[active]).any(axis=1)
        free[active] = above
        active = active[changed]
        if len(active) == 0:
            return a
    part = q[active]
    lhs = part.transpose(0, 2, 1) @ part + ridge * np.eye(q.shape[2])
    x = nonnegative_solution(lhs, (ratings[active][:, None, :] @ part)[:, 0])
    a[active] = (ratings[active] - (part @ x[:, :, None])[:, :, 0]) / ridge
    return a


def nonnegative_solution(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """For each symmetric positive definite ``lhs`` the ``x >= 0`` that minimises
    ``x' lhs x / 2 - rhs' x``, exactly, by block principal pivoting over all systems at once.

    A component is either free, with slope 0, or held at 0. Each step frees or holds all
    components whose sign is wrong; a system that gains nothing by it for three steps changes
    only its last such component, which ends after finitely many steps."""
    count, rank = rhs.shape
    x, slope, free = np.zeros_like(rhs), -rhs, np.zeros(rhs.shape, bool)
    fewest, tries = np.full(count, rank + 1), np.full(count, 3)
    tiny = 1e-10 * np.maximum(np.abs(rhs).max(axis=1, initial=0), 1e-30)[:, None]
    active = np.arange(count)
    while True:
        wrong = np.where(free[active], x[active], slope[active]) < -tiny[active]
        open_ = wrong.any(axis=1)
        active, wrong = active[open_], wrong[open_]
        if len(active) == 0:
            return np.maximum(x, 0.0)
        number = wrong.sum(axis=1)
        gained = number < fewest[active]
        tries[active] = np.where(gained, 3, tries[active] - 1)
        fewest[active] = np.minimum(fewest[active], number)
        last = np.arange(rank) == (rank - 1 - wrong[:, ::-1].argmax(axis=1))[:, None]
        free[active] ^= np.where((tries[active] >= 0)[:, None], wrong, last)
        inside = free[active]
        a = lhs[active] * (inside[:, :, None] & inside[:, None, :])
        a[:, np.arange(rank), np.arange(rank)] += ~inside
        x[active] = np.linalg.solve(a, (rhs[active] * inside)[:, :, None])[:, :, 0]
        slope[active] = (lhs[active] @ x[active][:, :, None])[:, :, 0] - rhs[active]


def _whole(ids: np.ndarray, solved: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": ids, "features": list(solved), "n": None, "gram": None, "rhs": None})


def _partial(part: list) -> pd.DataFrame:
    id_, n, gram, rhs = part
    return pd.DataFrame({"id": [id_], "features": [None], "n": [n], "gram": [gram.ravel()], "rhs": [rhs]})


def _matrix(vectors: DataFrame, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and their vectors, for a table whose size was checked."""
    table = vectors.select("id", "features").toArrow()
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    features = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)
    return ids[order], features[order]


def _pack_numbered(movies):
    """As ``_pack``, with each movie's place among the sorted ids in ``movies`` instead of its id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _pack(batch.assign(other=np.searchsorted(movies.value, batch["other"]).astype(np.int32)) for batch in batches)

    return run


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows clustered by ``(id, shard)``, packed into one row per id or several of at most
    ``PACKED_ROWS``. The last of an id that is not split says how many rows it has in total."""
    last, seen = None, 0
    held: pd.DataFrame | None = None

    for batch in batches:
        if batch.empty:
            continue
        ids, shards = batch["id"].to_numpy(), batch["shard"].to_numpy()
        new = np.r_[True, (ids[1:] != ids[:-1]) | (shards[1:] != shards[:-1])]
        group_start = np.flatnonzero(new)[np.cumsum(new) - 1]
        cut = np.flatnonzero(new | ((np.arange(len(ids)) - group_start) % PACKED_ROWS == 0))
        ends = np.r_[cut[1:], len(ids)]
        others, ratings = batch["other"].to_numpy(), batch["r"].to_numpy(np.float64)
        out = pd.DataFrame(
            {
                "id": ids[cut], "others": [others[a:z] for a, z in zip(cut, ends)],
                "ratings": [ratings[a:z] for a, z in zip(cut, ends)],
            }
        )
        # Rows of the group so far, counted on from the batch before.
        goes_on = last == (ids[0], shards[0])
        counted = ends - group_start[cut] + np.where(group_start[cut] == 0, seen if goes_on else 0, 0)
        closes = np.r_[new[cut[1:]], False]
        split = batch["split"].to_numpy()[cut]
        out["total"] = np.where(closes & ~split, counted, 0)
        if held is not None:
            if not goes_on and not held_split:
                held["total"] = seen
            yield held
        if len(out) > 1:
            yield out.iloc[:-1]
        held, held_split = out.iloc[-1:].copy(), bool(split[-1])
        last, seen = (ids[-1], shards[-1]), int(counted[-1])
    if held is not None:
        if not held_split:
            held["total"] = seen
        yield held


def _clustered_rows(obs: Observations, solve_items: bool) -> DataFrame:
    src, dst = ("u", "i") if solve_items else ("i", "u")
    rows = obs.rows.select(
        F.col(dst).alias("id"), F.col(f"{dst}_shard").alias("shard"), F.col(f"{dst}_split").alias("split"),
        F.col(src).alias("other"), "r",
    )
    # The rows are small but their equations are not: a stated number keeps adaptive
    # execution from gathering them in a few tasks.
    tasks = int(obs.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "id", "shard").sortWithinPartitions("id", "shard")


def _packed_rows(obs: Observations, solve_items: bool) -> DataFrame:
    """The training rows as the half-sweeps of one side read them: ``id, others, ratings,
    total``, stored once."""
    side = "i" if solve_items else "u"
    if side not in obs.packed:
        packed = _clustered_rows(obs, solve_items).mapInPandas(_pack, "id long, others array<long>, ratings array<double>, total long")
        obs.packed[side] = save_table(packed, fresh_path(obs.rows.sparkSession, "factor-packed-rows"))
    return obs.packed[side]


def _solve_packed_rows(equations: Equations, known):
    """Solve the ids of packed rows with the other side's vectors, looked up in ``known``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_ids, vectors = known.value
        part = None  # id, rows, Q'Q and Q'r of an id whose rows are not all seen yet
        for batch in batches:
            if batch.empty:
                continue
            ids, totals = batch["id"].to_numpy(), batch["total"].to_numpy()
            counts = np.fromiter(map(len, batch["others"]), np.int64, len(batch))
            starts = np.cumsum(counts) - counts
            at = np.searchsorted(known_ids, np.concatenate(batch["others"].to_numpy()))
            ratings = np.concatenate(batch["ratings"].to_numpy())

            def vectors_of(rows: np.ndarray) -> np.ndarray:
                return vectors[at[rows]].astype(np.float64)

            whole = counts == totals
            if whole.any():
                yield _whole(ids[whole], equations.solve_rows(starts[whole], counts[whole], ratings, vectors_of))
            for i in np.flatnonzero(~whole):
                gram, rhs = equations.sums(starts[i], starts[i] + counts[i], ratings, vectors_of)
                if part is not None and part[0] != ids[i]:
                    yield _partial(part)
                    part = None
                part = [ids[i], counts[i], gram, rhs] if part is None else [ids[i], part[1] + counts[i], part[2] + gram, part[3] + rhs]
                if part[1] == totals[i]:
                    yield _whole(ids[i : i + 1], equations.solve(part[2][None], part[3][None], np.array([part[1]])))
                    part = None
        if part is not None:
            yield _partial(part)

    return run


def _solve_joined_rows(equations: Equations):
    """Solve ids from rows clustered by ``(id, shard)`` that carry the other side's vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, key = None, None

        def closed() -> pd.DataFrame:
            if key[2]:
                return _partial(part)
            return _whole(np.array([part[0]]), equations.solve(part[2][None], part[3][None], np.array([part[1]])))

        for batch in batches:
            if batch.empty:
                continue
            ids, shards, split = (batch[c].to_numpy() for c in ("id", "shard", "split"))
            q = np.stack(batch["features"].to_numpy())
            ratings = batch["r"].to_numpy(dtype=np.float64)
            starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (shards[1:] != shards[:-1])])
            counts = np.diff(np.r_[starts, len(ids)])

            def vectors_of(rows: np.ndarray) -> np.ndarray:
                return q[rows].astype(np.float64)

            # The first and the last group may go on in another batch.
            inner = ~split[starts]
            inner[[0, -1]] = False
            if inner.any():
                yield _whole(ids[starts[inner]], equations.solve_rows(starts[inner], counts[inner], ratings, vectors_of))
            for i in np.flatnonzero(~inner):
                at = starts[i]
                gram, rhs = equations.sums(at, at + counts[i], ratings, vectors_of)
                if key == (ids[at], shards[at], split[at]):
                    part = [ids[at], part[1] + counts[i], part[2] + gram, part[3] + rhs]
                    continue
                if part is not None:
                    yield closed()
                part, key = [ids[at], counts[i], gram, rhs], (ids[at], shards[at], split[at])
        if part is not None:
            yield closed()

    return run


def _solve_sums(equations: Equations):
    rank = equations.settings.rank

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.iloc[lo : lo + 256]
                cells = np.stack([np.array([c["v"] for c in row]) for row in part["cells"]])
                grams = cells[:, : rank * rank].reshape(-1, rank, rank)
                solved = equations.solve(grams, cells[:, rank * rank :], part["n"].to_numpy(dtype=np.float64))
                yield pd.DataFrame({"id": part["id"], "features": list(solved)})

    return run


def _merge_partial(partials: DataFrame, equations: Equations) -> DataFrame:
    """Solve ids from the partial sums of several tasks, added cell by cell."""
    cells = partials.select("id", F.posexplode(F.concat("gram", "rhs")).alias("cell", "v"))
    sums = cells.groupBy("id", "cell").agg(F.sum("v").alias("v"))
    counts = partials.groupBy("id").agg(F.sum("n").alias("n"))
    packed = sums.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("cell", "v"))).alias("cells"))
    return packed.join(counts, "id").mapInPandas(_solve_sums(equations), "id long, features array<float>")


def common_gram(vectors: DataFrame, rank: int) -> np.ndarray:
    """The sum of ``q q'`` over all ``vectors``, added up in the tasks."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            if len(batch):
                q = np.stack(batch["features"].to_numpy()).astype(np.float64)
                gram += q.T @ q
        yield pd.DataFrame({"cell": np.arange(rank * rank), "v": gram.ravel()})

    cells = vectors.select("features").mapInPandas(add_up, "cell int, v double")
    rows = cells.groupBy("cell").agg(F.sum("v").alias("v")).collect()  # rank * rank rows
    gram = np.zeros(rank * rank)
    for row in rows:
        gram[row.cell] = row.v
    return gram.reshape(rank, rank)


def _half_sweep(
    obs: Observations, vectors: DataFrame, solve_items: bool, settings: FactorSettings, broadcast_vectors: bool
) -> DataFrame:
    """Solve one side from the other side's ``vectors``.

    With ``broadcast_vectors`` (a size-checked table) each task looks them up for its packed
    rows. Otherwise rows and vectors meet in a shuffle join on (id, shard), each split id's
    vector repeated once per shard, and the joined rows are clustered afterwards."""
    spark = obs.rows.sparkSession
    equations = Equations(settings, common_gram(vectors, settings.rank) if settings.implicit else None)
    if broadcast_vectors:
        known = spark.sparkContext.broadcast(_matrix(vectors, settings.rank))
        solved = _packed_rows(obs, solve_items).mapInPandas(_solve_packed_rows(equations, known), _SOLVED)
    else:
        src, dst = ("u", "i") if solve_items else ("i", "u")
        src_split = obs.split_users if solve_items else obs.split_items
        repeated = vectors.join(src_split, "id", "left").select(
            F.col("id").alias(src),
            F.explode(F.sequence(F.lit(0), F.coalesce("shards", F.lit(1)) - 1)).alias(f"{src}_shard"),
            "features",
        )
        rows = obs.rows.select(
            F.col(dst).alias("id"), F.col(f"{dst}_shard").alias("shard"), F.col(f"{dst}_split").alias("split"),
            src, f"{src}_shard", "r",
        )
        clustered = rows.join(repeated, [src, f"{src}_shard"]).repartition("id", "shard")
        solved = (
            clustered.select("id", "shard", "split", "r", "features")
            .sortWithinPartitions("id", "shard")
            .mapInPandas(_solve_joined_rows(equations), _SOLVED)
        )
    return _stored_vectors(solved, equations, "movie" if solve_items else "user")


def _stored_vectors(solved: DataFrame, equations: Equations, side: str) -> DataFrame:
    """Store the solved ids, and solve those whose sums come from several tasks."""
    spark = solved.sparkSession
    # Counted while the vectors are written, so most half-sweeps need no job to look for partial sums.
    written = Observation()
    solved = solved.observe(written, F.count("gram").alias("partial"))
    stored = save_table(solved, fresh_path(spark, f"factor-{side}-vectors"))
    if written.get["partial"] == 0:
        return stored.select("id", "features")
    partial = stored.where(F.col("gram").isNotNull())
    whole = stored.where(F.col("gram").isNull()).select("id", "features")
    return save_table(
        whole.unionByName(_merge_partial(partial, equations)), fresh_path(spark, f"factor-{side}-vectors")
    )


def _rows_by_user(obs: Observations, movies: DataFrame) -> UserRows:
    """Store the rows packed by user. ``movies`` has the ids and row counts of a checked number of movies."""
    spark = obs.rows.sparkSession
    table = movies.toArrow().sort_by("id")
    ids = table["id"].to_numpy()
    in_parts = F.col("total") != F.size("others")
    written = Observation()
    packed = _clustered_rows(obs, False).mapInPandas(
        _pack_numbered(spark.sparkContext.broadcast(ids)), "id long, others array<int>, ratings array<double>, total long"
    ).observe(written, F.count(F.when(in_parts, 1)).alias("parts"))
    stored = save_table(packed, fresh_path(spark, "factor-user-rows"))
    parts = stored.where(in_parts) if written.get["parts"] else None
    return UserRows(ids, table["n"].to_numpy(), stored.where(~in_parts), parts)


def _carry_coefficients(equations: Equations, known):
    """Solve users and keep, beside their rows, the coefficients of their vectors, or the vector
    itself where a user has as many rows as it has components."""
    rank = equations.settings.rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ratings = batch["others"].flatten().to_numpy(), batch["ratings"].flatten().to_numpy()
            counts = batch["others"].value_lengths().to_numpy()
            starts, sizes = np.cumsum(counts) - counts, np.minimum(counts, rank)
            ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            state = np.empty(ends[-1], np.float32)

            def vectors_of(rows: np.ndarray) -> np.ndarray:
                return known.value[at[rows]].astype(np.float64)

            for n, users in equations.alike(counts):
                rows = starts[users][:, None] + np.arange(n)
                state[ends[users][:, None] + np.arange(n)] = equations.coefficients(vectors_of(rows), ratings[rows])
            many = np.flatnonzero(counts >= rank)
            if len(many):
                solved = equations.solve_rows(starts[many], counts[many], ratings, vectors_of)
                state[ends[many][:, None] + np.arange(rank)] = solved
            columns = [batch["id"], batch["others"], batch["ratings"], pa.ListArray.from_arrays(ends, state)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "others", "ratings", "state"])

    return run


def _carried_vectors(equations: Equations, known, frequent):
    """A function that gives the vectors of some users of a batch. Without ``known`` movie vectors, they
    are the start vectors; users without a state are looked up in ``frequent``."""

    def vectors_of(batch: pa.RecordBatch, users: np.ndarray) -> np.ndarray:
        if known is None:
            return start_matrix(batch["id"].to_numpy()[users], equations.settings)
        rank = equations.settings.rank
        others, state = batch["others"].flatten().to_numpy(), batch["state"].flatten().to_numpy()
        counts, sizes = (batch[c].value_lengths().to_numpy() for c in ("others", "state"))
        starts, state_starts = (np.cumsum(c)[users] - c[users] for c in (counts, sizes))
        counts, sizes = counts[users], sizes[users]
        vectors = np.empty((len(users), rank), np.float32)
        for n, at in equations.alike(np.where(sizes > 0, counts, rank)):
            span = np.arange(n)
            vectors[at] = equations.made_up(state[state_starts[at][:, None] + span], known.value[others[starts[at][:, None] + span]])
        whole = np.flatnonzero((sizes > 0) & (counts >= rank))
        vectors[whole] = state[state_starts[whole][:, None] + np.arange(rank)]
        absent = np.flatnonzero(sizes == 0)
        if len(absent):
            ids, table = frequent.value
            vectors[absent] = table[np.searchsorted(ids, batch["id"].to_numpy()[users[absent]])]
        return vectors

    return vectors_of


def _joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``READ_BYTES``, as each batch costs some time of its own."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= READ_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _held_cells(counts: np.ndarray, equations: Equations) -> np.ndarray:
    """Numbers that a task holds for each movie: its users' vectors where they are few, which take half
    the space, else its equations."""
    rank = equations.settings.rank
    return np.where(equations.from_rows(counts), counts * rank / 2, rank**2)


def _solve_movie_block(equations: Equations, vectors_of: Callable, counts_of, block_of, block: int):
    """Solve the movies of one block from the rows of all users. A movie with fewer rows than the rank
    keeps its users' vectors; the equations of the others are added up."""
    rank = equations.settings.rank

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.flatnonzero(block_of.value == block)
        few = equations.from_rows(counts_of.value[own])
        own = np.r_[own[few], own[~few]]
        few, counts = int(few.sum()), counts_of.value[own]
        place = np.full(len(block_of.value), -1, np.int32)
        place[own] = np.arange(len(own))
        starts = np.cumsum(counts[:few]) - counts[:few]
        free, size = starts.copy(), int(counts[:few].sum())
        kept, kept_ratings = np.empty((size, rank), np.float32), np.empty(size)
        grams, rhs = np.zeros((len(own) - few, rank, rank)), np.zeros((len(own) - few, rank))
        held: list[tuple] = []

        def add_held() -> None:
            at, ratings, user, vectors = (np.concatenate(column) for column in zip(*held))
            held.clear()
            order = np.argsort(at, kind="stable")
            at, ratings, user = at[order], ratings[order], user[order]
            edges = np.r_[np.flatnonzero(np.r_[True, at[1:] != at[:-1]]), len(at)]
            end = int(np.searchsorted(at, few))
            to = free[at[:end]] + np.arange(end) - np.searchsorted(at[:end], at[:end])
            kept[to], kept_ratings[to] = vectors[user[:end]], ratings[:end]
            np.add.at(free, at[:end], 1)
            edges = edges[edges >= end]
            for start, end in zip(edges[:-1], edges[1:]):
                movie, q = at[start] - few, vectors[user[start:end]].astype(np.float64)
                grams[movie] += q.T @ q
                rhs[movie] += ratings[start:end] @ q

        rows = users = 0
        for batch in _joined_batches(batches):
            at = place[batch["others"].flatten().to_numpy()]
            mine = np.flatnonzero(at >= 0)
            if len(mine) == 0:
                continue
            user = np.repeat(np.arange(batch.num_rows), batch["others"].value_lengths().to_numpy())[mine]
            new = np.r_[True, user[1:] != user[:-1]]
            vectors = vectors_of(batch, user[new])
            held.append((at[mine], batch["ratings"].flatten().to_numpy()[mine], users + np.cumsum(new) - 1, vectors))
            rows, users = rows + len(mine), users + len(vectors)
            if rows >= SUMMED_ROWS:
                add_held()
                rows = users = 0
        if held:
            add_held()
        if few:
            solved = equations.solve_rows(starts, counts[:few], kept_ratings, lambda at: kept[at].astype(np.float64))
            yield _vector_batch(pa.array(own[:few]), solved)
        step = max(1, SOLVED_CELLS // rank**2)
        for lo in range(0, len(grams), step):
            at = slice(few + lo, few + lo + step)
            yield _vector_batch(pa.array(own[at]), equations.solve(grams[lo : lo + step], rhs[lo : lo + step], counts[at]))

    return run


def _dealt(counts: np.ndarray, blocks: int) -> np.ndarray:
    """A block for each movie, so that all blocks have about equally much work: rows and equations."""
    block_of, load = np.empty(len(counts), np.int32), [(0.0, block) for block in range(blocks)]
    work = counts + counts.mean()
    for movie in np.argsort(-counts, kind="stable"):
        least, block = load[0]
        block_of[movie] = block
        heapq.heapreplace(load, (least + work[movie], block))
    return block_of


def _fit_few_movies(users: UserRows, settings: FactorSettings, with_users: bool) -> FactorModel:
    """Fit where the movies' vectors can be broadcast, however many users there are.

    Each task of a movie half-sweep reads all users' rows and coefficients and solves its own
    movies, so neither rows nor vectors are shuffled. The few users with more than ``PACKED_ROWS``
    rows keep their vectors in a table of their own, small enough to be broadcast.

    The implicit model is turned in each user half-sweep so that the movies' common sum is diagonal,
    which changes no dot product; the last users are turned back."""
    spark = users.single.sparkSession
    context = spark.sparkContext
    rank, none = settings.rank, F.array().cast("array<float>").alias("state")
    tasks = min(context.defaultParallelism, READING_TASKS)
    cells = int(_held_cells(users.counts, Equations(settings)).sum())
    blocks = max(1, min(len(users.movies), max(tasks, -(-cells // SUMMED_CELLS))))
    block_of, counts_of = context.broadcast(_dealt(users.counts, blocks)), context.broadcast(users.counts)
    columns = ["id", "others", "ratings"]

    def solve_from(items: DataFrame) -> tuple:
        matrix = _matrix(items, rank)[1]
        if settings.implicit:
            wide = matrix.astype(np.float64)
            axes, turn = np.linalg.eigh(wide.T @ wide)
            matrix = (wide @ turn).astype(np.float32)
            return Equations(settings, np.diag(axes), axes), matrix, turn
        return Equations(settings), matrix, None

    def frequent_users(equations: Equations, matrix: np.ndarray) -> DataFrame:
        known = context.broadcast((np.arange(len(matrix)), matrix))
        return _stored_vectors(users.parts.mapInPandas(_solve_packed_rows(equations, known), _SOLVED), equations, "user")

    def with_parts(single: DataFrame) -> DataFrame:
        return single if users.parts is None else single.unionByName(users.parts.select(*columns, none))

    single, vectors_of = users.single.select(*columns, none), _carried_vectors(Equations(settings), None, None)
    swept_movies, swept_users = ReplacedTable(spark, "factor-movie-vectors"), ReplacedTable(spark, "factor-user-rows")
    frequent = None
    if users.parts is not None:
        frequent = context.broadcast(_matrix(start_vectors(users.parts.select("id").distinct(), rank, settings.seed, settings.nonnegative), rank))
    for sweep in range(settings.max_iter):
        common = None
        if settings.implicit:
            common = _carried_gram(single, vectors_of, rank)
            if frequent is not None:
                wide = frequent.value[1].astype(np.float64)
                common += wide.T @ wide
        equations, carried = Equations(settings, common), with_parts(single)
        # The empty table keeps the union from gathering tables of one partition in one task.
        solved = spark.range(0).select("id", F.lit(None).cast("array<float>").alias("features"))
        for block in range(blocks):
            found = carried.coalesce(1).mapInArrow(
                _solve_movie_block(equations, vectors_of, counts_of, block_of, block), "id long, features array<float>"
            )
            solved = solved.unionByName(found)
        items = swept_movies.store(solved)
        equations, matrix, turn = solve_from(items)
        known = context.broadcast(matrix)
        if sweep == settings.max_iter - 1:
            break
        frequent = None if users.parts is None else context.broadcast(_matrix(frequent_users(equations, matrix), rank))
        single = swept_users.store(
            users.single.select(*columns).mapInArrow(
                _carry_coefficients(equations, known), "id long, others array<int>, ratings array<double>, state array<float>"
            )
        )
        vectors_of = _carried_vectors(equations, known, frequent)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, counts = batch["others"].flatten().to_numpy(), batch["others"].value_lengths().to_numpy()
            solved = equations.solve_rows(
                np.cumsum(counts) - counts, counts, batch["ratings"].flatten().to_numpy(),
                lambda rows: known.value[at[rows]].astype(np.float64),
            )
            yield _vector_batch(batch["id"], solved if turn is None else solved @ turn.T)

    movies = context.broadcast(users.movies)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(movies.value[batch["id"].to_numpy()])
            yield pa.RecordBatch.from_arrays([ids, batch["features"]], ["id", "features"])

    items = save_table(items.mapInArrow(name, "id long, features array<float>"), fresh_path(spark, "factor-movie-vectors"))
    swept_movies.remove()
    swept_users.remove()
    if not with_users:
        return FactorModel(None, items, rank)
    fitted = users.single.select(*columns).mapInArrow(solve, "id long, features array<float>")
    if users.parts is not None:
        frequent = frequent_users(equations, matrix)
        if turn is not None:
            back = F.udf(lambda v: [float(x) for x in turn @ np.array(v)], "array<float>")
            frequent = frequent.select("id", back("features").alias("features"))
        fitted = fitted.unionByName(frequent)
    return FactorModel(save_table(fitted, fresh_path(spark, "factor-user-vectors")), items, rank)


def _carried_gram(carried: DataFrame, vectors_of: Callable, rank: int) -> np.ndarray:
    """The sum of ``p p'`` over the users of ``carried``, each of which is one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _vector_batch(batch["id"], vectors_of(batch, np.arange(batch.num_rows)))

    return common_gram(carried.mapInArrow(run, "id long, features array<float>"), rank)


def fit_prepared(obs: Observations, settings: FactorSettings = DEFAULT_SETTINGS, with_users: bool = True) -> FactorModel:
    """Fit on prepared observations (shared by fits with other ranks or regularisation). Without
    ``with_users`` the model has no user vectors, and the last users are not solved."""
    spark = obs.rows.sparkSession
    if settings.max_iter < 1:
        raise ValueError("the factor model needs at least one sweep")

    vector_bytes = 16 + 4 * settings.rank
    if not obs.by_user:
        movies = save_table(obs.rows.groupBy(F.col("i").alias("id")).agg(F.count(F.lit(1)).alias("n")), fresh_path(spark, "factor-movie-ids"))
        if movies.count() * vector_bytes <= BROADCAST_VECTOR_BYTES:
            obs.by_user.append(_rows_by_user(obs, movies))
    if obs.by_user:
        return _fit_few_movies(obs.by_user[0], settings, with_users)

    obs = replace(obs, rows=save_table(obs.rows, fresh_path(spark, "factor-rows")))
    ids = save_table(obs.rows.select(F.col("u").alias("id")).distinct(), fresh_path(spark, "factor-user-ids"))
    users_fit = ids.count() * vector_bytes <= BROADCAST_VECTOR_BYTES
    # Ids are small but drawing their vectors is work, so they are spread over a stated number of tasks.
    ids = ids.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("id"))
    users = save_table(
        start_vectors(ids, settings.rank, settings.seed, settings.nonnegative),
        fresh_path(spark, "factor-user-vectors"),
    )
    items, items_fit = None, False
    for sweep in range(settings.max_iter):
        first = items is None
        items = _half_sweep(obs, users, True, settings, users_fit)
        if first:
            items_fit = items.count() * vector_bytes <= BROADCAST_VECTOR_BYTES
        if sweep == settings.max_iter - 1 and not with_users:
            return FactorModel(None, items, settings.rank)
        users = _half_sweep(obs, items, False, settings, items_fit)
    return FactorModel(users, items, settings.rank)


def fit_factors(train: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS, rating: str = RATING) -> FactorModel:
    """Fit the factor model on training rows (each row one observation; repeats count).

    ``rating`` may name a residual column to fit signed residuals instead of ratings.
    """
    return fit_prepared(prepare(train, rating, settings), settings)


def fit_movie_vectors(train: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The movie vectors that ``fit_factors`` gives, for callers that solve users by ``solve_users``."""
    return fit_prepared(prepare(train, settings=settings), settings, with_users=False).item_factors


def solve_users(
    ratings: DataFrame, item_factors: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Vectors ``id, features`` of the users in ``ratings``, solved anew against fitted movie
    vectors as in a user half-sweep. Ratings of movies without a vector do not count, and users
    with no others get no vector."""
    known = ratings.join(item_factors.select(F.col("id").alias(ITEM)), ITEM, "left_semi")
    fits = item_factors.count() * (16 + 4 * settings.rank) <= BROADCAST_VECTOR_BYTES
    return _half_sweep(prepare(known, settings=settings), item_factors, False, settings, fits)


def factor_table(model: FactorModel, train: DataFrame) -> DataFrame:
    """Every fitted vector: ``side`` ('user' or 'movie'), ``id``, ``n_train`` (its
    training row count) and ``features`` (float array)."""
    user_counts = train.groupBy(F.col(USER).alias("id")).agg(F.count(F.lit(1)).alias("n_train"))
    item_counts = train.groupBy(F.col(ITEM).alias("id")).agg(F.count(F.lit(1)).alias("n_train"))
    users = model.user_factors.join(user_counts, "id")
    items = model.item_factors.join(item_counts, "id")
    return users.select(F.lit("user").alias("side"), "id", "n_train", "features").unionByName(
        items.select(F.lit("movie").alias("side"), "id", "n_train", "features")
    )


def dot(left: str, right: str):
    """Dot product of two float vectors, as float."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).cast("float")


def score(model: FactorModel, pairs: DataFrame, output: str = "prediction") -> DataFrame:
    """Warm rows of ``pairs`` with the dot product of their user and movie vectors (float,
    unclipped), in the input's column order; rows with an unseen user or movie are
    dropped. The vector tables are one row per id, so the joins are many-to-one. Movie vectors
    under ``BROADCAST_VECTOR_BYTES`` are broadcast; else adaptive skew-join handling splits a hot
    movie's rows."""
    users = model.user_factors.select(F.col("id").alias(USER), F.col("features").alias("_user_vec"))
    items = model.item_factors.select(F.col("id").alias(ITEM), F.col("features").alias("_item_vec"))
    if model.item_factors.count() * (16 + 4 * model.rank) <= BROADCAST_VECTOR_BYTES:
        items = F.broadcast(items)
    scored = pairs.join(users, USER).join(items, ITEM)
    return scored.select(*pairs.columns, dot("_user_vec", "_item_vec").alias(output))


class _MovieScores:
    """The movies of one task, longest vectors first, to find users' best ``k`` among them.

    No score is above the product of both vectors' lengths, so a user is done as soon as the movies that are
    left are too short to reach the user's k-th best score so far.

    Scores in single precision find the movies that can be among the best, with a margin above their
    rounding error; only these are scored in double and rounded to ``kind``, as in ``dot``, so a score does
    not depend on the slicing."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, kind: type):
        length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        order = np.argsort(-length, kind="stable")
        self.ids, self.vectors, self.length = ids[order], vectors[order], length[order]
        self.rough = self.vectors.astype(np.float32, copy=False)
        self.by_id = np.argsort(self.ids)
        self.k, self.kind = k, kind

    def _places(self, seen: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Users and places of the movies in their lists ``seen``, in order of place."""
        lists = [np.zeros(0, np.int64) if ids is None else ids for ids in seen]
        users, ids = np.repeat(np.arange(len(lists)), [len(ids) for ids in lists]), np.concatenate(lists)
        at = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        users, at = users[self.ids[at] == ids], at[self.ids[at] == ids]
        order = np.argsort(at)
        return users[order], at[order]

    def _better(self, top: tuple, hits: list[tuple], vectors: np.ndarray) -> tuple:
        """The best of ``top`` and ``hits``: users, places and scores, by user from the best on."""
        users, at = (np.concatenate(column) for column in zip(*hits))
        exact, step = np.empty(len(users), self.kind), SCORES_PER_SLICE // vectors.shape[1] + 1
        for lo in range(0, len(users), step):
            span = slice(lo, lo + step)
            exact[span] = np.einsum("ij,ij->i", vectors[users[span]], self.vectors[at[span]].astype(np.float64))
        users, at, exact = (np.concatenate(column) for column in zip(top, (users, at, exact)))
        order = np.lexsort((self.ids[at], -exact, users))
        order = order[np.arange(len(order)) - np.searchsorted(users[order], users[order]) < self.k]
        return users[order], at[order], exact[order]

    def _top_of_slice(self, vectors: np.ndarray, seen: pd.Series) -> tuple:
        count, k = len(self.ids), self.k
        size, single = np.sqrt((vectors**2).sum(axis=1)), vectors.astype(np.float32)
        margin = 4e-7 * (vectors.shape[1] + 4) * self.length[0] * size
        least = np.full(len(vectors), np.finfo(np.float32).min)
        seen_by, seen_at = self._places(seen)
        top = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.kind))
        hits: list[tuple] = []
        held = lo = ranked = 0
        while lo < count:
            users = np.flatnonzero(size * self.length[lo] >= least)
            if len(users) == 0:
                break
            hi = min(count, lo + max(k, SCORES_PER_SLICE // len(users)))
            scores = single[users] @ self.rough[lo:hi].T
            row = np.full(len(vectors), -1)
            row[users] = np.arange(len(users))
            span = slice(*np.searchsorted(seen_at, (lo, hi)))
            rows, cols = row[seen_by[span]], seen_at[span] - lo
            scores[rows[rows >= 0], cols[rows >= 0]] = -np.inf
            if lo == 0 and hi >= k:
                kth = np.partition(scores, hi - k, axis=1)[:, hi - k]
                least = np.maximum(least, kth - margin).astype(np.float32)
            rows, cols = np.divmod(np.flatnonzero(scores >= least[users][:, None]), hi - lo)
            hits.append((users[rows], cols + lo))
            held, lo = held + len(rows), hi
            # Seldom enough to cost little, and before ties take much memory.
            if lo >= 3 * ranked or held >= SCORES_PER_SLICE:
                top, hits, held, ranked = self._better(top, hits, vectors), [], 0, lo
                last = np.flatnonzero(np.arange(len(top[0])) - np.searchsorted(top[0], top[0]) == k - 1)
                users = top[0][last]
                least[users] = np.maximum(least[users], top[2][last] - margin[users])
        return self._better(top, hits, vectors) if hits else top

    def top(self, users: pd.DataFrame) -> pd.DataFrame:
        """The best movies of ``users``, without those in ``seen``: by user from the best on."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.kind))]
        for lo in range(0, len(users) if len(self.ids) else 0, USERS_PER_SLICE):
            part = users.iloc[lo : lo + USERS_PER_SLICE]
            user, at, scores = self._top_of_slice(np.stack(part["features"].to_numpy()).astype(np.float64), part["seen"])
            found.append((part["id"].to_numpy()[user], self.ids[at], scores))
        user, movie, score_ = (np.concatenate(column) for column in zip(*found))
        return pd.DataFrame({USER: user, ITEM: movie, "score": score_})


def _block_top_k(k: int, kind: type):
    """Each user's top ``k`` movies of one block."""

    def run(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(movies["features"].to_numpy()) if len(movies) else np.zeros((0, 1))
        return _MovieScores(movies["id"].to_numpy(), vectors, k, kind).top(users)

    return run


def _recommend_few_movies(model: FactorModel, k: int, seen: DataFrame | None, element: str) -> DataFrame:
    spark = model.user_factors.sparkSession
    movies = spark.sparkContext.broadcast(_matrix(model.item_factors, model.rank))
    kind = np.float32 if element == "float" else np.float64
    # The vectors are small but scoring them is work, so they are spread over a stated number of tasks.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-model.user_factors.count() // USER_BLOCK))
    users = model.user_factors.select("id", "features").repartition(tasks, "id")
    if seen is None:
        users = users.withColumn("seen", F.lit(None).cast("array<long>"))
    else:
        pairs = seen.select(F.col(USER).cast("long").alias("id"), F.col(ITEM).cast("long").alias("movie")).repartition(tasks, "id")
        users = users.join(pairs.groupBy("id").agg(F.collect_set("movie").alias("seen")), "id", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _MovieScores(*movies.value, k, kind)
        for batch in batches:
            found = scores.top(batch)
            user = found[USER].to_numpy()
            new = np.flatnonzero(np.r_[True, user[1:] != user[:-1]]) if len(user) else np.zeros(0, np.int64)
            found.insert(1, "rank", np.arange(len(user)) - np.repeat(new, np.diff(np.r_[new, len(user)])) + 1)
            yield found

    return users.mapInPandas(run, f"{USER} long, rank int, {ITEM} long, score {element}")


def recommend(model: FactorModel, k: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """For every user with a vector, the ``k`` movies of highest score: ``userId, rank,
    movieId, score``, without the pairs ``userId, movieId`` in ``seen``. Equal scores order by
    the smaller movie id; users who have seen almost all movies get fewer.

    Movie vectors under ``BROADCAST_VECTOR_BYTES`` are broadcast, and each task lists its users' movies.
    Otherwise users and movies are dealt into blocks, and each block of users meets each block of
    movies in a task of its own, which keeps every user's top ``k``.
    A user's candidates are then ``k`` per movie block, ranked by a window. The full
    user x movie score matrix is never stored.
    Scores are floats, or doubles if the vectors are.
    """
    element = model.item_factors.schema["features"].dataType.elementType.typeName()
    if model.item_factors.count() * (16 + (4 if element == "float" else 8) * model.rank) <= BROADCAST_VECTOR_BYTES:
        return _recommend_few_movies(model, k, seen, element)
    user_blocks = max(1, -(-model.user_factors.count() // USER_BLOCK))
    item_blocks = max(1, -(-model.item_factors.count() // ITEM_BLOCK))

    def block(of: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(blocks))

    def dealt(vectors: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return vectors.select(
            "id", "features", block("id", blocks).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    users = dealt(model.user_factors, "user_block", user_blocks, "item_block", item_blocks)
    movies = dealt(model.item_factors, "item_block", item_blocks, "user_block", user_blocks)
    if seen is None:
        users = users.withColumn("seen", F.lit(None).cast("array<long>"))
    else:
        # A list holds at most the movies of one block.
        lists = seen.groupBy(F.col(USER).alias("id"), block(ITEM, item_blocks).alias("item_block")).agg(
            F.collect_set(F.col(ITEM).cast("long")).alias("seen")
        )
        users = users.join(lists, ["id", "item_block"], "left")
    single = model.user_factors.schema["features"].dataType.elementType.typeName() == "float"
    candidates = (
        users.groupBy("user_block", "item_block")
        .cogroup(movies.groupBy("user_block", "item_block"))
        .applyInPandas(
            _block_top_k(k, np.float32 if single else np.float64),
            f"{USER} long, {ITEM} long, score {'float' if single else 'double'}",
        )
    )
    order = Window.partitionBy(USER).orderBy(F.col("score").desc(), F.col(ITEM).asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(USER, "rank", ITEM, "score")


def with_means(model: FactorModel, means: MeanModel) -> FactorModel:
    """A model of residuals whose scores are ratings: its vectors take the training means up as
    two more components, so that a dot product is ``residual + user_mean + item_mean - mu``."""

    def longer(vectors: DataFrame, table: DataFrame, key: str, first: Column, second: Column) -> DataFrame:
        joined = vectors.join(table.withColumnRenamed(key, "id"), "id")
        return joined.select("id", F.concat(F.col("features").cast("array<double>"), F.array(first, second)).alias("features"))

    one = F.lit(1.0)
    return FactorModel(
        longer(model.user_factors, means.user_means, USER, F.col("user_mean") - means.mu_col, one),
        longer(model.item_factors, means.item_means, ITEM, one, F.col("item_mean")),
        model.rank + 2,
    )


def biased_predictions(
    train: DataFrame, test: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Warm test rows scored by ALS fitted on training interaction residuals, with the
    training means added back: ``userId, movieId, rating, user_mean, item_mean,
    prediction`` (the residual, float) and ``predicted_rating``."""
    means = MeanModel.fit(train)
    model = fit_factors(means.residuals(train), settings, rating="user_item_interaction")
    scored = score(model, test)
    return means.attach(scored).select(
        *TRIPLE,
        "user_mean",
        "item_mean",
        "prediction",
        means.restore(F.col("prediction").cast("double")).alias("predicted_rating"),
    )
