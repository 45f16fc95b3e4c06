"""Exact top-k search by inner product with one KD-tree per shard of the vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.workspace import fresh_path, save_table

#: Vectors in a shard's tree, and queries that travel together; both bound a task's memory.
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000
LEAF_ROWS = 256
#: Whole numbers and scores beyond this do not fit a 64-bit integer.
LARGEST = 2**63
#: Below every score: the kth score of a query that has not found k vectors.
NONE = -LARGEST

_TREE = "dims int, wide boolean, ids binary, body binary, nodes binary, low binary, high binary"


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component as whole numbers; null where the vector or a
    component is null, not finite or too large for a 64-bit integer."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float(LARGEST)))
    return F.when(fine, whole)


def _as_bytes(numbers: np.ndarray, wide: bool) -> bytes:
    return numbers.astype(np.int64 if wide else np.int32).tobytes()


def _from_bytes(body: bytes, dims: int, wide: bool) -> np.ndarray:
    return np.frombuffer(body, np.int64 if wide else np.int32).reshape(-1, dims)


@dataclass
class KDTree:
    """Median splits along the widest axis, with the tight bounding box of every node."""

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray  # first row, end, left child, right child
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> KDTree:
        nodes: list[list[int]] = []
        order, low, high = np.arange(len(ids)), [], []
        pending = [(0, len(ids), -1, 0)]
        while pending:
            start, end, parent, side = pending.pop()
            me, own = len(nodes), vectors[order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            nodes.append([start, end, -1, -1])
            if parent >= 0:
                nodes[parent][2 + side] = me
            width = high[-1].astype(np.float64) - low[-1]
            if end - start > LEAF_ROWS and width.max() > 0:
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(own[:, width.argmax()], half)]
                pending += [(start + half, end, me, 1), (start, start + half, me, 0)]
        return KDTree(ids[order], vectors[order], np.array(nodes, np.int32), np.array(low), np.array(high))

    def with_type(self, kind: type) -> KDTree:
        return KDTree(self.ids, self.vectors.astype(kind), self.nodes, self.low.astype(kind), self.high.astype(kind))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that any point of each node's box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, kth: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, -id)``, highest first, visiting nodes in the order of
        their bounds and stopping below the ``kth`` score known so far. The query's own row, the
        first with its id and vector, is left out."""
        best: list[tuple[int, int]] = []
        frontier, met_itself = [(-bounds[0], 0)], False
        while frontier and -frontier[0][0] >= kth:
            _, node = heapq.heappop(frontier)
            start, end, left, right = self.nodes[node]
            if left >= 0:
                heapq.heappush(frontier, (-bounds[left], left))
                heapq.heappush(frontier, (-bounds[right], right))
                continue
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= kth).tolist():
                found = (int(scores[i]), -int(self.ids[start + i]))
                if -found[1] == own_id and not met_itself and (self.vectors[start + i] == query).all():
                    met_itself = True
                    continue
                if not NONE < found[0] < LARGEST:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                kth = max(kth, best[0][0])
        return sorted(best, reverse=True)


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors with their number of dimensions and a block ``name`` of about ``rows`` vectors;
    rows with the same id share a block."""
    blocks = max(1, -(-vectors.count() // rows))
    return vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "dims", F.size("vector")
    )


def _arrays(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    body = np.stack(part["vector"].to_numpy()).astype(np.int64)
    return part["vec_id"].to_numpy(np.int64), body, bool(body.min() < -(2**31) or body.max() >= 2**31)


def _shard_trees(vectors: DataFrame) -> DataFrame:
    """One row per shard with its tree, built once and stored."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        ids, body, wide = _arrays(part)
        tree = KDTree.build(ids, body)
        row = {
            "shard": part["shard"].iloc[0], "dims": body.shape[1], "wide": wide, "ids": tree.ids.tobytes(),
            "body": _as_bytes(tree.vectors, wide), "nodes": tree.nodes.tobytes(),
            "low": _as_bytes(tree.low, wide), "high": _as_bytes(tree.high, wide),
        }
        return pd.DataFrame([row])

    trees = _blocks(vectors, SHARD_ROWS, "shard").groupBy("shard", "dims").applyInPandas(build, f"shard int, {_TREE}")
    return save_table(trees, fresh_path(vectors.sparkSession, "kd_trees"))


def _query_blocks(queries: DataFrame) -> DataFrame:
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        ids, body, wide = _arrays(part)
        row = {
            "block": part["block"].iloc[0], "dims": body.shape[1], "query_wide": wide,
            "query_ids": ids.tobytes(), "query_body": _as_bytes(body, wide),
        }
        return pd.DataFrame([row])

    return _blocks(queries, QUERY_ROWS, "block").groupBy("block", "dims").applyInPandas(
        pack, "block int, dims int, query_wide boolean, query_ids binary, query_body binary"
    )


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, exactly.

    Both tables have ``vec_id`` and ``vector`` (an array of whole numbers). Returns
    ``(query_id, rank, vec_id, score)``; equal scores rank by smaller id. The vectors are
    dealt by a hash of their id into shards, each with a KD-tree that is built once; blocks of
    queries visit every shard. A query first searches its home shard, and the kth score found
    there goes with it to all others, where it prunes the boxes from the start.

    Every row is a candidate, repeated ids and repeated rows included, but for the query's own
    row and vectors with another number of dimensions. Queries that share an id count as one, with the
    smallest vector. Null ids and null or empty vectors take no part, nor do scores beyond 64
    bits. Queries without candidates, and empty tables, give no rows. Other columns are left out.
    """

    def usable(table: DataFrame) -> DataFrame:
        fine = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
        return table.where(fine).select("vec_id", "vector")

    shards = _shard_trees(usable(vectors))
    blocks = _query_blocks(usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    homes = blocks.join(shards.groupBy("dims").agg(F.sort_array(F.collect_set("shard")).alias("shards")), "dims")
    home = F.element_at("shards", (F.pmod("block", F.size("shards")) + 1).cast("int"))
    first = homes.withColumn("shard", home).join(shards, ["dims", "shard"])
    shape = "query_id long, vec_id long, score long"
    block = ["dims", "query_wide", "query_ids", "query_body"]

    def at_home(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.query_ids, np.int64)
                found = _search(row, k, np.full(len(ids), NONE, np.int64))
                score = found.groupby("query_id")["score"].agg(["size", "min"])
                full = score.loc[score["size"] == k, "min"]
                kth = full.reindex(ids, fill_value=NONE).to_numpy(np.int64)
                kept = {name: [getattr(row, name)] for name in [*block, "shards"]}
                yield pd.DataFrame(kept | {"home": [row.shard], "kth": [kth.tobytes()], "found": [found.to_dict("records")]})

    started = first.mapInPandas(
        at_home,
        "dims int, query_wide boolean, query_ids binary, query_body binary, shards array<int>, home int, kth binary, "
        "found array<struct<query_id:long,vec_id:long,score:long>>",
    )
    started = save_table(started, fresh_path(vectors.sparkSession, "kd_search"))

    def elsewhere(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _search(row, k, np.frombuffer(row.kth, np.int64))

    visits = started.select(*block, "home", "kth", F.explode("shards").alias("shard")).where("shard != home")
    # A block is repeated for every shard, which size estimates do not see: without the hint the
    # repeated blocks may be broadcast.
    rest = visits.hint("merge").join(shards, ["dims", "shard"]).mapInPandas(elsewhere, shape)
    found = started.select(F.inline("found")).unionByName(rest)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(row, k: int, kth: np.ndarray) -> pd.DataFrame:
    """Search one block of queries in one shard."""
    query_ids = np.frombuffer(row.query_ids, np.int64)
    queries = _from_bytes(row.query_body, row.dims, row.query_wide)
    tree = KDTree(
        np.frombuffer(row.ids, np.int64), _from_bytes(row.body, row.dims, row.wide),
        np.frombuffer(row.nodes, np.int32).reshape(-1, 4),
        _from_bytes(row.low, row.dims, row.wide), _from_bytes(row.high, row.dims, row.wide),
    )
    # Sums of products below 2^53 are exact as doubles, which multiply fastest; the largest
    # need integers of any size.
    most = row.dims * max(-float(tree.low.min()), float(tree.high.max()), 1.0) * max(
        -float(queries.min()), float(queries.max()), 1.0
    )
    kind = np.float64 if most < 2**53 else np.int64 if most < 2**62 else object
    tree, queries = tree.with_type(kind), queries.astype(kind)
    bounds = tree.bounds(queries)
    rows = [
        (int(q), -vec, score)
        for i, q in enumerate(query_ids)
        for score, vec in tree.search(int(q), queries[i], bounds[i], k, int(kth[i]))
    ]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")
