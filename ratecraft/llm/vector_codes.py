"""Compression of vectors into short codes: product quantisation with equal-average search.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest
entry of its position's codebook. The nearest entry is found without looking at all of them:
entries are sorted by the sum of their components, and the search goes outward from the
part's own sum. Two points whose sums differ by ``g`` are at least ``g * g / dimensions``
apart (squared), so the search stops once that exceeds the best distance found.

All arithmetic is in whole numbers, so results depend on neither partitioning nor order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors whose distances are computed at once in a task.
STEP_ROWS = 2_000


@dataclass(frozen=True)
class CodebookSettings:
    """``scale`` turns components into whole numbers; ``entries`` is at most 256, so that a
    part's code is one byte."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


class Codebooks:
    """One codebook per part position, as an array ``(part, entry, component)``."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries.sum(axis=2), axis=1, kind="stable")
        self.sums = np.take_along_axis(entries.sum(axis=2), self.order, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (the lower number on ties) and its squared distance for each part of
        ``parts``, an array ``(vector, part, component)``."""
        rows, places, width = parts.shape
        count = self.entries.shape[1]
        x, sums = parts.reshape(-1, width), parts.sum(axis=2)
        place = np.tile(np.arange(places), rows)
        above = np.stack([np.searchsorted(self.sums[p], sums[:, p]) for p in range(places)], axis=1).ravel()
        below, sums = above - 1, sums.ravel()
        best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), count)
        far = 1 << 40  # stands for the gap beyond the first and the last entry
        active = np.arange(len(x))
        while len(active):
            p, lo, hi = place[active], below[active], above[active]
            gap_lo = np.where(lo >= 0, sums[active] - self.sums[p, np.maximum(lo, 0)], far)
            gap_hi = np.where(hi < count, self.sums[p, np.minimum(hi, count - 1)] - sums[active], far)
            gap, down = np.minimum(gap_lo, gap_hi), gap_lo <= gap_hi
            # gap^2 / width <= best in whole numbers: an equal distance may still belong to an
            # entry with a lower number.
            near = (gap < far) & ((gap * gap - 1) // width < best[active])
            active, p, down = active[near], p[near], down[near]
            entry = self.order[p, np.where(down, below[active], above[active])]
            below[active] -= down
            above[active] += ~down
            distance = ((x[active] - self.entries[p, entry]) ** 2).sum(axis=1)
            better = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
            best[active[better]], found[active[better]] = distance[better], entry[better]
        return found.reshape(rows, places), best.reshape(rows, places)


def is_finite(vector: Column) -> Column:
    """Whether there is a vector and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def _fits(vector: Column, length: int, settings: CodebookSettings) -> Column:
    """Finite vectors of ``length`` components whose squared distances fit a 64-bit integer."""
    largest = (1 << 30) / max(length / settings.parts, length**0.5, 1) / settings.scale
    return is_finite(vector) & (F.size(vector) == length) & F.forall(vector, lambda x: F.abs(x) < largest)


def _whole_parts(vectors: pd.Series, settings: CodebookSettings) -> Iterator[np.ndarray]:
    """Arrays ``(vector, part, component)`` of whole numbers, some rows at a time."""
    for start in range(0, len(vectors), STEP_ROWS):
        rows = np.stack(vectors.iloc[start : start + STEP_ROWS].to_numpy()).astype(np.float64)
        yield np.floor(rows * settings.scale).astype(np.int64).reshape(len(rows), settings.parts, -1)


def fit_codebooks(
    vectors: DataFrame, settings: CodebookSettings = CodebookSettings(), vector: str = "embedding", key: str = "vec_id"
) -> Codebooks:
    """Codebooks fitted to all vectors of the table.

    They start as the parts of the vectors with the smallest keys (fewer, if the table has
    fewer). In each round every part joins its nearest entry, which then moves to the mean of
    its parts, rounded down; an entry without parts stays. Repeated rows count each time; rows
    with the same key start in the order of their vectors, rows without a key last.

    Vectors that are null, hold null or non-finite components, have another length than the one with
    the smallest key, or are so large that a squared distance leaves 64 bits take no part. A
    length that cannot be cut into ``parts`` is an error. An empty table gives empty codebooks.
    The driver only sees the codebooks: at most 256 vectors.
    """
    table = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    order = [F.col("key").asc_nulls_last(), F.col("vector")]
    first = table.where(is_finite(F.col("vector")) & (F.size("vector") > 0)).orderBy(*order).select("vector").first()
    if first is None:
        return Codebooks(np.zeros((settings.parts, 0, 0), np.int64))
    length = len(first.vector)
    if length % settings.parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {settings.parts} equal parts")
    table = table.where(_fits(F.col("vector"), length, settings))
    start = table.orderBy(*order).limit(settings.entries).select("vector").toPandas()["vector"]
    if start.empty:
        return Codebooks(np.zeros((settings.parts, 0, length // settings.parts), np.int64))
    entries = np.concatenate(list(_whole_parts(start, settings))).transpose(1, 0, 2)
    for _ in range(settings.rounds):
        entries = _moved(table.select("vector"), Codebooks(entries), settings)
    return Codebooks(entries)


def _moved(table: DataFrame, books: Codebooks, settings: CodebookSettings) -> np.ndarray:
    """The codebooks after every entry moved to the mean of its parts."""
    places, count, width = books.entries.shape
    shared = table.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(places * count, np.int64), np.zeros((places * count, width), np.int64)
        for batch in batches:
            for parts in _whole_parts(batch["vector"], settings):
                cell = (shared.value.nearest(parts)[0] + np.arange(places) * count).ravel()
                n += np.bincount(cell, minlength=len(n))
                np.add.at(total, cell, parts.reshape(-1, width))
        used = np.flatnonzero(n)
        if len(used):
            yield pd.DataFrame({"cell": used, "n": n[used], "total": list(total[used])})

    partial = table.mapInPandas(add_up, "cell long, n long, total array<long>")
    sums = [F.sum(F.col("total")[i]) for i in range(width)]
    entries = books.entries.copy()
    for row in partial.groupBy("cell").agg(F.sum("n").alias("n"), F.array(*sums).alias("total")).collect():
        entries[row.cell // count, row.cell % count] = np.array(row.total) // row.n
    return entries


def encode_vectors(
    vectors: DataFrame,
    books: Codebooks,
    settings: CodebookSettings = CodebookSettings(),
    vector: str = "embedding",
    column: str = "compressed",
) -> DataFrame:
    """``vectors`` with a struct ``column`` of ``code`` (two hex digits per part, in order)
    and ``error`` (the squared distance between the vector and what the code stands for).

    Both are null where the vector can take no part (see :func:`fit_codebooks`). All rows and
    columns stay; a column already named ``column`` is replaced.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    length, some = books.entries.shape[0] * books.entries.shape[2], books.entries.shape[1] > 0

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame({"code": None, "error": pd.array([None] * len(batch), "Int64")}, index=range(len(batch)))
            at = np.flatnonzero(batch.notna().to_numpy())
            codes, errors = [], []
            for parts in _whole_parts(batch.iloc[at], settings):
                found, distance = shared.value.nearest(parts)
                codes += [row.tobytes().hex() for row in found.astype(np.uint8)]
                errors.append(distance.sum(axis=1))
            if codes:
                out["code"] = pd.Series(codes, index=at, dtype=object)
                out["error"] = pd.Series(np.concatenate(errors), index=at, dtype="Int64")
            yield out

    usable = F.when(F.lit(some) & _fits(F.col(vector), length, settings), F.col(vector))
    return vectors.withColumn(column, encode(usable))
