"""Removal of passages that occur elsewhere in the corpus, byte by byte.

Every stretch of ``LENGTH`` bytes that also starts anywhere else is removed. A stretch is
dealt by the smallest hash of its ``GRAM``-byte pieces (its anchor), so equal stretches meet in
one group wherever they stand, and consecutive stretches mostly travel together. Suffix
arrays over the groups find the equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.suffix_grouping import suffix_array
from ratecraft.llm.words import mix, text_slices, unused_name
from ratecraft.workspace import fresh_path, save_table

LENGTH = 400
GRAM = 32
#: Stretches scanned at a time; keeps the arrays of a step in the processor's cache.
STEP = 1 << 15
#: Characters of texts whose regions are handed on at a time.
SLICE_CHARS = 1 << 21
#: Bytes of the digests that identify texts and regions.
KEY_BYTES = 12
#: Bytes that one symbol of the suffix array stands for, and symbols that lie whole in any
#: stretch wherever it starts.
BLOCK = 8
WHOLE = LENGTH // BLOCK - 1
#: Symbols sorted at a time, if no group is larger.
BATCH = 10_000
#: Anchors with more different surroundings are split by longer common content.
HOT = 4_000
PIECE = 46

_POWER = np.cumprod(np.r_[np.uint64(1), np.full(STEP + LENGTH, 0x9E3779B97F4A7C15, np.uint64)])
_INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(STEP + LENGTH, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)])
_PLACE = np.uint64((1 << 17) - 1)


def regions(raw: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of stretches with the same anchor: the anchor's hash, the first stretch, the
    bytes that the run covers, and the anchor's place in them."""
    window = LENGTH - GRAM + 1
    for base in range(0, len(raw) - LENGTH + 1, STEP):
        part = raw[base : base + STEP + LENGTH - 1].astype(np.uint64) + np.uint64(1)
        total = np.r_[np.uint64(0), np.cumsum(part * _POWER[: len(part)])]
        grams = mix((total[GRAM:] - total[:-GRAM]) * _INVERSE[: len(part) - GRAM + 1])
        keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        rows = np.full(-(-len(keyed) // window) * window, np.iinfo(np.uint64).max)
        rows[: len(keyed)] = keyed
        rows = rows.reshape(-1, window)  # smallest of each window from two running minima
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(keyed) - window + 1
        anchor = (np.minimum(behind[:count], ahead[window - 1 : window - 1 + count]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        for a, z in zip(first.tolist(), [*first[1:].tolist(), count]):
            yield int(grams[anchor[a]].view(np.int64)), base + a, z - a + LENGTH - 1, int(anchor[a]) - a


def text_key() -> Column:
    """Identifies a text; empty for a null one. It is never null, so joins need no extra
    filter that would compute the digest again."""
    return F.coalesce(F.substring(F.unhex(F.md5("text")), 1, KEY_BYTES), F.lit(b""))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def describe_texts(documents: DataFrame) -> DataFrame:
    """``(node, texts, regions)`` for each distinct text that is long enough."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, z in text_slices(batch["text"].tolist(), SLICE_CHARS):
                yield describe_some(batch.iloc[a:z])

    def describe_some(batch: pd.DataFrame) -> pd.DataFrame:
        columns: dict[str, list] = {name: [] for name in ("anchor", "content", "start", "length", "offset")}
        for text in batch["text"]:
            data = _bytes(text)
            anchor, start, length, offset = np.array(list(regions(np.frombuffer(data, np.uint8)))).T
            columns["anchor"].append(anchor)
            columns["content"].append([md5(data[s : s + n]).digest()[:KEY_BYTES] for s, n in zip(start.tolist(), length.tolist())])
            columns["start"].append(start)
            columns["length"].append(length.astype(np.int32))
            columns["offset"].append(offset.astype(np.int32))
        return pd.DataFrame({"node": batch["node"].to_numpy(), **columns})

    texts = documents.select(text_key().alias("node"), "text").where(F.octet_length("text") >= LENGTH)
    shape = "anchor array<long>, content array<binary>, start array<long>, length array<int>, offset array<int>"
    described = texts.mapInPandas(describe, f"node binary, {shape}")
    zipped = F.arrays_zip("anchor", "content", "start", "length", "offset")
    return described.groupBy("node").agg(F.count("*").alias("texts"), F.first(zipped).alias("regions"))


def cut_regions(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` regions, dealt by anchor.

    The regions of a hot anchor are cut into pieces of ``PIECE`` stretches and dealt by the
    bytes that all stretches of a piece have in common.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "node", "start", "offset", "single", "body"]
        for batch in batches:
            rows, size = [], 0
            for node, text, regions_ in zip(batch["node"], batch["text"], batch["wanted"]):
                if size > SLICE_CHARS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
                size += len(text)
                data = _bytes(text)
                for r in regions_:
                    start, length, offset = r["start"], r["length"], r["offset"]
                    if not r["hot"]:
                        rows.append((r["anchor"], node, start, offset % BLOCK, r["single"], data[start : start + length]))
                        continue
                    last = length - LENGTH  # offset - s is the anchor's distance from stretch s
                    for piece in range((offset - last) // PIECE, offset // PIECE + 1):
                        a, z = max(0, offset - piece * PIECE - PIECE + 1), min(last, offset - piece * PIECE)
                        core = start + offset - piece * PIECE
                        common = data[core : core + LENGTH - PIECE + 1]
                        key = int.from_bytes(md5(b"%d %d " % (r["anchor"], piece) + common).digest()[:8], "little", signed=True)
                        rows.append((key, node, start + a, (offset - a) % BLOCK, r["single"], data[start + a : start + z + LENGTH]))
            yield pd.DataFrame(rows, columns=names)

    texts = documents.select(text_key().alias("node"), "text").where(F.octet_length("text") >= LENGTH)
    joined = texts.join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"), F.first("wanted").alias("wanted"))
    return joined.mapInPandas(cut, "anchor long, node binary, start long, offset int, single boolean, body binary")


def repeated_stretches(bodies: list[bytes], offsets: list[int]) -> list[np.ndarray]:
    """For each region, the stretches in it that also stand at another place in ``bodies``.

    ``offsets`` are the places (below ``BLOCK``) where the regions' common blocks begin.
    Blocks are the symbols of one suffix array. Neighbours in it with ``WHOLE`` equal blocks
    form classes; stretches around members of a class are equal if the few bytes before and
    after these blocks are, which fit in one number.
    """
    sizes = [(len(b) - o) // BLOCK for b, o in zip(bodies, offsets)]
    text = np.concatenate([np.r_[np.frombuffer(b, "<u8", n, o), np.uint64(0)] for b, o, n in zip(bodies, offsets, sizes)])
    region = np.repeat(np.arange(len(bodies)), np.array(sizes) + 1)
    block = np.arange(len(text)) - np.repeat(np.cumsum([0] + [n + 1 for n in sizes[:-1]]), np.array(sizes) + 1)
    order = np.array(suffix_array(np.unique(text, return_inverse=True)[1]))
    order = order[block[order] + WHOLE <= np.array(sizes)[region[order]]]
    same = np.ones(max(0, len(order) - 1), bool)
    for k in range(WHOLE):
        same &= text[order[1:] + k] == text[order[:-1] + k]
    of_class = np.cumsum(np.r_[0, ~same][: len(order)])
    paired = (np.r_[False, same] | np.r_[same, False])[: len(order)]
    order, of_class = order[paired], of_class[paired]
    found: list[list[np.ndarray]] = [[] for _ in bodies]
    if len(order):
        padded = b"".join(bytes(BLOCK) + b + bytes(BLOCK) for b in bodies)
        lengths = np.array([len(b) for b in bodies])
        base = np.cumsum(np.r_[0, lengths[:-1] + 2 * BLOCK]) + BLOCK
        at = block[order] * BLOCK + np.array(offsets)[region[order]]  # in its region
        eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, np.uint8), BLOCK)
        before = np.ascontiguousarray(eight[base[region[order]] + at - BLOCK]).view(">u8").ravel().astype(np.uint64)
        after = np.ascontiguousarray(eight[base[region[order]] + at + WHOLE * BLOCK]).view(">u8").ravel().astype(np.uint64)
        for t in range(BLOCK):  # stretches that begin t bytes before the block
            low = np.uint64((1 << (8 * t)) - 1)
            inside = np.flatnonzero((at >= t) & (at - t + LENGTH <= lengths[region[order]]))
            edge = (before[inside] & low) | (after[inside] & ~low)
            rank = np.lexsort((edge, of_class[inside]))
            equal = (np.diff(edge[rank]) == 0) & (np.diff(of_class[inside][rank]) == 0)
            hit = inside[rank[np.r_[False, equal] | np.r_[equal, False]]] if len(rank) > 1 else inside[:0]
            owner = region[order[hit]]
            by_owner = np.argsort(owner, kind="stable")
            edges = np.flatnonzero(np.diff(owner[by_owner], prepend=-1))
            for i, starts in zip(owner[by_owner][edges], np.split((at[hit] - t)[by_owner], edges[1:])):
                found[i].append(starts)
    return [np.sort(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def _covered(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """Merged byte ranges of stretches at the sorted ``starts``."""
    gap = np.flatnonzero(np.diff(starts) > length)
    first, last = np.r_[starts[:1], starts[gap + 1]], np.r_[starts[gap], starts[-1:]]
    return [(int(a), int(z) + length) for a, z in zip(first, last)]


def search_groups(cut: DataFrame) -> DataFrame:
    """``(node, start, end)``: repeated bytes in regions that occur once."""
    def solve(rows: list[tuple]) -> pd.DataFrame:
        found = repeated_stretches([r[4] for r in rows], [r[2] for r in rows]) if len(rows) > 1 else []
        out = [
            (node, start + a, start + z)
            for (node, start, _, single, _), starts in zip(rows, found)
            if single and len(starts)
            for a, z in _covered(starts)
        ]
        return pd.DataFrame(out, columns=["node", "start", "end"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready: list[tuple] = []  # whole groups
        group: list[tuple] = []
        current, size = None, 0
        for batch in batches:
            for anchor, *row in batch.itertuples(index=False):
                if anchor != current:
                    if len(group) > 1:
                        ready += group
                        size += sum(len(r[4]) for r in group) // BLOCK
                        if size > BATCH:
                            yield solve(ready)
                            ready, size = [], 0
                    group, current = [], anchor
                group.append(tuple(row))
        yield solve(ready + (group if len(group) > 1 else []))

    columns = ["anchor", "node", "start", "offset", "single", "body"]
    dealt = cut.select(*columns).repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInPandas(search, "node binary, start long, end long")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``(node, texts, ranges)`` for each distinct text of at least ``LENGTH`` bytes.

    ``ranges`` are the byte ranges that repeat. A text that occurs more than once is one range.
    """
    def stored(df: DataFrame) -> DataFrame:
        return save_table(df, fresh_path(documents.sparkSession, "repeated_passages"))

    texts = stored(describe_texts(documents))
    parts = texts.select("node", "texts", F.inline("regions"))
    place = F.struct("node", "start", "length", "offset")
    contents = stored(parts.groupBy("anchor", "content").agg(F.sum("texts").alias("times"), F.min(place).alias("place")))
    # Regions that occur more than once are removed whole; only the others need a search.
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("times").alias("fewest"))
    anchors = anchors.where("contents > 1 AND fewest = 1")
    wanted = (
        contents.join(anchors, "anchor")
        .select("place.*", "anchor", (F.col("times") == 1).alias("single"), (F.col("contents") > HOT).alias("hot"))
        .groupBy("node")
        .agg(F.collect_list(F.struct("anchor", "start", "length", "offset", "single", "hot")).alias("wanted"))
    )
    partly = search_groups(cut_regions(documents, wanted))
    wholly = parts.where("texts = 1").join(contents.where("times > 1").select("content"), "content")
    ranges = partly.union(wholly.select("node", "start", (F.col("start") + F.col("length")).alias("end")))
    found = ranges.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end")))
    return stored(
        texts.select("node", "texts").join(found, "node", "left")
        .select("node", F.when(F.col("texts") > 1, whole).otherwise(F.col("ranges")).alias("ranges"))
        .where("ranges is not null")
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is each byte of ``text`` (as UTF-8) that lies in a stretch of ``LENGTH`` bytes that
    also starts elsewhere, in this or another text; all is judged on the input.
    ``kept_bytes`` is what remains, joined; a cut can fall inside a character. ``n_spans``
    counts the removed runs. Null texts count as empty and texts shorter than ``LENGTH`` keep
    all. Repeated rows repeat each other's text, so long ones lose all of it. All rows and
    other columns stay.
    """
    columns = [c for c in documents.columns if c not in ("kept_bytes", "n_bytes", "n_removed", "n_spans")]

    @F.pandas_udf("kept_bytes binary, n_bytes long, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            rows = []
            for text, found in zip(texts, ranges):
                data, kept, pos, spans = _bytes(text), [], 0, 0
                for r in found if found is not None else ():
                    if r["start"] > pos or not spans:
                        kept.append(data[pos : r["start"]])
                        spans += 1
                    pos = max(pos, min(len(data), r["end"]))
                kept = b"".join(kept) + data[pos:]
                rows.append((kept, len(data), len(data) - len(kept), spans))
            yield pd.DataFrame(rows, columns=["kept_bytes", "n_bytes", "n_removed", "n_spans"])

    key, node, ranges, result = (unused_name(columns, name) for name in ("_key", "_node", "_ranges", "_result"))
    found = repeated_ranges(documents).select(F.col("node").alias(node), F.col("ranges").alias(ranges))
    joined = documents.select(*columns).withColumn(key, text_key()).join(found, F.col(key) == F.col(node), "left")
    return joined.withColumn(result, remove("text", ranges)).select(*columns, f"{result}.*")
