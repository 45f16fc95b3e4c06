"""How the sources of each language differ in the words they use.

Two passes over the texts. The first counts in how many documents of its language each term
occurs, exactly, and keeps the frequent ones. These get minimal perfect hashes: each term of a
shard has a slot of its own, and no slot is empty. The second pass counts every occurrence in
an array of slots per source; a term stored at its slot tells kept terms from all others.

Shares of a term are whole billionths, and all arithmetic is exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.words import mix
from ratecraft.workspace import fresh_path, save_table

#: Terms in a shard of the perfect hash, on average.
SHARD_TERMS = 4096
#: Kept terms are broadcast up to this many bytes, else they meet the counts in a join.
BROADCAST_BYTES = 64 * 1024 * 1024
#: Distinct terms that a task gathers before it hands their counts on, and slots it counts in.
GATHERED_TERMS = 500_000
GATHERED_SLOTS = 8_000_000
#: Cells (sources by terms) of a block in which sources are compared.
BLOCK_CELLS = 1_000_000

#: Upper-case ASCII letters become lower-case; all that is no letter, up to code 127, a space.
_FOLD = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> list[bytes]:
    """The runs of letters and non-ASCII characters in ``text``, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _hashes(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each term; the first is Spark's ``xxhash64``."""
    first = np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in found), np.uint64, len(found))
    return first, np.fromiter((xxhash.xxh64_intdigest(t, 43) for t in found), np.uint64, len(found))


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash of one shard's terms: ``shift`` moves each bucket of terms to
    free slots, and ``stored`` holds the term of every slot."""

    shift: np.ndarray
    stored: list[bytes]

    @staticmethod
    def build(found: list[bytes]) -> PerfectHash:
        """Places the largest buckets first, each with the first shift that meets no other."""
        n = len(found)
        first, second = _hashes(found)
        shift = np.zeros(n // 4 + 1, np.uint64)
        bucket = (mix(first) % np.uint64(len(shift))).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[by_bucket], np.arange(len(shift) + 1))
        free, stored = np.ones(n, bool), [b""] * n
        for b in np.argsort(-np.diff(starts), kind="stable"):
            members = by_bucket[starts[b] : starts[b + 1]]
            if len(members) == 0:
                break
            tried, width = 0, 64
            while True:
                shifts = np.arange(tried, tried + width, dtype=np.uint64)
                slots = mix(second[members][None, :] + shifts[:, None] * _STEP) % np.uint64(n)
                fits = free[slots].all(axis=1) & (np.diff(np.sort(slots, axis=1), axis=1) != 0).all(axis=1)
                if fits.any():
                    break
                tried, width = tried + width, min(2 * width, 8192)
            at = int(fits.argmax())
            shift[b] = shifts[at]
            free[slots[at]] = False
            for member, slot in zip(members, slots[at]):
                stored[int(slot)] = found[member]
        return PerfectHash(shift, stored)


class TermSlots:
    """The perfect hashes of one language, laid end to end."""

    def __init__(self, shards: dict[int, PerfectHash], n_shards: int):
        sizes = np.zeros(n_shards, np.int64)
        buckets = np.zeros(n_shards, np.int64)
        for i, shard in shards.items():
            sizes[i], buckets[i] = len(shard.stored), len(shard.shift)
        self.sizes, self.buckets = sizes, buckets
        self.first_slot, self.first_bucket = np.cumsum(sizes) - sizes, np.cumsum(buckets) - buckets
        self.shift = np.concatenate([shards[i].shift for i in sorted(shards)])
        self.stored = [t for i in sorted(shards) for t in shards[i].stored]

    def find(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``found`` that hold kept terms, and their slots."""
        first, second = _hashes(found)
        shard = (first.view(np.int64) % len(self.sizes)).astype(np.int64)
        at = np.flatnonzero(self.sizes[shard])
        shard, first, second = shard[at], first[at], second[at]
        bucket = self.first_bucket[shard] + (mix(first) % self.buckets[shard].astype(np.uint64)).astype(np.int64)
        slot = mix(second + self.shift[bucket] * _STEP) % self.sizes[shard].astype(np.uint64)
        slot = self.first_slot[shard] + slot.astype(np.int64)
        same = np.fromiter((self.stored[s] == found[i] for s, i in zip(slot.tolist(), at.tolist())), bool, len(at))
        return at[same], slot[same]

    def codes(self) -> np.ndarray:
        """Every slot's number: its shard in the upper bits, its place there in the lower 20."""
        shard = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return (shard << 20) + np.arange(len(shard)) - self.first_slot[shard]


def frequent_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term`` of all terms in at least ``min_documents`` documents of their language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def hand_on() -> Iterator[pd.DataFrame]:
            for lang, counts in seen.items():
                yield pd.DataFrame({"lang": lang, "term": list(counts), "n": list(counts.values())})
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                seen[lang].update(set(terms(text)))
            if sum(map(len, seen.values())) > GATHERED_TERMS:
                yield from hand_on()
        yield from hand_on()

    counts = documents.select("lang", "text").mapInPandas(count, "lang string, term binary, n long")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
    return save_table(kept.select("lang", "term"), fresh_path(documents.sparkSession, "frequent_terms"))


def perfect_hashes(kept: DataFrame) -> DataFrame:
    """The shards of the minimal perfect hashes of ``lang, term``: ``lang, shards`` (how many the
    language has) and ``shard, shift, stored``."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        made = PerfectHash.build(sorted(part["term"]))
        row = part.iloc[0]
        return pd.DataFrame(
            {"lang": [row.lang], "shards": [row.shards], "shard": [row.shard], "shift": [made.shift.tobytes()], "stored": [made.stored]}
        )

    shards = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    dealt = kept.join(shards, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
    hashed = dealt.groupBy("lang", "shard").applyInPandas(
        build, "lang string, shards long, shard long, shift binary, stored array<binary>"
    )
    return save_table(hashed, fresh_path(kept.sparkSession, "perfect_hashes"))


def _counted_in_slots(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """Occurrences of kept terms, found in the broadcast hashes: ``lang, source, slot, n``."""
    shards: dict[str, dict[int, PerfectHash]] = defaultdict(dict)
    number = {}
    for row in hashes.collect():  # at most BROADCAST_BYTES
        shards[row.lang][row.shard] = PerfectHash(np.frombuffer(row.shift, np.uint64), [bytes(t) for t in row.stored])
        number[row.lang] = row.shards
    shared = documents.sparkSession.sparkContext.broadcast({k: TermSlots(v, number[k]) for k, v in shards.items()})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots: dict[tuple[str, str], np.ndarray] = {}

        def hand_on() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in slots.items():
                used = np.flatnonzero(counts)
                yield pd.DataFrame(
                    {"lang": [lang], "source": [source], "slot": [shared.value[lang].codes()[used]], "n": [counts[used]]}
                )
            slots.clear()

        for batch in batches:
            for group, texts in batch.groupby(["lang", "source"], sort=False)["text"]:
                known = shared.value.get(group[0])
                if known is None:
                    continue
                seen: Counter = Counter()
                for text in texts:
                    seen.update(terms(text))
                at, slot = known.find(list(seen))
                if group not in slots:
                    slots[group] = np.zeros(len(known.stored), np.int64)
                slots[group][slot] += np.fromiter(seen.values(), np.int64, len(seen))[at]
                if sum(map(len, slots.values())) > GATHERED_SLOTS:
                    yield from hand_on()
        yield from hand_on()

    found = documents.mapInPandas(count, "lang string, source string, slot array<long>, n array<long>")
    return found.select("lang", "source", F.inline(F.arrays_zip("slot", "n")))


def _counted_by_join(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The same where the kept terms are too many to broadcast: counts meet them in a join."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def hand_on() -> Iterator[pd.DataFrame]:
            for (lang, source), counts in seen.items():
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(counts), "n": list(counts.values())})
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                seen[lang, source].update(terms(text))
            if sum(map(len, seen.values())) > GATHERED_TERMS:
                yield from hand_on()
        yield from hand_on()

    found = documents.mapInPandas(count, "lang string, source string, term binary, n long")
    return found.join(vocabulary, ["lang", "term"]).select("lang", "source", "slot", "n")


def _share(count: Column, total: Column, n_terms: Column, smoothing: int) -> Column:
    """``1 + floor(10^9 * (count + s) / (total + s * n_terms))``, exact for any count."""
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    above = (count + smoothing).cast("decimal(20,0)") * billion
    below = F.greatest(total + smoothing * n_terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _distances(part: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between all sources, over the terms of one block.

    Each source has a row without a slot, whose share is that of terms it never uses."""
    base = part[part["slot"].isna()].sort_values("source")
    cells = part[part["slot"].notna()]
    names, columns = base["source"].to_numpy(), np.unique(cells["slot"])
    shares = np.repeat(base["share"].to_numpy(np.int64)[:, None], len(columns), axis=1)
    shares[np.searchsorted(names, cells["source"]), np.searchsorted(columns, cells["slot"])] = cells["share"]
    frames = []
    for i in range(len(names) - 1):
        apart = np.abs(shares[i + 1 :] - shares[i]).sum(axis=1)
        frames.append(pd.DataFrame({"source": names[i], "item": names[i + 1 :], "value": apart}))
    shape = pd.DataFrame({"source": [], "item": [], "value": []}).astype({"source": object, "item": object, "value": "int64"})
    return pd.concat([shape, *frames]).assign(lang=part["lang"].iloc[0])[["lang", "source", "item", "value"]]


def source_divergence(
    documents: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark a source.

    A source gives each term that occurs in ``min_documents`` documents of its language the
    share ``1 + floor(10^9 * (count + smoothing) / (total + smoothing * terms))``. Returns
    ``lang, source, part, item, value, rank``: with ``part`` "pair", ``item`` is each other
    source of the language and ``value`` the summed difference of all shares; with "term",
    ``item`` is one of the ``top_terms`` terms whose share in the source exceeds that in the whole
    language most, by ``value``. Ranks go by falling value, then by the item's bytes.

    Null texts, languages and sources count as empty strings. Sources without any kept term
    appear in pairs like all others; a language with one source has no pairs. Repeated rows
    are documents of their own. Other columns are left out; an empty table gives no rows.
    """
    spark = documents.sparkSession
    docs = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = frequent_terms(docs, min_documents)
    hashes = perfect_hashes(kept)
    places = hashes.select("lang", "shard", F.posexplode("stored").alias("place", "term"))
    vocabulary = places.select("lang", (F.shiftleft("shard", 20) + F.col("place")).alias("slot"), "term")
    size = kept.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    found = _counted_in_slots(docs, hashes) if size <= BROADCAST_BYTES else _counted_by_join(docs, vocabulary)
    counts = save_table(
        found.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n")), fresh_path(spark, "source_terms")
    )

    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").na.fill(0, ["total", "n_terms"])
    )
    sources = save_table(sources, fresh_path(spark, "sources"))
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "slot", _share(F.col("n"), F.col("total"), F.col("n_terms"), smoothing).alias("share")
    )
    return _ranked(_pairs(shares, sources, smoothing), "pair").unionByName(
        _ranked(_marking_terms(shares, counts, sources, vocabulary, smoothing), "term", top_terms)
    )


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def _pairs(shares: DataFrame, sources: DataFrame, smoothing: int) -> DataFrame:
    """``lang, source, item, value`` of all pairs of sources, compared in blocks of terms that
    hold about ``BLOCK_CELLS`` shares; each block's differences are then added up."""
    bits = F.floor(F.log2(F.lit(float(BLOCK_CELLS)) / F.count(F.lit(1)))).cast("int")
    widths = sources.groupBy("lang").agg(F.greatest(F.lit(0), F.least(F.lit(20), bits)).alias("bits"))
    cells = shares.join(widths, "lang").withColumn("block", F.expr("shiftright(slot, bits)")).drop("bits")
    absent = sources.select(
        "lang", "source", F.lit(None).cast("long").alias("slot"),
        _share(F.lit(0), F.col("total"), F.col("n_terms"), smoothing).alias("share"),
    )
    # A language without kept terms gets one empty block, so that its pairs appear.
    absent = absent.join(cells.select("lang", "block").distinct(), "lang", "left").na.fill(-1, ["block"])
    apart = cells.unionByName(absent).groupBy("lang", "block").applyInPandas(
        _distances, "lang string, source string, item string, value long"
    )
    total = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    swapped = total.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return total.unionByName(swapped)


def _marking_terms(
    shares: DataFrame, counts: DataFrame, sources: DataFrame, vocabulary: DataFrame, smoothing: int
) -> DataFrame:
    """``lang, source, item, value`` of terms with a greater share in a source than in its language."""
    totals = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("n_terms").alias("n_terms"))
    usual = (
        counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).join(totals, "lang").join(vocabulary, ["lang", "slot"])
        .select("lang", "slot", F.col("term").cast("string").alias("item"),
                _share(F.col("n"), F.col("total"), F.col("n_terms"), smoothing).alias("usual"))
    )
    above = shares.join(usual, ["lang", "slot"]).where(F.col("share") > F.col("usual"))
    return above.select("lang", "source", "item", (F.col("share") - F.col("usual")).alias("value"))
