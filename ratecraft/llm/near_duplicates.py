"""Near-duplicate documents by weighted MinHash.

A text is the weighted set of its word shingles, each weighing its count times its inverse
document frequency. Improved consistent weighted sampling (ICWS) draws samples that two texts
share with the probability of their weighted Jaccard similarity; texts that share a band of
samples are compared exactly, and similar ones are linked into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import hash_words, mix, ngrams, text_slices, unused_name
from ratecraft.workspace import fresh_path, save_table

#: Document frequencies are counted in this many hash buckets, whatever the corpus size.
FREQUENCY_BITS = 16


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``bands`` x ``rows`` samples per text. Texts of similarity 0.8 share a whole band with
    a chance of 99.98 %. In buckets of up to ``small_bucket`` texts all pairs are compared.
    Texts of larger ones are compared with their most central text; those still in different
    classes then go through an exact similarity join."""

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 16
    rows: int = 4
    small_bucket: int = 12
    seed: int = 11


DEFAULTS = NearDuplicateSettings()


def text_key() -> Column:
    """Identifies a text; null for texts without words, which are duplicates of nothing."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.unhex(F.md5("text")))


def shingles(texts: list[str | None], n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text and how often each occurs."""
    for a, z in text_slices(texts):
        words, starts = hash_words(texts[a:z])
        for i in range(z - a):
            found = np.sort(ngrams(words[starts[i] : starts[i + 1]], n))
            first = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1))) if len(found) else found.astype(int)
            yield found[first], np.diff(first, append=len(found))


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def inverse_frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """Weight of each hash bucket of shingles, between 1 (in every text) and 2.

    Counts come from all documents. The table has a fixed size, so it can go to every
    executor; shingles that share a bucket share a weight.
    """
    size = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(size, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for found, _ in shingles(batch["text"].tolist(), n):
                total += np.bincount(_bucket(found), minlength=size) if len(found) > size // 8 else 0
                if len(found) <= size // 8:
                    np.add.at(total, _bucket(found), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.r_[used, -1], "texts": np.r_[total[used], texts]})

    rows = documents.select("text").mapInPandas(count, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).collect()
    counts = np.zeros(size + 1)
    for bucket, texts in rows:
        counts[bucket] = texts
    everything = 1 + counts[-1]
    return (1 + np.log(everything / np.minimum(1 + counts[:-1], everything)) / np.log(1 + everything)).astype(np.float32)


class WeightedSampler:
    """ICWS: for each sample, the shingle with the smallest ``a`` and its quantised weight.

    The random numbers of a shingle and a sample (two Gamma(2, 1), one uniform) are looked up
    in one table at a place that the shingle's hash gives for that sample.
    """

    TABLE_BITS = 14

    def __init__(self, samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = 1 << self.TABLE_BITS
        r, c, beta = rng.gamma(2, 1, size), rng.gamma(2, 1, size), rng.random(size)
        # ln a = ln c - r * (t - beta + 1); 64 more keeps it positive for any count of words.
        self.r, self.inverse, self.beta, self.rest = (
            x.astype(np.float32) for x in (r, 1 / r, beta, np.log(c) + r * (beta - 1) + 64)
        )
        self.factors = rng.integers(0, 1 << 31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def samples(self, shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One 32-bit sample for each set (row) and factor (column). ``starts`` has the place
        where each set begins; no set is empty."""
        log_weight, low = np.log(weight).astype(np.float32), shingle.astype(np.uint32)
        out = np.empty((len(starts), len(self.factors)), np.uint32)
        order = np.empty((len(low), 2), np.uint32)  # low half: owner; high half: ln a
        for k, factor in enumerate(self.factors):
            at = ((low * factor) >> np.uint32(32 - self.TABLE_BITS)).astype(np.intp)
            t = log_weight * self.inverse[at]
            t += self.beta[at]
            np.floor(t, out=t)
            np.bitwise_xor(low, t.view(np.uint32), out=order[:, 0])
            t *= self.r[at]
            # Positive floats order like their bits, so one minimum finds the value and its owner.
            order[:, 1] = np.subtract(self.rest[at], t, out=t).view(np.uint32)
            out[:, k] = np.minimum.reduceat(order.view("<u8").ravel(), starts).astype(np.uint32)
        return out


def band_hashes(documents: DataFrame, weights: np.ndarray, settings: NearDuplicateSettings) -> DataFrame:
    """``(node, bands)``: the key of each distinct text and one hash per band of samples."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler, idf = WeightedSampler(settings.bands * settings.rows, settings.seed), shared.value
        for batch in batches:
            keys, texts = batch["node"].tolist(), batch["text"].tolist()
            for a, z in text_slices(texts, 1 << 17):
                sets = list(shingles(texts[a:z], settings.shingle_words))
                shingle, count = np.concatenate([s for s, _ in sets]), np.concatenate([c for _, c in sets])
                starts = np.cumsum([0] + [len(s) for s, _ in sets[:-1]])
                drawn = sampler.samples(shingle, count * idf[_bucket(shingle)], starts).astype(np.uint64)
                bands = np.zeros((len(sets), settings.bands), np.uint64)
                for row in range(settings.rows):
                    bands = mix(bands * np.uint64(31) + drawn[:, row :: settings.rows] + np.uint64(row + 1))
                yield pd.DataFrame({"node": keys[a:z], "bands": list(bands.view(np.int64))})

    texts = documents.select(text_key().alias("node"), "text").where("node is not null")
    return texts.mapInPandas(sign, "node binary, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands"))


def bucket_pairs(members: DataFrame, settings: NearDuplicateSettings) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` to compare first among ``members`` (``node, band, bucket``), and the
    members of large buckets.

    A small bucket gives all its pairs; a large one pairs each text with its most central
    text (the one with the fullest buckets, which has the most in common with the others).
    """
    sizes = members.groupBy("band", "bucket").agg(F.count("*").alias("count")).where("count > 1")
    members = save_table(members.join(sizes, ["band", "bucket"]), fresh_path(members.sparkSession, "near_duplicates"))
    few = members.where(F.col("count") <= settings.small_bucket).groupBy("band", "bucket")
    few = few.agg(F.sort_array(F.collect_list("node")).alias("texts")).select("texts", F.posexplode("texts").alias("place", "a"))
    few = few.select("a", F.explode(F.slice("texts", F.col("place") + 2, F.size("texts"))).alias("b"))
    large = members.where(F.col("count") > settings.small_bucket)
    met = large.groupBy("node").agg(F.sum("count").alias("met"))
    hubs = large.join(met, "node").groupBy("band", "bucket").agg(F.max(F.struct("met", "node")).alias("most"))
    star = large.join(hubs.select("band", "bucket", F.col("most.node").alias("hub")), ["band", "bucket"]).where("node != hub")
    return few.union(star.select(F.least("node", "hub"), F.greatest("node", "hub"))).distinct(), large.drop("count")


def unconnected_texts(documents: DataFrame, large: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, label, text)`` of the texts whose large buckets hold more than one class."""
    members = large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = members.groupBy("band", "bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    wanted = members.join(mixed, ["band", "bucket"]).select("node", "label").distinct().hint("merge")
    texts = documents.select(text_key().alias("node"), "text").join(wanted, "node")
    return texts.groupBy("node", "label").agg(F.first("text").alias("text"))


def joined_pairs(texts: DataFrame, weights: np.ndarray, settings: NearDuplicateSettings) -> DataFrame:
    """Pairs ``(a, b)`` of ``texts`` (``node, label, text``) with different labels, among them
    every pair that is similar enough.

    All texts list their shingles in one order, rarest first. What two texts share lies
    behind their first common shingle, so similar texts have one early in both lists: before
    a fifth of the longer text's weight has passed, and a ninth of the shorter one's, at a
    similarity of 0.8. Only these beginnings are joined. Texts made from one template begin
    with what is their own and meet nowhere.
    """
    least, n = settings.similarity - 1e-6, settings.shingle_words
    shared = texts.sparkSession.sparkContext.broadcast((weights, inverse_frequencies(texts, n)))

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, rarity = shared.value
        for batch in batches:
            rows = []
            for found, count in shingles(batch["text"].tolist(), n):
                order = np.lexsort((found, -rarity[_bucket(found)]))
                weight = (count * idf[_bucket(found)]).astype(float)[order]
                rest = np.cumsum(weight[::-1])[::-1]
                early = rest >= least * rest[0]
                rows.append((rest[0], found[order][early].view(np.int64), rest[early]))
            yield batch[["node", "label"]].assign(**dict(zip(("total", "shingle", "rest"), map(list, zip(*rows)))))

    lists = texts.select("node", F.xxhash64("label").alias("label"), "text").mapInPandas(
        begin, "node binary, label long, total double, shingle array<long>, rest array<double>"
    )
    spark = texts.sparkSession
    early = lists.select("node", "label", "total", F.inline(F.arrays_zip("shingle", "rest")))
    early = save_table(early, fresh_path(spark, "near_duplicates"))
    # Texts of a shingle's most frequent class only meet the others, never each other.
    classes = early.groupBy("shingle", "label").agg(F.count("*").alias("count")).groupBy("shingle")
    classes = classes.agg(F.count("*").alias("classes"), F.max(F.struct("count", "label")).alias("most")).where("classes > 1")
    early = early.join(classes.select("shingle", F.col("most.label").alias("main")), "shingle")
    early = save_table(early.withColumn("main", F.col("label") == F.col("main")), fresh_path(spark, "near_duplicates"))
    short = early.where(F.col("rest") >= 2 * least / (1 + least) * F.col("total")).withColumn("way", F.col("main").cast("int"))
    ways = F.when(F.col("main"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    long = early.withColumn("way", F.explode(ways))
    x, y = (t.select("shingle", "way", F.struct("total", "node", "label", "rest").alias(c)) for t, c in ((short, "x"), (long, "y")))
    enough = F.least("x.rest", "y.rest") >= least / (1 + least) * (F.col("x.total") + F.col("y.total"))
    ordered = F.struct("x.total", "x.node") < F.struct("y.total", "y.node")
    pairs = x.join(y, ["shingle", "way"]).where((F.col("x.label") != F.col("y.label")) & ordered & enough)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def verified_pairs(documents: DataFrame, pairs: DataFrame, weights: np.ndarray, settings: NearDuplicateSettings) -> DataFrame:
    """The pairs whose whole texts have the weighted Jaccard similarity asked for."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    # The wanted texts grow with the documents, so they are never broadcast.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().hint("merge")
    texts = documents.select(text_key().alias("node"), "text").join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"))
    texts = save_table(texts, fresh_path(documents.sparkSession, "near_duplicates"))

    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        idf = shared.value
        for left, right in batches:
            out, n = [], settings.shingle_words
            for (s, c), (t, d) in zip(shingles(left.tolist(), n), shingles(right.tolist(), n)):
                v, w = c * idf[_bucket(s)], d * idf[_bucket(t)]
                at = np.minimum(np.searchsorted(t, s), len(t) - 1)
                both = np.minimum(v, w[at])[t[at] == s].sum()
                out.append(both / (v.sum() + w.sum() - both))
            yield pd.Series(out, dtype=float)

    joined = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return joined.where(similarity("text_a", "text_b") >= settings.similarity).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every linked node: the smallest node that it is connected with.

    Each round takes the smallest label among a node's neighbours, then that label's own
    label, and stores the result, until nothing changes.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return save_table(df, fresh_path(spark, "near_duplicates"))

    both = stored(links.union(links.select("b", "a")).toDF("node", "other"))
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        moved = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(moved.join(jumps, "label").select("node", "old", F.least("label", "next").alias("label")))
        if labels.where("old != label").isEmpty():
            return labels.select("node", "label")


def _classed(documents: DataFrame, settings: NearDuplicateSettings, key: str, found: str) -> DataFrame:
    """``documents`` with each text's ``key`` and the struct ``found`` of its class: ``class_id`` and
    the key of the text to keep. Both are null for texts without words."""
    def stored(df: DataFrame) -> DataFrame:
        return save_table(df, fresh_path(documents.sparkSession, "near_duplicates"))

    weights = inverse_frequencies(documents, settings.shingle_words)
    signed = stored(band_hashes(documents, weights, settings))
    pairs, large = bucket_pairs(signed.select("node", F.posexplode("bands").alias("band", "bucket")), settings)
    links = stored(verified_pairs(documents, stored(pairs), weights, settings))
    labels = connected(links)
    apart = stored(unconnected_texts(documents, large, labels))
    if not apart.isEmpty():
        labels = connected(links.union(verified_pairs(apart, stored(joined_pairs(apart, weights, settings)), weights, settings)))
    texts = documents.select(text_key().alias("node"), "doc_id").where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = texts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    # The text with the smallest id is kept; of a class without ids, that with the smallest key.
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    kept = named.groupBy("label").agg(first.alias("first"))
    classes = named.join(kept, "label").select(
        "node", F.struct(F.col("first.first_id").alias("class_id"), F.col("first.node").alias("kept")).alias(found)
    )
    node = unused_name([*documents.columns, key, found], "_node")
    classes = stored(classes).withColumnRenamed("node", node)
    return documents.withColumn(key, text_key()).join(classes, F.col(key) == F.col(node), "left").drop(node)


def near_duplicate_classes(documents: DataFrame, settings: NearDuplicateSettings = DEFAULTS) -> DataFrame:
    """``documents`` with ``class_id``: the smallest ``doc_id`` among a document's duplicates.

    Equal texts, and texts linked by similar pairs, form a class. A text shorter than a
    shingle is one shingle. Null texts and texts without words are in no class but their own
    (``class_id`` is their ``doc_id``). Rows without ``doc_id`` belong to classes but name
    none; a class of such rows has a null ``class_id``. All rows and columns stay; a column
    already named ``class_id`` is replaced. An empty table stays empty.
    """
    key, found = unused_name(documents.columns, "_key"), unused_name(documents.columns, "_found")
    classed = _classed(documents, settings, key, found)
    class_id = F.when(F.col(key).isNull(), F.col("doc_id")).otherwise(F.col(found)["class_id"])
    return classed.withColumn("class_id", class_id).drop(key, found)


def keep_one_per_class(documents: DataFrame, settings: NearDuplicateSettings = DEFAULTS) -> DataFrame:
    """``documents`` without near duplicates: of each class one row with its smallest id, or
    without an id if no row has one. Rows without words all stay."""
    key, found = unused_name(documents.columns, "_key"), unused_name(documents.columns, "_found")
    classed = _classed(documents, settings, key, found)
    chosen = F.col(key).isNull() | ((F.col(key) == F.col(found)["kept"]) & F.col("doc_id").eqNullSafe(F.col(found)["class_id"]))
    alone = unused_name([*documents.columns, key, found], "_alone")
    kept = classed.where(chosen).withColumn(alone, F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    return kept.dropDuplicates([key, alone]).select(*documents.columns)
