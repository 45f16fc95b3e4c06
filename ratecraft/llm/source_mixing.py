"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Hash slots per source and size class: a hot source is counted and ranked in
#: (size classes x slots) groups instead of one.
SLOTS = 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How many words the mix should take from each source.

    ``sizes`` has one row ``(source, source_size)`` per source. Sources in code-point order,
    null last, weigh ``weights`` in turn and share ``share`` times all words. A target stops
    at ``most`` times its source's size, and what it leaves is shared again by weight. All
    targets are ``min(most * size, level * weight)`` for one level: with sources ordered by
    the level at which they fill up, the level is the highest that any suffix of them gives.

    The windows below run over one row per source, not over documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
    ranked = ranked.withColumn("full", F.lit(float(most)) * F.col("source_size"))
    fills = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("full").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    ranked = ranked.withColumn("level", (F.lit(float(share)) * F.sum("source_size").over(everything) - before) / rest)
    return ranked.select(
        "source",
        "source_size",
        F.least("full", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    keep: list[str] | None = None,
) -> DataFrame:
    """Decide how often the mix repeats each document.

    Returns the rows of ``documents`` with their columns (or those named in ``keep``, so that
    texts need not be shuffled) in the struct ``document``, and
    ``size`` (words), ``source_size``, ``target`` (words wanted from the source) and
    ``copies`` (0 up to ``most``, rounded up).

    Every document of a source expects ``target / source_size`` copies. Documents are lined
    up by size class, the expected copies are summed along the line from one random offset
    per source, and a document is emitted once for each whole number its stretch crosses.
    Because neighbours have about the same size, the words taken stay near the target.
    The running sum is a document's rank times the rate; ranks come from counts per (source,
    size class, slot) plus a rank within that group, so no source is gathered in one task.

    The same rows and seed give the same mix. Null texts have size 0. Rows without a source
    form a source of their own. Equal rows are interchangeable. An empty table gives an
    empty mix. Extra columns stay inside ``document``.
    """
    text_hash = F.xxhash64("text")
    rows = documents.select(
        F.struct(*(keep or ["*"])).alias("document"),
        F.col("source").alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.col("doc_id").alias("tie_id"),
        text_hash.alias("tie_text"),
    )
    rows = rows.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int")).withColumn(
        "slot", F.pmod(F.xxhash64("tie_id", "tie_text"), F.lit(SLOTS)).cast("int")
    )
    group = ["source_key", "size_class", "slot"]
    counts = rows.groupBy(*group).agg(
        F.first("source").alias("source"), F.count("*").alias("documents"), F.sum("size").alias("words")
    )
    sizes = counts.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"), "source_size", "target"
    )
    line = Window.partitionBy("source_key").orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, F.coalesce(F.sum("documents").over(line), F.lit(0)).alias("before")
    ).join(targets, "source_key")
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy("size", "tie_id", "tie_text"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = (F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(1 << 20)) + 0.5) / float(1 << 20)
    return (
        rows.join(offsets, group)
        .withColumn("rank", rank)
        .withColumn("rate", rate)
        .select(
            "document",
            "size",
            "source_size",
            "target",
            (F.floor(F.col("rank") * F.col("rate") + start) - F.floor((F.col("rank") - 1) * F.col("rate") + start))
            .cast("int")
            .alias("copies"),
        )
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says, with its own columns."""
    times = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return mixed.select("document", F.explode(times)).select("document.*")
