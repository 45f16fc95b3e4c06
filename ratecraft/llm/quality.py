"""Quality classifier: logistic regression over hashed word n-grams, fitted with
follow-the-regularised-leader (FTRL-proximal) updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import hash_words, mix, text_slices

_REPEAT = np.uint64(0x5EED)


@dataclass(frozen=True)
class QualitySettings:
    """``sample_rows`` bounds the labelled documents that the fit reads; scoring has no bound."""

    bits: int = 18
    sample_rows: int = 6000
    epochs: int = 4
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.5
    seed: int = 5


def features(texts: list[str | None], bits: int) -> Iterator[np.ndarray]:
    """Feature numbers of each text's words and word pairs, repeats included.

    Runs of punctuation are words of their own. A word that repeats the one before it is
    replaced by one common word, so that repetition looks alike in every language.
    """
    for a, z in text_slices(texts):
        words, starts = hash_words([(t or "").lower() for t in texts[a:z]], marks="apart")
        same = np.r_[False, words[1:] == words[:-1]] if len(words) else np.zeros(0, bool)
        words = np.where(same, _REPEAT, words)
        pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) if len(words) else words
        shift = np.uint64(64 - bits)
        singles, pairs = (mix(words) >> shift).astype(np.int32), (pairs >> shift).astype(np.int32)
        for i in range(z - a):
            s, e = starts[i], starts[i + 1]
            yield np.concatenate([singles[s:e], pairs[s : max(s, e - 1)]])


def fit(rows: list[tuple[np.ndarray, int]], settings: QualitySettings) -> np.ndarray:
    """Weights (the last is the intercept) after FTRL-proximal updates, one row at a time."""
    size = (1 << settings.bits) + 1
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    order = np.random.default_rng(settings.seed)
    prepared = []
    for found, label in rows:
        at, count = np.unique(found, return_counts=True)
        prepared.append((np.r_[at, size - 1], np.r_[count / np.sqrt(max(1, len(found))), 1.0], label))
    for _ in range(settings.epochs):
        for i in order.permutation(len(prepared)):
            at, x, label = prepared[i]
            p = 1 / (1 + np.exp(-np.clip(w[at] @ x, -35, 35)))
            g = (p - label) * x
            squares = n[at] + g * g
            z[at] += g - (np.sqrt(squares) - np.sqrt(n[at])) / settings.alpha * w[at]
            n[at] = squares
            w[at] = np.where(
                np.abs(z[at]) <= settings.l1,
                0.0,
                -(z[at] - np.sign(z[at]) * settings.l1)
                / ((settings.beta + np.sqrt(squares)) / settings.alpha + settings.l2),
            )
    return w


def fit_quality(documents: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()) -> np.ndarray:
    """Learn from the ``labels`` rows ``(doc_id, quality)`` that have a document.

    At most ``sample_rows`` labelled documents are used, those with the smallest hash of
    their id, and the driver receives their feature numbers, not their texts. Null labels
    and ids are skipped; without any label every score is one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id", "quality")
        .limit(settings.sample_rows)
    )
    bits = settings.bits

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [f.tobytes() for f in features(batch["text"].tolist(), bits)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "found": found})

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most sample_rows narrow rows
        .mapInPandas(featurise, "doc_id long, quality int, found binary")
        .toPandas()
        .sort_values(["doc_id", "quality", "found"])
    )
    found = [np.frombuffer(bytes(f), np.int32) for f in rows["found"]]
    return fit(list(zip(found, rows["quality"].tolist())), settings)


def score_quality(documents: DataFrame, weights: np.ndarray, column: str = "quality_score") -> DataFrame:
    """``documents`` with the probability that each whole text is of good quality.

    Null and empty texts get the score of the intercept. A column that already has the name
    ``column`` is replaced; all others, and all rows, stay as they are.
    """
    bits = int(len(weights) - 1).bit_length() - 1
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            total = [w[f].sum() / np.sqrt(max(1, len(f))) + w[-1] for f in features(texts.tolist(), bits)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(total, float), -35, 35))))

    return documents.withColumn(column, score("text"))
