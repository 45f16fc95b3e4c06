"""From raw documents to a training mix: reject, deduplicate, decontaminate, redact, weigh.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the same columns;
:func:`run` stores every stage's result, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import benchmark_leaks, jobs, near_duplicates, personal_data, quality, source_mixing
from ratecraft.llm.words import unused_name
from ratecraft.sources.tables import read_table
from ratecraft.workspace import fresh_path, save_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    weights = quality.fit_quality(docs, jobs.quality_labels(spark, data_dir))
    score = unused_name(docs.columns, "_score")
    return quality.score_quality(docs, weights, score).where(F.col(score) >= jobs.QUALITY_CUT).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmark_leaks.find_leaks(docs, jobs.benchmark_items(spark, data_dir))
    return found.where(F.size("leaks") == 0).drop("leaks")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = personal_data.redact_personal_data(docs, personal_data.fit_span_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out by their source's target."""
    return source_mixing.repeat_documents(source_mixing.mix_sources(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), fresh_path(spark, f"corpus/{name.replace(' ', '_')}"))
    return docs
