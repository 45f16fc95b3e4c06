"""Training-data jobs over the tables of a data folder, each ``job(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import (
    benchmark_leaks, byte_tokens, kd_search, main_text, near_duplicates, personal_data, quality, repeated_passages,
    source_divergence, source_mixing, vector_codes,
)
from ratecraft.sources.tables import read_table
from ratecraft.workspace import fresh_path, save_table

#: Documents whose quality score is below this are rejected.
QUALITY_CUT = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept from the classifier's training rows, by its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels that the classifier may learn from."""
    return read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~held_out())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on the training labels."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    weights = quality.fit_quality(documents, quality_labels(spark, data_dir))
    scored = quality.score_quality(documents, weights, "score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, by source weight."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    mixed = source_mixing.mix_sources(documents, keep=["doc_id"])
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items, their last sentence taken as the answer."""
    question, answer = benchmark_leaks.question_and_answer(F.col("text"))
    return read_table(spark, data_dir, "benchmark", ["item_id", "text"]).select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return benchmark_leaks.find_leaks(documents, benchmark_items(spark, data_dir)).select("doc_id", F.inline("leaks"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product with every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select(
        "vec_id", kd_search.quantised(F.col("embedding")).alias("vector")
    )
    return kd_search.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts, forms and comments."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    found = main_text.extract_main_text(pages, main_text.fit_labeller(pages.select("html")), "text")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed kinds, all spans."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = personal_data.find_personal_data(documents, personal_data.fit_span_model(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("personal_data")
    fixed = F.filter(spans, lambda s: s["kind"].isin(*personal_data.FIXED))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.FIXED]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(spans).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates.near_duplicate_classes(documents).select("doc_id", "class_id")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte passages that occur elsewhere."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    left = repeated_passages.remove_repeated_passages(documents)
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
        # A cut can fall inside a character.
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, how far each is from its vector, and the same summed by label."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
    vectors = vectors.where(vector_codes.is_finite(F.col("embedding")))
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, books).select("vec_id", "label", "compressed.*")
    coded = save_table(coded, fresh_path(spark, "compressed_embeddings"))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests.

    ``rank_file`` defaults to the multilingual vocabulary in the folder ``TOKENIZER_DIR``."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_tokens.ByteTokens(byte_tokens.read_ranks(path))
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = byte_tokens.encode_texts(documents, tokens).select("doc_id", "token_ids")
    return byte_tokens.decode_texts(encoded, tokens).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that mark each."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents", ["lang", "source", "text"]))
