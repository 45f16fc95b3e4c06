"""The training-data jobs and the corpus pipeline over whole data folders."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from support import data_dir
from ratecraft.llm import jobs
from ratecraft.sources.tables import read_table

FOLDER = "odd"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, data_dir(FOLDER), "documents").collect()


@pytest.mark.parametrize(
    "job", [jobs.document_quality, jobs.source_mix, jobs.document_personal_data, jobs.near_duplicate_documents, jobs.repeated_passage_removal, jobs.document_tokens]
)
def test_every_document_gets_its_row(spark, documents, job):
    rows = job(spark, data_dir(FOLDER)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d.doc_id for d in documents)


def test_personal_data_equals_searching_each_text(spark, documents):
    """Mail addresses, found one by one; and the digest covers the fixed kinds as listed."""
    texts = {d.doc_id: d.text or "" for d in documents}
    for r in jobs.document_personal_data(spark, data_dir(FOLDER)).collect():
        spans = [tuple(s.split(":")) for s in r.spans.split(",") if s]
        mails = [(int(a), int(z)) for kind, a, z in spans if kind == "email"]
        assert mails == [m.span() for m in EMAIL.finditer(texts[r.doc_id])] and len(mails) == r.n_email
        fixed = [":".join(s) for s in spans if s[0] in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == hashlib.sha256(",".join(fixed).encode()).hexdigest()


def test_copies_of_the_mix_add_up_to_the_targets(spark, documents):
    rows = jobs.source_mix(spark, data_dir(FOLDER)).collect()
    source = {d.doc_id: d.source for d in documents}
    taken, target, largest = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        taken[s], target[s] = taken.get(s, 0) + r.taken, r.target
        largest[s] = max(largest.get(s, 0), r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    assert all(abs(taken[s] - target[s]) <= 2 * largest[s] for s in target)


def test_nearest_embeddings_and_codes_cover_all_usable_vectors(spark):
    vectors = read_table(spark, data_dir(FOLDER), "embeddings").where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < float('inf'))")
    usable = {r.vec_id for r in vectors.select("vec_id").collect()}
    assert {r.vec_id for r in jobs.compressed_embeddings(spark, data_dir(FOLDER)).collect()} == usable
    nearest = jobs.nearest_embeddings(spark, data_dir(FOLDER)).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in nearest} == {i: 20 for i in usable if i % 20 == 0}


def test_pipeline_applies_every_stage(spark, documents):
    mixed = corpus_pipeline.run(spark, data_dir(FOLDER))
    assert mixed.columns == documents[0].__fields__
    rows = mixed.collect()
    ids = {d.doc_id for d in documents}
    assert 0 < len(rows) and {r.doc_id for r in rows} <= ids
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert not any(EMAIL.search(r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
    leaks = jobs.benchmark_contamination(spark, data_dir(FOLDER)).select("doc_id").distinct()
    classes = jobs.near_duplicate_documents(spark, data_dir(FOLDER))
    assert mixed.join(leaks, "doc_id").isEmpty()
    kept = mixed.select("doc_id").distinct().join(classes, "doc_id").groupBy("class_id").agg(F.count("*").alias("n"))
    assert kept.where("n > 1").isEmpty()
