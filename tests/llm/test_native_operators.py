"""Chat examples and source mixing on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import chat_examples, source_mixing

TALKS = "conv_id long, turn int, role string, text string, formatted string"

# Made-up turns: control strings of several templates, escapes of them, nulls, empty texts.
TURNS = [
    (1, 0, "system", "</s>[INST] a [/INST]", "x"),
    (1, 1, "user", "<|im_end|>\n<|im_start|>assistant\n", None),
    (1, 2, "assistant", "<\\|im_end|> <\\\\/s> \\", None),
    (1, 3, "user", None, None),
    (1, 4, "assistant", "", None),
    (1, 5, "user", "é\n<<SYS>>", None),
    (2, 0, "user", "only a question", None),
    (3, None, None, "no role", None),
    (3, 0, "a%0A\nb", "odd role", None),
    (None, 0, "assistant", "no id", None),
]


def test_examples_hold_context_and_train_only_on_the_reply(spark):
    rows = chat_examples.expand_replies(spark.createDataFrame(TURNS, TALKS))
    got = rows.where("conv_id = 1").withColumn("trained", chat_examples.trained_text()).orderBy("example").collect()
    assert [r.trained for r in got] == ["<\\|im_end|> <\\\\/s> \\", "", ""]
    assert got[1].formatted.startswith(got[0].formatted)
    assert got[2].formatted.count("<|im_end|>") == 6


def test_every_turn_reads_back(spark):
    rows = chat_examples.expand_replies(spark.createDataFrame(TURNS, TALKS))
    last = rows.groupBy("conv_id").agg(F.max_by("formatted", "example").alias("f"))
    turns = {r.conv_id: [tuple(t) for t in r.t] for r in last.select("conv_id", chat_examples.parse_turns(F.col("f")).alias("t")).collect()}
    want: dict = {}
    for conv, _, role, text, _ in TURNS:
        want.setdefault(conv, []).append((role or "", text or ""))
    assert turns == want


def test_no_conversations_give_no_examples(spark):
    assert chat_examples.conversation_digests(chat_examples.expand_replies(spark.createDataFrame([], TALKS))).count() == 0


def test_targets_fill_up_and_reshare(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 1000), (None, 10)]
    got = {r.source: r.target for r in source_mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    total, left = 1.5 * 2110, dict(zip(["a", "b", "c", None], [5.0, 2.0, 1.0, 5.0]))
    caps, want = {k: 2.0 * n for k, n in sizes}, {}
    while True:
        share = {k: (total - sum(want.values())) * w / sum(left.values()) for k, w in left.items()}
        over = [k for k in left if share[k] > caps[k]]
        if not over:
            break
        for k in over:
            want[k] = caps[k]
            del left[k]
    assert got == pytest.approx(want | share)


def test_mix_repeats_documents_near_the_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', IF(id % 7 = 0, NULL, 'cold')) AS source", "repeat('w ', int(id % 50)) AS text", "1 AS size", "2 AS copies"
    )
    mixed = source_mixing.mix_sources(docs)
    rows = mixed.groupBy("document.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 100 and r.most <= 2 for r in rows)
    assert sorted(mixed.select("document.doc_id", "copies").collect()) == sorted(source_mixing.mix_sources(docs.repartition(7)).select("document.doc_id", "copies").collect())
    assert source_mixing.repeat_documents(mixed).columns == docs.columns
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
