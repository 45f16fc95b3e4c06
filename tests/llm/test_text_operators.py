"""Operators on texts, compared with brute force on small made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import benchmark_leaks, kd_search, near_duplicates, personal_data, quality, repeated_passages
from ratecraft.llm.suffix_grouping import suffix_array
from ratecraft.workspace import fresh_path, save_table

DOCS = "doc_id long, text string, class_id string, leaks int"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)]


def test_suffix_arrays_match_sorting():
    rng = random.Random(5)
    for _ in range(2000):
        text = [rng.randint(0, rng.choice([1, 2, 6])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("hot", [4000, 2])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, hot):
    """Also with every anchor treated as hot. Texts share passages at odd places."""
    rng, length = random.Random(1), repeated_passages.LENGTH
    shared = [" ".join(_words(rng, 130)) for _ in range(3)]
    texts = ["".join([rng.choice("xyzé") * rng.randint(0, 9), shared[i % 3][rng.randint(0, 99) :], " ".join(_words(rng, 40))]) for i in range(12)]
    texts += [texts[0], None, "", "a" * 1000, "short", shared[0][:length], shared[0][: length - 1]]
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS))
    data, seen = [(t or "").encode() for t in texts], {}
    for d in data:
        for s in range(len(d) - length + 1):
            seen[d[s : s + length]] = seen.get(d[s : s + length], 0) + 1
    for row in got.collect():
        d = data[row.doc_id]
        gone = {b for s in range(len(d) - length + 1) if seen[d[s : s + length]] > 1 for b in range(s, s + length)}
        assert bytes(row.kept_bytes) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert (row.n_removed, row.n_spans) == (len(gone), sum(b - 1 not in gone for b in gone))


def test_passages_just_below_and_above_the_length_in_many_files(spark):
    """One passage stands in most texts; others, of 399 to 401 bytes, in two texts each."""
    rng, length = random.Random(12), repeated_passages.LENGTH
    hot = " ".join(_words(rng, 90))[: length + 60]
    texts = []
    for i in range(240):
        own = " ".join(_words(rng, 60))
        texts.append(own + (hot if i % 4 else "") + " ".join(_words(rng, 20)))
    for i in range(0, 240, 8):
        passage = " ".join(_words(rng, 100))[: length - 1 + i // 8 % 3]
        texts[i] = f"{i}<{passage}>{texts[i]}"
        texts[i + 4] += f"({passage}){i}"
    rows = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS).repartition(40)
    stored = save_table(rows, fresh_path(spark, "passages"))
    seen: dict = {}
    for t in texts:
        for s in range(len(t) - length + 1):
            seen[t[s : s + length]] = seen.get(t[s : s + length], 0) + 1
    for row in repeated_passages.remove_repeated_passages(stored).collect():
        t = texts[row.doc_id]
        gone = {b for s in range(len(t) - length + 1) if seen[t[s : s + length]] > 1 for b in range(s, s + length)}
        assert bytes(row.kept_bytes).decode() == "".join(c for i, c in enumerate(t) if i not in gone)


def test_near_duplicates_match_comparing_all_pairs(spark):
    """Edited copies of every degree: similar pairs share a class, and classes come from them."""
    rng = random.Random(10)
    rows = []
    for i in range(12):
        base = _words(rng, 150)
        for k in range(6):
            edited = [w if rng.random() > k * 0.012 else "new" + w for w in base]
            rows.append((10 * i + k, " ".join(edited)))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    weights = near_duplicates.inverse_frequencies(docs, 5)
    sets = []
    for found, count in near_duplicates.shingles([t for _, t in rows], 5):
        sets.append(dict(zip(found.tolist(), (count * weights[near_duplicates._bucket(found)]).tolist())))
    label = {i: i for i, _ in rows}
    for a in range(len(rows)):
        for b in range(a):
            common = sum(min(w, sets[b].get(s, 0.0)) for s, w in sets[a].items())
            if common / (sum(sets[a].values()) + sum(sets[b].values()) - common) >= 0.8:
                low, high = sorted((label[rows[a][0]], label[rows[b][0]]))
                label = {i: low if la == high else la for i, la in label.items()}
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == label and 12 < len(set(label.values())) < 72


def test_near_duplicates_without_ids_and_with_clashing_columns(spark):
    rng = random.Random(11)
    base = _words(rng, 200)
    texts = [" ".join(base), " ".join([*base[:50], "new", *base[50:]]), None, "", " ".join(_words(rng, 40))]
    rows = [(None, t, "k", "n", "c") for t in texts] + [(4, "own words", "k", "n", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _node string, _class string")
    classes = near_duplicates.near_duplicate_classes(docs)
    assert classes.columns == [*docs.columns, "class_id"] and {r._key for r in classes.collect()} == {"k"}
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    passages = repeated_passages.remove_repeated_passages(docs.withColumn("_ranges", F.lit(1)).withColumn("_result", F.lit(2)))
    assert {(r._key, r._node, r._ranges, r._result) for r in passages.collect()} == {("k", "n", 1, 2)}


def test_near_duplicates_share_a_class(spark):
    rng = random.Random(2)
    base = [_words(rng, 200) for _ in range(4)]
    rows = [(10 * i, " ".join(b)) for i, b in enumerate(base)]
    rows += [(10 * i + k, " ".join(b[:50] + ["new"] * (k % 2) + b[50 + k % 2 :])) for i, b in enumerate(base[:3]) for k in range(1, 4)]
    rows += [(90, None), (91, ""), (92, "two words"), (93, "two words"), (None, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: 92 if i == 93 else 0 if i is None else i if i >= 30 else i // 10 * 10 for i, _ in rows}
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 10, 20, 30, 90, 91, 92]


def test_near_duplicates_are_found_among_many_texts_of_one_template(spark):
    """Pages of one template are no near duplicates, but each has one among hundreds of others."""
    rng = random.Random(8)
    template, rows = _words(rng, 200), []
    for i in range(800):
        page = template[:100] + _words(rng, 11) + template[100:]
        rows += [(2 * i, " ".join(page)), (2 * i + 1, " ".join(page[:40] + _words(rng, 21) + page[40:]))]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_leaks_are_found_inside_long_texts(spark):
    rng = random.Random(3)
    items = [(i, " ".join(_words(rng, 30)), " ".join(_words(rng, 6))) for i in range(40)]
    other = " ".join(_words(rng, 900))
    rows = [(i, f"{other[: 50 * i]} {q.upper()}! {a} {other}") for i, q, a in items[:20]] + [(50, other), (51, None), (52, items[3][1][:40])]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    tests = spark.createDataFrame(items + [(99, "", None)], "item_id long, question string, answer string")
    found = benchmark_leaks.find_leaks(docs, tests).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]
    assert benchmark_leaks.find_leaks(docs, tests.limit(0)).where("size(leaks) > 0").count() == 0


def test_retrieved_pieces_are_those_of_scoring_every_piece():
    rng = random.Random(7)
    words = _words(rng, 150)
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 150))), rng.choice(words)) for i in range(90)]
    index = benchmark_leaks.ItemIndex(items, benchmark_leaks.LeakSettings())
    for _ in range(300):
        own = [t for t, postings in enumerate(index.postings) if any(piece == 20 for piece, _ in postings)]
        terms = np.unique(rng.choices(range(len(index.terms)), k=rng.randint(1, 60)) + own[: rng.randint(0, len(own))])
        score = np.zeros(len(index.owner))
        for t in terms:
            for piece, value in index.postings[t]:
                score[piece] += value
        assert sorted(piece for piece, _ in index.search(terms)) == np.flatnonzero(score >= 0.7 - 1e-6).tolist()


def test_item_with_an_edited_short_answer_is_found(spark):
    rng = random.Random(9)
    question, answer = _words(rng, 30), _words(rng, 3)
    texts = [" ".join(question + answer), " ".join([*question, answer[0], "new", answer[2]]), " ".join(question[:15] + answer)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate([*texts, None, ""])], DOCS)
    items = spark.createDataFrame([(5, " ".join(question), " ".join(answer))], "item_id long, question string, answer string")
    found = benchmark_leaks.find_leaks(docs, items).select("doc_id", F.size("leaks").alias("n")).collect()
    assert {r.doc_id: r.n for r in found} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}


@pytest.mark.parametrize("large", [6, 3 * 10**8, 10**17])
def test_top_k_matches_brute_force(spark, monkeypatch, large):
    """Also with repeated ids and rows, and with components whose products need 64 bits or more."""
    monkeypatch.setattr(kd_search, "SHARD_ROWS", 700)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-6, 6, (1500, 5))
    vectors[::37] = rng.integers(-large, large, vectors[::37].shape)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [rows[7], rows[50], (100, [5, 5, 5, 5, 5]), (8, rows[9][1]), (8, [large, 0, 0, 0, 0])]
    odd = [(None, [1, 2, 3, 4, 5]), (700, None), (701, []), (702, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got: dict = {}
    for r in kd_search.top_inner_products(table, table.where("vec_id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert set(got) == set(range(0, 1500, 50))
    for q in got:
        query = min(v for i, v in rows if i == q)
        others = [*rows]
        others.remove((q, query))
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in others]
        assert got[q] == sorted(s for s in scores if abs(s[0]) < 2**63)[:7]


def test_queries_repeated_for_every_shard_are_not_broadcast(spark, capsys):
    table = spark.range(60).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1)).alias("vector"))
    kd_search.top_inner_products(table, table.where("vec_id % 20 = 0"), k=3).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_large_components_are_kept(spark):
    rows = [(1, [2e6, -0.3]), (2, [1e30, 0.0]), (3, [float("inf"), 0.0]), (4, [None, 0.0]), (5, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = table.select("vec_id", kd_search.quantised(F.col("embedding")).alias("v")).collect()
    assert {r.vec_id: r.v for r in got} == {1: [128_000_000, -20], 2: None, 3: None, 4: None, 5: None}


def test_personal_data_positions_and_redaction(spark):
    # Made-up addresses and numbers; the card number is a well-known test number.
    text = 'é mail a.b@c.example.org, ip 10.0.0.1 or 10.0.0.256, card 4111 1111 1111 1111, +49 (30) 1234-567 token = "' + "0f3a" * 10 + '"'
    docs = spark.createDataFrame([(i, text, None, 1) for i in range(5)] + [(8, None, None, 1), (9, "", None, 1)], DOCS)
    model = personal_data.fit_span_model(docs)
    spans = personal_data.find_personal_data(docs, model).where("doc_id = 1").first().personal_data
    assert [(s.kind, text[s.start : s.end]) for s in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234-567"), ("secret", "0f3a" * 10),
    ]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs, model).collect()}
    assert clean[1] == 'é mail <EMAIL>, ip <IP> or 10.0.0.256, card <CARD>, <PHONE> token = "<SECRET>"' and clean[8] is None


def test_secrets_after_their_names_and_personal_names_are_judged(spark):
    # Made-up secrets, people and addresses; the card number is a well-known test number.
    secrets = ['{"api_key": "Zk3-x9!Qw7Lm"}', "password: letmein", "Authorization: Bearer aB3.dE5-fG7hJ9", "accessToken=Qx7Rt2"]
    others = ["the key difference is", "sorted(rows, key=lambda row: row)", "at Martin Luther University", "a secret understanding"]
    texts = [*secrets, "written by Maria Garcia-Lopez today", *others]
    usual = ['mail a.b@c.example.org, ip 10.0.0.1, card 4111 1111 1111 1111, call +49 (30) 1234-567 token = "' + "0f3a" * 10 + '"']
    usual += ["order 123456789 shipped", "isbn 9781234567897"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS)
    model = personal_data.fit_span_model(spark.createDataFrame([(0, t, None, 1) for t in (texts + usual * 3) * 20], DOCS))
    clean = personal_data.redact_personal_data(docs, model).orderBy("doc_id").collect()
    assert [r.text for r in clean] == [
        '{"api_key": "<SECRET>"}', "password: <SECRET>", "Authorization: Bearer <SECRET>", "accessToken=<SECRET>",
        "written by <NAME> today", *others,
    ]


def test_quality_classifier_learns_held_out_texts(spark):
    rng = random.Random(6)
    rows = [(i, (" | " if i % 2 else " ").join(_words(rng, 40))) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    weights = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in quality.score_quality(docs, weights, "s").collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(300, 400)) and scores[900] == scores[901]
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)), "s").first().s == 0.5
