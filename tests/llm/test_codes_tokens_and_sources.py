"""Vector codes, byte tokens and source divergence, compared with brute force on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from ratecraft.llm import byte_tokens, source_divergence, vector_codes

SMALL = vector_codes.CodebookSettings(parts=3, entries=7, rounds=2)
VECTORS = "vec_id long, embedding array<float>, compressed string, vector int"


def _codes(spark, rows):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    books = vector_codes.fit_codebooks(table, SMALL)
    coded = vector_codes.encode_vectors(table, books, SMALL)
    got = defaultdict(list)
    for r in coded.collect():
        got[r.vec_id].append((r.compressed.code, r.compressed.error))
    return books, got


def test_nearest_entries_match_trying_all():
    rng = np.random.default_rng(1)
    for spread in (2, 40, 3000):
        entries = rng.integers(-spread, spread, (3, 20, 4))
        parts = rng.integers(-spread, spread, (500, 3, 4))
        found, distance = vector_codes.Codebooks(entries).nearest(parts)
        every = ((parts[:, :, None, :] - entries[None]) ** 2).sum(axis=3)
        assert (found == every.argmin(axis=2)).all() and (distance == every.min(axis=2)).all()


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), v.tolist()) for i, v in enumerate(rng.normal(0, 1, (300, 6)).astype(np.float32))]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (403, [0.5] * 3), (404, [3e38] * 6), (405, [])]
    books, got = _codes(spark, rows + odd + [rows[9]])
    assert all(got[i] == [(None, None)] for i, _ in odd)
    x = np.floor(np.array([v for _, v in rows + [rows[9]]]) * 256).astype(np.int64).reshape(-1, 3, 2)
    entries = x[:7].transpose(1, 0, 2).copy()
    for _ in range(2):
        nearest = ((x[:, :, None] - entries[None]) ** 2).sum(-1).argmin(-1)
        for p in range(3):
            for k in set(nearest[:, p].tolist()):
                entries[p, k] = x[nearest[:, p] == k, p].sum(axis=0) // (nearest[:, p] == k).sum()
    assert (books.entries == entries).all()
    every = ((x[:, :, None] - entries[None]) ** 2).sum(-1)
    for i in range(300):
        assert got[i] == [(bytes(every[i].argmin(-1).tolist()).hex(), every[i].min(-1).sum())] * (1 + (i == 9))


def test_small_and_empty_vector_tables(spark):
    _, got = _codes(spark, [])
    assert got == {}
    assert _codes(spark, [(1, None)])[1] == {1: [(None, None)]}
    _, got = _codes(spark, [(2, [0.0] * 6), (2, [0.0] * 6), (None, [1.0] * 6)])
    assert got == {2: [("000000", 0)] * 2, None: [("020202", 0)]}
    with pytest.raises(ValueError, match="equal parts"):
        _codes(spark, [(1, [1.0, 2.0])])


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_equal_those_of_another_encoder(spark, ranks, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED_PIECES", 50)
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdeinorst  \n\t'sé漢😀012.!-=", k=rng.randint(0, 150))) for _ in range(400)]
    texts += [None, "", "a" * 60_000, " " * 30_000 + "x", "<|endoftext|>", "it's  \r\n done ", texts[0]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    tokens = byte_tokens.ByteTokens(ranks)
    coded = byte_tokens.decode_texts(byte_tokens.encode_texts(rows, tokens), tokens).collect()
    other = tiktoken.Encoding("other", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(coded) == len(texts)
    for row in coded:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_tokens.encode_texts(rows.limit(0), tokens).count() == 0


def test_perfect_hashes_have_one_slot_per_term():
    for n in (1, 2, 5, 4000):
        found = [f"w{i}".encode() for i in range(n)]
        made = source_divergence.PerfectHash.build(found)
        assert sorted(made.stored) == sorted(found)
        slots = source_divergence.TermSlots({1: made}, 2)
        at, slot = slots.find([t for t in found + [b"no", b""]])
        assert all(found[i] == slots.stored[s] for i, s in zip(at, slot)) and len(set(slot)) == len(slot)


@pytest.mark.parametrize("broadcast_bytes", [source_divergence.BROADCAST_BYTES, 0])
def test_divergence_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    """With few terms to a shard and a block, and small gathered counts."""
    for name, value in {"BROADCAST_BYTES": broadcast_bytes, "SHARD_TERMS": 10, "BLOCK_CELLS": 16, "GATHERED_TERMS": 40, "GATHERED_SLOTS": 60}.items():
        monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉé漢Z", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "é", None]), rng.choice("1_-\n ").join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "silent", None), ("xx", "a", "only once"), ("xx", "b", ""), ("yy", "alone", "w")] + rows[:5]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows], "lang string, source string, text string, n int, slot int")
    got = sorted(map(tuple, source_divergence.source_divergence(table, 4, 5, 3).collect()))

    in_documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        in_documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    want = []
    for lang, seen in in_documents.items():
        kept = [t for t, n in seen.items() if n >= 4]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: shares(n) for (la, s), n in counts.items() if la == lang}
        usual = shares(sum((n for (la, _), n in counts.items() if la == lang), Counter()))
        for s, p in own.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s)
            marks = sorted((usual[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > usual[t])[:3]
            for part, found in (("pair", pairs), ("term", marks)):
                want += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)]
    assert got == sorted(want)
    assert source_divergence.source_divergence(table.limit(0)).count() == 0
