"""Benchmark decontamination: passages of training text that hold a test item.

The test items form a BM25 inverted index; every passage of every document is a query
against it, answered by block-max WAND, and what it retrieves is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import hash_words, ngrams, text_slices

#: Items are indexed in pieces of this many words; passages are twice as long and start at
#: every piece length, so a piece always lies whole in some passage.
PIECE_WORDS = 64
#: Postings of this many neighbouring pieces share one upper bound.
BLOCK = 4
#: Bounds of blocks that are added up at a time.
STEP_BOUNDS = 1 << 20
#: Characters of test items in one index; larger test sets are searched in several indexes.
INDEX_CHARS = 8_000_000

LEAK_TYPE = "item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakSettings:
    """``threshold``: share of an item piece's own BM25 score that a passage must reach.
    ``overlap``: share of the question's and of the answer's word triples to be found. One changed
    word can undo an answer of fewer than ``short_answer`` words, so there ``whole_overlap`` of
    the triples of the whole item are enough, too."""

    threshold: float = 0.7
    overlap: float = 0.6
    short_answer: int = 8
    whole_overlap: float = 0.8
    k1: float = 1.2
    b: float = 0.75


class ItemIndex:
    """BM25 index over test items, with impacts as shares of each piece's own score."""

    def __init__(self, items: list[tuple[int, str, str]], settings: LeakSettings):
        self.settings, self.items = settings, items
        questions, q = hash_words([i[1].lower() for i in items], marks="dropped")
        answers, a = hash_words([i[2].lower() for i in items], marks="dropped")
        self.parts, pieces, self.owner = [], [], []
        for i in range(len(items)):
            question, answer = questions[q[i] : q[i + 1]], answers[a[i] : a[i + 1]]
            self.parts.append((question, answer))
            words = np.concatenate([question, answer])
            for at in range(0, len(words), PIECE_WORDS):
                pieces.append(words[at : at + PIECE_WORDS])
                self.owner.append(i)
        self.terms = np.unique(np.concatenate(pieces)) if pieces else np.zeros(0, np.uint64)
        counts = [np.unique(np.searchsorted(self.terms, p), return_counts=True) for p in pieces]
        frequency = np.bincount(np.concatenate([t for t, _ in counts]), minlength=len(self.terms)) if pieces else self.terms
        idf = np.log1p((len(pieces) - frequency + 0.5) / (frequency + 0.5))
        mean = np.mean([len(p) for p in pieces]) if pieces else 1.0
        self.postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        for n, (t, tf) in enumerate(counts):
            impact = idf[t] * tf * (settings.k1 + 1) / (
                tf + settings.k1 * (1 - settings.b + settings.b * len(pieces[n]) / mean)
            )
            impact = impact / impact.sum()
            for term, value in zip(t.tolist(), impact.tolist()):
                self.postings[term].append((n, value))
        # Each term's upper bounds, only for blocks that hold it: first[t] to first[t + 1].
        self.n_blocks = -(-len(pieces) // BLOCK)
        bounds = [self._bounds(postings) for postings in self.postings]
        self.first = np.cumsum([0] + [len(b) for b in bounds])
        self.block = np.array([block for b in bounds for block in b], np.int64)
        self.bound = np.array([value for b in bounds for value in b.values()], np.float32)

    @staticmethod
    def _bounds(postings: list[tuple[int, float]]) -> dict[int, float]:
        """The greatest impact in each block of one term's postings."""
        most: dict[int, float] = {}
        for piece, value in postings:
            most[piece // BLOCK] = max(most.get(piece // BLOCK, 0.0), value)
        return most

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """All pieces whose score for the query ``terms`` reaches the threshold, by
        block-max WAND: lists are read in step, and blocks whose summed bounds stay below
        the threshold are passed over unread."""
        least, found = self.settings.threshold - 1e-6, []
        lists = []
        for t in terms.tolist():
            bounds = self._bounds(self.postings[t])
            lists.append([self.postings[t], 0, max(bounds.values()), bounds])
        while lists:
            lists.sort(key=lambda c: c[0][c[1]][0])
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(lists):
                bound += cursor[2]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                break
            piece = lists[pivot][0][lists[pivot][1]][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0][lists[pivot + 1][1]][0] == piece:
                pivot += 1
            block = piece // BLOCK
            if sum(c[3].get(block, 0.0) for c in lists[: pivot + 1]) < least:
                goal = (block + 1) * BLOCK  # nothing in this block; nor before the next list begins
                if pivot + 1 < len(lists):
                    goal = min(goal, lists[pivot + 1][0][lists[pivot + 1][1]][0])
            elif lists[0][0][lists[0][1]][0] == piece:
                score = sum(c[0][c[1]][1] for c in lists[: pivot + 1])
                if score >= least:
                    found.append((piece, score))
                goal = piece + 1
            else:
                goal = piece
            for cursor in lists[: pivot + 1]:
                postings, at = cursor[0], cursor[1]
                while at < len(postings) and postings[at][0] < goal:
                    at += 1
                cursor[1] = at
            lists = [c for c in lists if c[1] < len(c[0])]
        return found

    def _best_bounds(self, term: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """For each passage, whose terms begin at ``edge``, the greatest sum of bounds in a block."""
        held = self.first[term + 1] - self.first[term]
        passage = np.repeat(np.arange(len(edge)), np.diff(np.r_[edge, len(term)]))
        read = np.cumsum(np.add.reduceat(held, edge))
        best, a = np.zeros(len(edge)), 0
        while a < len(edge):
            before = read[a - 1] if a else 0
            most = min(int(np.searchsorted(read, before + STEP_BOUNDS, "right")), a + STEP_BOUNDS // self.n_blocks)
            z = min(len(edge), max(a + 1, most))
            part = slice(edge[a], edge[z] if z < len(edge) else len(term))
            count = held[part]
            at = np.arange(count.sum()) + np.repeat(self.first[term[part]] - np.cumsum(count) + count, count)
            cell = np.repeat((passage[part] - a) * self.n_blocks, count) + self.block[at]
            best[a:z] = np.bincount(cell, self.bound[at], (z - a) * self.n_blocks).reshape(z - a, -1).max(axis=1)
            a = z
        return best

    def leaks(self, texts: list[str | None]) -> Iterator[list[tuple[int, float, float, float]]]:
        """For each text, its verified items with score and overlaps."""
        for a, z in text_slices(texts):
            words, starts = hash_words([(t or "").lower() for t in texts[a:z]], marks="dropped")
            hits: dict[int, dict[int, float]] = {}
            if len(words) and len(self.terms):
                for text, begin, piece, score in self._retrieve(words, starts):
                    item = self.owner[piece]
                    spans = hits.setdefault(text, {})
                    spans.setdefault(item, []).append((begin, score))
            for i in range(z - a):
                found = []
                for item, spans in sorted(hits.get(i, {}).items()):
                    near = [words[max(starts[i], b - PIECE_WORDS) : min(starts[i + 1], b + 3 * PIECE_WORDS)] for b, _ in spans]
                    overlap = [self._overlap(part, near) for part in self.parts[item]]
                    if min(overlap) >= self.settings.overlap or self._holds_whole(item, near):
                        found.append((self.items[item][0], max(s for _, s in spans), *overlap))
                yield found

    def _retrieve(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word, piece, score) of each retrieved piece of each passage."""
        term = np.searchsorted(self.terms, words)
        term[term == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[term] == words)
        text = np.searchsorted(starts, known, side="right") - 1
        first = np.r_[0, np.cumsum(-(-np.diff(starts) // PIECE_WORDS))]  # each text's first passage
        passage = first[text] + (known - starts[text]) // PIECE_WORDS
        both = np.concatenate([passage, np.where(passage > first[text], passage - 1, passage)])
        key = np.sort(both * len(self.terms) + np.r_[term[known], term[known]])
        key = key[np.diff(key, prepend=-1) > 0]
        passage, term = key // len(self.terms), key % len(self.terms)
        edge = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(edge):
            return
        # No search where the bounds of every block stay below the threshold.
        bound = self._best_bounds(term, edge)
        ends = np.r_[edge[1:], len(key)]
        for n in np.flatnonzero(bound >= self.settings.threshold - 1e-3):
            at = int(passage[edge[n]])
            i = int(np.searchsorted(first, at, side="right")) - 1
            begin = int(starts[i]) + (at - int(first[i])) * PIECE_WORDS
            for piece, score in self.search(term[edge[n] : ends[n]]):
                yield i, begin, piece, score

    def _holds_whole(self, item: int, near: list[np.ndarray]) -> bool:
        """Whether passages hold nearly all of an item with a short answer."""
        question, answer = self.parts[item]
        short = len(question) and len(answer) < self.settings.short_answer
        return bool(short) and self._overlap(np.concatenate([question, answer]), near) >= self.settings.whole_overlap

    @staticmethod
    def _overlap(part: np.ndarray, near: list[np.ndarray]) -> float:
        """Share of the part's word triples in the retrieved passages; 1 for an empty part."""
        if not len(part):
            return 1.0
        n = min(3, len(part))
        wanted = np.unique(ngrams(part, n))
        return float(np.isin(wanted, np.concatenate([ngrams(w, n) for w in near if len(w) >= n] or [part[:0]])).mean())


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """Split an item's text before its last sentence: the question and the answer."""
    text = F.coalesce(text, F.lit(""))
    answer = F.regexp_extract(text, r"(?s)([^.!?\n]*[.!?\s]*)\z", 1)
    return F.substr(text, F.lit(1), F.length(text) - F.length(answer)), answer


def find_leaks(documents: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """``documents`` with the array column ``leaks``: the test items that each text holds.

    ``items`` has ``item_id``, ``question`` and ``answer``. The test set is cut by a hash of
    the id into indexes of about ``INDEX_CHARS`` characters, each sent to the executors by
    itself, so its size is bounded; all documents are searched in each.

    Null and empty texts hold no item, and items without words are in no text. Repeated
    items and documents are each reported. A column named ``leaks`` is replaced.
    """
    items = items.where(F.length(F.concat_ws("", "question", "answer")) > 0)
    size = items.agg(F.sum(F.length(F.concat_ws("", "question", "answer")))).first()[0] or 0
    parts = 1 + size // INDEX_CHARS
    found = []
    for part in range(parts):
        rows = (
            items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
            .select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
            .collect()
        )
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=repr), settings))
        found.append(_leaks_udf(index)("text"))
    return documents.withColumn("leaks", F.concat(*found))


def _leaks_udf(index):
    fields = [f.split()[0] for f in LEAK_TYPE.split(", ")]

    @F.pandas_udf(f"array<struct<{LEAK_TYPE.replace(' ', ':').replace(',:', ',')}>>")
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(fields, x)) for x in found] for found in index.value.leaks(texts.tolist())])

    return leaks
