"""Main-text extraction: a bidirectional LSTM labels every block of a page.

A block is described by its tag path and its words. The network reads the blocks of a page
in both directions, so that each decision rests on the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.html_leaves import Leaf, leaves
from ratecraft.llm.words import hash_words

PATH_SIZE, WORD_SIZE = 256, 32
#: Blocks that the network reads at a time, padding included; bounds its memory.
STEP_BLOCKS = 20_000

#: Surroundings of text that is not part of an article: tags, and words of class names.
BOILERPLATE = (
    "nav ul li", "nav", "header", "header div .logo", "header p .tagline", "div .menu ul li", "div .navigation",
    "ul .breadcrumb li", "aside", "aside p", "aside ul li", "div .sidebar p", "div .sidebar ul li", "div .widget",
    "div .ad", "div .ads", "div .advert", "div .advertisement p", "div .sponsored p", "div .banner", "div .promo p",
    "div .cookie p", "div .cookie .notice", "div .notice", "div .notice p", "div .consent p", "div .alert", "form",
    "form label", "form button", "form p", "div .newsletter form p", "div .search form", "div .login form label",
    "div .share ul li", "div .social", "div .related ul li", "div .tags", "section .comments div .comment p",
    "section .comments h2", "div .comments ol li p", "div .comment", "div .comment p", "ol .commentlist li p",
    "div .replies p", "div .disqus", "footer", "footer p", "footer ul li", "div .footer p", "div .copyright",
)
ARTICLE = (
    "article", "main", "main article", "div .content", "div .article", "div .post", "div .entry .content",
    "main div .content", "section article", "article div .body", "article section", "div .main", "div .text",
)
ARTICLE_BLOCKS = ("h1", "h2", "h3", "p", "p", "p", "p", "ul li", "ol li", "blockquote", "blockquote p", "pre", "table tr td", "div")


@dataclass(frozen=True)
class LabellerSettings:
    """``sample_rows`` pages lend their words to the training pages; extraction has no bound."""

    sample_rows: int = 200
    training_pages: int = 600
    hidden: int = 12
    epochs: int = 12
    batch: int = 30
    rate: float = 0.02
    seed: int = 3


def path_vector(path: frozenset[str]) -> np.ndarray:
    v = np.zeros(PATH_SIZE, np.float32)
    v[[crc32(name.encode()) % PATH_SIZE for name in path]] = 1
    return v


def word_vectors(blocks: list[Leaf]) -> np.ndarray:
    """Hashed words, scaled to length one, then length, share of links and closing stop."""
    words, starts = hash_words([b.text for b in blocks])
    block = np.repeat(np.arange(len(blocks)), np.diff(starts))
    bins = np.bincount(block * WORD_SIZE + (words >> np.uint64(59)).astype(np.int64), minlength=len(blocks) * WORD_SIZE)
    v = bins.reshape(-1, WORD_SIZE).astype(np.float32)
    v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1)
    shape = [(np.log1p(len(b.text)) / 8, b.linked / max(1, len(b.text)), b.text[-1] in ".!?") for b in blocks]
    return np.hstack([v, np.array(shape, np.float32).reshape(-1, 3)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """Two LSTMs over the blocks of a page and a logistic output on both their states."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden, self.p = hidden, {"out": normal(2 * hidden, 1), "bias": np.zeros(1, np.float32)}
        for way in ("f", "b"):
            self.p |= {
                f"path_{way}": normal(PATH_SIZE, 4 * hidden) * 8,
                f"word_{way}": normal(WORD_SIZE + 3, 4 * hidden),
                f"state_{way}": normal(hidden, 4 * hidden),
                f"gate_{way}": np.repeat(np.array([0, 1, 0, 0], np.float32), hidden),
            }

    def _run(self, way: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step; ``inputs`` is (steps, pages, 4 x hidden)."""
        steps, pages, n = *mask.shape, self.hidden
        h, c, out = np.zeros((pages, n), np.float32), np.zeros((pages, n), np.float32), np.zeros((steps, pages, n), np.float32)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            z, m = inputs[t] + h @ self.p[f"state_{way}"], mask[t][:, None]
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n : 2 * n]), _sigmoid(z[:, 2 * n : 3 * n]), np.tanh(z[:, 3 * n :])
            new = f * c + i * g
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, new, m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            out[t] = h
        return out

    def scores(self, projected: dict[str, np.ndarray], mask: np.ndarray) -> np.ndarray:
        states = [self._run(way, projected[way], mask) for way in ("f", "b")]
        return np.concatenate(states, axis=2) @ self.p["out"][:, 0] + self.p["bias"][0]

    def gradients(self, paths: np.ndarray, words: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Back-propagation through time of the mean logistic loss of the real blocks."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = []
        for way in ("f", "b"):
            inputs = paths @ self.p[f"path_{way}"] + words @ self.p[f"word_{way}"] + self.p[f"gate_{way}"]
            states.append(self._run(way, inputs, mask, kept[way]))
        both, n = np.concatenate(states, axis=2), self.hidden
        error = (_sigmoid(both @ self.p["out"][:, 0] + self.p["bias"][0]) - labels) * mask / mask.sum()
        grads = {"out": np.einsum("tbh,tb->h", both, error)[:, None], "bias": error.sum(keepdims=True)[0]}
        for side, way in enumerate(("f", "b")):
            back, state = error[:, :, None] * self.p["out"][side * n : (side + 1) * n, 0], self.p[f"state_{way}"]
            dz_all = np.zeros((*mask.shape, 4 * n), np.float32)
            dh, dc, d_state = np.zeros_like(back[0]), np.zeros_like(back[0]), np.zeros_like(state)
            for t, h, c, i, f, o, g, new, m in reversed(kept[way]):
                dh = dh + back[t]
                live, squashed = dh * m, np.tanh(new)
                dnew = dc * m + live * o * (1 - squashed**2)
                dz = np.hstack([dnew * g * i * (1 - i), dnew * c * f * (1 - f), live * squashed * o * (1 - o), dnew * i * (1 - g**2)])
                dz_all[t] = dz
                d_state += h.T @ dz
                dh = dh * ~m + dz @ state.T
                dc = dc * ~m + dnew * f
            flat = dz_all.reshape(-1, 4 * n)
            grads |= {
                f"path_{way}": paths.reshape(-1, PATH_SIZE).T @ flat,
                f"word_{way}": words.reshape(-1, words.shape[2]).T @ flat,
                f"state_{way}": d_state,
                f"gate_{way}": flat.sum(axis=0),
            }
        return grads


def training_page(rng: np.random.Generator, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Path vectors, word vectors and labels of a made-up page: an article between and around
    menus, notices, adverts, forms and comments, with the words of real blocks."""
    def around(most: int, inside: str = "") -> list[tuple[str, int]]:
        kinds = rng.choice(len(BOILERPLATE), rng.integers(0, most + 1))
        return [(f"{inside} {BOILERPLATE[k]}", 0) for k in kinds for _ in range(rng.integers(1, 5))]

    article, body = ARTICLE[rng.integers(len(ARTICLE))], []
    for _ in range(rng.integers(1, 14)):
        body.append((f"{article} {ARTICLE_BLOCKS[rng.integers(len(ARTICLE_BLOCKS))]}", 1))
        if rng.random() < 0.08:
            body += around(1, article)
    rows = around(4) + body + around(2, article if rng.random() < 0.3 else "") + around(3)
    wrap = ["", "div ", "div .wrapper ", "div .page .container "][rng.integers(4)]
    paths = np.stack([path_vector(frozenset(f"html body {wrap}{path}".split())) for path, _ in rows])
    return paths, pool[rng.integers(len(pool), size=len(rows))], np.array([label for _, label in rows], np.float32)


def _padded(parts: list[np.ndarray]) -> np.ndarray:
    """(steps, pages, ...) from one array per page."""
    out = np.zeros((max(map(len, parts)), len(parts), *parts[0].shape[1:]), np.float32)
    for i, part in enumerate(parts):
        out[: len(part), i] = part
    return out


def fit_labeller(pages: DataFrame, settings: LabellerSettings = LabellerSettings()) -> BlockLabeller:
    """Train on made-up pages whose blocks carry the word vectors of a sample of real ones.

    The sample is the ``sample_rows`` pages with the smallest hash of their text; the driver
    receives one vector for each of up to 50 of their blocks.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [leaves(html) for html in batch["html"]]
            yield pd.DataFrame({"vectors": [word_vectors(f[:: 1 + len(f) // 50]).tobytes() for f in found if f]})

    sample = pages.where("html is not null").select("html", F.xxhash64("html").alias("draw"))
    chosen = sample.select("draw").orderBy("draw").limit(settings.sample_rows)
    rows = sample.join(F.broadcast(chosen.distinct()), "draw").dropDuplicates(["draw"]).select("html")
    found = sorted(bytes(r.vectors) for r in rows.mapInPandas(describe, "vectors binary").collect())
    rng = np.random.default_rng(settings.seed)
    pool = np.frombuffer(b"".join(found), np.float32).reshape(-1, WORD_SIZE + 3)
    if not len(pool):
        pool = np.zeros((1, WORD_SIZE + 3), np.float32)
    made = [training_page(rng, pool) for _ in range(settings.training_pages)]
    model = BlockLabeller(settings.hidden, rng)
    first = {k: np.zeros_like(v) for k, v in model.p.items()}
    second = {k: np.zeros_like(v) for k, v in model.p.items()}
    step = 0
    for _ in range(settings.epochs):
        order = rng.permutation(len(made))
        for at in range(0, len(made), settings.batch):
            paths, words, labels = zip(*[made[i] for i in order[at : at + settings.batch]])
            mask = _padded([np.ones(len(x), np.float32) for x in labels]) > 0
            step += 1
            for k, g in model.gradients(_padded(paths), _padded(words), mask, _padded(labels)).items():  # Adam
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.p[k] -= settings.rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return model


def label_pages(pages: list[list[Leaf]], model: BlockLabeller, seen: dict) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the main text. ``seen`` keeps the
    projections of tag paths between calls."""
    out: list[np.ndarray] = [np.zeros(len(p), bool) for p in pages]
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        taken = 1
        while taken < len(order) and (taken + 1) * len(pages[order[-1 - taken + 1]]) <= STEP_BLOCKS and taken < 256:
            taken += 1
        group, order = order[-taken:], order[:-taken]
        blocks = [b for i in group for b in pages[i]]
        words, lengths = word_vectors(blocks), [len(pages[i]) for i in group]
        if len(seen) > 20_000:
            seen.clear()
        for path in {b.path for b in blocks} - seen.keys():
            v = path_vector(path)
            seen[path] = np.concatenate([v @ model.p["path_f"], v @ model.p["path_b"]])
        paths, ends = np.stack([seen[b.path] for b in blocks]), np.cumsum(lengths)[:-1]
        n = 4 * model.hidden
        projected = {
            way: _padded(np.split(paths[:, side * n : (side + 1) * n] + words @ model.p[f"word_{way}"] + model.p[f"gate_{way}"], ends))
            for side, way in enumerate(("f", "b"))
        }
        mask = np.arange(max(lengths))[:, None] < np.array(lengths)
        scores = model.scores(projected, mask)
        for column, i in enumerate(group):
            out[i] = scores[: len(pages[i]), column] > 0
    return out


def extract_main_text(pages: DataFrame, model: BlockLabeller, column: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each ``html``, its blocks joined by blank lines.

    Null and empty pages, and pages without an article, give an empty text. All rows and
    columns stay; a column that already has the name ``column`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen: dict = {}
        for batch in batches:
            texts: list[str] = []
            for at in range(0, len(batch), 256):
                found = [leaves(html or "") for html in batch.iloc[at : at + 256]]
                labels = label_pages(found, shared.value, seen)
                texts += ["\n\n".join(b.text for b, keep in zip(f, label) if keep) for f, label in zip(found, labels)]
            yield pd.Series(texts, dtype=object)

    return pages.withColumn(column, main_text("html"))
