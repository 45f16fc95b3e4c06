"""Personal data in text: fixed patterns, and more spans learned by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers with a valid form are always
reported. Other suspicious spans (secrets, long numbers, names) are judged: labelling functions
vote on every span, expectation-maximisation estimates how reliable each of them is, and a
classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.workspace import fresh_path, save_table

#: Kinds with a fixed pattern, in the order in which spans are listed; then the judged ones.
FIXED = ("email", "ip", "card", "phone")
KINDS = (*FIXED, "secret", "number", "name")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: The optional part makes a run of digits without dots one match, so no run is read twice.
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""=[ ]?["']?([A-Za-z0-9+/_-]{12,}+)""")
_LAST_WORD = re.compile(r"([^\W_]+)[\W_]*\Z")
_NEXT_PART = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Gazetteers: what secrets are called, top-level domains in common use, and words that
#: announce personal data or harmless numbers.
SECRET_NAMES = frozenset("token secret password passwd pwd key apikey auth credential bearer".split())
DOMAINS = frozenset("com org net edu gov info io co de fr es it uk us eu ca au jp cn in br nl ch".split())
PERSONAL_WORDS = frozenset(
    "mail email contact call phone tel fax mobile card visa account iban passport ssn ip host address from login user".split()
)
#: What people choose as a plain word; other secrets are generated.
CHOSEN_SECRETS = frozenset("password passwd pwd".split())
GIVEN_NAMES = frozenset(
    "Aaron Adam Ahmed Alan Albert Alexander Alice Ali Amanda Amy Ana Andrea Andrew Angela Anita Ann Anna Anne Anthony Antonio "
    "Barbara Benjamin Brandon Brenda Brian Carl Carlos Carol Caroline Catherine Charles Charlotte Chen Christian Christina "
    "Christine Christopher Claire Daniel David Deborah Dennis Diana Donald Donna Dorothy Edward Elena Elizabeth Emily Emma Eric "
    "Fatima Francisco Frank Gary George Giovanni Gregory Hannah Hans Heather Helen Henry Ibrahim Ivan Jack Jacob James Jane Janet "
    "Jason Jean Jeffrey Jennifer Jessica Joan John Jonathan Jorge Jose José Joseph Joshua Juan Judith Julia Julie Justin Karen "
    "Katherine Kathleen Keith Kenneth Kevin Kimberly Larry Laura Lauren Linda Lisa Louis Lucas Luis Manuel Margaret Maria María Marie "
    "Martha Martin Mary Matthew Megan Melissa Michael Michelle Miguel Mohamed Mohammed Muhammad Nancy Nathan Nicholas Nicole "
    "Olga Olivia Pamela Patricia Patrick Paul Pedro Peter Philip Pierre Rachel Rebecca Richard Robert Roger Ronald Ryan Samantha "
    "Samuel Sandra Sara Sarah Scott Sergei Sharon Sofia Sophie Stephanie Stephen Steven Susan Teresa Theresa Thomas Timothy Tyler "
    "Victoria Vincent Virginia Walter William Yusuf Zachary".split()
)
#: A name that ends in one of these is a place or an institution.
PLACE_WORDS = frozenset("Street Road Avenue Square Park Bridge Airport University College School Hospital Church Island River County Prize Award".split())
HARMLESS_WORDS = frozenset("version isbn issn doi page pages figure table section order item part release build".split())

#: A value after what secrets are called, also as the last part of api_key or accessToken.
_NAMED_SECRET = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:" + "|".join(sorted(SECRET_NAMES)) + r""")["']?(?:\s?[:=]\s?|\s)"""
    r"""(?:"([^"\n]{4,}+)"|'([^'\n]{4,}+)'|([^\s"',;&<>]{3,}[^\s"',;&<>.:!?)\]}]))"""
)
_ASSIGNED = re.compile(r"""[:=]\s?["']?\Z""")
_CAPITALISED = re.compile(r"\b[^\W\d_]++(?= [^\W\d_a-z])")
_SURNAMES = re.compile(r"(?: [A-Z]\.)?(?: [^\W\d_a-z][^\W\d_]*+(?:['’-][^\W\d_]++)*+){1,2}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    #: What each labelling function says: 1 personal, -1 harmless, 0 nothing.
    votes: tuple[int, ...] = ()
    features: tuple[int, ...] = ()


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    found, pos = [], 0
    while (at := text.find("@", pos)) >= 0:
        local = text[pos:at]
        start = pos + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        pos = domain.end() if domain else at + 1
        if domain:
            found.append(Span("email", start, pos))
    for m in _IP.finditer(text):
        if m[2] is not None and all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m.groups()):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= m.end() - m.start():
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span("phone", *m.span()))
    return found


def judged_spans(text: str, fixed: list[Span]) -> list[Span]:
    """Suspicious spans that overlap none of the ``fixed`` ones."""
    found = [Span("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    found += [Span("secret", *m.span(m.lastindex)) for m in _NAMED_SECRET.finditer(text)]
    for m in _CAPITALISED.finditer(text):
        if m[0] in GIVEN_NAMES and (rest := _SURNAMES.match(text, m.end())):
            found.append(Span("name", m.start(), rest.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 9 and 9 <= sum(c.isdigit() for c in m[0]):
            found.append(Span("number", *m.span()))
    taken, free, i = sorted((s.start, s.end) for s in fixed), [], 0
    for span in sorted(found, key=lambda s: (s.start, -s.end)):
        while i < len(taken) and taken[i][1] <= span.start:
            i += 1
        if (i == len(taken) or taken[i][0] >= span.end) and not (free and free[-1].end > span.start):
            free.append(span)
    return free


def described(text: str, span: Span) -> Span:
    """The span with the votes of all labelling functions and its classifier features."""
    said, before = text[span.start : span.end], text[max(0, span.start - 40) : span.start]
    word = _NEXT_PART.split(m[1])[-1].lower() if (m := _LAST_WORD.search(before)) else ""
    digits, distinct = sum(c.isdigit() for c in said), len(set(said))
    plain = span.kind == "secret" and said.isalpha() and said[1:].islower()  # a word, as in "the key difference"
    chosen = word in CHOSEN_SECRETS and _ASSIGNED.search(before)
    regex = 1 if span.kind in FIXED else 1 if re.fullmatch(r"[0-9a-fA-F]{20,}", said) else -1 if plain or digits == len(said) < 13 else 0
    listed = {
        "email": 1 if said.rpartition(".")[2].lower() in DOMAINS else -1,
        "secret": 1 if word in SECRET_NAMES and (chosen or not plain) else -1,
        "name": -1 if said.rpartition(" ")[2] in PLACE_WORDS else 1,
    }.get(span.kind, 0)
    context = 1 if word in PERSONAL_WORDS | SECRET_NAMES else -1 if word in HARMLESS_WORDS else 0
    variety = 0 if plain or span.kind == "name" else 1 if distinct >= 8 else -1 if distinct <= 3 else 0
    checked = 0 if span.kind not in ("card", "number") else 1 if span.kind == "card" else -1
    votes = (regex, listed, context, variety, checked)
    facts = (
        span.kind, f"word={word}", f"length={len(said) // 4}", f"digits={4 * digits // max(1, len(said))}",
        f"distinct={distinct // 3}", f"upper={said.isupper()}", *(f"vote{i}={v}" for i, v in enumerate(votes)),
    )
    return span._replace(votes=votes, features=tuple(crc32(f.encode()) % FEATURES for f in facts))


FEATURES = 1 << 10


@dataclass(frozen=True)
class SpanModel:
    """Reliability of the labelling functions, and the classifier trained on their verdicts."""

    #: For each function, the chance of the votes -1, 0 and 1 on harmless and personal spans.
    reliability: np.ndarray
    prior: float
    weights: np.ndarray

    def keeps(self, span: Span) -> bool:
        return bool(self.weights[list(span.features)].sum() + self.weights[-1] >= 0)


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many spans cast each.

    Returns each function's vote chances given the class (shape functions x 2 x 3), the share
    of personal spans, and each pattern's probability of being personal. It starts from the
    majority vote.
    """
    functions, votes = patterns.shape[1], patterns + 1
    p = 1 / (1 + np.exp(-1.5 * patterns.sum(axis=1).astype(float)))
    for _ in range(rounds):
        chances = np.ones((functions, 2, 3))  # one imagined vote of each kind
        for f in range(functions):
            chances[f, 1] += np.bincount(votes[:, f], p * counts, 3)
            chances[f, 0] += np.bincount(votes[:, f], (1 - p) * counts, 3)
        chances /= chances.sum(axis=2, keepdims=True)
        prior = (1 + (p * counts).sum()) / (2 + counts.sum())
        logs = np.log(chances[np.arange(functions), :, votes]).sum(axis=1)
        p = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1] + np.log((1 - prior) / prior), -50, 50)))
    return chances, float(prior), p


def fit_span_model(documents: DataFrame, sample_rows: int = 5000) -> SpanModel:
    """Learn from the votes on all suspicious spans in ``documents``.

    Reliabilities rest on the vote counts of the whole table (at most 3 ** 5 patterns reach
    the driver). The classifier is trained on the ``sample_rows`` spans with the smallest
    hash. Without any span nothing but the fixed patterns is reported later.
    """
    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                fixed = fixed_spans(text or "")
                for span in fixed + judged_spans(text or "", fixed):
                    span = described(text, span)
                    rows.append(("".join("-0+"[v + 1] for v in span.votes), list(span.features), crc32(text[span.start - 20 if span.start > 20 else 0 : span.end].encode("utf-8", "replace"))))
            yield pd.DataFrame(rows, columns=["votes", "features", "draw"])

    found = documents.select("text").mapInPandas(spans, "votes string, features array<int>, draw long")
    found = save_table(found, fresh_path(documents.sparkSession, "personal_data"))
    counts = {r.votes: r["count"] for r in sorted(found.groupBy("votes").count().collect())}
    weights = np.zeros(FEATURES + 1)
    if not counts:
        weights[-1] = -1.0
        return SpanModel(np.zeros((0, 2, 3)), 0.0, weights)
    patterns = np.array([["-0+".index(v) - 1 for v in votes] for votes in counts])
    reliability, prior, personal = estimate_reliability(patterns, np.array(list(counts.values()), float))
    likely = dict(zip(counts, personal))
    sample = found.orderBy("draw", "votes", "features").limit(sample_rows).collect()
    x, y = np.array([[*r.features, FEATURES] for r in sample]), np.array([likely[r.votes] for r in sample])
    for _ in range(300):  # gradient descent on the logistic loss against the probabilities
        p = 1 / (1 + np.exp(-np.clip(weights[x].sum(axis=1), -35, 35)))
        slope = np.bincount(x.ravel(), np.repeat(p - y, x.shape[1]), FEATURES + 1) / len(x)
        weights -= 1.0 * slope + 1e-4 * weights
    return SpanModel(reliability, prior, weights)


def all_spans(text: str | None, model: SpanModel) -> list[Span]:
    """Fixed spans and the judged ones that the model keeps, by kind, then start."""
    text = text or ""
    fixed = fixed_spans(text)
    kept = [s for s in judged_spans(text, fixed) if model.keeps(described(text, s))]
    return sorted(fixed + kept, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with the array column ``personal_data`` of ``(kind, start, end)``.

    Positions count code points; the end is exclusive. Null and empty texts hold nothing.
    All rows and columns stay; a column already named ``personal_data`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(
                [[{"kind": s.kind, "start": s.start, "end": s.end} for s in all_spans(t, shared.value)] for t in texts]
            )

    return documents.withColumn("personal_data", spans("text"))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, as in
    ``<EMAIL>``. Of overlapping spans the first names the whole stretch. Null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def redacted(text: str | None) -> str | None:
        if not text:
            return text
        parts, pos = [], 0
        for span in sorted(all_spans(text, shared.value), key=lambda s: (s.start, -s.end)):
            if span.start >= pos:
                parts += [text[pos : span.start], f"<{span.kind.upper()}>"]
            pos = max(pos, span.end)
        return "".join(parts) + text[pos:]

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(t) for t in texts], dtype=object)

    return documents.withColumn("text", redact("text"))
