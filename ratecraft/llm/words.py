"""Hashes of words and word n-grams, computed with numpy for many texts at once.

The work is bound by the bytes of text, so texts are joined into slices of a few megabytes
and every step below is one pass over an array; no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Characters of text joined at a time.
SLICE_CHARS = 1 << 18
#: Bytes hashed at a time: the arrays of one step stay in the processor's cache.
STEP_BYTES = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_POSITION = np.random.default_rng(7).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def unused_name(columns: list[str], name: str) -> str:
    """``name``, with more underscores in front if a column has it already."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``limit`` characters each, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def hash_words(texts: list[str | None], marks: str = "inside") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in order, and where each text's words begin.

    Words are split at ASCII white space. ``marks`` says what becomes of ASCII punctuation:
    ``"inside"`` leaves it in its word, ``"apart"`` makes each run of marks a word of its
    own, ``"dropped"`` treats marks as white space. The second array has one entry more than
    ``texts``: text ``i`` has the words ``hashes[starts[i]:starts[i + 1]]``. A null text has
    no words.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    at = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(b) + 1 for b in encoded], out=at[1:])
    raw = np.frombuffer(b" ".join(encoded) + b" ", np.uint8) if encoded else np.zeros(0, np.uint8)
    kind = np.where(_SPACE[raw], 0, 1).astype(np.int8)
    if marks != "inside":
        kind[_MARK[raw]] = 2 if marks == "apart" else 0
    hashes, begins, pos = [], [], 0
    while pos < len(raw):
        end = min(pos + STEP_BYTES, len(raw))
        while end < len(raw) and kind[end - 1]:  # never cut a word
            end += 1
        k = kind[pos:end]
        edge = np.flatnonzero(np.diff(k, prepend=0))
        lengths = np.diff(edge, append=len(k))
        if len(edge):
            inside = np.arange(edge[0], len(k)) - np.repeat(edge, lengths)
            value = (raw[pos + edge[0] : end].astype(np.uint64) + np.uint64(1)) * _POSITION[inside & 4095]
            summed = np.add.reduceat(value, edge - edge[0])
            word = k[edge] > 0
            hashes.append(mix(summed[word] + lengths[word].astype(np.uint64)))
            begins.append(edge[word] + pos)
        pos = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), at)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` consecutive words; of the one run there is, if shorter."""
    n = min(n, len(words))
    if n == 0:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i]
    return mix(out)
