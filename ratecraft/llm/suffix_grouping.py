"""Suffix arrays in linear time by grouping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in lexicographic order.

    First the suffixes are grouped by their longest Lyndon prefix. Groups start out by first
    symbol and are taken from the highest down. Each member hands its group's prefix to its
    previous smaller suffix, found by following the pointers already set; a receiver moves
    behind those of its own group that received fewer copies. Then the order is read off
    once from the left: the suffixes that end their Lyndon prefix where an emitted suffix
    begins come next in their groups. Nothing is renamed or sorted recursively.
    """
    n = len(text)
    if n == 0:
        return []
    symbols = np.asarray(text)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(symbols[order]) != 0])
    group = np.empty(n, np.int64)  # each suffix's group, named by where it begins in the order
    group[order] = np.repeat(first, np.diff(np.r_[first, n]))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    end = [0] * (n + 1)
    for a, z in zip(first.tolist(), [*first[1:].tolist(), n]):
        end[a] = z
    previous = [-1] * n

    high = n
    while high:
        low = group[order[high - 1]]
        members = order[low:high] if high - low == 1 else sorted(order[low:high])
        copies: dict[int, int] = {}
        for s in members:
            j = s - 1
            while j >= 0 and group[j] >= low:
                j = previous[j]
            previous[s] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        by_copies: dict[int, list[int]] = defaultdict(list)
        for j, k in copies.items():
            by_copies[k].append(j)
        for k in sorted(by_copies, reverse=True) if len(by_copies) > 1 else by_copies:
            changed = {}
            for j in by_copies[k]:  # to the end of its group
                g = group[j]
                last = end[g] - 1
                if g not in changed:
                    changed[g] = last + 1
                end[g] = last
                at, other = place[j], order[last]
                order[at], place[other] = other, at
                order[last], place[j] = j, last
            for g, before in changed.items():
                new = end[g]
                end[new] = before
                if new != g:
                    for i in range(new, before):
                        group[order[i]] = new
        high = low

    free = list(range(n))  # next place of each group
    out = [0] * n
    s = n - 1
    while s >= 0:
        g = group[s]
        out[free[g]] = s
        free[g] += 1
        s = previous[s]
    for i in range(n):
        t = out[i]
        s, stop = t - 1, previous[t]
        while s != stop:
            g = group[s]
            out[free[g]] = s
            free[g] += 1
            s = previous[s]
    return out
