"""Suffix arrays in linear time, by grouping suffixes and then emitting each group's order."""

from __future__ import annotations

import re

_MARKED = re.compile(rb"\x01+")


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of a sequence of non-negative numbers, in order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start out as the
    different first symbols. From the highest group down, each member looks up the nearest
    earlier suffix of a lower group, whose prefix grows by the group's; of those, the ones
    that grew form new groups right above their old ones, the more often the higher.
    Second, suffixes are emitted in order: once the suffix after a Lyndon prefix is known,
    the suffix with that prefix takes the next place of its group.
    """
    n = len(text)
    if not n:
        return []
    symbols = sorted(set(text))
    first = {c: g for g, c in enumerate(symbols)}
    of = [first[c] for c in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(of):
        members[g].append(i)
    length, size = [1] * len(symbols), [len(m) for m in members]
    below = list(range(-1, len(symbols) - 1))
    above = [*range(1, len(symbols)), -1]
    # The nearest earlier suffix that may still be in a lower group; -1 ends the search.
    earlier = list(range(-1, n))
    done = bytearray(n + 1)
    group = len(symbols) - 1
    while group >= 0:
        here = [i for i in members[group] if of[i] == group]
        for i in here:
            done[i] = 1
        times: dict[int, int] = {}
        for i in here:
            j = earlier[i]
            while j >= 0 and done[j]:
                j = earlier[j]
            k = i
            while k > j and earlier[k] != j:  # later searches take the short way
                earlier[k], k = j, earlier[k]
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        members[group] = here
        if times:
            order = times if len(times) == 1 or max(times.values()) == 1 else sorted(times, key=times.get, reverse=True)
            grown: dict[tuple[int, int], int] = {}
            for j in order:
                old, k = of[j], times[j]
                new = grown.get((old, k), -1)
                if new < 0:
                    grown[old, k] = new = len(members)
                    members.append([])
                    length.append(length[old] + k * length[group])
                    size.append(0)
                    up = above[old]
                    below.append(old)
                    above.append(up)
                    above[old] = new
                    if up >= 0:
                        below[up] = new
                members[new].append(j)
                of[j] = new
                size[new] += 1
                size[old] -= 1
        group = below[group]

    place, at, g = [0] * len(members), 0, 0
    while g >= 0:
        place[g] = at
        at += size[g]
        g = above[g]
    # For each suffix: the suffixes whose Lyndon prefix ends where it starts, as a chain.
    ends, chain = [-1] * (n + 1), [-1] * n
    for i in range(n):
        end = i + length[of[i]]
        chain[i] = ends[end]
        ends[end] = i
    out = [0] * n
    for k in range(-1, n):
        i = ends[n if k < 0 else out[k]]
        while i >= 0:
            g = of[i]
            out[place[g]] = i
            place[g] += 1
            i = chain[i]
    return out


def repeated_runs(texts: list[bytes], times: list[int], width: int) -> list[list[tuple[int, int]]]:
    """For each text, where its strings of `width` bytes start that start elsewhere too, in any text.

    Neighbouring starts form a run, given by its first start and their number. A text that
    occurs several times is listed once, with the number of its copies in `times`.
    """
    joined = b"\0".join(texts)
    symbols = [c + 1 for c in joined]
    bounds, at = [], 0
    for t in texts:
        bounds.append(at)
        at += len(t)
        if at < len(symbols):
            symbols[at] = 0
        at += 1
    whole = bytearray(len(joined) + 1)  # 1 where a string of `width` bytes lies in one text
    for start, t in zip(bounds, texts, strict=True):
        if len(t) >= width:
            whole[start : start + len(t) - width + 1] = b"\1" * (len(t) - width + 1)
    twice = bytearray(len(joined) + 1)
    last, before = -1, b""
    for i in suffix_array(symbols):
        if not whole[i]:
            last = -1
            continue
        here = joined[i : i + width]
        if last >= 0 and here == before:
            twice[i] = twice[last] = 1
        last, before = i, here
    found = []
    for start, t, n in zip(bounds, texts, times, strict=True):
        marks = whole if n > 1 else twice
        found.append([(m.start(), m.end() - m.start()) for m in _MARKED.finditer(marks[start : start + len(t)])])
    return found
