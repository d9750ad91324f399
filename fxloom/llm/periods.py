"""Find stretches of a text that repeat the same words over and over, at any period.

A run is a maximal stretch of words with a smallest period q, at least 2 * q words long.
Short periods are found by comparing the text with itself, shifted. Long ones come from
string synchronising sets: at each scale of w words, hashes select about one position in w,
and equal surroundings always select equal positions. So a run of a period of 3 to 6 times
w has selected positions one period apart with the same context of 2 * w words. Stretches of
much shorter periods select nothing. They are known from smaller scales, and where two of
them with the same period meet, they give the runs that have no selected position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods up to this are found by shifting; the first scale of 4 words serves those from 12 on.
SHORT = 11
#: Words of one or more texts that are searched together.
BATCH_WORDS = 1 << 18

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(31))) * _ODD + b * _OTHER
    h ^= h >> np.uint64(29)
    return h


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true values."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def short_runs(words: np.ndarray) -> np.ndarray:
    """All runs of periods up to SHORT, as rows of start, end and period."""
    found = []
    for q in range(1, min(SHORT, len(words) // 2) + 1):
        a, b = _stretches(words[q:] == words[:-q])
        long = b - a >= q
        found.append(np.stack([a[long], b[long] + q, np.full(long.sum(), q)], axis=1))
    return smallest_periods(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each start and end, with the least period, in the order of start and period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def synchronising_set(names: np.ndarray, runs: np.ndarray, w: int) -> np.ndarray:
    """The selected positions at a scale of `w` words.

    `names` has a hash of the `w` words from each position on. A position is selected if, of
    the hashes from there to `w` further, the least stands at either end. Words within a run
    of a period up to w / 3 take no part.
    """
    inside = runs[(3 * runs[:, 2] <= w) & (runs[:, 1] - runs[:, 0] >= w)]
    edge = np.zeros(len(names) + 1, np.int64)
    np.add.at(edge, inside[:, 0], 1)
    np.subtract.at(edge, inside[:, 1] - w + 1, 1)
    values = np.where(np.cumsum(edge[:-1]) > 0, _NONE, names)
    least, size = values, 1
    while size < w:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    first, last = values[:-w], values[w:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero((least != _NONE) & ((least == first) | (least == last)))


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share from their starts on."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        same = a[at : min(at + step, n)] == b[at : min(at + step, n)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + step, 2 * step
    return n


def _extended(words: np.ndarray, i: int, q: int) -> tuple[int, int, int]:
    """Start, end and period of the longest stretch of period q that holds position i and the one q further."""
    return i - _shared(words[:i][::-1], words[: i + q][::-1]), i + q + _shared(words[i:], words[i + q :]), q


def runs_of_equal_contexts(words: np.ndarray, at: np.ndarray, contexts: np.ndarray, w: int) -> np.ndarray:
    """Runs of periods from 3 * w to 6 * w - 1, proposed by selected positions with equal contexts."""
    order = np.lexsort((at, contexts))
    at, contexts = at[order], contexts[order]
    starts, periods = [], []
    # No context follows itself within w / 3 words, so few partners lie within reach.
    for k in range(1, len(at)):
        gap = at[k:] - at[:-k]
        near = (contexts[k:] == contexts[:-k]) & (gap < 6 * w)
        if not near.any():
            break
        good = near & (gap >= 3 * w)
        starts.append(at[:-k][good])
        periods.append(gap[good])
    found, known = [], (-1, -1)
    if starts:
        starts, periods = np.concatenate(starts), np.concatenate(periods)
        order = np.lexsort((starts, periods))
        for i, q in zip(starts[order].tolist(), periods[order].tolist(), strict=True):
            if q == known[0] and i < known[1]:
                continue  # in the stretch that an earlier position gave
            start, end, _ = stretch = _extended(words, i, q)
            known = (q, end - q)
            if end - start >= 2 * q:
                found.append(stretch)
    return np.array(found, np.int64).reshape(-1, 3)


def runs_where_periods_meet(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs of which each half lies in one of two touching runs with the same repeated words.

    If the words continue from one into the other after a shift of q, they do so after every
    further period too, and each such shift is the period of a run around the meeting place.
    Only shifts of 9 periods and more are needed: selected positions give the others.
    """
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    a, b = runs[:-1], runs[1:]
    touching = (a[:, 2] == b[:, 2]) & (b[:, 0] <= a[:, 1]) & (np.minimum(a[:, 1] - a[:, 0], b[:, 1] - b[:, 0]) >= 9 * a[:, 2])
    found = [np.empty((0, 3), np.int64)]
    for (a0, a1, r), (b0, b1, _) in zip(a[touching].tolist(), b[touching].tolist(), strict=True):
        cycle, before = words[b0 : b0 + r].tobytes(), words[a1 - 2 * r + 1 : a1].tobytes()
        size, k = words.itemsize, before.find(cycle)
        while k > 0 and k % size:  # a match must begin at a whole number
            k = before.find(cycle, k + 1)
        if k < 0:
            continue
        shift = b0 - (a1 - 2 * r + 1 + k // size)
        q = np.arange(9 * r + (shift - 9 * r) % r, min(a1 - a0, b1 - b0) + 1, r)
        start, end = np.maximum(a0, b0 - q), np.minimum(a1, b1 - q) + q
        new = np.stack([start, end, q], axis=1)[end - start >= 2 * q]
        # Where both runs begin or end one shift apart, the new one may reach further.
        for row in np.flatnonzero((new[:, 2] == b0 - a0) | (new[:, 2] == b1 - a1)).tolist():
            new[row] = _extended(words, int(new[row, 0]), int(new[row, 2]))
        found.append(new)
    return np.concatenate(found)


def find_runs(texts: list[np.ndarray], shortest: int = 12) -> list[np.ndarray]:
    """For each text, given as numbers for its words, all runs of at least `shortest` words.

    Runs are rows of start, end and period, ordered by start, then period. Texts are laid
    end to end with a number between them that occurs nowhere else, so no run crosses texts.
    Each scale needs only the texts that are long enough for its periods.
    """
    out = [np.empty((0, 3), np.int64)] * len(texts)
    here = list(range(len(texts)))
    runs, begins, ends, words = None, None, None, None
    w = 2
    while here:
        sizes = np.array([len(texts[k]) for k in here])
        parts = [p for k, t in enumerate(here) for p in (texts[t], np.array([-1 - k]))]
        words = np.concatenate(parts).astype(np.int64)
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        if w == 2:
            runs = short_runs(words)
        else:
            runs = np.concatenate([out[t] + [b, b, 0] for t, b in zip(here, begins.tolist(), strict=True)])
            names, size = words.astype(np.uint64) * _ODD, 1
            while size < w:
                names, size = _mix(names[:-size], names[size:]), 2 * size
            at = synchronising_set(names, runs, w)
            runs = np.concatenate([runs, runs_of_equal_contexts(words, at, _mix(names[:-w], names[w:])[at], w)])
        of = np.searchsorted(begins, runs[:, 0], "right") - 1
        order = np.argsort(of, kind="stable")
        cut = np.searchsorted(of[order], np.arange(len(here) + 1))
        w *= 2
        longer = []
        for k, t in enumerate(here):
            out[t] = runs[order[cut[k] : cut[k + 1]]] - [begins[k], begins[k], 0]
            if len(texts[t]) >= 6 * w:
                longer.append(t)
        here = longer
    for t, found in enumerate(out):
        if len(found):
            found = smallest_periods(np.concatenate([found, runs_where_periods_meet(texts[t], found)]))
            out[t] = found[found[:, 1] - found[:, 0] >= shortest]
    return out


def collapse_repeats(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Each row of `docs` (doc_id, text; other columns are left out) gives one row: doc_id, n_words,
    runs (start, length and period in words, ordered by start, then period) and the
    remaining words, joined by single spaces. Words are parted by ASCII white space and
    compared as they are; a null text has none. A word is dropped if it lies in any run
    after that run's first period.
    """

    def solve(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        coded = [np.array([numbers.setdefault(x, len(numbers)) for x in words], np.int64) for words in texts]
        every, kept = find_runs(coded, shortest), []
        for words, runs in zip(texts, every, strict=True):
            if len(runs):
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(edge, runs[:, 1], 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            kept.append(b" ".join(words).decode())
        flat = np.concatenate(every)
        runs = pa.StructArray.from_arrays([pa.array(c) for c in (flat[:, 0], flat[:, 1] - flat[:, 0], flat[:, 2])], ["start", "length", "period"])
        offsets = np.cumsum([0, *map(len, every)])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "runs", "text"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc.as_py())
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= BATCH_WORDS:
                    yield solve(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield solve(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
