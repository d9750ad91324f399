"""Find passages of benchmark items in training text, edited copies included.

Rare word trigrams of the items are the seeds: where a document holds one, the text around
it is aligned with the item by Smith-Waterman. Whether a trigram is rare follows from how
often its words occur in the corpus, not from its own count, so an item that leaked into
many documents keeps its seeds.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark words sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000

WORD = re.compile(r"\w+")
ROWS = "doc_id long, item_id long, score double, first_word long, last_word long"


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def align(item: np.ndarray, text: np.ndarray, gap: int = 1) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, first and last+1 word of the text.

    A match counts 2, a mismatch or a gap -1.
    """
    cost = gap * np.arange(len(text) + 1)
    row, origin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    best = (0, 0, 0)
    places = np.arange(len(text) + 1)
    for word in item:
        step = np.where(text == word, 2, -1)
        diagonal, up = row[:-1] + step, row[1:] - gap
        score, start = np.zeros_like(row), places.copy()
        score[1:] = np.maximum(0, np.maximum(diagonal, up))
        start[1:] = np.where(score[1:] == 0, places[1:], np.where(diagonal >= up, origin[:-1], origin[1:]))
        # A gap in the item: the best earlier score less the words passed over.
        reach = score + cost
        source = np.maximum.accumulate(np.where(reach == np.maximum.accumulate(reach), places, 0))
        over = reach[source] - cost
        origin = np.where(over > score, start[source], start)
        row = np.maximum(score, over)
        at = int(np.argmax(row))
        if row[at] > best[0]:
            best = (int(row[at]), int(origin[at]), at)
    return best


def word_counts(docs: DataFrame, vocabulary: dict[str, int]) -> np.ndarray:
    """How often each word of the vocabulary occurs in all documents; the last entry has all other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(vocabulary) + 1, np.int64), len(vocabulary)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount([vocabulary.get(w, n) for w in _words(text.as_py())] or [n], minlength=n + 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    out = np.zeros(len(vocabulary) + 1, np.int64)
    for r in docs.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r["word"]] = r["n"]
    return out


def rare_seeds(items: list[np.ndarray], share: np.ndarray, rare: float = 1e-8) -> dict[tuple[int, int, int], list[tuple[int, int]]]:
    """The items and places of each seed: trigrams whose words would rarely meet by chance.

    An item with few of them still gives the rarer half of its trigrams.
    """
    seeds = defaultdict(list)
    for k, ids in enumerate(items):
        if len(ids) < 3:
            continue
        chance = share[ids[:-2]] * share[ids[1:-1]] * share[ids[2:]]
        for i in np.flatnonzero((chance <= rare) | (chance <= np.median(chance))).tolist():
            seeds[tuple(ids[i : i + 3].tolist())].append((k, i))
    return dict(seeds)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    held, size = [], 0
    for r in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        held.append((r[0], _words(r[1])))
        size += len(held[-1][1])
        if size >= BLOCK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _columns(keep: tuple[str, ...]) -> str:
    return ", ".join([ROWS, *(f"{c} long" for c in keep)])


def _find(docs: DataFrame, block: list[tuple[int | None, list[str]]], least: float, keep: tuple[str, ...]) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in block for w in words}))}
    items = [np.array([vocabulary[w] for w in words], np.int64) for _, words in block]
    counts = word_counts(docs, vocabulary)
    seeds = rare_seeds(items, counts[:-1] / max(1, counts.sum()))
    names = [k for k, _ in block]

    def matches(text: str | None) -> Iterator[tuple[int | None, float, int, int]]:
        ids = [vocabulary.get(w, -1) for w in _words(text)]
        near = defaultdict(list)
        for at, three in enumerate(zip(ids, ids[1:], ids[2:], strict=False)):
            for k, i in seeds.get(three, ()):
                near[k].append(at - i)
        whole = np.array(ids, np.int64)
        for k, starts in near.items():
            n, found = len(items[k]), []
            while starts:  # in order of their place; those within an item's length share an alignment
                start = end = starts.pop(0)
                while starts and starts[0] <= end + n // 2:
                    end = max(end, starts.pop(0))
                low = max(0, start - n // 2)
                score, a, b = align(items[k], whole[low : end + n + n // 2])
                found.append((score / (2 * n), low + a, low + b))
            score, a, b = max(found)
            if score >= least:
                yield names[k], score, a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *m) for k, text in enumerate(batch.column(batch.num_columns - 1)) for m in matches(text.as_py())]
            if rows:
                of, *found = (pa.array(c) for c in zip(*rows, strict=True))
                doc, *kept = (c.take(of) for c in batch.columns[:-1])
                yield pa.RecordBatch.from_arrays([doc, *found, *kept], columns)

    columns = [*(c.split()[0] for c in ROWS.split(", ")), *keep]
    return docs.select(*(F.col(c).cast("long") for c in ("doc_id", *keep)), F.col("text").cast("string")).mapInArrow(run, _columns(keep))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Documents that hold a benchmark item, with the best alignment's score and words.

    The score is the alignment's share of a perfect copy's. A copy with three words in ten
    replaced scores 0.55 on average; unrelated texts reach 0.35 at most. Null and empty texts match
    nothing, nor do items of fewer than three words. The long columns `keep` of the documents
    come along.
    """
    found = [_find(docs, block, least, keep) for block in _blocks(benchmark)]
    out = docs.sparkSession.createDataFrame([], _columns(keep))
    for x in found:
        out = x if out is None or len(found) == 1 else out.unionByName(x)
    return out
