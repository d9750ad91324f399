"""Draw documents that resemble a target text collection, by importance resampling.

Words and word runs are hashed into a fixed number of buckets. A bucket that is commoner in
the target than in the corpus speaks for a document. Noise from a Gumbel distribution turns
taking the highest scores into drawing without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of words: digits, letters (A to Z in lower case) and everything beyond ASCII; others part words.
_WORD_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Words whose features are hashed together; bounds a task's memory.
BATCH_WORDS = 1 << 18

#: Place of a row within its partition, in what `monotonically_increasing_id` gives.
_PLACE_BITS = 33


def _crc_table() -> np.ndarray:
    """CRC-32 remainders of all bytes, for the reversed polynomial 0xEDB88320."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def feature_buckets(features: list[bytes], buckets: int) -> np.ndarray:
    """The CRC-32 of each feature modulo `buckets`.

    Features of equal length form the rows of a matrix of bytes, and each of its columns
    updates the checksums of all rows at once.
    """
    out = np.empty(len(features), np.int64)
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1)).tolist()
    for a, b in pairwise(edges):
        rows = order[a:b]
        matrix = np.frombuffer(b"".join(features[i] for i in rows.tolist()), np.uint8).reshape(len(rows), -1)
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        out[rows] = (crc ^ np.uint32(0xFFFFFFFF)) % buckets
    return out


def text_features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    """The number of words of a text, and all its runs of 1 to `longest` words, joined by spaces."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs


def _hashed_texts(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """For groups of neighbouring texts: their numbers of words and of features, and the buckets of all features."""

    def group() -> tuple[list[int], list[int], np.ndarray]:
        distinct = list(dict.fromkeys(features))
        known = dict(zip(distinct, feature_buckets(distinct, buckets).tolist(), strict=True))
        return n_words, sizes, np.fromiter(map(known.__getitem__, features), np.int64, len(features))

    n_words, sizes, features = [], [], []
    for text in texts:
        n, found = text_features(text.as_py(), longest)
        n_words.append(n)
        sizes.append(len(found))
        features += found
        if len(features) >= BATCH_WORDS:
            yield group()
            n_words, sizes, features = [], [], []
    if sizes:
        yield group()


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (column text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in _hashed_texts(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much a feature of each bucket speaks for the target, in thousandths of a natural logarithm."""
    k, S, T = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([floor(1000 * log((t + 1) * (S + k) / ((s + 1) * (T + k)))) for s, t in pairs], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A document's own draw from a Gumbel distribution, in thousandths, from a hash of the seed and its id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight (sum of gains over all features) and score (weight and noise)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n_words, sizes, found in _hashed_texts(batch.column(1), longest, len(gains)):
                sums = np.concatenate([[0], np.cumsum(gains[found])])
                ends = np.cumsum(sizes)
                weight = sums[ends] - sums[ends - sizes]
                ids = batch.column(0).slice(at, len(sizes))
                at += len(sizes)
                score = weight + np.array([noise(d.as_py(), seed) for d in ids], np.int64)
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (n_words, sizes, weight, score))], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ", ".join(f"{c} long" for c in names))


def rank_rows(rows: DataFrame, order: list, folder: str) -> DataFrame:
    """Number all rows from 1 in an order (column place), without gathering them in one task.

    Rows are dealt to tasks by ranges of the order and written to `folder` with their place
    in their task; the numbers of rows before each task then give the rest.
    """
    spark = rows.sparkSession
    within = F.monotonically_increasing_id()
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", within).write.parquet(folder)
    staged = spark.read.parquet(folder)
    part, mask = F.shiftright("place", _PLACE_BITS), F.lit((1 << _PLACE_BITS) - 1)
    before, starts = 0, []
    for k, n in sorted(staged.groupBy(part).count().collect()):  # a row for each task
        starts.append((k, before))
        before += n
    parts = F.broadcast(spark.createDataFrame(starts, "part int, before long"))
    numbered = staged.withColumn("part", part.cast("int")).join(parts, "part").drop("part")
    return numbered.withColumn("place", F.col("place").bitwiseAND(mask) + F.col("before") + 1).drop("before")


def resample(
    docs: DataFrame, target: DataFrame, folder: str, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw `percent` of the documents of at least `min_words` words so that they resemble `target`.

    Every row of `docs` (doc_id, text; other columns are left out) gives a row: doc_id,
    n_features, weight, score and rank. Drawn documents have the ranks 1, 2, 3 and so on
    from the highest score down, ties going to the smaller doc_id; others have none. A null
    text has no words. Rows with a null doc_id share one noise and come last among ties;
    equal rows get neighbouring ranks. Empty tables are allowed on both sides. Scored and
    ranked rows are kept in `folder`.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    # Dealing rows by ranges reads them twice, which would score every text twice.
    score_documents(docs, gains, longest, seed).write.parquet(f"{folder}/scored")
    scored = docs.sparkSession.read.parquet(f"{folder}/scored").withColumn("long_enough", F.col("n_words") >= min_words)
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = rank_rows(scored, order, f"{folder}/ranked")
    drawn = ranked.where("long_enough").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
