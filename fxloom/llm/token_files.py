"""Compressed token-id files: written in document order, read back by block.

Each task writes one file, and a file holds one range of the documents. A file is a series of
sections, each a little-endian header (mark, documents, ids, 32-bit words), the documents'
ids and lengths, the bit offset of each block of ids, and the Huffman-coded ids. The code
comes from the counts of the whole corpus and lies once in the folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from struct import calcsize, pack, unpack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import huffman
from fxloom.llm.files import finished_file, open_file
from fxloom.llm.tokens import word_ids

HEADER = "<4sIQQ"
MARK = b"TKS1"
#: Ids after which a section is written; bounds a task's memory.
SECTION_IDS = 2_000_000
CODE = "code.lengths"

ROWS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary"


def part_halves(ids: bytes) -> bytes:
    """All low halves of 32-bit ids, then all high ones: the latter are mostly zero and compress to nothing."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def join_halves(halves: bytes) -> np.ndarray:
    """The ids that `part_halves` took apart."""
    return np.frombuffer(halves, "<u2").reshape(2, -1).T.copy().view("<u4").ravel()


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and the ids of each whole text (`part_halves`), the end id last (null text: that alone)."""
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [part_halves(encode(t.as_py()) + end) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary"
    )


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus; as long as the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                got = np.bincount(join_halves(ids.as_py()))
                if len(got) > len(total):
                    total = np.pad(total, (0, len(got) - len(total)))
                total[: len(got)] += got
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_files(encoded: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Write the ids of all documents in ascending doc_id order; the files and their id counts.

    A null doc_id comes first. Rows that share a doc_id stay next to each other, in the order
    of a hash of their ids (column tie), so that several tasks can share them.
    """
    lengths = huffman.code_lengths(count_ids(encoded))
    with finished_file(folder, CODE) as out:
        out.write(lengths.tobytes())

    def section(docs: list[tuple[int | None, bytes]], codes: np.ndarray) -> Iterator[bytes]:
        ids = np.concatenate([join_halves(x) for _, x in docs])
        words, starts = huffman.encode(ids, lengths, codes)
        yield pack(HEADER, MARK, len(docs), len(ids), len(words))
        yield np.array([d is None for d, _ in docs], np.uint8).tobytes()
        yield np.array([d or 0 for d, _ in docs], "<i8").tobytes()
        yield np.array([len(x) // 4 for _, x in docs], "<u8").tobytes()
        yield starts.tobytes()
        yield words.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        codes, held, size, total = huffman.canonical_codes(lengths), [], 0, 0
        with finished_file(folder, name := f"part-{part:06d}.tokens") as out:
            for batch in batches:
                for doc, ids in zip(batch.column(0), batch.column(1), strict=True):
                    held.append((doc.as_py(), ids.as_py()))
                    size += len(held[-1][1]) // 4
                    if size >= SECTION_IDS:
                        out.write(b"".join(section(held, codes)))
                        held, size, total = [], 0, total + size
            if held:
                out.write(b"".join(section(held, codes)))
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n": [total + size]})

    files = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").mapInArrow(run, "part long, name string, n long")
    return [(r["name"], r["n"]) for r in sorted(files.collect(), key=lambda r: r["part"])]  # a row for each file


@lru_cache(maxsize=2)
def _table(folder: str) -> tuple[np.ndarray, np.ndarray]:
    with open_file(folder, CODE) as f:
        return huffman.decoding_table(np.frombuffer(f.read(), np.uint8))


def read_sections(folder: str, name: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file and its ids, a section at a time."""
    with open_file(folder, name) as f:
        while head := f.read(calcsize(HEADER)):
            mark, docs, n, words = unpack(HEADER, head)
            if mark != MARK:
                raise ValueError(f"{name} is no token file, or it is damaged")
            blocks = -(-n // huffman.BLOCK)
            null = np.frombuffer(f.read(docs), np.uint8)
            doc_ids = np.frombuffer(f.read(8 * docs), "<i8")
            sizes = np.frombuffer(f.read(8 * docs), "<u8").astype(np.int64)
            starts = np.frombuffer(f.read(8 * blocks), "<u8")
            ids = huffman.decode(np.frombuffer(f.read(4 * words), ">u4"), starts, n, _table(folder))
            ends = np.cumsum(sizes)
            for doc, none, end, size in zip(doc_ids.tolist(), null.tolist(), ends.tolist(), sizes.tolist(), strict=True):
                yield None if none else doc, ids[end - size : end]


def read_files(spark: SparkSession, folder: str, files: list[tuple[str, int]], with_ids: bool = True) -> DataFrame:
    """One row for each document of the files: its place, length, checksum and (if asked) ids."""
    before = np.cumsum([0, *(n for _, n in files)]).tolist()
    listed = spark.createDataFrame([(name, at) for (name, _), at in zip(files, before)], "name string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for doc, ids in read_sections(folder, name):
                    raw = ids.tobytes()
                    rows.append((doc, at, len(ids), crc32(raw), raw if with_ids else None))
                    at += len(ids)
                    if len(rows) == 1000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    return listed.repartition(max(1, len(files))).mapInArrow(run, ROWS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> list[tuple[str, int]]:
    """Tokenize `docs` (doc_id, text), stage the ids once, and write them as token files.

    The ids are staged as a table in the folder because both the counts and the files need
    them and tokenizing is the dearest step. An empty table gives files without documents.
    """
    staged = f"{folder}/ids"
    encode_documents(docs, tokenizer, end_id).withColumn("tie", F.xxhash64("ids")).write.option("compression", "zstd").parquet(staged)
    return write_files(docs.sparkSession.read.parquet(staged), folder)
