"""Best-fit packing of token sequences by a plan over lengths, not over documents.

Lengths are bounded by the capacity, so the counts of each length describe any corpus in a
few thousand numbers. The plan is made on those counts:

1. Large lengths are put in groups with equally many pieces each and rounded up to their
   group's largest (linear grouping).
2. A linear program over all combinations of those few sizes gives the sequences to open.
3. Actual lengths take the places of their group's size, longest first.
4. The rest, small pieces and leftovers, go one length at a time into the fullest sequences
   that still hold them (best fit), and into new ones when none does.

The plan says which ranks of a length go to which sequences. Pieces get ranks from counts
per partition, so no task ever holds a group of them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.tokens import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of at most `capacity` ids of each whole text and its end id.

    A null text is an empty one. `nth` counts the pieces of the same length that came
    earlier in the same partition (`part`).
    """
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = word_ids(tokenizer).encode, TaskContext.get().partitionId(), defaultdict(int)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc.as_py(), k, at // 4, n, crc32(piece), part, seen[n]))
                    seen[n] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def fewest_patterns(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of a few large sizes, and how often to use each, by linear programming.

    The revised simplex method runs over all combinations that fit; their numbers are then
    rounded down, so what remains of the demand is left to best fit.
    """
    k = len(sizes)
    most = capacity // min(sizes)
    fits = [c for n in range(1, most + 1) for c in combinations_with_replacement(range(k), n) if sum(sizes[i] for i in c) <= capacity]
    table = np.zeros((k, len(fits)))
    for j, c in enumerate(fits):
        np.add.at(table[:, j], list(c), 1)
    basis = [fits.index((i,) * (capacity // sizes[i])) for i in range(k)]
    need = np.array(demand, float)
    for _ in range(50 * k):
        square = table[:, basis]
        worth = np.linalg.solve(square.T, np.ones(k)) @ table
        enter = int(np.argmax(worth))
        if worth[enter] <= 1 + 1e-9:
            break
        used, move = np.linalg.solve(square, need), np.linalg.solve(square, table[:, enter])
        ratio = np.where(move > 1e-9, used / np.where(move > 1e-9, move, 1), np.inf)
        basis[int(np.argmin(ratio))] = enter
    used = np.linalg.solve(table[:, basis], need)
    return [(fits[j], int(n + 1e-6)) for j, n in zip(basis, used, strict=True) if n >= 1]


class Plan:
    """Sequences in runs of equal free space, and where each length's ranks go.

    `rows` holds (length, first rank, pieces, first sequence, pieces a sequence, offset).
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.rank: dict[int, int] = defaultdict(int)
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.spaces: list[int] = []

    def release(self, first: int, n: int, space: int) -> None:
        """Let best fit use the free space of n sequences."""
        if n and space:
            if not self.free[space]:
                insort(self.spaces, space)
            self.free[space].append((first, n))

    def place(self, length: int, n: int, first: int, each: int, offset: int) -> None:
        self.rows.append((length, self.rank[length], n, first, each, offset))
        self.rank[length] += n

    def open(self, pattern: list[int], times: int, groups: list[list[list[int]]]) -> None:
        """Open sequences with one place for each size of the pattern; fill the places from the groups."""
        runs = [(self.sequences, times, 0)]
        self.sequences += times
        for size in pattern:
            after, left = [], groups[size]
            for first, n, used in runs:
                while n and left:
                    length, there = left[-1]
                    take = min(n, there)
                    self.place(length, take, first, 1, used)
                    after.append((first, take, used + length))
                    first, n, left[-1][1] = first + take, n - take, there - take
                    if not left[-1][1]:
                        left.pop()
                if n:
                    after.append((first, n, used))
            runs = after
        for first, n, used in runs:
            self.release(first, n, self.capacity - used)

    def best_fit(self, length: int, n: int) -> None:
        """Put n pieces of one length into the least free spaces that hold them."""
        while n:
            k = bisect_left(self.spaces, length)
            if k == len(self.spaces):
                each = self.capacity // length
                opened = -(-n // each)
                self.release(self.sequences, opened, self.capacity)
                self.sequences += opened
                continue
            space = self.spaces[k]
            first, there = self.free[space].pop()
            if not self.free[space]:
                self.spaces.pop(k)
            each = space // length
            full = min(there, n // each)
            if full:
                self.place(length, full * each, first, each, self.capacity - space)
                self.release(first, full, space - each * length)
                n -= full * each
            if full < there:
                if n and n < each:
                    self.place(length, n, first + full, n, self.capacity - space)
                    self.release(first + full, 1, space - n * length)
                    full, n = full + 1, 0
                self.release(first + full, there - full, space)


def plan_packing(counts: dict[int, int], capacity: int = 4096, groups: int = 12, large: float = 0.25) -> Plan:
    """A packing of `counts[length]` pieces of each length; its size depends on the lengths only."""
    plan = Plan(capacity)
    big = [[length, n] for length, n in sorted(counts.items()) if length > large * capacity]
    left: list[list[list[int]]] = []
    if total := sum(n for _, n in big):
        share, room = -(-total // groups), 0
        for length, n in big:
            while n:
                if not room:
                    left.append([])
                    room = share
                take = min(n, room)
                left[-1].append([length, take])
                n, room = n - take, room - take
        sizes = [g[-1][0] for g in left]
        for pattern, times in fewest_patterns(sizes, [sum(n for _, n in g) for g in left], capacity):
            plan.open(sorted(pattern, reverse=True), times, left)
    rest: dict[int, int] = defaultdict(int, {length: n for length, n in counts.items() if length <= large * capacity})
    for group in left:
        for length, n in group:
            rest[length] += n
    for length in sorted(rest, reverse=True):
        plan.best_fit(length, rest[length])
    return plan


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to staged pieces (`cut_documents`).

    The pieces must be staged, since their ranks must not change between jobs. Only the
    count of each length reaches the driver: `capacity` rows at most.
    """
    here = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = here.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    totals = here.groupBy("length").agg(F.sum("n").alias("n")).collect()
    rows = sorted(plan_packing({r["length"]: r["n"] for r in totals}, capacity).rows)
    plan = np.array(rows, np.int64).reshape(-1, 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of the plan are sorted by length and first rank: one number finds a rank's row.
        wide = 1 << 48
        keys = plan[:, 0] * wide + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            k = rank - row[:, 1]
            sequence, offset = row[:, 3] + k // row[:, 4], row[:, 5] + k % row[:, 4] * length
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
