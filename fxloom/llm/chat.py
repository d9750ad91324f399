"""Repair the roles of conversations at the least cost and render them for training.

A legal conversation is an optional system turn, then user and assistant turns in turn, the
last by the assistant. Each given turn may keep its role, take another, or join the turn
before it, and empty turns may be put in. Dynamic programming over the last role finds the
cheapest way.

The steps of a stretch of turns combine into a table of costs between its first and last
role. So a conversation may lie across many tasks: each sums up its stretch, the driver
joins one such table for each task, and each task then repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("start", "system", "user", "assistant")
RELABEL, MERGE, INSERT = 3.0, 1.0, 2.0

#: For the last role and a turn's new role: the empty turns in between, which make it legal.
BETWEEN = {
    (0, 1): (), (0, 2): (), (0, 3): (2,),
    (1, 2): (), (1, 3): (2,),
    (2, 3): (), (2, 2): (3,),
    (3, 2): (), (3, 3): (2,),
}
END = np.array([0, 2 * INSERT, INSERT, 0])

ROWS = "conv_id long, place long, role string, repair string, text string, rendered string"


def _step(role: str | None) -> np.ndarray:
    """Cost from each last role to each next one for a turn with this role."""
    out = np.full((4, 4), np.inf)
    for (last, new), empty in BETWEEN.items():
        out[last, new] = INSERT * len(empty)
    for same in (1, 2, 3):
        out[same, same] = min(out[same, same], MERGE)
    given = ROLES.index(role) if role in ROLES[1:] else 0
    return out + np.array([np.inf, *(RELABEL * (new != given) for new in (1, 2, 3))])


STEPS = {role: _step(role) for role in (*ROLES[1:], None)}


def _table(role: str | None) -> np.ndarray:
    return STEPS.get(role, STEPS[None])


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Costs of one stretch after another."""
    return (a[..., :, None] + b).min(axis=-2)


def cheapest_roles(roles: list[str | None], first: int = 0, last: int | None = None) -> list[int]:
    """The last role before each turn and after the last one, from `first` to `last` (None: any legal end)."""
    cost = np.full(4, np.inf)
    cost[first] = 0
    came = []
    for role in roles:
        ways = cost[:, None] + _table(role)
        came.append(ways.argmin(axis=0))
        cost = ways.min(axis=0)
    path = [int((cost + END).argmin()) if last is None else last]
    for back in reversed(came):
        path.append(int(back[path[-1]]))
    return path[::-1]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple]]]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        yield conv, list(turns)


def _render(conv: int | None, turns: list[tuple], path: list[int], place: int, ends: bool) -> Iterator[tuple]:
    """Rows of a stretch. Joined in order, `rendered` is the conversation's text."""
    opened = path[0] > 0

    def row(role: int, repair: str, text: str, merged: bool = False) -> tuple:
        nonlocal opened, place
        head = "\n" if merged else ("<|im_end|>\n" if opened else "") + f"<|im_start|>{ROLES[role]}\n"
        opened, place = True, place + 1
        return [conv, place, ROLES[role], repair, text, head + text.replace("<|", "< |")]

    out = []
    for (_, role, text), last, new in zip(turns, path, path[1:], strict=False):
        merged = last == new
        for empty in () if merged else BETWEEN[last, new]:
            out.append(row(empty, "insert", ""))
        changed = "" if role == ROLES[new] else "relabel"
        out.append(row(new, "+".join(filter(None, [changed, "merge" * merged])) or "keep", text or "", merged))
    if ends:
        for empty in {1: (2, 3), 2: (3,)}.get(path[-1], ()):
            out.append(row(empty, "insert", ""))
        out[-1][-1] += "<|im_end|>\n"
    yield from map(tuple, out)


def _joints(parts: list) -> dict[int, tuple[int, int | None, int, int | None]]:
    """For each task: the role before its first stretch and after it, and the same for its last.

    `parts` has each task's number, conversations and cost tables of its first and last
    stretch, in order. None stands for a conversation that ends there.
    """
    chain: list[tuple[int, int, np.ndarray]] = []
    ends: dict[tuple[int, int], tuple[int, int | None]] = {}

    def close() -> None:
        cost = [np.array([0, np.inf, np.inf, np.inf])]
        for *_, table in chain:
            cost.append(_then(cost[-1], table))
        after: int | None = None
        at = int((cost[-1] + END).argmin())
        for k in reversed(range(len(chain))):
            before = int((cost[k] + chain[k][2][:, at]).argmin())
            ends[chain[k][0], chain[k][1]] = (before, after)
            after = at = before
        chain.clear()

    open_conv: object = close
    for p in parts:
        first, last = np.array(p["first"]).reshape(4, 4), np.array(p["last"]).reshape(4, 4)
        if chain and p["first_conv"] != open_conv:
            close()
        chain.append((p["part"], 0, first))
        if not p["whole"]:
            close()
            chain.append((p["part"], 1, last))
        open_conv = p["last_conv"]
    if chain:
        close()
    return {p["part"]: (*ends[p["part"], 0], *ends.get((p["part"], 1), (0, None))) for p in parts}


def repair(turns: DataFrame) -> DataFrame:
    """Rows of repaired and rendered conversations, in order of `place` within conv_id.

    Each given turn has a row, and so has each empty turn put in; `repair` says what was
    done. Unknown and null roles are relabelled. Null texts are empty, rows with a null
    conv_id are one conversation, a null turn comes first, and turns with equal numbers
    follow each other by role and text.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lower(F.trim(F.col("role").cast("string"))).alias("role"),
        F.col("text").cast("string").alias("text"), F.col("turn").cast("long").alias("turn"),
    )
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    # A checkpoint keeps the rows of each partition, and their order, for both passes.
    staged = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn").checkpoint()

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        n = 0
        for conv, held in _stretches(batches):
            table = _table(held[0][1])
            for _, role, _ in held[1:]:
                table = _then(table, _table(role))
            first, last, n = first or (conv, table.ravel().tolist()), (conv, table.ravel().tolist()), n + 1
        if n:
            row = {"part": TaskContext.get().partitionId(), "whole": n == 1, "first_conv": first[0], "first": first[1], "last_conv": last[0], "last": last[1]}
            yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("whole", pa.bool_()), ("first_conv", pa.int64()), ("first", pa.list_(pa.float64())), ("last_conv", pa.int64()), ("last", pa.list_(pa.float64()))]))

    summed = staged.mapInArrow(sum_up, "part int, whole boolean, first_conv long, first array<double>, last_conv long, last array<double>")
    joints = _joints(sorted(summed.collect(), key=lambda r: r["part"]))  # a row for each task

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        stretches = _stretches(batches)
        held, k = next(stretches, None), 0
        while held:
            after = next(stretches, None)
            before, end = joints[part][:2] if k == 0 else joints[part][2:] if after is None else (0, None)
            path = cheapest_roles([r[1] for r in held[1]], before, end)
            out = list(_render(*held, path, part << 40, end is None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64(), pa.int64(), *[pa.string()] * 4], strict=True)], [c.split()[0] for c in ROWS.split(", ")])
            held, k = after, k + 1

    return staged.mapInArrow(write, ROWS)
