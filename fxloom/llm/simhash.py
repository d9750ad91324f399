"""Near-duplicates by SimHash: fingerprints that differ in a few bits, and their components.

By the pigeonhole principle, fingerprints of 64 bits in 7 blocks that differ in at most 4
bits share at least 3 whole blocks. So each fingerprint goes to one group for every choice
of 3 blocks, and only members of a group are compared. Equal fingerprints are compared
once, and a group gives at most one link for each member, not all its pairs.

Members of a crowded group are dealt once more, by the same principle over the bits that the
group leaves open. No more than 2^21 different fingerprints can share a group then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.components import connected_components
from fxloom.llm.skew import spread_join

_FOLD = bytes(c | 32 if 65 <= c <= 90 else c for c in range(256))
#: Fingerprints of one group beyond which it is split.
CROWD = 1 << 17

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A bit is set when more than half of the shingles' hashes have it. A text of fewer words
    is one shingle.
    """
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[: max(1, len(words) - width + 1)].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, (ends[min(width, len(words)) - 1 :] - 1).tolist(), strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
    counts = np.empty((8, 8), np.int64)
    parts = np.arange(0, len(hashes), 255)  # a byte counts to 255
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, parts)
        counts[:, k] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the long columns `keep` and the fingerprint of every whole text, as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column(batch.num_columns - 1)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*names, "bits"])

    names = ["doc_id", *keep]
    return docs.select(*(F.col(c).cast("long") for c in names), F.col("text").cast("string")).mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "bits"]))


def block_masks(distance: int, blocks: int, shared: int = 0) -> list[int]:
    """Masks, as signed longs, of all choices of the blocks that close fingerprints must share.

    The blocks part the bits that are not in the mask `shared`.
    """
    places = [b for b in range(64) if not shared >> b & 1]
    edges = [len(places) * k // blocks for k in range(blocks + 1)]
    each = [sum(1 << b for b in places[a:b]) for a, b in pairwise(edges)]
    masks = [sum(c) for c in combinations(each, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def group_links(members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join the members of a group as all their close pairs would.

    Each member reached looks only at those not reached yet, so a group of near copies takes
    about as many steps as it has members. All are linked to the least one they reach, so
    groups with the same members mostly give the same links.
    """
    left = members
    while len(left) > 1:
        queue, reached, left = [left[0]], [int(left[0])], left[1:]
        while queue and len(left):
            close = np.bitwise_count((left ^ queue.pop()).view(np.uint64)) <= distance
            if close.any():
                found = left[close]
                left = left[~close]
                reached.extend(found.tolist())
                queue.extend(found)
        least = min(reached)
        yield from ((member, least) for member in reached if member != least)


def _links_in_groups(dealt: DataFrame, distance: int, crowd: int | None) -> DataFrame:
    """Links (a, b) within the groups of `dealt` (key, bits); members (a) of groups of over `crowd` come with their key instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_key, rest, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            key, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if crowded is not None:
                more = int(np.searchsorted(key, crowded, "right"))
                yield rows(bits[:more], None, key[:more])
                key, bits = key[more:], bits[more:]
            if not len(key):
                continue
            key, bits, crowded = np.concatenate([rest_key, key]), np.concatenate([rest, bits]), None
            last = int(np.searchsorted(key, key[-1]))  # the last group may go on in the next batch
            yield links(key[:last], bits[:last])
            rest_key, rest = key[last:], bits[last:]
            if crowd is not None and len(rest) > crowd:
                yield rows(rest, None, rest_key)
                crowded, rest_key, rest = rest_key[0], rest_key[:0], rest[:0]
        yield links(rest_key, rest)

    def links(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(key, prepend=key[:1] - 1, append=key[-1:] + 1)) if len(key) else np.empty(0, int)
        wide = np.flatnonzero(np.diff(edges) > 1)
        found = {pair for a, b in zip(edges[wide].tolist(), edges[wide + 1].tolist(), strict=True) for pair in group_links(bits[a:b], distance)}
        return rows(*(zip(*found, strict=True) if found else ((), ())), None)

    def rows(a, b, key) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (a, b, key)], ["a", "b", "key"])

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, key long")


def _dealt_again(crowded: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Members (a) of crowded groups (key) in groups that share further blocks."""
    finer = np.array([block_masks(distance, blocks, m) for m in block_masks(distance, blocks)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, key = (c.to_numpy() for c in batch.columns)
            masked = (bits[:, None] & finer[key & 63]).view(np.uint64)
            parts = (masked ^ masked >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + key[:, None].view(np.uint64) + np.arange(finer.shape[1], dtype=np.uint64)
            parts = (parts ^ parts >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
            yield pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64).ravel()), pa.array(np.repeat(bits, finer.shape[1]))], ["key", "bits"])

    return crowded.select("a", "key").mapInArrow(run, "key long, bits long")


def close_links(distinct: DataFrame, folder: str, distance: int = 4, blocks: int = 7, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between different fingerprints (column bits) that join the same ones as all close pairs.

    There may be 64 choices of shared blocks at most. Links are kept in `folder`.
    """
    # The low bits of a key tell which blocks its group shares.
    masks = enumerate(block_masks(distance, blocks))
    keys = F.array(*(F.xxhash64(F.col("bits").bitwiseAND(F.lit(m))).bitwiseAND(F.lit(-64)).bitwiseOR(F.lit(k)) for k, m in masks))
    _links_in_groups(distinct.select(F.explode(keys).alias("key"), "bits"), distance, crowd).write.parquet(f"{folder}/links")
    staged = distinct.sparkSession.read.parquet(f"{folder}/links")
    links, crowded = staged.where("key is null"), staged.where("key is not null")
    if not crowded.isEmpty():
        links = links.unionByName(_links_in_groups(_dealt_again(crowded, distance, blocks), distance, None))
    return links.select("a", "b").distinct()


def _rooted(rows: DataFrame, least: Column, folder: str, distance: int) -> DataFrame:
    """Each fingerprint (bits) of `rows` with its least row, their number n and, if it has links, its component's root."""
    nodes = rows.groupBy("bits").agg(F.min(least).alias("least"), F.count("*").alias("n"))
    linked = connected_components(close_links(nodes.select("bits"), folder, distance), folder)
    ends = linked.select(F.col("a").alias("bits"), F.col("b").alias("root"))
    roots = ends.unionByName(linked.select(F.col("b").alias("bits"), F.col("b").alias("root")).distinct())
    return nodes.join(roots, "bits", "left")


def near_duplicates(docs: DataFrame, folder: str, distance: int = 4, width: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    A component joins documents over links of at most `distance` bits; its id is its
    smallest doc_id. Documents without words have fingerprint 0 and are linked like others.
    A null doc_id never names a component unless all its documents have none. Fingerprints
    and rounds of the search for components are kept in `folder`.
    """
    spark = docs.sparkSession
    fingerprints(docs, width).write.parquet(f"{folder}/bits")
    rows = spark.read.parquet(f"{folder}/bits")
    known = _rooted(rows, F.col("doc_id"), folder, distance).where("n > 1 or root is not null").withColumn("root", F.coalesce("root", "bits"))
    known.select("bits", "root", "least").write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    named = spread_join(known, known.groupBy("root").agg(F.min("least").alias("component_id")), ["root"], "inner")
    out = spread_join(rows, named.select("bits", "component_id"), ["bits"])
    return out.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, folder: str, key: tuple[str, ...], distance: int = 4, width: int = 4) -> DataFrame:
    """The `key` of one row of every component of near-duplicates.

    `key` names long columns that together differ in every row; doc_id need not. The row
    with the smallest doc_id stays, one without doc_id only if no other has any.
    """
    fingerprints(docs, width, key).write.parquet(f"{folder}/bits")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *key)
    rooted = _rooted(docs.sparkSession.read.parquet(f"{folder}/bits"), order, folder, distance)
    return rooted.groupBy(F.coalesce("root", "bits")).agg(F.min("least").alias("least")).select(*(F.col(f"least.{c}").alias(c) for c in key))
