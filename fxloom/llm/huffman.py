"""Canonical length-limited Huffman codes over token ids, as arrays.

Codes hold at most 16 bits, so one table of 65,536 entries decodes any of them. Only where
more ids than that occur are codes and table as much larger as they must be.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 16
#: Ids in an independently decodable block; a checkpoint holds the bit at which each starts.
BLOCK = 512


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each id's code by package-merge: the shortest code with at most 16 bits.

    Ids that never occur get 0 bits. More than 65,536 ids take one bit more than their
    numbers have.
    """
    used = np.flatnonzero(counts)
    limit = MAX_BITS if len(used) <= 1 << MAX_BITS else len(used).bit_length() + 1
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order)
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * (len(used) - 1)
    for order in reversed(levels):
        chosen = order[:take]
        leaves = chosen[chosen < len(used)]
        lengths[used[leaves]] += 1
        take = 2 * (len(chosen) - len(leaves))
    return lengths


def _longest(lengths: np.ndarray) -> int:
    return int(lengths.max(initial=1))


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, in the order of lengths and then ids."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.uint64)
    # The fewer bits a code has, the more of the table it spans; it is the sum of the spans before it.
    free = np.uint64(_longest(lengths)) - bits
    spans = np.uint64(1) << free
    codes[order] = (np.cumsum(spans) - spans) >> free
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit stream as big-endian 32-bit words, and the bit at which each block starts."""
    if not len(ids):
        return np.empty(0, ">u4"), np.empty(0, "<u8")
    bits = lengths[ids].astype(np.uint64)
    start = np.cumsum(bits) - bits
    placed = codes[ids] << (np.uint64(64) - bits - (start & np.uint64(31)))
    word = (start >> np.uint64(5)).astype(np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    # The bits of different codes never overlap, so their sum is their union.
    joined = np.add.reduceat(placed, first)
    out = np.zeros(len(first) + 1, np.uint64)
    out[:-1] = joined >> np.uint64(32)
    out[1:] += joined & np.uint64(0xFFFFFFFF)
    return out.astype(">u4"), start[::BLOCK].astype("<u8")


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all bits that may come next, as many as the longest code has: the id they start with, and its bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    size = _longest(lengths)
    spans = 1 << (size - lengths[order].astype(np.int64))
    ids, bits = np.zeros(1 << size, "<u4"), np.ones(1 << size, np.int64)
    ids[: spans.sum()] = np.repeat(order, spans)
    bits[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, bits


def decode(words: np.ndarray, starts: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The n ids of a stream: all blocks advance together, one id of each at a time."""
    ids, bits = table
    size, mask = len(ids).bit_length() - 1, len(ids) - 1
    stream = np.concatenate([words.astype(np.uint64), np.zeros(1, np.uint64)])
    pairs = (stream[:-1] << np.uint64(32)) | stream[1:]
    at = starts.astype(np.int64)
    out = np.empty((BLOCK, len(at)), "<u4")
    for i in range(min(BLOCK, n)):
        if i and i == n - (len(at) - 1) * BLOCK:
            at = at[:-1]  # the last block is over
        ahead = (pairs[at >> 5] >> (64 - size - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
        out[i, : len(at)] = ids[ahead]
        at = at + bits[ahead]
    return out.T.reshape(-1)[:n]
