"""Remove long strings that occur more than once anywhere in a corpus.

Suffix arrays decide which strings repeat, and anchors bring together what they have to
sort. Among the grams (sub-strings of a quarter to half of the width) in a string of `width` bytes, the
one with the least hash is its anchor, so equal strings have equal anchors. Neighbouring strings mostly
share theirs, and the stretch that such a run covers is a context. A context whose anchor is
unique holds no repeat. Equal contexts are counted, not gathered. Only different contexts
around one anchor go to a suffix array.

When very many different contexts share an anchor, as around a notice that millions of
documents quote, their strings are counted one by one by a 128-bit hash instead, so no task
holds such a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.suffixes import repeated_runs

#: Bytes of a gram, at most.
GRAM = 192
#: Bytes of one text, and of several small ones, that are hashed at once.
SEGMENT, BLOCK = 1 << 20, 1 << 17
#: Bytes that one suffix array sorts.
BUCKET = 1 << 18
#: Columns that tell what happened to a text.
RESULT = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
#: Different contexts of one anchor beyond which their strings are counted by hash.
CROWD = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = a * _ODD + b
    h ^= h >> np.uint64(29)
    return h


def gram_size(width: int) -> int:
    """Longer grams repeat less often by chance, but the fewer of them a string has, the more contexts there are."""
    return min(GRAM, max(8, width // 4, width - 208))


def gram_hashes(raw: bytes, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of each sub-string of `gram` bytes, at least 8, by doubling."""
    h = np.ndarray((max(0, len(raw) - 7),), "<u8", raw, strides=(1,)).astype(np.uint64)
    h = _mix(h, h >> np.uint64(32))
    size = 8
    while size < gram:
        step = min(size, gram - size)
        h = _mix(h[: len(h) - step], h[step:])
        size += step
    return h


def contexts(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings with one anchor, as arrays: the text's number, the first string's start, the
    number of strings, the anchor's hash and place, and a hash of all bytes of the run.

    Small texts are hashed together. Runs also end every SEGMENT bytes of a text; that cuts
    contexts but loses no string.
    """
    parts, size = [], 0
    for k, raw in enumerate(texts):
        for low in range(0, len(raw) - width + 1, SEGMENT):
            parts.append((k, low, raw[low : low + SEGMENT + width - 1]))
            size += len(parts[-1][2])
            if size >= BLOCK:
                yield _runs(parts, width)
                parts, size = [], 0
    if parts:
        yield _runs(parts, width)


def _runs(parts: list[tuple[int, int, bytes]], width: int) -> tuple[np.ndarray, ...]:
    texts, lows, raws = zip(*parts, strict=True)
    joined, size = b"".join(raws), np.array([len(r) for r in raws])
    begin = np.cumsum(size) - size
    h = gram_hashes(joined, gram_size(width))
    span = width - gram_size(width) + 1
    n = len(h) - span + 1
    # The place in the low bits makes the least number the first place with the least hash.
    packed = (h & ~np.uint64(0x3FFFFF)) | np.arange(len(h), dtype=np.uint64)
    blocks = np.concatenate([packed, np.full(-len(h) % span, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & np.uint64(0x3FFFFF)).astype(np.int64)
    # Strings that would run into the next text form runs of their own, which are left out.
    ends = begin + size - width + 1
    first = np.unique(np.concatenate([np.flatnonzero(np.diff(anchor, prepend=-1)), begin, ends[:-1]]))
    count = np.diff(first, append=n)
    part = np.searchsorted(begin, first, "right") - 1
    inside = first < ends[part]
    first, count, part = first[inside], count[inside], part[inside]
    ctx = np.fromiter((xxhash.xxh3_64_intdigest(joined[a : a + m + width - 1]) for a, m in zip(first.tolist(), count.tolist(), strict=True)), np.uint64, len(first))
    at = first - begin[part] + np.array(lows)[part]
    place = anchor[first]
    return np.array(texts)[part], at, count, h[place].view(np.int64), place - first, ctx.view(np.int64)


def _list_contexts(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tid, size = (batch.column(c).to_numpy() for c in (0, 1))
            for text, at, n, anchor, off, ctx in contexts([t.encode() for t in batch.column(2).to_pylist()], width):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (tid[text], size[text], at, n, anchor, ctx, off)], names)

    names = ["tid", "size", "at", "n", "anchor", "ctx", "off"]
    return docs.where(F.col("size") >= width).select("tid", "size", "text").mapInArrow(
        _joined(run), "tid long, size long, at long, n long, anchor long, ctx long, off long"
    )


def _joined(run, rows: int = 20_000):
    """The same rows in larger batches."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for out in run(batches):
            held.append(out)
            n += out.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return wrapped


def _most_shared(parts: list[bytes]) -> list[int]:
    """For each string, the longest prefix that it shares with any other."""
    order = sorted(range(len(parts)), key=parts.__getitem__)
    out = [0] * len(parts)
    for i, j in zip(order, order[1:], strict=False):
        a, b = parts[i], parts[j]
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        out[i], out[j] = max(out[i], low), max(out[j], low)
    return out


def shared_parts(group: list[tuple[bytes, int]], width: int) -> list[tuple[int, int]]:
    """The part of each context of one anchor that may hold a string of another: the longest
    common parts before and after the start of the anchor. Parts below `width` hold none.
    `group` has each context and the place of its anchor.
    """
    after = _most_shared([raw[off:] for raw, off in group])
    before = _most_shared([raw[:off][::-1] for raw, off in group])
    return [(off - b, off + a) for (_, off), a, b in zip(group, after, before, strict=True)]


def _sort_contexts(needed: DataFrame, width: int) -> DataFrame:
    """anchor, ctx and the runs of starts (first, many) of repeated strings, by suffix arrays over whole groups of contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, list[tuple[int, int, int]]]] = []
        group: dict[int, tuple[bytes, int]] = {}
        size, last = 0, None
        for batch in batches:
            for anchor, ctx, raw, off in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if anchor != last:
                    size += take(held, last, group)
                    group, last = {}, anchor
                    if size >= BUCKET:
                        yield solve(held)
                        held, size = [], 0
                group[ctx] = (raw, off)
        take(held, last, group)
        if held:
            yield solve(held)

    def take(held: list, anchor: int | None, group: dict[int, tuple[bytes, int]]) -> int:
        parts: dict[bytes, list[tuple[int, int, int]]] = {}
        for (ctx, (raw, _)), (low, high) in zip(group.items(), shared_parts(list(group.values()), width), strict=True):
            if high - low >= width:
                parts.setdefault(raw[low:high], []).append((anchor, ctx, low))
        held.extend(parts.items())
        return sum(map(len, parts))

    def solve(held: list[tuple[bytes, list[tuple[int, int, int]]]]) -> pa.RecordBatch:
        runs = repeated_runs([raw for raw, _ in held], [len(places) for _, places in held], width)
        found = [(anchor, ctx, low + first, many) for (_, places), some in zip(held, runs, strict=True) for first, many in some for anchor, ctx, low in places]
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "ctx", "first", "many"])

    return needed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, ctx long, first long, many long")


def _count_strings(needed: DataFrame, width: int) -> DataFrame:
    """The same for crowded anchors, by counting each string's hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, ctx, raw, _ in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                k = range(len(raw) - width + 1)
                both = [pa.array([x] * len(k), pa.int64()) for x in (anchor, ctx)]
                yield pa.RecordBatch.from_arrays([*both, pa.array(k, pa.int64()), pa.array([xxhash.xxh3_128_digest(raw[i : i + width]) for i in k], pa.binary())], ["anchor", "ctx", "start", "string"])

    each = needed.mapInArrow(_joined(run), "anchor long, ctx long, start long, string binary")
    counts = each.groupBy("string").agg(F.count("*").alias("times")).where("times > 1")
    # Neighbouring starts differ from their rank in the context by the same number.
    rank = F.row_number().over(Window.partitionBy("anchor", "ctx").orderBy("start"))
    runs = each.join(counts, "string", "left_semi").withColumn("run", F.col("start") - rank).groupBy("anchor", "ctx", "run")
    return runs.agg(F.min("start").alias("first"), F.count("*").alias("many")).drop("run")


def spare_short_runs(raw: bytes, gone: np.ndarray, min_words: int) -> None:
    """Unmark those runs of bytes to remove that hold fewer than `min_words` whole words."""

    def in_word(at: int) -> bool:
        return 0 < at < len(raw) and not any(c in b" \t\n\x0b\x0c\r" for c in raw[at - 1 : at + 1])

    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        if len(raw[a:b].split()) - in_word(a) - in_word(b) < min_words:
            gone[a:b] = False


def remove_repeats(docs: DataFrame, folder: str, width: int = 400, with_text: bool = False, min_words: int = 0) -> DataFrame:
    """Remove each byte of a string of `width` bytes that also starts anywhere else in the corpus.

    Texts are UTF-8, a null text is empty, and no string crosses texts. Strings are judged
    on the input. Every row of `docs` stays, with all of its columns but `text`, and gets
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256, in place of any
    columns that have these names already; `with_text` adds the remaining text, without letters that lost some of their bytes. Rows with equal texts
    count as repeats of each other. Runs of fewer than `min_words` whole words stay. `width`
    is at least 17. Work tables are kept in `folder`.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # A text is known by its hash and its size.
    rest = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in (*RESULT, "text")))
    named = docs.select(rest.alias("rest"), text.alias("text"), F.xxhash64(text).alias("tid"), F.octet_length(text).cast("long").alias("size"))

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    listed = staged(_list_contexts(named, width), "contexts")
    # One place stands for all that have the same context: only it is read for the suffix arrays.
    place = F.xxhash64("tid", "size", "at")
    by_context = listed.groupBy("anchor", "ctx").agg(F.count("*").alias("times"), F.min(place).alias("home"))
    by_anchor = by_context.groupBy("anchor").agg(F.sum("times").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    repeated = staged(by_context.join(by_anchor.drop("all"), "anchor"), "repeated")
    found = staged(listed.dropDuplicates(["tid", "size", "at"]).join(repeated, ["anchor", "ctx"]), "found")

    needed_at = found.withColumn("kinds", F.when(place == F.col("home"), F.col("kinds")).otherwise(0))
    lists = needed_at.groupBy("tid", "size").agg(F.collect_list(F.struct("at", "n", "anchor", "ctx", "off", "kinds")).alias("contexts"))
    texts = staged(named.select("tid", "size", "text").join(lists, ["tid", "size"]).dropDuplicates(["tid", "size"]), "texts")

    def needed(crowded: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text, parts in zip(batch.column(0), batch.column(1), strict=True):
                    raw = text.as_py().encode()
                    rows = [(p["anchor"], p["ctx"], raw[p["at"] : p["at"] + p["n"] + width - 1], p["off"]) for p in parts.as_py() if p["kinds"] > 1 and (p["kinds"] > CROWD) == crowded]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["anchor", "ctx", "raw", "off"])

        return texts.select("text", "contexts").mapInArrow(_joined(run, 2000), "anchor long, ctx long, raw binary, off long")

    starts = staged(_sort_contexts(needed(False), width).unionByName(_count_strings(needed(True), width)), "starts")
    # A context that occurs twice repeats as a whole; others where a string of theirs does.
    whole = found.where("times > 1").select("tid", "size", "at", "n")
    partly = found.where("times = 1").join(starts, ["anchor", "ctx"]).select("tid", "size", (F.col("at") + F.col("first")).alias("at"), F.col("many").alias("n"))
    spans = whole.unionByName(partly).groupBy("tid", "size").agg(F.collect_list(F.struct("at", "n")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column(2), batch.column(3), strict=True):
                text = text.as_py().encode()
                raw = np.frombuffer(text, np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                at, n = (c.to_numpy() for c in parts.values.flatten())
                np.add.at(edge, at, 1)
                np.subtract.at(edge, at + n + width - 1, 1)
                gone = np.cumsum(edge[:-1]) > 0
                if min_words:
                    spare_short_runs(text, gone, min_words)
                left = raw[~gone].tobytes()
                rows.append((int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), sha256(left).hexdigest(), left.decode(errors="ignore") if with_text else None))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], ["tid", "size", "n_removed", "n_spans", "kept_sha256", "kept"])

    results = staged(
        texts.select("tid", "size", "text").join(spans, ["tid", "size"]).mapInArrow(cut, "tid long, size long, n_removed long, n_spans long, kept_sha256 string, kept string"), "results"
    )
    plain = named.withColumn("whole_sha256", F.sha2("text", 256))
    out = (plain if with_text else plain.drop("text")).join(results, ["tid", "size"], "left")
    columns = [F.col("size").alias("n_bytes"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_spans"))]
    columns.append(F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
    return out.select("rest.*", *columns, *([F.coalesce("kept", "text").alias("text")] if with_text else []))
