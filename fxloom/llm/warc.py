"""Web archives compressed by record, with a dictionary made from each archive's own records.

An archive (`.warc.zst`) starts with a skippable frame that holds the dictionary; each
record follows as a frame of its own, so a reader can start at any of them. A page whose
content another page already has becomes a revisit record without a payload.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from hashlib import sha256
from struct import pack, unpack
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.files import finished_file, open_file
from fxloom.llm.skew import spread_join

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records in an archive; a task holds one archive's records at a time.
ARCHIVE_BYTES = 64_000_000
DICTIONARY_BYTES = 65_536
#: A dictionary is made from records spread over the whole archive, this many bytes of them.
SAMPLE_BYTES = 60 * DICTIONARY_BYTES

ROWS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages with the digest of their payload and, for a revisit, the page that it repeats.

    Of pages with equal payloads of at least `least_bytes` the one with the smallest page_id
    is the response. A null html is an empty payload. Rows with a null page_id come after
    all others; rows that repeat a response's page_id are responses too.
    """
    full = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    groups = full.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = spread_join(full, groups.where("n > 1").drop("n"), ["digest"])
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return joined.withColumn("refers_to", F.when(revisit, F.col("first"))).drop("first")


def _record(page: int | None, url: str | None, html: str, digest: str, first: int | None, date: str) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from records spread over the archive; empty if they are too few to learn from."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> list[str]:
    """Write pages (`mark_revisits`) as archives in the folder; the archives' names."""

    def save(records: list[bytes], part: int, k: int) -> str:
        words = make_dictionary(records)
        packer = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        with finished_file(folder, name := f"part-{part:06d}-{k:04d}.warc.zst") as out:
            out.write(pack("<II", DICTIONARY_FRAME, len(words)) + words)
            for record in records:
                out.write(packer.compress(record))
        return name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, names = TaskContext.get().partitionId(), [], 0, []
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                held.append(_record(*(x.as_py() for x in row), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    names.append(save(held, part, len(names)))
                    held, size = [], 0
        if held:
            names.append(save(held, part, len(names)))
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    rows = pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "name string")
    return sorted(r["name"] for r in rows.collect())  # a row for each archive


def read_records(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an archive."""
    with open_file(folder, name) as f:
        magic, size = unpack("<II", f.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{name} does not start with a dictionary frame")
        words = f.read(size)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        with io.BufferedReader(reader.stream_reader(f, read_across_frames=True), 1 << 20) as text:
            while text.readline():
                fields = {}
                while line := text.readline().decode().rstrip("\r\n"):
                    key, _, value = line.partition(": ")
                    fields[key] = value
                yield fields, text.read(int(fields["Content-Length"]))
                text.read(4)


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, names: list[str], with_payload: bool = True) -> DataFrame:
    """One row for each record; a payload that does not match its digest is an error."""

    def rows(name: str) -> Iterator[tuple]:
        for fields, block in read_records(folder, name):
            http, _, payload = block.partition(b"\r\n\r\n")
            digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
            if kind == "response" and sha256(payload).hexdigest() != digest:
                raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
            size = int(http.rpartition(b"Content-Length: ")[2])
            kept = payload if with_payload and kind == "response" else None
            yield _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, _page(fields.get("WARC-Refers-To")), size, digest, kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in ROWS.split(", ")]
        for batch in batches:
            for name in batch.column(0):
                held = []
                for row in rows(name.as_py()):
                    held.append(row)
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), kinds, strict=True)], names)

    return spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names))).mapInArrow(run, ROWS)
