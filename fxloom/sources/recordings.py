"""Recorded API responses, one file for each try of a request, which answer in place of the network."""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.sources.payloads import unique_payloads

#: A request as it ends a URL: START..END?symbols=LIST.
REQUEST = r"(\d{4}-\d{2}-\d{2})\.\.(\d{4}-\d{2}-\d{2})\?symbols=(.*)$"


def _file(folder: str, request: str, attempt: int) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    return store, f"{root}/{sha256(request.encode()).hexdigest()}-{attempt}"


def archived_requests(archived: DataFrame) -> DataFrame:
    """The distinct requests of an archive (request, start_date, end_date, symbols)."""
    request, start, end, symbols = (F.regexp_extract("request_url", REQUEST, k) for k in range(4))
    days = [F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))) for day in (start, end)]
    found = archived.where(F.col("request_url").rlike(REQUEST))
    return found.select(request.alias("request"), days[0].alias("start_date"), days[1].alias("end_date"), symbols.alias("symbols")).distinct()


def responses_in_order(archived: DataFrame, tries: int) -> DataFrame:
    """The first `tries` archived responses to each request (request, attempt, http_status, body), oldest first."""
    known = unique_payloads(archived.where(F.col("request_url").rlike(REQUEST))).withColumn("request", F.regexp_extract("request_url", REQUEST, 0))
    attempt = F.row_number().over(Window.partitionBy("request").orderBy("fetched_at", "payload_id"))
    return known.select("request", attempt.alias("attempt"), "http_status", "body").where(F.col("attempt") <= tries)


def newest_responses(archived: DataFrame) -> DataFrame:
    """The newest archived response to each request (request, symbols, attempt, http_status, body): by fetched_at, then payload_id."""
    known = archived.where(F.col("request_url").rlike(REQUEST)).select(
        F.regexp_extract("request_url", REQUEST, 0).alias("request"), F.regexp_extract("request_url", REQUEST, 3).alias("symbols"), "fetched_at", "payload_id", "http_status", "body"
    )
    # The newest one is chosen without its body, which only the chosen rows need.
    newest = known.groupBy("request").agg(F.max(F.struct("fetched_at", "payload_id")).alias("_top")).select("request", "_top.*")
    return known.join(newest, ["request", "fetched_at", "payload_id"]).dropDuplicates(["request"]).drop("payload_id", "fetched_at").withColumn("attempt", F.lit(1))


def record_responses(responses: DataFrame, folder: str) -> int:
    """Write each response (request, attempt, http_status, body) to a file of `folder`; their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request, attempt, status, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, path = _file(folder, request, attempt)
                with store.open_output_stream(path) as out:
                    out.write(json.dumps([status, body]).encode())
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    written = responses.select("request", "attempt", "http_status", "body").mapInArrow(run, "n long")
    return written.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def recorded_response(folder: str, request: str, attempt: int = 1) -> tuple[int, str | None]:
    """Status and body recorded for a try of a request, or else for the try before it.

    A request without any recording gets 404 and an empty body.
    """
    for n in range(attempt, 0, -1):
        store, path = _file(folder, request, n)
        if store.get_file_info(path).type == fs.FileType.File:
            with store.open_input_stream(path) as f:
                status, body = json.loads(f.read())
            return status, body
    return 404, ""
