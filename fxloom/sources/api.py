"""The rates API as a partitioned Spark data source.

`spark.read.format("fxrates_api")` splits the requested date range into calendar
months and fetches each month on an executor, one request per partition, so a long
history is fetched in parallel and never passes through the driver. Each response
becomes one row shaped like the payload archive (payload_id, fetched_at,
request_url, http_status, body), ready for the same validation and flattening.

Options:
- `start`, `end`: inclusive ISO dates (`end` defaults to today);
- `symbols`: comma-separated quote codes; several lists, parted by `|`, are requested one by one;
- `requests`: lines of `START..END?symbols=LIST`, requested as they are instead of the months of a range;
- `base_url`: the API root, requests go to `{base_url}/{start}..{end}?symbols=...`;
- `mirror`: a folder of recorded responses `{start}..{end}.json` read instead of
  the network (an absent file reads as HTTP 404);
- `recorded`: a folder written by `record_responses` that answers instead of the network, errors included;
- `now`: the ISO time that responses are marked with, each further try a second later (default: the time
  of each response);
- `tries`: how often a request is made until it succeeds (default 1); every response gives a row;
- `wait`: seconds before another try (default 1);
- `timeout`: seconds per request (default 30).

An HTTP error is kept as a row with its status, so the extract step quarantines it
with the reason instead of losing the rest of the range.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fxloom.sources.recordings import newest_responses, record_responses, recorded_response

SCHEMA = "payload_id bigint, fetched_at timestamp, request_url string, http_status int, body string"


def month_ranges(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar-month pieces of an inclusive date range."""
    out, cur = [], start
    while cur <= end:
        nxt = (cur.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        out.append((cur, min(end, nxt - dt.timedelta(days=1))))
        cur = nxt
    return out


class RequestPartition(InputPartition):
    """Requests (START..END?symbols=LIST) that one task makes in turn."""

    def __init__(self, requests: list[str]):
        super().__init__(tuple(requests))
        self.requests = requests


class RatesApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.requests = options.get("requests", "").splitlines()
        self.base_url = options.get("base_url", "").rstrip("/")
        self.mirror = options.get("mirror")
        self.recorded = options.get("recorded")
        self.now = options.get("now")
        self.timeout = float(options.get("timeout", "30"))
        self.tries = int(options.get("tries", "1"))
        self.wait = float(options.get("wait", "1"))

    def partitions(self):
        if "requests" in self.options:
            return [RequestPartition([r]) for r in self.requests]
        end = self.options.get("end")
        months = month_ranges(dt.date.fromisoformat(self.options["start"]), dt.date.fromisoformat(end) if end else dt.date.today())
        lists = self.options.get("symbols", "").split("|")
        return [RequestPartition([f"{a}..{b}?symbols={symbols}" for symbols in lists]) for a, b in months]

    def _fetch(self, url: str, request: str, attempt: int) -> tuple[int, str | None]:
        if self.recorded:
            return recorded_response(self.recorded, request, attempt)
        if self.mirror:
            path = os.path.join(self.mirror, f"{request.partition('?')[0]}.json")
            if not os.path.exists(path):
                return 404, '{"message": "not found"}'
            with open(path, encoding="utf-8") as f:
                return 200, f.read()
        import urllib.error
        import urllib.request

        if attempt > 1:
            time.sleep(self.wait)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")

    def read(self, partition: RequestPartition):
        for request in partition.requests:
            url = f"{self.base_url}/{request}".lstrip("/")
            for attempt in range(1, self.tries + 1):
                status, body = self._fetch(url, request, attempt)
                fetched = dt.datetime.now(dt.timezone.utc)
                if self.now:
                    fetched = dt.datetime.fromisoformat(self.now) + dt.timedelta(seconds=attempt - 1)
                digest = hashlib.blake2b(f"{url}|{fetched.isoformat()}".encode(), digest_size=8).digest()
                yield (int.from_bytes(digest, "big", signed=True), fetched, url, status, body)
                if status == 200:
                    break


class RatesApiDataSource(DataSource):
    """Register with `spark.dataSource.register(RatesApiDataSource)`."""

    @classmethod
    def name(cls) -> str:
        return "fxrates_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RatesApiReader(self.options)


def read_api(spark, start: str, end: str, symbols: list[str], base_url: str = "", mirror: str | None = None, **options: str):
    """Fetch a date range from the API (or a mirror) as payload rows; `options` are the source's further ones."""
    spark.dataSource.register(RatesApiDataSource)
    r = spark.read.format("fxrates_api").options(**options).option("start", start).option("end", end).option("symbols", ",".join(symbols))
    if base_url:
        r = r.option("base_url", base_url)
    if mirror:
        r = r.option("mirror", mirror)
    return r.load()


def request_api(spark, requests: list[str], **options: str):
    """Make requests (START..END?symbols=LIST), one a task, and return every response as a payload row."""
    if not requests:
        return spark.createDataFrame([], SCHEMA)
    spark.dataSource.register(RatesApiDataSource)
    return spark.read.format("fxrates_api").options(**options).option("requests", "\n".join(requests)).load()


def replay_api(spark, archived, start: str, end: str, folder: str, now: dt.datetime):
    """Fetch a date range for every list of symbols in `archived`, whose newest responses answer.

    They are written to `folder`, which must exist. Each month of the range and list gives one row.
    """
    recorded = newest_responses(archived)
    record_responses(recorded, folder)
    lists = [r[0] for r in recorded.select("symbols").distinct().collect()]
    if not lists:
        return spark.createDataFrame([], SCHEMA)
    return read_api(spark, start, end, ["|".join(lists)], recorded=folder, now=now.isoformat())
