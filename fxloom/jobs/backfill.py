"""Jobs that fill the gaps of a running warehouse: a currency or dates that it lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import norm_arg
from fxloom.jobs.clock import Clock
from fxloom.jobs.steps import EmptyBatch, append_new_dates, extract, run_step, write_counted
from fxloom.jobs.warehouse import RunLog, Warehouse, with_audit
from fxloom.operators.cross import pairs_of_currency
from fxloom.operators.legs import clean_legs
from fxloom.operators.quality import require_clean
from fxloom.operators.warehouse import conform_daily
from fxloom.operators.ytd import ytd_rows
from fxloom.sources.api import request_api
from fxloom.sources.payloads import fetched_legs
from fxloom.sources.recordings import REQUEST
from fxloom.sources.schemas import KEY


def _of(fact: DataFrame, code: str) -> DataFrame:
    return fact.where((F.col("base_currency") == code) | (F.col("quote_currency") == code))


def add_currency(wh: Warehouse, run_id: str, code: str, legs: DataFrame, now: dt.datetime | str, name: str | None = None) -> DataFrame:
    """Add a currency to the warehouse: its pairs with every stored currency, and their YTD metrics.

    Only dates that the warehouse has are filled, and rows of other pairs are not rewritten.
    Returns the rows added to the daily fact; a second run adds none. A run that stopped
    between the two facts is finished by the next one.
    """
    clock, runs, code = Clock(now), RunLog(wh), norm_arg(code)
    wh.activate_currency(code, clock.start, name)
    path = wh.stage_path(run_id, "cross_rates")

    def transform() -> int:
        pairs = pairs_of_currency(wh.daily(), clean_legs(legs, wh.codes()), code)
        return write_counted(pairs.join(_of(wh.daily(), code).select(*KEY), KEY, "left_anti"), path)

    found = run_step(runs, clock, "transform", transform)
    added = wh.spark.read.parquet(path)

    def load() -> int:
        if not _of(wh.ytd(), code).isEmpty():
            # Some of its dates were stored before, and their later metrics change.
            return wh.append_daily(added, clock.start) if found else 0
        require_clean(added, wh.codes())
        wh.append_years(conform_daily(added, clock.start), wh.daily_path)
        wh.append_years(with_audit(ytd_rows(_of(wh.daily(), code)), clock.start), wh.ytd_path)
        return found

    run_step(runs, clock, "load", load)
    return added


def lacking_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The requests whose range, both ends included, holds a weekday that is not among the `stored` dates."""
    ranges = requests.where("start_date <= end_date").select("start_date", "end_date").distinct()
    days = ranges.select("*", F.explode(F.sequence("start_date", "end_date")).alias("rate_date")).where(F.weekday("rate_date") < 5)
    return requests.join(days.join(stored, "rate_date", "left_anti"), ["start_date", "end_date"], "left_semi")


def catch_up(wh: Warehouse, run_id: str, requests: DataFrame, codes: DataFrame, now: dt.datetime | str, tries: int = 3, **api: str) -> DataFrame:
    """Fetch the requests that may bring dates the warehouse lacks, and load those dates.

    A request (request, start_date, end_date, symbols) is made up to `tries` times until it
    succeeds; one that never does leaves the others alone. Every answer joins the archive.
    `api` holds further options of the API source. Returns a row for each request made: its
    tries, last status and legs on new dates. Started again with its run_id, a stopped run
    does not repeat requests that were answered and archived.
    """
    clock, runs = Clock(now), RunLog(wh)
    answers_path, report_path = wh.stage_path(run_id, "responses"), wh.stage_path(run_id, "requests")

    def fetch() -> int:
        stored = wh.daily().select("rate_date").distinct()
        if not wh.marked(run_id, "fetched"):
            # At most one row for each range of the calendar and list of symbols.
            lacking = [r["request"] for r in lacking_requests(requests, stored).select("request").distinct().collect()]
            answers = request_api(wh.spark, lacking, tries=str(tries), now=clock.start.isoformat(), **api)
            # Written before anything else reads them, so that no request is made twice.
            answers.write.mode("overwrite").parquet(answers_path)
            answers = wh.spark.read.parquet(answers_path)
            _request_report(answers, codes, stored).write.mode("overwrite").parquet(report_path)
            wh.archive_payloads(answers)
            wh.mark(run_id, "fetched")
        try:
            return extract(wh, run_id, wh.spark.read.parquet(answers_path), codes)
        except EmptyBatch:  # nothing was published on the missing dates, as on holidays
            return 0

    run_step(runs, clock, "extract", fetch)
    append_new_dates(wh, run_id, codes, clock, runs)
    return wh.spark.read.parquet(report_path)


def _request_report(answers: DataFrame, codes: DataFrame, stored: DataFrame) -> DataFrame:
    """Tries, last status and legs on dates that are not `stored`, for each request."""
    legs = fetched_legs(answers, codes).join(stored, "rate_date", "left_anti").groupBy("payload_id").agg(F.count("*").alias("legs"))
    part = [F.regexp_extract("request_url", REQUEST, k) for k in (1, 2, 3)]
    # Only the last try of a request can hold legs.
    return answers.join(legs, "payload_id", "left").groupBy(
        part[0].cast("date").alias("start_date"), part[1].cast("date").alias("end_date"), part[2].alias("symbols")
    ).agg(
        F.count("*").cast("int").alias("tries"),
        F.max_by("http_status", "fetched_at").alias("http_status"),
        F.coalesce(F.sum("legs"), F.lit(0)).alias("new_legs"),
    )
