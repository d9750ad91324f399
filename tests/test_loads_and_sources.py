"""Loads of new dates, archived requests, consensus rates and stored YTD reports, on small inputs."""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from fxloom.jobs import steps
from fxloom.jobs.warehouse import Warehouse
from fxloom.operators import lookups
from fxloom.operators.ytd import ytd_rows
from fxloom.session import new_run_dir
from fxloom.sources.api import replay_api
from fxloom.sources.schemas import RATE_LEGS, RATE_PAYLOADS
from tests.compare import rows_of
from tests.helpers import T0, codes_df, d, daily_df, legs_df

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _payloads(spark, *rows):
    """Made-up API responses: (id, request, status, body)."""
    return spark.createDataFrame([(i, T0, f"https://rates.example/v1/{url}", status, body) for i, url, status, body in rows], RATE_PAYLOADS)


def test_only_new_dates_are_loaded(spark, caplog):
    wh, codes = Warehouse(spark, new_run_dir(spark, "t-new")), codes_df(spark)
    wh.create(codes)
    wh.seed(daily_df(spark, [("2024-01-02", "EUR", "NOK", 11), ("2024-01-04", "EUR", "NOK", 13)]), NOW)
    body = '{"base": "EUR", "rates": {"2024-01-02": {"NOK": 99}, "2024-01-03": {"NOK": 12.5}}}'
    archive = _payloads(spark, (1, "x", 200, body))
    added = steps.load_new_dates(wh, "a", archive, codes, NOW)
    assert {(r.rate_date, r.base_currency, r.exchange_rate) for r in added.collect()} == {(d("2024-01-03"), "EUR", Decimal("12.5")), (d("2024-01-03"), "NOK", Decimal("0.08"))}
    assert steps.load_new_dates(wh, "b", archive, codes, NOW).count() == 0
    rates = {r.rate_date.day: r.exchange_rate for r in wh.daily().where("base_currency = 'EUR'").collect()}
    assert rates == {2: 11, 3: Decimal("12.5"), 4: 13}
    columns = ytd_rows(wh.daily()).columns
    assert rows_of(wh.ytd().select(*columns).collect()) == rows_of(ytd_rows(wh.daily()).collect())


def test_load_counts_summary_and_rejected_legs(spark, caplog):
    wh, codes = Warehouse(spark, new_run_dir(spark, "t-counts")), codes_df(spark)
    wh.seed(daily_df(spark, [("2024-01-02", "EUR", "NOK", 11)]), NOW)
    good = legs_df(spark, {"2024-01-02": {"NOK": 12.5}})
    bad = spark.createDataFrame([(d("2024-01-02"), "EUR", "NOK", -1.0, -5), (d("2024-01-02"), None, "NOK", 2.0, 9)], RATE_LEGS)
    steps.transform(wh, "run", good.unionByName(bad), codes)
    rejected = spark.read.parquet(wh.stage_path("run", "rejected_legs"))
    assert {(r.seq, r.reason) for r in rejected.collect()} == {(-5, "bad_rate"), (9, "bad_base")}
    with caplog.at_level(logging.INFO, logger="fxloom.jobs.steps"):
        assert steps.load(wh, "run", codes, NOW) == 4
    assert "'inserted': 1, 'updated': 1, 'ytd_rows': 2" in caplog.text and "'daily_rows': 2" in caplog.text


def test_requests_are_answered_archived_and_loadable(spark):
    body = '{"base": "EUR", "rates": {"2024-01-02": {"NOK": 12.5}}}'
    recorded = _payloads(
        spark, (1, "2024-01-01..2024-01-31?symbols=NOK", 500, "down"), (2, "2024-01-01..2024-01-31?symbols=NOK", 200, body), (3, "2024-02-01..2024-02-10?symbols=NOK", 503, None)
    )
    wh, codes = Warehouse(spark, new_run_dir(spark, "t-fetch")), codes_df(spark)
    wh.archive_payloads(replay_api(spark, recorded.unionByName(recorded), "2024-01-01", "2024-02-10", new_run_dir(spark, "t-replay"), NOW))
    wh.archive_payloads(replay_api(spark, recorded, "2024-03-05", "2024-03-06", new_run_dir(spark, "t-replay"), NOW))
    got = {(r.request_url, r.http_status, r.body) for r in wh.payloads().collect()}
    assert got == {("2024-01-01..2024-01-31?symbols=NOK", 200, body), ("2024-02-01..2024-02-10?symbols=NOK", 503, None), ("2024-03-05..2024-03-06?symbols=NOK", 404, "")}
    assert wh.payloads().select("payload_id").distinct().count() == 3
    steps.rates_job(wh, "run", wh.payloads(), codes, NOW)
    assert wh.daily().count() == 2


def test_reports_read_the_daily_or_the_stored_ytd_fact(spark):
    rows = [(f"2024-0{m}-{day}", b, q, rate + m) for m in (1, 2) for day in (10, 29) for b, q, rate in (("EUR", "NOK", 10), ("NOK", "EUR", 1), ("EUR", "SEK", 11))]
    wh = Warehouse(spark, new_run_dir(spark, "t-stored"))
    wh.seed(daily_df(spark, [*rows, ("2023-12-29", "EUR", "NOK", 9)]), NOW)
    reports = [lookups.latest_ytd, lookups.latest_ytd_for, lookups.current_ytd, lookups.ytd_leaderboard, lookups.currency_strength, lookups.ytd_year_end]
    for report in [*reports, lambda f: lookups.month_end_ytd(f, as_of="2024-02-29"), lambda f: lookups.month_end_last_observed(f, as_of="2024-02-29")]:
        computed, stored = report(wh.daily()).collect(), report(wh.ytd()).collect()
        assert computed and rows_of(stored) == rows_of(computed)
