"""Filling the gaps of a warehouse: a new currency, and dates fetched again, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxloom.jobs import backfill
from fxloom.jobs.warehouse import Warehouse
from fxloom.operators.ytd import ytd_rows
from fxloom.session import new_run_dir
from fxloom.sources.recordings import archived_requests, record_responses, responses_in_order
from fxloom.sources.schemas import RATE_PAYLOADS
from tests.compare import rows_of
from tests.helpers import codes_df, d, daily_df, legs_df

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _warehouse(spark, codes, rows):
    wh = Warehouse(spark, new_run_dir(spark, "t-backfill"))
    wh.create(codes)
    wh.seed(daily_df(spark, rows), NOW)
    return wh


def _same_ytd(wh):
    """The stored YTD fact holds what a full recomputation gives."""
    want = ytd_rows(wh.daily())
    return rows_of(wh.ytd().select(*want.columns).collect()) == rows_of(want.collect())


STORED = [("2024-01-02", "EUR", "NOK", 10), ("2024-01-02", "NOK", "EUR", "0.1"), ("2024-01-03", "NOK", "SEK", 1), ("2024-01-04", "EUR", "NOK", 12)]


def test_a_new_currency_gets_its_pairs_and_nothing_else_changes(spark):
    codes = codes_df(spark, ("EUR", "NOK", "SEK")).unionByName(codes_df(spark, ("CZK",)).withColumn("is_active", F.lit(False)))
    wh = _warehouse(spark, codes, STORED)
    before = rows_of(wh.daily().collect()), rows_of(wh.ytd().collect())
    # No leg on the 4th; the 5th is not stored.
    legs = legs_df(spark, {"2024-01-02": {"CZK": 25, "NOK": 99}, "2024-01-03": {"CZK": 20}, "2024-01-05": {"CZK": 30}})
    added = {(r.rate_date.day, r.base_currency, r.quote_currency): r.exchange_rate for r in backfill.add_currency(wh, "a", " czk", legs, NOW).collect()}
    assert added == {
        (2, "EUR", "CZK"): 25, (2, "CZK", "EUR"): Decimal("0.04"), (2, "NOK", "CZK"): Decimal("2.5"), (2, "CZK", "NOK"): Decimal("0.4"),
        (3, "EUR", "CZK"): 20, (3, "CZK", "EUR"): Decimal("0.05"),
    }
    others = "base_currency <> 'CZK' AND quote_currency <> 'CZK'"
    assert (rows_of(wh.daily().where(others).collect()), rows_of(wh.ytd().where(others).collect())) == before
    assert _same_ytd(wh) and wh.codes().where("currency_code = 'CZK' AND is_active").count() == 1 and wh.codes().count() == 4
    assert backfill.add_currency(wh, "b", "CZK", legs, NOW).count() == 0 and wh.daily().count() == 10
    # A leg that arrives later joins the stored ones, and their metrics follow.
    late = legs_df(spark, {"2024-01-04": {"CZK": 24}})
    assert backfill.add_currency(wh, "c", "CZK", late, NOW).count() == 4 and _same_ytd(wh)
    assert [r.status for r in wh.run_log().where("pipeline_step = 'load'").collect()].count("success") == 3


def test_a_stopped_addition_is_finished_by_the_next_run(spark, monkeypatch):
    wh = _warehouse(spark, codes_df(spark, ("EUR", "NOK", "SEK")), STORED)
    legs = legs_df(spark, {"2024-01-02": {"ISK": 150}})
    append = Warehouse.append_years

    def stop(self, rows, path):
        if path == self.ytd_path:
            raise RuntimeError("stopped between the facts")
        append(self, rows, path)

    monkeypatch.setattr(Warehouse, "append_years", stop)
    with pytest.raises(RuntimeError):
        backfill.add_currency(wh, "run", "ISK", legs, NOW, name="Icelandic Krona")
    monkeypatch.undo()
    backfill.add_currency(wh, "run", "ISK", legs, NOW)
    assert _same_ytd(wh) and wh.daily().where("base_currency = 'ISK'").count() == 2
    assert wh.codes().where("currency_code = 'ISK'").first()["currency_name"] == "Icelandic Krona"


def _answers(spark, *rows):
    """Made-up API responses: (id, request, status, body), fetched in the order of their ids."""
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, at + dt.timedelta(hours=i), f"https://rates.example/v1/{url}", status, body) for i, url, status, body in rows], RATE_PAYLOADS)


def test_only_lacking_ranges_are_requested_and_failures_tried_again(spark):
    codes = codes_df(spark, ("EUR", "NOK", "SEK"))
    wh = _warehouse(spark, codes, STORED)
    body = '{"base": "EUR", "rates": {"2024-01-04": {"NOK": 99}, "2024-01-05": {"NOK": 12.5, "SEK": 11}}}'
    recorded = _answers(
        spark,
        (1, "2024-01-02..2024-01-04?symbols=NOK", 200, body),  # every date is stored
        (2, "2024-01-06..2024-01-07?symbols=NOK", 200, body),  # a weekend
        (3, "2024-01-04..2024-01-05?symbols=NOK,SEK", 500, "down"),
        (4, "2024-01-04..2024-01-05?symbols=NOK,SEK", 200, body),
        (5, "2024-02-01..2024-02-02?symbols=NOK", 429, None),
        (6, "2024-02-05..2024-02-05?symbols=NOK", 200, '{"base": "EUR", "ra'),
    )
    recorded = recorded.unionByName(recorded.where("payload_id = 3"))
    folder = new_run_dir(spark, "t-recorded")
    record_responses(responses_in_order(recorded, tries=3), folder)
    report = backfill.catch_up(wh, "a", archived_requests(recorded), codes, NOW, recorded=folder)
    assert {tuple(r)[1:] for r in report.collect()} == {
        (d("2024-01-05"), "NOK,SEK", 2, 200, 2), (d("2024-02-02"), "NOK", 3, 429, 0), (d("2024-02-05"), "NOK", 1, 200, 0)
    }
    assert wh.payloads().count() == 6 and wh.payloads().select("payload_id").distinct().count() == 6
    assert wh.daily().where("rate_date = '2024-01-05'").count() == 6 and wh.daily().count() == 10 and _same_ytd(wh)
    # What is still lacking is requested again and adds nothing; a warehouse that lacks nothing requests nothing.
    again = backfill.catch_up(wh, "b", archived_requests(recorded), codes, NOW, recorded=folder)
    assert {(r.end_date.month, r.new_legs) for r in again.collect()} == {(2, 0)} and wh.daily().count() == 10
    none = backfill.catch_up(wh, "c", archived_requests(recorded.where("payload_id < 5")), codes, NOW, recorded=folder)
    assert none.count() == 0 and wh.daily().count() == 10
