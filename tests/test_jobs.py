"""The rates job on a private warehouse: idempotence, restarts, stages and refusals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxloom.jobs import steps
from fxloom.jobs.warehouse import Warehouse
from fxloom.operators.quality import BatchRefused
from fxloom.operators.warehouse import KeyExists, append_daily, conform_daily
from fxloom.operators.ytd import ytd_rows
from fxloom.session import new_run_dir
from fxloom.sources import stage
from fxloom.sources.schemas import CROSS_RATES, KEY, RATE_PAYLOADS
from fxloom.sources.tables import read_table
from tests.compare import rows_of

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return read_table(spark, sf0001, "rate_payloads"), read_table(spark, sf0001, "currency_codes"), read_table(spark, sf0001, "fx_rates_daily")


def _warehouse(spark, daily, label):
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.seed(daily, NOW)
    return wh


def test_rerun_adds_nothing_and_keeps_creation_times(spark, inputs):
    payloads, codes, daily = inputs
    wh = _warehouse(spark, daily, "t-rerun")
    steps.rates_job(wh, "a", payloads, codes, NOW)
    first = {tuple(r[:3]): r for r in wh.daily().collect()}
    steps.rates_job(wh, "b", payloads, codes, NOW + dt.timedelta(days=1))
    second = {tuple(r[:3]): r for r in wh.daily().collect()}
    assert set(first) == set(second)
    assert wh.daily().groupBy(*KEY).count().where("count > 1").count() == 0
    assert wh.ytd().groupBy(*KEY).count().where("count > 1").count() == 0
    for k, r in second.items():
        assert r.exchange_rate == first[k].exchange_rate and r.created_at == first[k].created_at


def test_resume_equals_uninterrupted_run(spark, inputs):
    payloads, codes, daily = inputs
    whole = _warehouse(spark, daily, "t-whole")
    steps.rates_job(whole, "run", payloads, codes, NOW)
    stopped = _warehouse(spark, daily, "t-stop")
    with pytest.raises(steps.StepFailed):
        steps.rates_job(stopped, "run", payloads, codes, NOW, stop_after_daily=True)
    steps.rates_job(stopped, "run", payloads, codes, NOW)
    cols = [c for c in whole.ytd().columns if c not in ("created_at", "updated_at")]
    assert rows_of(stopped.ytd().select(*cols).collect()) == rows_of(whole.ytd().select(*cols).collect())
    assert rows_of(whole.ytd().select(*cols[:-1]).collect()) == rows_of(ytd_rows(whole.daily()).collect())
    # Both attempts start their clock at the same instant, so compare events, not order.
    log = [(r.pipeline_step, r.status) for r in stopped.run_log().collect()]
    assert log.count(("load", "failed")) == 1 and log.count(("load", "success")) == 1
    assert log.count(("extract", "success")) == 1 and log.count(("transform", "success")) == 1


@pytest.mark.parametrize("whole", [False, True])
@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_a_publish_stopped_between_moves_is_finished(spark, monkeypatch, whole, moves):
    def rates(rate, *years):
        rows = [(dt.date(y, 3, 1), "EUR", "NOK", Decimal(rate)) for y in years]
        return conform_daily(spark.createDataFrame(rows, CROSS_RATES), NOW)

    wh = Warehouse(spark, new_run_dir(spark, "t-moves"))
    wh.write_partitions(rates(10, 2020, 2021, 2022), wh.daily_path)
    assert wh.stage(rates(11, 2021, 2022, 2023), "run", "fx_rates_daily", n=F.count("rate_year")) == {"n": 3}
    move, done = Warehouse._move, []

    def stop(self, source, target):
        if len(done) == moves:
            raise OSError("stopped")
        done.append(source)
        move(self, source, target)

    monkeypatch.setattr(Warehouse, "_move", stop)
    with pytest.raises(OSError):
        wh.publish("run", "fx_rates_daily", whole)
    assert not wh.marked("run", "publish_fx_rates_daily")
    monkeypatch.undo()
    wh.publish("run", "fx_rates_daily", whole)
    found = {r.rate_year: int(r.exchange_rate) for r in wh.daily().collect()}
    assert found == ({} if whole else {2020: 10}) | {2021: 11, 2022: 11, 2023: 11}
    replaced = spark.read.parquet(wh.stage_path("run", "_replaced/fx_rates_daily/*/*"))
    assert replaced.count() == (3 if whole else 2) and {int(r.exchange_rate) for r in replaced.collect()} == {10}


def test_failed_extract_stops_the_run(spark, inputs):
    _, codes, daily = inputs
    # Made-up archive whose only response is truncated JSON.
    bad = spark.createDataFrame([(1, NOW, "u", 200, '{"amount":')], RATE_PAYLOADS)
    wh = _warehouse(spark, daily, "t-fail")
    with pytest.raises(steps.StepFailed):
        steps.rates_job(wh, "run", bad, codes, NOW)
    log = sorted((r.pipeline_step, r.status) for r in wh.run_log().collect())
    assert log == [("extract", "failed"), ("extract", "running")]
    failed = wh.run_log().where("status = 'failed'").first()
    assert failed.error_message and failed.duration_seconds is not None


def test_stage_round_trip_and_header_check(spark, sf0001):
    cross = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "EUR", "NOK", None), (dt.date(2024, 1, 2), "NOK", "EUR", Decimal("0.08849558"))], CROSS_RATES
    )
    path = new_run_dir(spark, "t-stage")
    stage.write_stage(cross, path)
    assert rows_of(stage.read_stage(spark, path, CROSS_RATES).collect()) == rows_of(cross.collect())
    swapped = cross.select("rate_date", "quote_currency", "base_currency", "exchange_rate")
    other = new_run_dir(spark, "t-stage-bad")
    stage.write_stage(swapped, other)
    with pytest.raises(Exception):
        stage.read_stage(spark, other, CROSS_RATES).collect()


def test_append_refuses_existing_keys(spark, inputs):
    _, _, daily = inputs
    batch = daily.limit(3).select(*KEY, "exchange_rate", "source")
    with pytest.raises(KeyExists):
        append_daily(daily, batch, NOW)


def test_load_refuses_a_bad_batch(spark, inputs):
    _, codes, daily = inputs
    wh = _warehouse(spark, daily, "t-refuse")
    bad = daily.limit(5).select(*KEY, F.lit(None).cast("decimal(18,8)").alias("exchange_rate"))
    with pytest.raises(BatchRefused):
        steps.stage_load(wh, "run", bad, codes, NOW)


def test_views_and_dimension(spark, inputs):
    from fxloom.jobs.warehouse import currency_dimension, register_views

    _, _, daily = inputs
    wh = _warehouse(spark, daily, "t-views")
    dim = currency_dimension(spark, NOW)
    assert sorted(r.currency_code for r in dim.collect()) == ["CZK", "DKK", "EUR", "NOK", "PLN", "RON", "SEK"]
    register_views(wh, dim)
    n_pairs = daily.select("base_currency", "quote_currency").distinct().count()
    assert spark.sql("SELECT count(*) FROM vw_latest_fx_rates").first()[0] == n_pairs
    assert spark.sql("SELECT count(*) FROM vw_latest_ytd WHERE ytd_days_count >= 1").first()[0] == n_pairs


def test_create_is_rerunnable_and_append_checks(spark, inputs):
    from fxloom.jobs.warehouse import currency_dimension

    _, _, daily = inputs
    wh = Warehouse(spark, new_run_dir(spark, "t-create"))
    wh.create(currency_dimension(spark, NOW))
    assert wh.daily().count() == 0
    batch = daily.where("base_currency IN ('EUR','NOK') AND quote_currency IN ('EUR','NOK')").select(*KEY, "exchange_rate")
    n = wh.append_daily(batch, NOW)
    assert n == batch.count() and wh.daily().count() == n
    wh.create(currency_dimension(spark, NOW))
    assert wh.daily().count() == n
    with pytest.raises(KeyExists):
        wh.append_daily(batch, NOW)
    wh.create(currency_dimension(spark, NOW), replace=True)
    assert wh.daily().count() == 0


def test_restated_months_are_moved_into_place_and_others_stay(spark):
    from fxloom.jobs import restate
    from fxloom.sources.schemas import FX_RATES_DAILY

    def rates(january):
        at, days = dt.datetime(2024, 3, 1), ((dt.date(2024, 1, 5), january), (dt.date(2024, 2, 5), "10"))
        return spark.createDataFrame([(day, "EUR", "SEK", Decimal(rate), None, at, at, 2024) for day, rate in days], FX_RATES_DAILY)

    def months(path):
        p, fs = wh._fs_path(path)
        return {m.getPath().getName(): {f.getPath().getName() for f in fs.listStatus(m.getPath())} for m in fs.listStatus(p) if m.isDirectory()}

    wh = Warehouse(spark, new_run_dir(spark, "t-months"))
    wh.write_partitions(rates("10"), wh.daily_path)
    sales = [(1, dt.date(2024, 1, 5), 7, Decimal("100"), " sek"), (1, dt.date(2024, 1, 5), 7, Decimal("100"), " sek"), (2, dt.date(2024, 1, 5), 7, Decimal("5"), "EUR"), (3, dt.date(2024, 2, 5), 7, Decimal("100"), "SEK")]
    restate.store_conversions(wh, spark.createDataFrame(sales, "sale_id long, sale_date date, product_id long, amount_local_currency decimal(18,2), local_currency string"))
    stored, before = months(wh.path(restate.CONVERSIONS)), restate.keep_rates(wh, "run")
    wh.write_partitions(rates("20"), wh.daily_path)
    report = restate.restate_sales(wh, "run", before).collect()
    assert [tuple(r) for r in report] == [(dt.date(2024, 1, 1), "SEK", 1, 1, Decimal("10.00"), Decimal("5.00"), Decimal("-5.00"))]
    assert {r["sale_id"]: r["amount_eur"] for r in restate.conversions(wh).collect()} == {1: Decimal("5.00"), 2: Decimal("5.00"), 3: Decimal("10.00")}
    now = months(wh.path(restate.CONVERSIONS))
    assert now["month=2024-02-01"] == stored["month=2024-02-01"] and now["month=2024-01-01"] != stored["month=2024-01-01"]
    # The staged files are the stored ones now: no sale was written a second time.
    p, fs = wh._fs_path(wh.stage_path("run", restate.CONVERSIONS))
    assert not [f for f in fs.listStatus(p) if f.isDirectory() or f.getPath().getName().endswith(".parquet")]


def test_fetched_answers_join_the_archive(spark, sf0001):
    from fxloom.plans import jobs

    rows = jobs.fetch_payloads(spark, sf0001).collect()
    lists = {r["symbols"] for r in rows}
    assert len(rows) == 37 * len(lists) and {r["fetched_at"].replace(tzinfo=None).year for r in rows} <= {2026, 2027}
    assert {r["http_status"] for r in rows} >= {200, 404} and all(r["body"] == "" for r in rows if r["http_status"] == 404)
