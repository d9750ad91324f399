"""One extreme rate must neither vanish from the checks nor stop the results of other pairs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fxloom.jobs.warehouse import Warehouse, currency_dimension
from fxloom.operators import cross, series, triangles, ytd
from fxloom.session import new_run_dir
from fxloom.sources.schemas import FX_RATES_DAILY, RATE_LEGS
from fxloom.sources.tables import SchemaMismatch, check_schema

NOW = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)


def daily(spark, rows):
    full = [(dt.date.fromisoformat(d), b, q, Decimal(r), "t", NOW, NOW, int(d[:4])) for d, b, q, r in rows]
    return spark.createDataFrame(full, FX_RATES_DAILY)


def test_largest_differences_and_changes_are_reported(spark):
    tri = daily(spark, [("2026-01-05", "EUR", "NOK", "0.00000001"), ("2026-01-05", "EUR", "SEK", "100000"), ("2026-01-05", "SEK", "NOK", "100000")])
    got = {(r["base_currency"], r["quote_currency"]): r["difference_pct"] for r in triangles.triangles_all(tri).collect()}
    assert got["EUR", "NOK"] == (Decimal(10) ** 18 - 1) * 100
    jump = daily(spark, [("2026-01-05", "EUR", "NOK", "0.00000001"), ("2026-01-06", "EUR", "NOK", "1000000000")])
    assert max(r[0] for r in series.daily_change_all_pairs(jump).select("daily_change_pct").dropna().collect()) == (Decimal(10) ** 17 - 1) * 100


def test_cycle_of_huge_rates_is_a_violation(spark):
    rows = daily(spark, [("2026-01-05", "EUR", "NOK", "100000"), ("2026-01-05", "NOK", "SEK", "100000"), ("2026-01-05", "SEK", "EUR", "100000")])
    assert [r["product"] for r in triangles.check_cycle_consistency(rows).collect()] == [pytest.approx(1e15)]


def test_outliers_leave_other_pairs_metrics_alone(spark):
    days = [(dt.date(2026, 1, 1) + dt.timedelta(days=k)).isoformat() for k in range(250)]
    rows = [(d, "EUR", "NOK", str(900_000_000 + k)) for k, d in enumerate(days)]
    rows += [(days[0], "EUR", "SEK", "0.00000001"), (days[1], "EUR", "SEK", "1"), (days[0], "EUR", "DKK", "7"), (days[1], "EUR", "DKK", "7.7")]
    for metrics in (ytd.ytd_metrics, ytd.ytd_snapshot):
        last = {r["quote_currency"]: r for r in sorted(metrics(daily(spark, rows)).collect(), key=lambda r: r["rate_date"])}
        assert last["NOK"]["ytd_days_count"] == 250 and last["SEK"]["ytd_change_pct"] is None
        assert last["DKK"]["ytd_change_pct"] == 10 and last["DKK"]["ytd_variance"] == Decimal("0.1225")


def test_a_leg_near_zero_leaves_other_pairs_alone(spark):
    legs = spark.createDataFrame([(dt.date(2026, 1, 5), "NOK", 1e-19), (dt.date(2026, 1, 5), "SEK", 11.0)], "rate_date date, quote_currency string, exchange_rate double")
    got = {(r["base_currency"], r["quote_currency"]): r["exchange_rate"] for r in cross.cross_rates(legs).collect()}
    assert got["EUR", "SEK"] == 11 and got["NOK", "SEK"] is None


def test_an_append_keeps_the_ytd_fact_complete(spark):
    wh = Warehouse(spark, new_run_dir(spark, "append"))
    wh.create(currency_dimension(spark, NOW))
    first = daily(spark, [("2025-12-30", "EUR", "NOK", "11"), ("2026-01-05", "EUR", "NOK", "11.5"), ("2026-01-07", "EUR", "NOK", "12")])
    wh.seed(first, NOW)
    batch = daily(spark, [("2026-01-06", "EUR", "NOK", "10"), ("2026-01-08", "EUR", "NOK", "13")]).select("rate_date", "base_currency", "quote_currency", "exchange_rate")
    assert wh.append_daily(batch, NOW) == 2
    want = ytd.ytd_rows(wh.daily())
    assert sorted(wh.ytd().select(*want.columns).collect()) == sorted(want.collect()) and want.count() == 5


def test_one_renamed_part_fails_the_read(spark):
    folder = new_run_dir(spark, "parts")
    rows = spark.createDataFrame([], RATE_LEGS)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/legs")
    check_schema(spark, f"{folder}/legs", RATE_LEGS)
    rows.withColumnRenamed("exchange_rate", "rate").coalesce(1).write.mode("append").parquet(f"{folder}/legs")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{folder}/legs", RATE_LEGS)
