"""Forecasts and anomaly flags on series the tests build, with known answers."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from fxloom.operators.anomalies import rate_anomaly_flags
from fxloom.operators.cross import cross_rates
from fxloom.operators.forecast import rate_forecast
from fxloom.operators.legs import clean_legs
from fxloom.sources.schemas import FX_RATES_DAILY, RATE_LEGS
from tests.helpers import T0, codes_df


def _weekdays(n, start=dt.date(2024, 1, 1)):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_trend_forecast_extends_an_exact_exponential_trend(spark):
    days = _weekdays(40)
    rows = [(d, "EUR", "NOK", Decimal(str(round(10 * math.exp(0.001 * i), 8))), "s", T0, T0, d.year) for i, d in enumerate(days)]
    f = rate_forecast(spark.createDataFrame(rows, FX_RATES_DAILY)).first()
    assert f.last_date == days[-1] and f.forecast_date == days[-1] + dt.timedelta(days=3 if days[-1].weekday() == 4 else 1)
    assert abs(float(f.trend_rate) - 10 * math.exp(0.001 * 40)) < 1e-6
    assert f.naive_rate == rows[-1][3] and f.history_rows == 40
    assert f.backtest_mae_trend < f.backtest_mae_naive


def test_anomaly_flags_find_a_spike_and_a_broken_triangle(spark):
    days = _weekdays(60)
    legs = []
    for i, d in enumerate(days):
        wobble = 1 + 0.002 * math.sin(i)
        # Day 30 carries a made-up bad print of the NOK leg.
        nok = 11.0 * wobble * (1.05 if i == 30 else 1.0)
        legs += [(d, "EUR", "NOK", round(nok, 5), 3 * i), (d, "EUR", "SEK", round(11.3 * wobble, 5), 3 * i + 1), (d, "EUR", "PLN", round(4.3 * wobble, 5), 3 * i + 2)]
    legs_df = spark.createDataFrame(legs, RATE_LEGS)
    codes = codes_df(spark)
    daily = cross_rates(clean_legs(legs_df, codes))
    # Break one stored rate by 1% on day 10: its triangles stop closing.
    daily = daily.withColumn(
        "exchange_rate",
        F.when((F.col("rate_date") == days[10]) & (F.col("base_currency") == "SEK") & (F.col("quote_currency") == "PLN"), (F.col("exchange_rate") * Decimal("1.01")).cast("decimal(18,8)")).otherwise(
            F.col("exchange_rate")
        ),
    )
    flags = rate_anomaly_flags(daily, legs_df, codes).collect()
    spikes = {(r.source_table, r.rate_date, r.quote_currency) for r in flags if r.reason == "spike"}
    paths = {(r.rate_date, r.base_currency, r.quote_currency) for r in flags if r.reason == "path_mismatch"}
    assert ("rate_legs", days[30], "NOK") in spikes
    assert paths == {(days[10], "SEK", "PLN")}
    # The broken stored rate is also a spike in its own history; nothing else is flagged.
    others = {(r.rate_date, r.base_currency, r.quote_currency) for r in flags if r.reason == "spike" and r.rate_date != days[30]}
    assert others <= {(days[10], "SEK", "PLN")}
