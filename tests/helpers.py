"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fxloom.sources.schemas import CURRENCY_CODES, FX_RATES_DAILY, RATE_LEGS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def codes_df(spark, codes=("EUR", "NOK", "SEK", "PLN", "RON", "DKK", "CZK")):
    return spark.createDataFrame([(c, c, True, T0, T0) for c in codes], CURRENCY_CODES)


def legs_df(spark, payload: dict[str, dict[str, float]]):
    """Raw EUR legs from a {date: {code: rate}} mapping, one seq per row."""
    rows, seq = [], 0
    for day, legs in payload.items():
        for code, rate in legs.items():
            rows.append((d(day), "EUR", code, float(rate), seq))
            seq += 1
    return spark.createDataFrame(rows, RATE_LEGS)


def daily_df(spark, rows):
    """Daily-fact rows from (date, base, quote, rate) tuples, loaded at T0."""
    return spark.createDataFrame(
        [(d(a), b, q, Decimal(str(r)), "daily-feed", T0, T0, d(a).year) for a, b, q, r in rows], FX_RATES_DAILY
    )
