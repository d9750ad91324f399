"""Hand-checked cases: cross rates, YTD edge cases, loads and planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxloom.operators import quality, triangles
from fxloom.operators.cross import cross_rates
from fxloom.operators.legs import clean_legs
from fxloom.operators.warehouse import conform_daily, replace_by_date, upsert_counts, upsert_daily
from fxloom.operators.ytd import ytd_metrics
from fxloom.sources.schemas import RATE_LEGS
from tests.helpers import codes_df, d, daily_df, legs_df

D = Decimal


def _cross(spark, payload):
    return cross_rates(clean_legs(legs_df(spark, payload), codes_df(spark)))


def test_cross_rates_of_two_legs(spark):
    got = {(r.base_currency, r.quote_currency): r.exchange_rate for r in _cross(spark, {"2024-12-16": {"NOK": 11.7234, "SEK": 11.5432}}).collect()}
    assert got == {
        ("EUR", "NOK"): D("11.72340000"),
        ("EUR", "SEK"): D("11.54320000"),
        ("NOK", "EUR"): D("0.08529949"),
        ("NOK", "SEK"): D("0.98462903"),
        ("SEK", "EUR"): D("0.08663109"),
        ("SEK", "NOK"): D("1.01561092"),
    }


YTD_INPUT = {
    "2023-12-28": {"NOK": 11.20, "SEK": 11.10},
    "2023-12-29": {"NOK": 11.25, "SEK": 11.10},
    "2024-01-02": {"NOK": 11.30, "SEK": 11.20},
    "2024-01-03": {"NOK": 11.30},
    "2024-01-05": {"NOK": 11.60, "SEK": 11.40},
    "2024-01-08": {"NOK": 11.00, "SEK": 11.25},
}

# date, avg, min, max, first, last, days, variance, deviation, change
YTD_EXPECTED = {
    ("EUR", "NOK"): [
        ("2023-12-28", "11.20000000", "11.20000000", "11.20000000", "11.20000000", "11.20000000", 1, None, None, "0.0000"),
        ("2023-12-29", "11.22500000", "11.20000000", "11.25000000", "11.20000000", "11.25000000", 2, "0.00062500", "0.02500000", "0.4464"),
        ("2024-01-02", "11.30000000", "11.30000000", "11.30000000", "11.30000000", "11.30000000", 1, None, None, "0.0000"),
        ("2024-01-03", "11.30000000", "11.30000000", "11.30000000", "11.30000000", "11.30000000", 2, None, None, "0.0000"),
        ("2024-01-05", "11.40000000", "11.30000000", "11.60000000", "11.30000000", "11.60000000", 3, "0.02000000", "0.14142136", "2.6549"),
        ("2024-01-08", "11.30000000", "11.00000000", "11.60000000", "11.30000000", "11.00000000", 4, "0.04500000", "0.21213203", "-2.6549"),
    ],
    ("NOK", "SEK"): [
        ("2023-12-28", "0.99107143", "0.99107143", "0.99107143", "0.99107143", "0.99107143", 1, None, None, "0.0000"),
        ("2023-12-29", "0.98886905", "0.98666667", "0.99107143", "0.99107143", "0.98666667", 2, "0.00000485", "0.00220238", "-0.4444"),
        ("2024-01-02", "0.99115044", "0.99115044", "0.99115044", "0.99115044", "0.99115044", 1, None, None, "0.0000"),
        ("2024-01-05", "0.98695453", "0.98275862", "0.99115044", "0.99115044", "0.98275862", 2, "0.00001761", "0.00419591", "-0.8467"),
        ("2024-01-08", "0.99887878", "0.98275862", "1.02272727", "0.99115044", "1.02272727", 3, "0.00029611", "0.01720792", "3.1859"),
    ],
}


def _dec(s):
    return None if s is None else D(s)


def _seqs(df):
    return sorted(r.seq for r in df.collect())


def test_ytd_edge_cases(spark):
    cross = _cross(spark, YTD_INPUT)
    assert cross.count() == 32
    y = ytd_metrics(cross)
    for (b, q), rows in YTD_EXPECTED.items():
        got = y.where((F.col("base_currency") == b) & (F.col("quote_currency") == q)).orderBy("rate_date").collect()
        assert len(got) == len(rows)
        for r, e in zip(got, rows):
            assert (
                str(r.rate_date), r.ytd_avg_rate, r.ytd_min_rate, r.ytd_max_rate, r.ytd_first_rate, r.ytd_last_rate,
                r.ytd_days_count, r.ytd_variance, r.ytd_std_dev, r.ytd_change_pct,
            ) == (e[0], _dec(e[1]), _dec(e[2]), _dec(e[3]), _dec(e[4]), _dec(e[5]), e[6], _dec(e[7]), _dec(e[8]), _dec(e[9]))


def test_upsert_and_replace_by_date(spark):
    t1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    existing = daily_df(spark, [("2024-01-31", "EUR", "NOK", "11.30"), ("2024-01-31", "EUR", "SEK", "11.20"), ("2024-01-30", "EUR", "NOK", "11.10")])
    batch = spark.createDataFrame(
        [(d("2024-01-31"), "EUR", "NOK", D("11.35")), (d("2024-01-31"), "EUR", "PLN", D("4.35"))],
        "rate_date date, base_currency string, quote_currency string, exchange_rate decimal(18,8)",
    )
    merged = upsert_daily(existing, batch, t1)
    counts = upsert_counts(merged).first()
    assert (counts.inserted, counts.updated) == (1, 1)
    rows = {(str(r.rate_date), r.quote_currency): r for r in merged.collect()}
    assert len(rows) == 4
    nok = rows[("2024-01-31", "NOK")]
    assert nok.exchange_rate == D("11.35") and nok.created_at.year == 2024 and nok.created_at.month == 1 and nok.updated_at.month == 2
    assert nok.source == "daily-feed"
    assert rows[("2024-01-31", "SEK")].exchange_rate == D("11.20") and rows[("2024-01-31", "SEK")].updated_at.month == 1
    pln = rows[("2024-01-31", "PLN")]
    assert pln.source == "Frankfurter" and pln.created_at.month == 2
    assert rows[("2024-01-30", "NOK")].exchange_rate == D("11.10")
    again = upsert_daily(merged.drop("_action"), batch, t1).drop("_action")
    assert sorted(again.collect()) == sorted(merged.drop("_action").collect())

    replaced = {(str(r.rate_date), r.quote_currency): r for r in replace_by_date(existing, conform_daily(batch, t1)).collect()}
    assert set(replaced) == {("2024-01-31", "NOK"), ("2024-01-31", "PLN"), ("2024-01-30", "NOK")}
    assert replaced[("2024-01-31", "NOK")].created_at.month == 2


def test_checks_find_planted_faults(spark):
    # Made-up raw legs, each row carrying one planted fault.
    rows = [
        (d("2024-01-02"), "EUR", "NOK", None, 1),
        (d("2024-01-02"), "EUR", "SEK", 0.0, 2),
        (d("2024-01-02"), "EUR", "PLN", -1.0, 3),
        (d("2024-01-02"), "EUR", "RON", float("nan"), 4),
        (d("2024-01-02"), "NOK", " nok", 1.0, 5),
        (d("2024-01-03"), "EUR", "DKK", 7.45, 6),
        (d("2024-01-03"), "EUR", "dkk ", 7.46, 7),
        (d("2024-01-03"), "EUR", "USD", 1.1, 8),
        (d("2024-01-03"), "EUR", "EURO", 1.0, 9),
        (d("2024-01-03"), "EUR", "CZK", 1e10, 10),
    ]
    legs = spark.createDataFrame(rows, RATE_LEGS)
    codes = codes_df(spark)
    assert _seqs(quality.check_not_null(legs)) == [1]
    assert _seqs(quality.check_positive_rate(legs)) == [2, 3, 4]
    assert _seqs(quality.check_distinct_currencies(legs)) == [5]
    dup = quality.check_unique_key(legs).collect()
    assert [(r.quote_currency, r.row_count, r.distinct_rates) for r in dup] == [("DKK", 2, 2)]
    assert _seqs(quality.check_known_currencies(legs, codes)) == [8, 9]
    assert _seqs(quality.check_column_ranges(legs)) == [9, 10]


def test_cycle_and_triangle_show_planted_error(spark):
    cross = _cross(spark, {"2024-01-02": {"NOK": 11.30, "SEK": 11.20}})
    bad = cross.withColumn(
        "exchange_rate",
        F.when((F.col("base_currency") == "SEK") & (F.col("quote_currency") == "NOK"), (F.col("exchange_rate") * D("1.01")).cast("decimal(18,8)")).otherwise(
            F.col("exchange_rate")
        ),
    ).withColumn("rate_year", F.year("rate_date"))
    cyc = triangles.check_cycle_consistency(bad).collect()
    assert {(r.via_1, r.via_2) for r in cyc} == {("SEK", "NOK")}
    assert abs(cyc[0].error_pct - 1.0) < 0.01
    tri = triangles.triangulation_check(bad, "EUR", "SEK", "NOK").first()
    assert abs(float(tri.difference_pct) - 1.0) < 0.02
    assert triangles.check_cycle_consistency(cross.withColumn("rate_year", F.year("rate_date"))).count() == 0
