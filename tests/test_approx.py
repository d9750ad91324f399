"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import Window
from pyspark.sql import functions as F
from fxloom.operators import sketches
from fxloom.plans import reports
from fxloom.sources.tables import read_table


def test_approx_freshness_within_five_percent(spark, sf001):
    exact = {r.table_name: r for r in reports.freshness(spark, sf001).collect()}
    for r in reports.approx_freshness(spark, sf001).collect():
        e = exact[r.table_name]
        assert (r.oldest_date, r.latest_date) == (e.oldest_date, e.latest_date)
        assert abs(r.unique_dates - e.unique_dates) <= 0.05 * e.unique_dates
        assert abs(r.unique_pairs - e.unique_pairs) <= 0.05 * e.unique_pairs


def test_quantiles_are_values_with_ranks_within_one_percent(spark, sf001):
    daily = read_table(spark, sf001, "fx_rates_daily")
    w = Window.partitionBy("base_currency", "quote_currency").orderBy("rate_date")
    prev = F.lag("exchange_rate").over(w)
    changes = daily.select("base_currency", "quote_currency", ((F.col("exchange_rate") - prev) / prev * 100).cast("double").alias("c")).where(
        F.col("c").isNotNull()
    )
    q = reports.daily_change_quantiles(spark, sf001)
    j = changes.join(q, ["base_currency", "quote_currency"])
    ranks = j.groupBy("base_currency", "quote_currency", "changes", "p05", "p50", "p95").agg(
        *[F.count_if(F.col("c") <= F.col(p)).alias(f"r_{p}") for p in ("p05", "p50", "p95")],
        *[F.count_if(F.col("c") == F.col(p)).alias(f"hit_{p}") for p in ("p05", "p50", "p95")],
    )
    for r in ranks.collect():
        for p, frac in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert r[f"hit_{p}"] >= 1
            assert abs(r[f"r_{p}"] - frac * r.changes) <= 0.01 * r.changes + r[f"hit_{p}"] + 1


def _ranks_hold(values, quantiles, percents, error=0.01):
    """Each quantile is one of the values, at its rank within `error` of them (and ties)."""
    values = sorted(values)
    for p in percents:
        q = quantiles[f"p{p:02d}"]
        below, upto = bisect_left(values, q), bisect_right(values, q)
        assert below < upto, (p, q)
        assert below - error * len(values) - 1 <= p / 100 * len(values) <= upto + error * len(values) + 1, (p, q)


def test_quantiles_between_any_dates_from_monthly_sketches(spark):
    # Made-up rates: day i of 2024 has rate i; NOK lacks March.
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i), c, float(i)) for i in range(366) for c in ("NOK", "SEK")]
    rows = spark.createDataFrame([r for r in days if r[1] == "SEK" or r[0].month != 3] + [(start, "SEK", None), (None, "SEK", 1e9)], "day date, c string, v double")
    stored = sketches.monthly_sketches(rows, ["c"], "day", "v")
    assert stored.count() == 23
    for a, b in (("2024-01-01", "2024-12-31"), ("2024-01-31", "2024-04-01"), ("2024-02-01", "2024-02-29"), ("2024-05-03", "2024-05-20"), ("2024-03-31", "2024-04-01"), ("2024-03-02", "2024-03-02")):
        # Of whole months the rows themselves are not read, so they may be gone.
        first, last = dt.date.fromisoformat(a), dt.date.fromisoformat(b)
        got = {r["c"]: r for r in sketches.quantiles_between(stored, rows, ["c"], "day", "v", a, b).collect()}
        for c in ("NOK", "SEK"):
            want = [v for day, code, v in days if code == c and first <= day <= last and (c == "SEK" or day.month != 3)]
            assert (got[c]["n_values"] if c in got else 0) == len(want)
            if want:
                _ranks_hold(want, got[c], (5, 50, 95))
    edges = rows.where("day < '2024-02-01' OR day > '2024-02-29'")
    assert sketches.quantiles_between(stored, edges, ["c"], "day", "v", "2024-01-30", "2024-03-01").where("c = 'SEK'").first()["n_values"] == 32
