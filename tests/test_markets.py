"""Falls, regimes, consistent rates, the currency tree, as-of conversion and risk, on made-up rates worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from fxloom.operators import comovement, consistency, falls, regimes, risk
from fxloom.session import new_run_dir
from fxloom.sources.schemas import FX_RATES_DAILY, SALE_RECORDS

NOW = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 1, 1)


def series(spark, rates, base="EUR", quote="NOK"):
    """Rates on consecutive days."""
    return table(spark, [(k, base, quote, r) for k, r in enumerate(rates)])


def table(spark, rows):
    """Rows of (day number, base, quote, rate)."""
    dates = [DAY + dt.timedelta(days=r[0]) for r in rows]
    return spark.createDataFrame([(d, b, q, Decimal(str(r)), "t", NOW, NOW, d.year) for d, (_, b, q, r) in zip(dates, rows, strict=True)], FX_RATES_DAILY)


def day(k):
    return DAY + dt.timedelta(days=k)


@pytest.mark.parametrize(
    "rates,expected",
    [
        # Two falls of a fifth: the first trough counts, from the later of two equal peaks.
        ([10, 10, 8, 10, 8, 11], (1, 2, "20", 3)),
        # The deeper fall comes later and never recovers.
        ([10, 9, 12, 3, 11], (2, 3, "75", None)),
        # Zero is no rate.
        ([10, 0, 9, 10], (0, 2, "10", 3)),
        ([1, 2, 3], None),
        ([5], None),
    ],
)
def test_deepest_fall(spark, rates, expected):
    got = falls.deepest_falls(series(spark, rates)).collect()
    if expected is None:
        assert got == []
        return
    peak, trough, pct, recovered = expected
    (r,) = got
    assert (r["peak_date"], r["trough_date"], r["fall_pct"]) == (day(peak), day(trough), Decimal(pct))
    assert r["recovered_date"] == (None if recovered is None else day(recovered))


def test_falls_are_compared_beyond_double_precision(spark):
    # The second fall is deeper by less than a double can tell.
    (r,) = falls.deepest_falls(series(spark, ["9999999999.99999999", "9999999999.99999997", "9999999999.99999999", "9999999999.99999996"])).collect()
    assert r["trough_date"] == day(3) and r["recovered_date"] is None


def _cost(squares, starts, penalty=3.0):
    ends = [*starts[1:], len(squares)]
    return sum((b - a) * math.log(max(np.mean(squares[a:b]), 1e-12)) + penalty * math.log(len(squares)) for a, b in zip(starts, ends, strict=True))


def test_the_split_costs_least_of_all():
    r = random.Random(2)
    for _ in range(25):
        squares = np.array([r.choice([0, 1e-8, 1e-4]) * r.random() for _ in range(12)])
        found = regimes.best_split(squares, 3)
        ways = [[0, *s] for n in range(4) for s in combinations(range(3, 10), n) if all(b - a >= 3 for a, b in zip((0, *s), (*s, 12), strict=True))]
        assert all(b - a >= 3 for a, b in zip(found, [*found[1:], 12], strict=True))
        assert _cost(squares, found) == pytest.approx(min(_cost(squares, w) for w in ways))


def test_a_restless_stretch_is_found(spark):
    r = random.Random(7)
    rate, rates = 10.0, [10.0]
    for k in range(180):
        rate *= math.exp(r.gauss(0, 0.02 if 60 <= k < 120 else 0.001))
        rates.append(round(rate, 8))
    rows = table(spark, [(k, "EUR", "NOK", x) for k, x in enumerate(rates)] + [(0, "EUR", "SEK", 1), (1, "EUR", "SEK", 1), (0, "EUR", "PLN", 4)])
    got = regimes.rate_regimes(rows).orderBy("quote_currency", "start_date").collect()
    nok = [x for x in got if x["quote_currency"] == "NOK"]
    assert len(nok) == 3 and sum(x["moves"] for x in nok) == 180 and abs(nok[1]["moves"] - 60) <= 4
    assert nok[0]["start_date"] == day(1) and nok[2]["end_date"] == day(180) and nok[1]["volatility"] == pytest.approx(0.02, rel=0.3)
    assert [tuple(x)[2:] for x in got if x["quote_currency"] == "SEK"] == [(day(1), day(1), 1, 1e-6)]
    assert not [x for x in got if x["quote_currency"] == "PLN"]


def test_consistent_rates(spark):
    # One triangle is off by a factor of e^0.3, which its three rates share; the pair apart from it is left alone.
    e = lambda x: round(math.exp(x), 8)
    rows = [(0, "AAA", "BBB", e(0.3)), (0, "BBB", "CCC", 1), (0, "AAA", "CCC", 1), (0, "XXX", "YYY", 7), (1, "AAA", "BBB", 2), (1, "BBB", "AAA", 0.5), (1, "AAA", "CCC", 0)]
    got = {(r["rate_date"], r["base_currency"], r["quote_currency"]): r["consistent_rate"] for r in consistency.reconcile_rates(table(spark, rows)).collect()}
    assert len(got) == 6
    assert got[day(0), "AAA", "BBB"] == pytest.approx(math.exp(0.2)) and got[day(0), "BBB", "CCC"] == pytest.approx(math.exp(-0.1))
    assert got[day(0), "AAA", "CCC"] == pytest.approx(math.exp(0.1)) and got[day(0), "XXX", "YYY"] == pytest.approx(7)
    assert got[day(1), "AAA", "BBB"] == pytest.approx(2) and got[day(1), "BBB", "AAA"] == pytest.approx(0.5)


def test_the_tree_keeps_the_strongest_links(spark):
    r = random.Random(4)
    moves = {c: [r.gauss(0, 0.01) for _ in range(40)] for c in ("AAA", "CCC", "FFF")}
    moves["BBB"] = [x + r.gauss(0, 0.002) for x in moves["AAA"]]
    moves["DDD"] = [x + r.gauss(0, 0.002) for x in moves["CCC"]]
    moves["EEE"] = [0.0] * 40  # never moves, so it has no links
    rows = []
    for c, each in moves.items():
        rate = 5.0
        for k, m in enumerate([0.0, *each]):
            rate *= math.exp(m)
            rows.append((k, "EUR", c, round(rate, 8)))
    rows += [(k, "EUR", "GGG", 1 + k / 100) for k in range(20)]  # too few dates
    daily = table(spark, rows)
    links = comovement.correlations(comovement.log_changes(daily)).collect()
    best, group = [], {}
    for x in sorted(links, key=lambda x: (-x["correlation"], x["currency_a"], x["currency_b"])):
        a, b = (group.setdefault(x[c], {x[c]}) for c in ("currency_a", "currency_b"))
        if a is not b:
            best.append((x["currency_a"], x["currency_b"], 40))
            a |= b
            group.update(dict.fromkeys(b, a))
    got = comovement.currency_tree(daily, new_run_dir(spark, "t")).collect()
    assert sorted((x["currency_a"], x["currency_b"], x["shared_dates"]) for x in got) == sorted(best) and len(got) == 4
    assert {("AAA", "BBB"), ("CCC", "DDD")} <= {(x["currency_a"], x["currency_b"]) for x in got}
    assert comovement.currency_tree(daily.limit(0), new_run_dir(spark, "t")).collect() == []


def sale(k, days, amount, currency):
    return (k, day(days), 1, None if amount is None else Decimal(amount), currency)


def test_a_bad_day_for_a_months_revenue(spark):
    # NOK loses half of its value once and then gains it back; SEK stands still.
    daily = table(spark, [(0, "EUR", "NOK", 10), (1, "EUR", "NOK", 20), (2, "EUR", "NOK", 10), (0, "EUR", "SEK", 10), (2, "EUR", "SEK", 10), (40, "EUR", "NOK", 100)])
    sales = spark.createDataFrame([sale(1, 0, "100", "NOK"), sale(2, 2, "30", "SEK"), sale(3, 2, "7", "EUR")], SALE_RECORDS)
    (r,) = risk.currency_risk(sales, daily).collect()
    assert (r["month"], r["exposure_eur"], r["scenarios"], r["value_at_risk_eur"]) == (DAY, 13, 2, 5.0)
