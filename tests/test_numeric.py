"""Exact rounding helpers against Python's decimal arithmetic on random and edge inputs."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import functions as F

from fxloom.functions.numeric import divide_money, round_div, sqrt_round
from fxloom.operators.triangles import _doubtful_paths


def _half_away(x: Decimal) -> int:
    return int(x.to_integral_value(rounding=ROUND_HALF_UP))


def test_round_div_and_sqrt_round(spark):
    rnd = random.Random(7)
    rows = [(7, 2), (-7, 2), (5, 10), (-5, 10), (0, 3), (10**30 + 1, 3), (-(10**30), 7)]
    rows += [(rnd.randint(-(10**25), 10**25), rnd.randint(1, 10**12)) for _ in range(300)]
    # Exact ties and their nearest neighbours, at every magnitude.
    for _ in range(300):
        den = 2 * rnd.randint(1, 10 ** rnd.randint(1, 12))
        k = rnd.randint(0, 10 ** rnd.randint(1, 17))
        sign = rnd.choice((1, -1))
        for delta in (-1, 0, 1):
            rows.append((sign * (k * den + den // 2 + delta), den))
    df = spark.createDataFrame([(str(a), str(b)) for a, b in rows], "a string, b string").select(
        F.col("a").cast("decimal(38,0)").alias("a"), F.col("b").cast("decimal(38,0)").alias("b")
    )
    got = df.select("a", "b", round_div(F.col("a"), F.col("b")).alias("q")).collect()
    with localcontext() as ctx:
        ctx.prec = 80
        for r in got:
            expected = _half_away(Decimal(r.a) / Decimal(r.b))
            assert r.q == expected, (r.a, r.b)

    squares = [(m, n) for m, n in [(0, 1), (1, 1), (9, 2), (25, 2), (2, 1), (10**26, 7), (4 * 10**20 + 4 * 10**10 + 1, 2)]]
    squares += [(rnd.randint(0, 10**27), rnd.randint(1, 400)) for _ in range(300)]
    # Exact half-way square roots (n even) and their neighbours.
    for _ in range(300):
        n = 2 * rnd.randint(1, 200)
        k = rnd.randint(0, 10 ** rnd.randint(1, 11))
        m = (n * (2 * k + 1) // 2) ** 2
        squares += [(m - 1, n), (m, n), (m + 1, n)]
    df = spark.createDataFrame([(str(m), n) for m, n in squares], "m string, n long").select(F.col("m").cast("decimal(38,0)").alias("m"), "n")
    with localcontext() as ctx:
        ctx.prec = 80
        for r in df.select("m", "n", sqrt_round(F.col("m"), F.col("n")).alias("s")).collect():
            assert r.s == _half_away(Decimal(r.m).sqrt() / Decimal(r.n)), (r.m, r.n)
            assert not math.isnan(r.s)


def test_divide_money_matches_exact_division(spark):
    rnd = random.Random(11)
    rows = [(Decimal("0.05"), Decimal("1.00000000")), (Decimal("-0.05"), Decimal("10.00000000")), (Decimal("999999999.99"), Decimal("0.00000001"))]
    rows += [(Decimal("12.34"), Decimal("9876.54321098")), (Decimal("12.35"), Decimal("10000.00000000"))]
    for _ in range(500):
        amount = Decimal(rnd.randint(-(10**11), 10**11)).scaleb(-2)
        rate = Decimal(rnd.randint(1, 10**15)).scaleb(-8)
        rows.append((amount, rate))
    df = spark.createDataFrame(rows, "amount decimal(18,2), rate decimal(18,8)")
    with localcontext() as ctx:
        ctx.prec = 80
        for r in df.select("amount", "rate", divide_money(F.col("amount"), F.col("rate")).alias("q")).collect():
            assert r.q == (r.amount / r.rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.amount, r.rate)


def test_triangles_take_no_time_for_pairs_without_a_rate():
    # 1500 currencies that have rates with EUR only, but for one pair that is off.
    codes = [f"C{k:04d}" for k in range(1500)]
    pairs = [("EUR", c, 2.0) for c in codes] + [(c, "EUR", 0.5) for c in codes] + [("C0000", "C0001", 1.5)]
    base, quote, rate = zip(*pairs)
    date = pa.table({
        "rate_date": pa.array([dt.date(2024, 1, 2)] * len(pairs)), "base_currency": base, "quote_currency": quote,
        "exchange_rate": pa.array([Decimal(str(r)) for r in rate], pa.decimal128(18, 8)), "rate": rate,
    })
    start = time.process_time()
    found = _doubtful_paths(date, 1e-5).select([1, 2, 3]).to_pylist()
    assert time.process_time() - start < 2
    assert sorted(tuple(r.values()) for r in found) == [("C0000", "C0001", "EUR"), ("C0000", "EUR", "C0001"), ("EUR", "C0000", "C0001")]
