"""Triangulation and cycle checks: do stored cross rates agree with two-leg paths?"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT, norm_arg
from fxloom.functions.numeric import as_int, from_ticks, round_div, ticks


def _leg(daily: DataFrame, base: str | None, quote: str | None, b: str, q: str, t: str) -> DataFrame:
    cond = F.lit(True)
    if base is not None:
        cond = cond & (F.col("base_currency") == F.lit(norm_arg(base)))
    if quote is not None:
        cond = cond & (F.col("quote_currency") == F.lit(norm_arg(quote)))
    return daily.where(cond).select(
        "rate_date", F.col("base_currency").alias(b), F.col("quote_currency").alias(q), ticks(F.col("exchange_rate")).alias(t)
    )


def _with_gap(df: DataFrame, stored_t: str, a_t: str, b_t: str) -> DataFrame:
    """Add `_gap` = |stored * 1e8 - a * b| in 1e-16 units, computed once per row."""
    return df.withColumn("_gap", F.abs(as_int(F.col(stored_t)) * F.lit(10**8) - as_int(F.col(a_t)) * as_int(F.col(b_t))))


def _difference_units(stored_t: str):
    """|stored - a*b| / stored * 100 in 1e-6 units (from `_gap`), half away from zero."""
    return round_div(F.col("_gap"), F.col(stored_t))


def triangulation_check(daily: DataFrame, base: str = "EUR", via: str = "SEK", quote: str = "NOK", n: int = 10) -> DataFrame:
    """Stored base/quote against base/via * via/quote on the n newest dates having all three."""
    s = _leg(daily, base, quote, "_b", "_q", "_ts").drop("_b", "_q")
    a = _leg(daily, base, via, "_b", "_v", "_ta").drop("_b", "_v")
    b = _leg(daily, via, quote, "_v", "_q", "_tb").drop("_v", "_q")
    j = _with_gap(s.join(a, "rate_date").join(b, "rate_date"), "_ts", "_ta", "_tb")
    return (
        j.select(
            "rate_date",
            from_ticks(F.col("_ts"), 8).alias("stored_rate"),
            from_ticks(round_div(as_int(F.col("_ta")) * as_int(F.col("_tb")), F.lit(10**8)), 8).alias("calculated_rate"),
            from_ticks(_difference_units("_ts"), 6, 38).alias("difference_pct"),
        )
        .orderBy(F.desc("rate_date"))
        .limit(n)
    )


_PATHS = "rate_date date, base_currency string, via_currency string, quote_currency string, " + ", ".join(f"{c} decimal(18,8)" for c in ("stored_rate", "_a", "_b"))


def _doubtful_paths(date: pa.Table, limit: float) -> pa.Table:
    """The two-leg paths of one date that are off by at least `limit` of the stored rate, as far as doubles can tell."""
    codes = [date.column(c).to_numpy() for c in ("base_currency", "quote_currency")]
    names, ids = np.unique(np.concatenate(codes).astype(str), return_inverse=True)
    base, quote = ids.reshape(2, -1)
    row, rate = np.zeros((len(names), len(names)), np.int64), np.full((len(names), len(names)), np.nan)
    row[base, quote], rate[base, quote] = np.arange(len(base)), date.column("rate").to_numpy()
    np.fill_diagonal(rate, np.nan)  # missing rates compare as false
    found = [np.empty((0, 3), np.int64)]
    for a, stored in enumerate(rate):
        has = np.flatnonzero(~np.isnan(stored))  # most currencies have rates with a few others only
        direct = stored[has]
        via, to = np.nonzero(np.abs(direct - direct[:, None] * rate[np.ix_(has, has)]) >= direct * limit)
        found.append(np.stack([np.full(len(via), a), has[via], has[to]], axis=1))
    a, v, b = np.concatenate(found).T
    currencies, stored = pa.array(names.tolist(), pa.string()), date.column("exchange_rate").combine_chunks()
    dates = date.column("rate_date").combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    columns = [dates, *(currencies.take(pa.array(x)) for x in (a, v, b)), *(stored.take(pa.array(row[x])) for x in ((a, b), (a, v), (v, b)))]
    return pa.Table.from_arrays(columns, [c.split()[0] for c in _PATHS.split(", ")])


def triangles_all(daily: DataFrame, tolerance_pct: float = 0.001) -> DataFrame:
    """Every stored a/b against every path a/v * v/b on the same date, off by >= tolerance.

    The fact is shuffled once, by date. A date's rates form a matrix, and one row of it at a
    time is compared with its paths in doubles, which settle all but the doubtful ones. Only
    those become rows, for the exact test. Rates of 0 or less are left out.
    """
    # The tolerance test is on the rounded value, in exact 1e-6 units.
    tol_units = int((Decimal(str(tolerance_pct)) * 10**6).to_integral_value(rounding="ROUND_CEILING"))
    # A millionth of the limit covers the error of doubles.
    limit = (tol_units - 0.5) * 1e-8 * (1 - 1e-6 if tol_units else 1)
    rows = daily.where(F.col("exchange_rate") > 0).select("rate_date", "base_currency", "quote_currency", "exchange_rate", F.col("exchange_rate").cast("double").alias("rate"))
    doubtful = rows.groupBy("rate_date").applyInArrow(lambda date: _doubtful_paths(date, limit), _PATHS)
    j = doubtful.withColumns({"_ts": ticks(F.col("stored_rate")), "_ta": ticks(F.col("_a")), "_tb": ticks(F.col("_b"))})
    j = _with_gap(j, "_ts", "_ta", "_tb").withColumn("_units", _difference_units("_ts"))
    return j.where(F.col("_units") >= F.lit(tol_units)).select(
        "rate_date", "base_currency", "via_currency", "quote_currency", "stored_rate", from_ticks(F.col("_units"), 6, 38).alias("difference_pct")
    )


def check_cycle_consistency(daily: DataFrame, tolerance_pct: float = 0.001, pivot: str = PIVOT) -> DataFrame:
    """Triangles pivot -> b -> c -> pivot whose product is off 1 by tolerance_pct or more.

    The product of three 8-place rates is exact in 1e-24 units; it is reported as a
    double, and the tolerance test is done on the exact value. A product of 2 or more may
    not fit the exact type, and needs no exact test.
    """
    eb = daily.where(F.col("base_currency") == F.lit(pivot)).select(
        "rate_date", F.col("quote_currency").alias("via_1"), ticks(F.col("exchange_rate")).alias("_t1")
    )
    bc = daily.where((F.col("base_currency") != F.lit(pivot)) & (F.col("quote_currency") != F.lit(pivot))).select(
        "rate_date",
        F.col("base_currency").alias("via_1"),
        F.col("quote_currency").alias("via_2"),
        ticks(F.col("exchange_rate")).alias("_t2"),
    )
    ce = daily.where(F.col("quote_currency") == F.lit(pivot)).select(
        "rate_date", F.col("base_currency").alias("via_2"), ticks(F.col("exchange_rate")).alias("_t3")
    )
    j = eb.join(bc, ["rate_date", "via_1"]).join(ce, ["rate_date", "via_2"])
    near = F.col("_t1").cast("double") * F.col("_t2").cast("double") * F.col("_t3").cast("double")
    prod = F.when(near < F.lit(2e24), as_int(F.try_multiply(as_int(F.col("_t1")) * as_int(F.col("_t2")), as_int(F.col("_t3")))))
    one = F.lit(Decimal(10) ** 24).cast("decimal(38,0)")
    gap = F.abs(prod - one)
    threshold = F.lit(Decimal(str(tolerance_pct)) * Decimal(10) ** 22).cast("decimal(38,0)")
    size, off = F.coalesce(prod.cast("double"), near), F.coalesce(gap.cast("double"), near - F.lit(1e24))
    return j.where((near >= F.lit(2e24)) | (gap >= threshold)).select(
        "rate_date",
        "via_1",
        "via_2",
        (size / F.lit(1e24)).alias("product"),
        (off / F.lit(1e22)).alias("error_pct"),
    )
