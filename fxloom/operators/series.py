"""Per-pair time-series measures: day-over-day change, rolling volatility, quantiles.

Every window is partitioned by pair, so a pair's history (one row per trading day) is
the largest unit of work; there is never an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.dates import date_literal
from fxloom.functions.numeric import as_int, from_ticks, round_div, sqrt_round, ticks
from fxloom.operators.lookups import pair_filter

def _by_pair() -> Window:
    return Window.partitionBy("base_currency", "quote_currency").orderBy("rate_date")


def with_previous(daily: DataFrame) -> DataFrame:
    """Add previous_rate (the pair's nearest earlier row) and daily_change_pct (2 places)."""
    prev = F.lag("exchange_rate").over(_by_pair())
    out = daily.withColumn("previous_rate", prev)
    # Inputs of the exact division are columns of their own, computed once per row.
    out = out.withColumn("_gap", (ticks(F.col("exchange_rate")) - ticks(F.col("previous_rate"))) * F.lit(10**4)).withColumn(
        "_p", ticks(F.col("previous_rate"))
    )
    change = round_div(F.col("_gap"), F.col("_p"))
    return out.withColumn("daily_change_pct", from_ticks(change, 2, 38)).drop("_gap", "_p")


def daily_change(
    daily: DataFrame, base: str = "EUR", quote: str = "NOK", as_of: dt.date | str = "2026-09-30", days: int = 30
) -> DataFrame:
    """The pair's rows since as_of minus `days` (no upper bound), with the change from
    the previous row among them; the oldest row has no previous rate. Newest first."""
    start = (dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - dt.timedelta(days=days)
    rows = daily.where(
        pair_filter(base, quote) & (F.col("rate_date") >= date_literal(start)) & (F.col("rate_year") >= F.lit(start.year))
    )
    return (
        with_previous(rows)
        .select("rate_date", "exchange_rate", "previous_rate", "daily_change_pct")
        .orderBy(F.desc("rate_date"))
    )


def daily_change_all_pairs(daily: DataFrame) -> DataFrame:
    """Every stored rate with its pair's previous rate and percent change."""
    return with_previous(daily).select(
        "rate_date", "base_currency", "quote_currency", "exchange_rate", "previous_rate", "daily_change_pct"
    )


def with_volatility(daily: DataFrame, rows: int = 30) -> DataFrame:
    """Add rolling_30d_stddev: population deviation over this and up to rows-1 earlier
    rows of the pair (crossing year ends), exact and rounded to 6 places."""
    # Frame sums are differences of running sums: one linear pass, exact in integers,
    # instead of re-adding the whole frame for every row.
    running = _by_pair().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = ticks(F.col("exchange_rate"))
    cum = daily.select(
        "*",
        F.row_number().over(_by_pair()).alias("_k"),
        F.sum(t).over(running).alias("_c1"),
        F.sum(t * t).over(running).alias("_c2"),
    )
    zero = F.lit(0).cast("decimal(38,0)")
    framed = cum.select(
        *daily.columns,
        F.least(F.col("_k"), F.lit(rows)).alias("_n"),
        (F.col("_c1") - F.coalesce(F.lag("_c1", rows).over(_by_pair()), zero)).alias("_s1"),
        (F.col("_c2") - F.coalesce(F.lag("_c2", rows).over(_by_pair()), zero)).alias("_s2"),
    )
    n = as_int(F.col("_n"))
    framed = framed.withColumn("_m", n * as_int(F.col("_s2")) - as_int(F.col("_s1")) * as_int(F.col("_s1")))
    # Deviation in ticks is sqrt(m) / n; one unit of the 6-place result is 100 ticks.
    sd = from_ticks(sqrt_round(F.col("_m"), n * F.lit(100)), 6, 38)
    return framed.withColumn("rolling_30d_stddev", sd).drop("_n", "_s1", "_s2", "_m")


def rolling_volatility(daily: DataFrame, base: str = "EUR", quote: str = "NOK", rows: int = 30, n: int = 30) -> DataFrame:
    """The pair's n newest rows with their rolling population standard deviation."""
    v = with_volatility(daily.where(pair_filter(base, quote)), rows)
    return v.select("rate_date", "base_currency", "quote_currency", "exchange_rate", "rolling_30d_stddev").orderBy(
        F.desc("rate_date")
    ).limit(n)


def volatility_all_pairs(daily: DataFrame, rows: int = 30) -> DataFrame:
    """Every stored rate with its rolling population standard deviation."""
    return with_volatility(daily, rows).select(
        "rate_date", "base_currency", "quote_currency", "exchange_rate", "rolling_30d_stddev"
    )


def daily_change_quantiles(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pair, the 5th, 50th and 95th percentile of unrounded daily percent changes.

    `percentile_approx` keeps a mergeable sketch per pair, so no pair's changes are ever
    gathered in one place; with accuracy 10,000 a returned value's rank is within 0.01%
    of the count from the exact rank.
    """
    prev = F.lag("exchange_rate").over(_by_pair())
    changes = daily.select(
        "base_currency",
        "quote_currency",
        ((F.col("exchange_rate") - prev) / prev * 100).cast("double").alias("chg"),
    ).where(F.col("chg").isNotNull())
    q = changes.groupBy("base_currency", "quote_currency").agg(
        F.count("chg").alias("changes"),
        F.percentile_approx("chg", [0.05, 0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select(
        "base_currency",
        "quote_currency",
        "changes",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )
