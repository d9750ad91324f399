"""Point lookups and "latest" views over the daily fact and its YTD metrics.

Single-pair queries filter before anything else, so the Parquet scan reads only that
pair's row groups (and only the needed `rate_year` partitions when the table is
partitioned). YTD reports take the daily fact, from which they compute the metrics, or
the stored YTD fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import norm_arg, pair_label
from fxloom.functions.dates import date_literal
from fxloom.functions.numeric import from_ticks, round_div
from fxloom.operators.ytd import ytd_metrics, ytd_snapshot
from fxloom.sources.schemas import YTD_COLUMNS


def _code_filter(col: str, codes: str | Sequence[str] | None) -> Column:
    if codes is None:
        return F.lit(True)
    if isinstance(codes, str):
        return F.col(col) == F.lit(norm_arg(codes))
    return F.col(col).isin([norm_arg(c) for c in codes])


def pair_filter(base: str | Sequence[str] | None, quote: str | Sequence[str] | None) -> Column:
    """Predicate for one base and/or quote, or lists of them; None matches any."""
    return _code_filter("base_currency", base) & _code_filter("quote_currency", quote)


def recent_rates(daily: DataFrame, base: str = "EUR", quote: str = "NOK", n: int = 10) -> DataFrame:
    """The pair's n newest stored rows, all columns; a top-k, never a full sort."""
    return daily.where(pair_filter(base, quote)).orderBy(F.desc("rate_date")).limit(n)


def rate_on_date(daily: DataFrame, base: str, quote: str, on: dt.date | str) -> DataFrame:
    """The stored row of one exact key, or nothing (no fallback to an earlier date)."""
    day = dt.date.fromisoformat(on) if isinstance(on, str) else on
    return daily.where(
        pair_filter(base, quote) & (F.col("rate_date") == date_literal(day)) & (F.col("rate_year") == F.lit(day.year))
    ).select("rate_date", "base_currency", "quote_currency", "exchange_rate", "source", pair_label().alias("currency_pair"))


def rates_between(
    daily: DataFrame, start: dt.date | str, end: dt.date | str, base: str, quotes: Sequence[str]
) -> DataFrame:
    """Rates of one base against a list of quotes over an inclusive date range."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return daily.where(
        (F.col("base_currency") == F.lit(norm_arg(base)))
        & F.col("quote_currency").isin([norm_arg(q) for q in quotes])
        & F.col("rate_date").between(date_literal(lo), date_literal(hi))
        & F.col("rate_year").between(F.lit(lo.year), F.lit(hi.year))
    ).select("rate_date", "base_currency", "quote_currency", "exchange_rate")


def newest_rows(fact: DataFrame, *keys: str) -> DataFrame:
    """The row of each pair, or of each pair and further keys, with the greatest rate_date."""
    keys = ["base_currency", "quote_currency", *keys]
    # A hash aggregate of dates and a join: taking whole rows by their date would sort the fact.
    newest = fact.groupBy(*keys).agg(F.max("rate_date").alias("rate_date"))
    return fact.join(newest, [*keys, "rate_date"]).dropDuplicates(keys)


def running_ytd(fact: DataFrame) -> DataFrame:
    """Running YTD metrics of each row: as stored when `fact` is the YTD fact, else computed."""
    return fact if "ytd_avg_rate" in fact.columns else ytd_metrics(fact)


def year_snapshot(fact: DataFrame) -> DataFrame:
    """YTD metrics on each pair's last date of each year, from the daily or the YTD fact."""
    if "ytd_avg_rate" not in fact.columns:
        return ytd_snapshot(fact)
    return newest_rows(fact, "rate_year").select("rate_year", *YTD_COLUMNS)


def latest_rates(
    daily: DataFrame, base: str | Sequence[str] | None = None, quote: str | Sequence[str] | None = None
) -> DataFrame:
    """Each pair's newest stored row: date, pair, rate, source and the pair label."""
    rows = daily.where(pair_filter(base, quote))
    return newest_rows(rows).select("rate_date", "base_currency", "quote_currency", "exchange_rate", "source", pair_label().alias("currency_pair"))


def latest_rates_for(
    daily: DataFrame, base: str | Sequence[str] = "EUR", quotes: Sequence[str] | None = None
) -> DataFrame:
    """The newest rate of every pair with the chosen base(s), and optionally quotes,
    labelled and ordered by pair."""
    return (
        latest_rates(daily, base=base, quote=quotes)
        .select("rate_date", "currency_pair", "exchange_rate", "source")
        .orderBy("currency_pair")
    )


def latest_ytd_snapshots(daily: DataFrame, base: str | None = None, quote: str | None = None) -> DataFrame:
    """Each pair's YTD metrics as of its newest row (its latest year's last row)."""
    snap = year_snapshot(daily.where(pair_filter(base, quote)))
    cols = [c for c in snap.columns if c not in ("base_currency", "quote_currency")]
    latest = snap.groupBy("base_currency", "quote_currency").agg(
        F.max_by(F.struct(*cols), "rate_year").alias("s")
    )
    return latest.select("base_currency", "quote_currency", "s.*")


def latest_ytd(daily: DataFrame) -> DataFrame:
    """Every pair's newest YTD row, with the pair label and headline metrics."""
    return latest_ytd_snapshots(daily).select(
        "rate_date",
        "base_currency",
        "quote_currency",
        pair_label().alias("currency_pair"),
        "ytd_avg_rate",
        "ytd_min_rate",
        "ytd_max_rate",
        "ytd_change_pct",
        "ytd_days_count",
    )


def latest_ytd_for(daily: DataFrame, base: str = "EUR", quote: str = "NOK") -> DataFrame:
    """At most one row: the chosen pair's newest YTD metrics."""
    return latest_ytd_snapshots(daily, base, quote).select(
        "rate_date",
        pair_label().alias("currency_pair"),
        "ytd_avg_rate",
        "ytd_min_rate",
        "ytd_max_rate",
        "ytd_change_pct",
        "ytd_days_count",
    )


def current_ytd(daily: DataFrame, base: str = "EUR", quote: str = "NOK") -> DataFrame:
    """The pair's newest YTD row with every metric."""
    return latest_ytd_snapshots(daily, base, quote).select(
        "rate_date",
        pair_label().alias("currency_pair"),
        "ytd_avg_rate",
        "ytd_min_rate",
        "ytd_max_rate",
        "ytd_first_rate",
        "ytd_last_rate",
        "ytd_change_pct",
        "ytd_days_count",
    )


def snapshot_on_latest_date(daily: DataFrame, base: str | None = None) -> DataFrame:
    """YTD metrics of the pairs that have a row on the table's newest date.

    The newest date is taken over the whole table before filtering on base. As it is
    the newest date, a pair's YTD row on it aggregates all of that year's rows, so one
    hash aggregate over that year replaces a window over the whole history.
    """
    newest = daily.agg(F.max("rate_date")).scalar()
    year_rows = daily.where(
        (F.col("rate_year") == F.year(newest)) & pair_filter(base, None) & (F.col("rate_date") <= newest)
    )
    return year_snapshot(year_rows).where(F.col("rate_date") == newest)


def ytd_leaderboard(daily: DataFrame, base: str = "EUR") -> DataFrame:
    """Pairs of one base ranked by YTD change on the table's newest date."""
    return (
        snapshot_on_latest_date(daily, base)
        .select(
            pair_label().alias("currency_pair"),
            F.col("ytd_first_rate").alias("rate_jan_1"),
            F.col("ytd_last_rate").alias("rate_latest"),
            F.col("ytd_change_pct").alias("change_pct"),
            F.col("ytd_min_rate").alias("min_ytd"),
            F.col("ytd_max_rate").alias("max_ytd"),
            F.col("ytd_avg_rate").alias("avg_ytd"),
            F.col("ytd_days_count").alias("days"),
        )
        .orderBy(F.desc("change_pct"), "currency_pair")
    )


def currency_strength(daily: DataFrame) -> DataFrame:
    """Base currencies ranked by the mean YTD change of their pairs on the newest date."""
    snap = snapshot_on_latest_date(daily)
    units = (F.col("ytd_change_pct") * F.lit(10**4)).cast("decimal(38,0)")

    agg = snap.groupBy("base_currency").agg(
        F.count_distinct("quote_currency").alias("pairs_count"),
        F.sum(units).alias("_sum"),
        F.count("ytd_change_pct").alias("_n"),
        F.min("ytd_change_pct").alias("worst_pair"),
        F.max("ytd_change_pct").alias("best_pair"),
    )
    return agg.select(
        "base_currency",
        "pairs_count",
        from_ticks(round_div(F.col("_sum") * F.lit(10**4), F.col("_n")), 8, 14).alias("avg_ytd_change"),
        "worst_pair",
        "best_pair",
    ).orderBy(F.desc("avg_ytd_change"), "base_currency")


def month_end_ytd(daily: DataFrame, base: str = "EUR", quote: str = "NOK", as_of: dt.date | str = "2026-09-30") -> DataFrame:
    """The pair's YTD average, change and count on calendar month-ends of the as-of year."""
    year = (dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of).year
    rows = daily.where(pair_filter(base, quote) & (F.col("rate_year") == F.lit(year)))
    y = running_ytd(rows)
    return (
        y.where((F.year("rate_date") == F.lit(year)) & (F.col("rate_date") == F.last_day("rate_date")))
        .select(F.col("rate_date").alias("month_end"), "ytd_avg_rate", "ytd_change_pct", "ytd_days_count")
        .orderBy("month_end")
    )


def month_end_last_observed(
    daily: DataFrame, base: str = "EUR", quote: str = "NOK", as_of: dt.date | str = "2026-09-30"
) -> DataFrame:
    """The pair's YTD average, change and count on each month's last observed date."""
    year = (dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of).year
    rows = daily.where(pair_filter(base, quote) & (F.col("rate_year") == F.lit(year)))
    y = running_ytd(rows).where(F.year("rate_date") == F.lit(year))
    last = y.groupBy(F.trunc("rate_date", "month").alias("_m")).agg(
        F.max_by(F.struct("rate_date", "ytd_avg_rate", "ytd_change_pct", "ytd_days_count"), "rate_date").alias("r")
    )
    return last.select(
        F.col("r.rate_date").alias("month_end"), "r.ytd_avg_rate", "r.ytd_change_pct", "r.ytd_days_count"
    ).orderBy("month_end")


def ytd_year_end(daily: DataFrame) -> DataFrame:
    """Each pair's YTD metrics on its last observed date of every calendar year."""
    return year_snapshot(daily).select(
        "rate_year",
        "base_currency",
        "quote_currency",
        F.col("rate_date").alias("last_date"),
        "ytd_first_rate",
        "ytd_last_rate",
        "ytd_min_rate",
        "ytd_max_rate",
        "ytd_avg_rate",
        "ytd_change_pct",
        "ytd_days_count",
    )
