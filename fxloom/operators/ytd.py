"""Year-to-date metrics of every pair: running and as-of-last-row forms.

Per pair and calendar year, over its observed rows up to each date: average, minimum,
maximum, first and last rate, row count, population variance and standard deviation
(null when every rate so far is equal) and the change from the first rate in percent.
Rates are 8-place decimals; all metrics are derived from exact integer sums of ticks
(1e-8 units) and rounded half away from zero to 8 places (the change to 4).

A pair-year holds at most 366 rows, so neither the window nor the aggregate can skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.numeric import as_int, from_ticks, round_div, sqrt_round, ticks
from fxloom.sources.schemas import CHANGE, RATE, YTD_COLUMNS


def _with_spread(df: DataFrame) -> DataFrame:
    """Add `_m` = n * sum(t^2) - sum(t)^2 (n^2 times the variance in ticks^2), once.

    It is a column of its own so each metric reuses it instead of recomputing the
    large products. It is null, and with it the variance and deviation, for a pair whose
    products need more than 38 digits; other pairs are not affected.
    """
    n = as_int(F.col("_n"))
    s1 = as_int(F.col("_s1"))
    df = df.withColumn("_m", F.try_subtract(F.try_multiply(n, as_int(F.col("_s2"))), F.try_multiply(s1, s1)).cast("decimal(38,0)"))
    return _with_quotients(df)


def _with_quotients(df: DataFrame) -> DataFrame:
    """Add the metrics' quotients in doubles, which settle the rounding of most rows.

    Turning a large decimal into a double is slow, and each quotient is read several times;
    as columns they are computed once.
    """
    n, first = F.col("_n").cast("double"), F.col("_first").cast("double")
    return df.withColumn("_md", F.col("_m").cast("double")).withColumns({
        "_near_avg": F.col("_s1").cast("double") / n,
        "_near_variance": F.col("_md") / (n * n * F.lit(1e8)),
        "_near_deviation": F.sqrt("_md") / n,
        "_near_change": (F.col("_last") - F.col("_first")).cast("double") / F.nullif(first, F.lit(0.0)) * F.lit(1e6),
    })


def _metrics(days: Column, s1: Column, m: Column, first: Column, last: Column, lo: Column, hi: Column) -> list[Column]:
    """The nine metrics from count, tick sum, spread `m`, first and last rate, min and max."""
    n = as_int(days)
    spread = m != F.lit(0)
    variance = round_div(m, n * n * F.lit(10**8), F.col("_near_variance"))
    deviation = sqrt_round(m, n, F.col("_near_deviation"))
    change = F.when(first == 0, F.lit(0).cast("long")).otherwise(
        round_div((ticks(last) - ticks(first)) * F.lit(10**6), ticks(first), F.col("_near_change"))
    )
    # A change of a million percent or more does not fit its column and becomes null.
    change = F.when(F.abs(change) < F.lit(10**10), change)
    return [
        from_ticks(round_div(s1, n, F.col("_near_avg")), 8).alias("ytd_avg_rate"),
        lo.cast(RATE).alias("ytd_min_rate"),
        hi.cast(RATE).alias("ytd_max_rate"),
        first.cast(RATE).alias("ytd_first_rate"),
        last.cast(RATE).alias("ytd_last_rate"),
        days.cast("int").alias("ytd_days_count"),
        F.when(spread, from_ticks(variance, 8)).cast(RATE).alias("ytd_variance"),
        F.when(spread, from_ticks(deviation, 8)).cast(RATE).alias("ytd_std_dev"),
        from_ticks(change, 4, 10).cast(CHANGE).alias("ytd_change_pct"),
    ]


def _metric_columns() -> list[Column]:
    return _metrics(F.col("_n"), F.col("_s1"), F.col("_m"), F.col("_first"), F.col("_last"), F.col("_lo"), F.col("_hi"))


def ytd_metrics(daily: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """One row per input row with the running YTD metrics of its pair.

    One window, partitioned by pair and year and ordered by date, computes every
    running sum in a single sorted pass. Filters on the pair are pushed below it.
    """
    # The year is a plain column so that filters on pair and year push below the window.
    return _metrics_within_years(daily.withColumn("rate_year", F.year("rate_date")), rate).drop("rate_year")


def _metrics_within_years(daily: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """The same for rows that have their year as `rate_year`, which stays."""
    t = ticks(F.col(rate))
    w = (
        Window.partitionBy("rate_year", "base_currency", "quote_currency")
        .orderBy("rate_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = daily.select(
        "rate_year",
        "rate_date",
        "base_currency",
        "quote_currency",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum(t).over(w).alias("_s1"),
        F.try_sum(t * t).over(w).alias("_s2"),
        F.first(rate).over(w).alias("_first"),
        F.col(rate).alias("_last"),
        F.min(rate).over(w).alias("_lo"),
        F.max(rate).over(w).alias("_hi"),
    )
    return _with_spread(running).select("rate_year", "rate_date", "base_currency", "quote_currency", *_metric_columns())


def ytd_snapshot(daily: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """YTD metrics as of each pair-year's last row, by aggregation instead of a window.

    Columns: rate_year, the key (rate_date is the pair's last date that year) and the
    nine metrics. This is what "the YTD row of the latest date" needs, without sorting
    the whole history: a hash aggregate with map-side combining.
    """
    t = ticks(F.col(rate))
    agg = daily.groupBy("base_currency", "quote_currency", F.year("rate_date").alias("rate_year")).agg(
        F.max("rate_date").alias("rate_date"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(t).alias("_s1"),
        F.try_sum(t * t).alias("_s2"),
        F.min_by(rate, "rate_date").alias("_first"),
        F.max_by(rate, "rate_date").alias("_last"),
        F.min(rate).alias("_lo"),
        F.max(rate).alias("_hi"),
    )
    return _with_spread(agg).select("rate_year", "rate_date", "base_currency", "quote_currency", *_metric_columns())


def ytd_rows(daily: DataFrame) -> DataFrame:
    """Running YTD metrics in the column order of the YTD fact."""
    return ytd_metrics(daily).select(*YTD_COLUMNS)


def ytd_by_year(daily: DataFrame) -> DataFrame:
    """The same with `rate_year`, in the order in which the fact stores its rows.

    Rows are dealt to tasks by ranges of year and pair. The window needs no other order, and
    a year's rows lie in few tasks, so they can be written as they come.
    """
    ranges = daily.withColumn("rate_year", F.year("rate_date")).repartitionByRange("rate_year", "base_currency", "quote_currency")
    return _metrics_within_years(ranges).select(*YTD_COLUMNS, "rate_year")


def refresh_ytd(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """YTD rows to replace after corrections: every row of `daily` dated on or after the
    earliest changed date of its year, for the years that changed.

    `changed` holds the changed keys (only `rate_date` is used). Metrics run over the
    whole year of `daily`, so they equal a full recomputation; rows before the first
    change, and years without one, are not recomputed at all. The per-year start dates
    are one row per year, so broadcasting them is always safe.
    """
    return refresh_by_year(daily, changed).drop("rate_year")


def refresh_by_year(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of `refresh_ytd` with their `rate_year`, in the order of `ytd_by_year`."""
    starts = F.broadcast(
        changed.groupBy(F.year("rate_date").alias("_y")).agg(F.min("rate_date").alias("_from"))
    )
    touched = daily.withColumn("_y", F.year("rate_date")).join(starts, "_y", "left_semi").drop("_y")
    y = ytd_by_year(touched)
    return y.join(starts, y["rate_year"] == starts["_y"]).where(F.col("rate_date") >= F.col("_from")).drop("_y", "_from")
