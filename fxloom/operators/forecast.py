"""Next-day rate forecasts per pair from its whole history.

Two forecasts per pair:

- `naive_rate`: the last observed rate (a random walk's best guess);
- `trend_rate`: the last rate moved on by the slope of a least-squares line through the log
  rates against the row number. A row counts half as much as one `half_life` rows newer.

`forecast_date` is the next weekday after the last observed date. `backtest_mae_*` is the
mean absolute error each method would have made predicting every row of the history from
the rows before it, which says how far to trust the trend on that pair.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.sources.schemas import RATE


def next_weekday(col):
    """The first Monday-to-Friday date after `col`."""
    dow = F.weekday(col)  # 0 = Monday
    return F.when(dow == 4, F.date_add(col, 3)).when(dow == 5, F.date_add(col, 2)).otherwise(F.date_add(col, 1))


def rate_forecast(daily: DataFrame, half_life: int = 60) -> DataFrame:
    """One row per pair: last date and rate, next weekday, naive and trend forecasts.

    One window per pair keeps the running sums of the line's fit. Weights double every
    `half_life` rows instead of shrinking, so a sum never has to be rescaled; they stay
    within a double for 1000 half-lives.
    """
    by_date = Window.partitionBy("base_currency", "quote_currency").orderBy("rate_date")
    rows = daily.select("rate_date", "base_currency", "quote_currency", F.col("exchange_rate").cast("double").alias("r"))
    rows = rows.where("r > 0").withColumn("_i", F.row_number().over(by_date).cast("double"))
    rows = rows.withColumn("_w", F.exp(F.col("_i") * F.lit(math.log(2) / half_life))).withColumn("_y", F.log("r"))
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def mean(col):
        return F.sum(F.col("_w") * col).over(so_far) / F.sum("_w").over(so_far)

    i, y = F.col("_i"), F.col("_y")
    fit = rows.select("*", mean(i).alias("_mi"), mean(y).alias("_my"), mean(i * i).alias("_mii"), mean(i * y).alias("_miy"))
    spread = F.col("_mii") - F.col("_mi") * F.col("_mi")
    slope = (F.col("_miy") - F.col("_mi") * F.col("_my")) / F.when(i > 1, spread)
    ahead = fit.withColumn("_next", F.col("r") * F.exp(slope))
    tested = ahead.select("*", F.lag("r").over(by_date).alias("_naive"), F.lag("_next").over(by_date).alias("_trend"))
    pairs = tested.groupBy("base_currency", "quote_currency").agg(
        F.max("rate_date").alias("last_date"),
        F.max_by("r", "_i").alias("_last"),
        F.max_by("_next", "_i").alias("_ahead"),
        F.count(F.lit(1)).alias("history_rows"),
        F.avg(F.abs(F.col("r") - F.col("_naive"))).alias("backtest_mae_naive"),
        F.avg(F.abs(F.col("r") - F.col("_trend"))).alias("backtest_mae_trend"),
    )
    return pairs.select(
        "base_currency",
        "quote_currency",
        "last_date",
        F.col("_last").cast(RATE).alias("last_rate"),
        next_weekday(F.col("last_date")).alias("forecast_date"),
        F.col("_last").cast(RATE).alias("naive_rate"),
        F.coalesce("_ahead", "_last").try_cast(RATE).alias("trend_rate"),
        "history_rows",
        "backtest_mae_naive",
        "backtest_mae_trend",
    )
