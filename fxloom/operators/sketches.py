"""Quantiles over any range of dates, from sketches stored once for each month.

A sketch keeps a bounded sample of its values and their number, and sketches merge. So a
report over many years reads one small row for each key and month instead of the history,
and a load only has to sketch the months that it changed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.dates import date_literal

#: Size of a sketch. A quantile's rank is off by about 0.4 % of the values, rarely more.
SKETCH_SIZE = 800


def monthly_sketches(rows: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """A sketch of the values of each key and month (keys, month, sketch); nulls do not count.

    Sketches are built before the shuffle and merged after it, so a key with most rows
    sends one sketch from each task.
    """
    known = rows.where(F.col(value).isNotNull() & F.col(day).isNotNull())
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), SKETCH_SIZE)
    return known.groupBy(*keys, F.trunc(day, "month").alias("month")).agg(sketch.alias("sketch"))


def merged_quantiles(sketches: DataFrame, keys: list[str], percents: tuple[int, ...] = (5, 50, 95)) -> DataFrame:
    """The number of values and their quantiles (`p05`, `p50`, ...) for each key, over all its sketches."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    quantiles = [F.kll_sketch_get_quantile_double("_all", F.lit(p / 100)).alias(f"p{p:02d}") for p in percents]
    return merged.select(*keys, F.kll_sketch_get_n_double("_all").alias("n_values"), *quantiles)


def quantiles_between(
    sketches: DataFrame, rows: DataFrame, keys: list[str], day: str, value: str, start: dt.date | str, end: dt.date | str, percents: tuple[int, ...] = (5, 50, 95)
) -> DataFrame:
    """Quantiles from `start` to `end`, both included.

    Whole months come from the stored `sketches`; only the days before the first and after
    the last of them are read from `rows`.
    """
    start, end = date_literal(start), date_literal(end)
    first = F.when(F.trunc(start, "month") == start, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    after = F.trunc(F.date_add(end, 1), "month")
    whole = sketches.where((F.col("month") >= first) & (F.col("month") < after))
    outside = (F.col(day) < first) | (F.col(day) >= after)
    edges = rows.where(F.col(day).between(start, end) & outside)
    return merged_quantiles(whole.unionByName(monthly_sketches(edges, keys, day, value)), keys, percents)
