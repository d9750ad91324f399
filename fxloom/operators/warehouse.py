"""Pure merges that load the facts: conform, upsert, append and replace-by-date.

Each is a function of (existing, batch) returning the table as it should stand
afterwards, so it can be checked without touching storage. Only rows on the batch's
dates take part in a join; every other row passes through untouched, so a daily load
shuffles a few days of the fact, not its whole history. The set of batch dates is
bounded by the calendar, which is what makes broadcasting it safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import DEFAULT_SOURCE
from fxloom.functions.dates import ts_literal
from fxloom.sources.schemas import FX_RATES_DAILY, KEY, RATE


def _now(now: dt.datetime | str | Column) -> Column:
    return now if isinstance(now, Column) else ts_literal(now)


def conform_daily(cross: DataFrame, now: dt.datetime | str | Column, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Cross rates as daily-fact rows: typed rate, default source, audit times, year."""
    ts = _now(now)
    src = F.coalesce(F.col("source"), F.lit(source)) if "source" in cross.columns else F.lit(source)
    return cross.select(
        "rate_date",
        "base_currency",
        "quote_currency",
        F.col("exchange_rate").cast(RATE).alias("exchange_rate"),
        src.alias("source"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
        F.year("rate_date").alias("rate_year"),
    )


def batch_dates(batch: DataFrame) -> DataFrame:
    """Distinct dates of a batch, broadcast: at most one row per calendar day."""
    return F.broadcast(batch.select("rate_date").distinct())


def upsert_daily(existing: DataFrame, batch: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    """Merge a batch of cross rates into the daily fact.

    Keys only in `existing` are unchanged. Keys in both take the batch rate and
    updated_at = now and keep source and created_at. Keys only in the batch are
    inserted with the default source and created_at = updated_at = now. The result
    has a `_action` column: 'insert', 'update' or null (untouched).
    """
    ts = _now(now)
    dates = batch_dates(batch)
    on_dates = existing.join(dates, "rate_date", "left_semi")
    off_dates = existing.join(dates, "rate_date", "left_anti")
    b = batch.select(*KEY, F.col("exchange_rate").cast(RATE).alias("_new_rate"), F.lit(True).alias("_in_batch"))
    e = on_dates.withColumn("_in_table", F.lit(True))
    m = e.join(b, KEY, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_table = F.coalesce(F.col("_in_table"), F.lit(False))
    merged = m.select(
        *KEY,
        F.when(in_batch, F.col("_new_rate")).otherwise(F.col("exchange_rate")).alias("exchange_rate"),
        F.when(in_table, F.col("source")).otherwise(F.lit(DEFAULT_SOURCE)).alias("source"),
        F.when(in_table, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(in_batch, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        F.year("rate_date").alias("rate_year"),
        F.when(in_batch & in_table, "update").when(in_batch, "insert").alias("_action"),
    )
    kept = off_dates.select(*[f.name for f in FX_RATES_DAILY.fields], F.lit(None).cast("string").alias("_action"))
    return kept.unionByName(merged)


def upsert_counts(merged: DataFrame) -> DataFrame:
    """(inserted, updated) key counts of an upsert result."""
    return merged.agg(
        F.count_if(F.col("_action") == "insert").alias("inserted"),
        F.count_if(F.col("_action") == "update").alias("updated"),
    )


def replace_by_date(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Delete every row on each date the batch holds, then add the batch rows."""
    return existing.join(batch_dates(batch), "rate_date", "left_anti").unionByName(batch)


def key_collisions(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose key the table already holds (only batch dates are compared)."""
    on_dates = existing.join(batch_dates(batch), "rate_date", "left_semi").select(*KEY)
    return batch.join(on_dates, KEY, "left_semi")


class KeyExists(ValueError):
    """An append batch holds a key that is already stored; nothing was written."""


def append_daily(existing: DataFrame, batch: DataFrame, now: dt.datetime | str | Column) -> DataFrame:
    """The daily fact plus a batch of new keys; a batch holding an existing key is refused."""
    clash = key_collisions(existing, batch).limit(1).count()
    if clash:
        raise KeyExists("append refused: the batch holds keys that already exist")
    return existing.unionByName(conform_daily(batch, now))
