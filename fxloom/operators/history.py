"""Fetch history of the archive: corrections between fetches and a replay of upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fetch_corrections(legs: DataFrame) -> DataFrame:
    """(date, quote) keys fetched at least twice with different values.

    Input: usable legs with payload_id and fetched_at (one per payload and key). First
    and latest value follow fetch time; ties go to the higher payload_id.
    """
    order = F.struct("fetched_at", "payload_id")
    agg = legs.groupBy("rate_date", "quote_currency").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("exchange_rate").alias("_values"),
        F.min_by("exchange_rate", order).alias("first_value"),
        F.max_by("exchange_rate", order).alias("latest_value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return agg.where(F.col("_values") >= 2).drop("_values")


def replay_fetch_history(legs: DataFrame) -> DataFrame:
    """Final state of every key after applying the payloads in fetch order as upserts.

    A window per key, ordered by (fetched_at, payload_id), sees each value and the one
    it replaced; a change is a value different from its predecessor. Each key holds as
    many rows as it was fetched, so the window is small however large the archive is.
    """
    w = Window.partitionBy("rate_date", "quote_currency").orderBy("fetched_at", "payload_id")
    steps = legs.withColumn("_prev", F.lag("exchange_rate").over(w)).withColumn(
        "_changed", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("exchange_rate"))
    )
    order = F.struct("fetched_at", "payload_id")
    agg = steps.groupBy("rate_date", "quote_currency").agg(
        F.max_by("exchange_rate", order).alias("exchange_rate"),
        F.min("fetched_at").alias("first_loaded_at"),
        F.max(F.when(F.col("_changed"), F.col("fetched_at"))).alias("_last_change"),
        F.count_if("_changed").alias("_changes"),
    )
    return agg.select(
        "rate_date",
        "quote_currency",
        "exchange_rate",
        "first_loaded_at",
        F.coalesce("_last_change", "first_loaded_at").alias("last_changed_at"),
        (F.col("_changes") + 1).cast("int").alias("versions"),
    )
