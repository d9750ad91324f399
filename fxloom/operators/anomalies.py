"""Flags for rates that look erroneous.

Two signals, both plain Spark joins, windows and aggregates:

- 'spike' (stored pairs and incoming clean legs): a bad print jumps away from both
  neighbours. The spike of a row is ln(rate) minus the mean of ln(previous) and
  ln(next). Its typical size differs per series, so it is scored robustly as
  (spike - median) / (1.4826 * MAD), with median and median absolute deviation
  estimated per series by `percentile_approx`, a fixed-size sketch per series. A
  row is flagged when its score reaches the threshold and is a local peak.
- 'path_mismatch' (stored pairs): a stored a/b that disagrees by `path_tolerance_pct`
  or more with at least two two-leg paths a/v * v/b on the same date, and with at
  least half of them. One bad row breaks all of its own paths but only one path of
  any other pair, so the wrong row is the one flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.operators.legs import clean_legs


def spike_scores(series: DataFrame, keys: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per row of each series (keys + rate_date + rate): expected rate and robust score."""
    w = Window.partitionBy(*keys).orderBy("rate_date")
    s = series.withColumn("_l", F.log("rate"))
    s = s.withColumn("_prev", F.lag("_l").over(w)).withColumn("_next", F.lead("_l").over(w))
    s = s.withColumn("_mid", (F.col("_prev") + F.col("_next")) / 2).withColumn("_spike", F.col("_l") - F.col("_mid"))
    s = s.where(F.col("_spike").isNotNull())
    med = s.groupBy(*keys).agg(F.percentile_approx("_spike", 0.5, accuracy).alias("_med"))
    s = s.join(med, keys)
    mad = s.groupBy(*keys).agg(F.percentile_approx(F.abs(F.col("_spike") - F.col("_med")), 0.5, accuracy).alias("_mad"))
    s = s.join(mad, keys)
    scale = F.col("_mad") * F.lit(1.4826)
    # A spike also lifts its neighbours' scores by half; only the peak is the bad row.
    s = s.withColumn("_dev", F.abs(F.col("_spike") - F.col("_med")))
    peak = (F.col("_dev") >= F.coalesce(F.lag("_dev").over(w), F.lit(0.0))) & (
        F.col("_dev") >= F.coalesce(F.lead("_dev").over(w), F.lit(0.0))
    )
    return s.select(
        *keys,
        "rate_date",
        "rate",
        F.exp("_mid").alias("expected_rate"),
        ((F.col("rate") / F.exp("_mid") - 1) * 100).alias("deviation_pct"),
        F.when(scale > 0, F.col("_dev") / scale).alias("robust_z"),
        peak.alias("is_peak"),
    )


def path_mismatches(daily: DataFrame, tolerance_pct: float = 0.5, accuracy: int = 10_000) -> DataFrame:
    """Stored rates contradicted by most of their same-date two-leg paths."""
    av = daily.select("rate_date", F.col("base_currency").alias("a"), F.col("quote_currency").alias("v"), F.col("exchange_rate").cast("double").alias("_x"))
    vb = daily.select("rate_date", F.col("base_currency").alias("v"), F.col("quote_currency").alias("b"), F.col("exchange_rate").cast("double").alias("_y"))
    ab = daily.select("rate_date", F.col("base_currency").alias("a"), F.col("quote_currency").alias("b"), F.col("exchange_rate").cast("double").alias("rate"))
    paths = av.join(vb, ["rate_date", "v"]).where(F.col("a") != F.col("b")).select("rate_date", "a", "b", (F.col("_x") * F.col("_y")).alias("_p"))
    j = paths.join(ab, ["rate_date", "a", "b"])
    off = F.abs(F.col("rate") / F.col("_p") - 1) * 100 >= F.lit(tolerance_pct)
    agg = j.groupBy("rate_date", "a", "b").agg(
        F.first("rate").alias("rate"),
        F.count(F.lit(1)).alias("_paths"),
        F.count_if(off).alias("_off"),
        F.percentile_approx("_p", 0.5, accuracy).alias("expected_rate"),
    )
    return agg.where((F.col("_off") >= 2) & (F.col("_off") * 2 >= F.col("_paths"))).select(
        "rate_date",
        F.col("a").alias("base_currency"),
        F.col("b").alias("quote_currency"),
        "rate",
        "expected_rate",
        ((F.col("rate") / F.col("expected_rate") - 1) * 100).alias("deviation_pct"),
        F.lit(None).cast("double").alias("robust_z"),
        F.lit(True).alias("is_peak"),
    )


def rate_anomaly_flags(
    daily: DataFrame, legs: DataFrame, codes: DataFrame, threshold: float = 8.0, path_tolerance_pct: float = 0.5
) -> DataFrame:
    """Stored pair rates and incoming clean legs flagged by either signal, with the reason."""
    stored = spike_scores(
        daily.select("base_currency", "quote_currency", "rate_date", F.col("exchange_rate").cast("double").alias("rate")),
        ["base_currency", "quote_currency"],
    ).withColumn("source_table", F.lit("fx_rates_daily"))
    incoming = spike_scores(
        clean_legs(legs, codes).select("base_currency", "quote_currency", "rate_date", F.col("exchange_rate").alias("rate")),
        ["base_currency", "quote_currency"],
    ).withColumn("source_table", F.lit("rate_legs"))
    spikes = (
        stored.unionByName(incoming)
        .where((F.col("robust_z") >= F.lit(threshold)) & F.col("is_peak"))
        .withColumn("reason", F.lit("spike"))
    )
    paths = path_mismatches(daily, path_tolerance_pct).withColumn("source_table", F.lit("fx_rates_daily")).withColumn(
        "reason", F.lit("path_mismatch")
    )
    flagged = spikes.unionByName(paths)
    return flagged.select(
        "source_table",
        "rate_date",
        "base_currency",
        "quote_currency",
        F.col("rate").alias("exchange_rate"),
        "expected_rate",
        "deviation_pct",
        "robust_z",
        "reason",
    )
