"""The deepest fall of each pair's rate and its recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.numeric import as_int, from_ticks, idiv, round_div, ticks

_PAIR = ["base_currency", "quote_currency"]


def _digits(part: Column, whole: Column) -> list[Column]:
    """part / whole (below 1) as three numbers of 18 digits each.

    Different ratios of two rates differ within 36 digits, which no double and no decimal
    type holds, so they are compared digit by digit.
    """
    out, rest = [], as_int(part)
    for _ in range(3):
        out.append(idiv(rest * F.lit(10**18), whole))
        rest = as_int(rest * F.lit(10**18) % whole)
    return out


def deepest_falls(daily: DataFrame) -> DataFrame:
    """Each pair's deepest fall from a peak to a later trough, in percent, and the date it recovered.

    Of equally deep falls the one with the earliest trough counts, then the latest peak. Rates
    of 0 or less are ignored, and a pair that never falls has no row. The greatest rate so far
    is all that a row needs to know of its past.
    """
    rows = daily.where(F.col("exchange_rate") > 0).select("rate_date", *_PAIR, "exchange_rate")
    before = Window.partitionBy(*_PAIR).orderBy("rate_date").rowsBetween(Window.unboundedPreceding, -1)
    peaks = rows.withColumn("peak", F.max(F.struct("exchange_rate", "rate_date")).over(before)).where(F.col("exchange_rate") < F.col("peak.exchange_rate"))
    falls = peaks.select(
        *_PAIR, F.col("peak.rate_date").alias("peak_date"), F.col("peak.exchange_rate").alias("peak_rate"),
        F.col("rate_date").alias("trough_date"), F.col("exchange_rate").alias("trough_rate"),
    ).withColumns({"_p": ticks(F.col("peak_rate")), "_t": ticks(F.col("trough_rate"))})
    # The peak of a trough is already the latest one of its height.
    order = F.struct(*_digits(F.col("_t"), F.col("_p")), "trough_date")
    kept = ["peak_date", "peak_rate", "trough_date", "trough_rate", "_p", "_t"]
    deepest = falls.groupBy(*_PAIR).agg(F.min_by(F.struct(*kept), order).alias("f")).select(*_PAIR, "f.*")
    later = rows.join(deepest.select(*_PAIR, "peak_rate", "trough_date"), _PAIR).where(
        (F.col("rate_date") > F.col("trough_date")) & (F.col("exchange_rate") >= F.col("peak_rate"))
    )
    recovered = later.groupBy(*_PAIR).agg(F.min("rate_date").alias("recovered_date"))
    pct = from_ticks(round_div((F.col("_p") - F.col("_t")) * F.lit(10**6), F.col("_p")), 4, 10)
    return deepest.join(recovered, _PAIR, "left").select(*_PAIR, *kept[:4], pct.alias("fall_pct"), "recovered_date")
