"""What a bad day on the exchange market could cost the foreign revenue of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT
from fxloom.operators.conversion import convert, unique_sales
from fxloom.operators.series import with_previous


def currency_risk(sales: DataFrame, daily: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """Per month its foreign revenue in the pivot currency and the loss that one day in a hundred exceeds.

    The month's revenue by currency is put through the moves of every past trading day, up to
    the month's end; the kth greatest loss counts, k being a hundredth of those days, rounded
    up. A currency without a move on a day stays as it is. Later rates change no earlier month.
    """
    converted = convert(unique_sales(sales), daily).where((F.col("_cur") != pivot) & F.col("amount_target").isNotNull())
    exposure = converted.groupBy(F.trunc("sale_date", "month").alias("month"), "_cur").agg(F.sum("amount_target").cast("decimal(38,2)").alias("_eur"))
    months = exposure.groupBy("month").agg(
        F.sum("_eur").cast("decimal(38,2)").alias("exposure_eur"), F.sort_array(F.collect_list(F.struct("_cur", F.col("_eur").cast("double").alias("eur")))).alias("_held")
    )
    rows = with_previous(daily.where(F.col("base_currency") == pivot)).where(F.col("previous_rate").isNotNull())
    move = F.when((F.col("exchange_rate") > 0) & (F.col("previous_rate") > 0), F.col("previous_rate").cast("double") / F.col("exchange_rate").cast("double") - 1).otherwise(0.0)
    days = rows.groupBy("rate_date").agg(F.map_from_entries(F.collect_list(F.struct("quote_currency", move))).alias("_moves"))
    # A day counts for its own month and all later ones, so it meets them by an equal key.
    last = F.broadcast(months.agg(F.max("month").alias("_last")))
    until = days.join(last, F.trunc("rate_date", "month") <= F.col("_last"))
    dealt = until.select("_moves", F.explode(F.sequence(F.trunc("rate_date", "month"), "_last", F.expr("interval 1 month"))).alias("month"))
    gain = F.aggregate("_held", F.lit(0.0), lambda total, x: total + x.eur * F.coalesce(F.try_element_at("_moves", x["_cur"]), F.lit(0.0)))
    losses = dealt.join(months, "month").select("month", "exposure_eur", (-gain).alias("loss"))
    ranked = losses.withColumns({
        "rank": F.row_number().over(Window.partitionBy("month").orderBy(F.desc("loss"))), "scenarios": F.count("*").over(Window.partitionBy("month")),
    })
    return ranked.where(F.col("rank") == F.ceil(F.col("scenarios") / 100)).select("month", "exposure_eur", "scenarios", F.col("loss").alias("value_at_risk_eur"))
