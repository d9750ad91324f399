"""Stored sale conversions, kept in step with the rates that they were made at.

Conversions lie in the warehouse by month of sale. After a load, only the sales whose rate
changed are converted again, and only months in which an amount changed are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT, norm_code
from fxloom.functions.numeric import divide_money
from fxloom.jobs.steps import write_counted
from fxloom.jobs.warehouse import Warehouse
from fxloom.operators.conversion import BROADCAST_RATE_ROWS, convert_sales_identity

CONVERSIONS = "sale_conversions"


def store_conversions(wh: Warehouse, sales: DataFrame) -> None:
    """Convert every sale to the pivot currency at the warehouse's rates and store the result.

    Sales are shuffled and sorted once: they meet by month, in a few tasks for each, where
    copies are dropped and the month's files are written.
    """
    placed = sales.withColumns({"month": F.trunc("sale_date", "month"), "_part": F.pmod("sale_id", F.lit(8))})
    converted = convert_sales_identity(placed, wh.daily(), meet_by=("month", "_part")).drop("_part")
    first = converted.withColumn("previous_eur", F.lit(None).cast(converted.schema["amount_eur"].dataType))
    first.write.mode("overwrite").partitionBy("month").parquet(wh.path(CONVERSIONS))


def conversions(wh: Warehouse) -> DataFrame:
    """The stored conversions; `previous_eur` is a sale's amount before its month was last replaced."""
    return wh.spark.read.parquet(wh.path(CONVERSIONS))


def _pivot_rates(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("base_currency") == PIVOT).select(F.col("rate_date").alias("sale_date"), F.col("quote_currency").alias("_cur"), F.col("exchange_rate").alias("_rate"))


def keep_rates(wh: Warehouse, run_id: str) -> DataFrame:
    """A copy of the pivot's rates as they are before a load."""
    path = wh.stage_path(run_id, "rates_before")
    _pivot_rates(wh.daily()).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def _moved_rates(wh: Warehouse, run_id: str, before: DataFrame) -> DataFrame:
    """The pivot's rates that differ from `before`, broadcast when they are proven few."""
    old, path = before.withColumnRenamed("_rate", "_old_rate"), wh.stage_path(run_id, "rates_moved")
    moved = _pivot_rates(wh.daily()).join(old, ["sale_date", "_cur"], "full").where(~F.col("_rate").eqNullSafe(F.col("_old_rate")))
    few = write_counted(moved.select("sale_date", "_cur", "_rate", F.lit(True).alias("_moved")), path) <= BROADCAST_RATE_ROWS
    staged = wh.spark.read.parquet(path)
    return F.broadcast(staged) if few else staged


def restate_sales(wh: Warehouse, run_id: str, before: DataFrame) -> DataFrame:
    """Convert again the sales whose rate differs from `before`; per month and currency, what changed.

    The months are staged first and then moved into place, so each is written once, and a
    run that stops while it converts leaves the stored conversions as they were.
    """
    moved = _moved_rates(wh, run_id, before)
    months = F.broadcast(moved.select(F.trunc("sale_date", "month").alias("month")).distinct())
    stored = conversions(wh)
    again = stored.join(months, "month", "left_semi").withColumn("_cur", norm_code("local_currency")).join(moved, ["sale_date", "_cur"], "left")
    again = again.withColumns({"previous_eur": F.col("amount_eur"), "fx_to_eur": F.when(F.col("_moved"), F.col("_rate")).otherwise(F.col("fx_to_eur"))})
    again = again.withColumn("amount_eur", F.when(F.col("_moved"), divide_money(F.col("amount_local_currency"), F.col("fx_to_eur"))).otherwise(F.col("amount_eur")))
    path = wh.stage_path(run_id, CONVERSIONS)
    again.select(*stored.columns).write.mode("overwrite").partitionBy("month").parquet(path)

    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    report = wh.spark.read.schema(stored.schema).parquet(path).groupBy("month", norm_code("local_currency").alias("local_currency")).agg(
        F.count("*").alias("sales_count"), F.count_if(~F.col("amount_eur").eqNullSafe(F.col("previous_eur"))).alias("changed_count"),
        total("previous_eur").alias("old_total_eur"), total("amount_eur").alias("new_total_eur"),
    )
    report = report.where("changed_count > 0").withColumn("difference_eur", (F.col("new_total_eur") - F.col("old_total_eur")).cast("decimal(38,2)"))
    told = wh.stage_path(run_id, "restated")
    report.write.mode("overwrite").parquet(told)
    report = wh.spark.read.schema(report.schema).parquet(told)
    wh.publish(run_id, CONVERSIONS, only={f"month={r[0]}" for r in report.select("month").distinct().collect()})
    return report
