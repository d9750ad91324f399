"""Streams over the run log and the sales fact: failure alerts and EUR conversion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.operators.conversion import convert_sales_identity
from fxloom.operators.runlog import failure_alerts
from fxloom.sources.schemas import EXECUTION_LOG, SALE_RECORDS
from fxloom.streaming.common import changelog_writer, read_stream, run_available

_CONVERSIONS = (
    "sale_id bigint, sale_date date, product_id bigint, amount_local_currency decimal(18,2), local_currency string, "
    "fx_to_eur decimal(18,8), amount_eur decimal(38,2), batch_id bigint"
)


def stream_run_alerts(spark: SparkSession, log_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Raise one alert per distinct failed event as run-log rows arrive.

    Identical rows are dropped with a streaming dedup over failed events only (its
    state grows with the number of failures, not of events), and alerts go to a file
    sink whose commit log makes each alert appear once, across restarts too.
    """
    src = read_stream(spark, log_path, EXECUTION_LOG, max_files)
    failed = src.where("status = 'failed'").dropDuplicates()
    path = os.path.join(out, "alerts")
    run_available(failure_alerts(failed).writeStream.format("parquet").option("path", path), os.path.join(out, "_checkpoints", "alerts"))
    return spark.read.parquet(path)


def _unseen(sales: DataFrame, written: DataFrame) -> DataFrame:
    """The sales that `written` does not hold yet.

    Only written sales within the range of the new ids are compared. Ids mostly rise, so
    Parquet's statistics skip nearly all of the earlier files.
    """
    low, high = sales.agg(F.min("sale_id"), F.max("sale_id")).first()
    return sales.join(written.where(F.col("sale_id").between(low, high)).select("sale_id"), "sale_id", "left_anti")


def stream_sales_conversion(
    spark: SparkSession, sales_path: str, daily: DataFrame, out: str, max_files: int | None = None
) -> DataFrame:
    """Convert sales to EUR as they arrive, against the stored daily rates.

    Each micro-batch is converted like a table, so it may be larger than memory. The sales
    written by earlier micro-batches tell which ones were seen before; no other state is
    kept. A micro-batch that runs again after a stop replaces what it wrote.
    """
    path = os.path.join(out, "sale_conversions")
    log = changelog_writer(path)

    def convert_new(sales: DataFrame, batch_id: int) -> None:
        if batch_id:
            written = sales.sparkSession.read.schema(_CONVERSIONS).parquet(path)
            sales = _unseen(sales, written.where(F.col("batch_id") < batch_id))
        log(convert_sales_identity(sales, daily), batch_id)

    src = read_stream(spark, sales_path, SALE_RECORDS, max_files)
    run_available(src.writeStream.foreachBatch(convert_new), os.path.join(out, "_checkpoints", "sale_conversions"))
    return spark.read.schema(_CONVERSIONS).parquet(path).drop("batch_id")
