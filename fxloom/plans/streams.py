"""Queries that run each stream over a table until it is caught up, then read its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.session import new_run_dir
from fxloom.sources.tables import read_table, table_path
from fxloom.streaming import events, rates


def stream_payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The archive as a stream of responses, flattened into current EUR legs."""
    return rates.ingest_payloads(
        spark, table_path(root, "rate_payloads"), read_table(spark, root, "currency_codes"), new_run_dir(spark, "stream-payloads")
    )


def stream_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs as a stream, kept as current cross rates."""
    return rates.stream_cross_rates(
        spark, table_path(root, "rate_legs"), read_table(spark, root, "currency_codes"), new_run_dir(spark, "stream-cross")
    )


def stream_latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs as a stream, kept as each currency's newest clean rate."""
    return rates.stream_latest_rates(
        spark, table_path(root, "rate_legs"), read_table(spark, root, "currency_codes"), new_run_dir(spark, "stream-latest")
    )


def stream_run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Run-log events as a stream, turned into failure alerts."""
    return events.stream_run_alerts(spark, table_path(root, "execution_log"), new_run_dir(spark, "stream-alerts"))


def stream_sales_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sales as a stream, converted to EUR against the stored daily rates."""
    return events.stream_sales_conversion(
        spark, table_path(root, "sale_records"), read_table(spark, root, "fx_rates_daily"), new_run_dir(spark, "stream-sales")
    )
