"""Run-log analytics: newest events, outcomes per month and step durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.dates import utc_month
from fxloom.functions.numeric import from_ticks, round_div


def recent_runs(log: DataFrame, n: int = 20) -> DataFrame:
    """The n newest events; ties by step, status, then rows processed."""
    return log.orderBy(F.desc("execution_date"), "pipeline_step", "status", "rows_processed").limit(n).select(
        "execution_date", "pipeline_step", "status", "rows_processed", "duration_seconds", "error_message"
    )


def run_outcomes_by_month(log: DataFrame) -> DataFrame:
    """Per UTC month and step: counts of running, success and failed events.

    Events logged twice (identical rows) count once.
    """
    d = log.distinct()
    return d.groupBy(utc_month("execution_date").alias("month"), "pipeline_step").agg(
        F.count_if(F.col("status") == "running").alias("running_rows"),
        F.count_if(F.col("status") == "success").alias("success_rows"),
        F.count_if(F.col("status") == "failed").alias("failed_rows"),
    )


def run_step_durations(log: DataFrame) -> DataFrame:
    """Per step, over distinct successful events with a duration: runs, mean and max
    seconds, and rows processed in total."""
    d = log.distinct().where((F.col("status") == "success") & F.col("duration_seconds").isNotNull())
    agg = d.groupBy("pipeline_step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("duration_seconds").cast("long")).alias("_sum"),
        F.max("duration_seconds").alias("max_seconds"),
        F.sum(F.col("rows_processed").cast("long")).alias("total_rows"),
    )
    return agg.select(
        "pipeline_step",
        "runs",
        from_ticks(round_div(F.col("_sum") * F.lit(100), F.col("runs")), 2, 20).alias("avg_seconds"),
        "max_seconds",
        "total_rows",
    )


def failure_alerts(log: DataFrame) -> DataFrame:
    """One alert per failed event: time, step and the first line of the error, trimmed."""
    first_line = F.trim(F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1))
    return log.where(F.col("status") == "failed").select(
        "execution_date",
        "pipeline_step",
        F.when(F.col("error_message").isNotNull(), first_line).alias("error_head"),
    )
