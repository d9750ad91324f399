"""Queries that run the rates job, or one of its steps, against a fresh warehouse.

Each run gets its own warehouse folder under the session's shared scratch root (the
cluster's checkpoint folder). The daily fact of the source folder seeds the warehouse,
the job runs, and the query returns the tables as the job left them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.jobs import backfill, restate, steps
from fxloom.jobs.clock import Clock
from fxloom.jobs.warehouse import RunLog, Warehouse, register_views
from fxloom.operators.cross import cross_rates as derive_cross_rates
from fxloom.operators.cross import salt_buckets
from fxloom.operators.legs import clean_legs
from fxloom.session import new_run_dir
from fxloom.sources import stage
from fxloom.sources.api import replay_api
from fxloom.sources.recordings import REQUEST, archived_requests, record_responses, responses_in_order
from fxloom.sources.schemas import CROSS_RATES, YTD_COLUMNS
from fxloom.sources.tables import read_table

# The instant the standard runs start at.
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def _fresh(spark: SparkSession, root: str, label: str, seed: bool = True) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, label))
    if seed:
        wh.seed(read_table(spark, root, "fx_rates_daily"), NOW)
    return wh


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "rate_payloads"), read_table(spark, root, "currency_codes")


def extract_rates(spark: SparkSession, root: str) -> DataFrame:
    """Run the extract step on the whole archive and return the staged raw legs."""
    wh = _fresh(spark, root, "extract", seed=False)
    payloads, codes = _inputs(spark, root)
    steps.run_step(RunLog(wh), Clock(NOW), "extract", lambda: steps.extract(wh, "run", payloads, codes))
    legs = steps.read_raw_stage(wh, wh.stage_path("run", "raw_legs"))
    return legs.select("rate_date", "base_currency", "quote_currency", "exchange_rate")


def transform_rates(spark: SparkSession, root: str) -> DataFrame:
    """Run the transform step on the raw legs; return cross rates with their YTD metrics."""
    wh = _fresh(spark, root, "transform", seed=False)
    legs, codes = read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes")
    steps.run_step(RunLog(wh), Clock(NOW), "transform", lambda: steps.transform(wh, "run", legs, codes))
    y = spark.read.parquet(wh.stage_path("run", "ytd_metrics"))
    return y.select("rate_date", "base_currency", "quote_currency", F.col("ytd_last_rate").alias("exchange_rate"), *y.columns[3:])


def load_rates(spark: SparkSession, root: str) -> DataFrame:
    """Transform the raw legs and load them into a copy of the daily fact by upsert."""
    wh = _fresh(spark, root, "load")
    legs, codes = read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes")
    log, clock = RunLog(wh), Clock(NOW)
    steps.run_step(log, clock, "transform", lambda: steps.transform(wh, "run", legs, codes))
    steps.run_step(log, clock, "load", lambda: steps.load(wh, "run", codes, NOW))
    return wh.daily()


def rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job from the archive into a copy of the warehouse; return the daily fact."""
    wh = _fresh(spark, root, "job")
    payloads, codes = _inputs(spark, root)
    steps.rates_job(wh, "run", payloads, codes, NOW)
    return wh.daily()


def rerun_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the job twice on the same input, a day apart; the second adds no rows."""
    wh = _fresh(spark, root, "rerun")
    payloads, codes = _inputs(spark, root)
    steps.rates_job(wh, "run-1", payloads, codes, NOW)
    steps.rates_job(wh, "run-2", payloads, codes, NOW + dt.timedelta(days=1))
    return wh.daily().select("rate_date", "base_currency", "quote_currency", "exchange_rate", "created_at", "updated_at")


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop a run between its two publishes, restart it, and return the YTD fact."""
    wh = _fresh(spark, root, "resume")
    payloads, codes = _inputs(spark, root)
    try:
        steps.rates_job(wh, "run", payloads, codes, NOW, stop_after_daily=True)
    except steps.StepFailed:
        pass
    steps.rates_job(wh, "run", payloads, codes, NOW)
    return wh.ytd().drop("created_at", "updated_at", "rate_year")


def rebuild_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild both facts from the whole archive; return the YTD fact with each rate."""
    wh = _fresh(spark, root, "rebuild", seed=False)
    payloads, codes = _inputs(spark, root)
    steps.rebuild(wh, "run", payloads, codes, NOW)
    y = wh.ytd()
    return y.select(
        "rate_date", "base_currency", "quote_currency", F.col("ytd_last_rate").alias("exchange_rate"), *y.columns[3:12]
    )


def run_all_steps(spark: SparkSession, root: str) -> DataFrame:
    """Run extract, transform and load once; return the six run-log events, in order."""
    wh = _fresh(spark, root, "steps")
    payloads, codes = _inputs(spark, root)
    steps.rates_job(wh, "run", payloads, codes, NOW)
    events = wh.run_log()
    # One run logs each step once, opening with 'running'; the order follows from that.
    step = F.when(F.col("pipeline_step") == "extract", 0).when(F.col("pipeline_step") == "transform", 1).otherwise(2)
    order = step * 2 + F.when(F.col("status") == "running", 1).otherwise(2)
    return events.select(order.cast("int").alias("event_order"), "pipeline_step", "status", "rows_processed")


def append_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the transform step once and return the two run-log events it appends."""
    wh = _fresh(spark, root, "runlog", seed=False)
    legs, codes = read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes")
    steps.run_step(RunLog(wh), Clock(NOW), "transform", lambda: steps.transform(wh, "run", legs, codes))
    return wh.run_log().select(
        "execution_date", "pipeline_step", "status", "rows_processed", "start_time", "end_time", "duration_seconds"
    )


def stage_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write derived cross rates to a CSV stage with a header and read them back."""
    legs, codes = read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes")
    cross = derive_cross_rates(clean_legs(legs, codes), buckets=salt_buckets(codes.count()))
    path = new_run_dir(spark, "csv-stage")
    stage.write_stage(cross, path)
    return stage.read_stage(spark, path, CROSS_RATES)


def quarantine_bad_legs(spark: SparkSession, root: str) -> DataFrame:
    """Stage the clean raw legs and, apart from them, the rejected ones; return the latter."""
    wh = _fresh(spark, root, "split", seed=False)
    steps.split_legs(wh, "run", read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes"))
    return spark.read.parquet(wh.stage_path("run", "rejected_legs"))


def create_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Create a warehouse, fill it from the stored rates and read each pair's newest figures from its views."""
    wh = _fresh(spark, root, "create", seed=False)
    codes = read_table(spark, root, "currency_codes")
    wh.create(codes, replace=True)
    known = codes.select("currency_code").distinct()
    daily = read_table(spark, root, "fx_rates_daily").where("exchange_rate > 0 AND base_currency <> quote_currency")
    for side in ("base_currency", "quote_currency"):
        daily = daily.join(known.withColumnRenamed("currency_code", side), side, "left_semi")
    wh.seed(daily, NOW)
    register_views(wh, wh.codes())
    return spark.sql("""
        SELECT r.base_currency, b.currency_name AS base_name, r.quote_currency, q.currency_name AS quote_name, r.rate_date,
               r.exchange_rate, y.ytd_avg_rate, y.ytd_min_rate, y.ytd_max_rate, y.ytd_change_pct, y.ytd_days_count
        FROM vw_latest_fx_rates r
        JOIN vw_latest_ytd y ON y.base_currency = r.base_currency AND y.quote_currency = r.quote_currency
        JOIN currency_codes b ON b.currency_code = r.base_currency
        JOIN currency_codes q ON q.currency_code = r.quote_currency
    """)


def load_new_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive's dates that the warehouse lacks; return the YTD fact, new rows marked."""
    wh = _fresh(spark, root, "new-dates", seed=False)
    payloads, codes = _inputs(spark, root)
    wh.create(codes)
    wh.seed(read_table(spark, root, "fx_rates_daily"), NOW)
    dates = steps.load_new_dates(wh, "run", payloads, codes, NOW).select("rate_date", F.lit(True).alias("_new")).distinct()
    y = wh.ytd().join(F.broadcast(dates), "rate_date", "left")
    return y.select(
        "rate_date", "base_currency", "quote_currency", F.col("ytd_last_rate").alias("exchange_rate"), F.coalesce("_new", F.lit(False)).alias("added"), *YTD_COLUMNS[3:]
    )


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Fetch 2024 to today through the API source, month by month, and add every answer to the archive.

    The newest archived response to each request answers in place of the network. Returns
    the answers as the archive holds them.
    """
    wh = _fresh(spark, root, "fetch", seed=False)
    archived = read_table(spark, root, "rate_payloads")
    archived.write.parquet(wh.path("rate_payloads"))
    wh.archive_payloads(replay_api(spark, archived, "2024-01-01", NOW.date().isoformat(), new_run_dir(spark, "recorded"), NOW))
    part = [F.regexp_extract("request_url", REQUEST, k) for k in (1, 2, 3)]
    return wh.payloads().join(archived.select("payload_id"), "payload_id", "left_anti").select(
        part[0].cast("date").alias("start_date"), part[1].cast("date").alias("end_date"), part[2].alias("symbols"), "fetched_at", "http_status", "body"
    )


def restate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Run the rates job, restate the stored conversions whose rate it changed, and report what changed."""
    wh = _fresh(spark, root, "restate")
    restate.store_conversions(wh, read_table(spark, root, "sale_records"))
    before = restate.keep_rates(wh, "run")
    payloads, codes = _inputs(spark, root)
    steps.rates_job(wh, "run", payloads, codes, NOW)
    return restate.restate_sales(wh, "run", before)


def catch_up_rates(spark: SparkSession, root: str) -> DataFrame:
    """Request again whatever may hold dates that the warehouse lacks, load them, and report each request.

    The archived responses answer in place of the network, each further try with the next one.
    """
    wh = _fresh(spark, root, "catch-up", seed=False)
    archived, codes = _inputs(spark, root)
    wh.create(codes)
    wh.seed(read_table(spark, root, "fx_rates_daily"), NOW)
    archived.write.parquet(wh.path("rate_payloads"))
    recorded = new_run_dir(spark, "recorded")
    record_responses(responses_in_order(archived, tries=3), recorded)
    return backfill.catch_up(wh, "run", archived_requests(archived), codes, NOW, tries=3, recorded=recorded)
