"""Extract, transform and load as separate, restartable steps, and the whole job.

Each step reads its input with a declared schema, writes its output to the run's stage
folder and logs a 'running' event, then 'success' with its row count or 'failed' with
the error text. The job runs the steps in order and stops at the first failure. Row
counts come from observed metrics of the writes, never from an extra pass.
"""

from __future__ import annotations

import datetime as dt
import logging
import traceback
from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT
from fxloom.jobs.clock import Clock
from fxloom.jobs.warehouse import RunLog, Warehouse, with_audit
from fxloom.operators.coverage import load_summary
from fxloom.operators.cross import cross_rates, salt_buckets
from fxloom.operators.legs import clean_legs, quarantine_legs
from fxloom.operators.quality import require_clean
from fxloom.operators.warehouse import conform_daily, upsert_daily
from fxloom.operators.ytd import ytd_rows
from fxloom.sources import payloads as archive
from fxloom.sources.schemas import FX_RATES_DAILY, KEY, RATE_LEGS
from fxloom.sources.tables import check_schema

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """What a load changes: keys inserted and updated in the daily fact, and YTD rows recomputed."""

    inserted: int
    updated: int
    ytd_rows: int


class EmptyBatch(ValueError):
    """A step produced no rows where a load needs some."""


class StepFailed(RuntimeError):
    """A step failed; its 'failed' event has been logged and later steps did not run."""


def write_counted(df: DataFrame, path: str, partition: str | None = None) -> int:
    """Write `df` (overwriting `path`) and return its row count from observed metrics."""
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)
    return int(obs.get["rows"])


def run_step(log: RunLog, clock: Clock, step: str, body: Callable[[], int]) -> int:
    """Log 'running', run `body`, then log 'success' with its row count or 'failed'."""
    start = clock.now()
    log.append(step, "running", start, 0, start=start)
    try:
        rows = body()
    except Exception as e:
        end = clock.now()
        text = "".join(traceback.format_exception_only(type(e), e)).strip()
        log.append(step, "failed", end, 0, text, start, end)
        raise StepFailed(f"{step} failed: {text}") from e
    end = clock.now()
    log.append(step, "success", end, rows, None, start, end)
    return rows


def extract(wh: Warehouse, run_id: str, payloads: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> int:
    """Validate and flatten archived responses into the raw leg stage.

    Unusable responses go to `quarantine_payloads` and dropped legs to
    `quarantine_legs`, each with a reason. Per (date, quote) the latest fetch wins; its
    fetch time (in microseconds) becomes the leg's `seq`, so a later delivery always
    outranks an earlier one downstream. Returns the number of staged legs.
    """
    # Responses are parsed once: the classified payloads are kept (memory, then disk)
    # for the three outputs; a lost executor's share is recomputed from the archive.
    classified = archive.classify_payloads(payloads, pivot, dedup=False).drop("body", "request_url").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = classified.where(F.col("reason").isNotNull()).select("payload_id", "fetched_at", "http_status", "reason").distinct()
        bad.write.mode("overwrite").parquet(wh.stage_path(run_id, "quarantine_payloads"))
        flat = archive.usable_entries(classified, codes, pivot)
        flat.where(F.col("reason").isNotNull()).distinct().write.mode("overwrite").parquet(wh.stage_path(run_id, "quarantine_legs"))
        n = _stage_latest(wh, run_id, flat.where(F.col("reason").isNull()), pivot)
    finally:
        classified.unpersist()
    if n == 0:
        raise EmptyBatch("the archive holds no usable legs")
    return n


def _stage_latest(wh: Warehouse, run_id: str, usable: DataFrame, pivot: str) -> int:
    """Stage the winning leg of each (date, quote); its fetch time becomes its seq."""
    order = F.struct("fetched_at", "payload_id", "exchange_rate")
    legs = usable.groupBy("rate_date", "quote_currency").agg(
        F.max_by(F.struct("exchange_rate", "fetched_at"), order).alias("w")
    ).select(
        "rate_date",
        F.lit(pivot).alias("base_currency"),
        "quote_currency",
        F.col("w.exchange_rate").alias("exchange_rate"),
        F.unix_micros(F.col("w.fetched_at")).alias("seq"),
    )
    return write_counted(legs, wh.stage_path(run_id, "raw_legs"))


def read_raw_stage(wh: Warehouse, path: str) -> DataFrame:
    """The raw leg stage with its declared schema; other columns fail the read."""
    check_schema(wh.spark, path, RATE_LEGS)
    return wh.spark.read.schema(RATE_LEGS).parquet(path)


def split_legs(wh: Warehouse, run_id: str, legs: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """Stage the clean legs, and the rejected ones apart from them with their reasons; the clean ones."""
    quarantine_legs(legs, codes, pivot).write.mode("overwrite").parquet(wh.stage_path(run_id, "rejected_legs"))
    path = wh.stage_path(run_id, "clean_legs")
    clean_legs(legs, codes, pivot).write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def transform(wh: Warehouse, run_id: str, legs: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> int:
    """Cross rates and their YTD metrics from raw legs, written as two stages.

    Returns the rows written: cross rates plus YTD rows (twice the cross-rate count).
    The YTD stage is computed from the staged cross rates, so the pairs are derived
    once.
    """
    cross = cross_rates(split_legs(wh, run_id, legs, codes, pivot), pivot, salt_buckets(codes.count()))
    cross_path = wh.stage_path(run_id, "cross_rates")
    n_cross = write_counted(cross, cross_path)
    staged = wh.spark.read.parquet(cross_path)
    n_ytd = write_counted(ytd_rows(staged), wh.stage_path(run_id, "ytd_metrics"))
    return n_cross + n_ytd


def stage_load(wh: Warehouse, run_id: str, batch: DataFrame, codes: DataFrame, now: dt.datetime) -> LoadCounts:
    """Check a cross-rate batch and stage its merge; any row-check violation refuses it whole."""
    require_clean(batch, codes)
    return stage_merge(wh, run_id, batch, now)


def stage_merge(wh: Warehouse, run_id: str, batch: DataFrame, now: dt.datetime) -> LoadCounts:
    """Merge a cross-rate batch into the touched years of both facts and stage them.

    The daily fact is upserted
    (only rows on batch dates join); YTD is recomputed over the merged year from each
    year's earliest batch date, and the year's earlier YTD rows are kept as stored.
    """
    years = sorted(r[0] for r in batch.select(F.year("rate_date")).distinct().collect())
    existing = wh.daily().where(F.col("rate_year").isin(years))
    merged = upsert_daily(existing, batch.select(*KEY, "exchange_rate"), now)
    counts = wh.stage(
        merged,
        run_id,
        "fx_rates_daily",
        inserted=F.count_if(F.col("_action") == "insert"),
        updated=F.count_if(F.col("_action") == "update"),
    )
    staged_daily = wh.spark.read.schema(FX_RATES_DAILY).parquet(wh.stage_path(run_id, "fx_rates_daily"))
    return LoadCounts(**counts, ytd_rows=wh.stage_ytd(run_id, staged_daily, batch, now))


def publish(wh: Warehouse, run_id: str, stop_after_daily: bool = False) -> None:
    """Publish staged facts: daily first, then YTD. Already published facts are skipped."""
    if not wh.marked(run_id, "publish_fx_rates_daily"):
        wh.publish(run_id, "fx_rates_daily")
    if stop_after_daily:
        raise StepFailed("stopped after publishing the daily fact")
    if not wh.marked(run_id, "publish_fx_rates_ytd"):
        wh.publish(run_id, "fx_rates_ytd")


def load(wh: Warehouse, run_id: str, codes: DataFrame, now: dt.datetime, stop_after_daily: bool = False) -> int:
    """Stage (unless already staged) and publish the cross-rate stage of a run, then log a
    summary. Returns the daily rows upserted plus the YTD rows recomputed."""
    if not wh.marked(run_id, "staged_load"):
        batch = wh.spark.read.parquet(wh.stage_path(run_id, "cross_rates"))
        staged = stage_load(wh, run_id, batch, codes, now)
        wh.mark(run_id, "staged_load", " ".join(map(str, staged)))
    counts = LoadCounts(*map(int, wh.marker_value(run_id, "staged_load").split()))
    publish(wh, run_id, stop_after_daily)
    summary = load_summary(wh.daily(), wh.ytd()).first().asDict()
    log.info("load %s: %s; warehouse: %s", run_id, counts._asdict(), summary)
    return sum(counts)


def rates_job(
    wh: Warehouse,
    run_id: str,
    payloads: DataFrame,
    codes: DataFrame,
    now: dt.datetime | str,
    stop_after_daily: bool = False,
) -> dict[str, int]:
    """Extract, transform and load in order with run-log events; stops at the first failure.

    Re-running with the same run_id resumes: completed steps are skipped and staged
    results are published, so a run stopped between the two publishes finishes with
    exactly the result of an uninterrupted run.
    """
    clock = Clock(now)
    log = RunLog(wh)
    counts: dict[str, int] = {}
    if not wh.marked(run_id, "extract"):
        counts["extract"] = run_step(log, clock, "extract", lambda: extract(wh, run_id, payloads, codes))
        wh.mark(run_id, "extract")
    if not wh.marked(run_id, "transform"):
        legs = read_raw_stage(wh, wh.stage_path(run_id, "raw_legs"))
        counts["transform"] = run_step(log, clock, "transform", lambda: transform(wh, run_id, legs, codes))
        wh.mark(run_id, "transform")
    counts["load"] = run_step(log, clock, "load", lambda: load(wh, run_id, codes, clock.start, stop_after_daily))
    return counts


def rebuild(wh: Warehouse, run_id: str, payloads: DataFrame, codes: DataFrame, now: dt.datetime | str) -> None:
    """Rebuild both facts from the whole archive, replacing them only once both are staged.

    A run stopped between the two replacements finishes when started again with its run_id.
    """
    if not wh.marked(run_id, "staged_rebuild"):
        clock = Clock(now)
        extract(wh, run_id, payloads, codes)
        transform(wh, run_id, read_raw_stage(wh, wh.stage_path(run_id, "raw_legs")), codes)
        cross, ytd = (wh.spark.read.parquet(wh.stage_path(run_id, name)) for name in ("cross_rates", "ytd_metrics"))
        require_clean(cross, codes)
        wh.stage(conform_daily(cross, clock.start), run_id, "fx_rates_daily")
        wh.stage(with_audit(ytd, clock.start), run_id, "fx_rates_ytd")
        wh.mark(run_id, "staged_rebuild")
    for name in ("fx_rates_daily", "fx_rates_ytd"):
        if not wh.marked(run_id, f"publish_{name}"):
            wh.publish(run_id, name, whole=True)


def load_new_dates(wh: Warehouse, run_id: str, payloads: DataFrame, codes: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Load only dates of which the daily fact has no row at all; stored rates stay as they are.

    The YTD fact is brought up to date from each year's first new date on. Returns the rows
    that were added; a second run on the same archive adds none.
    """
    clock, runs = Clock(now), RunLog(wh)
    run_step(runs, clock, "extract", lambda: extract(wh, run_id, payloads, codes))
    return append_new_dates(wh, run_id, codes, clock, runs)


def append_new_dates(wh: Warehouse, run_id: str, codes: DataFrame, clock: Clock, runs: RunLog) -> DataFrame:
    """Derive and append the cross rates of a run's extracted legs on dates without any stored row."""
    legs = read_raw_stage(wh, wh.stage_path(run_id, "raw_legs"))
    fresh = legs.join(wh.daily().select("rate_date").distinct(), "rate_date", "left_anti")
    cross = cross_rates(clean_legs(fresh, codes), PIVOT, salt_buckets(codes.count()))
    path = wh.stage_path(run_id, "cross_rates")
    found = run_step(runs, clock, "transform", lambda: write_counted(cross, path))
    added = wh.spark.read.parquet(path)
    run_step(runs, clock, "load", lambda: wh.append_daily(added, clock.start) if found else 0)
    return added
