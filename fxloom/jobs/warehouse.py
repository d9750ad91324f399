"""A warehouse folder: facts partitioned by rate_year, a run log and quarantines.

Writes never read and overwrite the same files in one job. A load stages each fact's
touched years whole under the run's stage folder first, then publishes them by moving
their folders into the fact; the years that they replace are kept in the run's stage
folder. Daily is published before YTD; markers record what was published, so a restarted
run publishes what is still missing from the same staged files.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.codes import SEED_CURRENCIES, norm_code
from fxloom.functions.dates import ts_literal
from fxloom.operators.lookups import latest_rates, latest_ytd
from fxloom.operators.quality import require_clean
from fxloom.operators.warehouse import KeyExists, conform_daily, key_collisions, replace_by_date
from fxloom.operators.ytd import refresh_by_year, ytd_by_year
from fxloom.sources.schemas import CURRENCY_CODES, EXECUTION_LOG, FX_RATES_DAILY, FX_RATES_YTD, RATE_PAYLOADS

log = logging.getLogger(__name__)


class Warehouse:
    """Paths and readers of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def daily_path(self) -> str:
        return self.path("fx_rates_daily")

    @property
    def ytd_path(self) -> str:
        return self.path("fx_rates_ytd")

    @property
    def log_path(self) -> str:
        return self.path("execution_log")

    def stage_path(self, run_id: str, name: str) -> str:
        return self.path("_stage", run_id, name)

    def _read(self, path: str, schema) -> DataFrame:
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def daily(self) -> DataFrame:
        return self._read(self.daily_path, FX_RATES_DAILY)

    def ytd(self) -> DataFrame:
        return self._read(self.ytd_path, FX_RATES_YTD)

    def run_log(self) -> DataFrame:
        return self._read(self.log_path, EXECUTION_LOG)

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return fs.exists(p)

    def mark(self, run_id: str, name: str, value: str = "") -> None:
        """Record that a run finished `name`: a small marker file holding `value`."""
        p, fs = self._fs_path(self.stage_path(run_id, f"_done_{name}"))
        out = fs.create(p, True)
        out.write(bytearray(value.encode()))
        out.close()

    def marked(self, run_id: str, name: str) -> bool:
        return self.exists(self.stage_path(run_id, f"_done_{name}"))

    def marker_value(self, run_id: str, name: str) -> str:
        p, fs = self._fs_path(self.stage_path(run_id, f"_done_{name}"))
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_partitions(self, df: DataFrame, path: str) -> None:
        """Replace exactly the `rate_year` partitions present in `df` under `path`."""
        _write_years(df, path, "overwrite", years="dynamic")

    def stage(self, df: DataFrame, run_id: str, name: str, **counts: Column) -> dict[str, int]:
        """Write whole years of a fact to the run's stage folder; returns `counts` of the rows.

        Columns whose names start with an underscore serve the counts and are not stored.
        """
        return _write_years(df, self.stage_path(run_id, name), "overwrite", counts)

    def publish(self, run_id: str, name: str, whole: bool = False, only: Iterable[str] | None = None) -> None:
        """Put a fact's staged years in place of the stored ones; with `whole`, no other year stays.

        Tables that are stored by something else than years, such as months, are published in
        the same way. `only` names the folders to publish, if not all.

        Folders are moved, so no row is written again (a store without renames copies the
        files). Replaced years go to `_replaced` in the run's stage folder. What is still staged
        is not published yet, so a run stopped at any point finishes when it publishes again.
        """
        staged, stored = self.stage_path(run_id, name), self.path(name)
        if whole and not self.marked(run_id, f"cleared_{name}"):
            self._set_aside(run_id, name, self._years(stored))
            self.mark(run_id, f"cleared_{name}")
        years = [y for y in self._years(staged) if only is None or y in only]
        self._set_aside(run_id, name, sorted(set(years) & set(self._years(stored))))
        for year in years:
            self._move(os.path.join(staged, year), os.path.join(stored, year))
        self.spark.catalog.refreshByPath(stored)
        self.mark(run_id, f"publish_{name}")

    def _years(self, path: str) -> list[str]:
        """The names of a fact's year folders, or of those of another partition column."""
        p, fs = self._fs_path(path)
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in names if "=" in n)

    def _set_aside(self, run_id: str, name: str, years: Iterable[str]) -> None:
        """Move stored years to a folder of their own among the run's replaced ones."""
        kept = self.stage_path(run_id, os.path.join("_replaced", name, uuid.uuid4().hex[:12]))
        for year in years:
            self._move(self.path(name, year), os.path.join(kept, year))

    def _move(self, source: str, target: str) -> None:
        src, fs = self._fs_path(source)
        dst, _ = self._fs_path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")

    def stage_ytd(self, run_id: str, daily: DataFrame, changed: DataFrame, now: dt.datetime | str) -> int:
        """Stage the YTD fact of the years in which `changed` has dates; the rows recomputed.

        `daily` holds those whole years. Rows before a year's earliest changed date stay as
        they are stored; they are copied to the stage apart from the recomputed ones, which
        come in order and are written without another shuffle.
        """
        starts = changed.groupBy(F.year("rate_date").alias("rate_year")).agg(F.min("rate_date").alias("_from"))
        kept = self.ytd().join(F.broadcast(starts), "rate_year").where(F.col("rate_date") < F.col("_from")).drop("_from")
        fresh = with_audit(refresh_by_year(daily, changed.select("rate_date")), now)
        path = self.stage_path(run_id, "fx_rates_ytd")
        found = _write_years(fresh, path, "overwrite", {"rows": F.count(F.lit(1))}, gathered=True)
        _write_years(kept, path, "append")
        return found["rows"]

    def replace_ytd_dates(self, run_id: str, batch: DataFrame, now: dt.datetime | str) -> None:
        """Replace all YTD rows on the dates that `batch` holds by its rows.

        The touched years are staged whole before any stored row goes."""
        rows = with_audit(batch, now)
        years = F.broadcast(rows.select("rate_year").distinct())
        touched = self.ytd().join(years, "rate_year", "left_semi")
        self.stage(replace_by_date(touched, rows.select(*touched.columns)), run_id, "fx_rates_ytd")
        self.publish(run_id, "fx_rates_ytd")

    def archive_payloads(self, responses: DataFrame) -> None:
        """Append API responses to the warehouse's archive, each under an id of its own."""
        new_id = F.xxhash64("request_url", F.unix_micros("fetched_at"), F.lit(uuid.uuid4().hex))
        rows = responses.withColumn("payload_id", new_id).select(*RATE_PAYLOADS.fieldNames())
        rows.write.mode("append").parquet(self.path("rate_payloads"))

    def payloads(self) -> DataFrame:
        return self._read(self.path("rate_payloads"), RATE_PAYLOADS)

    def create(self, codes: DataFrame, replace: bool = False) -> None:
        """Create the dimension and empty facts and log. Re-running keeps existing data;
        `replace=True` starts the facts and the log afresh."""
        mode = "overwrite" if replace else "ignore"
        codes.write.mode(mode).parquet(self.path("currency_codes"))
        for path, schema in ((self.daily_path, FX_RATES_DAILY), (self.ytd_path, FX_RATES_YTD), (self.log_path, EXECUTION_LOG)):
            empty = self.spark.createDataFrame([], schema)
            w = empty.write.mode(mode)
            if "rate_year" in schema.fieldNames():
                w = w.partitionBy("rate_year")
            w.parquet(path)

    def codes(self) -> DataFrame:
        """The currency dimension: each code's newest row."""
        stored = self._read(self.path("currency_codes"), CURRENCY_CODES)
        newest = F.max_by(F.struct(*stored.columns), F.struct("updated_at", "is_active")).alias("_row")
        return stored.groupBy(F.col("currency_code").alias("_code")).agg(newest).select("_row.*")

    def activate_currency(self, code: str, now: dt.datetime | str, name: str | None = None) -> None:
        """Have a currency active in the dimension; a change is appended as the code's newer row."""
        stored = self.codes().where(norm_code("currency_code") == code)
        if stored.isEmpty():
            row = currency_dimension(self.spark, now, [(code, name or code)])
        else:
            row = stored.where(~F.coalesce("is_active", F.lit(False)))
            row = row.withColumns({"is_active": F.lit(True), "updated_at": F.greatest("updated_at", ts_literal(now))})
        if not row.isEmpty():
            row.coalesce(1).write.mode("append").parquet(self.path("currency_codes"))

    def append_years(self, rows: DataFrame, path: str) -> int:
        """Append rows to a fact, in few new files for each year; stored files stay as they are.
        Returns the rows appended."""
        return _write_years(rows, path, "append", {"rows": F.count(F.lit(1))})["rows"]

    def append_daily(self, batch: DataFrame, now: dt.datetime | str) -> int:
        """Append new cross rates to the daily fact after the row checks; refuse the whole
        batch if any key is already stored. The YTD fact is brought up to date from the
        batch's first date of each year on. Returns the rows appended."""
        require_clean(batch, self.codes())
        if key_collisions(self.daily(), batch).limit(1).count():
            raise KeyExists("append refused: the batch holds keys that already exist")
        n = self.append_years(conform_daily(batch, now), self.daily_path)
        run_id = f"append-{uuid.uuid4().hex[:12]}"
        self.stage_ytd(run_id, self.daily(), batch, now)
        self.publish(run_id, "fx_rates_ytd")
        return n

    def seed(self, daily: DataFrame, now: dt.datetime | str) -> None:
        """Initialise the facts from an existing daily table; YTD is derived from it."""
        self.write_partitions(daily.select(*FX_RATES_DAILY.fieldNames()), self.daily_path)
        _write_years(with_audit(ytd_by_year(self.daily()), now), self.ytd_path, "overwrite", years="dynamic", gathered=True)


def _write_years(df: DataFrame, path: str, mode: str, counts: dict[str, Column] | None = None, years: str = "static", gathered: bool = False) -> dict[str, int]:
    """Write a fact's rows partitioned by year; returns `counts` of them.

    With `years` "dynamic", an overwrite replaces only the years that `df` holds.

    Rows meet by year first, so that a year has few files however many tasks made its rows;
    Spark splits a large year over several tasks and joins small ones. Within a file rows are
    sorted by pair and date, so that filters on these skip row groups. Rows are counted after
    that shuffle: a task that runs again then counts once. With `gathered`, a year's rows are
    in few tasks already and are not shuffled again.
    """
    rows, found = df if gathered else df.hint("rebalance", F.col("rate_year")), Observation()
    if counts:
        rows = rows.observe(found, *(c.alias(name) for name, c in counts.items()))
    rows = rows.select(*(c for c in df.columns if not c.startswith("_")))
    rows = rows.sortWithinPartitions("rate_year", "base_currency", "quote_currency", "rate_date")
    rows.write.mode(mode).option("partitionOverwriteMode", years).partitionBy("rate_year").parquet(path)
    return {name: int(n) for name, n in found.get.items()} if counts else {}


def with_audit(ytd: DataFrame, now: dt.datetime | str) -> DataFrame:
    """YTD rows with the fact's audit columns and partition column."""
    ts = ts_literal(now)
    year = F.col("rate_year") if "rate_year" in ytd.columns else F.year("rate_date").alias("rate_year")
    return ytd.select(*(c for c in ytd.columns if c != "rate_year"), ts.alias("created_at"), ts.alias("updated_at"), year)


class RunLog:
    """Appends step events to the warehouse run log; a logging failure never fails a step."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def append(
        self,
        step: str,
        status: str,
        at: dt.datetime,
        rows: int = 0,
        error: str | None = None,
        start: dt.datetime | None = None,
        end: dt.datetime | None = None,
    ) -> None:
        duration = int((end - start).total_seconds()) if (start is not None and end is not None) else None
        row = [(at, step, status, int(rows), error, start, end, duration)]
        try:
            self.wh.spark.createDataFrame(row, EXECUTION_LOG).coalesce(1).write.mode("append").parquet(self.wh.log_path)
        except Exception:
            log.exception("could not append to the run log")


def currency_dimension(spark: SparkSession, now: dt.datetime | str, currencies=None) -> DataFrame:
    """The currency dimension seeded with the seven standard currencies, all active."""
    ts = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(now)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    rows = [(code, name, True, ts, ts) for code, name in (currencies or SEED_CURRENCIES)]
    return spark.createDataFrame(rows, CURRENCY_CODES)


def register_views(wh: Warehouse, codes: DataFrame | None = None) -> None:
    """Expose the warehouse to SQL: the tables, plus the views of each pair's newest
    rate (`vw_latest_fx_rates`) and newest YTD metrics (`vw_latest_ytd`)."""
    daily = wh.daily()
    daily.createOrReplaceTempView("fx_rates_daily")
    wh.ytd().createOrReplaceTempView("fx_rates_ytd")
    wh.run_log().createOrReplaceTempView("execution_log")
    if codes is not None:
        codes.createOrReplaceTempView("currency_codes")
    latest_rates(daily).createOrReplaceTempView("vw_latest_fx_rates")
    latest_ytd(wh.ytd()).createOrReplaceTempView("vw_latest_ytd")
