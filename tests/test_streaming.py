"""Streams stopped part-way and restarted end with exactly the batch result."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F
from fxloom.operators.cross import cross_rates
from fxloom.operators.legs import clean_legs
from fxloom.session import new_run_dir
from fxloom.sources.tables import read_table
from fxloom.streaming import rates
from tests.compare import rows_of


def _local(path):
    """A path as Python opens it; Spark's may begin with file:."""
    return re.sub("^file:/+", "/", path)


def _split(df, folder, parts):
    """Write `df` as `parts` files in arrival order, returning their folders."""
    paths = []
    for i, part in enumerate(parts):
        p = os.path.join(folder, f"part-{i}")
        df.where(part).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(spark, paths, inbox):
    """Move each written part into the stream's source folder, in order."""
    inbox = _local(inbox)
    os.makedirs(inbox, exist_ok=True)
    for p in map(_local, paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{os.path.basename(p)}-{f}"))


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {t: read_table(spark, sf0001, t) for t in ("rate_legs", "currency_codes", "rate_payloads", "execution_log", "sale_records", "fx_rates_daily")}


def test_cross_rates_stream_restart_with_late_corrections(spark, tables):
    legs, codes = tables["rate_legs"], tables["currency_codes"]
    top = legs.agg(F.max("seq")).first()[0]
    # A made-up late correction: an early date's NOK leg delivered again with a higher seq,
    # and a stale delivery (lower seq) that must change nothing.
    first = legs.orderBy("rate_date").first()
    extra = spark.createDataFrame(
        [(first.rate_date, "EUR", "NOK", 12.3456, top + 1), (first.rate_date, "EUR", "SEK", 99.0, -1)], legs.schema
    )
    work = new_run_dir(spark, "t-stream-cross")
    parts = _split(legs.unionByName(extra), os.path.join(work, "parts"), [F.col("seq") < top // 2, (F.col("seq") >= top // 2) & (F.col("seq") <= top), F.col("seq") > top, F.col("seq") < 0])
    inbox, out = os.path.join(work, "inbox"), os.path.join(work, "out")
    _arrive(spark, parts[:1], inbox)
    rates.stream_cross_rates(spark, inbox, codes, out, max_files=1)
    _arrive(spark, parts[1:], inbox)
    got = rates.stream_cross_rates(spark, inbox, codes, out, max_files=1)
    expected = cross_rates(clean_legs(legs.unionByName(extra), codes))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_latest_rates_stream(spark, tables):
    legs, codes = tables["rate_legs"], tables["currency_codes"]
    work = new_run_dir(spark, "t-stream-latest")
    parts = _split(legs, os.path.join(work, "parts"), [F.col("seq") % 2 == 0, F.col("seq") % 2 == 1])
    inbox = os.path.join(work, "inbox")
    _arrive(spark, parts, inbox)
    got = rates.stream_latest_rates(spark, inbox, codes, os.path.join(work, "out"), max_files=1)
    clean = clean_legs(legs, codes)
    expected = clean.groupBy("quote_currency").agg(F.max_by(F.struct("rate_date", "exchange_rate"), "rate_date").alias("b")).select(
        "quote_currency", "b.rate_date", "b.exchange_rate"
    )
    assert rows_of(got.collect()) == rows_of(expected.collect())
