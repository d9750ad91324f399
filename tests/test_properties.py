"""Laws every result must obey, checked on the sample tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxloom.operators.cross import cross_rates
from fxloom.operators.legs import clean_legs
from fxloom.operators.ytd import refresh_ytd, ytd_metrics, ytd_rows, ytd_snapshot
from fxloom.plans import rates
from fxloom.sources.tables import read_table
from tests.compare import rows_of


@pytest.fixture(scope="module")
def cross(spark, sf001):
    return rates.cross_rates(spark, sf001).cache()


def test_pairs_per_date_is_k_times_k_minus_one(spark, sf001, cross):
    legs = clean_legs(read_table(spark, sf001, "rate_legs"), read_table(spark, sf001, "currency_codes"))
    k = legs.groupBy("rate_date").agg((F.count(F.lit(1)) + 1).alias("k"))
    n = cross.groupBy("rate_date").count()
    bad = k.join(n, "rate_date", "full_outer").where(F.col("count") != F.col("k") * (F.col("k") - 1))
    assert bad.count() == 0


def test_rate_times_inverse_is_one_within_rounding(cross):
    inv = cross.select(
        "rate_date", F.col("base_currency").alias("quote_currency"), F.col("quote_currency").alias("base_currency"), F.col("exchange_rate").alias("inv")
    )
    j = cross.join(inv, ["rate_date", "base_currency", "quote_currency"])
    # Each side carries at most half a unit of 1e-8; relative to the rates involved.
    err = F.abs(F.col("exchange_rate") * F.col("inv") - 1) - (F.col("exchange_rate") + F.col("inv")) * Decimal("0.000000005")
    assert j.where(err > Decimal("1e-12")).count() == 0


def test_eur_rows_equal_the_rounded_leg(spark, sf001, cross):
    legs = clean_legs(read_table(spark, sf001, "rate_legs"), read_table(spark, sf001, "currency_codes"))
    j = cross.where(F.col("base_currency") == "EUR").join(legs.withColumnRenamed("exchange_rate", "leg"), ["rate_date", "base_currency", "quote_currency"])
    assert j.where(F.round(F.col("leg").cast("decimal(38,18)"), 8) != F.col("exchange_rate")).count() == 0


def test_ytd_laws(spark, sf001):
    y = rates.ytd_metrics(spark, sf001)
    assert y.where(~((F.col("ytd_min_rate") <= F.col("ytd_avg_rate")) & (F.col("ytd_avg_rate") <= F.col("ytd_max_rate")))).count() == 0
    first_of_year = y.where(F.col("ytd_days_count") == 1)
    assert first_of_year.where((F.col("ytd_change_pct") != 0) | F.col("ytd_variance").isNotNull()).count() == 0
    restarts = y.groupBy("base_currency", "quote_currency", F.year("rate_date")).agg(F.min("ytd_days_count").alias("m"))
    assert restarts.where(F.col("m") != 1).count() == 0
    assert y.where(F.col("ytd_variance").isNull() != (F.col("ytd_min_rate") == F.col("ytd_max_rate"))).count() == 0


def test_snapshot_equals_last_window_row(spark, sf001):
    daily = read_table(spark, sf001, "fx_rates_daily")
    snap = ytd_snapshot(daily).drop("rate_year")
    last = ytd_metrics(daily).join(snap.select("rate_date", "base_currency", "quote_currency"), ["rate_date", "base_currency", "quote_currency"])
    assert rows_of(snap.select(*last.columns).collect()) == rows_of(last.collect())


def test_refresh_equals_full_recomputation(spark, sf001):
    daily = read_table(spark, sf001, "fx_rates_daily")
    changed = daily.where((F.col("quote_currency") == "SEK") & (F.col("rate_date") >= "2025-03-01"))
    fresh = refresh_ytd(daily, changed)
    starts = {r[0]: r[1] for r in changed.groupBy(F.year("rate_date")).agg(F.min("rate_date")).collect()}
    cond = F.lit(False)
    for year, first in starts.items():
        cond = cond | ((F.year("rate_date") == year) & (F.col("rate_date") >= F.lit(first)))
    expected = ytd_rows(daily).where(cond)
    assert rows_of(fresh.collect()) == rows_of(expected.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    legs = read_table(spark, sf001, "rate_legs")
    codes = read_table(spark, sf001, "currency_codes")
    a = ytd_rows(cross_rates(clean_legs(legs, codes), buckets=1))
    b = ytd_rows(cross_rates(clean_legs(legs.repartition(13, "seq"), codes), buckets=3))
    assert rows_of(a.collect()) == rows_of(b.collect())
