"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fxloom.functions.numeric import divide_money, round_div, sqrt_round
from fxloom.jobs.warehouse import Warehouse
from fxloom.operators import lookups, series
from fxloom.operators.cross import cross_rates
from fxloom.operators.legs import clean_legs
from fxloom.operators.ytd import ytd_by_year, ytd_metrics
from fxloom.plans import rates, reports
from fxloom.session import new_run_dir
from fxloom.sources.tables import read_table
from tests.helpers import codes_df, legs_df


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned_daily(spark, sf001):
    wh = Warehouse(spark, new_run_dir(spark, "t-plans"))
    wh.seed(read_table(spark, sf001, "fx_rates_daily"), dt.datetime(2027, 1, 1))
    return wh.daily()


def test_lookup_prunes_years_and_pushes_filters(partitioned_daily):
    p = plan(lookups.rate_on_date(partitioned_daily, "EUR", "NOK", "2026-09-30"))
    assert "PartitionFilters: [isnotnull(rate_year" in p and "(rate_year#" in p
    assert "PushedFilters: [" in p and "EqualTo(quote_currency,NOK)" in p


def test_single_pair_filter_goes_below_the_ytd_window(partitioned_daily):
    p = plan(ytd_metrics(partitioned_daily).where("base_currency = 'EUR' AND quote_currency = 'NOK'"))
    assert "EqualTo(base_currency,EUR)" in p


def test_ytd_rows_are_shuffled_and_sorted_once_before_they_are_written(partitioned_daily):
    p = plan(ytd_by_year(partitioned_daily).sortWithinPartitions("rate_year", "base_currency", "quote_currency", "rate_date"))
    assert p.count("Exchange ") == 1 and p.count("Sort [") == 1


def test_cross_rates_turn_large_decimals_into_doubles_once_for_each_leg(spark):
    p = plan(cross_rates(clean_legs(legs_df(spark, {"2026-01-05": {"NOK": 11.5, "SEK": 11.2}}), codes_df(spark))))
    assert "near#" in p and not re.search(r"cast\(\(*(base|quote)_units#\d+[^,]*? as double\)", p)


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.pair_coverage(spark, sf001))
    assert "ReadSchema: struct<rate_date:date,base_currency:string,quote_currency:string>" in p


@pytest.mark.parametrize(
    "build",
    [rates.cross_rates, rates.ytd_from_legs, reports.volatility_all_pairs, reports.daily_change_all_pairs, reports.triangles_all],
)
def test_no_python_udf_and_no_unpartitioned_window(spark, sf001, build):
    p = plan(build(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    for line in p.splitlines():
        if "Window [" in line:
            assert "], [" in line.split("Window [", 1)[1], line


def test_window_is_partitioned_by_pair(spark, sf001):
    p = plan(series.volatility_all_pairs(read_table(spark, sf001, "fx_rates_daily")))
    assert "Window [" in p and "[base_currency#" in p.split("Window [", 1)[1]


def test_exact_paths_stay_out_of_the_compiled_row_loop(spark):
    # A node marked "*(n)" is fused into one method, too large to be optimised with every exact path in it.
    amount, rate = F.col("id").cast("decimal(18,2)"), F.lit("7").cast("decimal(18,8)")
    for col in (round_div(F.col("id"), F.lit(7)), sqrt_round(F.col("id"), F.lit(7)), divide_money(amount, rate)):
        assert ") Project" not in plan(spark.range(3).select(col.alias("q")))


def test_few_legs_in_one_task_become_pairs_in_many(spark):
    days = [f"2024-01-{k:02d}" for k in range(1, 29)]
    legs = legs_df(spark, {day: {"NOK": 11.5, "SEK": 11.2, "DKK": 7.45} for day in days})
    pairs = cross_rates(clean_legs(legs.coalesce(1), codes_df(spark)))
    assert pairs.select(F.spark_partition_id().alias("task")).distinct().count() > 4
