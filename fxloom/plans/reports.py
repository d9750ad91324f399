"""Queries over the daily fact: lookups, latest views, YTD reports, series and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import anomalies, comovement, consistency, coverage, falls, forecast, lookups, regimes, runlog, series, sketches, triangles
from fxloom.operators.ytd import ytd_rows
from fxloom.session import new_run_dir
from fxloom.sources.tables import read_table


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates_daily")


def recent_rates(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest EUR/NOK rows."""
    return lookups.recent_rates(_daily(spark, root), "EUR", "NOK", 10)


def rate_on_date(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK on 2026-09-30 exactly."""
    return lookups.rate_on_date(_daily(spark, root), "EUR", "NOK", "2026-09-30")


def rates_between(spark: SparkSession, root: str) -> DataFrame:
    """EUR against NOK, SEK and PLN over the first quarter of 2026."""
    return lookups.rates_between(_daily(spark, root), "2026-01-01", "2026-03-31", "EUR", ["NOK", "SEK", "PLN"])


def latest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every pair's newest rate."""
    return lookups.latest_rates(_daily(spark, root))


def latest_rates_for(spark: SparkSession, root: str) -> DataFrame:
    """The newest rate of every EUR-based pair."""
    return lookups.latest_rates_for(_daily(spark, root), "EUR")


def latest_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Every pair's newest YTD metrics."""
    return lookups.latest_ytd(_daily(spark, root))


def latest_ytd_for(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK's newest YTD metrics."""
    return lookups.latest_ytd_for(_daily(spark, root), "EUR", "NOK")


def current_ytd(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK's newest YTD row with every metric."""
    return lookups.current_ytd(_daily(spark, root), "EUR", "NOK")


def ytd_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """EUR pairs ranked by YTD change on the newest date."""
    return lookups.ytd_leaderboard(_daily(spark, root), "EUR")


def currency_strength(spark: SparkSession, root: str) -> DataFrame:
    """Base currencies ranked by the mean YTD change of their pairs on the newest date."""
    return lookups.currency_strength(_daily(spark, root))


def month_end_ytd(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK YTD on the calendar month-ends of 2026."""
    return lookups.month_end_ytd(_daily(spark, root), "EUR", "NOK", "2026-09-30")


def month_end_last_observed(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK YTD on the last observed date of each month of 2026."""
    return lookups.month_end_last_observed(_daily(spark, root), "EUR", "NOK", "2026-09-30")


def ytd_year_end(spark: SparkSession, root: str) -> DataFrame:
    """Each pair's YTD metrics at the end of every year."""
    return lookups.ytd_year_end(_daily(spark, root))


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK day-over-day change over the 30 days before 2026-09-30 and after."""
    return series.daily_change(_daily(spark, root), "EUR", "NOK", "2026-09-30", 30)


def daily_change_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of every stored rate."""
    return series.daily_change_all_pairs(_daily(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK 30-row rolling deviation on its 30 newest rows."""
    return series.rolling_volatility(_daily(spark, root), "EUR", "NOK", 30, 30)


def volatility_all_pairs(spark: SparkSession, root: str) -> DataFrame:
    """30-row rolling deviation of every stored rate."""
    return series.volatility_all_pairs(_daily(spark, root))


def daily_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per pair, approximate 5th, 50th and 95th percentiles of daily changes."""
    return series.daily_change_quantiles(_daily(spark, root))


def triangulation_check(spark: SparkSession, root: str) -> DataFrame:
    """EUR/NOK against EUR/SEK * SEK/NOK on the ten newest dates."""
    return triangles.triangulation_check(_daily(spark, root), "EUR", "SEK", "NOK", 10)


def triangles_all(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rate against every two-leg path, off by 0.001% or more."""
    return triangles.triangles_all(_daily(spark, root), 0.001)


def check_cycle_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through EUR whose product is off 1 by 0.001% or more."""
    return triangles.check_cycle_consistency(_daily(spark, root), 0.001)


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest days without an EUR/NOK rate."""
    return coverage.missing_dates(_daily(spark, root), "EUR", "NOK", 20)


def _facts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    daily = _daily(spark, root)
    return {"fx_rates_daily": daily, "fx_rates_ytd": ytd_rows(daily)}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the dimension, both facts and the run log."""
    daily = _daily(spark, root)
    return coverage.table_row_counts(
        {
            "currency_codes": read_table(spark, root, "currency_codes"),
            "fx_rates_daily": daily,
            "fx_rates_ytd": ytd_rows(daily),
            "execution_log": read_table(spark, root, "execution_log"),
        }
    )


def freshness(spark: SparkSession, root: str) -> DataFrame:
    """Date range, distinct dates and pairs of both facts."""
    return coverage.freshness(_facts(spark, root))


def approx_freshness(spark: SparkSession, root: str) -> DataFrame:
    """As freshness, with sketch-based distinct counts."""
    return coverage.approx_freshness(_facts(spark, root))


def pair_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Days, first and last date of every pair."""
    return coverage.pair_coverage(_daily(spark, root))


def incomplete_dates(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest dates with fewer pairs than the fullest date."""
    return coverage.incomplete_dates(_daily(spark, root), None, 10)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both facts, newest date and number of pairs."""
    f = _facts(spark, root)
    return coverage.load_summary(f["fx_rates_daily"], f["fx_rates_ytd"])


def stale_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose newest rate lags the table's newest date."""
    return coverage.stale_pairs(_daily(spark, root))


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, dates and pairs of the raw legs."""
    return coverage.batch_profile(read_table(spark, root, "rate_legs"))


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest run-log events."""
    return runlog.recent_runs(read_table(spark, root, "execution_log"), 20)


def run_outcomes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Run-log outcomes per month and step."""
    return runlog.run_outcomes_by_month(read_table(spark, root, "execution_log"))


def run_step_durations(spark: SparkSession, root: str) -> DataFrame:
    """Durations of successful steps."""
    return runlog.run_step_durations(read_table(spark, root, "execution_log"))


def rate_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day forecasts of every pair from its 30 newest rows."""
    return forecast.rate_forecast(_daily(spark, root))


def rate_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Stored and incoming rates that spike away from their neighbours."""
    return anomalies.rate_anomaly_flags(_daily(spark, root), read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes"))


def deepest_falls(spark: SparkSession, root: str) -> DataFrame:
    """Every pair's deepest fall and its recovery."""
    return falls.deepest_falls(_daily(spark, root))


def rate_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and restless periods of every pair, of 20 moves or more."""
    return regimes.rate_regimes(_daily(spark, root), 20)


def reconcile_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every stored rate beside one that contradicts no other of its date."""
    return consistency.reconcile_rates(_daily(spark, root))


def currency_tree(spark: SparkSession, root: str) -> DataFrame:
    """The strongest links between currencies that move together."""
    return comovement.currency_tree(_daily(spark, root), new_run_dir(spark, "tree"))


def rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """The middle and the outer twentieths of every pair's rates from 2024-02-15 to 2026-09-10.

    Monthly sketches are stored first; the report then reads them and the days outside whole months.
    """
    daily, stored, pair = _daily(spark, root), new_run_dir(spark, "rate-sketches") + "/sketches", ["base_currency", "quote_currency"]
    sketches.monthly_sketches(daily, pair, "rate_date", "exchange_rate").write.parquet(stored)
    return sketches.quantiles_between(spark.read.parquet(stored), daily, pair, "rate_date", "exchange_rate", "2024-02-15", "2026-09-10")
