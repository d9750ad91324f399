"""Queries deriving cross rates and YTD metrics from raw legs or the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators.cross import cross_rates as derive_cross_rates
from fxloom.operators.cross import salt_buckets
from fxloom.operators.warehouse import conform_daily as conform
from fxloom.operators.legs import clean_legs, flag_legs, pivot_legs as gather_legs
from fxloom.operators.ytd import ytd_rows
from fxloom.sources.tables import read_table


def _legs_and_codes(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "rate_legs"), read_table(spark, root, "currency_codes")


def cross_rates_of(legs: DataFrame, codes: DataFrame) -> DataFrame:
    """Cross rates of the clean legs, split so no task holds more than a bounded share
    of a date's pairs (the split is sized from the currency dimension)."""
    return derive_cross_rates(clean_legs(legs, codes), buckets=salt_buckets(codes.count()))


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every directed pair per date, triangulated through EUR from the clean legs."""
    legs, codes = _legs_and_codes(spark, root)
    return cross_rates_of(legs, codes)


def pivot_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each date's clean legs, EUR at 1.0, as one sorted list."""
    legs, codes = _legs_and_codes(spark, root)
    return gather_legs(clean_legs(legs, codes))


def read_raw_legs(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs read with the declared schema, codes normalised, flagged valid or not."""
    legs, codes = _legs_and_codes(spark, root)
    return flag_legs(legs, codes)


def ytd_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Running YTD metrics of every row of the daily fact."""
    return ytd_rows(read_table(spark, root, "fx_rates_daily"))


def ytd_from_legs(spark: SparkSession, root: str) -> DataFrame:
    """Running YTD metrics over the cross rates derived from the raw legs."""
    legs, codes = _legs_and_codes(spark, root)
    return ytd_rows(cross_rates_of(legs, codes))


def conform_daily(spark: SparkSession, root: str, now: str = "2027-01-01T00:00:00") -> DataFrame:
    """Cross rates from the raw legs shaped as daily-fact rows with audit columns."""
    legs, codes = _legs_and_codes(spark, root)
    return conform(cross_rates_of(legs, codes), now)
