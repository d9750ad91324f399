"""Data-quality queries over the raw legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxloom.operators import quality
from fxloom.sources.tables import read_table


def _legs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_legs")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs with a null key or rate."""
    return quality.check_not_null(_legs(spark, root))


def check_positive_rate(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs whose rate is NaN or not positive."""
    return quality.check_positive_rate(_legs(spark, root))


def check_distinct_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs quoting a currency against itself."""
    return quality.check_distinct_currencies(_legs(spark, root))


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw-leg keys held by more than one row."""
    return quality.check_unique_key(_legs(spark, root))


def check_known_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs with a code outside the currency dimension."""
    return quality.check_known_currencies(_legs(spark, root), read_table(spark, root, "currency_codes"))


def check_column_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Raw legs that do not fit the warehouse column types."""
    return quality.check_column_ranges(_legs(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every raw-leg check."""
    return quality.quality_report(_legs(spark, root), read_table(spark, root, "currency_codes"))
