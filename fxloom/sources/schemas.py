"""Declared schemas of every table and stage; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATE = DecimalType(18, 8)
CHANGE = DecimalType(10, 4)
AMOUNT = DecimalType(18, 2)

KEY = ["rate_date", "base_currency", "quote_currency"]
PAIR = ["base_currency", "quote_currency"]


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CURRENCY_CODES = _s(
    ("currency_code", StringType()),
    ("currency_name", StringType()),
    ("is_active", BooleanType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

RATE_LEGS = _s(
    ("rate_date", DateType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("exchange_rate", DoubleType()),
    ("seq", LongType()),
)

RATE_PAYLOADS = _s(
    ("payload_id", LongType()),
    ("fetched_at", TimestampType()),
    ("request_url", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

RAW_RATES = _s(
    ("rate_date", DateType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("exchange_rate", DoubleType()),
)

CROSS_RATES = _s(
    ("rate_date", DateType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("exchange_rate", RATE),
)

FX_RATES_DAILY = _s(
    ("rate_date", DateType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("exchange_rate", RATE),
    ("source", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
    ("rate_year", IntegerType()),
)

YTD_METRICS = _s(
    ("rate_date", DateType()),
    ("base_currency", StringType()),
    ("quote_currency", StringType()),
    ("ytd_avg_rate", RATE),
    ("ytd_min_rate", RATE),
    ("ytd_max_rate", RATE),
    ("ytd_first_rate", RATE),
    ("ytd_last_rate", RATE),
    ("ytd_days_count", IntegerType()),
    ("ytd_variance", RATE),
    ("ytd_std_dev", RATE),
    ("ytd_change_pct", CHANGE),
)

YTD_COLUMNS = [f.name for f in YTD_METRICS.fields]
METRIC_COLUMNS = YTD_COLUMNS[3:]

FX_RATES_YTD = StructType(
    YTD_METRICS.fields
    + [
        StructField("created_at", TimestampType(), True),
        StructField("updated_at", TimestampType(), True),
        StructField("rate_year", IntegerType(), True),
    ]
)

EXECUTION_LOG = _s(
    ("execution_date", TimestampType()),
    ("pipeline_step", StringType()),
    ("status", StringType()),
    ("rows_processed", IntegerType()),
    ("error_message", StringType()),
    ("start_time", TimestampType()),
    ("end_time", TimestampType()),
    ("duration_seconds", IntegerType()),
)

SALE_RECORDS = _s(
    ("sale_id", LongType()),
    ("sale_date", DateType()),
    ("product_id", LongType()),
    ("amount_local_currency", AMOUNT),
    ("local_currency", StringType()),
)

TABLES = {
    "currency_codes": CURRENCY_CODES,
    "rate_legs": RATE_LEGS,
    "rate_payloads": RATE_PAYLOADS,
    "fx_rates_daily": FX_RATES_DAILY,
    "fx_rates_ytd": FX_RATES_YTD,
    "execution_log": EXECUTION_LOG,
    "sale_records": SALE_RECORDS,
}
