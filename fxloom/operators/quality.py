"""Row checks on raw legs and on batches bound for the warehouse.

Parquet tables enforce no constraints, so each constraint of the warehouse is a job
that returns the offending rows. Checks on raw legs return rows as stored (one output
row per offending input row, repeats included); the load refuses any batch for which
a check returns a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fxloom.functions.codes import MAX_RATE, norm_code
from fxloom.operators.legs import with_known

_STORED = DecimalType(18, 8)


def check_not_null(df: DataFrame, columns: tuple[str, ...] = ("rate_date", "base_currency", "quote_currency", "exchange_rate")) -> DataFrame:
    """Rows whose key or rate is null (NaN is not null)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def check_positive_rate(df: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """Rows whose rate is NaN or at most 0; null rates are the null check's concern."""
    r = F.col(rate)
    if isinstance(df.schema[rate].dataType, DecimalType):
        return df.where(r <= 0)
    return df.where(F.isnan(r) | (r <= 0))


def check_distinct_currencies(df: DataFrame) -> DataFrame:
    """Rows whose base and quote are the same currency after normalising."""
    return df.where(norm_code("base_currency") == norm_code("quote_currency"))


def check_unique_key(df: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """Keys (codes normalised) held by more than one row, with counts of rows and values."""
    return (
        df.groupBy("rate_date", norm_code("base_currency").alias("base_currency"), norm_code("quote_currency").alias("quote_currency"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(rate).alias("distinct_rates"))
        .where(F.col("row_count") > 1)
    )


def check_known_currencies(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose base or quote is not a code of the currency dimension."""
    cols = df.columns
    t = df.withColumn("_b", norm_code("base_currency")).withColumn("_q", norm_code("quote_currency"))
    t = with_known(t, codes, "_b", "_kb")
    t = with_known(t, codes, "_q", "_kq")
    return t.where(~F.col("_kb") | ~F.col("_kq")).select(*cols)


def check_column_ranges(df: DataFrame, rate: str = "exchange_rate") -> DataFrame:
    """Rows whose codes are not 3 characters once trimmed, or whose non-null, non-NaN
    rate does not fit decimal(18,8) after rounding to 8 places."""
    r = F.col(rate)
    code_bad = (F.length(F.trim(F.col("base_currency"))) != 3) | (F.length(F.trim(F.col("quote_currency"))) != 3)
    if isinstance(df.schema[rate].dataType, DecimalType):
        return df.where(code_bad | (F.abs(r) >= F.lit(MAX_RATE)))
    rounded = F.round(r.try_cast(DecimalType(38, 18)), 8)
    rate_bad = r.isNotNull() & ~F.isnan(r) & (rounded.isNull() | (F.abs(rounded) >= F.lit(MAX_RATE)))
    return df.where(F.coalesce(code_bad, F.lit(False)) | rate_bad)


def quality_report(legs: DataFrame, codes: DataFrame) -> DataFrame:
    """Violation counts of every raw-leg check, one row per check, in one pass of each."""
    counts = [
        ("check_not_null", check_not_null(legs)),
        ("check_positive_rate", check_positive_rate(legs)),
        ("check_distinct_currencies", check_distinct_currencies(legs)),
        ("check_unique_key", check_unique_key(legs)),
        ("check_known_currencies", check_known_currencies(legs, codes)),
        ("check_column_ranges", check_column_ranges(legs)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(n).alias("check_name"), "violations") for n, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_violations(batch: DataFrame, codes: DataFrame) -> DataFrame:
    """(check_name, violations) of a cross-rate batch bound for the daily fact.

    The row-local checks share one pass of the batch; the key check needs a shuffle
    by key and the code check a join with the dimension, so three passes in all.
    """
    key_cols = ("rate_date", "base_currency", "quote_currency", "exchange_rate")
    null = F.lit(False)
    for c in key_cols:
        null = null | F.col(c).isNull()
    rate = F.col("exchange_rate")
    codes_bad = (F.length(F.trim(F.col("base_currency"))) != 3) | (F.length(F.trim(F.col("quote_currency"))) != 3)
    if isinstance(batch.schema["exchange_rate"].dataType, DecimalType):
        sign_bad, range_bad = rate <= 0, F.abs(rate) >= F.lit(MAX_RATE)
    else:
        sign_bad = F.isnan(rate) | (rate <= 0)
        rounded = F.round(rate.try_cast(DecimalType(38, 18)), 8)
        range_bad = rate.isNotNull() & ~F.isnan(rate) & (rounded.isNull() | (F.abs(rounded) >= F.lit(MAX_RATE)))
    row_local = batch.agg(
        F.count_if(null).alias("not_null"),
        F.count_if(F.coalesce(sign_bad, F.lit(False))).alias("positive_rate"),
        F.count_if(F.coalesce(norm_code("base_currency") == norm_code("quote_currency"), F.lit(False))).alias("distinct_currencies"),
        F.count_if(F.coalesce(codes_bad, F.lit(False)) | range_bad).alias("column_ranges"),
    )
    stacked = row_local.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("violations")) for n in ("not_null", "positive_rate", "distinct_currencies", "column_ranges")])
        ).alias("c")
    ).select("c.*")
    dup = check_unique_key(batch).agg(F.count(F.lit(1)).alias("violations")).select(F.lit("unique_key").alias("check_name"), "violations")
    unknown = check_known_currencies(batch, codes).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("known_currencies").alias("check_name"), "violations"
    )
    return stacked.unionByName(dup).unionByName(unknown)


class BatchRefused(ValueError):
    """A batch failed a row check; nothing was written."""


def require_clean(batch: DataFrame, codes: DataFrame) -> None:
    """Raise BatchRefused when any check finds a violation (six small aggregates)."""
    bad = {r["check_name"]: r["violations"] for r in batch_violations(batch, codes).collect() if r["violations"]}
    if bad:
        raise BatchRefused(f"batch refused: {bad}")
