"""Raw EUR legs: normalisation, validity, quarantine, the clean set and per-date lists.

A leg is one fetched rate: quote units per one pivot unit on one date. Legs arrive
dirty (odd case and spacing in codes, unknown codes, non-pivot bases, null, zero,
negative, NaN or absurd rates, corrections with a higher `seq`, exact repeats). The
clean set keeps, per (date, quote), the highest-seq leg among the usable ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import MAX_RATE, PIVOT, norm_code, valid_rate


def known_codes(codes: DataFrame) -> DataFrame:
    """Distinct normalised codes of the currency dimension (inactive codes included).

    The dimension is tiny next to any fact; Catalyst broadcasts it by its measured size
    and falls back to a shuffle join beyond the broadcast threshold.
    """
    return codes.select(norm_code("currency_code").alias("_code")).distinct()


def with_known(df: DataFrame, codes: DataFrame, col: str, flag: str) -> DataFrame:
    """Add boolean `flag`: is the already normalised code in `col` a known currency."""
    k = known_codes(codes).withColumn(flag, F.lit(True))
    return (
        df.join(k, df[col] == k["_code"], "left")
        .drop("_code")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def normalise_legs(legs: DataFrame) -> DataFrame:
    """Legs with codes trimmed and upper-cased; dates, rates and seq as stored."""
    return legs.select(
        "rate_date",
        norm_code("base_currency").alias("base_currency"),
        norm_code("quote_currency").alias("quote_currency"),
        "exchange_rate",
        "seq",
    )


def usable(pivot: str = PIVOT) -> Column:
    """Validity of a normalised leg that carries the `_known` flag."""
    return (
        (F.col("base_currency") == F.lit(pivot))
        & (F.col("quote_currency") != F.lit(pivot))
        & F.col("_known")
        & valid_rate("exchange_rate")
    )


def flag_legs(legs: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """Every leg, normalised, with `valid` saying whether it may enter the cross-rate step."""
    n = with_known(normalise_legs(legs), codes, "quote_currency", "_known")
    return n.withColumn("valid", F.coalesce(usable(pivot), F.lit(False))).drop("_known")


def clean_legs(legs: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """The usable legs, one per (rate_date, quote_currency): the highest seq wins.

    Rows sharing a seq are copies, so `max_by` is deterministic. The aggregate is
    combined map-side before its shuffle, so repeats and corrections never travel.
    """
    v = flag_legs(legs, codes, pivot).where(
        F.col("valid") & F.col("rate_date").isNotNull() & F.col("quote_currency").isNotNull()
    )
    return v.groupBy("rate_date", "quote_currency").agg(
        F.max_by("exchange_rate", "seq").alias("exchange_rate")
    ).select("rate_date", F.lit(pivot).alias("base_currency"), "quote_currency", "exchange_rate")


def quarantine_legs(legs: DataFrame, codes: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """Stored legs that may not enter the cross-rate step, with the first failing reason.

    Reasons in order: 'bad_base', 'pivot_quote', 'unknown_quote', 'null_rate',
    'bad_rate' (NaN or at most 0), 'out_of_range'. Each row is judged by itself, whatever
    was delivered later. Rows keep their stored spelling and appear as often as they are
    stored.
    """
    tagged = legs.select(
        "*",
        norm_code("base_currency").alias("_base"),
        norm_code("quote_currency").alias("_quote"),
    )
    tagged = with_known(tagged, codes, "_quote", "_known")
    rate = F.col("exchange_rate")
    reason = (
        F.when(~F.col("_base").eqNullSafe(pivot), "bad_base")
        .when(F.col("_quote") == F.lit(pivot), "pivot_quote")
        .when(~F.col("_known"), "unknown_quote")
        .when(rate.isNull(), "null_rate")
        .when(F.isnan(rate) | (rate <= 0), "bad_rate")
        .when(rate >= MAX_RATE, "out_of_range")
    )
    out = tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return out.select("rate_date", "base_currency", "quote_currency", "exchange_rate", "seq", "reason")


def pivot_legs(clean: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """One row per date: the list of (currency, rate) legs with the pivot at 1.0, sorted.

    A date's list holds at most one entry per known currency, so it is bounded by the
    currency dimension, never by the number of delivered rows.
    """
    legs = clean.select("rate_date", F.col("quote_currency").alias("currency"), F.col("exchange_rate").alias("rate"))
    return legs.groupBy("rate_date").agg(
        F.array_sort(
            F.array_union(
                F.array(F.struct(F.lit(pivot).alias("currency"), F.lit(1.0).alias("rate"))),
                F.collect_list(F.struct("currency", "rate")),
            )
        ).alias("legs")
    )
