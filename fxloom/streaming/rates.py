"""Streams over archived responses and raw legs: current legs, cross rates, latest rates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT
from fxloom.operators.cross import cross_rates, salt_buckets
from fxloom.operators.legs import flag_legs
from fxloom.sources import payloads as archive
from fxloom.sources.schemas import RATE_LEGS, RATE_PAYLOADS
from fxloom.streaming.common import changelog_writer, latest_by_batch, read_stream, run_available


def ingest_payloads(
    spark: SparkSession, payloads_path: str, codes: DataFrame, out: str, max_files: int | None = None, pivot: str = PIVOT
) -> DataFrame:
    """Keep the flattened EUR legs current while API responses arrive.

    Three streaming queries share the source. One keeps, in Spark's state store, the
    winning leg of every (date, quote): the latest fetch, then the higher payload_id,
    then the greater value; a refetch arriving late wins only if it was fetched later,
    and a response stored twice changes nothing. The other two quarantine unusable
    responses (once per payload_id) and dropped legs. Returns the current legs.
    """
    src = read_stream(spark, payloads_path, RATE_PAYLOADS, max_files)
    entries = archive.leg_rejections(archive.payload_entries(src, pivot, dedup=False), codes, pivot)
    usable = entries.where(F.col("reason").isNull())
    order = F.struct("fetched_at", "payload_id", "exchange_rate")
    current = usable.groupBy("rate_date", "quote_currency").agg(F.max_by("exchange_rate", order).alias("exchange_rate"))
    run_available(
        current.writeStream.outputMode("update").foreachBatch(changelog_writer(os.path.join(out, "legs"))),
        os.path.join(out, "_checkpoints", "legs"),
    )
    bad = archive.classify_payloads(src, pivot).where(F.col("reason").isNotNull())
    run_available(
        bad.select("payload_id", "fetched_at", "http_status", "reason")
        .writeStream.format("parquet")
        .option("path", os.path.join(out, "quarantine_payloads")),
        os.path.join(out, "_checkpoints", "quarantine_payloads"),
    )
    dropped = entries.where(F.col("reason").isNotNull()).dropDuplicates(["payload_id", "rate_date", "quote_currency", "exchange_rate"])
    run_available(
        dropped.writeStream.format("parquet").option("path", os.path.join(out, "quarantine_legs")),
        os.path.join(out, "_checkpoints", "quarantine_legs"),
    )
    legs = latest_by_batch(spark.read.parquet(os.path.join(out, "legs")), ["rate_date", "quote_currency"])
    return legs.select("rate_date", F.lit(pivot).alias("base_currency"), "quote_currency", "exchange_rate")


_LEGS_OUT = "rate_date date, quote_currency string, exchange_rate double"
_LEGS_STATE = "currencies array<string>, rates array<double>, seqs array<bigint>"


def merge_date_legs(key, batches, state):
    """State of one date: its winning clean leg per currency (highest seq).

    Called by Spark for every date with new rows in a micro-batch. The state holds at
    most one entry per known currency, however many rows arrive for the date. When a
    leg changes, the date's full current legs are emitted so its pairs can be
    re-derived; a lower-seq arrival changes nothing and emits nothing.
    """
    import pandas as pd

    new = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        cur, rates_, seqs = state.get
        old = pd.DataFrame({"quote_currency": list(cur), "exchange_rate": list(rates_), "seq": list(seqs)})
    else:
        old = pd.DataFrame({"quote_currency": [], "exchange_rate": [], "seq": []})
    merged = pd.concat([old.assign(_old=1), new[["quote_currency", "exchange_rate", "seq"]].assign(_old=0)], ignore_index=True)
    merged = merged.sort_values(["quote_currency", "seq", "_old"]).drop_duplicates("quote_currency", keep="last")
    before = old.set_index("quote_currency")["seq"].to_dict()
    changed = any(before.get(c) != s for c, s in zip(merged["quote_currency"], merged["seq"]))
    if changed:
        state.update((merged["quote_currency"].tolist(), merged["exchange_rate"].astype(float).tolist(), merged["seq"].astype("int64").tolist()))
        yield pd.DataFrame({"rate_date": [key[0]] * len(merged), "quote_currency": merged["quote_currency"].tolist(), "exchange_rate": merged["exchange_rate"].astype(float).tolist()})


def stream_cross_rates(
    spark: SparkSession, legs_path: str, codes: DataFrame, out: str, max_files: int | None = None, pivot: str = PIVOT
) -> DataFrame:
    """Keep cross rates current while raw legs arrive; a correction revises its date.

    Valid legs are grouped by date into Spark's state store (`merge_date_legs`), which
    emits the current legs of every date that changed. Each micro-batch re-derives
    those dates' pairs with the cross-rate join and logs them as revised rows; the
    current cross rates are the newest logged row per key.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    cross_log = os.path.join(out, "cross_rates")
    log_cross = changelog_writer(cross_log)
    buckets = salt_buckets(codes.count())

    def revise(changed: DataFrame, batch_id: int) -> None:
        legs = changed.select("rate_date", F.lit(pivot).alias("base_currency"), "quote_currency", "exchange_rate")
        log_cross(cross_rates(legs, pivot, buckets), batch_id)

    src = read_stream(spark, legs_path, RATE_LEGS, max_files)
    valid = flag_legs(src, codes, pivot).where(F.col("valid") & F.col("rate_date").isNotNull()).select(
        "rate_date", "quote_currency", "exchange_rate", "seq"
    )
    current = valid.groupBy("rate_date").applyInPandasWithState(
        merge_date_legs, _LEGS_OUT, _LEGS_STATE, "update", GroupStateTimeout.NoTimeout
    )
    run_available(
        current.writeStream.outputMode("update").foreachBatch(revise),
        os.path.join(out, "_checkpoints", "cross_rates"),
    )
    return latest_by_batch(spark.read.parquet(cross_log), ["rate_date", "base_currency", "quote_currency"])


def stream_latest_rates(
    spark: SparkSession, legs_path: str, codes: DataFrame, out: str, max_files: int | None = None, pivot: str = PIVOT
) -> DataFrame:
    """Maintain each currency's newest clean EUR rate while raw legs arrive.

    One streaming aggregate per quote currency keeps the leg with the greatest date,
    and on that date the highest seq; a late row for an older date never replaces a
    newer one. State is one row per currency.
    """
    src = read_stream(spark, legs_path, RATE_LEGS, max_files)
    valid = flag_legs(src, codes, pivot).where(F.col("valid") & F.col("rate_date").isNotNull())
    best = valid.groupBy("quote_currency").agg(
        F.max_by(F.struct("rate_date", "exchange_rate"), F.struct("rate_date", "seq")).alias("b")
    ).select("quote_currency", "b.rate_date", "b.exchange_rate")
    path = os.path.join(out, "latest_rates")
    run_available(
        best.writeStream.outputMode("update").foreachBatch(changelog_writer(path)),
        os.path.join(out, "_checkpoints", "latest_rates"),
    )
    return latest_by_batch(spark.read.parquet(path), ["quote_currency"])
