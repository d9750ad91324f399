"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], how: str = "left", ways: int = 16) -> DataFrame:
    """Join rows to facts about their keys, dealing each key's rows to `ways` tasks.

    `facts` has one row for each key at most and is copied `ways` times, so it should be
    much smaller than `rows`. Keys compare null-safely only if the caller has made them so.
    """
    dealt = rows.withColumn("_way", F.pmod(F.monotonically_increasing_id(), F.lit(ways)).cast("int"))
    copies = facts.withColumn("_way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1))))
    return dealt.join(copies, [*keys, "_way"], how).drop("_way")
