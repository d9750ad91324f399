"""Connected components of links between numbers, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.skew import spread_join


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of each number to its least neighbour."""
    if large:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = spread_join(near, least, ["a"], "inner")
    kept = tied.where("b > a") if large else tied
    out = kept.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Each linked number (a) that is not the least of its component, with that least one (b).

    `links` has the long columns a and b. Every round is written to `folder`, so lost
    executors cost one round at most; the rounds grow with the logarithm of the longest
    chain. A number with very many links is dealt to several tasks.
    """
    spark = links.sparkSession
    seen, k = None, 0
    links.select("a", "b").where("a <> b").distinct().write.parquet(f"{folder}/round-0")
    while True:
        now = spark.read.parquet(f"{folder}/round-{k}")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now
        seen, k = state, k + 1
        _star(_star(now, True), False).write.parquet(f"{folder}/round-{k}")
