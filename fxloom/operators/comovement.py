"""Which currencies move together: correlations of their changes and the tree of the strongest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT
from fxloom.operators.series import with_previous


def log_changes(daily: DataFrame, pivot: str = PIVOT) -> DataFrame:
    """The log change of each currency's rate against the pivot from its previous row (both above 0)."""
    rows = with_previous(daily.where(F.col("base_currency") == pivot)).where("exchange_rate > 0 AND previous_rate > 0")
    return rows.select("rate_date", F.col("quote_currency").alias("currency"), F.log(F.col("exchange_rate").cast("double") / F.col("previous_rate").cast("double")).alias("change"))


def correlations(changes: DataFrame, least_dates: int = 30) -> DataFrame:
    """The correlation of every two currencies over the dates that they share, if both vary there.

    Dates are joined on their own, so a date costs the square of its currencies, and sums are
    combined before they are shuffled.
    """
    a = changes.select("rate_date", F.col("currency").alias("currency_a"), F.col("change").alias("_a"))
    b = changes.select("rate_date", F.col("currency").alias("currency_b"), F.col("change").alias("_b"))
    both = a.join(b, "rate_date").where(F.col("currency_a") < F.col("currency_b")).groupBy("currency_a", "currency_b")
    found = both.agg(
        F.count("*").alias("shared_dates"), F.covar_pop("_a", "_b").alias("_both"), (F.stddev_pop("_a") * F.stddev_pop("_b")).alias("_each"),
        ((F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))).alias("_vary"),
    )
    vary = found.where((F.col("shared_dates") >= least_dates) & F.col("_vary") & (F.col("_each") > 0))
    return vary.select("currency_a", "currency_b", "shared_dates", F.try_divide("_both", "_each").alias("correlation"))


def strongest_tree(links: DataFrame, folder: str) -> DataFrame:
    """The links of greatest total correlation that join all currencies that can be joined, without a loop.

    In each round every group of joined currencies takes its strongest link to another group
    (of equal ones the alphabetically first), which at least halves the groups that can still
    grow. Links stay in `folder`. Only one link for each group comes to the driver: codes
    have three letters, so there are 17,576 groups at most.
    """
    spark = links.sparkSession
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    codes = [r[0] for r in links.select(F.explode(F.array("currency_a", "currency_b"))).distinct().collect()]
    group = {c: c for c in codes}
    kept: dict[tuple[str, str], tuple[int, float]] = {}
    while codes:
        of = F.broadcast(spark.createDataFrame(list(group.items()), "code string, grp string"))
        sides = links.join(of.toDF("currency_a", "_ga"), "currency_a").join(of.toDF("currency_b", "_gb"), "currency_b").where("_ga <> _gb")
        order = F.struct(-F.col("correlation"), "currency_a", "currency_b")
        best = sides.withColumn("_g", F.explode(F.array("_ga", "_gb"))).groupBy("_g").agg(F.min_by(F.struct("currency_a", "currency_b", "shared_dates", "correlation"), order).alias("l"))
        chosen = best.select("l.*").distinct().collect()
        if not chosen:
            break
        for a, b, dates, value in chosen:
            kept[a, b] = (dates, value)
            old, new = group[a], group[b]
            group = {c: new if g == old else g for c, g in group.items()}
    rows = [(a, b, *found) for (a, b), found in kept.items()]
    return spark.createDataFrame(rows, "currency_a string, currency_b string, shared_dates bigint, correlation double")


def currency_tree(daily: DataFrame, folder: str, least_dates: int = 30, pivot: str = PIVOT) -> DataFrame:
    """The tree of the strongest links between currencies (`correlations`, `strongest_tree`)."""
    return strongest_tree(correlations(log_changes(daily, pivot), least_dates), folder)
