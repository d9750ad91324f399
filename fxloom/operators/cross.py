"""Cross rates: every directed pair of the currencies quoted on a date.

With legs L[c] = units of c per pivot unit, the rate of pair (b, q) is L[q] / L[b]:
quote units per base unit. Legs are taken as the decimals they print as, the division
is exact, and the result is rounded half away from zero to 8 places. A pair whose leg
is missing on a date is absent that date; nothing is filled from other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.codes import PIVOT
from fxloom.functions.numeric import INT, from_ticks, printed_decimal, round_div

# Scale at which legs are read: 10 integer digits and 18 decimals fit decimal(38,18).
_LEG_SCALE = 18


def salt_buckets(currencies: int, per_bucket: int = 256) -> int:
    """How many ways to split each date's base legs so one task emits a bounded share.

    A date with k legs emits k * (k - 1) pairs. Splitting the base side into
    ceil(k / per_bucket) buckets (and replicating the smaller quote side into each)
    caps a task at per_bucket * k rows, even when one date holds most of the legs.
    """
    return max(1, -(-currencies // per_bucket))


def _units(rate: Column) -> Column:
    """A leg as an integer count of 1e-18 units of its printed decimal value."""
    return (printed_decimal(rate) * F.lit(10**_LEG_SCALE)).cast(INT)


def cross_rates(clean: DataFrame, pivot: str = PIVOT, buckets: int = 1) -> DataFrame:
    """All directed pairs per date from clean pivot legs, as decimal(18,8).

    Pairs with the pivot come straight from each leg (pivot/q is the leg, q/pivot its
    inverse), with no shuffle. Pairs of two non-pivot currencies come from one
    equi-join of the legs with themselves on (rate_date, bucket): the base side is
    hashed into `buckets` by currency and the quote side is replicated into every
    bucket, so one date's pairs are spread over `buckets` tasks even when a single
    date holds most of the legs. A ratio too large for decimal(18,8) comes out null,
    and the load checks refuse it.

    Legs lie in few files, but each becomes many pairs. They are dealt to as many tasks as
    a shuffle has, so that all cores make pairs.
    """
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    legs = clean.repartition(tasks, "rate_date", "quote_currency").select(
        "rate_date",
        F.col("quote_currency").alias("currency"),
        _units(F.col("exchange_rate")).alias("units"),
    ).withColumn("near", F.col("units").cast("double"))
    one, near_one = F.lit(10**_LEG_SCALE).cast(INT), F.lit(float(10**_LEG_SCALE))
    via_pivot = legs.select(
        "rate_date",
        F.explode(
            F.array(
                F.struct(F.lit(pivot).alias("b"), F.col("currency").alias("q"), one.alias("bu"), F.col("units").alias("qu"), near_one.alias("bn"), F.col("near").alias("qn")),
                F.struct(F.col("currency").alias("b"), F.lit(pivot).alias("q"), F.col("units").alias("bu"), one.alias("qu"), F.col("near").alias("bn"), near_one.alias("qn")),
            )
        ).alias("p"),
    ).select(
        "rate_date",
        F.col("p.b").alias("base_currency"),
        F.col("p.q").alias("quote_currency"),
        F.col("p.bu").alias("base_units"),
        F.col("p.qu").alias("quote_units"),
        F.col("p.bn").alias("base_near"),
        F.col("p.qn").alias("quote_near"),
    )
    base = legs.select(
        "rate_date",
        F.col("currency").alias("base_currency"),
        F.col("units").alias("base_units"),
        F.col("near").alias("base_near"),
        F.coalesce(F.pmod(F.xxhash64("currency"), F.lit(buckets)).cast("int"), F.lit(0)).alias("_bucket"),
    )
    quote = legs.select(
        "rate_date",
        F.col("currency").alias("quote_currency"),
        F.col("units").alias("quote_units"),
        F.col("near").alias("quote_near"),
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bucket"),
    )
    between = (
        base.join(quote, ["rate_date", "_bucket"], "inner")
        .where(F.col("base_currency") != F.col("quote_currency"))
        .drop("_bucket")
    )
    return _divided(via_pivot.unionByName(between))


def pairs_of_currency(daily: DataFrame, clean: DataFrame, code: str, pivot: str = PIVOT) -> DataFrame:
    """Both directed pairs of one currency with every currency stored on a date.

    Its own legs come from `clean`, those of the others from the pivot's stored rates. Dates
    that `daily` lacks are not added. A date has one leg of the currency at most, so its
    legs are bounded by the calendar and broadcast; the fact is not shuffled for them.
    """
    one = F.lit(10**_LEG_SCALE).cast(INT)
    own = clean.where(F.col("quote_currency") == code).select("rate_date", _units(F.col("exchange_rate")).alias("units"))
    others = daily.where((F.col("base_currency") == pivot) & ~F.col("quote_currency").isin(pivot, code) & (F.col("exchange_rate") > 0))
    others = others.select("rate_date", F.col("quote_currency").alias("other"), _units(F.col("exchange_rate")).alias("other_units"))
    dates = daily.select("rate_date").distinct().select("rate_date", F.lit(pivot).alias("other"), one.alias("other_units"))
    ways = [
        F.struct(F.col(b).alias("base_currency"), F.col(q).alias("quote_currency"), F.col(bu).alias("base_units"), F.col(qu).alias("quote_units"))
        for b, q, bu, qu in (("other", "code", "other_units", "units"), ("code", "other", "units", "other_units"))
    ]
    both = dates.unionByName(others).join(F.broadcast(own), "rate_date").withColumn("code", F.lit(code))
    pairs = both.select("rate_date", F.explode(F.array(*ways)).alias("p")).select("rate_date", "p.*")
    return _divided(pairs.withColumns({f"{side}_near": F.col(f"{side}_units").cast("double") for side in ("base", "quote")}))


def _divided(pairs: DataFrame) -> DataFrame:
    """Pairs with the rate of their units. A leg below the resolution has no inverse; its pairs come out null.

    Units also come as doubles (`base_near`, `quote_near`), made once for each leg: turning
    large decimals into doubles for each pair would take most of the time.
    """
    near = F.col("quote_near") / F.nullif(F.col("base_near"), F.lit(0.0)) * F.lit(1e8)
    rate = round_div(F.col("quote_units") * F.lit(10**8), F.nullif(F.col("base_units"), F.lit(0).cast(INT)), F.col("_near"))
    return pairs.withColumn("_near", near).select(
        "rate_date",
        "base_currency",
        "quote_currency",
        F.when(rate < F.lit(10**18), from_ticks(rate, 8)).alias("exchange_rate"),
    )
