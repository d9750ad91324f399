"""Calm and restless periods of each pair, by the split of its history that fits its moves best."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Squared moves below this count as this much, so that a pegged rate is merely calm.
LEAST_VARIANCE = 1e-12

PERIODS = "base_currency string, quote_currency string, start_date date, end_date date, moves bigint, volatility double"


def best_split(squares: np.ndarray, shortest: int = 20, penalty: float = 3.0) -> list[int]:
    """Where the periods of a series of squared moves start, in order.

    A period of n moves with mean v costs n * ln(v) and `penalty` times the log of all moves.
    The least total cost up to each move follows from the least costs before it.
    """
    n = len(squares)
    if n < 2 * shortest:
        return [0]
    sums = np.concatenate([[0.0], np.cumsum(squares)])
    each = penalty * np.log(n)
    cost, came = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    cost[0] = 0.0
    for end in range(shortest, n + 1):
        starts = np.arange(0, end - shortest + 1)
        length = end - starts
        total = cost[: len(starts)] + length * np.log(np.maximum((sums[end] - sums[starts]) / length, LEAST_VARIANCE))
        came[end] = best = int(total.argmin())
        cost[end] = total[best] + each
    out, end = [], n
    while end:
        end = int(came[end])
        out.append(end)
    return out[::-1]


def rate_regimes(daily: DataFrame, shortest: int = 20, penalty: float = 3.0) -> DataFrame:
    """The periods of every pair: first and last date, number of moves and volatility (root mean square).

    A move is the log of a rate over the pair's previous one; rates of 0 or less are ignored.
    A pair with fewer than `shortest` moves is one period, one with a single rate has none.
    Pairs are split on their own, so the work spreads over them.
    """

    def split(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("rate_date")
        moves = np.diff(np.log(pair.column("rate").to_numpy())) ** 2
        starts = np.array(best_split(moves, shortest, penalty) if len(moves) else [], np.int64)
        ends = np.append(starts[1:], len(moves))[: len(starts)]
        dates = pair.column("rate_date").combine_chunks()
        volatility = [float(np.sqrt(max(moves[a:b].mean(), LEAST_VARIANCE))) for a, b in zip(starts, ends, strict=True)]
        names = [pair.column(c).combine_chunks().take(pa.array(np.zeros(len(starts), np.int64))) for c in ("base_currency", "quote_currency")]
        return pa.Table.from_arrays(
            [*names, dates.take(pa.array(starts + 1)), dates.take(pa.array(ends)), pa.array(ends - starts), pa.array(volatility, pa.float64())],
            [c.split()[0] for c in PERIODS.split(", ")],
        )

    rows = daily.where(F.col("exchange_rate") > 0).select("base_currency", "quote_currency", "rate_date", F.col("exchange_rate").cast("double").alias("rate"))
    return rows.groupBy("base_currency", "quote_currency").applyInArrow(split, PERIODS)
