"""One consistent set of rates for each date, by least squares over all stored pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECONCILED = "rate_date date, base_currency string, quote_currency string, exchange_rate decimal(18,8), consistent_rate double"


def fitted_logs(base: np.ndarray, quote: np.ndarray, logs: np.ndarray, n: int) -> np.ndarray:
    """Values of n currencies whose differences (quote less base) are nearest to the logs of the rates.

    Currencies that no chain of rates links have no difference to speak of.
    """
    matrix, right = np.zeros((n, n)), np.zeros(n)
    for a, b, sign in ((base, quote, -1.0), (quote, base, 1.0)):
        np.add.at(matrix, (a, a), 1.0)
        np.subtract.at(matrix, (a, b), 1.0)
        np.add.at(right, a, sign * logs)
    return np.linalg.lstsq(matrix, right, rcond=None)[0]


def reconcile_rates(daily: DataFrame) -> DataFrame:
    """Every stored rate beside the rate of a set that is free of contradictions on its date.

    Each currency gets one value a date, and a rate is the ratio of two values. The values
    minimise the sum of squared differences between the logs of stored and consistent rates.
    Rates of 0 or less are ignored. A date holds at most the square of the number of
    currencies; dates are solved apart from each other.
    """

    def solve(date: pa.Table) -> pa.Table:
        codes = [date.column(c).to_numpy() for c in ("base_currency", "quote_currency")]
        names, ids = np.unique(np.concatenate(codes).astype(str), return_inverse=True)
        base, quote = ids.reshape(2, -1)
        values = fitted_logs(base, quote, np.log(date.column("rate").to_numpy()), len(names))
        return date.drop_columns("rate").append_column("consistent_rate", pa.array(np.exp(values[quote] - values[base])))

    rows = daily.where(F.col("exchange_rate") > 0).select("rate_date", "base_currency", "quote_currency", "exchange_rate", F.col("exchange_rate").cast("double").alias("rate"))
    return rows.groupBy("rate_date").applyInArrow(solve, RECONCILED)
