"""fxloom: daily exchange-rate analytics on Spark.

Rates arrive quoted against one pivot currency (EUR by default). fxloom validates and
flattens them, derives every directed cross pair by triangulation through the pivot,
computes running year-to-date statistics, loads a partitioned star schema idempotently,
and answers lookups, change, volatility, conversion and data-quality questions, all as
DataFrame-in, DataFrame-out functions.
"""

__version__ = "0.1.0"
