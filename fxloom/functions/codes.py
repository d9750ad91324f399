"""Currency-code normalisation and pair labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pivot currency every fetched rate is quoted against.
PIVOT = "EUR"

# Source recorded on warehouse rows loaded by this job when the batch names none.
DEFAULT_SOURCE = "Frankfurter"

# Largest magnitude a decimal(18,8) column holds; rates at or above it are rejected.
MAX_RATE = 1e10

# The seven currencies the currency dimension is seeded with: code, English name.
SEED_CURRENCIES = [
    ("NOK", "Norwegian Krone"),
    ("EUR", "Euro"),
    ("SEK", "Swedish Krona"),
    ("PLN", "Polish Zloty"),
    ("RON", "Romanian Leu"),
    ("DKK", "Danish Krone"),
    ("CZK", "Czech Koruna"),
]


def norm_code(col: Column | str) -> Column:
    """Trim and upper-case a currency code; codes compare case-insensitively."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def norm_arg(code: str) -> str:
    """Normalise a currency code passed as a Python argument."""
    return code.strip().upper()


def pair_label(base: Column | str = "base_currency", quote: Column | str = "quote_currency") -> Column:
    """'BASE/QUOTE'; null when either side is null."""
    b = F.col(base) if isinstance(base, str) else base
    q = F.col(quote) if isinstance(quote, str) else quote
    return F.concat(b, F.lit("/"), q)


def valid_rate(col: Column | str) -> Column:
    """True for a usable rate: not null, not NaN, above 0 and below MAX_RATE."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < MAX_RATE)
