"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def ts_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and strings are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def weekday_name(col: Column | str) -> Column:
    """Full English weekday name, e.g. 'Saturday'."""
    c = F.col(col) if isinstance(col, str) else col
    names = F.array(*[F.lit(n) for n in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")])
    return F.element_at(names, F.weekday(c) + 1)
