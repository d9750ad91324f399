"""The API data source, fed from a folder of recorded responses instead of the network."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from fxloom.sources.api import month_ranges


def test_month_ranges_cover_the_range():
    r = month_ranges(dt.date(2024, 1, 15), dt.date(2024, 3, 3))
    assert r == [(dt.date(2024, 1, 15), dt.date(2024, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29)), (dt.date(2024, 3, 1), dt.date(2024, 3, 3))]
