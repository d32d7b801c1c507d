"""Calendar keys of incident timestamps.

Timestamps are TIMESTAMP_NTZ, so the session time zone never moves an incident
into another day or year.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def incident_date(ts: str | Column = "incident_ts") -> Column:
    """Calendar date of a timestamp; the time of day is dropped."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def calendar_year(ts: str | Column = "incident_ts") -> Column:
    return F.year(F.col(ts) if isinstance(ts, str) else ts)


def calendar_month(ts: str | Column = "incident_ts") -> Column:
    return F.month(F.col(ts) if isinstance(ts, str) else ts)


def iso_weekday(ts: str | Column = "incident_ts") -> Column:
    """ISO day of week: 1 is Monday, 7 is Sunday."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts) + 1


def in_years(years: Iterable[int], ts: str = "incident_ts") -> Column:
    """True when ``ts`` falls in one of the calendar years.

    Written as half-open timestamp ranges rather than ``year(ts) = y`` so that
    both bounds reach the Parquet scan as pushed filters.
    """
    col = F.col(ts)
    cond = None
    for y in sorted(set(int(y) for y in years)):
        lo = F.lit(dt.datetime(y, 1, 1)).cast("timestamp_ntz")
        hi = F.lit(dt.datetime(y + 1, 1, 1)).cast("timestamp_ntz")
        part = (col >= lo) & (col < hi)
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def delay_days(ts: str = "incident_ts", received: str = "reported_at") -> Column:
    """Calendar days from the date of ``ts`` to the date of ``received``."""
    return F.datediff(F.to_date(F.col(received)), F.to_date(F.col(ts))).cast("int")
