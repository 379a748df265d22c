"""Time parameters and formats.

Reports are computed against an explicit ``as_of`` time rather than the wall
clock, so a rerun over the same data gives the same result. Timestamps are
zone-free (``timestamp_ntz``).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run time of the reports over the bundled data.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)

# Report date pattern: 12-hour clock without an AM/PM marker, so 15:04:05
# prints as 03:04:05 and midnight as 12:00:00.
REPORT_DATE_PATTERN = "yyyy-MM-dd hh:mm:ss"

# Stamp used to name kept snapshots of earlier outputs.
SNAPSHOT_STAMP_PATTERN = "yyyyMMddHHmmss"


def as_datetime(value: dt.datetime | str | None) -> dt.datetime:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def months_before(as_of: dt.datetime, months: int) -> dt.datetime:
    """Calendar months back, time of day kept, day clamped to the month's end.

    2024-03-31 10:00 minus one month is 2024-02-29 10:00.
    """
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return as_of.replace(year=year, month=month, day=day)


def days_before(as_of: dt.datetime, days: int) -> dt.datetime:
    return as_of - dt.timedelta(days=days)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (built from text, so no zone is applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def report_date(c: str | Column, pattern: str = REPORT_DATE_PATTERN) -> Column:
    return F.date_format(F.col(c) if isinstance(c, str) else c, pattern)


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds, for zone-free timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end) / F.lit(3.6e9)
