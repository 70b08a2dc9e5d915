"""Business dates and time arithmetic.

Instants are UTC. Reports group by the calendar day of the business zone,
while costing uses the UTC day; both are derived explicitly here. The session
time zone must be UTC (see sellerlake.session.configure).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/Sao_Paulo"
# Extraction windows use a fixed offset rather than the named zone.
EXTRACTION_OFFSET = "-03:00"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def local_date(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date of a UTC instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_month(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """First day of the month of a UTC instant in ``zone``."""
    return F.trunc(local_date(ts, zone), "month")


def month_of(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def instant(value: Column | dt.datetime | dt.date | str | None) -> Column:
    """A UTC instant: a column as it is, a datetime (UTC if it names no zone), a date's first instant, now for None."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - EPOCH) // dt.timedelta(microseconds=1)))


def date_literal(value: dt.date | str) -> Column:
    """A date literal."""
    return F.to_date(F.lit(value if isinstance(value, str) else value.isoformat()))


def midnight_at_offset(d: dt.date, offset: str = EXTRACTION_OFFSET) -> dt.datetime:
    """The UTC instant of 00:00 on date ``d`` at a fixed UTC offset like ``-03:00``."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    tz = dt.timezone(sign * dt.timedelta(hours=int(hours), minutes=int(minutes)))
    return dt.datetime(d.year, d.month, d.day, tzinfo=tz).astimezone(dt.timezone.utc)
