"""Load-window arithmetic on the job clock.

The clock (``now``) is always an argument.  Bounds are scalars computed once on
the driver from that argument; the data is then filtered with plain
comparisons that Parquet can push down.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def parse_instant(value, tz: str = "UTC") -> dt.datetime:
    """A ``YYYY-MM-DD HH:MM[:SS]`` text or a datetime, read in ``tz``, as an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        d = value
    else:
        d = dt.datetime.fromisoformat(str(value))
    if d.tzinfo is None:
        d = d.replace(tzinfo=ZoneInfo(tz))
    return d.astimezone(UTC)


def local_midnight_utc(day: dt.date, tz: str) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).astimezone(UTC)


def local_date(instant: dt.datetime, tz: str) -> dt.date:
    return instant.astimezone(ZoneInfo(tz)).date()


def load_window(now, start=None, end=None, tz: str = "Europe/Stockholm", days: int = 2):
    """Half-open UTC window ``[lo, hi)`` of a load.

    Explicit local dates apply only when both are given: from local midnight
    of ``start`` to local midnight of ``end``.  Otherwise the window is the
    ``days`` local days before that of ``now``, which are 23, 24 or 25 hours long.
    """
    if start is not None and end is not None:
        return (local_midnight_utc(dt.date.fromisoformat(str(start)), tz),
                local_midnight_utc(dt.date.fromisoformat(str(end)), tz))
    today = local_date(parse_instant(now, tz), tz)
    return local_midnight_utc(today - dt.timedelta(days=days), tz), local_midnight_utc(today, tz)


def utc_days(lo: dt.datetime, hi: dt.datetime) -> list[dt.date]:
    """UTC calendar days that overlap ``[lo, hi)``."""
    first = lo.astimezone(UTC).date()
    last = (hi.astimezone(UTC) - dt.timedelta(microseconds=1)).date()
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def ts_lit(instant) -> Column:
    """An instant as a TIMESTAMP literal, independent of any time-zone setting."""
    if not isinstance(instant, dt.datetime) or instant.tzinfo is None:
        instant = parse_instant(instant)
    micros = (instant - EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
