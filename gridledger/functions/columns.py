"""Scalar column functions.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
They assume the session time zone is UTC (see :mod:`gridledger.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "to_utc", "hour_of_day", "date_label", "time_label", "parse_period", "month_start",
    "hour_start", "fill_default", "label_code", "label_description", "flatten_header",
    "local_day", "is_iso_date", "micros_between", "energy_value",
]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_utc(ts) -> Column:
    """Instant to UTC wall-clock time (TIMESTAMP_NTZ)."""
    return _c(ts).cast("timestamp_ntz")


def hour_of_day(ts, tz: str = "UTC") -> Column:
    """Hour 0 to 23 of an instant in a time zone, as BIGINT."""
    return F.hour(F.from_utc_timestamp(_c(ts), tz)).cast("long")


def local_day(ts, tz: str) -> Column:
    """Calendar date of an instant in a time zone (daylight saving applied)."""
    return F.from_utc_timestamp(_c(ts), tz).cast("date")


def date_label(ts) -> Column:
    return F.date_format(_c(ts), "yyyy-MM-dd")


def time_label(ts) -> Column:
    return F.date_format(_c(ts), "HH:mm")


def month_start(c) -> Column:
    """First day of the month of a date, timestamp or ``yyyy-MM-dd`` text, as DATE."""
    return F.trunc(_c(c).cast("date"), "month")


def hour_start(ts) -> Column:
    """Start of the UTC hour, keeping the input's timestamp type."""
    col = _c(ts)
    return F.date_trunc("hour", col)


def parse_period(code) -> Column:
    """``2024M03`` to 2024-03-01.  A malformed, non-NULL period fails the job."""
    col = _c(code)
    parsed = F.to_date(F.when(col.rlike(r"^[0-9]{4}M[0-9]{1,2}$"), col), "yyyy'M'M")
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("malformed period code: "), col)),
    ).otherwise(parsed).cast("date")


def fill_default(c, value) -> Column:
    return F.coalesce(_c(c), F.lit(value))


def label_code(label) -> Column:
    """Text before the first space, or the whole label."""
    return F.split_part(_c(label), F.lit(" "), F.lit(1))


def label_description(label) -> Column:
    """Label without its first token and the single whitespace after it."""
    return F.regexp_replace(_c(label), r"^\S+\s", "")


def flatten_header(parts) -> Column:
    """Join non-empty header levels with `` - `` and trim."""
    return F.trim(F.concat_ws(" - ", F.filter(_c(parts), lambda p: p != F.lit(""))))


def is_iso_date(text) -> Column:
    return _c(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def micros_between(later, earlier) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))


def energy_value(quantity, price) -> Column:
    """A quantity times a unit price: EUR times a rate, MW times a price, per-MWh times 1000."""
    return _c(quantity) * _c(price)
