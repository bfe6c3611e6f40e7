"""Time literals that mean the same instant in any session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def epoch_micros(value: dt.datetime) -> int:
    """Microseconds since the epoch; a naive datetime is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_epoch_micros(micros: int | None) -> dt.datetime | None:
    """The naive UTC datetime of an epoch-microsecond count (None stays None)."""
    if micros is None:
        return None
    return (_EPOCH + dt.timedelta(microseconds=micros)).replace(tzinfo=None)


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def utc_date(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
