"""Time parameters: ``as_of`` instants, lookbacks and window alignment.

Jobs take an ``as_of`` instant in place of "now", so a rerun for a past date
gives the same answer. Lookback bounds are inclusive and have no upper bound.
Instants carry the UTC zone, because Spark reads a literal without a zone in
the local time of the machine that defines the query.
"""

from __future__ import annotations

import datetime as dt
import re

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def as_instant(value) -> dt.datetime:
    """``value`` (text, date or datetime) as a datetime in UTC; one without a zone is taken as UTC."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc) if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return as_instant(dt.datetime.fromisoformat(str(value)))


def interval_seconds(text: str) -> int:
    """Seconds in an interval written like ``'1 minute'`` or ``'7 days'``."""
    m = re.fullmatch(r"\s*(\d+)\s+(second|minute|hour|day|week)s?\s*", text)
    if not m:
        raise ValueError(f"unsupported interval {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def since(as_of, lookback: str) -> dt.datetime:
    """``as_of - lookback``."""
    return as_instant(as_of) - dt.timedelta(seconds=interval_seconds(lookback))


def days_before(as_of, days: int) -> dt.date:
    """``date(as_of) - days``."""
    return as_instant(as_of).date() - dt.timedelta(days=days)


def window_ceil(instant: dt.datetime, size: str) -> dt.datetime:
    """The first epoch-aligned window start at or after ``instant``.

    A window starts at or after ``instant`` exactly when the tick's time is at
    or after this value, so the bound can be pushed to the tick scan.
    """
    step = interval_seconds(size) * 1_000_000
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (instant - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=-(-us // step) * step)
