"""Daily summary tables built from downloaded history.

Each download re-appends a symbol's whole history, and later downloads may
revise the last bars. Two views of that log are used:

* :func:`latest_fetch` keeps, per (symbol, date), the bar of the most recent
  download: the current best summary, used by dashboards and models.
* :func:`first_fetch` keeps, per (symbol, date), the bar of the earliest
  download: what an append-only loader that skips stored keys ends up with.

Both are one hash aggregation on (symbol, bar_date) with ``max_by``/``min_by``
of the whole bar keyed by fetch time, so the shuffle carries one partial row
per key and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .decode import check_interval, summary_columns

_BAR_FIELDS = ("open", "high", "low", "close", "volume")


def _pick(history: DataFrame, interval: str, pick) -> DataFrame:
    check_interval(interval)
    bars = history.where(F.col("interval") == interval)
    bar = F.struct(*[F.col(c) for c in _BAR_FIELDS])
    # Ties in fetch time (a download written twice) are identical copies; the
    # bar values extend the ordering key so the choice is still deterministic.
    order = F.struct(F.col("fetched_at"), *[F.col(c) for c in _BAR_FIELDS])
    picked = bars.groupBy("symbol", "bar_date").agg(pick(bar, order).alias("b"))
    return summary_columns(picked.select("symbol", "bar_date", "b.*"))


def latest_fetch(history: DataFrame, interval: str = "daily") -> DataFrame:
    """Summary rows from the most recent download of each (symbol, date)."""
    return _pick(history, interval, F.max_by)


def first_fetch(history: DataFrame, interval: str = "daily") -> DataFrame:
    """Summary rows from the earliest download of each (symbol, date)."""
    return _pick(history, interval, F.min_by)
