"""Streaming checks on small hand-made message files: late data, replays, restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.sources.tables import LANDED_TICKS, TICK_MESSAGES
from marketpulse.streaming import exact_bars as X

ONCE = {"availableNow": True}
T0 = dt.datetime(2025, 3, 3, 9, 30)


def msg(i, at, price, symbol="A", volume=10):
    """A tick message made up for the test."""
    body = {"symbol": symbol, "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S.%f"), "price": price,
            "volume": volume, "bid": price, "ask": price}
    return (i, 0, at, json.dumps(body).encode())


def land(spark, folder, rows):
    spark.createDataFrame(rows, TICK_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def spike_file():
    return [msg(i, T0 + dt.timedelta(seconds=i), 100.0) for i in range(1, 10)] + \
           [msg(10, T0 + dt.timedelta(seconds=30), 110.0)]


def test_a_batch_that_runs_again_leaves_exact_bars_as_they_are(spark, scratch):
    write = X.exact_bars_writer(scratch)
    first = spark.createDataFrame([msg(1, T0, 10.0), msg(2, T0 + dt.timedelta(hours=2), 30.0)], TICK_MESSAGES)
    late = spark.createDataFrame([msg(3, T0 + dt.timedelta(seconds=1), 20.0)], TICK_MESSAGES)
    for epoch, batch in ((0, first), (1, late), (1, late)):
        write(batch, epoch)
    got = sorted((r.window_start, r.tick_count, r.avg_price) for r in X.read_exact_bars(spark, scratch).collect())
    assert got == [(T0, 2, 15.0), (T0 + dt.timedelta(hours=2), 1, 30.0)]


def test_exact_bars_close_on_time_in_the_hour_that_autumn_repeats(spark, scratch, monkeypatch):
    """At 06:30 UTC on this day, New York reads 01:30 for the second time."""
    at = dt.datetime(2025, 11, 2, 6, 30)
    batch = spark.createDataFrame([msg(i, at + dt.timedelta(minutes=i), 10.0) for i in range(3)], TICK_MESSAGES)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        X.exact_bars_writer(scratch)(batch, 0)
        closed = X.read_exact_bars(spark, scratch, closed_for="1 minute")
        starts = [r[0] for r in closed.select(F.date_format("window_start", "HH:mm")).collect()]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert starts == ["06:30"]
