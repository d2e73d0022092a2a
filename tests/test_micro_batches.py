"""Each micro-batch is read and decoded once, and its work is spread by its size."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.plans import stored_bars as SB
from marketpulse.sources.tables import LANDED_TICKS, TICK_MESSAGES
from marketpulse.streaming import alerts as A
from marketpulse.streaming import landing as L

T0 = dt.datetime(2025, 3, 3, 9, 30)


def message(i, seconds, price):
    """A tick message made up for the test."""
    at = T0 + dt.timedelta(seconds=seconds)
    body = {"symbol": "A", "timestamp": at.isoformat(), "price": price, "volume": 1, "bid": price, "ask": price}
    return (i, 0, at, json.dumps(body).encode())


def counted(df, column):
    """``df``, and a counter of how often a value of ``column`` is computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(see, df.schema[column].dataType).asNondeterministic()(column)), seen


def test_landing_decodes_a_batch_once(spark, scratch):
    rows = [message(i, i, 10.0 + i) for i in range(6)] + [(6, 0, T0, b"no tick")]
    L.load_raw_store(spark.createDataFrame([], LANDED_TICKS), f"{scratch}/raw")
    batch, seen = counted(spark.createDataFrame(rows, TICK_MESSAGES), "payload")
    L.land_batch(f"{scratch}/raw", f"{scratch}/rejects")(batch, 0)
    assert seen.value == 7
    assert L.read_raw_store(spark, f"{scratch}/raw").count() == 6
    assert [(r.msg_id, bytes(r.payload), r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [(6, b"no tick", "not_json")]


def test_alerts_decode_a_batch_once(spark, scratch):
    prefs = spark.createDataFrame([(1, 7, "A", "12.5", None)],
                                  "id bigint, user_id bigint, symbol string, alert_price_above string, alert_price_below string")
    batch, seen = counted(spark.createDataFrame([message(i, i, 10.0 + i) for i in range(6)], TICK_MESSAGES), "payload")
    A.alert_batch_writer(prefs, f"{scratch}/alerts")(A.alert_ticks(batch), 0)
    assert seen.value == 6
    assert [(r.crossing_ticks, r.first_price) for r in A.read_alerts(spark, f"{scratch}/alerts").collect()] == [(3, 13.0)]


def test_bar_job_reads_the_landed_ticks_once(spark, scratch, monkeypatch):
    day = dt.timedelta(days=1)
    ticks = [dict(seq=i, symbol="A", event_time=T0 + i * day, landed_at=T0 + i * day, price=10.0 + i, volume=1) for i in range(3)]
    landed, seen = counted(spark.createDataFrame([tuple(t.get(c) for c in LANDED_TICKS.fieldNames()) for t in ticks], LANDED_TICKS), "price")
    monkeypatch.setattr(SB.TB, "read_table", lambda *_: landed)
    bars = SB.bar_table_job(spark, "", as_of="2025-03-10 00:00:00", target=f"{scratch}/bars").collect()
    assert seen.value == 3
    assert sorted(r.avg_price for r in bars) == [10.0, 11.0, 12.0]
