"""Laws that must hold whatever the data: bar bounds, partition independence, idempotent merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketpulse.operators import bars as B
from marketpulse.operators import upserts as U
from marketpulse.plans.bars import ticks


def test_daily_bars_stay_within_their_range(spark, odd):
    out = B.daily_ohlcv(ticks(spark, odd))
    broken = out.where((F.col("low_price") > F.least("open_price", "close_price"))
                       | (F.col("high_price") < F.greatest("open_price", "close_price")))
    assert out.count() > 0 and broken.count() == 0


def test_bars_do_not_depend_on_partitioning(spark, sf001):
    t = ticks(spark, sf001)
    one = sorted(B.daily_ohlcv(t.coalesce(1)).collect())
    many = sorted(B.daily_ohlcv(t.repartition(13, "event_time")).collect())
    assert one == many
    w1 = sorted(B.sliding_price_change(t.coalesce(1)).collect())
    w2 = sorted(B.sliding_price_change(t.repartition(7)).collect())
    assert w1 == w2


def test_keyed_merges_are_idempotent(spark, sf001):
    t = ticks(spark, sf001, ["symbol", "event_time", "price", "volume"])
    stored = t.where(F.dayofmonth("event_time") < 15)
    updates = t.where(F.dayofmonth("event_time") >= 10).withColumn("price", F.col("price") + 1)
    once = U.merge_replacing(stored, updates, ["symbol", "event_time"])
    twice = U.merge_replacing(once, updates, ["symbol", "event_time"])
    assert sorted(once.collect()) == sorted(twice.collect())
    picked = U.latest_per_key(t.withColumn("v", F.lit(1)), ["symbol", "event_time"], ["price"])
    again = U.latest_per_key(picked, ["symbol", "event_time"], ["price"])
    assert sorted(picked.collect()) == sorted(again.collect())
