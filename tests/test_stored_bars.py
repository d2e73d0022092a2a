"""The stored bar table: late ticks, reruns, expiry, and equality with bars over all ticks."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from marketpulse.operators import moments as MO
from marketpulse.plans import maintenance as MT
from marketpulse.plans import stored_bars as SB
from marketpulse.sources import tables as TB
from tests.oracle import compare, duck

SCHEMA = "seq long, symbol string, event_time timestamp, price double, volume long, bid double, ask double, landed_at timestamp"


def tick(seq, event, landed, price, volume=10, symbol="A"):
    return seq, symbol, event, price, volume, None, None, landed


def test_bars_equal_those_of_all_ticks(spark, sf001, scratch):
    compare(SB.bar_table_job(spark, sf001, target=scratch), duck(sf001), SB.BAR_TABLE_JOB_SQL)


def test_a_tick_corrects_its_bar_after_the_others_expired(spark, scratch):
    day = dt.datetime(2025, 3, 3, 10)
    late = day + dt.timedelta(days=12)
    rows = [tick(1, day, day, 10.0), tick(2, day + dt.timedelta(seconds=5), day, 10.5, None), tick(3, day + dt.timedelta(seconds=9), day, None),
            tick(4, day + dt.timedelta(seconds=30), late, 13.0, 20), tick(5, late, late, 7.0), tick(6, day, day, None, None, "B")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in/landed_ticks.parquet")
    for _ in range(2):
        bars = {(r.symbol, r.window_start): r for r in SB.bar_table_job(spark, f"{scratch}/in", "2025-04-01", target=f"{scratch}/out").collect()}
        bar = bars["A", day]
        assert len(bars) == 3 and (bar.tick_count, bar.min_price, bar.max_price, bar.window_end) == (4, 10.0, 13.0, day + dt.timedelta(minutes=1))
        assert bar.avg_price == pytest.approx(33.5 / 3) and bar.avg_volume == pytest.approx(40 / 3)
        assert bar.price_stddev == pytest.approx(statistics.stdev([10.0, 10.5, 13.0]))
        assert bars["A", late].price_stddev is None and bars["B", day].avg_price is None and bars["B", day].avg_volume is None
        raw = spark.read.parquet(TB.table_path(f"{scratch}/out", "stock_raw_data"))
        assert [r.seq for r in raw.collect()] == [5]
    # The first day's bars expire a month later, and stay away when a new batch arrives.
    SB.expire_bars(spark, f"{scratch}/out", "2025-03-04")
    SB.add_batch(spark, spark.createDataFrame([tick(7, late, late + dt.timedelta(days=1), 9.0)], SCHEMA), f"{scratch}/out")
    left = SB.stored_bars(spark, f"{scratch}/out").collect()
    assert [(r.window_start, r.tick_count, r.avg_price) for r in left] == [(late, 2, 8.0)]


def test_merged_moments_keep_small_deviations(spark):
    prices = [1e6 + i / 100 for i in range(7)]
    start = dt.datetime(2025, 3, 3)
    ticks = spark.createDataFrame([("A", start, p, 1, i % 3) for i, p in enumerate(prices)],
                                  "symbol string, event_time timestamp, price double, volume long, batch int")
    bar = MO.merged_bars(MO.bar_moments(ticks, by=("batch",))).first()
    assert bar.price_stddev == pytest.approx(statistics.stdev(prices), rel=1e-6) and bar.tick_count == 7


@pytest.mark.parametrize("part", ["event_date", "event_hour", "batch_id"])
def test_rows_expire_whatever_the_table_is_partitioned_by(spark, scratch, part):
    cut = dt.datetime(2025, 3, 25, 12, 30)
    times = [cut, cut - dt.timedelta(microseconds=1), None, cut - dt.timedelta(days=3), cut + dt.timedelta(days=1), cut - dt.timedelta(hours=2)]
    values = {"event_date": "CAST(to_date(t) AS STRING)", "event_hour": "date_format(t, \"yyyy-MM-dd'T'HH\")", "batch_id": "n % 4"}
    rows = spark.createDataFrame(list(enumerate(times)), "n int, t timestamp").selectExpr("*", f"{values[part]} AS {part}")
    path = f"{scratch}/t.parquet"
    rows.write.partitionBy(part).parquet(path)
    for _ in range(2):
        MT.expire(spark, path, "t", cut)
        assert sorted(r.n for r in spark.read.parquet(path).collect()) == [0, 2, 4]


def test_cleanup_reports_and_removes_nothing_twice(spark, sf001, scratch):
    SB.add_batch(spark, TB.read_table(spark, sf001, "landed_ticks"), scratch)
    first = MT.table_cleanup(spark, scratch, "2025-04-03 12:00:00").collect()
    assert {r.table_name for r in first} == {"stock_raw_data", "stock_analytics"}
    assert sum(r.rows_removed for r in first) > 0 and sum(r.rows_kept for r in first) > 0
    again = MT.table_cleanup(spark, scratch, "2025-04-03 12:00:00").collect()
    assert all(r.rows_removed == 0 for r in again)
    assert {(r.table_name, r.date, r.rows_kept) for r in again} == {(r.table_name, r.date, r.rows_kept) for r in first if r.rows_kept}
