"""Reports on hand-worked rows, and against SQL over the table folders."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest

from marketpulse.operators import market as M
from marketpulse.plans import reports
from marketpulse.sources import tables as TB
from tests.oracle import compare, duck

TICKS = "seq long, symbol string, event_time timestamp, price double, volume long, bid double, ask double, landed_at timestamp"


def at(hour, minute=0, day=3):
    return dt.datetime(2025, 3, day, hour, minute)


@pytest.mark.parametrize("name", ["price_trends", "liquidity_report", "anomaly_outcomes", "feed_health", "rollup_repair"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(getattr(reports, name)(spark, base), duck(base), getattr(reports, f"{name.upper()}_SQL"), min_rows=0)


def test_trends_wait_for_enough_days_and_forget_old_highs(spark):
    start = dt.date(2024, 1, 1)
    closes = [500.0] + [100.0 + i % 7 for i in range(60)]
    days = [start] + [start + dt.timedelta(days=364 + i) for i in range(60)]
    rows = M.price_trends(spark.createDataFrame([("A", d, c) for d, c in zip(days, closes)], "symbol string, date date, close_price double")).collect()
    rows = sorted(rows, key=lambda r: r.date)
    assert [r.average_20 is None for r in rows] == [i < 19 for i in range(61)] and [r.average_50 is None for r in rows] == [i < 49 for i in range(61)]
    assert [r.volatility_20 is None for r in rows] == [i < 20 for i in range(61)]
    changes = [b / a - 1 for a, b in zip(closes, closes[1:])]
    assert rows[30].volatility_20 == pytest.approx(statistics.stdev(changes[10:30])) and rows[30].average_20 == pytest.approx(sum(closes[11:31]) / 20)
    assert rows[1].high_52w == 100.0 and rows[0].below_high_pct == 0.0  # the old high lies exactly 364 days back


def test_a_quote_stands_until_the_next_one_of_its_day(spark):
    rows = [(1, "A", at(9, 59), 10.0, 2, 99.0, 101.0), (2, "A", at(10, 0), 20.0, None, None, 101.0), (3, "A", at(12, 59), None, 5, 100.0, 100.0),
            (4, "A", at(13, 59), 40.0, 6, 101.0, 99.0), (5, "A", at(14, 59), None, None, 99.0, 101.0), (6, "A", at(9, day=4), None, None, 1.0, 2.0)]
    got = {r.date.day: r for r in M.liquidity(spark.createDataFrame([(*r, None) for r in rows], TICKS)).collect()}
    # A spread of 2 % for three hours, then none for two; the last quote of the day stands for no time.
    assert got[3].spread_pct == pytest.approx(2.0 * 3 / 5) and got[3].crossed_quotes == 1
    assert got[3].vwap == pytest.approx((10 * 2 + 40 * 6) / 8) and got[3].volume == 13
    assert (got[4].spread_pct, got[4].vwap, got[4].volume) == (None, None, 0)


def test_repair_changes_only_days_with_late_ticks(spark, scratch):
    day = dt.date(2025, 3, 3)
    ticks = [(1, "A", at(10), 10.0, 1, None, None, at(10)), (2, "A", at(11), 11.0, 1, None, None, at(9, day=4)),  # landed a day late
             (3, "B", at(10), 5.0, 1, None, None, at(10)), (4, "C", at(10), 7.0, 2, None, None, at(2, day=5))]
    made_up = b'{"symbol": " b", "timestamp": "2025-03-04T10:00:00", "price": 6.0, "volume": 3, "bid": null, "ask": null}'
    spark.createDataFrame(ticks, TICKS).write.parquet(f"{scratch}/in/landed_ticks.parquet")
    spark.createDataFrame([(1, 0, at(10, day=4), made_up), (1, 0, at(10, day=4), made_up)], TB.TICK_MESSAGES).write.parquet(f"{scratch}/in/tick_messages.parquet")
    history = spark.createDataFrame([(s, "daily", day, 1.0, 1.0, 1.0, 1.0, 1, at(1)) for s in "AB"],
                                    "symbol string, interval string, bar_date date, open double, high double, low double, close double, volume long, fetched_at timestamp")
    history.write.parquet(f"{scratch}/in/vendor_history.parquet")
    got = {r.symbol: r for r in reports.rollup_repair(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert {s: (r.open_price, r.close_price, r.volume, r.old_close_price, r.old_volume) for s, r in got.items()} == {
        "A": (10.0, 11.0, 2, 10.0, 1), "C": (7.0, 7.0, 2, None, None)}
    stored = spark.read.schema(TB.SUMMARY).parquet(TB.table_path(f"{scratch}/out", "daily_summary")).collect()
    assert {r.symbol: r.close_price for r in stored} == {"A": 11.0, "B": 1.0, "C": 7.0}
