"""Bar queries against their SQL statements, and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpulse.operators import bars as B
from marketpulse.plans import bars as P
from tests.oracle import compare, duck


@pytest.mark.parametrize("name", ["window_stats", "sliding_price_change", "daily_ohlcv",
                                  "period_ohlcv"])
def test_bar_queries_match_sql(spark, sf001, name):
    sql = getattr(P, f"{name.upper()}_SQL")
    compare(getattr(P, name)(spark, sf001), duck(sf001), sql)


def test_zscore_matches_sql_on_odd_rows(spark, odd):
    compare(P.zscore_anomalies(spark, odd, size="1 minute"), duck(odd), P.ZSCORE_ANOMALIES_SQL,
            min_rows=0)


def _ticks(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, event_time timestamp, price double, volume bigint")


def t(s):
    return dt.datetime.fromisoformat("2025-03-03T" + s)


def test_window_edge_gives_two_bars(spark):
    df = _ticks(spark, [("A", t("09:30:59.999999"), 1.0, 1), ("A", t("09:31:00"), 2.0, 1)])
    out = B.window_stats(df).orderBy("window_start").collect()
    assert [r.tick_count for r in out] == [1, 1]
    assert out[0].price_stddev is None


def test_sliding_windows_order_by_event_time_not_arrival(spark):
    # 102.5 at 09:32:10 listed before 100 at 09:30:10.
    df = _ticks(spark, [("A", t("09:32:10"), 102.5, 1), ("A", t("09:30:10"), 100.0, 1)])
    out = {r.window_start.strftime("%H:%M"): r.price_change_pct
           for r in B.sliding_price_change(df).collect()}
    assert len(out) == 7
    assert out["09:28"] == out["09:29"] == out["09:30"] == 2.5
    assert all(out[k] == 0.0 for k in ("09:26", "09:27", "09:31", "09:32"))


def test_daily_ohlcv_hand_case_and_null_prices(spark):
    df = _ticks(spark, [("A", t("09:00"), None, 5), ("A", t("10:00"), 100.0, 10),
                        ("A", t("11:00"), 105.0, 20), ("A", t("12:00"), 98.0, 30),
                        ("A", t("13:00"), 102.0, 40), ("A", t("14:00"), None, None),
                        ("B", t("10:00"), None, 7)])
    (r,) = B.daily_ohlcv(df).collect()
    assert (r.open_price, r.high_price, r.low_price, r.close_price) == (100, 105, 98, 102)
    assert r.volume == 105 and r.price_change_pct == pytest.approx(2.0)


def test_period_bars_start_monday_and_first_of_month(spark):
    rows = [(dt.date(2025, 3, d), "A", 10.0 + d, 20.0, 5.0, 11.0 + d, 100, None)
            for d in (3, 4, 5, 6, 7, 10)]
    daily = spark.createDataFrame(rows, "date date, symbol string, open_price double, "
                                        "high_price double, low_price double, close_price double, "
                                        "volume bigint, price_change_pct double")
    out = {(r.unit, r.date): r for r in B.period_ohlcv(daily).collect()}
    w = out[("week", dt.date(2025, 3, 3))]
    assert (w.open_price, w.close_price, w.volume) == (13.0, 18.0, 500)
    m = out[("month", dt.date(2025, 3, 1))]
    assert (m.open_price, m.close_price, m.volume) == (13.0, 21.0, 600)
    assert ("week", dt.date(2025, 3, 10)) in out


def test_hourly_means_count_each_bar_once(spark):
    rows = [("A", t("09:30:%02d" % i), 100.0, 10) for i in range(9)] + [("A", t("09:45:00"), 110.0, 10)]
    bars = B.window_stats(_ticks(spark, rows))
    (r,) = B.hourly_means(bars).collect()
    assert r.price == pytest.approx(105.0) and r.timestamp == t("09:00")


def test_zscore_smallest_window_and_no_spread(spark):
    from marketpulse.operators import anomalies as A
    four = [("A", t("09:30:%02d" % i), 100.0, 1) for i in range(4)] + [("A", t("09:30:30"), 110.0, 1)]
    five = [("B", t("09:30:%02d" % i), 100.0, 1) for i in range(5)] + [("B", t("09:30:30"), 110.0, 1)]
    flat = [("C", t("09:30:%02d" % i), 50.0, 1) for i in range(5)] + [("D", t("09:30:00"), 7.0, 1)]
    out = A.zscore_anomalies(_ticks(spark, four + five + flat)).collect()
    assert [(r.symbol, round(r.price_z_score, 6)) for r in out] == [("B", 2.041241)]
    assert out[0].anomaly_type == "Price spike"
