"""Dashboard and extract queries against their SQL statements."""

from __future__ import annotations

import pytest

from marketpulse.plans import serving as S
from tests.oracle import compare, duck

ORDERED = ["series_1d", "series_1w", "series_1m", "training_history", "recent_bars",
           "market_overview", "extract_analytics", "extract_summary"]
UNORDERED = ["regression_history", "report_labels", "volume_comparison"]
# Empty at sf0.01 with one-minute windows; checked on sf0.1-like odd rows below.
ANOMALY = ["top_anomalies_symbol", "top_anomalies_market", "extract_anomalies"]


@pytest.mark.parametrize("name", ORDERED + UNORDERED)
def test_serving_matches_sql(spark, sf001, name):
    sql = getattr(S, f"{name.upper()}_SQL")
    compare(getattr(S, name)(spark, sf001), duck(sf001), sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", ANOMALY)
@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_anomaly_extracts_match_sql(spark, request, name, base):
    d = request.getfixturevalue(base)
    sql = getattr(S, f"{name.upper()}_SQL")
    compare(getattr(S, name)(spark, d), duck(d), sql, ordered=True, min_rows=0)


def test_anomaly_extracts_with_wide_window(spark, sf001):
    from marketpulse.operators import anomalies as A
    from marketpulse.plans.bars import ticks
    t = ticks(spark, sf001, ["symbol", "event_time", "price"])
    stored = A.per_window(A.zscore_anomalies(t, "1 day"))
    top = A.top_anomalies(stored, "2025-03-01", k=10).collect()
    assert len(top) == 10
    scores = [r.anomaly_score for r in top]
    assert scores == sorted(scores, reverse=True)


def _plan(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_bound_and_symbol_reach_the_parquet_scan(spark, sf001):
    plan = _plan(S.series_1d(spark, sf001, symbol="VE"))
    assert "GreaterThanOrEqual(event_time,2025-03-31 00:00:00" in plan
    assert "EqualTo(symbol,VE)" in plan
    assert "ReadSchema: struct<symbol:string,event_time:timestamp,price:double,volume:bigint>" in plan


def test_ordered_limit_is_a_top_k_not_a_full_sort(spark, sf001):
    plan = _plan(S.top_anomalies_market(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_two_place_labels_round_half_away_on_the_decimal_value(spark):
    from pyspark.sql import functions as F

    from marketpulse.functions.numbers import fixed_text
    df = spark.createDataFrame([(12.3,), (24.605,), (1.005,), (1234567.891,), (-2.345,), (None,)],
                               "x double")
    out = [r[0] for r in df.select(fixed_text(F.col("x"))).collect()]
    assert out == ["12.30", "24.61", "1.01", "1234567.89", "-2.35", None]


def test_overview_keeps_only_symbols_on_the_latest_date(spark, scratch):
    import datetime as dt
    fetched = dt.datetime(2025, 1, 3)
    rows = [("A", "daily", dt.date(2025, 1, 1), 10.0, 11.0, 9.0, 10.5, 100, fetched),
            ("A", "daily", dt.date(2025, 1, 2), 10.0, 11.0, 9.0, 9.0, 100, fetched),
            ("B", "daily", dt.date(2025, 1, 1), 20.0, 21.0, 19.0, 20.0, 100, fetched)]
    spark.createDataFrame(rows, "symbol string, interval string, bar_date date, open double, "
                                "high double, low double, close double, volume bigint, "
                                "fetched_at timestamp").write.parquet(f"{scratch}/vendor_history.parquet")
    out = S.market_overview(spark, scratch).collect()
    assert [(r.symbol, r.price, r.price_change_pct) for r in out] == [("A", 9.0, -10.0)]


def test_anomaly_labels(spark):
    rows = spark.sql("SELECT 'AB' AS symbol, 'Price spike' AS anomaly_type, 23.25D AS anomaly_score, "
                     "timestamp '2025-03-03 15:04:59' AS timestamp")
    assert [tuple(r) for r in S.anomaly_labels(rows).collect()] == [("AB", "Price spike", "23.3", "2025-03-03 15:04")]
