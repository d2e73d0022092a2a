"""Jobs that fit and apply models, on made-up ticks whose odd bars are known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marketpulse.plans import jobs
from marketpulse.plans import models as MD
from marketpulse.sources import tables as TB

SCHEMA = "seq long, symbol string, event_time timestamp, price double, volume long, bid double, ask double, landed_at timestamp"
FIRST = dt.datetime(2025, 3, 24, 10)
SPIKE = FIRST + dt.timedelta(days=3, minutes=20)


def write_ticks(spark, folder, days, symbol="A"):
    """Forty minute bars a day with two ticks each, at most 0.3 apart; one bar of the fourth day spans 30, with a high volume."""
    rows, rng = [], random.Random(5)
    for day in range(days):
        for minute in range(40):
            at = FIRST + dt.timedelta(days=day, minutes=minute)
            apart, volume = (30.0, 900) if at == SPIKE else (0.3 * rng.random(), rng.randint(100, 130))
            for i, price in enumerate((100.0, 100.0 + apart)):
                when = at + dt.timedelta(seconds=20 * i)
                rows.append((len(rows), symbol, when, price, volume, None, None, when))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/landed_ticks.parquet")


def test_backfill_scores_each_day_by_the_days_before_it(spark, scratch):
    write_ticks(spark, f"{scratch}/all", 5)
    write_ticks(spark, f"{scratch}/early", 4)
    got = {r.window_start: r for r in jobs.anomaly_backfill(spark, f"{scratch}/all", "2025-03-24", "2025-03-28", target=f"{scratch}/out").collect()}
    assert {w.date().day for w in got} == {25, 26, 27, 28} and len(got) == 160  # nothing lies before the first day
    spike = got[SPIKE]
    assert spike.is_anomaly and spike.anomaly_type == "Price volatility" and spike.price_range_pct == pytest.approx(3000 / 115)
    assert spike.anomaly_score == max(r.anomaly_score for r in got.values() if r.window_start.date() == SPIKE.date())
    for r in got.values():
        assert r.is_anomaly == (r.anomaly_score > 0) and (r.anomaly_type is not None) == r.is_anomaly
    # A later day changes nothing.
    early = jobs.anomaly_backfill(spark, f"{scratch}/early", "2025-03-24", "2025-03-28", target=f"{scratch}/early_out").collect()
    assert len(early) == 120 and all(got[r.window_start] == r for r in early)
    stored = spark.read.parquet(TB.table_path(f"{scratch}/out", "stock_anomalies"))
    assert {(r.window_start, r.anomaly_score) for r in stored.collect()} == {(r.window_start, r.anomaly_score) for r in got.values() if r.is_anomaly}
    # The forests of the last day are kept, under the plain symbol.
    model = MD.ForestModel.load(spark, f"{scratch}/out/models/forest")
    assert [(r.symbol, r.n) for r in model.thresholds.collect()] == [("A", 160)] and model.trees.count() == 100


def test_anomaly_job_flags_the_spike_and_counts_it(spark, scratch):
    write_ticks(spark, scratch, 4)
    as_of = SPIKE + dt.timedelta(minutes=2)
    (row,) = jobs.anomaly_model_job(spark, scratch, as_of, lookback="3 minutes", target=f"{scratch}/out").collect()
    assert row.symbol == "A" and row.flagged >= 1
    stored = {r.window_start: r for r in spark.read.parquet(TB.table_path(f"{scratch}/out", "stock_anomalies")).collect()}
    assert len(stored) == row.flagged and stored[SPIKE].anomaly_type == "Price volatility"
    (counts,) = MD.anomaly_counts(spark, scratch, as_of).collect()
    assert counts.rows == 160 and 1 <= counts.anomalies <= 8  # at most the 5 % above the threshold


def test_price_job_predicts_prices_inside_the_range_of_its_labels(spark, scratch):
    write_ticks(spark, scratch, 2)
    as_of = FIRST + dt.timedelta(days=1, minutes=40)
    rows = jobs.price_model_job(spark, scratch, as_of, lookback="10 minutes", target=f"{scratch}/out").collect()
    assert len(rows) == 10 and all(100.0 <= r.predicted_price <= 100.3 for r in rows)
    stored = spark.read.parquet(f"{scratch}/out/stock_predictions")
    assert stored.where(F.col("symbol") == "A").count() == 10
