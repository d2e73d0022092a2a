"""The daily job over several days with new ticks on each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.plans import jobs
from marketpulse.plans import maintenance as MT
from marketpulse.plans import stored_bars as SB
from marketpulse.plans.bars import minute_bars
from marketpulse.sources import tables as TB
from tests.oracle import rows


def test_each_day_takes_up_its_new_ticks(spark, sf001, scratch):
    """The second run has the ticks of one more day, and late ones of earlier days."""
    landed, history = (TB.read_table(spark, sf001, t) for t in ("landed_ticks", "vendor_history"))
    for folder, ticks in (("first", landed.where("event_time < '2025-03-26' AND seq % 50 > 0")), ("second", landed.where("event_time < '2025-03-27'"))):
        ticks.write.parquet(f"{scratch}/{folder}/landed_ticks.parquet")
        history.write.parquet(f"{scratch}/{folder}/vendor_history.parquet")
    jobs.daily_job(spark, f"{scratch}/first", "2025-03-26", f"{scratch}/out", train_models=False)
    counts = jobs.daily_job(spark, f"{scratch}/second", "2025-03-27", f"{scratch}/out", train_models=False)
    assert {r.table: r.rows for r in counts.collect()}["stock_raw_data"] == landed.where(
        "event_time >= '2025-03-20' AND event_time < '2025-03-27'").count()

    day = dt.date(2025, 3, 26)
    summary = spark.read.schema(TB.SUMMARY).parquet(TB.table_path(f"{scratch}/out", "daily_summary")).where(F.col("date") == day)
    merged = MT.daily_rollup_merge(spark, f"{scratch}/second", "2025-03-27", f"{scratch}/merge").where(F.col("date") == day)
    rolled = {r.symbol for r in landed.where("event_time >= '2025-03-26' AND event_time < '2025-03-27' AND price IS NOT NULL").collect()}
    of_ticks = [{r.symbol: r.asDict() for r in s.collect() if r.symbol in rolled} for s in (summary, merged)]
    assert len(of_ticks[0]) == len(rolled) > 10 and of_ticks[0] == of_ticks[1]

    bars = minute_bars(spark, f"{scratch}/second").where("window_start >= '2025-02-25'")
    assert sorted(rows(SB.stored_bars(spark, f"{scratch}/out").collect()), key=str) == sorted(rows(bars.collect()), key=str)


def test_models_train_on_bars_whose_ticks_expired(spark, sf0001, scratch):
    counts = {r.table: r.rows for r in jobs.daily_job(spark, sf0001, target=scratch).collect()}
    assert counts["stock_analytics"] > counts["stock_raw_data"] > 0 and counts["stock_predictions"] > 0
    forest = spark.read.parquet(f"{scratch}/models/forest/thresholds")
    trained = forest.agg(F.sum("n")).first()[0]
    bars = SB.stored_bars(spark, scratch).count()
    assert trained == bars
    yesterday = SB.stored_bars(spark, scratch).where("window_start >= '2025-03-27'")
    assert counts["stock_predictions"] == yesterday.where("avg_price IS NOT NULL AND avg_volume IS NOT NULL").count()
