"""Jobs that maintain the same stored table keep each other's rows, also when it starts empty."""

from __future__ import annotations

from marketpulse.plans import jobs, maintenance
from marketpulse.sources import tables


def test_retention_expires_upserted_ticks(spark, sf001, scratch):
    maintenance.upsert_ticks(spark, sf001, target=scratch)
    kept = maintenance.retention(spark, sf001, target=scratch)
    assert kept.count() > 0 and kept.filter("event_time < timestamp '2025-03-25 00:00:00'").count() == 0
    merged = maintenance.upsert_ticks(spark, sf001, target=scratch)
    assert merged.groupBy("symbol", "event_time").count().filter("count > 1").count() == 0


def test_daily_job_twice_equals_once(spark, sf001, scratch):
    runs = [sorted(map(tuple, jobs.daily_job(spark, sf001, target=scratch, train_models=False).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and all(rows > 0 for _, _, rows in runs[0])
    ticks = maintenance.read_stored(spark, tables.table_path(scratch, "stock_raw_data"), "event_date", tables.LANDED_TICKS)
    assert ticks.filter("event_time < timestamp '2025-03-21 00:00:00'").count() == 0
