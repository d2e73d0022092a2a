"""Maintenance jobs: results against SQL, rerun laws and hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketpulse.operators import upserts as U
from marketpulse.plans import maintenance as M
from tests.oracle import compare, duck


def test_retention_matches_sql_and_is_idempotent(spark, sf001, scratch):
    once = M.retention(spark, sf001, days=7, target=scratch)
    compare(once, duck(sf001), M.RETENTION_SQL)
    n = once.count()
    twice = M.retention(spark, sf001, days=7, target=scratch)
    assert twice.count() == n
    # Whole expired days are gone as partitions, not only as rows.
    parts = os.listdir(f"{scratch}/stock_raw_data.parquet")
    assert "event_date=2025-03-03" not in parts and "event_date=2025-03-31" in parts


def test_retention_boundary_rows(spark, scratch):
    cut = dt.datetime(2025, 3, 25, 12, 0)
    rows = [(1, "A", cut, 1.0), (2, "A", cut - dt.timedelta(microseconds=1), 1.0),
            (3, "A", None, 1.0), (4, "A", cut - dt.timedelta(days=3), 1.0)]
    df = spark.createDataFrame(rows, "seq bigint, symbol string, event_time timestamp, price double")
    path = f"{scratch}/t.parquet"
    M.store_partitioned(df, path, "event_date", "event_time")
    M.expire(spark, path, "event_time", cut, "event_date")
    assert sorted(r.seq for r in spark.read.parquet(path).collect()) == [1, 3]


def test_upsert_anomalies_matches_sql_and_replays(spark, scratch):
    # The smaller folders have no bar with a range above 0.5 percent.
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    out = M.upsert_anomalies(spark, sf01, target=scratch)
    compare(out, duck(sf01), M.UPSERT_ANOMALIES_SQL)
    first = sorted(out.collect())
    again = M.upsert_anomalies(spark, sf01, target=scratch)
    assert sorted(again.collect()) == first


def test_partial_upsert_keeps_other_columns(spark):
    ws = dt.datetime(2025, 3, 3, 9, 30)
    stored = spark.createDataFrame([(ws, ws + dt.timedelta(minutes=1), "A", 2.5, 25.0, "Price spike")],
                                   "window_start timestamp, window_end timestamp, symbol string, "
                                   "price_z_score double, anomaly_score double, anomaly_type string")
    upd = spark.createDataFrame([(ws, "A", 7.0, "Volume spike"), (ws, "B", None, None)],
                                "window_start timestamp, symbol string, anomaly_score double, "
                                "anomaly_type string")
    out = {r.symbol: r for r in U.merge_score_type(stored, upd).collect()}
    assert out["A"].price_z_score == 2.5 and out["A"].anomaly_score == 7.0
    assert out["A"].anomaly_type == "Volume spike"
    assert out["B"].price_z_score is None and out["B"].window_end == ws + dt.timedelta(minutes=1)


def test_daily_rollup_merge_matches_sql_and_reruns(spark, sf001, scratch):
    out = M.daily_rollup_merge(spark, sf001, target=scratch)
    compare(out, duck(sf001), M.DAILY_ROLLUP_MERGE_SQL)
    first = sorted(out.collect())
    again = M.daily_rollup_merge(spark, sf001, target=scratch)
    assert sorted(again.collect()) == first


def test_backup_export_replaces_snapshot(spark, sf001, scratch):
    out = M.backup_export(spark, sf001, target=scratch)
    compare(out, duck(sf001), M.BACKUP_EXPORT_SQL)
    n = out.count()
    again = M.backup_export(spark, sf001, target=scratch)
    assert again.count() == n


def test_extract_export_counts_and_files(spark, sf001, scratch):
    out = M.extract_export(spark, sf001, out_dir=scratch)
    compare(out, duck(sf001), M.EXTRACT_EXPORT_SQL)
    names = sorted(os.listdir(scratch))
    assert len(names) == out.count()
    assert all(n.rsplit("_", 2)[0] in {"analytics", "anomalies", "summary"} for n in names)


def test_export_skips_empty_datasets(spark, scratch):
    from marketpulse.sources.writers import export_csv
    full = spark.createDataFrame([(1, 'a "quoted", text')], "id int, note string")
    empty = full.where(F.col("id") < 0)
    written = export_csv({"empty": empty, "full": full}, scratch, dt.datetime(2025, 4, 1, 9, 5, 7))
    assert [(n, c) for n, _, c in written] == [("full", 1)]
    assert written[0][1].endswith("full_20250401_090507")
    back = spark.read.option("header", True).option("escape", '"').csv(written[0][1]).collect()
    assert back[0].note == 'a "quoted", text'


def test_create_tables_leaves_existing(spark, sf001, scratch):
    first = {r.table_name: r.created for r in M.create_tables(spark, sf001, target=scratch).collect()}
    assert all(first.values()) and "stock_raw_data" in first
    second = {r.table_name: r.created for r in M.create_tables(spark, sf001, target=scratch).collect()}
    assert not any(second.values())


def test_batch_tick_upsert_is_last_write_wins_and_idempotent(spark, sf001, scratch):
    out = M.upsert_ticks(spark, sf001, target=scratch)
    first = out.count()
    stored = spark.read.parquet(f"{sf001}/landed_ticks.parquet")
    assert first >= stored.select("symbol", "event_time").distinct().count()
    keys = out.groupBy("symbol", "event_time").count().where("count > 1").count()
    assert keys == 0
    again = M.upsert_ticks(spark, sf001, target=scratch)
    assert again.count() == first
