"""Maintenance of the stored tables: merges, retention, snapshots, extracts.

Stored market tables are Parquet partitioned by a UTC date column. Every job
here changes only the partitions it has to:

* retention empties whole expired partitions and rewrites only those that
  straddle the cut-off;
* merges (daily roll-up, anomaly scores) rewrite the dates their updates
  touch, with dynamic partition overwrite.

Each job function takes the folder of input tables and a ``target`` folder for
the stored tables it maintains (by default a new folder below the session's
checkpoint root), and returns the maintained table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timing
from ..operators import anomalies as A
from ..operators import bars as B
from ..operators import decode as D
from ..operators import features as FE
from ..operators import upserts as U
from ..session import use_utc, work_dir
from ..sources import tables as TB
from ..sources import writers as W
from ..streaming import landing as L
from .bars import daily_summary, minute_bars, ticks
from .serving import AS_OF, bars_since

HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def store_partitioned(rows: DataFrame, path: str, part_col: str, source_col: str) -> None:
    """Write ``rows`` as a table partitioned by the UTC date of ``source_col``."""
    W.balanced(rows.withColumn(part_col, F.to_date(source_col)), part_col).write \
        .mode("overwrite").partitionBy(part_col).parquet(path)


def read_stored(spark: SparkSession, path: str, part_col: str, schema=None, since=None) -> DataFrame:
    """A date-partitioned stored table without its partition column.

    With ``schema`` (the table's declared columns) an empty table reads as
    empty instead of failing schema inference. With ``since``, only the
    partitions from that date on are read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(part_col, T.DateType())]))
    rows = reader.parquet(path)
    if since is not None:
        rows = rows.where(F.col(part_col) >= F.lit(timing.as_instant(since).date()))
    return rows.drop(part_col)


def _expired(spark: SparkSession, path: str, time_col: str, cut: dt.datetime, part_col: str) -> tuple[list[str], list[str]]:
    """Partitions that hold only rows before ``cut``, and those that also hold later ones.

    The name of a date or hour partition says which times it holds. In others,
    such as the batches of a stream, the times of their rows are looked up.
    """
    values = [v for v in W.partition_values(spark, path, part_col) if v != HIVE_NULL]
    length = {"date": dt.timedelta(days=1), "hour": dt.timedelta(hours=1)}.get(part_col.rsplit("_", 1)[-1])
    if length:
        spans = [(v, timing.as_instant(v), timing.as_instant(v) + length) for v in values]
        return [v for v, _, end in spans if end <= cut], [v for v, start, end in spans if start < cut < end]
    t = F.col(time_col)
    old = t < F.lit(cut)
    parts = spark.read.schema(W.text_partition_schema(spark, path, part_col)).parquet(path).groupBy(part_col).agg(
        F.coalesce(F.bool_and(F.coalesce(old, F.lit(False))), F.lit(False)).alias("whole"), F.bool_or(old).alias("some"))
    found = parts.where("some").collect()
    return [r[0] for r in found if r["whole"]], [r[0] for r in found if not r["whole"]]


def expire(spark: SparkSession, path: str, time_col: str, cutoff, part_col: str | None = None) -> int:
    """Remove rows with ``time_col < cutoff`` from the partitioned table at ``path``.

    The table may be partitioned by date, by hour or by stream batch
    (``part_col``, found out if not given). Partitions with expired rows only are
    dropped whole; those that hold kept rows too are rewritten; all others and
    the partition of NULL times are not touched. Returns the number of
    partitions dropped.
    """
    cut = timing.as_instant(cutoff)
    part_col = part_col or W.partition_column(spark, path)
    if part_col is None:
        return 0
    whole, partly = _expired(spark, path, time_col, cut, part_col)
    for value in partly:
        rows = spark.read.schema(W.text_partition_schema(spark, path, part_col)).parquet(path).where(F.col(part_col) == value)
        kept = U.retain(rows, time_col, cut)
        if kept.isEmpty():
            whole.append(value)
        else:
            W.rewrite_partitions(spark, kept, path, part_col)
    return W.drop_partitions(spark, path, part_col, whole)


#: The market tables with the time that their rows expire by, and the days that they are kept.
KEPT_DAYS = {
    "stock_raw_data": ("event_time", 7),
    "stock_analytics": ("window_start", 30),
    "stock_anomalies": ("window_start", 30),
    "stock_predictions": ("event_time", 7),
}


def table_cleanup(spark: SparkSession, target: str, as_of, locations: dict[str, str] | None = None) -> DataFrame:
    """Expire the old rows of all market tables below ``target`` as of ``as_of``.

    ``locations`` names tables that lie elsewhere, such as those a stream
    writes. Missing tables are skipped. Returns, for each table and date that held
    rows before, how many rows were removed and how many are left, both counted
    in the stored table. Running it again removes nothing.
    """
    use_utc(spark)

    def rows_by_date(path: str, time_col: str) -> dict:
        counts = spark.read.parquet(path).where(F.col(time_col).isNotNull()).groupBy(F.to_date(time_col).alias("date")).count()
        return {r["date"]: r["count"] for r in counts.collect()}

    report = []
    for name, (time_col, days) in KEPT_DAYS.items():
        path = (locations or {}).get(name, TB.table_path(target, name))
        if not TB.path_exists(spark, path) or W.partition_column(spark, path) is None:
            continue
        before = rows_by_date(path, time_col)
        expire(spark, path, time_col, timing.since(as_of, f"{days} days"))
        after = rows_by_date(path, time_col)
        report += [(name, date, rows - after.get(date, 0), after.get(date, 0)) for date, rows in before.items()]
    return spark.createDataFrame(report, "table_name string, date date, rows_removed bigint, rows_kept bigint")


def retention(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 7,
              target: str | None = None) -> DataFrame:
    """Stored raw ticks after expiring rows older than ``days`` before ``as_of``.

    The raw tick table is kept partitioned by event date at ``target``; rows
    with a NULL time survive. Running it twice equals running it once.
    """
    use_utc(spark)
    target = target or work_dir(spark, "retention")
    path = TB.table_path(target, "stock_raw_data")
    if not TB.path_exists(spark, path):
        L.load_raw_store(TB.read_table(spark, base_dir, "landed_ticks"), path, "event_date")
    expire(spark, path, "event_time", timing.since(as_of, f"{days} days"), "event_date")
    return read_stored(spark, path, "event_date", TB.LANDED_TICKS)


def _touched_dates(rows: DataFrame, col: str) -> list:
    return [r[0] for r in rows.select(col).distinct().collect()]


def upsert_anomalies(spark: SparkSession, base_dir: str, target: str | None = None,
                     min_range_pct: float = 0.5) -> DataFrame:
    """Merge intraday scores into the stored anomaly table in place.

    The stored table holds one z-score anomaly per (symbol, minute window).
    The updates are the bars whose intraday range exceeds ``min_range_pct``
    percent of their mean price, scored by that range and labelled by kind.
    Only the window dates the updates touch are rewritten.
    """
    use_utc(spark)
    target = target or work_dir(spark, "anomalies")
    path = TB.table_path(target, "stock_anomalies")
    if not TB.path_exists(spark, path):
        stored = A.per_window(A.zscore_anomalies(ticks(spark, base_dir, ["symbol", "event_time", "price"])))
        store_partitioned(stored, path, "window_date", "window_start")
    feats = FE.label_intraday(FE.intraday_features(minute_bars(spark, base_dir)))
    updates = (feats.where(F.col("price_range_pct") > F.lit(min_range_pct))
                    .select("window_start", "symbol", F.col("price_range_pct").alias("anomaly_score"),
                            "anomaly_type"))
    apply_anomaly_updates(spark, path, updates)
    return read_stored(spark, path, "window_date", TB.ANOMALIES)


def apply_anomaly_updates(spark: SparkSession, path: str, updates: DataFrame, window: str = "1 minute") -> None:
    """Merge ``updates`` (window_start, symbol, anomaly_score, anomaly_type)
    into the stored anomaly table at ``path``, rewriting touched dates only.
    New rows get windows of the length ``window``."""
    updates = updates.withColumn("window_date", F.to_date("window_start"))
    dates = _touched_dates(updates, "window_date")
    if not dates:
        return
    full = T.StructType(list(TB.ANOMALIES.fields) + [T.StructField("window_date", T.DateType())])
    stored = (spark.read.schema(full).parquet(path)
                   .where(F.col("window_date").isin(dates)).drop("window_date"))
    merged = U.merge_score_type(stored, updates.drop("window_date"), window)
    W.rewrite_partitions(spark, merged.withColumn("window_date", F.to_date("window_start")),
                         path, "window_date")


def daily_rollup(ticks_df: DataFrame, day: dt.date) -> DataFrame:
    """OHLCV bars of ``day`` from priced raw ticks."""
    start = timing.as_instant(day)
    t = ticks_df.where((F.col("event_time") >= F.lit(start))
                       & (F.col("event_time") < F.lit(start + dt.timedelta(days=1)))
                       & F.col("price").isNotNull())
    return B.daily_ohlcv(t)


def daily_rollup_merge(spark: SparkSession, base_dir: str, as_of="2025-03-28 00:00:00",
                       target: str | None = None) -> DataFrame:
    """Roll yesterday's raw ticks up to daily bars and merge them into the daily summary.

    The stored summary (built from the latest download of each day when it
    does not exist yet) is partitioned by date; only yesterday's partition
    is rewritten. Rerunning gives the same table.
    """
    use_utc(spark)
    target = target or work_dir(spark, "summary")
    path = TB.table_path(target, "daily_summary")
    if not TB.path_exists(spark, path):
        W.balanced(daily_summary(spark, base_dir), "date").write.mode("overwrite") \
            .partitionBy("date").parquet(path)
    yesterday = timing.days_before(as_of, 1)
    rollup = daily_rollup(ticks(spark, base_dir), yesterday)
    merge_daily(spark, path, rollup, yesterday)
    return spark.read.schema(TB.SUMMARY).parquet(path).select(*B.OHLCV_COLUMNS)


def merge_daily(spark: SparkSession, path: str, rollup: DataFrame, day: dt.date) -> None:
    """Replace the stored summary rows of ``day`` that ``rollup`` has, keep the others."""
    stored = spark.read.schema(TB.SUMMARY).parquet(path).where(F.col("date") == F.lit(day)).select(*B.OHLCV_COLUMNS)
    merged = U.merge_replacing(stored, rollup.select(*B.OHLCV_COLUMNS), ["symbol", "date"])
    if merged.isEmpty():
        return
    W.rewrite_partitions(spark, merged.select(*B.OHLCV_COLUMNS[1:], "date"), path, "date")


def backup_export(spark: SparkSession, base_dir: str, target: str | None = None,
                  snapshot_date="2025-04-01") -> DataFrame:
    """A dated snapshot of the raw tick table, partitioned by event date; read back."""
    use_utc(spark)
    target = target or work_dir(spark, "backup")
    day = dt.date.fromisoformat(str(snapshot_date)[:10])
    path = W.snapshot(TB.read_table(spark, base_dir, "landed_ticks"), target, day)
    back = spark.read.option("basePath", target).parquet(path)
    return back.select(*TB.LANDED_TICKS.fieldNames(), F.col("event_date").cast("date"),
                       F.col("snapshot_date").cast("date"))


def create_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Create the declared market and user tables below ``target`` if missing."""
    return TB.create_tables(spark, target or work_dir(spark, "tables"))


def extract_datasets(spark: SparkSession, base_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """The three dashboard extracts: last day's bars, last day's anomalies,
    last 30 days of the daily summary."""
    start = timing.since(as_of, "1 day")
    first = timing.window_ceil(start, "1 minute")
    recent = ticks(spark, base_dir, ["symbol", "event_time", "price"]).where(
        F.col("event_time") >= F.lit(first))
    return {
        "analytics": bars_since(spark, base_dir, start),
        "anomalies": A.zscore_anomalies(recent),
        "summary": daily_summary(spark, base_dir).where(
            F.col("date") >= F.lit(timing.days_before(as_of, 30))),
    }


def extract_export(spark: SparkSession, base_dir: str, as_of=AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Write the non-empty extracts as CSV; one row (dataset, row_count) per written one."""
    use_utc(spark)
    written = W.export_csv(extract_datasets(spark, base_dir, as_of), out_dir or work_dir(spark, "extracts"))
    return spark.createDataFrame([(n, c) for n, _, c in written], "dataset string, row_count bigint")


def export_paths(spark: SparkSession, base_dir: str, as_of=AS_OF, out_dir: str | None = None) -> dict:
    """Write the non-empty extracts as CSV and return dataset name to written path."""
    use_utc(spark)
    written = W.export_csv(extract_datasets(spark, base_dir, as_of), out_dir or work_dir(spark, "extracts"))
    return {n: p for n, p, _ in written}


# DuckDB statements of what the jobs above leave in their tables with their
# defaults, over the input tables registered as views.

RETENTION_SQL = """
SELECT seq, symbol, timezone('UTC', event_time) AS event_time, price, volume, bid, ask,
       timezone('UTC', landed_at) AS landed_at
FROM landed_ticks
WHERE event_time IS NULL OR event_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
"""

_STORED_ANOMALIES = """
WITH t AS (
  SELECT symbol, event_time, price, (epoch_us(event_time) // 60000000) * 60000000 AS ws
  FROM landed_ticks WHERE price IS NOT NULL),
s AS (SELECT *, avg(price) OVER w AS m, stddev_samp(price) OVER w AS sd
      FROM t WINDOW w AS (PARTITION BY symbol, ws)),
z AS (SELECT *, (price - m) / sd AS z FROM s WHERE sd > 0 AND abs((price - m) / sd) > 2.0)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, symbol,
       z AS price_z_score, abs(z) * 10 AS anomaly_score,
       CASE WHEN z > 0 THEN 'Price spike' ELSE 'Price drop' END AS anomaly_type
FROM z
QUALIFY row_number() OVER (PARTITION BY symbol, ws ORDER BY abs(z) DESC, event_time) = 1
"""

_RANGE_UPDATES = """
WITH b AS (
  SELECT (epoch_us(event_time) // 60000000) * 60000000 AS ws, symbol,
         avg(price) AS avg_price, max(price) - min(price) AS rng
  FROM landed_ticks GROUP BY 1, 2)
SELECT make_timestamp(ws) AS window_start, symbol,
       coalesce(CASE WHEN avg_price <> 0 THEN rng / avg_price * 100 END, 0.0) AS score
FROM b
"""

UPSERT_ANOMALIES_SQL = f"""
WITH s AS ({_STORED_ANOMALIES}),
u AS (SELECT window_start, symbol, score AS anomaly_score,
             CASE WHEN score > 1.0 THEN 'Price volatility' ELSE 'Volume spike' END AS anomaly_type
      FROM ({_RANGE_UPDATES}) WHERE score > 0.5)
SELECT coalesce(s.window_start, u.window_start) AS window_start,
       coalesce(s.window_end, u.window_start + INTERVAL 1 MINUTE) AS window_end,
       coalesce(s.symbol, u.symbol) AS symbol, s.price_z_score,
       CASE WHEN u.symbol IS NOT NULL THEN u.anomaly_score ELSE s.anomaly_score END AS anomaly_score,
       CASE WHEN u.symbol IS NOT NULL THEN u.anomaly_type ELSE s.anomaly_type END AS anomaly_type
FROM s FULL OUTER JOIN u ON s.window_start = u.window_start AND s.symbol = u.symbol
"""

DAILY_ROLLUP_MERGE_SQL = """
WITH d AS (
  SELECT bar_date AS date, symbol, open AS open_price, high AS high_price, low AS low_price,
         close AS close_price, volume,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS price_change_pct
  FROM vendor_history WHERE interval = 'daily'
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1),
r AS (
  SELECT DATE '2025-03-27' AS date, symbol,
         arg_min(price, event_time) AS open_price, max(price) AS high_price,
         min(price) AS low_price, arg_max(price, event_time) AS close_price,
         coalesce(sum(volume), 0)::BIGINT AS volume
  FROM landed_ticks
  WHERE price IS NOT NULL AND event_time >= TIMESTAMPTZ '2025-03-27 00:00:00+00'
    AND event_time < TIMESTAMPTZ '2025-03-28 00:00:00+00'
  GROUP BY symbol)
SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.symbol = d.symbol AND r.date = d.date)
UNION ALL
SELECT *, CASE WHEN open_price = 0 THEN NULL
               ELSE (close_price - open_price) / open_price * 100 END FROM r
"""

BACKUP_EXPORT_SQL = """
SELECT seq, symbol, timezone('UTC', event_time) AS event_time, price, volume, bid, ask,
       timezone('UTC', landed_at) AS landed_at,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date, DATE '2025-04-01' AS snapshot_date
FROM landed_ticks
"""

EXTRACT_EXPORT_SQL = """
WITH b AS (
  SELECT DISTINCT (epoch_us(event_time) // 60000000) AS m, symbol FROM landed_ticks
  WHERE event_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00'),
t AS (
  SELECT symbol, price, (epoch_us(event_time) // 60000000) AS m FROM landed_ticks
  WHERE price IS NOT NULL AND event_time >= TIMESTAMPTZ '2025-03-31 00:00:00+00'),
z AS (
  SELECT *, (price - avg(price) OVER w) / stddev_samp(price) OVER w AS z
  FROM t WINDOW w AS (PARTITION BY symbol, m)),
s AS (
  SELECT DISTINCT symbol, bar_date FROM vendor_history
  WHERE interval = 'daily' AND bar_date >= DATE '2025-03-02'),
c AS (
  SELECT 'analytics' AS dataset, (SELECT count(*) FROM b)::BIGINT AS row_count
  UNION ALL SELECT 'anomalies', (SELECT count(*) FROM z WHERE abs(z) > 2.0)::BIGINT
  UNION ALL SELECT 'summary', (SELECT count(*) FROM s)::BIGINT)
SELECT * FROM c WHERE row_count > 0
"""


def upsert_ticks(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge every valid tick message into the stored raw tick table in one batch.

    The batch form of the stream landing: strict validation, symbols trimmed
    and upper-cased, and per (symbol, event_time) the highest msg_id wins,
    replacing price, volume, bid and ask. Rerunning changes nothing.
    """
    use_utc(spark)
    store = TB.table_path(target or work_dir(spark, "raw"), "stock_raw_data")
    if not TB.path_exists(spark, store):
        L.load_raw_store(TB.read_table(spark, base_dir, "landed_ticks"), store, "event_date")
    L.merge_ticks(spark, D.landing_ticks(TB.read_table(spark, base_dir, "tick_messages")), store, "event_date")
    return L.read_raw_store(spark, store, "event_date")
