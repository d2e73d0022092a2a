"""Bar and anomaly queries over the stored raw tick table.

Each function reads ``landed_ticks`` from ``base_dir`` and applies one
operator with its documented defaults. Only the columns an operator uses are
selected, so the Parquet scan reads just those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import anomalies as A
from ..operators import bars as B
from ..operators import summary as S
from ..session import use_utc
from ..sources.tables import read_table

TICK_COLUMNS = ["symbol", "event_time", "price", "volume"]


def ticks(spark: SparkSession, base_dir: str, columns=TICK_COLUMNS) -> DataFrame:
    """Stored raw ticks, projected to ``columns``."""
    use_utc(spark)
    return read_table(spark, base_dir, "landed_ticks").select(*columns)


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary: the latest download of each (symbol, date) of daily history."""
    use_utc(spark)
    return S.latest_fetch(read_table(spark, base_dir, "vendor_history"), "daily")


def minute_bars(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    return B.window_stats(ticks(spark, base_dir), size)


def stored_anomalies(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """The anomaly table as the stream keeps it: one row per (symbol, window)."""
    return A.per_window(A.zscore_anomalies(ticks(spark, base_dir, TICK_COLUMNS[:3]), size))


def window_stats(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per symbol and one-minute tumbling window: price and volume statistics."""
    return minute_bars(spark, base_dir, size)


def sliding_price_change(spark: SparkSession, base_dir: str,
                         size: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Per symbol and 5-minute window sliding by 1 minute: first/last price and change."""
    return B.sliding_price_change(ticks(spark, base_dir, TICK_COLUMNS[:3]), size, slide)


def daily_ohlcv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and UTC day: OHLCV bars of the raw ticks."""
    return B.daily_ohlcv(ticks(spark, base_dir))


def period_ohlcv(spark: SparkSession, base_dir: str,
                 units: tuple[str, ...] = B.PERIOD_UNITS) -> DataFrame:
    """Weekly and monthly bars derived from the daily summary."""
    return B.period_ohlcv(daily_summary(spark, base_dir), units)


def zscore_anomalies(spark: SparkSession, base_dir: str, size: str = "1 minute",
                     threshold: float = 2.0) -> DataFrame:
    """Ticks more than ``threshold`` sample deviations from their window's mean."""
    return A.zscore_anomalies(ticks(spark, base_dir, TICK_COLUMNS[:3]), size, threshold)


def zscore_anomalies_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-score anomalies against each tick's whole UTC day: a coarse scan for
    outliers that a one-minute window, holding few ticks, cannot expose."""
    return zscore_anomalies(spark, base_dir, size="1 day")


# DuckDB statements of what the queries above return, over the stored tables
# registered as views under their own names. Times are handled as UTC epoch
# microseconds; exact percent changes in integer units of 1e-8.

WINDOW_STATS_SQL = """
WITH t AS (
  SELECT symbol, price, volume, (epoch_us(event_time) // 60000000) * 60000000 AS ws
  FROM landed_ticks)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume)::DOUBLE AS avg_volume, stddev_samp(price) AS price_stddev,
       count(*)::BIGINT AS tick_count
FROM t GROUP BY ws, symbol
"""

SLIDING_PRICE_CHANGE_SQL = """
WITH t AS (
  SELECT symbol, price, epoch_us(event_time) AS us FROM landed_ticks),
w AS (
  SELECT symbol, price, us, (us // 60000000 - k) * 60000000 AS ws
  FROM t, range(0, 5) r(k)),
g AS (
  SELECT ws, symbol,
         arg_min(price, us) FILTER (WHERE price IS NOT NULL) AS start_price,
         arg_max(price, us) FILTER (WHERE price IS NOT NULL) AS end_price
  FROM w GROUP BY ws, symbol),
u AS (
  SELECT *, round(start_price * 1e8)::HUGEINT AS s, round(end_price * 1e8)::HUGEINT AS e FROM g)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 300000000) AS window_end, symbol,
       start_price, end_price,
       CASE WHEN s = 0 OR s IS NULL THEN NULL
            ELSE sign((e - s) * 10000) * sign(s) *
                 ((abs((e - s) * 10000) * 2 + abs(s)) // (2 * abs(s))) / 100.0 END AS price_change_pct
FROM u
"""

DAILY_OHLCV_SQL = """
WITH g AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, symbol,
         arg_min(price, event_time) FILTER (WHERE price IS NOT NULL) AS open_price,
         max(price) AS high_price, min(price) AS low_price,
         arg_max(price, event_time) FILTER (WHERE price IS NOT NULL) AS close_price,
         coalesce(sum(volume), 0)::BIGINT AS volume
  FROM landed_ticks GROUP BY 1, 2 HAVING count(price) > 0)
SELECT *, CASE WHEN open_price = 0 THEN NULL
               ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct
FROM g
"""

# The daily summary: the latest download of each (symbol, day) of daily history.
DAILY_SUMMARY_SQL = """
SELECT bar_date AS date, symbol, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume,
       CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS price_change_pct
FROM vendor_history WHERE interval = 'daily'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
"""

PERIOD_OHLCV_SQL = f"""
WITH d AS ({DAILY_SUMMARY_SQL}),
t AS (
  SELECT u.unit, CAST(date_trunc(u.unit, date) AS DATE) AS pdate, d.*
  FROM d, (VALUES ('week'), ('month')) u(unit)),
g AS (
  SELECT unit, pdate AS date, symbol,
         arg_min(open_price, date) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, arg_max(close_price, date) AS close_price,
         sum(volume)::BIGINT AS volume
  FROM t GROUP BY unit, pdate, symbol)
SELECT *, CASE WHEN open_price = 0 THEN NULL
               ELSE (close_price - open_price) / open_price * 100 END AS price_change_pct
FROM g
"""

ZSCORE_ANOMALIES_SQL = """
WITH t AS (
  SELECT symbol, event_time, price, (epoch_us(event_time) // 60000000) * 60000000 AS ws
  FROM landed_ticks WHERE price IS NOT NULL),
s AS (
  SELECT *, avg(price) OVER w AS m, stddev_samp(price) OVER w AS sd
  FROM t WINDOW w AS (PARTITION BY symbol, ws)),
z AS (SELECT *, (price - m) / sd AS z FROM s WHERE sd > 0)
SELECT symbol, timezone('UTC', event_time) AS event_time, price,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       z AS price_z_score, abs(z) * 10 AS anomaly_score,
       CASE WHEN z > 0 THEN 'Price spike' ELSE 'Price drop' END AS anomaly_type
FROM z WHERE abs(z) > 2.0
"""
