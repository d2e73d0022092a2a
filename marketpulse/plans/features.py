"""Model feature queries: daily and intraday anomaly features, scaler
statistics and standardised rows, the price model's feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timing
from ..operators import features as FE
from .bars import daily_summary, minute_bars
from .serving import AS_OF, bars_since


def daily_features(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                   symbol: str | None = None) -> DataFrame:
    """Daily anomaly features over the lookback; undefined values are 0."""
    d = daily_summary(spark, base_dir).where(F.col("date") >= F.lit(timing.days_before(as_of, days)))
    if symbol is not None:
        d = d.where(F.col("symbol") == F.lit(symbol))
    return FE.daily_features(d)


def intraday_features(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback: str = "1 hour",
                      symbol: str | None = None) -> DataFrame:
    """Minute-bar anomaly features over the last ``lookback``; undefined values are 0."""
    return FE.intraday_features(bars_since(spark, base_dir, timing.since(as_of, lookback),
                                           symbol=symbol))


def all_intraday_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute-bar anomaly features over every stored bar."""
    return FE.intraday_features(minute_bars(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price model's feature array per minute bar."""
    return FE.assemble_features(minute_bars(spark, base_dir))


def iforest_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anomaly kind of every bar's intraday features, each treated as flagged."""
    return FE.label_intraday(all_intraday_features(spark, base_dir)).select(
        "symbol", "window_start", "price_range_pct", "anomaly_type")


def scaler_fit(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Per symbol and daily feature: training mean, population deviation and n."""
    return FE.scaler_fit(daily_features(spark, base_dir, as_of, days))


def scaler_apply(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 7,
                 train_days: int = 30) -> DataFrame:
    """Last ``days`` of daily features standardised with the training statistics."""
    stats = scaler_fit(spark, base_dir, as_of, train_days)
    return FE.scaler_apply(daily_features(spark, base_dir, as_of, days), stats).select(
        "symbol", "date", *FE.DAILY_FEATURES)


_SUMMARY = """
SELECT bar_date AS date, symbol, open AS open_price, high AS high_price, low AS low_price,
       close AS close_price, volume,
       CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS price_change_pct
FROM vendor_history WHERE interval = 'daily'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
"""


def _daily_features_sql(since: str) -> str:
    return f"""
WITH d AS (SELECT * FROM ({_SUMMARY}) WHERE date >= DATE '{since}'),
l AS (SELECT *, lag(volume) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM d)
SELECT symbol, date, coalesce(price_change_pct, 0.0) AS price_change_pct,
       coalesce(high_price - low_price, 0.0) AS price_range,
       coalesce(CASE WHEN open_price <> 0 THEN (high_price - low_price) / open_price * 100 END, 0.0)
         AS price_range_pct,
       coalesce(CASE WHEN prev <> 0 THEN volume::DOUBLE / prev - 1 END, 0.0) AS volume_change
FROM l
"""


DAILY_FEATURES_SQL = _daily_features_sql("2025-03-02")

_BARS = """
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end, symbol,
       avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       avg(volume)::DOUBLE AS avg_volume, stddev_samp(price) AS price_stddev
FROM (SELECT symbol, price, volume, (epoch_us(event_time) // 60000000) * 60000000 AS ws
      FROM landed_ticks) GROUP BY ws, symbol
"""


def _intraday_sql(where: str) -> str:
    return f"""
WITH b AS (SELECT * FROM ({_BARS}) WHERE {where}),
l AS (SELECT *, lag(avg_volume) OVER (PARTITION BY symbol ORDER BY window_start) AS prev FROM b)
SELECT symbol, window_start, window_end, coalesce(max_price - min_price, 0.0) AS price_range,
       coalesce(CASE WHEN avg_price <> 0 THEN (max_price - min_price) / avg_price * 100 END, 0.0)
         AS price_range_pct,
       coalesce(CASE WHEN prev <> 0 THEN avg_volume / prev - 1 END, 0.0) AS volume_change,
       coalesce(CASE WHEN avg_price <> 0 THEN price_stddev / avg_price * 100 END, 0.0)
         AS price_stddev_norm
FROM l
"""


INTRADAY_FEATURES_SQL = _intraday_sql("window_start >= TIMESTAMP '2025-03-31 23:00:00'")

IFOREST_LABEL_SQL = f"""
SELECT symbol, window_start, price_range_pct,
       CASE WHEN price_range_pct > 1.0 THEN 'Price volatility' ELSE 'Volume spike' END AS anomaly_type
FROM ({_intraday_sql("TRUE")})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT symbol, window_start, [avg_price, avg_volume, coalesce(price_stddev, 0.0)] AS features
FROM ({_BARS}) WHERE avg_price IS NOT NULL AND avg_volume IS NOT NULL
"""

SCALER_FIT_SQL = f"""
WITH f AS ({DAILY_FEATURES_SQL}),
u AS (
  SELECT symbol, 'price_change_pct' AS feature, price_change_pct AS v FROM f
  UNION ALL SELECT symbol, 'price_range_pct', price_range_pct FROM f
  UNION ALL SELECT symbol, 'volume_change', volume_change FROM f)
SELECT symbol, feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale, count(*)::BIGINT AS n
FROM u GROUP BY symbol, feature
"""

SCALER_APPLY_SQL = f"""
WITH s AS ({SCALER_FIT_SQL}), f AS ({_daily_features_sql("2025-03-25")})
SELECT f.symbol, f.date,
       (f.price_change_pct - a.mean) / a.scale AS price_change_pct,
       (f.price_range_pct - b.mean) / b.scale AS price_range_pct,
       (f.volume_change - c.mean) / c.scale AS volume_change
FROM f JOIN s a ON a.symbol = f.symbol AND a.feature = 'price_change_pct'
JOIN s b ON b.symbol = f.symbol AND b.feature = 'price_range_pct'
JOIN s c ON c.symbol = f.symbol AND c.feature = 'volume_change'
"""
