"""Dashboard and extract queries.

These answer the questions behind the dashboard pages and the CSV extracts:
recent bars of a symbol, hourly and monthly series, the market overview, the
highest-scoring anomalies, the models' training slices and volume totals.
Every time bound is applied to the stored tick table before any aggregation,
as a filter Spark pushes into the Parquet scan, so a query over the last day
reads only the last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..functions import timing
from ..operators import anomalies as A
from ..operators import bars as B
from ..operators.summary import latest_fetch
from ..session import use_utc
from ..sources.tables import ANOMALIES, read_table, table_path
from .bars import (DAILY_SUMMARY_SQL, TICK_COLUMNS, WINDOW_STATS_SQL, ZSCORE_ANOMALIES_SQL,
                   daily_summary, ticks)

AS_OF = "2025-04-01 00:00:00"


def bars_since(spark: SparkSession, base_dir: str, start, size: str = "1 minute",
               symbol: str | None = None) -> DataFrame:
    """Bars with ``window_start >= start`` (of ``symbol`` when given)."""
    first = timing.window_ceil(timing.as_instant(start), size)
    t = ticks(spark, base_dir).where(F.col("event_time") >= F.lit(first))
    if symbol is not None:
        t = t.where(F.col("symbol") == F.lit(symbol))
    return B.window_stats(t, size)


def anomalies_since(spark: SparkSession, base_dir: str, start, size: str = "1 minute",
                    symbol: str | None = None) -> DataFrame:
    """Stored anomalies (one per symbol and window) with ``window_start >= start``."""
    first = timing.window_ceil(timing.as_instant(start), size)
    t = ticks(spark, base_dir, TICK_COLUMNS[:3]).where(F.col("event_time") >= F.lit(first))
    if symbol is not None:
        t = t.where(F.col("symbol") == F.lit(symbol))
    return A.per_window(A.zscore_anomalies(t, size))


def most_active_symbol(spark: SparkSession, base_dir: str) -> str:
    """The symbol with the most stored ticks (ties to the smaller symbol): the
    dashboard's default selection."""
    row = (ticks(spark, base_dir, ["symbol"]).groupBy("symbol").count()
           .orderBy(F.col("count").desc(), "symbol").first())
    return row["symbol"] if row else ""


def most_covered_symbol(spark: SparkSession, base_dir: str) -> str:
    """The symbol with the most daily summary rows (ties to the smaller symbol)."""
    row = (daily_summary(spark, base_dir).groupBy("symbol").count()
           .orderBy(F.col("count").desc(), "symbol").first())
    return row["symbol"] if row else ""


def series_1d(spark: SparkSession, base_dir: str, symbol: str | None = None,
              as_of=AS_OF) -> DataFrame:
    """One day of a symbol's minute bars as (timestamp, price, volume)."""
    symbol = symbol if symbol is not None else most_active_symbol(spark, base_dir)
    bars = bars_since(spark, base_dir, timing.since(as_of, "1 day"), symbol=symbol)
    return bars.select(F.col("window_start").alias("timestamp"),
                       F.col("avg_price").alias("price"),
                       F.col("avg_volume").alias("volume")).orderBy("timestamp")


def series_1w(spark: SparkSession, base_dir: str, symbol: str | None = None,
              as_of=AS_OF) -> DataFrame:
    """One week of a symbol's minute bars averaged per hour, each bar counted once."""
    symbol = symbol if symbol is not None else most_active_symbol(spark, base_dir)
    bars = bars_since(spark, base_dir, timing.since(as_of, "7 days"), symbol=symbol)
    return B.hourly_means(bars).select("timestamp", "price", "volume").orderBy("timestamp")


def series_1m(spark: SparkSession, base_dir: str, symbol: str | None = None,
              as_of=AS_OF) -> DataFrame:
    """30 days of a symbol's daily closes and volumes."""
    symbol = symbol if symbol is not None else most_covered_symbol(spark, base_dir)
    d = daily_summary(spark, base_dir).where(
        (F.col("symbol") == F.lit(symbol)) & (F.col("date") >= F.lit(timing.days_before(as_of, 30))))
    return d.select(F.col("date").alias("timestamp"), F.col("close_price").alias("price"),
                    "volume").orderBy("timestamp")


def series(spark: SparkSession, base_dir: str, symbol: str, timeframe: str,
           as_of=AS_OF) -> DataFrame:
    """The dashboard series for ``timeframe``: '1d', '1w', anything else a month."""
    if timeframe == "1d":
        return series_1d(spark, base_dir, symbol, as_of)
    if timeframe == "1w":
        return series_1w(spark, base_dir, symbol, as_of)
    return series_1m(spark, base_dir, symbol, as_of)


def training_history(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                     symbol: str | None = None) -> DataFrame:
    """Daily summary rows over the training lookback, by symbol and date."""
    d = daily_summary(spark, base_dir).where(F.col("date") >= F.lit(timing.days_before(as_of, days)))
    if symbol is not None:
        d = d.where(F.col("symbol") == F.lit(symbol))
    return d.select("symbol", "date", "open_price", "high_price", "low_price", "close_price",
                    "volume", "price_change_pct").orderBy("symbol", "date")


def recent_bars(spark: SparkSession, base_dir: str, as_of=AS_OF, lookback: str = "1 hour",
                symbol: str | None = None) -> DataFrame:
    """Minute bars of the last ``lookback``, by symbol and time: anomaly scoring input."""
    bars = bars_since(spark, base_dir, timing.since(as_of, lookback), symbol=symbol)
    return bars.select("symbol", "window_start", "avg_price", "max_price", "min_price",
                       "avg_volume", "price_stddev").orderBy("symbol", "window_start")


def regression_history(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """All minute bars from midnight ``days`` before ``as_of``: the price model's training set."""
    return bars_since(spark, base_dir, timing.days_before(as_of, days))


def market_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close and percent change of every symbol with a row on the summary's latest date.

    The latest date is a one-row aggregate, so only the bars of that date are grouped.
    """
    use_utc(spark)
    history = read_table(spark, base_dir, "vendor_history")
    latest = history.where(F.col("interval") == "daily").agg(F.max("bar_date").alias("bar_date"))
    d = latest_fetch(history.join(F.broadcast(latest), "bar_date"), "daily")
    return (d.select("symbol", F.col("close_price").alias("price"), "price_change_pct")
             .orderBy("symbol"))


def report_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report columns of the market overview: '$12.30', '+1.25%', direction."""
    o = market_overview(spark, base_dir)
    pct = F.col("price_change_pct")
    price2 = N.fixed_text(F.col("price"))
    pct2 = N.fixed_text(F.abs(pct))
    sign = F.when(pct >= 0, F.lit("+")).otherwise(F.lit("-"))
    return o.select(
        "symbol",
        F.concat(F.lit("$"), price2).alias("price_label"),
        F.concat(sign, pct2, F.lit("%")).alias("change_label"),
        F.when(pct >= 0, F.lit("positive")).when(pct < 0, F.lit("negative")).alias("direction"),
    )


def _labelled(anomalies: DataFrame) -> DataFrame:
    return anomalies.withColumns({"score_label": N.fixed_text(F.col("anomaly_score"), 1),
                                  "time_label": F.date_format("timestamp", "yyyy-MM-dd HH:mm")})


def anomaly_labels(anomalies: DataFrame) -> DataFrame:
    """Report columns of top anomalies: the score to one place and the time to the minute."""
    return _labelled(anomalies).select("symbol", "anomaly_type", "score_label", "time_label")


def anomaly_report(spark: SparkSession, target: str, k: int = 10) -> DataFrame:
    """The ``k`` highest anomalies of each day in the stored anomaly table below ``target``, with report labels.

    The scores are those that the jobs stored, whichever job wrote them last.
    """
    use_utc(spark)
    stored = spark.read.schema(ANOMALIES).parquet(table_path(target, "stock_anomalies"))
    return _labelled(A.top_by_day(stored, k))


def top_anomalies_symbol(spark: SparkSession, base_dir: str, symbol: str | None = None,
                         as_of=AS_OF, lookback: str = "1 day", k: int = 10) -> DataFrame:
    """A symbol's ``k`` highest-scoring stored anomalies of the last ``lookback``."""
    symbol = symbol if symbol is not None else most_active_symbol(spark, base_dir)
    start = timing.since(as_of, lookback)
    return A.top_anomalies(anomalies_since(spark, base_dir, start, symbol=symbol), start, k, symbol)


def top_anomalies_market(spark: SparkSession, base_dir: str, as_of=AS_OF,
                         lookback: str = "1 day", k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring stored anomalies of the last ``lookback``, all symbols."""
    start = timing.since(as_of, lookback)
    return A.top_anomalies(anomalies_since(spark, base_dir, start), start, k)


def extract_analytics(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Last day's minute bars without window end, by window start and symbol."""
    bars = bars_since(spark, base_dir, timing.since(as_of, "1 day"))
    return bars.select("window_start", "symbol", "avg_price", "max_price", "min_price",
                       "avg_volume", "price_stddev").orderBy("window_start", "symbol")


def extract_anomalies(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Last day's stored anomalies, highest score first, without a limit."""
    a = anomalies_since(spark, base_dir, timing.since(as_of, "1 day"))
    return a.select("window_start", "symbol", "anomaly_score", "anomaly_type").orderBy(
        F.col("anomaly_score").desc(), "window_start", "symbol")


def extract_summary(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Last 30 days of the daily summary, by date and symbol."""
    d = daily_summary(spark, base_dir).where(F.col("date") >= F.lit(timing.days_before(as_of, 30)))
    return d.orderBy("date", "symbol")


def volume_comparison(spark: SparkSession, base_dir: str, as_of=AS_OF,
                      lookback: str = "7 days") -> DataFrame:
    """Total traded volume and tick count per symbol over the lookback."""
    t = ticks(spark, base_dir).where(F.col("event_time") >= F.lit(timing.since(as_of, lookback)))
    return t.groupBy("symbol").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("tick_count"))


# DuckDB statements of what the queries above return with their defaults
# (as_of 2025-04-01 00:00:00), over the stored tables registered as views.

_ACTIVE = ("(SELECT symbol FROM landed_ticks GROUP BY symbol "
           "ORDER BY count(*) DESC, symbol LIMIT 1)")
_COVERED = (f"(SELECT symbol FROM ({DAILY_SUMMARY_SQL}) GROUP BY symbol "
            "ORDER BY count(*) DESC, symbol LIMIT 1)")
_STORED = f"""(
  SELECT * FROM ({ZSCORE_ANOMALIES_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                             ORDER BY abs(price_z_score) DESC, event_time) = 1)"""

SERIES_1D_SQL = f"""
SELECT window_start AS timestamp, avg_price AS price, avg_volume AS volume
FROM ({WINDOW_STATS_SQL}) b
WHERE symbol = {_ACTIVE} AND window_start >= TIMESTAMP '2025-03-31 00:00:00'
ORDER BY 1
"""

SERIES_1W_SQL = f"""
SELECT date_trunc('hour', window_start) AS timestamp, avg(avg_price) AS price,
       avg(avg_volume) AS volume
FROM ({WINDOW_STATS_SQL}) b
WHERE symbol = {_ACTIVE} AND window_start >= TIMESTAMP '2025-03-25 00:00:00'
GROUP BY 1 ORDER BY 1
"""

SERIES_1M_SQL = f"""
SELECT date AS timestamp, close_price AS price, volume
FROM ({DAILY_SUMMARY_SQL}) d
WHERE symbol = {_COVERED} AND date >= DATE '2025-03-02'
ORDER BY 1
"""

TRAINING_HISTORY_SQL = f"""
SELECT symbol, date, open_price, high_price, low_price, close_price, volume, price_change_pct
FROM ({DAILY_SUMMARY_SQL}) d WHERE date >= DATE '2025-03-02' ORDER BY symbol, date
"""

RECENT_BARS_SQL = f"""
SELECT symbol, window_start, avg_price, max_price, min_price, avg_volume, price_stddev
FROM ({WINDOW_STATS_SQL}) b WHERE window_start >= TIMESTAMP '2025-03-31 23:00:00'
ORDER BY symbol, window_start
"""

REGRESSION_HISTORY_SQL = f"""
SELECT * FROM ({WINDOW_STATS_SQL}) b WHERE window_start >= TIMESTAMP '2025-03-02 00:00:00'
"""

MARKET_OVERVIEW_SQL = f"""
WITH d AS ({DAILY_SUMMARY_SQL})
SELECT symbol, close_price AS price, price_change_pct FROM d
WHERE date = (SELECT max(date) FROM d) ORDER BY symbol
"""

REPORT_LABELS_SQL = f"""
SELECT symbol,
       '$' || printf('%.2f', round(price::DECIMAL(38,12), 2)) AS price_label,
       CASE WHEN price_change_pct IS NULL THEN NULL
            ELSE (CASE WHEN price_change_pct >= 0 THEN '+' ELSE '-' END)
                 || printf('%.2f', round(abs(price_change_pct)::DECIMAL(38,12), 2)) || '%' END
         AS change_label,
       CASE WHEN price_change_pct >= 0 THEN 'positive'
            WHEN price_change_pct < 0 THEN 'negative' END AS direction
FROM ({MARKET_OVERVIEW_SQL}) o
"""

TOP_ANOMALIES_SYMBOL_SQL = f"""
SELECT window_start AS timestamp, symbol, anomaly_score, anomaly_type FROM {_STORED} a
WHERE symbol = {_ACTIVE} AND window_start >= TIMESTAMP '2025-03-31 00:00:00'
ORDER BY anomaly_score DESC, window_start LIMIT 10
"""

TOP_ANOMALIES_MARKET_SQL = f"""
SELECT window_start AS timestamp, symbol, anomaly_score, anomaly_type FROM {_STORED} a
WHERE window_start >= TIMESTAMP '2025-03-31 00:00:00'
ORDER BY anomaly_score DESC, window_start, symbol LIMIT 10
"""

EXTRACT_ANALYTICS_SQL = f"""
SELECT window_start, symbol, avg_price, max_price, min_price, avg_volume, price_stddev
FROM ({WINDOW_STATS_SQL}) b WHERE window_start >= TIMESTAMP '2025-03-31 00:00:00'
ORDER BY window_start, symbol
"""

EXTRACT_ANOMALIES_SQL = f"""
SELECT window_start, symbol, anomaly_score, anomaly_type FROM {_STORED} a
WHERE window_start >= TIMESTAMP '2025-03-31 00:00:00'
ORDER BY anomaly_score DESC, window_start, symbol
"""

EXTRACT_SUMMARY_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) d WHERE date >= DATE '2025-03-02' ORDER BY date, symbol
"""

VOLUME_COMPARISON_SQL = """
SELECT symbol, coalesce(sum(volume), 0)::BIGINT AS total_volume, count(*)::BIGINT AS tick_count
FROM landed_ticks WHERE event_time >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
GROUP BY symbol
"""
