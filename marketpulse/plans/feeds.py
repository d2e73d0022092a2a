"""Checks of the data feeds against each other and against their own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..operators import decode as D
from ..operators import reconcile as R
from ..operators.running import as_of_join
from ..session import use_utc, work_dir
from ..sources.tables import read_table
from ..sources.writers import staged
from .ingest import QUOTE_COLLECTION_SQL, VALIDATE_TICKS_SQL

MEASURES = ["price", "volume", "bid", "ask"]


def quote_tick_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable vendor quote beside the latest tick of its symbol at that moment.

    ``age_seconds`` says how old that tick was and ``gap_pct`` how far the quote
    lies from it. A quote before the first tick of its symbol stays, with NULLs.
    """
    use_utc(spark)
    quotes = D.normalize_quotes(read_table(spark, base_dir, "vendor_quotes")).select(
        "quote_id", "symbol", F.col("event_time").alias("quote_time"), F.col("price").alias("quote_price"))
    ticks = read_table(spark, base_dir, "landed_ticks").where(F.col("price").isNotNull()).select("symbol", "event_time", "seq", "price")
    joined = as_of_join(quotes, ticks, "symbol", "quote_time", "event_time", ties=("seq",))
    age = F.unix_micros("quote_time") - F.unix_micros("match.event_time")
    return joined.select("quote_id", "symbol", "quote_time", "quote_price", F.col("match.event_time").alias("tick_time"),
                         F.col("match.price").alias("tick_price"), (age / 1e6).alias("age_seconds"),
                         N.pct_change(F.col("match.price"), F.col("quote_price")).alias("gap_pct"))


def feed_reconciliation(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Per symbol and day, how the tick stream and the stored ticks of the other ingest path agree.

    The ticks on which both sides differ are written to ``differing_ticks`` below
    ``target`` with the values of both.
    """
    use_utc(spark)
    target = target or work_dir(spark, "reconciliation")
    stream = D.landing_ticks(read_table(spark, base_dir, "tick_messages"))
    ticks = R.compare_sides(stream, read_table(spark, base_dir, "landed_ticks"), ["symbol", "event_time"], MEASURES, "msg_id", "seq")
    with staged(spark, ticks) as compared:
        sides = [F.col(f"{side}.{m}").alias(f"{name}_{m}") for side, name in (("left", "stream"), ("right", "stored")) for m in MEASURES]
        compared.where("status = 'differing'").select("symbol", "event_time", *sides).write.mode("overwrite") \
            .parquet(f"{target}/differing_ticks")
        counts = {"stream_only": "left_only", "stored_only": "right_only", "equal_ticks": "equal", "differing_ticks": "differing"}
        compared.groupBy(F.to_date("event_time").alias("date"), "symbol").agg(
            *[F.count_if(F.col("status") == status).alias(name) for name, status in counts.items()]
        ).write.mode("overwrite").parquet(f"{target}/agreement")
    return spark.read.parquet(f"{target}/agreement")


def restated_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloaded bars that a later download restated, with their first and last close and volume.

    A summary that only appends new bars still holds the first values of these.
    """
    use_utc(spark)
    return R.restated(read_table(spark, base_dir, "vendor_history")).select(
        "symbol", "interval", "bar_date", "old_close", "new_close", "old_volume", "new_volume")


# DuckDB statements of the checks above, over the input tables registered as views.

QUOTE_TICK_CHECK_SQL = f"""
WITH q AS ({QUOTE_COLLECTION_SQL}),
m AS (
  SELECT q.*, (SELECT max(row(t.event_time, t.seq, t.price)) FROM landed_ticks t
               WHERE t.symbol = q.symbol AND t.price IS NOT NULL
                 AND timezone('UTC', t.event_time) <= q.event_time) AS t
  FROM q)
SELECT quote_id, symbol, event_time AS quote_time, price AS quote_price, timezone('UTC', t[1]) AS tick_time, t[3] AS tick_price,
       (epoch_us(event_time) - epoch_us(t[1])) / 1e6 AS age_seconds,
       CASE WHEN t[3] <> 0 THEN (price - t[3]) / t[3] * 100 END AS gap_pct
FROM m
"""

FEED_RECONCILIATION_SQL = rf"""
WITH s AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, event_time, price, volume, bid, ask
  FROM ({VALIDATE_TICKS_SQL}) WHERE valid
  QUALIFY row_number() OVER (PARTITION BY upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), event_time ORDER BY msg_id DESC) = 1),
l AS (
  SELECT symbol, timezone('UTC', event_time) AS event_time, price, volume, bid, ask FROM landed_ticks
  QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY seq DESC) = 1),
j AS (
  SELECT coalesce(s.symbol, l.symbol) AS symbol, CAST(coalesce(s.event_time, l.event_time) AS DATE) AS date,
         s.symbol IS NOT NULL AS streamed, l.symbol IS NOT NULL AS stored,
         s.price IS NOT DISTINCT FROM l.price AND s.volume IS NOT DISTINCT FROM l.volume
         AND s.bid IS NOT DISTINCT FROM l.bid AND s.ask IS NOT DISTINCT FROM l.ask AS alike
  FROM s FULL OUTER JOIN l ON s.symbol = l.symbol AND s.event_time = l.event_time)
SELECT date, symbol, count(*) FILTER (WHERE NOT stored) AS stream_only, count(*) FILTER (WHERE NOT streamed) AS stored_only,
       count(*) FILTER (WHERE streamed AND stored AND alike) AS equal_ticks,
       count(*) FILTER (WHERE streamed AND stored AND NOT alike) AS differing_ticks
FROM j GROUP BY date, symbol
"""

RESTATED_HISTORY_SQL = """
WITH f AS (
  SELECT symbol, interval, bar_date, fetched_at, max(close) AS close, max(volume) AS volume
  FROM vendor_history GROUP BY ALL),
v AS (
  SELECT symbol, interval, bar_date, min(row(fetched_at, close, volume)) AS a, max(row(fetched_at, close, volume)) AS b
  FROM f GROUP BY ALL)
SELECT symbol, interval, bar_date, a[2] AS old_close, b[2] AS new_close, a[3] AS old_volume, b[3] AS new_volume
FROM v WHERE a[2] IS DISTINCT FROM b[2] OR a[3] IS DISTINCT FROM b[3]
"""
