"""Reports over the stored ticks, the tick stream and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..functions.timing import interval_seconds
from ..operators import anomalies as A
from ..operators import decode as D
from ..operators import features as FE
from ..operators import market as M
from ..operators.running import as_of_join, running_totals
from ..session import use_utc, work_dir
from ..sources import tables as TB
from ..sources import writers as W
from .bars import daily_summary
from .ingest import VALIDATE_TICKS_SQL


def price_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moving averages, volatility and distance from the 52-week high for every symbol and trading day."""
    use_utc(spark)
    daily = TB.read_table(spark, base_dir, "vendor_history").where("interval = 'daily'")
    latest = daily.groupBy("symbol", F.col("bar_date").alias("date")).agg(F.max(F.struct("fetched_at", "close")).alias("bar"))
    return M.price_trends(latest.select("symbol", "date", F.col("bar.close").alias("close_price")))


def liquidity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How wide the bid-ask spread of each symbol stood on each day, and the average price paid per share."""
    use_utc(spark)
    return M.liquidity(TB.read_table(spark, base_dir, "landed_ticks"))


def anomaly_outcomes(spark: SparkSession, base_dir: str, after: str = "30 minutes") -> DataFrame:
    """Every tick flagged within its hour, with the first price at least ``after`` later and how much of the move it retained.

    1 means that the move held, 0 that the price went back to the mean of the
    other prices of the hour.
    """
    use_utc(spark)
    ticks = TB.read_table(spark, base_dir, "landed_ticks").where("price IS NOT NULL").select("seq", "symbol", "event_time", "price")
    hours = ticks.groupBy("symbol", F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.avg("price").alias("mean"), F.count("price").alias("n"))
    flagged = A.zscore_anomalies(ticks, "1 hour", extra_cols=("seq",)).join(hours, ["symbol", "window_start"])
    usual = F.col("mean") + (F.col("mean") - F.col("price")) / (F.col("n") - 1)
    moves = flagged.select("seq", "symbol", "event_time", "price", "anomaly_type", usual.alias("usual_price"),
                           (F.col("event_time") + F.expr(f"INTERVAL {after}")).alias("due"))
    later = ticks.select("symbol", F.col("event_time").alias("later_time"), F.col("price").alias("later_price"), (-F.col("seq")).alias("first"))
    followed = as_of_join(moves, later, "symbol", "due", "later_time", ties=("first",), forward=True)
    retained = F.try_divide(F.col("match.later_price") - F.col("usual_price"), F.col("price") - F.col("usual_price"))
    return followed.select(*moves.columns[:-1], "match.later_time", "match.later_price", retained.alias("retained"))


def feed_health(spark: SparkSession, base_dir: str, late_after: str = "60 seconds") -> DataFrame:
    """Hourly volume, replays, rejects, delay and silence of each partition of the tick stream.

    Only ``deliveries`` counts replayed copies. The delay that 95 % of the messages
    keep to is exact: delays are counted by value and run up second by second.
    """
    use_utc(spark)
    key = ["stream_partition", "hour"]
    decoded = D.timed_verdicts(TB.read_table(spark, base_dir, "tick_messages"))
    messages = decoded.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("stream_partition", "arrival_time", "event_time", "valid")])
    delay = F.when(F.col("valid"), F.unix_micros("arrival_time") - F.unix_micros("event_time"))
    timed = messages.withColumns({"hour": F.date_trunc("hour", "arrival_time"), "delay": delay, "arrived": F.unix_micros("arrival_time")})
    with W.staged(spark, timed.drop("event_time", "msg_id")) as rows:
        before = FE.previous_value(rows, "stream_partition", "arrived", "arrived", day=F.date_trunc("minute", "arrival_time"))
        counts = before.groupBy(*key).agg(
            F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("rejected"),
            F.count_if(F.col("delay") > interval_seconds(late_after) * 1_000_000).alias("late"), F.count("delay").alias("n"),
            (F.max(F.col("arrived") - F.col("_prev")) / 1e6).alias("longest_silence"))
        delays = rows.where("delay IS NOT NULL").groupBy(*key, "delay").agg(F.count(F.lit(1)).alias("n")).withColumn(
            "second", F.floor(F.col("delay") / 1_000_000))
        ranked = running_totals(delays, key, "second", ["delay"], rank=("sum", "n")).drop("n")
        # In whole numbers: the rank is at least 95 % of n.
        reached = ranked.join(counts.select(*key, "n"), key).where(F.col("rank") * 100 >= F.col("n") * 95)
        p95 = reached.groupBy(*key).agg((F.min("delay") / 1e6).alias("p95_delay"))
        path = work_dir(spark, "feed-health")
        counts.join(p95, key, "left").select(*key, "deliveries", "messages", "rejected", "late", "p95_delay", "longest_silence") \
            .write.parquet(path)
    return spark.read.parquet(path)


def changed_rollups(landed: DataFrame, messages: DataFrame) -> DataFrame:
    """Daily bars that differ between the roll-up at the midnight that ended their day and one over all ticks since.

    ``messages`` holds the valid ticks of the stream (``decode.landing_ticks``),
    which replace landed ones. Each tick is resolved once for both times, then both
    bars are aggregated side by side.
    """
    values = ["price", "volume"]
    rows = messages.select("symbol", "event_time", "landed_at", F.struct(F.lit(1).alias("side"), F.col("msg_id").alias("id"), *values).alias("tick")).unionByName(
        landed.select("symbol", "event_time", "landed_at", F.struct(F.lit(0).alias("side"), F.col("seq").alias("id"), *values).alias("tick")))
    date = F.to_date("event_time")
    in_time = F.col("landed_at") < F.date_add(date, 1).cast("timestamp")
    ticks = rows.where("event_time IS NOT NULL").groupBy("symbol", "event_time").agg(
        F.max("tick").alias("new"), F.max(F.when(in_time, F.col("tick"))).alias("old"))
    measures = []
    for side in ("new", "old"):
        price = F.col(f"{side}.price")
        at = F.when(price.isNotNull(), F.col("event_time"))
        volume = F.when(F.count(price) > 0, F.coalesce(F.sum(f"{side}.volume"), F.lit(0)))
        measures.append(F.struct(F.min_by(price, at).alias("open_price"), F.max(price).alias("high_price"), F.min(price).alias("low_price"),
                                 F.max_by(price, at).alias("close_price"), volume.alias("volume")).alias(side))
    bars = ticks.groupBy(date.alias("date"), "symbol").agg(*measures).where(~F.col("new").eqNullSafe(F.col("old")))
    return bars.select("date", "symbol", "new.*", N.pct_change(F.col("new.open_price"), F.col("new.close_price")).alias("price_change_pct"),
                       F.col("old.close_price").alias("old_close_price"), F.col("old.volume").alias("old_volume"))


def rollup_repair(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Re-rolls the days whose ticks arrived or were corrected after their nightly roll-up; returns the bars that change.

    They are merged into the stored daily summary below ``target``, of which only
    the dates that they fall on are rewritten.
    """
    use_utc(spark)
    target = target or work_dir(spark, "repair")
    summary = TB.table_path(target, "daily_summary")
    if not TB.path_exists(spark, summary):
        W.balanced(daily_summary(spark, base_dir), "date").write.partitionBy("date").parquet(summary)
    changes = changed_rollups(TB.read_table(spark, base_dir, "landed_ticks"), D.landing_ticks(TB.read_table(spark, base_dir, "tick_messages")))
    changes.write.mode("overwrite").parquet(f"{target}/changed_rollups")
    changes = spark.read.parquet(f"{target}/changed_rollups")
    repaired = changes.where("open_price IS NOT NULL").select(*TB.SUMMARY.fieldNames())
    W.merge_by_key(spark, repaired, summary, ["symbol", "date"], "date", TB.SUMMARY)
    return changes


# DuckDB statements of the reports above, over the input tables registered as views.

PRICE_TRENDS_SQL = """
WITH c AS (
  SELECT symbol, bar_date AS date, arg_max(close, row(fetched_at, close)) AS p FROM vendor_history WHERE interval = 'daily' GROUP BY 1, 2),
x AS (SELECT *, CASE WHEN lag(p) OVER s <> 0 THEN p / lag(p) OVER s - 1 END AS x FROM c WINDOW s AS (PARTITION BY symbol ORDER BY date)),
w AS (
  SELECT symbol, date, p, CASE WHEN count(p) OVER a = 20 THEN avg(p) OVER a END AS average_20,
         CASE WHEN count(p) OVER b = 50 THEN avg(p) OVER b END AS average_50,
         CASE WHEN count(x) OVER a = 20 THEN stddev_samp(x) OVER a END AS volatility_20, max(p) OVER y AS h
  FROM x
  WINDOW a AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING), b AS (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING),
         y AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW))
SELECT symbol, date, p AS close_price, average_20, average_50, volatility_20, h AS high_52w,
       CASE WHEN h <> 0 THEN (h - p) / h * 100 END AS below_high_pct
FROM w
"""

LIQUIDITY_REPORT_SQL = """
WITH t AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS date, coalesce(bid > 0 AND bid <= ask, false) AS q FROM landed_ticks),
s AS (
  SELECT *, CASE WHEN q THEN epoch_us(lead(event_time) OVER (PARTITION BY symbol, date, q ORDER BY event_time, seq)) - epoch_us(event_time) END AS us
  FROM t),
g AS (
  SELECT date, symbol, sum((ask - bid) / ((ask + bid) / 2) * 100 * us) AS w, sum(us) AS us, count(*) FILTER (WHERE bid > ask) AS crossed_quotes,
         sum(price * volume) AS worth, sum(volume) FILTER (WHERE price IS NOT NULL) AS paid, coalesce(sum(volume), 0)::BIGINT AS volume
  FROM s GROUP BY date, symbol)
SELECT date, symbol, CASE WHEN us > 0 THEN w / us END AS spread_pct, crossed_quotes, CASE WHEN paid <> 0 THEN worth / paid END AS vwap, volume
FROM g
"""

ANOMALY_OUTCOMES_SQL = """
WITH t AS (
  SELECT seq, symbol, event_time, price, epoch_us(event_time) // 3600000000 AS h FROM landed_ticks WHERE price IS NOT NULL),
s AS (SELECT *, avg(price) OVER w AS m, stddev_samp(price) OVER w AS sd, sum(price) OVER w AS total, count(*) OVER w AS n
      FROM t WINDOW w AS (PARTITION BY symbol, h)),
a AS (SELECT *, (total - price) / (n - 1) AS usual FROM s WHERE sd > 0 AND abs((price - m) / sd) > 2.0),
f AS (
  SELECT a.*, (SELECT min(row(l.event_time, l.seq, l.price)) FROM t l
               WHERE l.symbol = a.symbol AND l.event_time >= a.event_time + INTERVAL 30 MINUTES) AS l
  FROM a)
SELECT seq, symbol, timezone('UTC', event_time) AS event_time, price, CASE WHEN price > m THEN 'Price spike' ELSE 'Price drop' END AS anomaly_type,
       usual AS usual_price, timezone('UTC', l[1]) AS later_time, l[3] AS later_price, (l[3] - usual) / (price - usual) AS retained
FROM f
"""

FEED_HEALTH_SQL = f"""
WITH m AS (
  SELECT msg_id, stream_partition, arrival_time, count(*) AS copies FROM tick_messages GROUP BY ALL),
v AS (
  SELECT m.*, date_trunc('hour', timezone('UTC', arrival_time)) AS hour, valid,
         CASE WHEN valid THEN epoch_us(arrival_time) - epoch_us(event_time) END AS delay,
         epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (PARTITION BY stream_partition ORDER BY arrival_time)) AS silence
  FROM m JOIN ({VALIDATE_TICKS_SQL}) USING (msg_id))
SELECT stream_partition, hour, sum(copies)::BIGINT AS deliveries, count(*) AS messages, count(*) FILTER (WHERE NOT valid) AS rejected,
       count(*) FILTER (WHERE delay > 60000000) AS late, list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) * 95 + 99) // 100] / 1e6 AS p95_delay,
       max(silence) / 1e6 AS longest_silence
FROM v GROUP BY stream_partition, hour
"""

ROLLUP_REPAIR_SQL = rf"""
WITH r AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, v.event_time, 1 AS kind, msg_id AS id, price, volume,
         timezone('UTC', a.arrival_time) AS landed
  FROM ({VALIDATE_TICKS_SQL}) v JOIN (SELECT DISTINCT msg_id, arrival_time FROM tick_messages) a USING (msg_id) WHERE valid
  UNION ALL
  SELECT symbol, timezone('UTC', event_time), 0, seq, price, volume, timezone('UTC', landed_at) FROM landed_ticks),
s AS (SELECT 'new' AS side, * FROM r UNION ALL SELECT 'old', * FROM r WHERE landed < CAST(event_time AS DATE) + INTERVAL 1 DAY),
k AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY side, symbol, event_time ORDER BY kind DESC, id DESC) = 1),
b AS (
  SELECT side, CAST(event_time AS DATE) AS date, symbol, arg_min(price, event_time) FILTER (WHERE price IS NOT NULL) AS o, max(price) AS h,
         min(price) AS l, arg_max(price, event_time) FILTER (WHERE price IS NOT NULL) AS c, coalesce(sum(volume), 0)::BIGINT AS v
  FROM k GROUP BY ALL HAVING count(price) > 0),
j AS (
  SELECT coalesce(n.date, p.date) AS date, coalesce(n.symbol, p.symbol) AS symbol, n.o, n.h, n.l, n.c, n.v, p.c AS pc, p.v AS pv,
         row(n.o, n.h, n.l, n.c, n.v) IS DISTINCT FROM row(p.o, p.h, p.l, p.c, p.v) AS changed
  FROM (SELECT * FROM b WHERE side = 'new') n FULL OUTER JOIN (SELECT * FROM b WHERE side = 'old') p ON n.date = p.date AND n.symbol = p.symbol)
SELECT date, symbol, o AS open_price, h AS high_price, l AS low_price, c AS close_price, v AS volume,
       CASE WHEN o <> 0 THEN (c - o) / o * 100 END AS price_change_pct, pc AS old_close_price, pv AS old_volume
FROM j WHERE changed
"""
