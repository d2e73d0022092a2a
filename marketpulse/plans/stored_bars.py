"""The stored minute-bar table, kept current batch by batch.

Raw ticks expire after a week, but models train on a month of bars and
dashboards show them, so bars are stored in a table of their own. Beside it lies
a table of bar moments, one row for each bar and day on which ticks for it
landed. A batch replaces the moments of its own landing days, which makes it
safe to run again, and the bars of the dates that it touched are merged anew from
their moments. So a tick that lands late corrects its bar even when the other
ticks of that bar are long gone.

Both tables are partitioned by the date of the window. A batch reads and
rewrites only the dates that its ticks fall on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timing
from ..operators import moments as MO
from ..session import use_utc, work_dir
from ..sources import tables as TB
from ..sources import writers as W
from ..streaming import landing as L
from . import maintenance as MT
from .bars import WINDOW_STATS_SQL

MOMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("landed_date", T.DateType()),
    T.StructField("ticks", T.LongType()),
    T.StructField("prices", T.LongType()),
    T.StructField("mean_price", T.DoubleType()),
    T.StructField("squares", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("volumes", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("window_date", T.DateType()),
])


def moments_path(target: str) -> str:
    return TB.table_path(target, "bar_moments")


def stored_bars(spark: SparkSession, target: str, since=None) -> DataFrame:
    """The stored bars below ``target`` (with ``window_start >= since``); empty if there are none yet."""
    path = TB.table_path(target, "stock_analytics")
    if not TB.path_exists(spark, path):
        return spark.createDataFrame([], TB.BARS)
    bars = MT.read_stored(spark, path, "window_date", TB.BARS, since)
    return bars if since is None else bars.where(F.col("window_start") >= F.lit(timing.as_instant(since)))


def add_to_bars(spark: SparkSession, ticks: DataFrame, target: str) -> None:
    """Adds all ticks that landed on some days to the stored bars below ``target``.

    ``ticks`` holds every tick of those landing days, because it replaces what
    an earlier run stored for them.
    """
    landed = F.coalesce(F.to_date("landed_at"), F.lit(dt.date(1970, 1, 1)))
    fresh = MO.bar_moments(ticks.withColumn("landed_date", landed), by=("landed_date",))
    path = moments_path(target)
    with W.staged(spark, fresh.withColumn("window_date", F.to_date("window_start")).select(*MOMENTS.fieldNames())) as new:
        touched = new.agg(F.collect_set("window_date").alias("windows"), F.collect_set("landed_date").alias("landings")).first()
        if not touched["windows"]:
            return
        rows = new
        if TB.path_exists(spark, path):
            others = spark.read.schema(MOMENTS).parquet(path).where(
                F.col("window_date").isin(touched["windows"]) & ~F.col("landed_date").isin(touched["landings"]))
            rows = others.unionByName(new)
        with W.staged(spark, rows) as moments:
            bars = MO.merged_bars(moments).withColumn("window_date", F.to_date("window_start"))
            W.replace_partitions(bars, TB.table_path(target, "stock_analytics"), "window_date")
            W.replace_partitions(moments, path, "window_date")


def add_batch(spark: SparkSession, ticks: DataFrame, target: str) -> None:
    """Adds all ticks that landed on some days to the stored bars and to the stored raw ticks."""
    add_to_bars(spark, ticks, target)
    raw = TB.table_path(target, "stock_raw_data")
    if TB.path_exists(spark, raw):
        L.merge_ticks(spark, ticks, raw, "event_date")
    else:
        L.load_raw_store(ticks, raw, "event_date")


def pending_ticks(spark: SparkSession, landed: DataFrame, target: str, since) -> DataFrame | None:
    """The ticks of every landing day whose ticks are not all in the stored bars yet; None if there is none.

    Days are compared by their number of ticks for windows from ``since`` on, so
    nothing but two columns is read of what was loaded before.
    """
    start = timing.window_ceil(timing.as_instant(since), "1 minute")
    day = F.to_date("landed_at").alias("landed_date")
    there = landed.where(F.col("event_time") >= F.lit(start)).groupBy(day).agg(F.count(F.lit(1)).alias("ticks"))
    if TB.path_exists(spark, moments_path(target)):
        stored = (spark.read.schema(MOMENTS).parquet(moments_path(target))
                       .where((F.col("window_date") >= F.lit(start.date())) & (F.col("window_start") >= F.lit(start)))
                       .groupBy("landed_date").agg(F.sum("ticks").alias("ticks")))
        there = there.join(stored, ["landed_date", "ticks"], "left_anti")
    days = [r["landed_date"] for r in there.collect()]
    return landed.where(F.to_date("landed_at").isin(days)) if days else None


def bar_table_job(spark: SparkSession, base_dir: str, as_of="2025-04-05 00:00:00", tick_days: int = 7, bar_days: int = 30,
                  target: str | None = None) -> DataFrame:
    """The stored minute bars after every landing day's batch.

    Each batch adds the ticks that landed on one day to the stored raw ticks and
    bars, then raw ticks older than ``tick_days`` before that day expire. At the
    end, bars older than ``bar_days`` before ``as_of`` expire. Running a batch, or
    the whole job, again changes nothing.
    """
    use_utc(spark)
    target = target or work_dir(spark, "bars")
    landed = TB.read_table(spark, base_dir, "landed_ticks")
    # Sorted by day once, so that a batch reads its own ticks and not the whole table.
    with W.staged(spark, landed.withColumn("day", F.to_date("landed_at")), "day") as by_day:
        for row in by_day.select("day").distinct().orderBy("day").collect():
            add_batch(spark, by_day.where(F.col("day") == F.lit(row["day"])).drop("day"), target)
            MT.expire(spark, TB.table_path(target, "stock_raw_data"), "event_time",
                      timing.since(timing.as_instant(row["day"]), f"{tick_days} days"), "event_date")
    expire_bars(spark, target, timing.since(as_of, f"{bar_days} days"))
    return stored_bars(spark, target)


def expire_bars(spark: SparkSession, target: str, cutoff) -> None:
    """Removes bars whose window starts before ``cutoff``, and their moments."""
    for path in (TB.table_path(target, "stock_analytics"), moments_path(target)):
        MT.expire(spark, path, "window_start", cutoff, "window_date")


# DuckDB statement of the stored bars with the job's defaults.
BAR_TABLE_JOB_SQL = f"SELECT * FROM ({WINDOW_STATS_SQL}) WHERE window_start >= TIMESTAMP '2025-03-06 00:00:00'"
