"""Minute bars that stay exact across restarts and late messages.

Spark's watermark drops a tick whose window has already been emitted, so the
bars of a stream depend on where its micro-batches (or a stop and restart)
fall. This writer has no watermark. It keeps two tables, both partitioned by
the hour of the window:

* the ticks received so far, each batch's in partitions of its own, so that a
  batch that runs again replaces what it wrote;
* the bars. A batch computes the hours that its ticks fall in anew from the
  stored ticks and replaces them, so a late tick corrects its bar, however old.

After any sequence of batches, each bar covers every tick received for it, and
a message delivered twice counts once. A batch reads and writes the hours that
it brought ticks for and no others. Stored ticks must be kept for as long as
late ones are to be taken up: the bars of an hour hold what its stored ticks say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timing
from ..operators import bars as B
from ..sources import tables as TB
from ..sources import writers as W
from .bars import decoded_ticks
from .sinks import HOUR_COLUMN, window_hour

STORE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField(HOUR_COLUMN, T.StringType()),
    T.StructField("epoch", T.LongType()),
])
BARS_STORED = T.StructType([*TB.BARS.fields, T.StructField(HOUR_COLUMN, T.StringType())])


def _paths(root: str) -> tuple[str, str]:
    r = root.rstrip("/")
    return f"{r}/ticks", f"{r}/bars"


def _stored_ticks(spark: SparkSession, path: str, hours: list[str]) -> DataFrame:
    """The ticks of some hours; no other folder is listed."""
    folders = [f"{path}/{HOUR_COLUMN}={h}" for h in hours]
    return spark.read.schema(STORE).option("basePath", path).parquet(*folders)


def exact_bars_writer(root: str, size: str = "1 minute"):
    """A ``foreachBatch`` function maintaining exact bars of length ``size`` below ``root``."""
    ticks_path, bars_path = _paths(root)

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        ticks = (decoded_ticks(batch).withColumn(HOUR_COLUMN, window_hour(F.window("event_time", size).start))
                 .withColumn("epoch", F.lit(epoch_id).cast("bigint")).select(*STORE.fieldNames()))
        with W.staged(spark, ticks) as new:
            hours = [r[0] for r in new.select(HOUR_COLUMN).distinct().collect()]
            if not hours:
                return
            (W.balanced(new, HOUR_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(HOUR_COLUMN, "epoch").parquet(ticks_path))
        bars = B.window_stats(_stored_ticks(spark, ticks_path, hours).dropDuplicates(["msg_id"]), size)
        W.replace_partitions(bars.withColumn(HOUR_COLUMN, window_hour()), bars_path, HOUR_COLUMN)

    return write


def start_exact_bars(messages: DataFrame, root: str, trigger: dict | None = None):
    """Start the exact bar query on a message stream; returns the StreamingQuery."""
    return (messages.writeStream.foreachBatch(exact_bars_writer(root))
            .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_exact_bars(spark: SparkSession, root: str, closed_for: str | None = None) -> DataFrame:
    """The exact bar table, the newest windows included (empty before any tick came).

    With ``closed_for``, such as ``1 minute``, only bars whose window ended at
    least that long before the latest tick.
    """
    ticks_path, bars_path = _paths(root)
    if not TB.path_exists(spark, bars_path):
        return spark.createDataFrame([], TB.BARS)
    bars = spark.read.schema(BARS_STORED).parquet(bars_path).select(*TB.BARS.fieldNames())
    if closed_for is None:
        return bars
    newest = _stored_ticks(spark, ticks_path, [max(W.partition_values(spark, ticks_path, HOUR_COLUMN))])
    # As a number: a timestamp would pass through the local time of this process, which repeats an hour each autumn.
    latest = newest.agg(F.max(F.unix_micros("event_time"))).first()[0]
    return bars.where(F.unix_micros("window_end") <= latest - timing.interval_seconds(closed_for) * 1_000_000)
