"""Price alerts over the live tick stream.

Each micro-batch is reduced to per-(alert, side) partial results with the
same price-level method as the batch alerts (no alert-by-tick pairing), and
merged into a small state table: counts add, the first crossing is the
minimum of (event_time, msg_id). The state after batch N is written to its
own ``epoch=N`` folder, built from the latest earlier epoch, so replaying a
batch rewrites the same folder and never counts twice.

Counts must not include a message twice. Each batch drops its own copies and
those whose msg_id an earlier batch has logged. The log is partitioned by batch
and by range of msg_id, so a batch reads only the ranges it holds itself, and a
message counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ticks import normalize_symbol
from ..operators import alerts as AL
from ..operators import decode as D
from ..sources import writers as W
from .sinks import msg_block

STATE = T.StructType([
    T.StructField("preference_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("first_event_time", T.TimestampType()),
    T.StructField("first_msg_id", T.LongType()),
    T.StructField("first_price", T.DoubleType()),
    T.StructField("crossing_ticks", T.LongType()),
])


ID_LOG = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("epoch", T.LongType()),
                       T.StructField("msg_block", T.LongType())])


def alert_ticks(messages: DataFrame) -> DataFrame:
    """Decoded messages with normalised symbols, copies included.

    Ticks without a symbol, time or price stay: a filter right behind the decoding
    would be moved below it and decode every message several times.
    """
    return D.decode_ticks(messages).select("msg_id", normalize_symbol(F.col("symbol")).alias("symbol"), "event_time", "price")


def batch_alerts(prefs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Partial alert results of one batch of ticks, in the state's columns; ticks without symbol, time or price are skipped."""
    return AL.price_alerts(prefs, ticks, order_cols=("msg_id",)).select(*STATE.fieldNames())


def latest_state(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The alert state of the latest epoch (before ``before`` when given)."""
    epochs = [int(v) for v in W.partition_values(spark, path, "epoch")]
    if before is not None:
        epochs = [e for e in epochs if e < before]
    if not epochs:
        return spark.createDataFrame([], STATE)
    return spark.read.schema(STATE).parquet(f"{path.rstrip('/')}/epoch={max(epochs)}")


def combine(state: DataFrame, part: DataFrame) -> DataFrame:
    """Merge partial results into the state: counts add, the first crossing is the minimum."""
    key = ["preference_id", "user_id", "symbol", "side"]
    first = F.struct("first_event_time", "first_msg_id", "first_price")
    both = state.unionByName(part).withColumn("_f", first)
    g = both.groupBy(*key).agg(F.min("_f").alias("_f"), F.sum("crossing_ticks").alias("crossing_ticks"))
    return g.select(*key, "_f.first_event_time", "_f.first_msg_id", "_f.first_price",
                    F.col("crossing_ticks").cast("bigint"))


def unseen(batch: DataFrame, log: str, epoch_id: int) -> DataFrame:
    """The batch's ticks that no earlier batch has logged, each once; logs the batch's ids."""
    spark = batch.sparkSession
    batch = batch.dropDuplicates(["msg_id"])
    ids = batch.select("msg_id", msg_block().alias("msg_block"))
    earlier = None
    if W.path_exists(spark, log):
        blocks = [r[0] for r in ids.select("msg_block").distinct().collect()]
        earlier = spark.read.schema(ID_LOG).parquet(log).where(
            (F.col("epoch") < epoch_id) & F.col("msg_block").isin(blocks)).select("msg_id")
    ids.write.mode("overwrite").partitionBy("msg_block").parquet(f"{log}/epoch={epoch_id}")
    return batch if earlier is None else batch.join(earlier, "msg_id", "left_anti")


def alert_batch_writer(prefs: DataFrame, path: str):
    """A ``foreachBatch`` function folding each batch of ticks into the alert state."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # The ticks are decoded once and each later step reads staged rows.
        with W.staged(spark, batch) as ticks:
            if ticks.isEmpty():
                return
            with W.staged(spark, unseen(ticks, f"{path.rstrip('/')}-ids", epoch_id)) as new:
                state = combine(latest_state(spark, path, before=epoch_id), batch_alerts(prefs, new))
                state.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")

    return write


def start_alerts(messages: DataFrame, prefs: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start the streaming alert query; returns the StreamingQuery."""
    return (alert_ticks(messages).writeStream.foreachBatch(alert_batch_writer(prefs, path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Current alert results: one row per (preference, side) that fired."""
    return latest_state(spark, path).select(*AL.ALERT_COLUMNS)
