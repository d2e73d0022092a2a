"""Landing the tick stream in the raw tick table.

Each micro-batch is validated strictly; rejected messages go to a quarantine
folder with their payload and reason, valid ticks are merged into the raw
table with last-write-wins on (symbol, event_time): the newest message
replaces price, volume, bid and ask, an explicit NULL included. The raw table
keeps the winning msg_id and its arrival time, so a late copy of an older
message can never overwrite a newer one, which makes the merge independent of
batch boundaries and safe to replay.

The newest message is the one with the highest msg_id. Message ids of a Kafka
topic rise within a partition only, so there the arrival time comes first
(``by_arrival``).

A stream's own store is partitioned by event hour, and a batch rewrites only
the hours it touches. The table that the batch jobs share is partitioned by
event date, which retention expires as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import decode as D
from ..operators import upserts as U
from ..sources import writers as W
from ..sources.tables import RAW_TICKS

TICK_COLUMNS = ["symbol", "event_time", "price", "volume", "bid", "ask"]


def _partition(part_col: str) -> Column:
    """Partition value of a tick: its UTC hour or date."""
    formats = {"event_hour": "yyyy-MM-dd'T'HH", "event_date": "yyyy-MM-dd"}
    return F.date_format("event_time", formats[part_col])


def _read(spark: SparkSession, path: str, part_col: str) -> DataFrame:
    return spark.read.schema(T.StructType(RAW_TICKS.fields + [T.StructField(part_col, T.StringType())])).parquet(path)


def load_raw_store(landed: DataFrame, path: str, part_col: str = "event_hour") -> None:
    """Write an existing raw tick table (``landed_ticks`` columns) as the raw store."""
    rows = landed.withColumn("msg_id", F.lit(None).cast("bigint")).select(*RAW_TICKS.fieldNames())
    W.balanced(rows.withColumn(part_col, _partition(part_col)), part_col).write \
        .mode("overwrite").partitionBy(part_col).parquet(path)


def read_raw_store(spark: SparkSession, path: str, part_col: str = "event_hour") -> DataFrame:
    """The raw table, one row per (symbol, event_time), as the tick columns."""
    return _read(spark, path, part_col).select(*TICK_COLUMNS)


def merge_ticks(spark: SparkSession, updates: DataFrame, path: str, part_col: str = "event_hour",
                by_arrival: bool = False) -> None:
    """Last-write-wins merge of ``decode.landing_ticks`` or ``landed_ticks`` rows into the raw store at ``path``."""
    absent = {c: F.lit(None).cast("bigint") for c in ("seq", "msg_id") if c not in updates.columns}
    rows = updates.withColumns(absent).select(*RAW_TICKS.fieldNames())
    parts = [r[0] for r in rows.select(_partition(part_col)).distinct().collect()]
    if not parts:
        return
    stored = _read(spark, path, part_col).where(F.col(part_col).isin(parts)).drop(part_col)
    order = ["landed_at", "msg_id", "seq"] if by_arrival else ["msg_id", "seq"]
    both = stored.unionByName(rows).withColumn("_order", F.struct(*order))
    merged = U.latest_per_key(both, ["symbol", "event_time"], ["_order"]).select(*RAW_TICKS.fieldNames())
    W.rewrite_partitions(spark, merged.withColumn(part_col, _partition(part_col)), path, part_col)


def land_batch(store_path: str, quarantine_path: str, by_arrival: bool = False):
    """A ``foreachBatch`` function landing one micro-batch of tick messages."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        # Decoded once; rejects and ticks are then told apart in the staged rows.
        with W.staged(batch.sparkSession, D.landing_verdicts(batch)) as verdicts:
            (verdicts.where(~F.col("valid")).select("msg_id", "payload", "reason")
                .write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch_id={epoch_id}"))
            merge_ticks(batch.sparkSession, verdicts.where("valid"), store_path, by_arrival=by_arrival)

    return write


def start_landing(messages: DataFrame, store_path: str, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None, by_arrival: bool = False):
    """Start the landing query on a message stream; returns the StreamingQuery.

    Set ``by_arrival`` for a Kafka topic.
    """
    writer = (messages.writeStream.foreachBatch(land_batch(store_path, quarantine_path, by_arrival))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()

