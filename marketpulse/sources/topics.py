"""Tick messages on topics: encoding ticks as JSON and publishing them.

A topic is a Kafka topic when bootstrap servers are given, otherwise a folder
of JSON-lines files with one ``value`` per message (useful where no broker is
reachable, and readable back as a message stream). Messages carry no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO-8601 tick time without a zone, with microseconds.
TICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def encode_ticks(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """One JSON message per tick: keys symbol, timestamp, price, volume, bid,
    ask; NULL measures written as JSON null, never omitted."""
    body = F.struct(
        F.col("symbol"),
        F.date_format(time_col, TICK_TIME_FORMAT).alias("timestamp"),
        F.col("price"), F.col("volume"), F.col("bid"), F.col("ask"),
    )
    return ticks.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None,
            folder: str | None = None) -> None:
    """Write the ``value`` column of ``messages`` to ``topic``."""
    values = messages.select(F.col("value").cast("string").alias("value"))
    if bootstrap_servers:
        (values.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
               .option("topic", topic).save())
        return
    if not folder:
        raise ValueError("publish needs bootstrap_servers or a folder")
    values.write.mode("append").text(f"{folder.rstrip('/')}/{topic}")
