"""Stored tables: schemas, readers, guarded scans and table creation.

Tables live as Parquet below a base folder, one ``{name}.parquet`` file or
folder per table, or in the Spark catalog. Readers never infer a schema from
data the jobs produce; the declared schemas below are what the
ingest, batch and serving sides agree on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw tick messages as delivered by the message stream.
TICK_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("stream_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# The stored raw tick table; (symbol, event_time) is its key.
LANDED_TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The raw tick table as jobs maintain it: a tick also names the message that it came from.
RAW_TICKS = T.StructType(LANDED_TICKS.fields + [T.StructField("msg_id", T.LongType())])

# One-minute (or other size) bar statistics; (symbol, window_start) is the key.
BARS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("avg_volume", T.DoubleType()),
    T.StructField("price_stddev", T.DoubleType()),
    T.StructField("tick_count", T.LongType()),
])

# Stored anomalies, one per (window_start, symbol).
ANOMALIES = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_z_score", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
])

# Daily (and weekly) summary bars; (symbol, date) is the key.
SUMMARY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("price_change_pct", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("predicted_price", T.DoubleType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("password_hash", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

USER_PREFERENCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert_price_above", T.StringType()),
    T.StructField("alert_price_below", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

WATCHLISTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

WATCHLIST_ITEMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Declared tables: name -> (schema, key columns, partition column or None).
# Keys are enforced by the upsert operators and checked by key_violations;
# Parquet itself has no constraints.
DECLARED_TABLES: dict[str, tuple[T.StructType, tuple[str, ...], str | None]] = {
    "stock_raw_data": (RAW_TICKS, ("symbol", "event_time"), "event_date"),
    "stock_analytics": (BARS, ("window_start", "symbol"), "window_date"),
    "stock_anomalies": (ANOMALIES, ("window_start", "symbol"), "window_date"),
    "stock_predictions": (PREDICTIONS, (), "event_date"),
    "daily_summary": (SUMMARY, ("symbol", "date"), "date"),
    "weekly_summary": (SUMMARY, ("symbol", "date"), None),
    "users": (USERS, ("id",), None),
    "user_preferences": (USER_PREFERENCES, ("id",), None),
    "watchlists": (WATCHLISTS, ("id",), None),
    "watchlist_items": (WATCHLIST_ITEMS, ("id",), None),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: list[str],
    where: Column | None = None,
) -> DataFrame:
    """Read ``columns`` of the Parquet table at ``path`` filtered by ``where``.

    A missing table gives an empty frame with the projected schema instead of
    an error, so dashboards over a fresh deployment show nothing rather than
    fail. The projection and filter reach the Parquet scan (column pruning and
    predicate pushdown), so only the needed columns and row groups are read.
    """
    projected = T.StructType([schema[c] for c in columns])
    if not path_exists(spark, path):
        return spark.createDataFrame([], projected)
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns)


def tick_scan(
    spark: SparkSession,
    path: str,
    lower,
    upper=None,
    symbol: str | None = None,
) -> DataFrame:
    """Stored ticks with ``lower <= event_time < upper`` (and of ``symbol``),
    projected to symbol, event_time, price and volume."""
    cond = F.col("event_time") >= F.lit(lower).cast("timestamp")
    if upper is not None:
        cond = cond & (F.col("event_time") < F.lit(upper).cast("timestamp"))
    if symbol is not None:
        cond = cond & (F.col("symbol") == F.lit(symbol))
    return scan(spark, path, LANDED_TICKS,
                ["symbol", "event_time", "price", "volume"], cond)


def create_tables(spark: SparkSession, root: str,
                  names: list[str] | None = None) -> DataFrame:
    """Create each declared table below ``root`` if it is missing.

    Existing tables are left untouched. Returns one row per table with its
    location, key, partition column and whether this call created it.
    """
    rows = []
    for name in names or list(DECLARED_TABLES):
        schema, key, part = DECLARED_TABLES[name]
        path = table_path(root, name)
        created = False
        if not path_exists(spark, path):
            empty = spark.createDataFrame([], schema)
            if part is None:
                empty.write.mode("errorifexists").parquet(path)
            else:
                if part not in schema.fieldNames():
                    # A date partition derived from the table's time column.
                    empty = empty.withColumn(part, F.lit(None).cast("date"))
                empty.write.mode("errorifexists").partitionBy(part).parquet(path)
            created = True
        rows.append((name, path, ",".join(key), part, created))
    return spark.createDataFrame(
        rows, "table_name string, location string, key string, "
              "partition_column string, created boolean")
