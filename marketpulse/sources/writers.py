"""Writing stored tables: keyed appends, partition rewrites, extracts, snapshots.

Parquet has no MERGE or DELETE, so keyed maintenance is expressed as
DataFrame operations followed by one of two write patterns:

* appending only rows whose key is not stored yet (a left-anti join against
  the stored key columns), and
* rewriting only the date partitions a change touches, with dynamic partition
  overwrite; untouched partitions are never read or written.

A rewrite reads the partitions it replaces, so the new contents are first
written to a staging table in the session's shared checkpoint folder, cutting
the lineage back to the files being replaced; the staging table is removed
once the rewrite is done.
Writes raise on failure; nothing is swallowed or only logged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root
from .tables import path_exists


def balanced(rows: DataFrame, part_col: str) -> DataFrame:
    """``rows`` arranged for a write partitioned by ``part_col``.

    The rebalance hint lets adaptive execution gather each partition's rows
    into few tasks, splitting a large partition and merging small ones, so a
    partitioned write produces a few well-sized files per partition rather
    than one file per (task, partition).
    """
    return rows.hint("rebalance", part_col)


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                    part_col: str | None = None) -> None:
    """Append the rows of ``rows`` whose ``key`` is not stored at ``path`` yet
    (partitioned by ``part_col`` when given). Rerunning appends nothing."""
    def write(df: DataFrame, mode: str) -> None:
        if part_col:
            balanced(df, part_col).write.mode(mode).partitionBy(part_col).parquet(path)
        else:
            df.write.mode(mode).parquet(path)

    if not path_exists(spark, path):
        write(rows, "errorifexists")
        return
    stored = spark.read.schema(rows.schema).parquet(path).select(*key)
    with staged(spark, rows.join(stored, key, "left_anti")) as new:
        write(new, "append")


class staged:
    """Context manager: ``df`` written to a staging table below the checkpoint
    root (partitioned by its last column ``part_col`` when given) and read back;
    the staging table is deleted on exit."""

    def __init__(self, spark: SparkSession, df: DataFrame, part_col: str | None = None):
        self.spark = spark
        self.df = df
        self.part_col = part_col
        self.path = f"{checkpoint_root(spark)}/marketpulse/staging-{uuid.uuid4().hex}"

    def __enter__(self) -> DataFrame:
        if self.part_col:
            balanced(self.df, self.part_col).write.mode("errorifexists").partitionBy(self.part_col).parquet(self.path)
        else:
            self.df.write.mode("errorifexists").parquet(self.path)
        return self.spark.read.schema(self.df.schema).parquet(self.path)

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def rewrite_partitions(spark: SparkSession, rows: DataFrame, path: str, part_col: str) -> None:
    """Replace the ``part_col`` partitions of the table at ``path`` present in ``rows``.

    ``rows`` must hold the complete new contents of every partition it
    touches. Partitions absent from ``rows`` keep their files. A partition
    that should become empty is not touched by a dynamic overwrite, so use
    :func:`drop_partitions` for removals.
    """
    with staged(spark, rows) as new:
        replace_partitions(new, path, part_col)


def replace_partitions(rows: DataFrame, path: str, part_col: str) -> None:
    """:func:`rewrite_partitions` for rows that are not read from the table at ``path``."""
    (balanced(rows, part_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col).parquet(path))


def merge_by_key(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
                 part_col: str, schema) -> None:
    """Upsert ``rows`` (which carry ``part_col``) into the table at ``path`` by ``key``.

    Stored rows of the touched partitions whose key is in ``rows`` are
    replaced; everything else stays. Applying the same rows twice gives the
    same table, which makes this a safe micro-batch writer. ``rows`` are read
    more than once and must not come from the table itself.
    """
    parts = [r[0] for r in rows.select(part_col).distinct().collect()]
    if not parts:
        return
    rows = rows.select(*schema.fieldNames())
    if not {str(p) for p in parts}.intersection(partition_values(spark, path, part_col)):
        replace_partitions(rows, path, part_col)
        return
    stored = spark.read.schema(schema).parquet(path).where(F.col(part_col).isin(parts))
    rewrite_partitions(spark, stored.join(rows.select(*key), key, "left_anti").unionByName(rows), path, part_col)


def drop_partitions(spark: SparkSession, path: str, part_col: str, values: list) -> int:
    """Remove whole partitions ``part_col=value`` of the Parquet table at ``path``.

    The table is registered for the statement as an external table over its
    location, and each partition is overwritten with no rows
    (``INSERT OVERWRITE ... PARTITION``), so Spark itself replaces the
    partition's files; dropping the external table afterwards leaves the data.
    """
    values = [v for v in values if v is not None]
    if not values or not path_exists(spark, path):
        return 0
    schema = text_partition_schema(spark, path, part_col)
    data = schema.fields[:-1]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data)
    name = f"marketpulse_expire_{uuid.uuid4().hex[:12]}"
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{part_col}`) "
              f"LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for v in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{part_col}` = '{v}') "
                      f"SELECT {empty} FROM range(0)")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return len(values)


def text_partition_schema(spark: SparkSession, path: str, part_col: str) -> T.StructType:
    """Columns of the table at ``path`` with its partition column last, as text.

    Spark would guess a type from the folder names, and an hour read as a
    timestamp is written back under another name.
    """
    data = [f for f in spark.read.parquet(path).schema.fields if f.name != part_col]
    return T.StructType([*data, T.StructField(part_col, T.StringType())])


def partition_column(spark: SparkSession, path: str) -> str | None:
    """The column that the table at ``path`` is partitioned by; None if it is not."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    folders = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return next((f.getPath().getName().split("=")[0] for f in folders if "=" in f.getPath().getName()), None)


def partition_values(spark: SparkSession, path: str, part_col: str) -> list[str]:
    """Values of ``part_col`` that have a partition folder at ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    prefix = f"{part_col}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(root)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def export_csv(datasets: dict[str, DataFrame], out_dir: str,
               stamp: dt.datetime | None = None) -> list[tuple[str, str, int]]:
    """Write each non-empty dataset as CSV with a header to ``{name}_{yyyyMMdd_HHmmss}``.

    Text is quoted where needed and quotes are escaped by doubling. Returns
    (name, path, row count) for each written dataset; empty ones are skipped.
    """
    stamp = stamp or dt.datetime.now(dt.timezone.utc)
    written = []
    for name, df in datasets.items():
        if df.isEmpty():
            continue
        path = f"{out_dir.rstrip('/')}/{name}_{stamp.strftime('%Y%m%d_%H%M%S')}"
        (df.write.mode("errorifexists").option("header", True).option("quote", '"')
           .option("escape", '"').option("quoteAll", False)
           .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
        spark = df.sparkSession
        count = spark.read.option("header", True).option("escape", '"') \
                     .option("multiLine", True).csv(path).count()
        written.append((name, path, count))
    return written


def snapshot(rows: DataFrame, root: str, snapshot_date: dt.date,
             time_col: str = "event_time") -> str:
    """Write a dated snapshot of ``rows`` partitioned by the UTC date of ``time_col``.

    The snapshot lives in ``{root}/snapshot_date={date}``; writing the same
    date again replaces it.
    """
    path = f"{root.rstrip('/')}/snapshot_date={snapshot_date.isoformat()}"
    out = rows.withColumn("event_date", F.to_date(time_col))
    balanced(out, "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    return path
