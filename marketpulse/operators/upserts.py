"""Keyed merges and retention as DataFrame operations.

These compute the new contents of a keyed table; the writers in
``sources.writers`` put them in place by rewriting only the touched date
partitions. All merges are a union or full outer join followed by one hash
aggregation or join on the key, so they shuffle on the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (NULLs lowest)."""
    others = [c for c in rows.columns if c not in key]
    rank = F.struct(*[F.col(c) for c in order])
    picked = rows.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), rank).alias("r"))
    return picked.select(*key, *[F.col(f"r.{c}").alias(c) for c in others])


def merge_replacing(stored: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows on ``key``; other stored rows stay."""
    kept = stored.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def merge_score_type(stored: DataFrame, updates: DataFrame,
                     window: str = "1 minute") -> DataFrame:
    """Merge anomaly scores into stored anomalies on (window_start, symbol).

    A matched row takes the update's score and type, even NULL, and keeps its
    window_end and z-score; an unmatched update is inserted with
    window_end = window_start + ``window`` and a NULL z-score; unmatched stored
    rows stay. The match is decided by a flag, not by ``coalesce``, so a NULL
    in an update still overwrites.
    """
    key = ["window_start", "symbol"]
    s = stored.withColumn("_s", F.lit(True))
    u = (updates.select(*key, F.col("anomaly_score").alias("_score"),
                        F.col("anomaly_type").alias("_type"))
                .withColumn("_u", F.lit(True)))
    j = s.join(u, key, "full_outer")
    matched = F.col("_u").isNotNull()
    return j.select(
        "window_start",
        F.when(F.col("_s").isNotNull(), F.col("window_end"))
         .otherwise(F.col("window_start") + F.expr(f"INTERVAL {window}")).alias("window_end"),
        "symbol",
        F.col("price_z_score"),
        F.when(matched, F.col("_score")).otherwise(F.col("anomaly_score")).alias("anomaly_score"),
        F.when(matched, F.col("_type")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
    )


def retain(rows: DataFrame, time_col: str, cutoff) -> DataFrame:
    """Rows with ``time_col >= cutoff``; a NULL time survives."""
    t = F.col(time_col)
    return rows.where(t.isNull() | (t >= F.lit(cutoff).cast(rows.schema[time_col].dataType)))
