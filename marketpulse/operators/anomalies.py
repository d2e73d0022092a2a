"""Z-score anomalies: ticks far from their window's mean price.

Each priced tick is compared with the mean and sample deviation of the priced
ticks of its own (symbol, window), itself included. The window statistics are
computed with a partial hash aggregate and joined back to the ticks on
(symbol, window_start) rather than with an analytic window function, so the
work for one window is never pinned to one task: under adaptive execution a
window holding a large share of the ticks is split by the skew-join handling
while its one statistics row is replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ZSCORE_COLUMNS = ["symbol", "event_time", "price", "window_start", "window_end",
                  "price_z_score", "anomaly_score", "anomaly_type"]


def zscore_anomalies(
    ticks: DataFrame,
    size: str = "1 minute",
    threshold: float = 2.0,
    extra_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Ticks with ``abs(z) > threshold``; score ``10 * abs(z)``, type spike or drop.

    A window whose deviation is NULL (one price) or 0 flags nothing.
    ``extra_cols`` are carried from the tick rows (for example ``msg_id``).
    """
    priced = (ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))
                   .withColumn("window", F.window("event_time", size))
                   .select("symbol", "event_time", "price", *extra_cols,
                           F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end")))
    stats = priced.groupBy("symbol", "window_start").agg(
        F.avg("price").alias("_mean"), F.stddev_samp("price").alias("_sd"))
    stats = stats.where(F.col("_sd") > 0)
    z = (F.col("price") - F.col("_mean")) / F.col("_sd")
    scored = priced.join(stats, ["symbol", "window_start"]).withColumn("price_z_score", z)
    flagged = scored.where(F.abs("price_z_score") > F.lit(threshold))
    return flagged.select(
        *ZSCORE_COLUMNS[:5], "price_z_score",
        (F.abs("price_z_score") * 10).alias("anomaly_score"),
        F.when(F.col("price_z_score") > 0, F.lit("Price spike"))
         .otherwise(F.lit("Price drop")).alias("anomaly_type"),
        *extra_cols,
    )


STORED_COLUMNS = ["window_start", "window_end", "symbol", "price_z_score",
                  "anomaly_score", "anomaly_type"]


def per_window(anomalies: DataFrame) -> DataFrame:
    """One stored anomaly per (symbol, window): the tick with the largest
    ``abs(z)``, the earliest on ties."""
    rank = F.struct(F.abs("price_z_score"), -F.unix_micros("event_time"))
    best = F.struct(*[F.col(c) for c in ("window_end", "price_z_score",
                                          "anomaly_score", "anomaly_type")])
    agg = anomalies.groupBy("symbol", "window_start").agg(F.max_by(best, rank).alias("b"))
    return agg.select("window_start", "b.window_end", "symbol", "b.price_z_score",
                      "b.anomaly_score", "b.anomaly_type")


def top_anomalies(
    stored: DataFrame,
    since,
    k: int = 10,
    symbol: str | None = None,
) -> DataFrame:
    """The ``k`` highest-scoring stored anomalies with ``window_start >= since``,
    as (timestamp, symbol, anomaly_score, anomaly_type), score descending.

    Ties go to the earlier window, then the smaller symbol. Spark plans the
    ordered limit as a per-partition top-k followed by one merge of
    ``k * partitions`` rows, so no task sorts the whole input.
    """
    df = stored.where(F.col("window_start") >= F.lit(since).cast("timestamp"))
    if symbol is not None:
        df = df.where(F.col("symbol") == F.lit(symbol))
    top = df.orderBy(F.col("anomaly_score").desc(), "window_start", "symbol").limit(k)
    return top.select(F.col("window_start").alias("timestamp"), "symbol",
                      "anomaly_score", "anomaly_type")


def top_by_day(stored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring stored anomalies of every UTC day, with their ``rank`` from 1.

    Ties go to the earlier window, then the smaller symbol. Spark keeps the first
    ``k`` rows of a day in each partition before it shuffles them.
    """
    days = stored.withColumn("date", F.to_date("window_start"))
    best = Window.partitionBy("date").orderBy(F.col("anomaly_score").desc(), "window_start", "symbol")
    return days.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "date", "rank", F.col("window_start").alias("timestamp"), "symbol", "anomaly_score", "anomaly_type")
