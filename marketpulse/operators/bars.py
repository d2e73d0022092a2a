"""Bars: windowed tick statistics and OHLCV roll-ups.

Windows are half-open ``[start, start + size)`` and aligned to the epoch in
UTC, as produced by Spark's ``window``. Every aggregation here is a hash
aggregate with a map-side partial step, so the shuffle carries one partial row
per (group, input partition), not the ticks. Groups are (symbol, window) or
(symbol, day): a symbol that carries a large share of all ticks is spread over
its many windows, so no single task receives it whole.

Open and close are taken with ``min_by``/``max_by`` keyed on event time, with
the key set to NULL for ticks without a price so those ticks are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers as N


def _flatten_window(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.col("window.start"))
              .withColumn("window_end", F.col("window.end"))
              .drop("window"))


def _priced(ts: str = "event_time") -> Column:
    """Ordering key that is NULL for ticks without a price."""
    return F.when(F.col("price").isNotNull(), F.col(ts))


BAR_COLUMNS = ["window_start", "window_end", "symbol", "avg_price", "max_price",
               "min_price", "avg_volume", "price_stddev", "tick_count"]


def window_stats(ticks: DataFrame, size: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Per symbol and tumbling window: price mean, max, min, mean volume,
    sample price deviation (NULL below two prices) and tick count.

    NULL prices and volumes are left out of their aggregates; ``tick_count``
    counts every tick. Works unchanged on a streaming frame.
    """
    agg = ticks.groupBy(F.window(time_col, size).alias("window"), "symbol").agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.avg("volume").alias("avg_volume"),
        F.stddev_samp("price").alias("price_stddev"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return _flatten_window(agg).select(*BAR_COLUMNS)


def sliding_price_change(
    ticks: DataFrame,
    size: str = "5 minutes",
    slide: str = "1 minute",
    order_cols: tuple[str, ...] = ("event_time",),
) -> DataFrame:
    """Per symbol and sliding window: first and last price by event time and
    their percent change, rounded half away from zero to 2 places.

    Only ticks with a price take part in start and end; windows holding only
    unpriced ticks still appear with NULLs. ``order_cols`` breaks ties in
    event time (for example by arrival order on a stream).

    On a batch frame, when the size is a multiple of the slide, ticks are
    first reduced to the first and last priced tick of each (symbol, slide
    bucket); only those bucket rows are copied into the ``size / slide``
    windows they belong to, so the fan-out never touches the raw ticks.
    """
    from ..functions.timing import interval_seconds

    key = F.when(F.col("price").isNotNull(), F.struct(*[F.col(c) for c in order_cols]))
    step, span = interval_seconds(slide), interval_seconds(size)
    if ticks.isStreaming or span % step:
        agg = ticks.groupBy(F.window(order_cols[0], size, slide).alias("window"), "symbol").agg(
            F.min_by("price", key).alias("start_price"),
            F.max_by("price", key).alias("end_price"),
        )
        out = _flatten_window(agg)
    else:
        buckets = ticks.groupBy(F.window(order_cols[0], slide).start.alias("_b"), "symbol").agg(
            F.min_by("price", key).alias("_fp"), F.min(key).alias("_fk"),
            F.max_by("price", key).alias("_lp"), F.max(key).alias("_lk"))
        n = span // step
        copies = buckets.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
        start = F.timestamp_seconds(F.unix_seconds("_b") - F.col("_k") * F.lit(step))
        agg = copies.groupBy(start.alias("window_start"), "symbol").agg(
            F.min_by("_fp", "_fk").alias("start_price"),
            F.max_by("_lp", "_lk").alias("end_price"),
        )
        out = agg.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {span} SECONDS"))
    out = out.withColumn("price_change_pct",
                         N.exact_pct_change(F.col("start_price"), F.col("end_price")))
    return out.select("window_start", "window_end", "symbol", "start_price",
                      "end_price", "price_change_pct")


OHLCV_COLUMNS = ["date", "symbol", "open_price", "high_price", "low_price",
                 "close_price", "volume", "price_change_pct"]


def daily_ohlcv(ticks: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per symbol and UTC day: open, high, low, close, volume and percent change.

    Open and close are the prices of the earliest and latest priced ticks;
    volume sums the non-NULL volumes of the day's ticks (0 when none). Days
    without any price are left out. The percent change is unrounded.
    """
    agg = ticks.groupBy(F.to_date(time_col).alias("date"), "symbol").agg(
        F.min_by("price", _priced(time_col)).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", _priced(time_col)).alias("close_price"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
    )
    return (agg.where(F.col("open_price").isNotNull())
               .withColumn("price_change_pct",
                           N.pct_change(F.col("open_price"), F.col("close_price")))
               .select(*OHLCV_COLUMNS))


PERIOD_UNITS = ("week", "month")


def period_ohlcv(daily: DataFrame, units: tuple[str, ...] = PERIOD_UNITS) -> DataFrame:
    """Weekly (Monday-based) and monthly bars from daily summary rows, dated at
    the period's first day. A period still running holds the days it has.

    The units are produced in one pass: each daily row is tagged with every
    unit and a single aggregation groups by (unit, symbol, period start).
    """
    for u in units:
        if u not in PERIOD_UNITS:
            raise ValueError(f"unit must be one of {PERIOD_UNITS}, not {u!r}")
    tagged = daily.withColumn("unit", F.explode(F.array(*[F.lit(u) for u in units])))
    start = F.to_date(F.when(F.col("unit") == "week", F.date_trunc("week", "date"))
                       .otherwise(F.date_trunc("month", "date")))
    agg = tagged.groupBy("unit", start.alias("date"), "symbol").agg(
        F.min_by("open_price", "date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "date").alias("close_price"),
        F.sum("volume").cast("bigint").alias("volume"),
    )
    return agg.withColumn(
        "price_change_pct", N.pct_change(F.col("open_price"), F.col("close_price"))
    ).select("unit", *OHLCV_COLUMNS)


def hourly_means(bars: DataFrame) -> DataFrame:
    """Bars averaged per UTC hour, each bar counting once whatever its tick count."""
    return (bars.groupBy("symbol", F.date_trunc("hour", "window_start").alias("timestamp"))
                .agg(F.avg("avg_price").alias("price"), F.avg("avg_volume").alias("volume")))
