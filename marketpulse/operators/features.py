"""Anomaly and price-model features.

* :func:`daily_features` from daily summary rows: percent change, range,
  range percent of open and volume change.
* :func:`intraday_features` from minute bars: range, range percent of the
  average price, volume change and normalised deviation.
* :func:`assemble_features` builds the price model's feature array per bar.

Volume change compares a row with its symbol's previous row. For minute bars
the previous row is found within each (symbol, day) and, for a day's first
bar, from a one-row-per-day table of each day's last bar, so the ordering is
done per (symbol, day) and never sorts a whole symbol's history in one task.
Undefined features (NULL inputs, division by zero) are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _defined(c: Column) -> Column:
    """``c`` with NULL and NaN replaced by 0."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def _ratio_pct(num: Column, den: Column) -> Column:
    return _defined(F.try_divide(num, den) * F.lit(100.0))


def _change(cur: Column, prev: Column) -> Column:
    """``cur / prev - 1``; 0 when there is no previous value or it is 0."""
    return _defined(F.try_divide(cur, prev) - F.lit(1.0))


def previous_value(rows: DataFrame, part: str, order: str, value: str,
                   day: Column | None = None) -> DataFrame:
    """Add ``_prev``: ``value`` of the previous row of the same ``part`` by ``order``.

    With ``day`` given the ordering runs per (part, day), and each day's
    first row takes the previous day's last value from a per-day table.
    """
    if day is None:
        w = Window.partitionBy(part).orderBy(order)
        return rows.withColumn("_prev", F.lag(value).over(w))
    d = rows.withColumn("_day", day)
    w = Window.partitionBy(part, "_day").orderBy(order)
    d = d.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy(part, "_day").agg(F.max_by(value, order).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(part).orderBy("_day")))
    d = d.join(carry.select(part, "_day", "_carry"), [part, "_day"])
    return (d.withColumn("_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
             .drop("_day", "_first", "_carry"))


DAILY_FEATURES = ("price_change_pct", "price_range_pct", "volume_change")


def daily_features(summary: DataFrame) -> DataFrame:
    """Daily anomaly features per (symbol, date) of the given summary rows.

    The first row of each symbol has volume change 0, even when older rows
    exist outside the rows given.
    """
    d = previous_value(summary, "symbol", "date", "volume")
    rng = F.col("high_price") - F.col("low_price")
    return d.select(
        "symbol", "date",
        _defined(F.col("price_change_pct")).alias("price_change_pct"),
        _defined(rng).alias("price_range"),
        _ratio_pct(rng, F.col("open_price")).alias("price_range_pct"),
        _change(F.col("volume").cast("double"), F.col("_prev").cast("double")).alias("volume_change"),
    )


INTRADAY_FEATURES = ("price_range_pct", "volume_change", "price_stddev_norm")


def intraday_features(bars: DataFrame) -> DataFrame:
    """Minute-bar anomaly features per (symbol, window_start) of the given bars."""
    d = previous_value(bars, "symbol", "window_start", "avg_volume",
                       day=F.to_date("window_start"))
    rng = F.col("max_price") - F.col("min_price")
    return d.select(
        "symbol", "window_start", "window_end",
        _defined(rng).alias("price_range"),
        _ratio_pct(rng, F.col("avg_price")).alias("price_range_pct"),
        _change(F.col("avg_volume"), F.col("_prev")).alias("volume_change"),
        _ratio_pct(F.col("price_stddev"), F.col("avg_price")).alias("price_stddev_norm"),
    )


def assemble_features(bars: DataFrame) -> DataFrame:
    """The price model's features per bar: [avg_price, avg_volume, price_stddev],
    a NULL deviation as 0; bars without a mean price or volume are left out."""
    b = bars.where(F.col("avg_price").isNotNull() & F.col("avg_volume").isNotNull())
    return b.select("symbol", "window_start", F.array(
        F.col("avg_price"), F.col("avg_volume"),
        F.coalesce(F.col("price_stddev"), F.lit(0.0))).alias("features"))


def label_intraday(features: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Kind of a flagged intraday anomaly: 'Price volatility' when the unscaled
    range percent exceeds ``threshold``, else 'Volume spike'."""
    return features.withColumn(
        "anomaly_type", F.when(F.col("price_range_pct") > F.lit(threshold), F.lit("Price volatility"))
                         .otherwise(F.lit("Volume spike")))


def scaler_fit(features: DataFrame, columns=DAILY_FEATURES) -> DataFrame:
    """Per symbol and feature: mean, population deviation (0 becomes 1) and n.

    One hash aggregation by symbol computes every feature's moments with a
    map-side partial step; the result is then unpivoted to one row per
    (symbol, feature).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__sd")]
    g = features.groupBy("symbol").agg(*aggs)
    rows = g.select("symbol", "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("sd")) for c in columns])).alias("x"))
    return rows.select("symbol", "x.feature", "x.mean",
                       F.when(F.col("x.sd") == 0, F.lit(1.0)).otherwise(F.col("x.sd")).alias("scale"),
                       "n")


def scaler_apply(features: DataFrame, stats: DataFrame, columns=DAILY_FEATURES) -> DataFrame:
    """Standardise feature rows with stored per-symbol statistics.

    Rows of symbols without statistics are left out. The statistics are
    pivoted to one row per symbol and joined on symbol.
    """
    wide = stats.groupBy("symbol").agg(*[
        F.first(F.when(F.col("feature") == c, F.struct("mean", "scale")), ignorenulls=True).alias(c)
        for c in columns])
    j = features.join(wide.select("symbol", *[F.col(c).alias(f"_{c}") for c in columns]), "symbol")
    return j.select(*[c for c in features.columns if c not in columns],
                    *[((F.col(c) - F.col(f"_{c}.mean")) / F.col(f"_{c}.scale")).alias(c)
                      for c in columns])
