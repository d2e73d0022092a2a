"""Bars as moments: figures of a group of ticks that can be merged later.

A finished bar cannot take up a late tick, because its mean and deviation no
longer say how many prices they stand for. Its moments can: the count, mean and
sum of squared deviations of two groups of prices give those of both together,
without the prices. Squared deviations are merged, not sums of squares, so no
digits cancel however close the prices lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bars import BAR_COLUMNS

MOMENT_COLUMNS = ["ticks", "prices", "mean_price", "squares", "max_price", "min_price", "volumes", "volume"]


def bar_moments(ticks: DataFrame, size: str = "1 minute", by: tuple[str, ...] = ()) -> DataFrame:
    """Moments per symbol, tumbling window and the columns ``by``."""
    return ticks.groupBy("symbol", F.window("event_time", size).start.alias("window_start"), *by).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("price").alias("prices"),
        F.avg("price").alias("mean_price"),
        (F.var_pop("price") * F.count("price")).alias("squares"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count("volume").alias("volumes"),
        F.sum("volume").alias("volume"),
    )


def _merge(a: Column, b: Column) -> Column:
    """Price moments of two groups together; ``b`` has at least one price."""
    prices = a["prices"] + b["prices"]
    share = b["prices"] / prices
    apart = b["mean_price"] - a["mean_price"]
    return F.struct(prices.alias("prices"), (a["mean_price"] + apart * share).alias("mean_price"),
                    (a["squares"] + b["squares"] + apart * apart * a["prices"] * share).alias("squares"))


def merged_bars(moments: DataFrame, size: str = "1 minute") -> DataFrame:
    """The bars that all ticks behind ``moments`` make together, one per symbol and window.

    A bar has few rows of moments, one for each batch that brought ticks for it.
    They are merged in order of their values, so the result does not depend on
    the order of arrival.
    """
    part = F.struct("prices", "mean_price", "squares")
    parts = F.array_sort(F.collect_list(F.when(F.col("prices") > 0, part)))
    none = F.struct(F.lit(0).cast("bigint").alias("prices"), F.lit(0.0).alias("mean_price"), F.lit(0.0).alias("squares"))
    merged = moments.groupBy("symbol", "window_start").agg(
        F.reduce(parts, none, _merge).alias("p"), F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
        F.try_divide(F.sum("volume"), F.sum("volumes")).alias("avg_volume"), F.sum("ticks").alias("tick_count"))
    return merged.select(
        "*", (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"),
        F.when(F.col("p.prices") > 0, F.col("p.mean_price")).alias("avg_price"),
        F.when(F.col("p.prices") > 1, F.sqrt(F.col("p.squares") / (F.col("p.prices") - 1))).alias("price_stddev"),
    ).select(*BAR_COLUMNS)
