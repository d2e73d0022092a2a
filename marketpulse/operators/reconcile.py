"""Comparison of two copies of the same data, and of two versions of one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_sides(left: DataFrame, right: DataFrame, key: list[str], values: list[str], left_order: str, right_order: str) -> DataFrame:
    """One row per ``key`` with the ``left`` and ``right`` values (NULL where a side has none) and a ``status``.

    Of several rows of a side with the same key, the one with the greatest order
    counts. The status is ``left_only``, ``right_only``, ``equal`` or ``differing``;
    two NULLs are equal. Both sides are grouped in one pass, so the key is
    shuffled once and repeated rows are reduced before that.
    """
    def side(rows: DataFrame, name: str, order: str) -> DataFrame:
        return rows.select(*key, F.struct(F.col(order).alias("order"), F.struct(*values).alias("values")).alias(name))

    both = side(left, "left", left_order).unionByName(side(right, "right", right_order), allowMissingColumns=True)
    pairs = both.groupBy(*key).agg(F.max("left").alias("left"), F.max("right").alias("right"))
    status = (F.when(F.col("right").isNull(), F.lit("left_only")).when(F.col("left").isNull(), F.lit("right_only"))
               .when(F.col("left.values").eqNullSafe(F.col("right.values")), F.lit("equal")).otherwise(F.lit("differing")))
    return pairs.select(*key, F.col("left.values").alias("left"), F.col("right.values").alias("right"), status.alias("status"))


def restated(history: DataFrame) -> DataFrame:
    """Bars whose close or volume differs between their earliest and their latest download.

    Where a download holds a bar more than once, its highest close and its
    highest non-NULL volume count. One aggregation finds both versions: the
    download time leads each ordering, and the highest value follows.
    """
    fetched = F.col("fetched_at")
    bars = history.groupBy("symbol", "interval", "bar_date").agg(
        F.min(F.struct(fetched, -F.col("close"))).alias("first_close"),
        F.min(F.struct(fetched, F.col("volume").isNull(), -F.col("volume"))).alias("first_volume"),
        F.max(F.struct(fetched, F.col("close"))).alias("last_close"),
        F.max(F.struct(fetched, F.col("volume"))).alias("last_volume"))
    versions = bars.select(
        "symbol", "interval", "bar_date", (-F.col("first_close.col2")).alias("old_close"), F.col("last_close.close").alias("new_close"),
        (-F.col("first_volume.col3")).alias("old_volume"), F.col("last_volume.volume").alias("new_volume"))
    return versions.where(~(F.col("old_close").eqNullSafe(F.col("new_close")) & F.col("old_volume").eqNullSafe(F.col("new_volume"))))
