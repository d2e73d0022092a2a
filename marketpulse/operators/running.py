"""Running totals and as-of joins over long orders.

A window that runs over all rows of a key puts the key into one task, and a busy
symbol can hold a tenth of all ticks. Here the order of a key is cut into
buckets, such as hours or price ranges. Rows run within their bucket, and each
bucket starts with what the earlier ones carry over, which is worked out from one
row for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timing import interval_seconds

#: How to aggregate a bucket, and how to add what earlier buckets carry over.
TOTALS = {
    "sum": (F.sum, lambda carried, own: F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running_totals(rows: DataFrame, by: list[str], bucket: str, order: list[str], **totals: tuple[str, str]) -> DataFrame:
    """Adds columns with totals over all rows of the same ``by`` up to each row in the order (bucket, \\*order).

    ``totals`` names each new column with a kind (``sum``, ``min`` or ``max``) and
    the column that it runs over. NULLs are left out. Rows with a NULL in ``by``
    form a key of their own.
    """
    within = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*by, bucket).agg(*[TOTALS[kind][0](column).alias(f"_{name}") for name, (kind, column) in totals.items()])
    carried = buckets.select(*[F.col(c).alias(f"_by_{c}") for c in (*by, bucket)],
                             *[TOTALS[kind][0](f"_{name}").over(before).alias(f"_{name}") for name, (kind, _) in totals.items()])
    run = rows.withColumns({name: TOTALS[kind][0](column).over(within) for name, (kind, column) in totals.items()})
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in (*by, bucket)]
    return run.join(carried, same).select(
        *rows.columns, *[TOTALS[kind][1](F.col(f"_{name}"), F.col(name)).alias(name) for name, (kind, _) in totals.items()])


def as_of_join(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str,
               ties: tuple[str, ...] = (), forward: bool = False, bucket: str = "1 hour") -> DataFrame:
    """``left`` with ``match``, the row of ``right`` with the same ``on`` and the latest time not after the left one.

    With ``forward`` it is the earliest time not before the left one. Of several
    such rows the one with the greatest ``ties`` counts. Left rows without a match
    stay, with NULL; a NULL key or time matches nothing. The order is cut into
    buckets of the given length.
    """
    def order(time: str) -> Column:
        return F.unix_micros(time) * (-1 if forward else 1)

    best = F.struct(order(right_time).alias("order"), *[F.col(c) for c in ties], *[F.col(c) for c in right.columns if c not in (on, *ties)])
    wanted = left.where(F.col(on).isNotNull()).select(on).distinct()
    found = right.where(F.col(right_time).isNotNull()).join(wanted, on, "left_semi").select(
        F.col(on).alias("key"), order(right_time).alias("order"), F.lit(0).alias("side"), best.alias("right"))
    asked = left.select(F.col(on).alias("key"), order(left_time).alias("order"), F.lit(1).alias("side"), F.struct("*").alias("left"))
    both = found.unionByName(asked, allowMissingColumns=True).withColumn(
        "bucket", F.floor(F.col("order") / (interval_seconds(bucket) * 1_000_000)))
    matched = running_totals(both, ["key"], "bucket", ["order", "side"], match=("max", "right")).where(F.col("side") == 1)
    return matched.select("left.*", F.when(F.col("key").isNotNull() & F.col("order").isNotNull(), F.col("match")).alias("match"))
