"""Market figures for each symbol and day: price trends, spreads and average prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_trends(closes: DataFrame) -> DataFrame:
    """Moving averages, volatility and distance from the 52-week high for daily closes (symbol, date, close_price).

    Averages over 20 and 50 dates and the deviation of 20 daily changes are NULL
    while there are fewer; the high takes whatever history there is. A row depends
    on earlier dates only. A task holds one symbol's days, at most some 250 a year.
    """
    days = Window.partitionBy("symbol").orderBy("date")

    def latest(n: int) -> Window:
        return days.rowsBetween(1 - n, 0)

    year = Window.partitionBy("symbol").orderBy(F.unix_date("date")).rangeBetween(-363, 0)
    close = F.col("close_price")
    changes = closes.withColumn("change", F.try_divide(close, F.lag("close_price").over(days)) - 1)
    averages = {f"average_{n}": F.when(F.count("close_price").over(latest(n)) == n, F.avg("close_price").over(latest(n))) for n in (20, 50)}
    volatility = F.when(F.count("change").over(latest(20)) == 20, F.stddev_samp("change").over(latest(20)))
    trends = changes.withColumns({**averages, "volatility_20": volatility, "high_52w": F.max("close_price").over(year)})
    below = F.try_divide(F.col("high_52w") - close, F.col("high_52w")) * 100
    return trends.select("symbol", "date", "close_price", *averages, "volatility_20", "high_52w", below.alias("below_high_pct"))


def liquidity(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: time-weighted spread in percent, crossed quotes, average price per share and volume.

    A quote (a positive bid not above its ask) stands until the next one of that
    day; the last one stands for no time. Quotes follow each other within an hour
    first, and the hours of a day are then joined up, so a busy symbol's day is
    spread over tasks.
    """
    bid, ask = F.col("bid"), F.col("ask")
    is_quote = F.coalesce((bid > 0) & (bid <= ask), F.lit(False))
    t = ticks.select("symbol", F.date_trunc("hour", "event_time").alias("hour"), F.unix_micros("event_time").alias("at"), "seq",
                     "price", "volume", "bid", "ask", is_quote.alias("quote"))
    following = Window.partitionBy("symbol", "hour", "quote").orderBy("at", "seq")
    spread = F.when(F.col("quote"), (ask - bid) / ((ask + bid) / 2) * 100)
    timed = t.withColumns({"spread": spread, "stands": F.when(F.col("quote"), F.lead("at").over(following) - F.col("at"))})
    paid = F.when(F.col("price").isNotNull(), F.col("volume"))
    quote_at = F.when(F.col("quote"), F.struct("at", "seq"))
    hours = timed.groupBy("symbol", F.to_date("hour").alias("date"), "hour").agg(
        F.sum(F.col("spread") * F.col("stands")).alias("weighted"), F.sum("stands").alias("stood"),
        F.min(F.when(F.col("quote"), F.col("at"))).alias("first"), F.max_by(F.struct("at", "spread"), quote_at).alias("last"),
        F.count_if(bid > ask).alias("crossed"), F.sum(F.col("price") * paid).alias("worth"), F.sum(paid).alias("paid"), F.sum("volume").alias("volume"))
    later = Window.partitionBy("symbol", "date").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    overnight = F.first("first", ignorenulls=True).over(later) - F.col("last.at")
    joined = hours.withColumn("rest", F.coalesce(overnight, F.lit(0)))
    stood = F.sum(F.coalesce("stood", F.lit(0)) + F.col("rest"))
    weighted = F.sum(F.coalesce("weighted", F.lit(0.0)) + F.coalesce(F.col("last.spread") * F.col("rest"), F.lit(0.0)))
    return joined.groupBy("date", "symbol").agg(
        F.try_divide(weighted, stood).alias("spread_pct"), F.sum("crossed").alias("crossed_quotes"),
        F.try_divide(F.sum("worth"), F.sum("paid")).alias("vwap"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"))
