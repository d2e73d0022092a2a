"""User price alerts and watchlist quotes.

A price alert fires for ticks of its symbol priced strictly above its upper
limit or below its lower limit. Joining every alert to every tick of its
symbol would compare all (alert, tick) pairs of a symbol, which for a busy
symbol with many alerts is quadratic. Instead:

1. ticks are pre-aggregated to one row per (symbol, price level) with the
   level's tick count and earliest tick, collapsing a busy symbol to its
   distinct prices, and alerts with the same limit are resolved once;
2. limits and price levels of a symbol are put in one order (for the
   ``above`` side by descending price, for ``below`` by ascending price, a
   limit sorting before a level at the same price so equality never fires);
3. a running sum of counts and a running minimum of (time, price) over that
   order give each limit the number of crossing ticks and the first
   crossing tick in one pass.

The order of a symbol is cut into price ranges that carry their totals over, so
its levels are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import plain_decimal
from ..functions.ticks import normalize_symbol
from .running import running_totals

#: Price ranges that the levels of one symbol are cut into.
PRICE_RANGES = 64

ALERT_COLUMNS = ["preference_id", "user_id", "symbol", "side", "first_event_time",
                 "first_price", "crossing_ticks"]


def alert_limits(prefs: DataFrame) -> DataFrame:
    """One row per (preference, side) with a usable limit: plain decimal text only."""
    sides = F.array(
        F.struct(F.lit("above").alias("side"), plain_decimal(F.col("alert_price_above")).alias("limit")),
        F.struct(F.lit("below").alias("side"), plain_decimal(F.col("alert_price_below")).alias("limit")))
    x = prefs.select(F.col("id").alias("preference_id"), "user_id",
                     normalize_symbol(F.col("symbol")).alias("symbol"), F.explode(sides).alias("s"))
    return x.select("preference_id", "user_id", "symbol", "s.side", "s.limit").where(
        F.col("limit").isNotNull())


def _in_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` (symbol, side, price) with ``k``, the order of their side, and ``range``, the part of the order that they lie in."""
    spans = rows.groupBy("symbol").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    part = F.coalesce(F.try_divide(F.col("price") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    sign = F.when(F.col("side") == "above", F.lit(-1)).otherwise(F.lit(1))
    return (rows.join(spans, "symbol").withColumns({"k": sign * F.col("price"), "range": sign * F.floor(part * PRICE_RANGES)})
                .drop("low", "high", "price"))


def price_alerts(prefs: DataFrame, ticks: DataFrame, order_cols: tuple[str, ...] = ()) -> DataFrame:
    """Per (preference, side) that fires: first crossing tick and crossing count.

    ``ticks`` has symbol, event_time and price; the first crossing is the one
    with the smallest (event_time, *order_cols), and its ``order_cols`` are
    returned as ``first_<col>``. Alert symbols are trimmed and upper-cased
    before matching; tick symbols are used as given.
    """
    limits = alert_limits(prefs)
    first = F.struct(F.col("event_time"), *[F.col(c) for c in order_cols], F.col("price"))
    levels = (ticks.where(F.col("price").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("symbol").isNotNull())
                   .groupBy("symbol", "price")
                   .agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("first")))
    level_rows = levels.select("symbol", "price", "n", "first", F.lit(1).alias("kind"),
                               F.explode(F.array(F.lit("above"), F.lit("below"))).alias("side"))
    limit_rows = limits.select("symbol", "side", F.col("limit").alias("price"), F.col("limit"), F.lit(0).alias("kind")).distinct()
    run = running_totals(_in_ranges(level_rows.unionByName(limit_rows, allowMissingColumns=True)), ["symbol", "side"], "range",
                         ["k", "kind"], crossing_ticks=("sum", "n"), first_cross=("min", "first"))
    crossed = run.where((F.col("kind") == 0) & (F.col("crossing_ticks") > 0)).select("symbol", "side", "limit", "crossing_ticks", "first_cross")
    return limits.join(crossed, ["symbol", "side", "limit"]).select(
        "preference_id", "user_id", "symbol", "side", F.col("first_cross.event_time").alias("first_event_time"),
        *[F.col(f"first_cross.{c}").alias(f"first_{c}") for c in order_cols],
        F.col("first_cross.price").alias("first_price"), F.col("crossing_ticks").cast("bigint").alias("crossing_ticks"))


def alert_notifications(users: DataFrame, prefs: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per UTC day and user with the symbols whose alerts fired that day.

    An alert fires on a day when a tick of its symbol crosses its limit, which the
    day's highest and lowest price decide. Of a user's alerts for one symbol and
    side only the easiest to cross counts. Preferences without an existing user
    are left out.
    """
    easiest = F.when(F.col("side") == "above", F.min("limit")).otherwise(F.max("limit"))
    wanted = alert_limits(prefs).where(F.col("user_id").isNotNull()).groupBy("user_id", "symbol", "side").agg(easiest.alias("limit"))
    days = ticks.where(F.col("price").isNotNull()).groupBy("symbol", F.to_date("event_time").alias("date")).agg(
        F.max("price").alias("high"), F.min("price").alias("low"))
    crossed = F.when(F.col("side") == "above", F.col("high") > F.col("limit")).otherwise(F.col("low") < F.col("limit"))
    fired = wanted.join(days, "symbol").where(crossed).groupBy("date", "user_id").agg(
        F.array_sort(F.collect_set("symbol")).alias("symbols"), F.count(F.lit(1)).alias("fired_alerts"))
    return fired.join(users.select(F.col("id").alias("user_id"), "email"), "user_id").select(
        "date", "user_id", "email", "symbols", "fired_alerts")


def watchlist_quotes(watchlists: DataFrame, items: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every item of an existing watchlist with its list, owner and the
    symbol's latest quote (NULL when there is none).

    ``quotes`` has one row per symbol (symbol, price, price_change_pct).
    """
    lists = watchlists.select(F.col("id").alias("watchlist_id"), "user_id",
                              F.col("name").alias("watchlist_name"))
    kept = items.select(F.col("id").alias("item_id"), "watchlist_id",
                        normalize_symbol(F.col("symbol")).alias("symbol")).join(lists, "watchlist_id")
    return kept.join(quotes.select("symbol", "price", "price_change_pct"), "symbol", "left").select(
        "item_id", "watchlist_id", "user_id", "watchlist_name", "symbol", "price", "price_change_pct")
