"""Data quality: stored types, keys and references.

Parquet enforces no keys, lengths or decimal scales, so these checks make the
declared constraints of the stored tables explicit. Each is a few grouped
counts or anti joins; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stored scales: prices and percent changes keep 2 decimals in DECIMAL(10,2).
STORED_DECIMAL = "decimal(10,2)"
STORED_MAX = 99_999_999.99
SYMBOL_MAX_LENGTH = 10

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "price_change_pct")


def _rounded(c: Column) -> Column:
    # Far beyond the stored magnitude all values are alike; the bound keeps them within the decimal.
    bounded = F.greatest(F.least(c, F.lit(1e12)), F.lit(-1e12))
    return F.when(c.isNotNull(), F.round(bounded.cast("decimal(38,12)"), 2))


def conform_summary(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Summary rows conformed to the stored types, and the rows rejected.

    Prices and percent change are rounded half away from zero to 2 places.
    A row is rejected when its symbol is longer than 10 characters or a
    rounded value exceeds the stored magnitude; the reject frame carries the
    original row and a reason. NULLs stay NULL.
    """
    rounded = rows.select("date", "symbol", *[_rounded(F.col(c)).alias(c) for c in _PRICE_COLUMNS],
                          "volume")
    reason = F.when(F.length("symbol") > SYMBOL_MAX_LENGTH, F.lit("symbol_too_long"))
    for c in _PRICE_COLUMNS:
        reason = reason.when(F.abs(F.col(c)) > F.lit(STORED_MAX), F.lit(f"overflow:{c}"))
    tagged = rounded.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).select(
        "date", "symbol", *[F.col(c).cast(STORED_DECIMAL).alias(c) for c in _PRICE_COLUMNS[:4]],
        "volume", F.col("price_change_pct").cast(STORED_DECIMAL).alias("price_change_pct"))
    rejected = (rows.join(tagged.where(F.col("reason").isNotNull()).select("symbol", "date", "reason"),
                          ["symbol", "date"]))
    return kept, rejected


def _duplicates(df: DataFrame, table: str, rule: str, cols: list[str],
                skip_null: list[str]) -> DataFrame:
    d = df
    for c in skip_null:
        d = d.where(F.col(c).isNotNull())
    key_text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    g = d.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return g.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(",".join(cols)).alias("columns"), key_text.alias("key_value"), "rows")


def _nulls(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columns"), F.col(c).alias("rows")) for c in cols])).alias("x"))
    return rows.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                       "x.columns", F.lit(None).cast("string").alias("key_value"),
                       "x.rows").where(F.col("rows") > 0)


def key_violations(users: DataFrame, prefs: DataFrame, watchlists: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Primary-key, unique and NOT NULL violations of the user tables.

    One row per violating key group (``rows`` sharing it, > 1) and one per
    NOT NULL column holding NULLs (``rows`` = NULL count). Values compare
    exactly as stored; a NULL user_id never collides in the unique check.
    """
    parts = [
        _duplicates(users, "users", "primary_key", ["id"], ["id"]),
        _duplicates(prefs, "user_preferences", "primary_key", ["id"], ["id"]),
        _duplicates(watchlists, "watchlists", "primary_key", ["id"], ["id"]),
        _duplicates(items, "watchlist_items", "primary_key", ["id"], ["id"]),
        _duplicates(users, "users", "unique", ["email"], ["email"]),
        _duplicates(prefs, "user_preferences", "unique", ["user_id", "symbol"],
                    ["user_id", "symbol"]),
        _nulls(users, "users", ["email", "password_hash", "name"]),
        _nulls(prefs, "user_preferences", ["symbol"]),
        _nulls(watchlists, "watchlists", ["name"]),
        _nulls(items, "watchlist_items", ["symbol"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(child: DataFrame, table: str, ref: str, parent: DataFrame) -> DataFrame:
    refs = child.where(F.col(ref).isNotNull()).select(F.col("id").alias("child_id"),
                                                      F.col(ref).alias("ref_value"))
    missing = refs.join(parent.select(F.col("id").alias("ref_value")), "ref_value", "left_anti")
    return missing.select(F.lit(table).alias("child_table"), "child_id",
                          F.lit(ref).alias("ref_column"), "ref_value")


def orphan_rows(users: DataFrame, prefs: DataFrame, watchlists: DataFrame,
                items: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent id."""
    return (_orphans(prefs, "user_preferences", "user_id", users)
            .unionByName(_orphans(watchlists, "watchlists", "user_id", users))
            .unionByName(_orphans(items, "watchlist_items", "watchlist_id", watchlists)))
