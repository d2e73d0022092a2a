"""Quality checks over the stored tables: keys, references and stored types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..session import use_utc, work_dir
from ..sources.tables import read_table
from .bars import daily_summary


def _user_tables(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return [read_table(spark, base_dir, t)
            for t in ("users", "user_preferences", "watchlists", "watchlist_items")]


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-key, unique and NOT NULL violations in the user tables."""
    return Q.key_violations(*_user_tables(spark, base_dir))


def orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preferences and watchlists without their user, items without their list."""
    return Q.orphan_rows(*_user_tables(spark, base_dir))


def conform_types(spark: SparkSession, base_dir: str, reject_path: str | None = None) -> DataFrame:
    """Daily summary rows in the stored decimal types; rejects are written with a reason.

    Rejected rows go to ``reject_path`` (by default a new folder below the
    checkpoint root) as Parquet; the conformed rows are returned.
    """
    kept, rejected = Q.conform_summary(daily_summary(spark, base_dir))
    rejected.write.mode("overwrite").parquet(reject_path or work_dir(spark, "rejects"))
    return kept


KEY_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, 'primary_key' AS rule, 'id' AS columns, id::VARCHAR AS key_value,
       count(*)::BIGINT AS rows FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'user_preferences', 'primary_key', 'id', id::VARCHAR, count(*)::BIGINT FROM user_preferences
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'watchlists', 'primary_key', 'id', id::VARCHAR, count(*)::BIGINT FROM watchlists
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'watchlist_items', 'primary_key', 'id', id::VARCHAR, count(*)::BIGINT FROM watchlist_items
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'users', 'unique', 'email', email, count(*)::BIGINT FROM users
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'user_preferences', 'unique', 'user_id,symbol', user_id::VARCHAR || '|' || symbol,
       count(*)::BIGINT FROM user_preferences
WHERE user_id IS NOT NULL AND symbol IS NOT NULL GROUP BY user_id, symbol HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'users' AS t, 'not_null' AS r, c, NULL AS k, n FROM (
    SELECT 'email' AS c, count(*) FILTER (WHERE email IS NULL)::BIGINT AS n FROM users
    UNION ALL SELECT 'password_hash', count(*) FILTER (WHERE password_hash IS NULL) FROM users
    UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM users)
  UNION ALL SELECT 'user_preferences', 'not_null', 'symbol', NULL,
                   count(*) FILTER (WHERE symbol IS NULL) FROM user_preferences
  UNION ALL SELECT 'watchlists', 'not_null', 'name', NULL,
                   count(*) FILTER (WHERE name IS NULL) FROM watchlists
  UNION ALL SELECT 'watchlist_items', 'not_null', 'symbol', NULL,
                   count(*) FILTER (WHERE symbol IS NULL) FROM watchlist_items)
WHERE n > 0
"""

ORPHAN_ROWS_SQL = """
SELECT 'user_preferences' AS child_table, p.id AS child_id, 'user_id' AS ref_column,
       p.user_id AS ref_value
FROM user_preferences p WHERE p.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.user_id)
UNION ALL
SELECT 'watchlists', w.id, 'user_id', w.user_id FROM watchlists w WHERE w.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = w.user_id)
UNION ALL
SELECT 'watchlist_items', i.id, 'watchlist_id', i.watchlist_id FROM watchlist_items i
WHERE i.watchlist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM watchlists w WHERE w.id = i.watchlist_id)
"""

CONFORM_TYPES_SQL = """
WITH d AS (
  SELECT bar_date AS date, symbol, open, high, low, close, volume,
         CASE WHEN open = 0 THEN NULL ELSE (close - open) / open * 100 END AS pct
  FROM vendor_history WHERE interval = 'daily'
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1),
r AS (
  SELECT date, symbol, round(open::DECIMAL(38,12), 2) AS open_price,
         round(high::DECIMAL(38,12), 2) AS high_price, round(low::DECIMAL(38,12), 2) AS low_price,
         round(close::DECIMAL(38,12), 2) AS close_price, volume,
         round(pct::DECIMAL(38,12), 2) AS price_change_pct
  FROM d)
SELECT date, symbol, open_price::DECIMAL(10,2) AS open_price, high_price::DECIMAL(10,2) AS high_price,
       low_price::DECIMAL(10,2) AS low_price, close_price::DECIMAL(10,2) AS close_price, volume,
       price_change_pct::DECIMAL(10,2) AS price_change_pct
FROM r
WHERE length(symbol) <= 10
  AND coalesce(abs(open_price), 0) <= 99999999.99 AND coalesce(abs(high_price), 0) <= 99999999.99
  AND coalesce(abs(low_price), 0) <= 99999999.99 AND coalesce(abs(close_price), 0) <= 99999999.99
  AND coalesce(abs(price_change_pct), 0) <= 99999999.99
"""
