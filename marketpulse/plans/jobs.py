"""Batch jobs: the anomaly model job, the price model job and the daily job.

Each takes the folder of input tables and a ``target`` folder holding the
stored tables and models it maintains (by default a new folder below the
session's checkpoint root). All of them are safe to rerun: appends add only
new keys, merges replace by key, models are overwritten in place and
retention is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timing
from ..operators import bars as B
from ..operators import features as FE
from ..operators import price_model as PM
from ..operators import summary as S
from ..session import use_utc, work_dir
from ..sources import tables as TB
from ..sources import writers as W
from . import maintenance as MT
from . import models as MD
from . import stored_bars as SB
from .serving import AS_OF, bars_since


def anomaly_model_job(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                      lookback: str = "1 hour", target: str | None = None) -> DataFrame:
    """Train the intraday forests on ``days`` of bars, score the last ``lookback``,
    label the flagged bars and upsert them into the stored anomaly table.

    Returns one row per scored symbol: bars scored and bars flagged (zero included).
    """
    use_utc(spark)
    target = target or work_dir(spark, "anomaly_job")
    model = MD.fit_forest(MD.intraday_training(spark, base_dir, as_of, days), MD.INTRADAY,
                          ["window_start"], f"{target}/models/forest")
    recent = MD.intraday_recent(spark, base_dir, as_of, lookback)
    return score_anomalies(spark, model, recent, target)


def score_anomalies(spark: SparkSession, model: MD.ForestModel, recent: DataFrame, target: str) -> DataFrame:
    """Score intraday feature rows, label the flagged ones and upsert them into the stored anomaly table below ``target``.

    Returns one row per scored symbol: bars scored and bars flagged (zero included).
    """
    scored = model.score(recent, ["window_start"])
    with W.staged(spark, scored.select("symbol", "window_start", "is_anomaly", "anomaly_score")) as s:
        labels = FE.label_intraday(recent).select("symbol", "window_start", "anomaly_type")
        store_anomalies(spark, s.where("is_anomaly").join(labels, ["symbol", "window_start"]), target)
        counts = s.groupBy("symbol").agg(F.count(F.lit(1)).alias("scored"),
                                         F.count_if("is_anomaly").alias("flagged"))
        counts.write.mode("overwrite").parquet(f"{target}/anomaly_counts")
    return spark.read.parquet(f"{target}/anomaly_counts")


def store_anomalies(spark: SparkSession, flagged: DataFrame, target: str) -> None:
    """Merge flagged bars into the anomaly table below ``target``, one row per (window_start, symbol)."""
    path = TB.table_path(target, "stock_anomalies")
    if not TB.path_exists(spark, path):
        MT.store_partitioned(spark.createDataFrame([], TB.ANOMALIES), path, "window_date", "window_start")
    MT.apply_anomaly_updates(spark, path, flagged.select("window_start", "symbol", "anomaly_score", "anomaly_type"))


def anomaly_backfill(spark: SparkSession, base_dir: str, first="2025-03-27", last="2025-03-31", days: int = 30,
                     target: str | None = None) -> DataFrame:
    """Score the minute bars of past days, ``first`` to ``last``, as a run on each day would have.

    The bars of a day are scored by forests trained on the ``days`` days before
    it. All days are fitted in one pass: a bar is handed to every day that trains
    on it, and a forest belongs to a day and symbol together. Bars of symbols
    without earlier bars are left out.

    Flagged bars are merged into the anomaly table below ``target``, and each
    symbol's latest forest is saved there for later scoring. Returns every scored
    bar: symbol, window_start, price_range_pct, is_anomaly, anomaly_score and
    anomaly_type (NULL unless flagged).
    """
    use_utc(spark)
    target = (target or work_dir(spark, "backfill")).rstrip("/")
    first_day, last_day = F.lit(first).cast("date"), F.lit(last).cast("date")
    day = F.to_date("window_start")

    def of_day(rows: DataFrame) -> DataFrame:
        """Rows whose symbol is led by the day, in ten characters, that their forest is for."""
        return rows.withColumn("symbol", F.concat(F.date_format("day", "yyyy-MM-dd"), "symbol"))

    own_symbol = F.expr("substring(symbol, 11)")
    ticks = TB.read_table(spark, base_dir, "landed_ticks").select("symbol", "event_time", "price", "volume")
    with W.staged(spark, FE.intraday_features(B.window_stats(ticks))) as bars:
        from_day, to_day = F.greatest(first_day, F.date_add(day, 1)), F.least(last_day, F.date_add(day, days))
        train = bars.where(from_day <= to_day).withColumn("day", F.explode(F.sequence(from_day, to_day)))
        model = MD.fit_forest(of_day(train), MD.INTRADAY, ["window_start"], work_dir(spark, "backfill_forests"))
        due = bars.where(day.between(first_day, last_day)).withColumn("day", day)
        scored = model.score(of_day(due), ["window_start"]).withColumn("symbol", own_symbol)
        kinds = FE.label_intraday(due).select("symbol", "window_start", "price_range_pct", "anomaly_type")
        flags = scored.select("symbol", "window_start", "is_anomaly", "anomaly_score")
        result = flags.join(kinds, ["symbol", "window_start"]).select(
            "symbol", "window_start", "price_range_pct", "is_anomaly", "anomaly_score",
            F.when(F.col("is_anomaly"), F.col("anomaly_type")).alias("anomaly_type"))
        path = f"{target}/scored_bars"
        result.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    store_anomalies(spark, result.where("is_anomaly"), target)

    latest = model.thresholds.groupBy(own_symbol.alias("own")).agg(F.max("symbol").alias("symbol"))
    tables = [t.join(latest, "symbol").withColumn("symbol", F.col("own")).drop("own")
              for t in (model.stats, model.trees, model.thresholds)]
    MD.ForestModel(*tables, model.features).save(f"{target}/models/forest")
    return result


def price_model_job(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                    version: str = PM.MODEL_VERSION, lookback: str = "1 hour",
                    target: str | None = None) -> DataFrame:
    """Fit the price model on ``days`` of bars, save it under ``version`` and
    apply it to the bars of the last ``lookback``; returns the predictions."""
    use_utc(spark)
    target = target or work_dir(spark, "price_job")
    models = f"{target}/models"
    MD.price_model_fit(spark, base_dir, as_of, days, version, models)
    model = PM.load(models, version)
    preds = PM.predict(model, bars_since(spark, base_dir, timing.since(as_of, lookback)))
    path = f"{target}/stock_predictions"
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _period_merge(spark: SparkSession, daily_path: str, period_path: str, day: dt.date) -> None:
    """Recompute the week and month holding ``day`` and replace them in the period
    table; a missing period table is built from the whole daily summary."""
    daily = spark.read.schema(TB.SUMMARY).parquet(daily_path)
    if not TB.path_exists(spark, period_path):
        B.period_ohlcv(daily.select(*B.OHLCV_COLUMNS)).write.mode("overwrite").parquet(period_path)
        return
    week = day - dt.timedelta(days=day.weekday())
    month = day.replace(day=1)
    span = daily.where(F.col("date") >= F.lit(min(week, month)))
    bars = B.period_ohlcv(span.select(*B.OHLCV_COLUMNS))
    touched = bars.where(((F.col("unit") == "week") & (F.col("date") == F.lit(week)))
                         | ((F.col("unit") == "month") & (F.col("date") == F.lit(month))))
    stored = spark.read.parquet(period_path)
    with W.staged(spark, stored.join(touched.select("unit", "symbol", "date"),
                                     ["unit", "symbol", "date"], "left_anti")
                          .unionByName(touched)) as merged:
        merged.write.mode("overwrite").parquet(period_path)


def daily_job(spark: SparkSession, base_dir: str, as_of="2025-03-28 00:00:00",
              target: str | None = None, train_models: bool = True) -> DataFrame:
    """The daily batch for ``as_of``: load history and new ticks, roll up yesterday,
    merge summaries, train the models, score yesterday and expire old rows.

    Every run takes up the ticks that landed since the last one, on whatever day
    they were traded. Models train on the stored bars, which outlive the ticks.
    Safe to rerun. Returns (step, table, rows) for each stored table after the run.
    """
    use_utc(spark)
    target = (target or work_dir(spark, "daily_job")).rstrip("/")
    history = TB.read_table(spark, base_dir, "vendor_history")
    daily_path = TB.table_path(target, "daily_summary")
    weekly_path = TB.table_path(target, "weekly_summary")
    period_path = TB.table_path(target, "period_summary")
    raw_path = TB.table_path(target, "stock_raw_data")
    month_ago = timing.days_before(as_of, 30)

    # 1. History: new (symbol, date) keys only, daily and weekly.
    W.append_new_keys(spark, S.first_fetch(history, "daily").select(*B.OHLCV_COLUMNS), daily_path,
                      ["symbol", "date"], part_col="date")
    W.append_new_keys(spark, S.first_fetch(history, "weekly").select(*B.OHLCV_COLUMNS), weekly_path,
                      ["symbol", "date"])

    # 2. New ticks join the raw ticks and the minute bars. Yesterday's are rolled
    #    up and merged into the daily summary; the week and month holding
    #    yesterday are recomputed in place.
    new = SB.pending_ticks(spark, TB.read_table(spark, base_dir, "landed_ticks"), target, month_ago)
    if new is not None:
        SB.add_batch(spark, new, target)
    yesterday = timing.days_before(as_of, 1)
    raw = MT.read_stored(spark, raw_path, "event_date", TB.LANDED_TICKS, since=yesterday)
    rollup = MT.daily_rollup(raw.select("symbol", "event_time", "price", "volume"), yesterday)
    MT.merge_daily(spark, daily_path, rollup, yesterday)
    _period_merge(spark, daily_path, period_path, yesterday)

    # 3. Models: the intraday forests flag yesterday's anomalies, the price model predicts its bars.
    if train_models:
        bars, recent = SB.stored_bars(spark, target, month_ago), SB.stored_bars(spark, target, yesterday)
        forest = MD.fit_forest(FE.intraday_features(bars), MD.INTRADAY, ["window_start"], f"{target}/models/forest")
        score_anomalies(spark, forest, FE.intraday_features(recent), target)
        model = PM.fit(PM.training_bars(bars), weight="tick_count")
        PM.save(model, f"{target}/models")
        predictions = PM.predict(model, recent).withColumn("event_date", F.to_date("event_time"))
        W.replace_partitions(predictions, TB.table_path(target, "stock_predictions"), "event_date")

    # 4. Retention: 7 days of raw ticks and predictions, 30 days of bars and anomalies.
    MT.table_cleanup(spark, target, as_of)
    SB.expire_bars(spark, target, timing.since(as_of, "30 days"))

    tables = [("history", "daily_summary"), ("history", "weekly_summary"), ("rollup", "period_summary"),
              ("ticks", "stock_raw_data"), ("ticks", "stock_analytics")]
    if train_models:
        tables += [("models", "stock_anomalies"), ("models", "stock_predictions")]
    counts = [(step, name, spark.read.parquet(TB.table_path(target, name)).count()) for step, name in tables]
    return spark.createDataFrame(counts, "step string, table string, rows bigint")
