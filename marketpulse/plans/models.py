"""Model queries: the per-symbol Isolation Forest and the price regressor.

The anomaly model is intraday by default: it trains on the minute-bar
features of the last ``days`` days (standardised per symbol with population
statistics) and scores the bars of the last ``lookback``. Each model stores
its feature list, so a daily model (on daily summary features) is the same
code with other inputs. A model is stored as Parquet tables keyed by symbol:
the trees, the thresholds and the scaler statistics; nothing is pickled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timing
from ..operators import bars as B
from ..operators import features as FE
from ..operators import iforest as IF
from ..operators import price_model as PM
from ..session import use_utc, work_dir
from ..sources import writers as W
from ..sources.tables import path_exists
from .bars import ticks
from .serving import AS_OF, bars_since

INTRADAY = list(FE.INTRADAY_FEATURES)
DAILY = list(FE.DAILY_FEATURES)


def intraday_training(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Intraday features of the minute bars from midnight ``days`` before ``as_of``."""
    return FE.intraday_features(bars_since(spark, base_dir, timing.days_before(as_of, days)))


def intraday_recent(spark: SparkSession, base_dir: str, as_of=AS_OF,
                    lookback: str = "1 hour") -> DataFrame:
    """Intraday features of the last ``lookback`` of bars (the rows to score)."""
    return FE.intraday_features(bars_since(spark, base_dir, timing.since(as_of, lookback)))


class ForestModel:
    """A fitted per-symbol forest: scaler statistics, trees and thresholds."""

    def __init__(self, stats: DataFrame, trees: DataFrame, thresholds: DataFrame,
                 features: list[str]):
        self.stats, self.trees, self.thresholds, self.features = stats, trees, thresholds, features

    def save(self, path: str) -> str:
        root = path.rstrip("/")
        self.stats.write.mode("overwrite").parquet(f"{root}/scaler")
        self.trees.write.mode("overwrite").parquet(f"{root}/trees")
        (self.thresholds.withColumn("features", F.lit(",".join(self.features)))
             .write.mode("overwrite").parquet(f"{root}/thresholds"))
        return root

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        root = path.rstrip("/")
        thresholds = spark.read.parquet(f"{root}/thresholds")
        first = thresholds.select("features").first()
        features = first["features"].split(",") if first else []
        return cls(spark.read.parquet(f"{root}/scaler"), spark.read.parquet(f"{root}/trees"),
                   thresholds.drop("features"), features)

    def score(self, rows: DataFrame, key_cols: list[str]) -> DataFrame:
        """Flag rows of symbols that have a model; others are skipped."""
        scaled = FE.scaler_apply(rows, self.stats, self.features)
        scored = IF.score(scaled.select("symbol", *key_cols, *self.features), self.trees, self.features)
        return IF.flag(scored, self.thresholds)


def fit_forest(train: DataFrame, features: list[str], key_cols: list[str], path: str,
               n_trees: int = 100, sample_size: int = 256, contamination: float = 0.05,
               seed: int = 42) -> ForestModel:
    """Fit scaler statistics and one forest per symbol, write them to ``path``
    and return the model read back from there.

    The training rows are computed once into a staging table (they feed the
    scaler, the tree samples and the threshold scoring), and the model is
    written before the staging table is dropped.
    """
    spark = train.sparkSession
    root = path.rstrip("/")
    with W.staged(spark, train.select("symbol", *key_cols, *features)) as rows:
        FE.scaler_fit(rows, features).write.mode("overwrite").parquet(f"{root}/scaler")
        stats = spark.read.parquet(f"{root}/scaler")
        scaled = FE.scaler_apply(rows, stats, features)
        with W.staged(spark, scaled) as srows:
            pool = IF.draw_pool(srows, features, key_cols, seed)
            IF.fit_trees(pool, features, n_trees, sample_size, seed).write.mode("overwrite") \
                .parquet(f"{root}/trees")
            trees = spark.read.parquet(f"{root}/trees")
            thresholds = IF.thresholds(IF.score(srows, trees, features), trees, contamination)
            (thresholds.withColumn("features", F.lit(",".join(features)))
                       .write.mode("overwrite").parquet(f"{root}/thresholds"))
    return ForestModel.load(spark, root)


def _intraday_model(spark, base_dir, as_of=AS_OF, days=30) -> ForestModel:
    return fit_forest(intraday_training(spark, base_dir, as_of, days), INTRADAY, ["window_start"],
                      work_dir(spark, "forest"))


def daily_anomaly_model(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                        score_days: int = 7, target: str | None = None) -> DataFrame:
    """The daily model: forests on the daily summary features (percent change,
    range percent of open, volume change) of the last ``days`` days, scoring
    the last ``score_days`` days."""
    from .features import daily_features
    use_utc(spark)
    model = fit_forest(daily_features(spark, base_dir, as_of, days), DAILY, ["date"],
                       target or work_dir(spark, "daily_forest"))
    rows = daily_features(spark, base_dir, as_of, score_days)
    return model.score(rows, ["date"]).select("symbol", "date", "iforest_score", "is_anomaly",
                                              "anomaly_score")


def iforest_fit(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Fit the intraday forests; one row per symbol with rows, sample size,
    trees and the 95th-percentile score threshold."""
    use_utc(spark)
    m = _intraday_model(spark, base_dir, as_of, days)
    trees = m.trees.groupBy("symbol").agg(F.count(F.lit(1)).alias("trees"))
    return m.thresholds.join(trees, "symbol").select("symbol", "n", "psi", "trees", "threshold")


def iforest_score(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                  lookback: str = "1 hour") -> DataFrame:
    """Score the last ``lookback`` of bars with each symbol's forest."""
    use_utc(spark)
    m = _intraday_model(spark, base_dir, as_of, days)
    scored = m.score(intraday_recent(spark, base_dir, as_of, lookback), ["window_start"])
    return scored.select("symbol", "window_start", "iforest_score", "threshold", "is_anomaly",
                         "anomaly_score")


def model_roundtrip(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                    target: str | None = None) -> DataFrame:
    """Save the forests and scalers, load them back and score with the loaded
    model; symbols without a model are skipped. Returns the scored rows."""
    use_utc(spark)
    path = target or work_dir(spark, "forest")
    fit_forest(intraday_training(spark, base_dir, as_of, days), INTRADAY, ["window_start"], path)
    loaded = ForestModel.load(spark, path)
    rows = intraday_recent(spark, base_dir, as_of, "1 day")
    return loaded.score(rows, ["window_start"]).select(
        "symbol", "window_start", "iforest_score", "is_anomaly", "anomaly_score")


def anomaly_counts(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Forest-flagged training bars per symbol, zero included."""
    use_utc(spark)
    train = intraday_training(spark, base_dir, as_of, days)
    m = fit_forest(train, INTRADAY, ["window_start"], work_dir(spark, "forest"))
    scored = m.score(train, ["window_start"])
    return scored.groupBy("symbol").agg(F.count_if("is_anomaly").alias("anomalies"),
                                        F.count(F.lit(1)).alias("rows"))


def price_training(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Ticks paired with their own minute bar over the last ``days`` days."""
    start = timing.days_before(as_of, days)
    bars = bars_since(spark, base_dir, start)
    t = ticks(spark, base_dir, ["symbol", "event_time", "price"]).where(
        F.col("event_time") >= F.lit(timing.as_instant(start)))
    return PM.training_set(t, bars)


def price_model_fit(spark: SparkSession, base_dir: str, as_of=AS_OF, days: int = 30,
                    version: str = PM.MODEL_VERSION, target: str | None = None) -> DataFrame:
    """Fit the 100-tree price regressor and save it under ``version``; returns
    (version, path, training rows, training RMSE)."""
    use_utc(spark)
    train = price_training(spark, base_dir, as_of, days).persist()
    try:
        model = PM.fit(train)
        path = PM.save(model, target or work_dir(spark, "models"), version)
        pred = model.transform(train)
        stats = pred.agg(F.count(F.lit(1)).alias("rows"),
                         F.sqrt(F.avg((F.col("predicted_price") - F.col("label")) ** 2)).alias("rmse")
                         ).first()
    finally:
        train.unpersist()
    return spark.createDataFrame([(version, path, stats["rows"], stats["rmse"])],
                                 "version string, path string, train_rows bigint, train_rmse double")


def price_predict(spark: SparkSession, base_dir: str, as_of=AS_OF, version: str = PM.MODEL_VERSION,
                  models: str | None = None, lookback: str = "1 day") -> DataFrame:
    """Predicted price per bar of the last ``lookback`` with the saved regressor
    (fitted and saved first when ``models`` holds none of that version)."""
    use_utc(spark)
    models = models or work_dir(spark, "models")
    if not path_exists(spark, PM.model_path(models, version)):
        price_model_fit(spark, base_dir, as_of, version=version, target=models)
    model = PM.load(models, version)
    return PM.predict(model, bars_since(spark, base_dir, timing.since(as_of, lookback)))


def next_prices(bars: DataFrame) -> DataFrame:
    """Each bar with the mean price of the next bar of its symbol as ``label``, and that bar's start as ``next_start``.

    Bars without a price are left out, and so is a symbol's last bar. A NULL volume
    or deviation becomes 0.
    """
    features = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PM.FEATURES]
    priced = bars.where(F.col("avg_price").isNotNull()).select(
        "symbol", "window_start", F.col("avg_price").alias("label"), F.struct("window_start", *features).alias("bar"))
    pairs = FE.previous_value(priced, "symbol", "window_start", "bar", day=F.to_date("window_start"))
    return pairs.where(F.col("_prev").isNotNull()).select("symbol", "_prev.*", "label", F.col("window_start").alias("next_start"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared and mean absolute error of the forecasts, and of forecasting the price of the bar itself."""
    errors = []
    for name, forecast in (("model", "predicted_price"), ("no_change", "avg_price")):
        error = F.col(forecast) - F.col("actual_price")
        errors += [F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"), F.avg(F.abs(error)).alias(f"{name}_mae")]
    return forecasts.agg(F.count(F.lit(1)).alias("forecasts"), *errors)


def price_model_backtest(spark: SparkSession, base_dir: str, cutoff="2025-03-25 00:00:00", version: str = PM.MODEL_VERSION,
                         max_depth: int = 10, target: str | None = None) -> DataFrame:
    """Forecasts of each later bar's next price by a price model trained on earlier bars.

    The model trains on bars whose next bar starts before ``cutoff`` and forecasts
    those that start at or after it, so nothing it learns from lies in the time
    that it is tested on. It is saved under its ``version`` below ``target``, beside
    the forecasts and their errors.
    """
    use_utc(spark)
    target = target or work_dir(spark, "backtest")
    split = F.lit(timing.as_instant(cutoff))
    with W.staged(spark, next_prices(B.window_stats(ticks(spark, base_dir)))) as pairs:
        model = PM.fit(pairs.where(F.col("next_start") < split), max_depth=max_depth)
        PM.save(model, target, version)
        forecasts = model.transform(pairs.where(F.col("window_start") >= split)).select(
            "symbol", "window_start", F.col("label").alias("actual_price"), "predicted_price", "avg_price")
        forecasts.write.mode("overwrite").parquet(f"{target}/forecasts")
    forecasts = spark.read.parquet(f"{target}/forecasts")
    forecast_errors(forecasts).write.mode("overwrite").parquet(f"{target}/errors")
    return forecasts.drop("avg_price")
