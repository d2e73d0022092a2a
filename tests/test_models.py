"""Model checks: hand-worked cases, a planted outlier, round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import features as FE
from marketpulse.operators import iforest as IF
from marketpulse.plans import models as MD


def test_average_path_constants():
    assert IF.average_path([256])[0] == pytest.approx(10.244771, abs=1e-6)
    assert list(IF.average_path([0, 1, 2])) == [0.0, 0.0, 1.0]


def test_trees_split_rows_as_scoring_follows_them():
    rng = np.random.default_rng(1)
    samples = rng.normal(size=(3, 32, 2))
    samples[1] = samples[1, 0]  # equal rows cannot be split
    feature, split, size = IF.grow_trees(samples, rng, 5)
    assert list(size[:, 0]) == [32, 32, 32] and list(feature[1]) == [-1] * 63
    for tree in (0, 2):
        reached = {0: samples[tree]}
        for node in range(63):
            rows = reached.get(node, samples[tree][:0])
            assert size[tree, node] == len(rows)
            if feature[tree, node] >= 0:
                low = rows[:, feature[tree, node]] < split[tree, node]
                reached[2 * node + 1], reached[2 * node + 2] = rows[low], rows[~low]
            else:
                assert len(rows) <= 1 or node >= 31
    whole = IF.mean_path(samples[1], feature[1:2], split[1:2], size[1:2])
    assert whole == pytest.approx([IF.average_path([32])[0]] * 32)


def _cluster(spark, parts):
    rng = np.random.default_rng(7)
    start = dt.datetime(2025, 3, 3)
    rows = [("A", start + dt.timedelta(minutes=i), float(x), float(y), float(z))
            for i, (x, y, z) in enumerate(rng.normal(0, 1, size=(256, 3)))]
    rows.append(("A", start + dt.timedelta(minutes=999), 25.0, -25.0, 25.0))
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, a double, b double, c double")
    return df.repartition(parts)


@pytest.mark.parametrize("parts", [1, 7])
def test_planted_outlier_ranks_first_whatever_the_partitioning(spark, parts, scratch):
    df = _cluster(spark, parts)
    model = MD.fit_forest(df, ["a", "b", "c"], ["window_start"], f"{scratch}/forest")
    scored = model.score(df, ["window_start"]).orderBy(F.col("iforest_score").desc()).collect()
    assert scored[0].window_start == dt.datetime(2025, 3, 3) + dt.timedelta(minutes=999)
    assert scored[0].is_anomaly and scored[0].anomaly_score > 0
    flagged = sum(r.is_anomaly for r in scored)
    assert 0.03 * len(scored) <= flagged <= 0.07 * len(scored)


def test_forest_is_independent_of_partitioning(spark, scratch):
    one = MD.fit_forest(_cluster(spark, 1), ["a", "b", "c"], ["window_start"], f"{scratch}/one")
    many = MD.fit_forest(_cluster(spark, 9), ["a", "b", "c"], ["window_start"], f"{scratch}/many")
    rows = _cluster(spark, 3)
    a = {r.window_start: r.iforest_score for r in one.score(rows, ["window_start"]).collect()}
    b = {r.window_start: r.iforest_score for r in many.score(rows, ["window_start"]).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


def test_saved_model_scores_the_same_and_skips_unknown_symbols(spark, scratch):
    df = _cluster(spark, 2)
    model = MD.fit_forest(df, ["a", "b", "c"], ["window_start"], f"{scratch}/f")
    loaded = MD.ForestModel.load(spark, f"{scratch}/f")
    assert loaded.features == ["a", "b", "c"]
    other = df.withColumn("symbol", F.lit("B")).limit(5)
    both = df.unionByName(other)
    a = sorted((r.window_start, r.iforest_score) for r in model.score(both, ["window_start"]).collect())
    b = sorted((r.window_start, r.iforest_score) for r in loaded.score(both, ["window_start"]).collect())
    assert a == b and len(a) == 257


def test_scaler_hand_case_and_constant_column(spark):
    rows = [("A", dt.date(2025, 3, d), v, 5.0, 0.0) for d, v in ((3, 2.0), (4, -1.0), (5, 0.0))]
    df = spark.createDataFrame(rows, "symbol string, date date, price_change_pct double, "
                                     "price_range_pct double, volume_change double")
    stats = FE.scaler_fit(df)
    s = {r.feature: r for r in stats.collect()}
    assert s["price_change_pct"].mean == pytest.approx(0.333333, abs=1e-6)
    assert s["price_change_pct"].scale == pytest.approx(1.247219, abs=1e-6)
    assert s["price_range_pct"].scale == 1.0 and s["price_range_pct"].n == 3
    out = {r.date.day: r for r in FE.scaler_apply(df, stats).collect()}
    assert [round(out[d].price_change_pct, 6) for d in (3, 4, 5)] == [1.336306, -1.069045, -0.267261]
    assert all(out[d].price_range_pct == 0.0 for d in (3, 4, 5))


def test_scaler_uses_stored_statistics_not_scored_rows(spark):
    train = spark.createDataFrame([("A", 1.0), ("A", 3.0)], "symbol string, x double")
    stats = FE.scaler_fit(train, ["x"])
    rows = spark.createDataFrame([("A", 10.0), ("B", 1.0)], "symbol string, x double")
    out = FE.scaler_apply(rows, stats, ["x"]).collect()
    assert [(r.symbol, r.x) for r in out] == [("A", 8.0)]


def test_label_boundary(spark):
    df = spark.createDataFrame([(1.0,), (1.01,)], "price_range_pct double")
    labels = [r.anomaly_type for r in FE.label_intraday(df).orderBy("price_range_pct").collect()]
    assert labels == ["Volume spike", "Price volatility"]


def test_daily_features_hand_case(spark):
    rows = [(dt.date(2025, 3, 3), "A", 100.0, 105.0, 98.0, 102.0, 100, 2.0),
            (dt.date(2025, 3, 4), "A", 100.0, 101.0, 98.0, 99.0, 150, -1.0),
            (dt.date(2025, 3, 5), "A", 100.0, 100.0, 100.0, 100.0, 0, 0.0),
            (dt.date(2025, 3, 6), "A", 0.0, 100.0, 100.0, 100.0, 10, None)]
    df = spark.createDataFrame(rows, "date date, symbol string, open_price double, high_price double, "
                                     "low_price double, close_price double, volume bigint, "
                                     "price_change_pct double")
    out = [r for r in FE.daily_features(df).orderBy("date").collect()]
    assert [r.price_change_pct for r in out] == [2.0, -1.0, 0.0, 0.0]
    assert [r.price_range for r in out] == [7.0, 3.0, 0.0, 0.0]
    assert [round(r.volume_change, 6) for r in out] == [0.0, 0.5, -1.0, 0.0]
    assert out[3].price_range_pct == 0.0


def test_day_split_lag_equals_plain_lag(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 3, 3, 23, 0)
    rows = []
    for sym in ("A", "B"):
        minutes = sorted(rng.choice(3000, size=60, replace=False))
        rows += [(sym, base + dt.timedelta(minutes=int(m)), float(rng.integers(0, 5)) or None)
                 for m in minutes]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, v double")
    split = FE.previous_value(df, "symbol", "window_start", "v", day=F.to_date("window_start"))
    plain = FE.previous_value(df, "symbol", "window_start", "v")
    key = ["symbol", "window_start"]
    assert sorted(split.select(*key, "_prev").collect()) == sorted(plain.select(*key, "_prev").collect())
