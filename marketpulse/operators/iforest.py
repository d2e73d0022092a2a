"""Isolation Forest per symbol (Liu, Ting and Zhou, ICDM 2008), on Spark.

Spark ML has no Isolation Forest, so the forest is built from the paper with
DataFrame operations and small NumPy steps:

* **A pool per symbol, drawn in Spark.** A symbol's pool holds the training rows
  with the smallest hash of (seed, symbol, row key), at most ``POOL`` of them, so
  no task ever holds a symbol's whole training set. Only rows that can be in the
  pool are shuffled.
* **Trees from the pool.** ``groupBy(symbol).applyInPandas`` draws
  ``psi = min(256, n)`` rows without replacement for each tree and splits them: a
  random feature, a uniform split between its min and max, down to depth
  ``ceil(log2(psi))``. Randomness comes from (seed, symbol), so results
  do not depend on partitioning.
* **Scoring in buckets.** A forest is at most 100 trees of 511 nodes, a bounded
  size. Rows to score are cut into hash buckets of at most ``bucket_rows`` rows
  per symbol; each bucket is cogrouped with a copy of its symbol's forest.

Path length is the leaf depth plus ``c(leaf size)``, with
``c(n) = 2 (ln(n - 1) + 0.5772156649) - 2 (n - 1) / n``, ``c(2) = 1``,
``c(1) = 0``; the score is ``2 ** (-mean path / c(psi))`` (0.5 when psi is 1).
The threshold is the interpolated 95th percentile of the training scores, so
about 5% of the training rows score above it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

EULER_GAMMA = 0.5772156649
#: Training rows of a symbol that its trees draw their samples from.
POOL = 8192

#: A tree's nodes lie in arrays: the root at 0 and the children of node k at 2k + 1 and 2k + 2.
#: ``feature`` is -1 where a node has no children.
TREE_SCHEMA = "symbol string, tree int, psi int, feature array<int>, split array<double>, size array<int>"


def average_path(n):
    """``c(n)``: the average path length of an unsuccessful search in a BST of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_trees(samples: np.ndarray, rng: np.random.Generator, limit: int):
    """Isolation trees over ``samples[tree, row, feature]``: features, splits and sizes by [tree, node].

    All trees grow together, one level at a time.
    """
    trees, psi, width = samples.shape
    nodes = 2 ** (limit + 1) - 1
    feature = np.full((trees, nodes), -1, dtype="int32")
    split = np.zeros((trees, nodes))
    size = np.zeros((trees, nodes), dtype="int32")
    x, tree, node = samples.reshape(-1, width), np.repeat(np.arange(trees), psi), np.zeros(trees * psi, dtype="int64")
    for level in range(limit + 1):
        order = np.lexsort((node, tree))
        x, tree, node = x[order], tree[order], node[order]
        first = np.flatnonzero(np.diff(tree * nodes + node, prepend=-1))  # the first row of each node
        rows = np.diff(first, append=len(node))
        at = tree[first], node[first]
        size[at] = rows
        if level == limit:
            break
        lo, hi = np.minimum.reduceat(x, first), np.maximum.reduceat(x, first)
        usable = hi > lo
        each = np.arange(len(first))
        picked = np.where(usable, rng.random(usable.shape), -1.0).argmax(axis=1)
        cut = lo[each, picked] + rng.random(len(first)) * (hi - lo)[each, picked]
        inner = usable.any(axis=1)
        feature[at], split[at] = np.where(inner, picked, -1), cut
        own = np.repeat(each, rows)  # each row's node in this level
        goes_right = x[np.arange(len(x)), picked[own]] >= cut[own]
        stays = inner[own]
        if not stays.any():
            break
        x, tree, node = x[stays], tree[stays], (2 * node + 1 + goes_right)[stays]
    return feature, split, size


def mean_path(x: np.ndarray, feature: np.ndarray, split: np.ndarray, size: np.ndarray, block: int = 4096) -> np.ndarray:
    """Mean path length of every row of ``x`` through all trees, ``block`` rows at a time."""
    tree, rest = np.arange(len(feature)), average_path(size)
    out = []
    for start in range(0, len(x), block):
        part = x[start:start + block]
        row = np.arange(len(part))[:, None]
        node = np.zeros((len(part), len(tree)), dtype="int64")
        depth = np.zeros(node.shape)
        while (inner := feature[tree, node] >= 0).any():
            goes_right = part[row, feature[tree, node]] >= split[tree, node]
            node = np.where(inner, 2 * node + 1 + goes_right, node)
            depth += inner
        out.append((depth + rest[tree, node]).mean(axis=1))
    return np.concatenate(out) if out else np.zeros(0)


def draw_pool(train: DataFrame, feature_cols: list[str], key_cols: list[str], seed: int = 42) -> DataFrame:
    """Per symbol, the ``min(POOL, n)`` training rows with the smallest hash ``_u``, which is uniform in [0, 1).

    Rows far above the hash that the pool is expected to end at are left out
    before the shuffle. Three times the pool remains of a long history, so that
    it comes out short is out of the question.
    """
    counts = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    hashed = F.xxhash64(F.lit(seed), F.col("symbol"), *[F.col(c) for c in key_cols])
    drawn = (train.join(counts, "symbol").withColumn("_u", hashed.cast("double") / F.lit(2.0 ** 64) + F.lit(0.5))
                  .where(F.col("_u") * F.col("_n") <= F.lit(3.0 * POOL)))
    w = Window.partitionBy("symbol").orderBy("_u", *key_cols)
    return (drawn.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= POOL)
                 .select("symbol", "_r", *feature_cols))


def fit_trees(pool: DataFrame, feature_cols: list[str], n_trees: int = 100, sample_size: int = 256,
              seed: int = 42) -> DataFrame:
    """Isolation trees from each symbol's pool, one pandas call per symbol."""
    ship_package(pool.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol = str(pdf["symbol"].iloc[0])
        x = pdf.sort_values("_r")[feature_cols].to_numpy(dtype="float64")
        psi = min(sample_size, len(x))
        rng = np.random.default_rng(zlib.crc32(f"{seed}|{symbol}".encode()))
        drawn = rng.random((n_trees, len(x))).argsort(axis=1)[:, :psi]
        feature, split, size = grow_trees(x[drawn], rng, math.ceil(math.log2(max(psi, 2))))
        return pd.DataFrame({"symbol": symbol, "tree": range(n_trees), "psi": psi, "feature": list(feature),
                             "split": list(split), "size": list(size)})

    return pool.groupBy("symbol").applyInPandas(fit, TREE_SCHEMA)


def score(rows: DataFrame, forest: DataFrame, feature_cols: list[str],
          bucket_rows: int = 200_000) -> DataFrame:
    """Add ``iforest_score`` (``2 ** (-mean path / c(psi))``) from each row's symbol's forest.

    Each symbol's rows are cut into buckets of about ``bucket_rows`` rows, and
    each bucket meets a copy of its symbol's forest in one pandas call. So the
    number of calls grows with the rows, and no call does. Rows of symbols
    without a forest are left out.
    """
    ship_package(rows.sparkSession)
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select("symbol", F.ceil(F.col("_n") / F.lit(bucket_rows)).cast("int").alias("_nb"))
    tagged = (rows.join(buckets, "symbol")
                  .withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]),
                                                F.col("_nb")).cast("int")).drop("_nb"))
    copies = (forest.join(buckets, "symbol")
                    .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).drop("_nb"))
    schema = T.StructType(list(tagged.schema.fields) + [T.StructField("iforest_score", T.DoubleType())])

    def run(part: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if trees.empty:
            return part.iloc[:0].assign(iforest_score=pd.Series(dtype="float64"))
        x = part[feature_cols].to_numpy(dtype="float64")
        trees = trees.sort_values("tree")  # in a fixed order, for equal sums
        path = mean_path(x, *(np.stack(trees[c].to_list()) for c in ("feature", "split", "size")))
        c = float(average_path([int(trees["psi"].iloc[0])])[0])
        return part.assign(iforest_score=0.5 if c == 0 else np.power(2.0, -path / c))

    by = ["symbol", "_bucket"]
    return tagged.groupBy(*by).cogroup(copies.groupBy(*by)).applyInPandas(run, schema).drop("_bucket")


def thresholds(scored_train: DataFrame, trees: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Per symbol: training rows ``n``, ``psi`` and ``threshold``, the
    interpolated ``1 - contamination`` quantile of the training scores."""
    t = scored_train.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("iforest_score", 1.0 - contamination).alias("threshold"))
    psi = trees.groupBy("symbol").agg(F.max("psi").alias("psi"))
    return t.join(psi, "symbol")


def flag(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``is_anomaly`` (score above the symbol's training threshold) and
    ``anomaly_score = 100 * (score - threshold)``; positive means anomalous."""
    j = scored.join(thresholds.select("symbol", "threshold"), "symbol")
    return (j.withColumn("is_anomaly", F.col("iforest_score") > F.col("threshold"))
             .withColumn("anomaly_score", (F.col("iforest_score") - F.col("threshold")) * 100.0))
