"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are first put on a grid of whole numbers, ``floor(64 * c) + 1000000``, and
each distinct grid vector counts once, so copies do not pull the components
towards themselves. The covariance comes from one distributed pass over
vectors centred near their mean, whose products are whole numbers and add up
without rounding.

Its eigenvectors are found in single precision and then corrected by the
iteration of Ogita and Aishima, which needs matrix products only and doubles the
correct digits each time. The products run in extended precision. Eigenvalues
too close for the present accuracy are solved again on their own, within the
space that their vectors span.

Rows whose vector is null or holds a null or non-finite entry are left out, and so
are those whose length is not the most frequent one (of equally frequent ones,
the greatest). Components without variance are left out too. Repeated rows and
ids stay as they are. A table without a usable row gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged
from marketpulse.session import ship_package

GRID, OFFSET = 64, 1_000_000
#: Partial matrices are added in this many groups a row first, then those sums.
_GROUPS = 64


@dataclass
class Whitening:
    """Fitted components: ``vectors`` holds a unit eigenvector in each column, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float = 0.0


def on_grid(rows: DataFrame) -> DataFrame:
    """(vec_id, x) of every usable row; ``x`` holds the grid vector as 64-bit integers."""
    sizes = rows.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = pc.list_flatten(batch.column("embedding")).to_numpy(zero_copy_only=False).astype(float)
            entries = entries.reshape(-1, size)
            usable = np.isfinite(entries).all(axis=1)
            x = np.clip(np.floor(GRID * entries[usable]), -2.0**62, 2.0**62).astype(np.int64) + OFFSET
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(usable)), pa.array([v.tobytes() for v in x], pa.binary())],
                ["vec_id", "x"])

    return rows.where(F.size("embedding") == size).select("vec_id", "embedding").mapInArrow(rounded, "vec_id long, x binary")


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int64).reshape(len(column), -1)


def column_sums(vectors: DataFrame) -> np.ndarray:
    """The exact sum of each dimension."""
    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                total = _matrix(frame["x"]).sum(axis=0)
                yield pd.DataFrame({"dimension": np.arange(len(total)), "total": total})

    sums = vectors.mapInPandas(summed, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sums.orderBy("dimension").collect()], np.int64)


def _added(rows: DataFrame, *keys: str) -> DataFrame:
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.iloc[:1].assign(entries=[np.sum(np.stack(frame["entries"]), axis=0)])

    return rows.groupBy(*keys).applyInPandas(add, rows.schema)


def products(vectors: DataFrame, centre: np.ndarray, shift: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """The sum of ``yᵀy`` over all vectors, ``y`` being ``x - centre - shift``, times ``basis`` if given.

    A task holds one matrix, and a matrix row is added up by groups of tasks.
    """
    def multiplied(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for frame in frames:
            if len(frame):
                y = (_matrix(frame["x"]) - centre).astype(float) - shift
                y = y if basis is None else y @ basis
                total = total + y.T @ y
        if np.ndim(total):
            yield pd.DataFrame({"row": np.arange(len(total)), "entries": list(total)})

    parts = vectors.mapInPandas(multiplied, "row int, entries array<double>")
    parts = parts.withColumn("bucket", F.spark_partition_id() % _GROUPS)
    rows = _added(_added(parts, "row", "bucket"), "row").orderBy("row").collect()
    return np.array([r.entries for r in rows])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit vectors in columns."""
    a = matrix.astype(np.longdouble)
    norm = np.linalg.norm(a)
    x = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    if not norm:
        return np.zeros(len(a)), x.astype(float)
    for _ in range(20):
        rest = np.eye(len(a)) - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(rest))
        unsure = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(rest))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        x = x + x @ np.where(apart, (s + values * rest) / np.where(apart, gaps, 1), rest / 2)
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        if unsure < 1e-17 * len(a) * norm:
            break
        for close in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > unsure) + 1):
            if len(close) > 1:
                part = x[:, close]
                block = part.T @ (a @ part) - values[close].mean() * (part.T @ part)
                x[:, close] = part @ np.linalg.eigh(block.astype(float))[1][:, ::-1]
    x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    values = ((a @ x) * x).sum(axis=0)
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return values.astype(float), x.astype(float)


def fit(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors of a staged table of :func:`on_grid`; None if it has no rows."""
    ship_package(grid.sparkSession)
    vectors = staged(grid.select("x").distinct(), "vectors")
    n = vectors.count()
    if not n:
        return None
    sums = column_sums(vectors)
    centre = np.rint(sums / n).astype(np.int64)
    shift = ((sums - n * centre) / np.longdouble(n))
    covariance = products(vectors, centre, np.zeros(len(sums))) / np.longdouble(n) - np.outer(shift, shift)
    values, x = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    kept = np.flatnonzero(values > len(values) * np.finfo(float).eps * trace)[:components]
    model = Whitening(n, sums, trace, values[kept], x[:, kept])
    if len(kept):
        whitened = products(vectors, centre, shift.astype(float), model.vectors / np.sqrt(model.values)) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(kept))).max())
    return model


def _squared_lengths(y: np.ndarray) -> list[int | None]:
    """Exact sums of squares of each row; None beyond 64 bits."""
    if len(y) and float(np.abs(y).max())**2 * y.shape[1] >= 2.0**62:
        exact = (y.astype(object)**2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]
    return (y * y).sum(axis=1).tolist()


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every row of :func:`on_grid`.

    ``whitened`` has a value for each component. ``deviation`` is the squared
    distance of ``n * x`` from the sum of all vectors, null beyond 64 bits.
    """
    ship_package(grid.sparkSession)
    n, sums = model.n, model.sums
    centre = np.rint(sums / n).astype(np.int64)
    shift, scaled = (sums - n * centre) / n, model.vectors / np.sqrt(model.values)

    def transformed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                y = _matrix(frame["x"]) - centre
                yield pd.DataFrame({"vec_id": frame["vec_id"],
                                    "deviation": pd.array(_squared_lengths(n * y - (sums - n * centre)), "Int64"),
                                    "whitened": list((y - shift) @ scaled)})

    return grid.mapInPandas(transformed, "vec_id long, deviation long, whitened array<double>")
