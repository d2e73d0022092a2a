"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tables import staged

#: Nodes that a task joins up at once.
TASK_NODES = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's edges by one edge from each node to the smallest node it reaches there."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    def flush() -> pa.RecordBatch:
        rows = [(x, find(x)) for x in list(root)]
        root.clear()
        return pa.RecordBatch.from_arrays([pa.array([a for a, b in rows if a != b], pa.int64()),
                                           pa.array([b for a, b in rows if a != b], pa.int64())], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if len(root) > TASK_NODES:
            yield flush()
    yield flush()


def _components(stars: DataFrame) -> DataFrame:
    """node and component of edges that lead from each node to the smallest one it reaches."""
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node with an edge to another.

    ``edges`` has two columns of integers. Each task first joins up its own edges.
    If one task can hold what they leave, it joins up that too; else the tasks
    exchange edges in rounds. Rounds of two steps hang each node's
    neighbours on the smallest of them, first the larger neighbours, then the
    smaller ones, until nothing changes; the number of rounds grows with the
    logarithm of the longest path. A node with very many neighbours is no
    bottleneck: minima are partly aggregated before a shuffle, and its edges
    are joined to one row, which Spark can split.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).filter("a != b")
    now = staged(edges.mapInArrow(_forest, "a long, b long").distinct(), "edges")
    if now.count() <= TASK_NODES // 2:
        return _components(staged(now.coalesce(1).mapInArrow(_forest, "a long, b long"), "edges"))
    state = None
    while True:
        # Edges lead from the larger node to the smaller one.
        ways = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = ways.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
        now = staged(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        last, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return _components(now)
