"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialize

TASKS, TASK_EDGES = 8, 250_000  # the least number of tasks that shorten chains, and the edges one of them holds at once


def _shortened(edges: DataFrame, count: int) -> DataFrame:
    """Edges with the same components, in which each task's part of a chain has become a star.

    Tasks get neighbouring ranges of nodes, so chains that follow the order of the nodes shrink to one step a task.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = above.get(up, up)
                node = up
            return node

        def found() -> pa.RecordBatch:
            columns = [pa.array(list(above), pa.int64()), pa.array([top(node) for node in list(above)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

        for batch in batches:
            for a, b in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                a, b = top(a), top(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
            if len(above) > TASK_EDGES:
                yield found()
                above.clear()
        yield found()

    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).repartitionByRange("a")
    return ordered.coalesce(max(TASKS, count // TASK_EDGES)).mapInArrow(stars, "a long, b long")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    known = both.join(least, "a")
    if larger:
        hung = known.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = known.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return hung.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for all nodes of ``edges`` (a, b) but the smallest ones.

    Alternates large-star and small-star steps until every node hangs on the
    smallest node of its component. The graph stays distributed and never
    grows, and nodes with very many edges are pre-aggregated. Chains are
    shortened first, since each step only halves them.
    """
    edges, before = materialize(edges.where("a != b").distinct()), None
    edges = materialize(_shortened(edges, edges.count()))
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
