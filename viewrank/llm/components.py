"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.tokenfiles import shared_path

# Edges that one task joins up at once.
TASK_EDGES = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the shared folder and read again, so that no lost executor recomputes them."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node."""
    if both_ways:
        edges = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = edges.join(least, "a")
    if both_ways:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    linked = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return linked.where("a != b").distinct()


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the edges ``a``-``b`` have, with each node linked to its component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _join_up(edges: DataFrame, task_edges: int) -> DataFrame:
    """Replace the edges that a task holds, ``task_edges`` at a time, by the stars they form."""

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, task_edges):
                part = batch.slice(start, task_edges)
                if n + part.num_rows > task_edges:
                    yield star(held)
                    held, n = [], 0
                held.append(part)
                n += part.num_rows
        if held:
            yield star(held)

    def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = joined_up(*(np.concatenate([part.column(c).to_numpy() for part in held]) for c in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return edges.mapInArrow(stars, "a long, b long")


def components(spark: SparkSession, edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """The component of every node that has an edge: columns node and component, its smallest node.

    ``edges`` has two columns of longs, in any direction. Rounds link each
    node's larger neighbours to its smallest one and then its smaller ones,
    and every task joins up the edges it holds, until only stars are left.
    Once the edges left fit one task, joining them up ends the search. Counts
    and minima are taken per task before each shuffle, and no list of
    neighbours is ever built.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    now, before = stored(now, "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        # Rounds never add edges, so the last count tells how many tasks are enough.
        tasks = -(-state[0] // task_edges)
        step = now if tasks == 1 else _star(_star(now, True), False)
        now = stored(_join_up(step.coalesce(tasks), task_edges), "edges")
        if tasks == 1:
            break
        before = state
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
