"""Connected components of a large graph by joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import new_output_dir


def spread(rows: DataFrame) -> DataFrame:
    """The same rows without a partitioning by key.

    A join then shuffles both sides itself, which lets adaptive execution split the partition of
    a key that holds a large share of the other side.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is its smallest reachable node.

    In each turn every node points to its first neighbour in an order drawn by hash, if that comes
    before itself, and follows the pointers on. The edges are then drawn between the nodes pointed
    to, and those inside one node disappear. A drawn order keeps chains of pointers short, also
    where ids rise along a path, so a few turns suffice and nearly all work is in the first.

    Each step is written as Parquet into a new folder of the shared folder and read back. An
    executor's loss costs one step at most, and Spark sees a table's true size: a checkpoint would
    keep the estimate of the joins before it, which grows ninefold with each turn.
    """
    session = edges.sparkSession
    out = new_output_dir(session, "components")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return session.read.parquet(f"{out}/{name}")

    edges = kept(edges.select("a", "b").distinct(), "edges")
    found, turn = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("label")), 0
    while not edges.isEmpty():
        turn += 1
        order = lambda x: F.struct(F.xxhash64(x, F.lit(turn)).alias("h"), F.col(x).alias("id"))
        ends = edges.select(F.explode(F.array(F.struct(order("a").alias("x"), order("b").alias("y")), F.struct(order("b").alias("x"), order("a").alias("y")))).alias("e"))
        steps = kept(ends.groupBy("e.x").agg(F.min("e.y").alias("y")).select(F.col("x.id").alias("node"), F.least("x", "y")["id"].alias("to")), f"pointers-{turn}")
        for _ in range(2):
            steps = steps.join(steps.select(F.col("node").alias("to"), F.col("to").alias("further")), "to").select("node", F.col("further").alias("to"))
        steps = kept(steps, f"steps-{turn}")
        moved = edges.join(steps.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a") \
            .join(steps.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b")
        edges = kept(moved.where("a_to != b_to").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), f"edges-{turn}")
        found = kept(found.join(steps.select(F.col("node").alias("label"), "to"), "label", "left").select("node", F.coalesce("to", "label").alias("label")), f"found-{turn}")
    smallest = found.groupBy("label").agg(F.min("node").alias("component"))
    return found.join(smallest, "label").select("node", "component")


def thin_out(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, fewer in each partition than it has nodes.

    A link between two nodes that earlier links of its partition connect already is left out. A
    task remembers one entry for each node it meets; the links only pass through.
    """

    def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def top(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            nodes, place = np.unique(np.concatenate([c.to_numpy() for c in batch.columns]), return_inverse=True)
            tops = np.array([top(n) for n in nodes.tolist()], np.int64)[place].reshape(2, -1)
            new = []
            for i in np.flatnonzero(tops[0] != tops[1]).tolist():
                a, b = top(int(tops[0, i])), top(int(tops[1, i]))
                if a != b:
                    parent[a] = b
                    new.append(i)
            yield batch.take(pa.array(new, pa.int64()))

    return links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).mapInArrow(spanning, "a bigint, b bigint")
