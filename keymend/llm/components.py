"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the edges (a, b); a component is its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, onto the
    smallest node it knows, until nothing moves: a few rounds, however long the chains.
    A node's edges pass sorted through one task, which spills them to disk if they are many. Each
    round shuffles three times, so that small graphs take few tasks; edges that already
    lead to the smallest nodes take one round.
    """
    def pairs(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends]))

    node = Window.partitionBy("a")
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state, seen = _state(edges), None
    while state != seen:
        low = F.least(F.min("b").over(node), F.col("a")).alias("low")
        hung = edges.select(pairs(("a", "b"), ("b", "a"))).select("a", "b", low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = hung.select("a", "b", F.min("b").over(node).alias("low"))
        edges = materialize(moved.select(pairs(("a", "low"), ("b", "low"))).where("a > b").distinct())
        state, seen = _state(edges), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
