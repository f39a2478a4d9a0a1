"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from rankloom.plans.joins import join_salted
from rankloom.plans.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in the edge list ``left, right``.

    The root is the smallest node in its component, and edges are directed from the larger node to the smaller.
    Each iteration relinks a node's other parents to its minimum parent, then shortcuts every edge to its
    grandparent (Liu and Tarjan 2019). This converges to star graphs in a polylogarithmic number of iterations.
    Edges are grouped only by their larger endpoint, so the centre of a large star is a hot key in just one
    join, which is salted.
    """
    edges = _with_min_parent(
        input_edges.select(greatest("left", "right"), least("left", "right"), lit(True))
    )
    while not edges.filter("moved").isEmpty():
        is_min_parent = col("parent") == col("least")
        relinked = edges.select(
            when(is_min_parent, col("node")).otherwise(col("parent")),
            "least",
            ~is_min_parent,
        )
        parents = edges.filter(is_min_parent).select("node", "parent")
        joined = join_salted(
            relinked.toDF("node", "via", "handed"),
            parents.toDF("via", "above"),
            ["via"],
            "left",
        )
        edges = _with_min_parent(
            joined.select(
                "node", coalesce("above", "via"), col("handed") | isnotnull("above")
            )
        )
    return edges.select("node", col("parent").alias("root"))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    """Deduplicate ``node, parent, moved`` edges, drop self-loops, add each node's minimum parent and materialize."""
    without_self_loops = edges.toDF("node", "parent", "moved").filter("node != parent")
    deduplicated = without_self_loops.groupBy("node", "parent").agg(
        bool_or("moved").alias("moved")
    )
    return materialize(
        deduplicated.withColumn(
            "least", F.min("parent").over(Window.partitionBy("node"))
        )
    )
