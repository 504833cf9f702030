"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.operators.skew import join_dimension
from revloom.sources.storage import pin


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    return pin(df.filter(src != dst).select(*endpoints, changed.alias("moved")))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``one``, ``other``) edge list to its component's ``root``.

    The root is the component's smallest node and has no row of its own. Each iteration sets every
    node's parent to its smallest neighbour. Parent edges are then redirected to the grandparent
    (pointer jumping), and all other edges to the parents of their endpoints. The edge count never
    grows, path lengths halve, and the edges of a high-degree node are only ever aggregated.
    """
    edges = _orient_edges(input_edges, F.col("one"), F.col("other"), F.lit(True))
    while True:
        parents = pin(edges.groupBy("node").agg(F.min("lower").alias("root")))
        joined = join_dimension(
            join_dimension(edges, parents, "node"),
            parents.toDF("lower", "beyond"),
            "lower",
        )
        is_parent_edge = F.col("lower") == F.col("root")
        edges = _orient_edges(
            joined,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("root")),
            F.coalesce("beyond", "lower"),
            ~is_parent_edge | F.col("beyond").isNotNull(),
        )
        if edges.filter("moved").isEmpty():
            return parents
