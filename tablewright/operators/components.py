"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the maximum node ID in its component, returning ``node, component``.

    ``edges`` must have two integer columns. The root (maximum) node of a component has no row.

    Each iteration picks every node's highest neighbor as its parent. The parent edge is redirected
    to the grandparent, and every other edge to the parents of its endpoints. This preserves
    connectivity, never adds edges and halves path depth, following the connect, shortcut
    and alter steps of Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019). It converges when no edge changes, at which point every component is a star.
    """
    src, dst = map(F.col, edges.columns)
    edges = _materialize_edges(edges, src, dst, moved=F.lit(True))
    while not edges.filter("moved").isEmpty():
        edges = _propagate_max_labels(edges)
    return edges.select(F.col("low").alias("node"), F.col("high").alias("component"))


def _propagate_max_labels(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("low").agg(F.max("high"))
    edges_with_parents = lookup(
        edges, parents.toDF("low", "above_low"), "low", spread_by=["high"]
    )
    edges_with_parents = lookup(
        edges_with_parents,
        parents.toDF("high", "above_high"),
        "high",
        spread_by=["low"],
        how="left",
        sample_from=edges,
    )
    is_parent_edge = F.col("high") == F.col("above_low")
    return _materialize_edges(
        edges_with_parents,
        F.when(is_parent_edge, F.col("low")).otherwise(F.col("above_low")),
        F.coalesce("above_high", "high"),
        moved=~is_parent_edge | F.isnotnull("above_high"),
    )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Materialize deduplicated edges as ``low, high`` pairs, dropping self-loops."""
    endpoints = F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    edges = (
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved"))
    )
    return materialize(edges, "edges")
