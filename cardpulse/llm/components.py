"""Distributed connected components for graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    In each iteration, every node picks its smallest neighbour as its parent. The parent edge is redirected to the
    grandparent, and every other edge to the parents of its endpoints. This converges to star graphs in O(log^2 n)
    iterations (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019).
    """
    while True:
        parents = scratch.keep(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        has_changed = (src != F.col("node")) | (dst != F.col("root"))
        edges = scratch.keep(
            edges_with_parents.where(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
            )
            .agg(F.bool_or(has_changed).alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
