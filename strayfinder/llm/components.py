"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from strayfinder.llm.staging import stage_summary


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves get no row. Each iteration hooks a node's other smaller neighbors onto its
    smallest one, then applies pointer jumping, until every component is a star.
    """
    endpoints = greatest(*edge_list.columns).alias("node"), least(
        *edge_list.columns
    ).alias("root")
    edges = edge_list.select(*endpoints).filter("node <> root")
    while True:
        min_neighbors = stage_summary(
            edges.groupBy("node").agg(F.min("root").alias("least"))
        )
        hooked = edges.join(min_neighbors, "node").selectExpr(
            "if(root = least, node, root) AS node",
            "least AS parent",
            "root <> least AS moved",
        )
        edges = stage_summary(
            hooked.join(min_neighbors.toDF("parent", "above"), "parent", "left")
            .groupBy("node", coalesce("above", "parent").alias("root"))
            .agg(F.max(col("moved") | col("above").isNotNull()).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def contract_to_stars(edges: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Run union-find on one task's edges; return non-root nodes and their component minimums."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return list(parents), list(map(find_root, parents))
