"""Distributed connected components using iterative hooking and shortcutting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.operators.skew import salted_join
from casecast.workspace import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each non-root ``node`` in the graph with edges ``(a, b)``.

    In each iteration, every node takes its smallest neighbour as its parent, edges are rewired to
    the parents of their endpoints, and nodes are shortcut to their grandparents. Once no edge
    connects two different parents, each component is a star rooted at its smallest node. The number
    of iterations is logarithmic in component size (Liu and Tarjan, 2019). Joins are salted to
    handle skew from high-degree nodes.
    """
    edges = edges_df.select(
        _canonical_edge(F.col("a"), F.col("b")).alias("edge")
    ).select("edge.*")
    edges = materialize(edges.filter("high <> low").distinct(), "edges")
    while True:
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        with_parents = salted_join(
            edges, parents.toDF("high", "above_high"), ["high"], ["low"]
        )
        with_parents = salted_join(
            with_parents, parents.toDF("low", "above_low"), ["low"], ["high"]
        )
        high = F.col("high")
        low = F.col("low")
        high_parent = F.col("above_high")
        low_parent = F.coalesce("above_low", low)
        new_edges = F.array(
            _canonical_edge(high_parent, low_parent),
            F.when(low == high_parent, _canonical_edge(high, low_parent)),
        )
        rewired = with_parents.select(
            F.inline(new_edges), (high_parent != low_parent).alias("changed")
        )
        deduplicated = rewired.groupBy("high", "low").agg(
            F.max("changed").alias("changed")
        )
        edges = materialize(deduplicated.filter("high <> low"), "edges")
        if edges.filter("changed").isEmpty():
            return edges.select(high.alias("node"), low.alias("root"))
        edges = edges.drop("changed")


def _canonical_edge(a: Column, b: Column) -> Column:
    return F.struct(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
