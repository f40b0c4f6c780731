"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from retentia.operators.joins import broadcast_or_salted_join
from retentia.runtime import store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest id in the component) for every non-root node.

    ``pairs`` is an edge list with two id columns. Each step only computes minima, which are partially
    aggregated before the shuffle, and joins them back with a broadcast or salted join, so adjacency lists
    are never collected. The number of iterations is logarithmic in the length of the longest path.
    """
    edges = store(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    return oriented.filter("high > low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return broadcast_or_salted_join(edges, store(min_neighbours), ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = broadcast_or_salted_join(edges, store(min_neighbours), ["high"])
    return _orient_edges(
        joined.selectExpr("if(low = least, high, low) AS node", "least")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND edges > 1").count() == 0
