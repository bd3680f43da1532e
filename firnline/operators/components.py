"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with the longest path, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from firnline.operators.skew import lookup_join
from firnline.sources.folders import materialize

_EDGE_COLUMNS = ("node", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each non-root node to `root`, the minimum node in its component."""
    edges = materialize(_orient_edges(edges, "node", "other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Direct each edge from its larger to its smaller endpoint and drop self-loops."""
    non_loop_edges = edges.where(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["node"], row_key=_EDGE_COLUMNS)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_lowest_neighbour(edges.union(edges.select("other", "node")))
    return _orient_edges(
        symmetric_edges.where("other > node"), "other", "lowest"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = _with_lowest_neighbour(edges).select(
        explode(array(*_EDGE_COLUMNS)).alias("end"), "lowest"
    )
    return _orient_edges(endpoints, "end", "lowest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1, and so points directly to its component's root."""
    endpoints = edges.select(posexplode(array(*_EDGE_COLUMNS)).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), (F.min("side") == 0).alias("points_down")
    )
    return degrees.where("points_down AND degree > 1").isEmpty()
