"""Connected components for grouping directly or transitively linked ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Root nodes have no output row.

    ``edges`` has the non-null id columns ``node`` and ``neighbour``. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never grows, and the iteration count is logarithmic in the length of the longest path.
    """
    # From here on, every edge is directed from the larger id to the smaller.
    endpoints = ("node", "neighbour")
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("neighbour")
    )
    edges = materialize(directed_edges.filter("node <> neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), key_source=edges))
    return edges.withColumnRenamed("neighbour", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup(edges, min_neighbours, "neighbour", spread_by="node")
    return joined.select("node", coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame, key_source: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    joined = lookup(
        edges,
        min_neighbours,
        "node",
        spread_by="neighbour",
        how="inner",
        key_source=key_source,
    )
    source_node = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return joined.select(
        source_node.alias("node"), col("smallest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        explode(array("node", "neighbour")).alias("end"), "neighbour"
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.filter(
        (col("degree") > 1) & (col("smallest") < col("end"))
    ).isEmpty()
