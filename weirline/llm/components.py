"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from weirline.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Roots have no row of their own. The number of iterations is logarithmic in the path length.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter("end = 0 and edges > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = edges.join(min_neighbours, "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    new_edges = (
        edges.join(min_neighbours, "node")
        .filter("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(new_edges).distinct().toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Spark can only split skewed join keys (star hubs) across tasks if this table is materialized.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
