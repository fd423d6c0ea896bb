"""Triangle enumeration and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    count,
    explode,
    size,
    try_divide,
)

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.graph.topology import Topology, degrees, with_peer_values
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import checkpoint


def find_triangles(adjacency: DataFrame) -> DataFrame:
    """Return one row per triangle, with its vertices in the array `corners`.

    Each link is oriented towards its higher-degree endpoint. This limits out-degree to sqrt(2m) in
    a graph of m links and leaves hubs with almost no outgoing links. A link's triangles are found by
    intersecting its endpoints' short out-neighbour lists, without generating pairs of neighbours.
    """
    vertex_degrees = degrees(adjacency)
    with_degrees = with_peer_values(
        join_skewed(adjacency, vertex_degrees, "id"),
        vertex_degrees.withColumnRenamed("degree", "peer_degree"),
    )
    oriented_links = with_degrees.filter(
        array("degree", "id") < array("peer_degree", "peer")
    )
    out_neighbours = oriented_links.groupBy("id").agg(
        collect_list("peer").alias("above")
    )
    endpoint_neighbours = with_peer_values(
        out_neighbours.filter(size("above") > 1).withColumn("peer", explode("above")),
        out_neighbours.withColumnRenamed("above", "above_peer"),
    )
    triangles = endpoint_neighbours.select(
        "id", "peer", explode(array_intersect("above", "above_peer")).alias("top")
    )
    return triangles.select(array("id", "peer", "top").alias("corners"))


def clustering_coefficients(graph: Topology) -> DataFrame:
    """Return each vertex's degree, triangle count and local clustering coefficient."""
    adjacency = checkpoint(graph.adjacency()).rows
    triangle_vertices = find_triangles(adjacency).select(explode("corners").alias("id"))
    counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    degree = null_to_zero("degree")
    triangle_count = null_to_zero("triangles")
    return (
        graph.vertices.join(degrees(adjacency), "id", "left")
        .join(counts, "id", "left")
        .select(
            "id",
            degree.alias("degree"),
            triangle_count.alias("triangles"),
            null_to_zero(try_divide(triangle_count, degree / 2 * (degree - 1))).alias(
                "clustering"
            ),
        )
    )
