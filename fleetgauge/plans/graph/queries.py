"""Connection graphs for the last two hours, and graph metrics over all flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions.times import TimeWindow
from fleetgauge.graph import connectivity, ego, ranking, similarity, triangles
from fleetgauge.graph.topology import Topology
from fleetgauge.jobs import connection_graphs
from fleetgauge.operators import quality
from fleetgauge.operators.meters import CPU_METER
from fleetgauge.plans.defaults import AS_OF, SHARED_PROXY, WEB_SERVER, output_folder
from fleetgauge.plans.staging import stage_archive
from fleetgauge.sources.tables import Inventory, read_table, read_tables


def _read_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Inventory]:
    samples, flows, *lookups = read_tables(
        spark, data_dir, "samples", "flows", *Inventory._fields
    )
    return samples, flows, Inventory(*lookups)


def _window(as_of: str) -> TimeWindow:
    return TimeWindow.ending(as_of, connection_graphs.LOOKBACK)


def _read_topology(spark: SparkSession, data_dir: str) -> Topology:
    return Topology.from_flows(
        *read_tables(spark, data_dir, "flows", "mac_to_rid", "rid_to_id")
    )


def vm_connection_graph(
    spark: SparkSession,
    data_dir: str,
    vmid: str = WEB_SERVER,
    as_of: str = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Export a VM, its neighbours and the links among them from the archive to a JSON file."""
    samples, flows, inventory = _read_inputs(spark, data_dir)
    paths = stage_archive(samples, CPU_METER, _window(as_of), flows)
    out_dir = output_folder(spark, out_dir)
    graph = connection_graphs.publish_vm_graph(
        spark, paths, vmid, inventory, out_dir, as_of
    )
    return graph.as_rows()


def hub_connection_graph(
    spark: SparkSession,
    data_dir: str,
    vmid: str = SHARED_PROXY,
    as_of: str = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a hub's connection graph as separate VM and link datasets."""
    graph = ego.build_connection_graph(
        *_read_inputs(spark, data_dir), vmid, _window(as_of)
    )
    return connection_graphs.publish_graph_datasets(
        graph, output_folder(spark, out_dir)
    ).as_rows()


def fleet_connection_documents(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write every VM's connection graph document in one run and return the size of each."""
    inputs = _read_inputs(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return connection_graphs.publish_fleet_documents(*inputs, out_dir, as_of)


def ego_vertices(
    spark: SparkSession, data_dir: str, vmid: str = WEB_SERVER, as_of: str = AS_OF
) -> DataFrame:
    """Return the vertices of one VM's connection graph, built directly from the tables."""
    return ego.build_connection_graph(
        *_read_inputs(spark, data_dir), vmid, _window(as_of)
    ).vms


def ego_edges(
    spark: SparkSession, data_dir: str, vmid: str = WEB_SERVER, as_of: str = AS_OF
) -> DataFrame:
    """Return the edges of one VM's connection graph, built directly from the tables."""
    return ego.build_connection_graph(
        *_read_inputs(spark, data_dir), vmid, _window(as_of)
    ).links


def ego_edges_multi(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Return the edges of all connection graphs in one table, keyed by centre vertex id."""
    return ego.build_all_connection_graphs(
        *_read_inputs(spark, data_dir), _window(as_of)
    ).links


def vm_vertices(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Return all vertices: VMs with CPU and owner, plus ids that appear only as edge endpoints."""
    return ego.build_vertices(*_read_inputs(spark, data_dir), _window(as_of))


def graph_coverage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Report traffic excluded from the connection graphs, grouped by missing lookup or meter."""
    return quality.graph_coverage(*_read_inputs(spark, data_dir), _window(as_of))


def vm_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VM's local clustering coefficient."""
    return triangles.clustering_coefficients(_read_topology(spark, data_dir))


def vm_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of VMs that exchange traffic directly or indirectly."""
    return connectivity.connected_components(_read_topology(spark, data_dir))


def vm_hop_distances(
    spark: SparkSession, data_dir: str, vmid: str = WEB_SERVER
) -> DataFrame:
    """Find every VM reachable from a compromised VM, with its hop distance and route."""
    source = ego.get_centre_ids(read_table(spark, data_dir, "rid_to_id")).filter(
        col("vmid") == vmid
    )
    source = source.select(col("centre_id").alias("id"))
    return connectivity.hop_distances(_read_topology(spark, data_dir), source)


def vm_dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of VMs with circular dependencies."""
    return connectivity.dependency_cycles(_read_topology(spark, data_dir))


def vm_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank to score how much the rest of the cloud depends on each VM."""
    return ranking.pagerank(_read_topology(spark, data_dir))


def vm_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each VM's core number in the k-core decomposition."""
    return ranking.core_numbers(_read_topology(spark, data_dir))


def vm_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group VMs into likely applications using community detection on traffic alone."""
    return ranking.detect_communities(_read_topology(spark, data_dir))


def approx_vm_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the VMs within one hop (exact) and two and three hops (approximate) of each VM."""
    return ranking.approximate_reach(_read_topology(spark, data_dir))


def similar_vms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VMs with nearly identical peer sets, which are likely replicas of one service."""
    return similarity.find_similar_vertices(_read_topology(spark, data_dir))
