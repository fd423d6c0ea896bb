"""Connection graphs (ego networks): a VM, its direct neighbours and all links among them.

A *VM* here is an id whose rid is in the inventory and reported CPU in the window. A graph's members
are the VMs among its centre and the ids linked to the centre in either direction. A centre that is
not itself a VM is excluded, but its neighbours and the links among them are kept.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from fleetgauge.functions.addresses import mac_to_int
from fleetgauge.functions.times import TimeWindow
from fleetgauge.graph.topology import Topology
from fleetgauge.graph.triangles import find_triangles
from fleetgauge.operators.inventory import OWNER_COLUMNS, mac_ids, vm_attributes
from fleetgauge.operators.links import (
    explode_endpoints,
    join_endpoints,
    owner_links,
    pair_means,
)
from fleetgauge.operators.meters import cpu_avg_by_vm
from fleetgauge.operators.skew import collect_filter_values, join_skewed
from fleetgauge.sources.tables import Inventory
from fleetgauge.workspace import checkpoint

VM_COLUMNS = ("id", "vmid", "cpu_utilization", *OWNER_COLUMNS)
LINK_COLUMNS = ("source", "target", "bandwidth")

_OUTPUT_COLUMN_NAMES = {
    "rid": "vmid",
    "cpu_util": "cpu_utilization",
    "src_id": "source",
    "dst_id": "target",
}


class ConnectionGraph(NamedTuple):
    """`vms` with `VM_COLUMNS` and `links` with `LINK_COLUMNS`, plus centre_id for multiple graphs."""

    vms: DataFrame
    links: DataFrame

    def as_rows(self) -> DataFrame:
        """Union both tables with a `kind` discriminator column, filling missing columns with null."""
        vms = self.vms.select(lit("vm").alias("kind"), "*")
        links = self.links.select(lit("link").alias("kind"), "*")
        return vms.unionByName(links, allowMissingColumns=True)


def enrich_vms(
    samples: DataFrame, inventory: Inventory, window: TimeWindow
) -> DataFrame:
    """Return each VM's id, rid, mean cpu_util over the window, owner and host."""
    return (
        cpu_avg_by_vm(samples, window)
        .withColumnRenamed("resource_id", "rid")
        .join(vm_attributes(inventory.vm_info, *OWNER_COLUMNS), "rid")
        .join(inventory.rid_to_id, "rid")
        .select("id", "rid", "cpu_util", *OWNER_COLUMNS)
    )


def build_vertices(
    samples: DataFrame, flows: DataFrame, inventory: Inventory, window: TimeWindow
) -> DataFrame:
    """Return the `enrich_vms` rows, plus an id-only row for every other link endpoint."""
    owners = mac_ids(inventory.mac_to_rid, inventory.rid_to_id)
    pairs = (
        flows.filter(window.covers()).select("src_mac", "dst_mac").dropna().distinct()
    )
    # A pair is valid if both endpoints resolve to an id. Only a malformed MAC needs an owner for
    # that, so all other pairs are reduced to their distinct MACs before the lookup join.
    malformed_peer = when(mac_to_int(col("peer")).isNull(), col("peer")).alias("peer")
    macs = explode_endpoints(pairs, "mac").select("mac", malformed_peer).distinct()
    with_peer_id = join_skewed(macs, owners.toDF("peer", "peer_id"), "peer", "left")
    linked_macs = with_peer_id.filter(isnull("peer") | isnotnull("peer_id"))
    endpoint_id = coalesce("id", mac_to_int(col("mac"))).alias("id")
    endpoints = (
        join_skewed(linked_macs, owners, "mac", "left")
        .select(endpoint_id)
        .dropna()
        .distinct()
    )
    return enrich_vms(samples, inventory, window).join(endpoints, "id", "full")


def get_centre_ids(rid_to_id: DataFrame) -> DataFrame:
    """Map each vmid to its centre_id, using the smallest id if the VM was registered more than once."""
    return rid_to_id.groupBy(col("rid").alias("vmid")).agg(
        F.min("id").alias("centre_id")
    )


def build_connection_graph(
    samples: DataFrame,
    flows: DataFrame,
    inventory: Inventory,
    vmid: str,
    window: TimeWindow,
) -> ConnectionGraph:
    """Build the connection graph for one VM. The graph is empty if `vmid` has no id.

    For a VM with few neighbours, the neighbourhood filter is pushed down to all input scans, so
    very little data is shuffled. A hub's graph is extracted from the links of the whole cloud.
    """
    samples, flows, inventory = _filter_to_neighbourhood(
        samples, flows.filter(window.covers()), inventory, vmid
    )
    vms = checkpoint(_get_member_vms(samples, flows, inventory, vmid, window)).rows
    owners = mac_ids(inventory.mac_to_rid, vms.select("id", col("vmid").alias("rid")))
    links = owner_links(pair_means(flows), owners).withColumnsRenamed(
        _OUTPUT_COLUMN_NAMES
    )
    return ConnectionGraph(vms, checkpoint(links.select(*LINK_COLUMNS)).rows)


def get_connected_vms(
    samples: DataFrame,
    flows: DataFrame,
    inventory: Inventory,
    vmid: str,
    window: TimeWindow,
) -> DataFrame:
    """Return the same `vms` as `build_connection_graph`, without computing the links."""
    return _get_member_vms(
        *_filter_to_neighbourhood(
            samples, flows.filter(window.covers()), inventory, vmid
        ),
        vmid,
        window,
    )


def _filter_to_neighbourhood(
    samples: DataFrame, flows: DataFrame, inventory: Inventory, vmid: str
) -> tuple[DataFrame, DataFrame, Inventory]:
    if neighbourhood_keys := _collect_neighbourhood_keys(
        flows, inventory.mac_to_rid, vmid
    ):
        rids, macs = neighbourhood_keys
        samples = samples.filter(col("resource_id").isin(rids))
        flows = flows.filter(col("src_mac").isin(macs) & col("dst_mac").isin(macs))
        inventory = Inventory(
            *(lookup.filter(col("rid").isin(rids)) for lookup in inventory)
        )
    return samples, flows, inventory


def _get_member_vms(
    samples: DataFrame,
    flows: DataFrame,
    inventory: Inventory,
    vmid: str,
    window: TimeWindow,
) -> DataFrame:
    centre = inventory.rid_to_id.filter(col("rid") == vmid).orderBy("id").limit(1)
    centre_macs = mac_ids(inventory.mac_to_rid, centre).select(col("mac").alias("peer"))
    endpoints = explode_endpoints(flows.select("src_mac", "dst_mac"), "mac")
    peer_macs = join_skewed(
        endpoints.drop("outgoing").distinct(), centre_macs, "peer", "left_semi"
    )
    peers = mac_ids(
        inventory.mac_to_rid.join(peer_macs, "mac", "left_semi"), inventory.rid_to_id
    )
    neighbourhood_ids = centre.select("id").union(peers.select("id"))
    vms = enrich_vms(samples, inventory, window).join(
        neighbourhood_ids, "id", "left_semi"
    )
    return vms.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).select(*VM_COLUMNS)


def build_all_connection_graphs(
    samples: DataFrame, flows: DataFrame, inventory: Inventory, window: TimeWindow
) -> ConnectionGraph:
    """Build the connection graphs for all registered ids at once, keyed by centre_id.

    The cost scales with the output size, not with the square of a hub's degree.
    """
    links = _checkpoint_links(flows, inventory, window)
    vms = checkpoint(enrich_vms(samples, inventory, window)).rows
    adjacency = Topology(inventory.rid_to_id, links).adjacency()

    neighbourhoods = adjacency.toDF("centre_id", "id").union(vms.select("id", "id"))
    members = join_skewed(neighbourhoods, vms, "id")
    vm_links = join_endpoints(links, vms.select("id"), "id", "left_semi")
    return ConnectionGraph(
        members.withColumnsRenamed(_OUTPUT_COLUMN_NAMES).select(
            "centre_id", *VM_COLUMNS
        ),
        _assign_links_to_centres(vm_links, adjacency)
        .withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
        .select("centre_id", *LINK_COLUMNS),
    )


def _checkpoint_links(
    flows: DataFrame, inventory: Inventory, window: TimeWindow
) -> DataFrame:
    owners = mac_ids(inventory.mac_to_rid, inventory.rid_to_id)
    return checkpoint(
        owner_links(pair_means(flows.filter(window.covers())), owners)
    ).rows


def _collect_neighbourhood_keys(
    flows: DataFrame, mac_to_rid: DataFrame, vmid: str
) -> tuple[list, list] | None:
    """Collect the rids and MACs of a VM and its neighbours, or return None if there are too many."""

    def filter_interfaces(column: str, values: list) -> DataFrame:
        return mac_to_rid.filter(col(column).isin(values))

    if (
        centre_macs := collect_filter_values(
            filter_interfaces("rid", [vmid]).select("mac")
        )
    ) is None:
        return None
    is_outgoing = col("src_mac").isin(centre_macs)
    is_incoming = col("dst_mac").isin(centre_macs)
    peer_mac = when(is_outgoing, col("dst_mac")).otherwise(col("src_mac"))
    peer_endpoints = flows.filter(is_outgoing | is_incoming).select(peer_mac).distinct()
    if (peer_macs := collect_filter_values(peer_endpoints)) is None:
        return None
    if (
        peer_rids := collect_filter_values(
            filter_interfaces("mac", peer_macs).select("rid")
        )
    ) is None:
        return None
    macs = collect_filter_values(
        filter_interfaces("rid", [vmid, *peer_rids]).select("mac")
    )
    return None if macs is None else ([vmid, *peer_rids], macs)


def _assign_links_to_centres(links: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Emit each link once per centre whose closed neighbourhood contains both endpoints.

    These centres are the link's own endpoints, plus every neighbour for a self-loop, or the third
    vertex of each triangle containing the link otherwise.
    """
    endpoint_links = links.withColumn(
        "centre_id", explode(array_distinct(array("src_id", "dst_id")))
    )
    triangle_centres = (
        find_triangles(adjacency)
        .withColumn("centre_id", explode("corners"))
        .withColumn("side", array_remove("corners", col("centre_id")))
        .select(
            "centre_id", array_min("side").alias("low"), array_max("side").alias("high")
        )
    )
    self_loops = links.filter(col("src_id") == col("dst_id")).select(
        col("src_id").alias("peer")
    )
    self_loop_centres = join_skewed(adjacency, self_loops, "peer").select(
        "id", "peer", "peer"
    )
    keyed_links = links.withColumns(
        {"low": least("src_id", "dst_id"), "high": greatest("src_id", "dst_id")}
    )
    neighbour_links = join_skewed(
        triangle_centres.union(self_loop_centres), keyed_links, ["low", "high"]
    )
    return endpoint_links.unionByName(neighbour_links.drop("low", "high"))
