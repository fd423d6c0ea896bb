"""Publish connection graphs as a file (one VM), datasets (a hub) or documents (all VMs)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, TimeWindow
from fleetgauge.graph import ego
from fleetgauge.operators.meters import CPU_METER
from fleetgauge.sinks.datasets import write_dataset
from fleetgauge.sinks.documents import ITEMS_PER_CHUNK, documents, write_document
from fleetgauge.sinks.reports import vm_file_path
from fleetgauge.sources.archive import FLOW_METER, Paths, read_flows, read_meter
from fleetgauge.sources.tables import Inventory

LOOKBACK = 2 * HOUR

# The file name that the graph viewer expects.
DOCUMENT_FILE_TEMPLATE = "connection_{vmid}.json"


def publish_vm_graph(
    spark: SparkSession,
    paths: Paths,
    vmid: str,
    inventory: Inventory,
    out_dir: str,
    as_of: datetime | str | None = None,
    flow_meter: str = FLOW_METER,
) -> ego.ConnectionGraph:
    """Write one VM's graph for the two hours up to `as_of` (default: now) as a JSON file.

    Samples and flows are read from the archive. Returns the graph that was written.
    """
    samples = read_meter(spark, paths, CPU_METER)
    flows = read_flows(spark, paths, flow_meter)
    window = TimeWindow.ending(as_of, LOOKBACK)
    graph = ego.build_connection_graph(samples, flows, inventory, vmid, window)
    write_document(graph, vm_file_path(out_dir, DOCUMENT_FILE_TEMPLATE, vmid))
    return graph


def publish_graph_datasets(
    graph: ego.ConnectionGraph, out_dir: str
) -> ego.ConnectionGraph:
    """Write a graph of any size as the datasets `vms` and `links`, and return the stored graph."""
    return ego.ConnectionGraph(
        write_dataset(graph.vms, f"{out_dir}/vms"),
        write_dataset(graph.links, f"{out_dir}/links"),
    )


def publish_fleet_documents(
    samples: DataFrame,
    flows: DataFrame,
    inventory: Inventory,
    out_dir: str,
    as_of: datetime | str | None = None,
    items_per_chunk: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Write every registered VM's document to the dataset `connection_documents`.

    Returns, from the stored dataset, each vmid's vm_count, link_count and total bandwidth.
    """
    window = TimeWindow.ending(as_of, LOOKBACK)
    graphs = ego.build_all_connection_graphs(samples, flows, inventory, window)
    chunks = documents(graphs, ego.get_centre_ids(inventory.rid_to_id), items_per_chunk)
    stored = write_dataset(chunks, f"{out_dir}/connection_documents")
    metric_columns = ("vm_count", "link_count", "bandwidth")
    return stored.groupBy("vmid").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
