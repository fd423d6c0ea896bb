"""Serialize connection graphs as JSON documents.

    {"vms":[{"id":..,"vmid":..,"cpu_utilization":..,"project":..,"user":..,"hostname":..}],
     "links":[{"source":..,"target":..,"bandwidth":..}]}

Each document is one line of compact JSON. Null fields and empty arrays are preserved. VMs are
sorted by id and links by source and target.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetgauge.graph.ego import LINK_COLUMNS, VM_COLUMNS, ConnectionGraph
from fleetgauge.operators.skew import join_skewed
from fleetgauge.storage import Storage, literal
from fleetgauge.workspace import checkpoint, new_scratch_folder

ITEMS_PER_CHUNK = 10_000

_FIELD_NAMES = {"user_name": "user"}


def _vm_struct() -> Column:
    return struct(
        *(col(name).alias(_FIELD_NAMES.get(name, name)) for name in VM_COLUMNS)
    )


def _link_struct() -> Column:
    return struct(*LINK_COLUMNS)


def _to_json(value: Column) -> Column:
    return to_json(value, {"ignoreNullFields": "false"})


def documents(
    graphs: ConnectionGraph,
    centres_df: DataFrame,
    items_per_chunk: int = ITEMS_PER_CHUNK,
) -> DataFrame:
    """Serialize the graph of each centre in `centres_df` (vmid, centre_id), even if it is empty.

    Graphs are keyed by centre_id. To bound row size for high-degree vertices, a graph with more
    than `items_per_chunk` VMs and links is split into chunks of about that size, numbered by
    `piece` from 1 to `piece_count`. Each row has a `document` and its vm_count, link_count and
    total bandwidth.
    """
    vms_df = graphs.vms.select("centre_id", _vm_struct().alias("vm"))
    links_df = graphs.links.select("centre_id", _link_struct().alias("link"))
    items_df = checkpoint(vms_df.unionByName(links_df, allowMissingColumns=True)).rows
    chunk_counts_df = items_df.groupBy("centre_id").agg(
        ceil(count("*") / items_per_chunk).alias("piece_count")
    )
    chunk_id = (
        pmod(xxhash64("vm.id", "link.source", "link.target"), col("piece_count")) + 1
    )
    content = struct(
        sort_array(collect_list("vm")).alias("vms"),
        sort_array(collect_list("link")).alias("links"),
    )
    chunks_df = (
        join_skewed(items_df, chunk_counts_df, "centre_id")
        .groupBy("centre_id", chunk_id.alias("piece"), "piece_count")
        .agg(
            count("vm").alias("vm_count"),
            count("link").alias("link_count"),
            F.sum("link.bandwidth").alias("bandwidth"),
            _to_json(content).alias("document"),
        )
    )
    defaults = {
        "piece": 1,
        "piece_count": 1,
        "vm_count": 0,
        "link_count": 0,
        "bandwidth": 0.0,
        "document": '{"vms":[],"links":[]}',
    }
    return centres_df.join(chunks_df, "centre_id", "left").select(
        "vmid",
        *(coalesce(name, lit(value)).alias(name) for name, value in defaults.items()),
    )


def write_document(graph: ConnectionGraph, path: str) -> None:
    """Write a graph to a single JSON file, overwriting any existing file.

    Executors sort and serialize the array elements into part files, with a comma after each
    element. The part files are then concatenated, so the full document is never held in memory.
    """
    spark = graph.vms.sparkSession
    storage = Storage(spark)
    scratch = new_scratch_folder(spark)
    element_json = when(col("kind") == "vm", _to_json(_vm_struct())).otherwise(
        _to_json(_link_struct())
    )
    elements_df = (
        graph.as_rows()
        .orderBy("kind", "id", "source", "target")
        .select("kind", element_json)
    )
    writer = elements_df.write.partitionBy("kind").mode("append")
    writer.text(scratch.path, compression="none", lineSep=",")

    with storage.publish(path) as stream:
        for prefix, kind in ((b'{"vms":[', "vm"), (b'],"links":[', "link")):
            stream.write(prefix)
            parts = storage.glob(f"{literal(scratch.path)}/kind={kind}/part-*")
            parts.sort(key=lambda part: int(posixpath.basename(part).split("-")[1]))
            for part in parts:
                trailing_comma_bytes = 1 if part == parts[-1] else 0
                storage.copy_bytes(
                    part, stream, storage.size(part) - trailing_comma_bytes
                )
        stream.write(b"]}")
    scratch.remove()
