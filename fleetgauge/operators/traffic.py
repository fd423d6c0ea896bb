"""Traffic metrics per VM, host, project and region."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import HOUR, MINUTE, hour_start, time_bucket_index
from fleetgauge.operators.inventory import attached_macs, mac_ids, vm_attributes
from fleetgauge.operators.links import (
    join_endpoints,
    neighbors,
    owner_links,
    pair_means,
)
from fleetgauge.operators.meters import cpu_samples
from fleetgauge.operators.ordered import join_as_of
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import checkpoint

# Maps each aggregation layer for VM links to the inventory column that identifies its nodes.
LAYERS = {"host": "hostname", "project": "project", "region": "region_name"}


def vm_totals(
    flows: DataFrame, mac_to_rid: DataFrame, rid_to_id: DataFrame
) -> DataFrame:
    """Compute each id's degree and bandwidth per direction, and its top peer by total bandwidth."""
    peers = neighbors(pair_means(flows), mac_ids(mac_to_rid, rid_to_id))
    sent = col("bandwidth_out")
    received = col("bandwidth_in")
    total_bandwidth = F.round(null_to_zero(sent) + null_to_zero(received), 6)
    bandwidth_then_lowest_id = struct(total_bandwidth, bitwise_not("neighbor_id"))
    metrics = {
        "out_degree": count(sent),
        "in_degree": count(received),
        "mutual_peers": count_if(sent.isNotNull() & received.isNotNull()),
        "bandwidth_out": F.sum(sent),
        "bandwidth_in": F.sum(received),
    }
    totals = (
        peers.filter(col("id") != col("neighbor_id"))
        .groupBy("id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            max_by("neighbor_id", bandwidth_then_lowest_id).alias("main_peer"),
        )
    )
    return rid_to_id.join(totals, "id", "left").select(
        "id", *(null_to_zero(name).alias(name) for name in metrics), "main_peer"
    )


def layered_graph(
    flows: DataFrame, mac_to_rid: DataFrame, vm_info: DataFrame
) -> DataFrame:
    """Build host, project and region traffic matrices in a single pass."""
    links = owner_links(pair_means(flows), attached_macs(mac_to_rid))
    enriched = join_endpoints(links, vm_attributes(vm_info, *LAYERS.values()), "rid")
    layers = [
        struct(
            lit(layer).alias("layer"),
            col(f"src_{column}").alias("src_name"),
            col(f"dst_{column}").alias("dst_name"),
        )
        for layer, column in LAYERS.items()
    ]
    return (
        enriched.select(inline(array(*layers)), "bandwidth")
        .dropna(subset=["src_name", "dst_name"])
        .groupBy("layer", "src_name", "dst_name")
        .agg(count("*").alias("link_count"), F.sum("bandwidth").alias("bandwidth"))
    )


def host_failure_impact(
    flows: DataFrame, mac_to_rid: DataFrame, vm_info: DataFrame
) -> DataFrame:
    """Compute each host's VM count and the impact of its failure on dependent VMs.

    Dependents are inventory VMs outside the host that send traffic to it. The result includes
    their count, their distinct project count and the total bandwidth they send to the host.
    """
    vms = vm_attributes(vm_info, "hostname", "project")
    links = join_endpoints(pair_means(flows), attached_macs(mac_to_rid), "mac")
    metrics = {
        "dependent_vms": count("*"),
        "dependent_projects": count_distinct("src_project"),
        "lost_bandwidth": F.sum("bandwidth"),
    }
    dependents = (
        join_endpoints(links, vms, "rid")
        .filter(~equal_null("src_hostname", "dst_hostname"))
        .groupBy(col("dst_hostname").alias("hostname"), "src_rid", "src_project")
        .agg(F.sum("bandwidth").alias("bandwidth"))
        .groupBy("hostname")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        vms.filter(col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(count("*").alias("vm_count"))
        .join(dependents, "hostname", "left")
        .withColumns({name: null_to_zero(name) for name in metrics})
    )


def locality_hourly(
    flows: DataFrame, mac_to_rid: DataFrame, vm_info: DataFrame
) -> DataFrame:
    """Aggregate hourly links and bandwidth by locality: same VM, host, region or cross-region."""
    links = owner_links(
        pair_means(flows.filter(col("ts").isNotNull()), hour_start()),
        attached_macs(mac_to_rid),
        "hour_start",
    )
    enriched = join_endpoints(
        links, vm_attributes(vm_info, "hostname", "region_name"), "rid", "left"
    )
    same_region = col("src_region_name") == col("dst_region_name")
    locality = (
        when(col("src_rid") == col("dst_rid"), "same_vm")
        .when(col("src_hostname") == col("dst_hostname"), "same_host")
        .when(same_region, "same_region")
        .when(~same_region, "cross_region")
        .otherwise("unknown")
    )
    return enriched.groupBy("hour_start", locality.alias("reach")).agg(
        count("*").alias("link_count"), F.sum("bandwidth").alias("bandwidth")
    )


def project_bandwidth_p95(
    flows: DataFrame,
    mac_to_rid: DataFrame,
    vm_info: DataFrame,
    slot_width: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Compute each project's 95th percentile and peak outgoing bandwidth over fixed time slots.

    Every slot with a flow anywhere in the cloud counts, as 0 if the project was idle. Idle slots
    only offset the ranks of active ones, which avoids a cross join of projects and slots.
    """
    valid_flows = flows.filter(col("ts").isNotNull())
    slot = time_bucket_index("ts", slot_width).alias("slot")
    slot_count = valid_flows.agg(count_distinct(slot)).scalar()
    senders = attached_macs(mac_to_rid, "src_mac").join(vm_info, "rid")
    senders = (
        senders.filter(col("project").isNotNull())
        .select("src_mac", "project")
        .distinct()
    )
    loads = (
        join_skewed(pair_means(valid_flows, slot), checkpoint(senders).rows, "src_mac")
        .groupBy("project", "slot")
        .agg(F.sum("bandwidth").alias("load"))
    )

    project_window = Window.partitionBy("project")
    ranked = loads.select(
        "project",
        "load",
        count("*").over(project_window).alias("active_slots"),
        row_number().over(project_window.orderBy("load")).alias("place"),
        slot_count.alias("slot_count"),
    )
    load = col("load")
    idle_slots = col("slot_count") - col("active_slots")
    overall_rank = col("place") + when(load < 0, 0).otherwise(idle_slots)
    is_p95 = overall_rank == ceil(col("slot_count") * 95 / 100)
    return ranked.groupBy("project", "active_slots").agg(
        null_to_zero(F.max(when(is_p95, load))).alias("bandwidth_p95"),
        F.max(greatest(load, when(idle_slots > 0, 0.0))).alias("bandwidth_peak"),
    )


def with_receiver_cpu(
    flows: DataFrame,
    mac_to_rid: DataFrame,
    samples: DataFrame,
    max_age: timedelta = HOUR,
) -> DataFrame:
    """As-of join each flow reading to its destination VM's latest CPU reading within `max_age`."""
    receivers = attached_macs(mac_to_rid, "dst_mac")
    inbound_flows = join_skewed(
        flows.filter(col("ts").isNotNull()), receivers, "dst_mac"
    )
    cpu = cpu_samples(samples).withColumnRenamed("resource_id", "rid")
    mac_counts = (
        flows.groupBy("dst_mac")
        .count()
        .join(receivers, "dst_mac")
        .select("rid", "count")
    )
    key_counts = (
        mac_counts.union(cpu.select("rid", lit(1)))
        .groupBy("rid")
        .agg(F.sum("count").alias("count"))
    )
    return join_as_of(
        inbound_flows, cpu, "rid", "cpu_util", max_age, key_counts
    ).select(
        "src_mac",
        "dst_mac",
        "ts",
        "bandwidth",
        "rid",
        col("latest.ts").alias("cpu_ts"),
        "latest.cpu_util",
    )
