"""Plan VM migrations that reduce cross-region traffic without overloading any host."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from fleetgauge.functions.numbers import null_to_zero, signed_log
from fleetgauge.graph.topology import PeerJoin, peer_join
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.links import (
    finite_flows,
    explode_endpoints,
    join_endpoints,
    pair_means,
)
from fleetgauge.operators.meters import cpu_means, finite_cpu_samples
from fleetgauge.operators.skew import join_skewed, running_sum, with_running_aggregates
from fleetgauge.workspace import checkpoint

_HOST = ("region_name", "hostname")
_HOST_SLICES = 4096
_HOST_SAMPLE_SIZE = 8
_GAIN_SLICE_RESOLUTION = 256


def plan_moves(
    samples: DataFrame,
    flows: DataFrame,
    mac_to_rid: DataFrame,
    vm_info: DataFrame,
    slack: float = 0.25,
) -> DataFrame:
    """Return one row per proposed move, grouped into waves that must be executed in order.

    In each wave, every VM that has not yet moved is assigned a candidate host in the region it
    exchanges the most bandwidth with, among regions with capacity for it. Candidates are admitted
    in descending order of gain while the host's busy vCPUs stay within `slack` above the mean host
    load. If two admitted VMs are peers, only the one with the higher gain moves. As a result, each
    move's saved_bandwidth is exact, the savings are additive, and no host ends above the limit
    unless it started there and received no VMs.

    The candidate with the highest gain always moves, so waves continue until no remaining VM would
    gain from moving to a host with spare capacity.
    """
    vms = checkpoint(_initial_placements(samples, vm_info), load=F.sum("busy_vcpus"))
    with (
        peer_join(_peer_bandwidth(flows, mac_to_rid, vms.rows)) as edges,
        checkpoint(_index_hosts(vms.rows)) as hosts,
    ):
        max_load = (1 + slack) * (vms.figures["load"] or 0.0) / max(hosts.count, 1)
        for wave in count(1):
            headroom = vms.rows.groupBy(*_HOST).agg(
                (max_load - F.sum("busy_vcpus")).alias("room")
            )
            with checkpoint(hosts.rows.join(headroom, list(_HOST))) as host_capacity:
                target_regions = _best_regions(edges, vms.rows, host_capacity.rows)
                candidates = checkpoint(
                    _choose_target_hosts(target_regions, host_capacity.rows, wave)
                )
            if not candidates.count:
                break
            with candidates.advance(
                _admit_within_capacity(candidates.rows)
            ) as admitted:
                moves = _drop_conflicting_moves(admitted.rows, edges).withColumn(
                    "wave", lit(wave)
                )
                vms = vms.advance(_apply_moves(vms.rows, moves))
        candidates.discard()
    return vms.rows.filter(col("wave").isNotNull()).select(
        "wave",
        "rid",
        "from_region",
        "from_host",
        col("region_name").alias("to_region"),
        col("hostname").alias("to_host"),
        "busy_vcpus",
        col("gain").alias("saved_bandwidth"),
    )


def _initial_placements(samples: DataFrame, vm_info: DataFrame) -> DataFrame:
    """Return the VMs with a known region, with their move columns set to null.

    A VM with an unknown host or load is not movable. `id` is a surrogate key that replaces the much
    longer rid in the edge list; it is only stable once the rows are checkpointed.
    """
    move_schema = {
        "wave": "int",
        "from_region": "string",
        "from_host": "string",
        "gain": "double",
    }
    busy_vcpus = col("vcpus") * col("cpu_util") / 100
    return (
        vm_attributes(vm_info, *_HOST, "vcpus")
        .filter(col("region_name").isNotNull())
        .join(cpu_means(finite_cpu_samples(samples)), "rid", "left")
        .withColumn("row", monotonically_increasing_id())
        .select(
            F.min("row").over(Window.partitionBy("rid")).alias("id"),
            "rid",
            *_HOST,
            greatest(busy_vcpus, lit(0.0)).alias("busy_vcpus"),
            (busy_vcpus.isNotNull() & col("hostname").isNotNull()).alias("movable"),
            *(lit(None).cast(dtype).alias(name) for name, dtype in move_schema.items()),
        )
    )


def _peer_bandwidth(
    flows: DataFrame, mac_to_rid: DataFrame, vms: DataFrame
) -> DataFrame:
    """Return (id, peer, bandwidth) edges between VMs, summing bandwidth over both directions."""
    mac_to_id = join_skewed(
        attached_macs(mac_to_rid), vms.select("rid", "id"), "rid"
    ).drop("rid")
    links = join_endpoints(pair_means(finite_flows(flows)), mac_to_id, "mac")
    return (
        explode_endpoints(links.filter(col("src_id") != col("dst_id")), "id")
        .groupBy("id", "peer")
        .agg(F.sum("bandwidth").alias("bandwidth"))
    )


def _index_hosts(vms: DataFrame) -> DataFrame:
    """Number each region's hosts from 1, so that they can be sampled with a hash and a join."""
    hosts = vms.filter(col("hostname").isNotNull()).select(*_HOST).distinct()
    bucket = pmod(xxhash64("hostname"), lit(_HOST_SLICES))
    with_sort_key = hosts.withColumn("order", struct(bucket, "hostname"))
    indexed = with_running_aggregates(
        with_sort_key, ["region_name"], "order", bucket, number=running_sum(lit(1))
    )
    return indexed.drop("order")


def _best_regions(
    edges: PeerJoin, vms: DataFrame, host_capacity: DataFrame
) -> DataFrame:
    """Return each movable VM's best target region with spare capacity and its gain, if positive."""
    by_region = edges.with_values(vms.select("id", "region_name")).groupBy(
        "id", "region_name"
    )
    regions = host_capacity.groupBy("region_name").agg(
        F.count("*").alias("host_count"),
        F.max(struct("room", "number")).alias("roomiest"),
    )
    movable = vms.filter("movable").select(
        "id",
        "rid",
        col("region_name").alias("from_region"),
        col("hostname").alias("from_host"),
        "busy_vcpus",
    )
    is_current_region = col("region_name") == col("from_region")
    is_eligible = ~is_current_region & (col("busy_vcpus") <= col("roomiest.room"))
    best_region = F.max(when(is_eligible, struct("pull", *regions.columns)))
    gain = best_region["pull"] - null_to_zero(
        F.max(when(is_current_region, col("pull")))
    )
    return (
        join_skewed(
            by_region.agg(F.sum("bandwidth").alias("pull")),
            regions,
            "region_name",
            "left",
        )
        .join(movable, "id")
        .groupBy(*movable.columns)
        .agg(
            *(best_region[name].alias(name) for name in regions.columns),
            gain.alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _choose_target_hosts(
    target_regions: DataFrame, host_capacity: DataFrame, wave: int
) -> DataFrame:
    """Assign each VM a host by first fit over a random sample of its target region's hosts.

    Falls back to the host with the most spare capacity.
    """
    hashes = (xxhash64("rid", lit(wave), lit(i)) for i in range(_HOST_SAMPLE_SIZE))
    host_numbers = array(
        *(pmod(h, col("host_count")) + 1 for h in hashes), "roomiest.number"
    )
    vm_columns = target_regions.drop("host_count", "roomiest").columns
    sampled = target_regions.select(
        *vm_columns, posexplode(host_numbers).alias("draw", "number")
    )
    return (
        join_skewed(sampled, host_capacity, ["region_name", "number"])
        .filter(col("busy_vcpus") <= col("room"))
        .groupBy(vm_columns)
        .agg(*(min_by(name, "draw").alias(name) for name in ("hostname", "room")))
    )


def _priority(prefix: str = "") -> Column:
    """Return a sort key that orders VMs by descending gain, breaking ties by rid."""
    return struct(
        (-col(f"{prefix}gain")).alias("loss"), col(f"{prefix}rid").alias("rid")
    )


def _admit_within_capacity(candidates: DataFrame) -> DataFrame:
    with_priority = candidates.withColumn("priority", _priority())
    bucket = rint(-signed_log("gain") * _GAIN_SLICE_RESOLUTION)
    cumulative_load = with_running_aggregates(
        with_priority, _HOST, "priority", bucket, needed=running_sum("busy_vcpus")
    )
    return cumulative_load.filter(col("needed") <= col("room")).select(
        *candidates.columns
    )


def _drop_conflicting_moves(admitted: DataFrame, edges: PeerJoin) -> DataFrame:
    gains = admitted.select("id", "rid", "gain")
    peer_gains = edges.with_values(gains.toDF("id", "rival_rid", "rival_gain"))
    lower_priority = join_skewed(peer_gains, gains, "id").filter(
        _priority("rival_") < _priority()
    )
    return admitted.join(lower_priority.select("id").distinct(), "id", "left_anti")


def _apply_moves(vms: DataFrame, moves: DataFrame) -> DataFrame:
    moved_vms = moves.withColumn("movable", lit(False)).select(*vms.columns)
    return vms.join(moves.select("id"), "id", "left_anti").union(moved_vms)
