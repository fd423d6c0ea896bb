"""Aggregate flow readings between MAC addresses into bandwidth-weighted links between VMs.

Readings are first averaged per MAC pair to reduce the data before any join. A link's bandwidth
is the sum of its MAC pair means, because a VM's interfaces carry traffic concurrently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, stack, when

from fleetgauge.functions.addresses import mac_to_int
from fleetgauge.functions.numbers import is_finite, null_to_zero
from fleetgauge.functions.times import TimeWindow
from fleetgauge.operators.skew import join_skewed

LINK_TYPE = "vm_comm"
ENDPOINTS = ("src", "dst")


def finite_flows(flows: DataFrame) -> DataFrame:
    """Drop flow readings with NaN or infinite bandwidth, which would corrupt aggregates."""
    return flows.filter(is_finite(null_to_zero("bandwidth")))


def pair_means(flows: DataFrame, *group_by: Column) -> DataFrame:
    """Return reading_count and mean bandwidth (null counts as 0) per MAC pair and `group_by`."""
    return (
        flows.filter(col("src_mac").isNotNull() & col("dst_mac").isNotNull())
        .groupBy("src_mac", "dst_mac", *group_by)
        .agg(
            count("*").alias("reading_count"),
            avg(null_to_zero("bandwidth")).alias("bandwidth"),
        )
    )


def join_endpoints(
    pairs: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `lookup` on src_<join_key> and dst_<join_key>, prefixing its other columns to match."""
    for side in ENDPOINTS:
        prefixed_lookup = lookup.toDF(
            *(f"{side}_{column}" for column in lookup.columns)
        )
        pairs = join_skewed(pairs, prefixed_lookup, f"{side}_{join_key}", how)
    return pairs


def owner_links(pairs: DataFrame, owners: DataFrame, *group_by: str) -> DataFrame:
    """Sum `pair_means` bandwidth per directed owner pair, excluding MACs with no owner.

    `owners` has two columns: mac and an owner column. An owner column named `id` produces src_id
    and dst_id.
    """
    (owner_column,) = set(owners.columns) - {"mac"}
    return (
        join_endpoints(pairs, owners, "mac")
        .groupBy(*group_by, f"src_{owner_column}", f"dst_{owner_column}")
        .agg(F.sum("bandwidth").alias("bandwidth"))
    )


def resolve_endpoints(pairs: DataFrame, mac_ids: DataFrame) -> DataFrame:
    """Resolve each `pair_means` endpoint to a VM id, falling back to the MAC's integer value.

    A pair is dropped if either MAC is both unknown and malformed.
    """
    resolved = join_endpoints(pairs, mac_ids, "mac", "left").select(
        "src_mac",
        "dst_mac",
        *(
            coalesce(f"{side}_id", mac_to_int(col(f"{side}_mac"))).alias(f"{side}_id")
            for side in ENDPOINTS
        ),
        *(col(f"{side}_id").isNotNull().alias(f"{side}_known") for side in ENDPOINTS),
        "bandwidth",
    )
    return resolved.dropna(subset=["src_id", "dst_id"])


def device_links(pairs: DataFrame, mac_ids: DataFrame) -> DataFrame:
    """Return directed (src, dst) links among VMs and unknown devices, including self-loops."""
    return (
        resolve_endpoints(pairs, mac_ids)
        .groupBy(col("src_id").alias("src"), col("dst_id").alias("dst"))
        .agg(F.sum("bandwidth").alias("bandwidth"), lit(LINK_TYPE).alias("link_type"))
    )


def explode_endpoints(links: DataFrame, key: str) -> DataFrame:
    """Explode src_<key> and dst_<key> into one row per endpoint, with <key>, peer and outgoing."""
    src = col(f"src_{key}")
    dst = col(f"dst_{key}")
    endpoints = stack(lit(2), src, dst, lit(True), dst, src, lit(False))
    return links.select("*", endpoints.alias(key, "peer", "outgoing")).drop(
        f"src_{key}", f"dst_{key}"
    )


def neighbors(pairs: DataFrame, mac_ids: DataFrame) -> DataFrame:
    """Return each id's neighbors with outgoing and incoming bandwidth (null if there is none)."""
    is_outgoing = col("outgoing")
    bandwidth = col("bandwidth")
    return (
        explode_endpoints(join_endpoints(pairs, mac_ids, "mac"), "id")
        .groupBy("id", col("peer").alias("neighbor_id"))
        .agg(
            F.sum(when(is_outgoing, bandwidth)).alias("bandwidth_out"),
            F.sum(when(~is_outgoing, bandwidth)).alias("bandwidth_in"),
        )
    )


def link_changes(flows: DataFrame, mac_ids: DataFrame, window: TimeWindow) -> DataFrame:
    """Compare the VM links in `window` with those in the preceding window of the same length."""
    combined_window = TimeWindow(window.start - (window.end - window.start), window.end)
    pairs = pair_means(
        flows.filter(combined_window.covers()), window.covers().alias("later")
    )
    before = F.sum(when(~col("later"), col("bandwidth")))
    after = F.sum(when(col("later"), col("bandwidth")))
    status = when(before.isNull(), "new").when(after.isNull(), "gone").otherwise("kept")
    return (
        join_endpoints(pairs, mac_ids, "mac")
        .groupBy(col("src_id").alias("src"), col("dst_id").alias("dst"))
        .agg(
            status.alias("status"),
            before.alias("bandwidth_before"),
            after.alias("bandwidth_after"),
        )
    )


def unknown_endpoints(flows: DataFrame, mac_ids: DataFrame) -> DataFrame:
    """Return the MACs in `flows` that map to no id, unnormalized, with their fallback ids."""
    mac_stats = (
        explode_endpoints(flows, "mac")
        .filter(col("mac").isNotNull())
        .groupBy("mac")
        .agg(
            mac_to_int(col("mac")).alias("mac_number"),
            count_if("outgoing").alias("sent_count"),
            count_if(~col("outgoing")).alias("received_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    return mac_stats.join(mac_ids.select("mac").distinct(), "mac", "left_anti")


def id_collisions(unknown_macs: DataFrame, rid_to_id: DataFrame) -> DataFrame:
    """Find `unknown_endpoints` whose fallback id equals a VM's id, misattributing their traffic."""
    return unknown_macs.select("mac", col("mac_number").alias("id")).join(
        rid_to_id, "id"
    )
