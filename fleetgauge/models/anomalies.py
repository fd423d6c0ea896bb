"""Compute hourly anomaly scores for each VM against its own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    median,
    sqrt,
    struct,
    when,
)

from fleetgauge.functions.numbers import null_to_zero, signed_log
from fleetgauge.functions.times import hour_start
from fleetgauge.operators.inventory import attached_macs
from fleetgauge.operators.links import finite_flows, explode_endpoints, pair_means
from fleetgauge.operators.meters import cpu_means, finite_cpu_samples
from fleetgauge.operators.series import MAD_TO_SIGMA
from fleetgauge.operators.skew import join_skewed

# Minimum spread per signal, so that small changes on a very stable VM are not flagged. CPU is
# compared in percentage points, the other signals on a log scale.
MIN_SPREADS = {
    "cpu_util": 3.0,
    "bandwidth_out": 0.5,
    "bandwidth_in": 0.5,
    "peer_count": 0.4,
    "one_off_peers": 0.4,
}


def anomaly_scores(
    samples: DataFrame, flows: DataFrame, mac_to_rid: DataFrame
) -> DataFrame:
    """Return the signals, `score` and `main_signal` per VM and hour with CPU samples or traffic.

    The signals are mean CPU, inbound and outbound bandwidth, peer count, and the number of peers
    seen only in that hour. Each signal's baseline is its per-VM median and median absolute
    deviation (MAD), which need no labels and are robust to the anomalies themselves. The score is
    the L2 norm of the robust z-scores. Missing signals contribute zero.
    """
    hourly_signals = cpu_means(finite_cpu_samples(samples), hour_start()).join(
        _hourly_traffic(flows, mac_to_rid), ["rid", "hour_start"], "full"
    )
    hourly_signals = hourly_signals.fillna(0, ["peer_count", "one_off_peers"])

    # Each window partition has one row per hour, regardless of the VM's reading and peer counts.
    vm_window = Window.partitionBy("rid")
    centred = hourly_signals.withColumns(
        {
            f"{name}_off": _scale_signal(name)
            - median(_scale_signal(name)).over(vm_window)
            for name in MIN_SPREADS
        }
    )
    z_scores = {}
    for name, min_spread in MIN_SPREADS.items():
        abs_deviation = F.abs(f"{name}_off")
        spread = greatest(
            median(abs_deviation).over(vm_window) / MAD_TO_SIGMA, lit(min_spread)
        )
        z_scores[f"{name}_z"] = null_to_zero(abs_deviation / spread)

    score = sqrt(sum(col(name) ** 2 for name in z_scores))
    signals = (
        struct(col(f"{n}_z").alias("z"), lit(n).alias("name")) for n in MIN_SPREADS
    )
    top_signal = greatest(*signals)
    return centred.withColumns(z_scores).select(
        "rid",
        "hour_start",
        *MIN_SPREADS,
        score.alias("score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
    )


def _scale_signal(signal: str) -> Column:
    return col(signal) if signal == "cpu_util" else signed_log(signal)


def _hourly_traffic(flows: DataFrame, mac_to_rid: DataFrame) -> DataFrame:
    pairs = pair_means(finite_flows(flows).filter(col("ts").isNotNull()), hour_start())
    outgoing = col("outgoing")
    bandwidth = col("bandwidth")
    peer_traffic = (
        join_skewed(explode_endpoints(pairs, "mac"), attached_macs(mac_to_rid), "mac")
        .repartition("rid", "peer")
        .groupBy("rid", "peer", "hour_start")
        .agg(
            F.sum(when(outgoing, bandwidth)).alias("sent"),
            F.sum(when(~outgoing, bandwidth)).alias("received"),
        )
        .withColumn(
            "hours_in_contact", count("*").over(Window.partitionBy("rid", "peer"))
        )
    )
    return peer_traffic.groupBy("rid", "hour_start").agg(
        F.sum("sent").alias("bandwidth_out"),
        F.sum("received").alias("bandwidth_in"),
        count("*").alias("peer_count"),
        count_if(col("hours_in_contact") == 1).alias("one_off_peers"),
    )
