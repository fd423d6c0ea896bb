"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
from pyspark.sql.functions import col, lit, when

from fleetgauge.graph.topology import Topology
from fleetgauge.operators.usage import region_cpu_quantiles
from fleetgauge.plans.graph.queries import approx_vm_reach
from fleetgauge.plans.meters.queries import approx_cpu_quantiles
from fleetgauge.plans.security.queries import approx_distinct_sources
from fleetgauge.security.probes import heavy_talkers
from fleetgauge.sources.tables import read_tables
from tests.builders import at, sample
from tests.compare import assert_rows, collect_rows, run_sql

UTC_HOUR = "date_trunc('hour', make_timestamp(epoch_us(ts)))"


def fraction_within_tolerance(
    estimates: dict, exact: dict, rel_tol: float, abs_tol: int
) -> float:
    assert estimates.keys() == exact.keys()
    is_close = [
        abs(estimates[key] - n) <= max(rel_tol * n, abs_tol) for key, n in exact.items()
    ]
    return sum(is_close) / len(is_close)


def test_approx_distinct_sources_within_tolerance(spark, large_data_dir):
    query = f"""
        SELECT dst_ip, hour, count(DISTINCT src_ip)
        FROM (SELECT *, {UTC_HOUR} AS hour FROM packets)
        WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND ts IS NOT NULL
        GROUP BY dst_ip, ROLLUP (hour)"""
    exact = {row[:2]: row[2] for row in collect_rows(run_sql(query, large_data_dir))}
    rows = collect_rows(approx_distinct_sources(spark, large_data_dir))
    estimates = {(address, hour): count for _, address, hour, count in rows}
    assert fraction_within_tolerance(estimates, exact, 0.05, 2) >= 0.99
    assert fraction_within_tolerance(estimates, exact, 0.2, 4) == 1


def test_approx_cpu_quantiles_within_rank_tolerance(spark, large_data_dir):
    query = f"""
        SELECT region_name, {UTC_HOUR}, list_sort(list(coalesce(counter_volume, 0)))
        FROM samples JOIN (SELECT DISTINCT * FROM vm_info) ON rid = resource_id
        WHERE counter_name = 'cpu_util' AND ts IS NOT NULL AND region_name IS NOT NULL
        GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(query, large_data_dir))}
    for region, hour, count, *estimates in collect_rows(
        approx_cpu_quantiles(spark, large_data_dir)
    ):
        volumes = groups.pop((region, hour))
        assert count == len(volumes)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in volumes
            assert bisect_left(volumes, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(volumes, estimate) >= (quantile - 0.005) * count - 1
    assert not groups


def test_cpu_quantiles_treat_nan_as_largest_value(table):
    samples = [sample("a", volume, at()) for volume in [math.nan, 1.0, 1.0, 1.0] * 50]
    vm_info = table("vm_info", [{"rid": "a", "region_name": "east"}])
    quantiles = region_cpu_quantiles(table("samples", samples), vm_info)
    assert_rows(quantiles, [("east", at(), 200, 1.0, math.nan, math.nan)])


def test_detects_heavy_talkers_when_cardinality_exceeds_sketch_capacity(spark):
    total, bucket = 400_000, col("id") % 1000
    source = (
        when(bucket < 333, "flood")
        .when(bucket < 338, "just heavy")
        .when(bucket < 341, "light")
        .otherwise(col("id").cast("string"))
    )
    packets = spark.range(total).select(source.alias("src_ip"), lit(at()).alias("ts"))
    talkers = {row.src_ip: row for row in heavy_talkers(packets).collect()}
    assert talkers.keys() == {"flood", "just heavy"}
    for name, share in (("flood", 0.333), ("just heavy", 0.005)):
        assert talkers[name].hour_total == total
        assert abs(talkers[name].packet_count - share * total) <= 0.001 * total


def test_approx_vm_reach_within_tolerance(spark, large_data_dir):
    tables = read_tables(spark, large_data_dir, "flows", "mac_to_rid", "rid_to_id")
    rows = collect_rows(approx_vm_reach(spark, large_data_dir))
    vertex_index = {row[0]: index for index, row in enumerate(rows)}
    adjacency = np.eye(len(rows), dtype=np.float32)
    for vertex, peer in collect_rows(Topology.from_flows(*tables).adjacency()):
        adjacency[vertex_index[vertex], vertex_index[peer]] = 1

    for hops in (1, 2, 3):
        exact = dict(
            zip(vertex_index, (np.linalg.matrix_power(adjacency, hops) > 0).sum(axis=1))
        )
        estimates = {row[0]: row[hops] for row in rows}
        assert hops > 1 or estimates == exact
        assert fraction_within_tolerance(estimates, exact, 0.1, 2) >= 0.95
        assert fraction_within_tolerance(estimates, exact, 0.3, 4) == 1
    assert all(row[1] <= row[2] <= row[3] for row in rows)
