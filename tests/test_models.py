"""Tests for model quality on held-out data and for placement plan invariants."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetgauge.models.anomalies import anomaly_scores
from fleetgauge.models.forecast import forecast_cpu
from fleetgauge.models.payloads import classify_payloads
from fleetgauge.models.placement import plan_moves
from fleetgauge.models.usage_profiles import cluster_usage
from fleetgauge.plans.models import queries as plans
from fleetgauge.sources.tables import read_table
from tests.builders import at, flow, packet, sample
from tests.compare import assert_rows, collect_rows


def test_forecast_beats_previous_hour_baseline(spark, data_dir, tmp_path):
    forecast = plans.cpu_forecast(spark, data_dir, out_dir=str(tmp_path)).toPandas()
    rmse, baseline_rmse = (
        math.sqrt(((forecast[column] - forecast.actual_cpu) ** 2).mean())
        for column in ("predicted_cpu", "previous_cpu")
    )
    assert len(forecast) >= 1000
    assert rmse < baseline_rmse
    report = json.loads((tmp_path / "cpu_forecast.json").read_text())
    assert (report["model_rmse"], report["previous_rmse"]) == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_forecast_has_no_target_leakage(spark, odd_dir):
    samples = read_table(spark, odd_dir, "samples")
    hour = at(-180)
    volume = col("counter_volume")
    perturbed_volume = when(col("ts") < hour, volume).otherwise(-volume)
    perturbed_samples = samples.withColumn("counter_volume", perturbed_volume)
    original, perturbed = (
        forecast_cpu(df, plans.TRAIN_UNTIL).rows.where(col("hour_start") == hour)
        for df in (samples, perturbed_samples)
    )
    assert not original.isEmpty()
    assert_rows(perturbed.drop("actual_cpu"), collect_rows(original.drop("actual_cpu")))


@pytest.mark.parametrize("folder", ["data_dir", "large_data_dir"])
def test_usage_clusters_have_lower_inertia_than_quantile_bins(
    spark, request, tmp_path, folder
):
    feature_cols = ["cpu_avg", "cpu_stddev", "cpu_max"]
    vms = plans.vm_usage_clusters(
        spark, request.getfixturevalue(folder), str(tmp_path)
    ).toPandas()
    vms = vms.sort_values(["cpu_avg", "resource_id"])
    points = vms[feature_cols].to_numpy()

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    clusters = [points[vms.cluster_id == cluster_id] for cluster_id in range(5)]
    assert compute_inertia(clusters) <= 0.75 * compute_inertia(
        np.array_split(points, 5)
    )
    saved_centres = json.loads((tmp_path / "usage_centres.json").read_text())["centres"]
    centres = np.array(
        [[centre[column] for column in feature_cols] for centre in saved_centres]
    )
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances.argmin(axis=1) == vms.cluster_id).all()
    assert np.allclose(distances.min(axis=1), vms.centre_distance)


def test_clustering_with_few_distinct_points_uses_them_as_centres(table):
    rows = [sample(rid, cpu, at()) for rid, cpu in (("a", 1.0), ("b", 1.0), ("c", 9.0))]
    clustered = cluster_usage(table("samples", rows)).rows
    expected = [("a", 0, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)]
    assert_rows(
        clustered.select("resource_id", "cluster_id", "centre_distance"), expected
    )


def test_image_classifier_halves_majority_class_baseline_error(
    spark, large_data_dir, tmp_path
):
    vms = plans.vm_image_classifier(spark, large_data_dir, str(tmp_path)).toPandas()
    train = vms[vms.fold == "train"]
    test = vms[vms.fold == "test"]
    error_rate = (test.predicted_image != test.image).mean()
    assert len(test) >= 200
    assert error_rate <= (test.image != train.image.mode()[0]).mean() / 2
    assert vms.rid.is_unique
    assert vms.predicted_image.isin(train.image).all()
    report = json.loads((tmp_path / "image_classifier.json").read_text())
    assert report["test_accuracy"] == pytest.approx(1 - error_rate)


def test_malicious_payloads_score_higher_on_held_out_packets(
    spark, large_data_dir, tmp_path
):
    scored = plans.payload_classifier(spark, large_data_dir, str(tmp_path))
    texts = (
        read_table(spark, large_data_dir, "packets")
        .select("packet_id", "payload")
        .distinct()
    )
    packets = scored.join(texts, "packet_id").toPandas()
    test = packets[packets.fold == "test"]
    malicious, benign = (
        test.score[test.hostile == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(malicious[:, None] - benign).mean() + 1) / 2
    assert auc >= 0.85
    assert packets.packet_id.is_unique
    assert packets.score.between(0, 1).all()
    assert packets.groupby("payload").score.nunique().max() == 1
    report = json.loads((tmp_path / "payload_classifier.json").read_text())
    assert report["test_auc"] == pytest.approx(auc, abs=0.005)


def test_single_class_training_set_gives_constant_payload_scores(table, tmp_path):
    packets = table("packets", [packet(i, payload=f"text {i}") for i in (1, 2, 5)])
    fitted = classify_payloads(
        packets, table("packet_labels", [(1, 0), (5, 1)]), str(tmp_path)
    )
    expected = [
        (1, 0, "train", 1 / 3),
        (2, None, "unlabelled", 1 / 3),
        (5, 1, "test", 1 / 3),
    ]
    assert_rows(fitted.rows, expected)


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (plans.cpu_forecast, "predicted_cpu"),
        (plans.vm_usage_clusters, "centre_distance"),
        (plans.vm_image_classifier, "predicted_image"),
        (plans.payload_classifier, "score"),
        (plans.traffic_anomaly_scores, "score"),
    ],
)
def test_model_outputs_are_valid_on_edge_case_rows(spark, odd_dir, plan, column):
    outputs = [row[column] for row in plan(spark, odd_dir).collect()]
    assert outputs
    assert all(isinstance(value, str) or math.isfinite(value) for value in outputs)


def test_injected_anomalies_score_highest_and_report_main_signal(table):
    rng, samples, flows = random.Random(2), [], []
    for hour in range(24):
        for rid, baseline_cpu in (("quiet", 10), ("busy", 90), ("leaky", 50)):
            cpu = (
                90 if (rid, hour) == ("quiet", 5) else baseline_cpu + rng.uniform(-3, 3)
            )
            bandwidth_out = 1e6 if (rid, hour) == ("leaky", 9) else rng.uniform(80, 120)
            samples.append(sample(rid, cpu, at(60 * hour)))
            flows.append(flow(rid, "gateway", bandwidth_out, at(60 * hour)))
    flows += [flow("busy", f"stranger {i}", 0.1, at(60 * 20)) for i in range(40)]
    mac_to_rid = table("mac_to_rid", [(rid, rid) for rid in ("quiet", "busy", "leaky")])
    scores = anomaly_scores(
        table("samples", samples), table("flows", flows), mac_to_rid
    )
    assert_rows(
        scores.where(col("score") > 3).select("rid", "hour_start", "main_signal"),
        [
            ("quiet", at(60 * 5), "cpu_util"),
            ("leaky", at(60 * 9), "bandwidth_out"),
            ("busy", at(60 * 20), "one_off_peers"),
        ],
    )


def test_moves_match_reported_savings_respect_capacity_and_reach_local_optimum(table):
    rng = random.Random(6)
    rids = [f"vm{i}" for i in range(90)]
    placement = {rid: (f"region{i % 3}", f"host{i % 9}") for i, rid in enumerate(rids)}
    cpu = {rid: rng.uniform(5, 95) for rid in rids}
    traffic = {tuple(rng.sample(rids, 2)): rng.uniform(1, 500) for _ in range(150)}
    vm_info = [
        {"rid": rid, "region_name": region, "hostname": host, "vcpus": 1}
        for rid, (region, host) in placement.items()
    ]
    moves = plan_moves(
        table(
            "samples", [sample(rid, cpu_util, at()) for rid, cpu_util in cpu.items()]
        ),
        table("flows", [flow(*pair, bandwidth) for pair, bandwidth in traffic.items()]),
        table("mac_to_rid", zip(rids, rids)),
        table("vm_info", vm_info),
    ).collect()

    def sum_cross_region():
        return sum(
            load
            for (a, b), load in traffic.items()
            if placement[a][0] != placement[b][0]
        )

    hosts = set(placement.values())
    cap = 1.25 * sum(cpu.values()) / 9
    baseline = sum_cross_region()
    for move in sorted(moves):
        traffic_before = sum_cross_region()
        assert placement[move.rid] == (move.from_region, move.from_host)
        placement[move.rid] = target = (move.to_region, move.to_host)
        assert target in hosts
        assert traffic_before - sum_cross_region() == pytest.approx(
            move.saved_bandwidth
        )
        assert sum(cpu[rid] for rid in rids if placement[rid] == target) <= cap
    assert max(Counter(move.rid for move in moves).values()) == 1
    assert sum_cross_region() < 0.7 * baseline

    host_loads = {
        host: sum(cpu[rid] for rid in rids if placement[rid] == host) for host in hosts
    }
    for rid in set(rids) - {move.rid for move in moves}:
        current_host = placement[rid]
        current_traffic = sum_cross_region()
        for host in hosts - {current_host}:
            placement[rid] = host
            assert (
                sum_cross_region() >= current_traffic
                or host_loads[host] + cpu[rid] > cap
            )
        placement[rid] = current_host


def test_placement_iterations_avoid_broadcast_joins(spark, run_plan, loop_plans):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    moves = run_plan(
        "vm_placement_plan",
        samples=[sample(rid, 0.0, at()) for rid in "ab"],
        flows=[flow("a", "b", 5.0), flow("a", "unlisted", 9.0)],
        mac_to_rid=[(rid, rid) for rid in ("a", "b", "unlisted")],
        vm_info=[
            {"rid": rid, "region_name": rid, "hostname": rid, "vcpus": 1}
            for rid in "ab"
        ],
    )
    assert_rows(moves.select("rid", "to_region", "saved_bandwidth"), [("a", "b", 5.0)])
    assert loop_plans
    assert not any("Broadcast" in plan for plan in loop_plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
