"""Forecasting, clustering, classification, anomaly scoring and VM placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models.anomalies import anomaly_scores
from fleetgauge.models.forecast import forecast_cpu
from fleetgauge.models.images import classify_images
from fleetgauge.models.payloads import classify_payloads
from fleetgauge.models.placement import plan_moves
from fleetgauge.models.usage_profiles import cluster_usage
from fleetgauge.plans.defaults import output_folder
from fleetgauge.sources.tables import read_table, read_tables

TRAIN_UNTIL = "2024-12-31 18:00:00"


def cpu_forecast(
    spark: SparkSession,
    data_dir: str,
    train_until: str = TRAIN_UNTIL,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each VM's CPU for the next hour and write a forecast error report."""
    result = forecast_cpu(read_table(spark, data_dir, "samples"), train_until)
    return result.reported_to(f"{output_folder(spark, out_dir)}/cpu_forecast.json")


def vm_usage_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster VMs into five usage profiles and write the centroids."""
    result = cluster_usage(read_table(spark, data_dir, "samples"))
    return result.reported_to(f"{output_folder(spark, out_dir)}/usage_centres.json")


def vm_image_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each VM's image from its meters and traffic, and write an accuracy report."""
    tables = read_tables(spark, data_dir, "vm_info", "samples", "flows", "mac_to_rid")
    out_dir = output_folder(spark, out_dir)
    result = classify_images(*tables, f"{out_dir}/image_model")
    return result.reported_to(f"{out_dir}/image_classifier.json")


def payload_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely each payload is to be malicious, and write a ROC AUC report."""
    packets, labels = read_tables(spark, data_dir, "packets", "packet_labels")
    out_dir = output_folder(spark, out_dir)
    result = classify_payloads(packets, labels, f"{out_dir}/payload_model")
    return result.reported_to(f"{out_dir}/payload_classifier.json")


def traffic_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores for each VM from its peers, bandwidth and CPU."""
    return anomaly_scores(
        *read_tables(spark, data_dir, "samples", "flows", "mac_to_rid")
    )


def vm_placement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan VM migrations that reduce cross-region traffic without overloading any host."""
    return plan_moves(
        *read_tables(spark, data_dir, "samples", "flows", "mac_to_rid", "vm_info")
    )
