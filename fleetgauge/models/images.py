"""Predict a VM's boot image from its resource usage and network traffic."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    substring,
    when,
)

from fleetgauge.functions.numbers import is_finite, null_to_zero, signed_log
from fleetgauge.models.fitted import FitResult, save_model
from fleetgauge.operators.inventory import attached_macs, vm_attributes
from fleetgauge.operators.links import finite_flows, explode_endpoints, pair_means
from fleetgauge.operators.meters import CUMULATIVE_METERS, GAUGE_METERS
from fleetgauge.workspace import checkpoint

# Rids are UUIDs, so splitting on the first hex digit holds out a stable, random 3/16 of the VMs.
TEST_RID_DIGITS = ("0", "1", "2")

# Sentinel for missing features; measured values are rarely negative.
_MISSING_VALUE = -1.0


def classify_images(
    vm_info: DataFrame,
    samples: DataFrame,
    flows: DataFrame,
    mac_to_rid: DataFrame,
    model_path: str,
    seed: int = 1,
) -> FitResult:
    """Predict the image of each VM in `vm_info` with a random forest on meter and traffic features.

    VMs with a known image are split into 'train' and 'test' folds; the rest are marked
    'unlabelled'. The model is saved to `model_path`, and the report includes its test accuracy.
    """
    fold = (
        when(col("image").isNull(), "unlabelled")
        .when(substring("rid", 1, 1).isin(*TEST_RID_DIGITS), "test")
        .otherwise("train")
    )
    inventory = vm_attributes(vm_info, "image").withColumn("fold", fold)
    raw_features = inventory.join(_meter_features(samples), "rid", "left").join(
        _traffic_features(flows, mac_to_rid), "rid", "left"
    )
    features = {
        name: when(is_finite(name), signed_log(name)).otherwise(_MISSING_VALUE)
        for name in raw_features.columns
        if name not in inventory.columns
    }
    is_train = col("fold") == "train"
    vms = checkpoint(raw_features.withColumns(features), train_vms=count_if(is_train))

    if vms.figures["train_vms"]:
        train = vms.rows.filter(is_train)
        indexer = StringIndexer(inputCol="image", outputCol="label").fit(train)
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_image",
                labels=indexer.labels,
            ),
        ]
        model = save_model(
            Pipeline(stages=stages).fit(indexer.transform(train)), model_path
        )
        scored = model.transform(vms.rows)
    else:
        model = None
        scored = vms.rows.withColumn("predicted_image", lit(None).cast("string"))

    predictions = scored.select(*inventory.columns, "predicted_image")
    is_correct = (col("predicted_image") == col("image")).cast("int")
    test_metrics = predictions.filter(col("fold") == "test").agg(
        count("*").alias("test_vms"), avg(is_correct).alias("test_accuracy")
    )
    return FitResult(
        predictions, model, {**vms.figures, **test_metrics.first().asDict()}
    )


def _meter_features(samples: DataFrame) -> DataFrame:
    features = {}
    for meter in (*GAUGE_METERS, *CUMULATIVE_METERS):
        volume = when(col("counter_name") == meter, col("counter_volume"))
        features[f"{meter}_mean"] = avg(volume)
        features[f"{meter}_spread"] = stddev_pop(volume)
        features[f"{meter}_peak"] = F.max(volume)
    return (
        samples.filter(is_finite("counter_volume"))
        .groupBy(col("resource_id").alias("rid"))
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )


def _traffic_features(flows: DataFrame, mac_to_rid: DataFrame) -> DataFrame:
    totals = {}
    for direction, condition in (("out", col("outgoing")), ("in", ~col("outgoing"))):
        totals[f"peers_{direction}"] = count_if(condition)
        totals[f"readings_{direction}"] = null_to_zero(
            F.sum(when(condition, col("reading_count")))
        )
        totals[f"bandwidth_{direction}"] = null_to_zero(
            F.sum(when(condition, col("bandwidth")))
        )
    return (
        explode_endpoints(pair_means(finite_flows(flows)), "mac")
        .groupBy("mac")
        .agg(*(total.alias(name) for name, total in totals.items()))
        .join(attached_macs(mac_to_rid), "mac")
        .groupBy("rid")
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
