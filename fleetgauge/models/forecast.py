"""Forecast each VM's CPU utilisation one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, sqrt

from fleetgauge.functions.times import (
    HOUR,
    as_utc,
    hour_start,
    to_micros,
    micros_between,
)
from fleetgauge.models.fitted import FitResult
from fleetgauge.operators.meters import finite_cpu_samples
from fleetgauge.workspace import checkpoint

_LAGS = (1, 2, 3)
_FEATURES = (*(f"lag_{lag}" for lag in _LAGS), "closing_level", "usual_level")


def forecast_cpu(samples: DataFrame, train_until: datetime | str) -> FitResult:
    """Fit one linear model for all VMs on the hours before `train_until` and predict later hours.

    An hour is predicted only if the previous three have samples. The report compares the model's
    RMSE with that of a naive baseline that repeats the previous hour.
    """
    cutoff = as_utc(train_until)
    is_train = col("hour_start") <= cutoff - HOUR
    examples = checkpoint(_build_examples(samples), train_hours=count_if(is_train))

    model, prediction = None, col("lag_1")
    if examples.figures["train_hours"]:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        estimator = LinearRegression(
            labelCol="actual_cpu", solver="normal", regParam=1e-3
        )
        model = estimator.fit(assembler.transform(examples.rows.filter(is_train)))
        terms = (
            col(name) * weight for name, weight in zip(_FEATURES, model.coefficients)
        )
        prediction = sum(terms) + model.intercept

    predictions = examples.rows.filter(col("hour_start") >= cutoff).select(
        "resource_id",
        "hour_start",
        "actual_cpu",
        col("lag_1").alias("previous_cpu"),
        prediction.alias("predicted_cpu"),
    )
    test_metrics = predictions.agg(
        count("*").alias("test_hours"),
        *(
            sqrt(avg((col(column) - col("actual_cpu")) ** 2)).alias(name)
            for name, column in (
                ("model_rmse", "predicted_cpu"),
                ("previous_rmse", "previous_cpu"),
            )
        ),
    )
    return FitResult(
        predictions, model, {**examples.figures, **test_metrics.first().asDict()}
    )


def _build_examples(samples: DataFrame) -> DataFrame:
    """Build one row per resource and hour, with mean CPU and features from earlier hours only."""
    # Weight later samples exponentially more to estimate the CPU level at the end of the hour.
    recency_weight = exp(4 * micros_between(hour_start(), "ts") / to_micros(HOUR))
    hourly_cpu = (
        finite_cpu_samples(samples)
        .withColumn("lateness", recency_weight)
        .groupBy("resource_id", hour_start())
        .agg(
            avg("cpu_util").alias("actual_cpu"),
            (F.sum(col("cpu_util") * col("lateness")) / F.sum("lateness")).alias(
                "closing"
            ),
        )
    )
    vm_window = Window.partitionBy("resource_id").orderBy("hour_start")
    history_window = vm_window.rowsBetween(Window.unboundedPreceding, -1)
    lookback_micros = micros_between(
        F.lag("hour_start", len(_LAGS)).over(vm_window), "hour_start"
    )
    examples = hourly_cpu.select(
        "resource_id",
        "hour_start",
        "actual_cpu",
        *(
            F.lag("actual_cpu", lag).over(vm_window).alias(f"lag_{lag}")
            for lag in _LAGS
        ),
        F.lag("closing").over(vm_window).alias("closing_level"),
        avg("actual_cpu").over(history_window).alias("usual_level"),
        (lookback_micros == len(_LAGS) * to_micros(HOUR)).alias("unbroken"),
    )
    return examples.filter("unbroken").drop("unbroken")
