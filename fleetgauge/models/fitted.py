"""Shared result type and model persistence for training jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame

from fleetgauge.sinks.reports import write_report


@dataclass(frozen=True)
class FitResult:
    """Scored `rows`, the `model` (None if training data was insufficient) and a summary `report`."""

    rows: DataFrame
    model: Model | None
    report: dict[str, object]

    def reported_to(self, path: str) -> DataFrame:
        """Write the report as a JSON file and return the rows."""
        write_report(self.rows.sparkSession, path, self.report)
        return self.rows


def save_model(model: Model, path: str) -> Model:
    """Save a model to `path`, overwriting any existing one, and return the reloaded model.

    A freshly fitted model references its training summary, and through it the SparkSession, which
    would be serialized into every task that applies the model. The reloaded model has no summary.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)
