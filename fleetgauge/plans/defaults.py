"""Default parameters shared by the plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetgauge.workspace import new_run_folder

AS_OF = "2025-01-01 00:30:00"

# A typical VM with a few neighbours, and a high-degree hub connected to much of the cloud.
WEB_SERVER = "b94f62d7-18ce-4a35-8e71-f109207d679a"
SHARED_PROXY = "7c1e0b52-3a94-4d6f-9b08-52d1a6c3e84f"


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_run_folder(spark)
