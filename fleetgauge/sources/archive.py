"""The meter archive: Parquet files partitioned by meter, year, month, day and hour.

Jobs specify their input as a list of paths or a comma-separated string. Paths may contain
wildcards and the `METER_NAME_HERE` placeholder, so one list works for every meter a job reads:

    /archive/METER_NAME_HERE/2024/12/31/*/*.parquet,/archive/METER_NAME_HERE/2025/01/01/*
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from fleetgauge.functions.times import DAY, HOUR, TimeWindow, parse_utc
from fleetgauge.sources.footers import file_schemas
from fleetgauge.sources.schemas import SCHEMAS, check_schema
from fleetgauge.storage import Storage, literal

log = logging.getLogger(__name__)

METER_PLACEHOLDER = "METER_NAME_HERE"
FLOW_METER = "flow_bandwidth"

# Older collectors name the time column `timestamp`, and some store it as an ISO string.
_TIME_COLUMNS = ("ts", "timestamp")
_COMMA_OUTSIDE_BRACES = r",(?![^{]*\})"

Paths = str | Sequence[str]


def all_paths(root: str) -> str:
    """Return the path list covering an entire archive written to `root` by this library."""
    return f"{literal(root)}/meter={METER_PLACEHOLDER}"


def window_paths(root: str, window: TimeWindow) -> str:
    """Return the path list for the hourly partitions overlapping `window`, which may span days."""
    hours = window.slots(HOUR)
    paths = []
    for day in window.slots(DAY):
        hours_csv = ",".join(
            str(hour.hour) for hour in hours if hour.date() == day.date()
        )
        paths.append(
            f"{all_paths(root)}/year={day.year}/month={day.month}/day={day.day}/hour={{{hours_csv}}}"
        )
    return ",".join(paths)


def meter_paths(paths: Paths, meter: str) -> list[str]:
    """Split a path list and substitute the meter name for the placeholder.

    Special characters are escaped in directory names, so they are matched with wildcards.
    """
    if isinstance(paths, str):
        paths = re.split(_COMMA_OUTSIDE_BRACES, paths)
    meter_glob = re.sub(r"[^A-Za-z0-9_.-]+", "*", meter) or "*"
    return [
        path.strip().replace(METER_PLACEHOLDER, meter_glob)
        for path in paths
        if path.strip()
    ]


def read_meter(spark: SparkSession, paths: Paths, meter: str) -> DataFrame:
    """Read one meter's archived samples: resource_id, counter_name, counter_volume and ts."""
    schema = SCHEMAS["samples"]
    fields = [schema["resource_id"], schema["counter_name"], schema["counter_volume"]]
    samples_df = _read_files(spark, meter_paths(paths, meter), fields)
    return samples_df.filter(col("counter_name") == meter)


def read_all_meters(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all columns of the archived samples for every meter, excluding flow readings."""
    fields = [field for field in SCHEMAS["samples"] if field.name != "ts"]
    df = _read_files(spark, meter_paths(paths, "*"), fields, among_flows=True)
    return df.filter(col("counter_name").isNotNull()).select(SCHEMAS["samples"].names)


def read_flows(spark: SparkSession, paths: Paths, meter: str = FLOW_METER) -> DataFrame:
    """Read archived flow readings: src_mac, dst_mac, bandwidth and ts."""
    schema = SCHEMAS["flows"]
    fields = [schema["src_mac"], schema["dst_mac"], schema["bandwidth"]]
    return _read_files(spark, meter_paths(paths, meter), fields)


def _read_files(
    spark: SparkSession,
    patterns: list[str],
    fields: list[StructField],
    among_flows: bool = False,
) -> DataFrame:
    """Read `fields` and the event timestamp, after validating each file's schema.

    If no files match, log a warning and return an empty DataFrame.
    """
    locations = _distinct_locations(spark, patterns)
    columns = [*_TIME_COLUMNS, "src_mac", *(field.name for field in fields)]
    schemas = file_schemas(spark, locations, columns) if locations else {}
    time_fields = {}
    for file, schema in schemas.items():
        if among_flows and "src_mac" in schema.names:
            continue
        time_field = _time_field(schema)
        check_schema(
            schema,
            StructType([*fields, time_fields.setdefault(time_field.name, time_field)]),
            file,
        )
    if not time_fields:
        log.warning("No files match %s", ", ".join(patterns))
        return spark.createDataFrame(
            [], StructType([*fields, StructField("ts", TimestampType())])
        )

    time_fields = [time_fields[name] for name in _TIME_COLUMNS if name in time_fields]
    reader = spark.read.schema(StructType([*fields, *time_fields]))
    df = reader.parquet(*map(literal, locations), recursiveFileLookup=True)
    timestamps = (
        parse_utc(col(t.name)) if t.dataType == StringType() else t.name
        for t in time_fields
    )
    return df.select(
        *(field.name for field in fields), coalesce(*timestamps).alias("ts")
    )


def _time_field(schema: StructType) -> StructField:
    name = next((name for name in _TIME_COLUMNS if name in schema.names), "ts")
    is_string = name in schema.names and schema[name].dataType == StringType()
    return StructField(name, StringType() if is_string else TimestampType())


def _distinct_locations(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Expand glob patterns, dropping duplicate and nested paths so no file is read twice."""
    storage = Storage(spark)
    matched = {path for pattern in patterns for path in storage.glob(pattern)}

    def has_matched_ancestor(path: str) -> bool:
        return any(path[: slash.start()] in matched for slash in re.finditer("/", path))

    return [path for path in sorted(matched) if not has_matched_ancestor(path)]
