"""Tests for schema validation, archive path resolution and archive reads."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.functions.times import TimeWindow
from fleetgauge.jobs.archiving import store_samples
from fleetgauge.jobs.cpu_report import average_cpu
from fleetgauge.sources import archive, footers
from fleetgauge.sources.schemas import SchemaError
from fleetgauge.sources.tables import read_feed, read_inventory, read_table
from tests.builders import arrow_table, at, sample, write_tables
from tests.compare import assert_rows


def write_hour_partition(root, hour_path: str, volume=1.0, **time_column) -> None:
    """Write one reading in the collector's directory layout (no Hive-style partition names)."""
    partition_dir = root / "cpu_util" / hour_path
    partition_dir.mkdir(parents=True)
    row = {
        "resource_id": "a",
        "counter_name": "cpu_util",
        "counter_volume": volume,
        **time_column,
    }
    pq.write_table(pa.Table.from_pylist([row]), partition_dir / "readings.parquet")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1]}, "column rid is missing"),
        ({"id": ["1"], "rid": ["a"]}, "string, not bigint"),
    ],
)
def test_lookup_table_schema_mismatch_raises(spark, tmp_path, columns, complaint):
    write_tables(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "rid_to_id.parquet")
    with pytest.raises(SchemaError, match=complaint):
        read_inventory(spark, str(tmp_path))


@pytest.mark.parametrize("arrow_schemes", [footers.ARROW_SCHEMES, ()])
@pytest.mark.parametrize("incomplete", ["a", "z"])
def test_schema_error_identifies_file_with_missing_column(
    spark, tmp_path, monkeypatch, incomplete, arrow_schemes
):
    monkeypatch.setattr(footers, "ARROW_SCHEMES", arrow_schemes)
    path = tmp_path / "samples.parquet"
    samples = arrow_table("samples", [sample("a", 80.0, at())])
    path.mkdir()
    pq.write_table(samples, path / "m.parquet")
    pq.write_table(
        samples.drop_columns("counter_volume"), path / f"{incomplete}.parquet"
    )
    for read in (
        lambda: read_table(spark, str(tmp_path), "samples"),
        lambda: read_feed(spark, str(tmp_path), "samples"),
        lambda: archive.read_meter(spark, str(path), "cpu_util"),
        lambda: archive.read_all_meters(spark, f"{path}/*.parquet"),
    ):
        with pytest.raises(
            SchemaError, match=f"/{incomplete}.parquet: column counter_volume is"
        ):
            read()


def test_streaming_source_schema_is_validated_once_files_exist(spark, tmp_path):
    (tmp_path / "flows.parquet").mkdir()
    assert read_feed(spark, str(tmp_path), "flows").isStreaming
    pq.write_table(
        pa.table({"src_mac": ["a"]}), tmp_path / "flows.parquet/first.parquet"
    )
    with pytest.raises(SchemaError, match="column dst_mac is missing"):
        read_feed(spark, str(tmp_path), "flows")


def test_narrower_numeric_types_and_extra_columns_are_accepted(spark, tmp_path):
    lookup_table = pa.table(
        {"note": ["x"], "rid": ["a"], "id": pa.array([1], pa.int32())}
    )
    pq.write_table(lookup_table, tmp_path / "rid_to_id.parquet")
    assert_rows(read_table(spark, str(tmp_path), "rid_to_id"), [(1, "a")])


def test_path_list_splits_only_on_commas_outside_braces():
    paths = "/a/METER_NAME_HERE/{1,2}/*, /b/METER_NAME_HERE,"
    assert archive.meter_paths(paths, "cpu_util") == [
        "/a/cpu_util/{1,2}/*",
        "/b/cpu_util",
    ]


def test_overlapping_and_unmatched_paths_read_each_file_once(spark, tmp_path):
    write_hour_partition(tmp_path, "2024/12/31/23", ts=at(-1))
    write_hour_partition(tmp_path, "2025/01/01/00", ts=at(1))
    patterns = ("2024/12/31/*/*.parquet", "2025/01/01/*/*.parquet", "2025", "2030/*")
    paths = ",".join(f"{tmp_path}/METER_NAME_HERE/{pattern}" for pattern in patterns)
    assert_rows(
        archive.read_meter(spark, paths, "cpu_util").select("ts"), [(at(-1),), (at(1),)]
    )
    assert archive.read_meter(spark, paths, "memory_used").isEmpty()


@pytest.mark.parametrize("stored", ["2025-01-01T00:30:00", at(30).replace(tzinfo=None)])
def test_legacy_timestamp_column_is_renamed_and_cast(spark, tmp_path, stored):
    write_hour_partition(tmp_path, "2025/01/01/00", timestamp=stored)
    samples = archive.read_meter(spark, f"{tmp_path}/METER_NAME_HERE", "cpu_util")
    assert_rows(samples.select("ts"), [(at(30),)])


def test_legacy_and_current_timestamp_columns_are_read_together(spark, tmp_path):
    write_hour_partition(tmp_path, "2025/01/01/00", 80.0, ts=at())
    write_hour_partition(
        tmp_path, "2024/12/31/23", 20.0, timestamp="2024-12-31T23:45:00"
    )
    assert_rows(
        average_cpu(spark, f"{tmp_path}/METER_NAME_HERE", at(-30), at(30)),
        [("a", 50.0)],
    )


def test_unmatched_paths_log_warning(spark, tmp_path, caplog):
    assert archive.read_meter(
        spark, f"{tmp_path}/METER_NAME_HERE/*", "cpu_util"
    ).isEmpty()
    assert f"No files match {tmp_path}/cpu_util/*" in caplog.text


def test_type_mismatch_in_one_archive_file_raises(spark, tmp_path):
    write_hour_partition(tmp_path, "2025/01/01/00", ts=at())
    write_hour_partition(tmp_path, "2025/01/01/01", volume="1.0", ts=at(60))
    with pytest.raises(SchemaError):
        archive.read_meter(spark, f"{tmp_path}/METER_NAME_HERE", "cpu_util")


@pytest.mark.parametrize("meter", ["cpu_util", "disk/read rate=*"])
def test_window_paths_prune_hour_partitions_outside_window(
    spark, table, tmp_path, meter
):
    rows = [sample("a", 1.0, at(minute), meter) for minute in (-61, -60, 59, 60)]
    root = str(tmp_path / "archive [1]")
    store_samples(table("samples", rows), root)
    df = archive.read_meter(
        spark, archive.window_paths(root, TimeWindow(at(-30), at(30))), meter
    )
    assert_rows(df.select("ts"), [(at(-60),), (at(59),)])
