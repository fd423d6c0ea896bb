"""Tests for average CPU reporting from the archive: library API, SQL table and report file."""

from __future__ import annotations

import pytest

from fleetgauge.jobs import cpu_report
from fleetgauge.jobs.archiving import store_samples
from fleetgauge.sinks.reports import vm_file_path
from fleetgauge.sources.archive import all_paths
from tests.builders import MICROSECOND, at, sample
from tests.compare import assert_rows

START, END = at(-30), at(30)


@pytest.fixture(scope="module")
def paths(table, tmp_path_factory):
    rows = [
        sample("a", 99.0, START - MICROSECOND),
        sample("a", 1.0, START),
        sample("a", None, at()),
        sample("a", 3.0, END),
        sample("a", 99.0, END + MICROSECOND),
        sample("b", 50.0, at(), "memory_used"),
        sample(None, 7.0, at()),
    ]
    root = str(tmp_path_factory.mktemp("archive"))
    store_samples(table("samples", rows), root)
    return all_paths(root)


def test_average_uses_inclusive_bounds_and_treats_null_volume_as_zero(spark, paths):
    assert_rows(cpu_report.average_cpu(spark, paths, START, END), [("a", 4 / 3)])


def test_report_contains_only_the_average_and_overwrites_existing_file(
    spark, paths, tmp_path
):
    report = tmp_path / "cpuUtilization_a.txt"
    report.write_text("an earlier and much longer report")
    assert_rows(
        cpu_report.report_vm_cpu(spark, paths, "a", str(tmp_path), END), [("a", 4 / 3)]
    )
    assert report.read_text() == "1.3333333333333333"


def test_vm_without_samples_logs_message_and_writes_no_file(
    spark, paths, tmp_path, caplog
):
    assert cpu_report.report_vm_cpu(spark, paths, "b", str(tmp_path), END).isEmpty()
    assert "No such VM found" in caplog.text
    assert not list(tmp_path.iterdir())


def test_vmid_is_escaped_to_prevent_path_traversal():
    assert vm_file_path("/out", "{vmid}.txt", "../x") == "/out/..%2Fx.txt"


def test_window_table_is_queryable_and_preserves_nulls(spark, paths):
    table_name = cpu_report.register_window_table(spark, paths, "cpu_util", START, END)
    assert table_name == "VmTable_cpu_util_2024_12_31_23_30_00_to_2025_01_01_00_30_00"
    expected = [("a", 1.0), ("a", None), ("a", 3.0), (None, 7.0)]
    assert_rows(spark.sql(f"SELECT * FROM {table_name}"), expected)
