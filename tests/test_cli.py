"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import json

import pytest

from fleetgauge import cli
from fleetgauge.jobs.archiving import store_flows, store_samples
from fleetgauge.plans.catalog import all_plans
from fleetgauge.sources.archive import all_paths
from tests.builders import at, flow, sample, write_tables
from tests.compare import assert_rows

AS_OF = "2025-01-01 00:30:00"
SAMPLES = [sample("a", 12.5, at(-10))]
FLOWS = [flow("m", "m", 3.0)]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args, **kwargs: spark)


@pytest.fixture
def tables(tmp_path):
    lookups = {"vm_info": [("a",)], "rid_to_id": [(1, "a")], "mac_to_rid": [("m", "a")]}
    return write_tables(tmp_path, samples=SAMPLES, flows=FLOWS, **lookups)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["connection-graph", "paths"],
        ["cpu-report", "paths", "a", "yesterday"],
        ["run", "vm_edges", "tables", "--set", "colour", "red"],
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_1(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 1
    assert "usage:" in capsys.readouterr().err


def test_per_vm_jobs_read_archive_and_write_output_files(table, tables, tmp_path):
    store_samples(table("samples", SAMPLES), f"{tmp_path}/archive")
    store_flows(table("flows", FLOWS), f"{tmp_path}/archive")
    arguments = [
        all_paths(f"{tmp_path}/archive"),
        "a",
        AS_OF,
        "--out-dir",
        str(tmp_path),
    ]
    assert cli.main(["cpu-report", *arguments]) == 0
    assert cli.main(["connection-graph", *arguments, "--inventory", tables]) == 0
    assert (tmp_path / "cpuUtilization_a.txt").read_text() == "12.5"
    document = json.loads((tmp_path / "connection_a.json").read_text())
    assert document["links"] == [{"source": 1, "target": 1, "bandwidth": 3.0}]


def test_list_describes_every_plan(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_plans()
    )


def test_run_accepts_parameters_and_saves_result(spark, tables, tmp_path):
    output_path = f"{tmp_path}/result"
    settings = ["--set", "vmid", "a", "--set", "as_of", AS_OF]
    cli.main(["run", "cpu_avg_for_vm", tables, *settings, "--save-to", output_path])
    assert_rows(spark.read.parquet(output_path), [("a", 12.5)])


def test_live_processes_available_data(spark, tables, tmp_path):
    cli.main(["live", "sample_ingest", tables, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out/archive").count() == 1
