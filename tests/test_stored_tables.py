"""Tests that archive and incremental table writes are idempotent and lose no data on failure."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    raise_error,
    timestamp_seconds,
    unix_seconds,
)

from fleetgauge.jobs import archiving, upserts
from fleetgauge.operators import repeats
from fleetgauge.sinks import merge_table
from fleetgauge.sinks.append_log import AppendLog
from fleetgauge.sinks.merge_table import MergeTable
from fleetgauge.sources.archive import all_paths, read_flows
from fleetgauge.storage import Storage
from tests.builders import at, flow, sample
from tests.compare import assert_rows

NEXT_DAY = at(24 * 60)
MAC = "02:00:00:00:00:01"


def stop(*arguments):
    raise InterruptedError


def test_archiving_is_idempotent_after_failure(spark, table, tmp_path):
    rows = [sample("a", 1.0, at(-1))] * 2 + [
        sample("b", None, at()),
        sample("a", 1.0, None),
    ]
    samples = table("samples", rows)
    archiving.archive_samples(samples, str(tmp_path))
    failing_volume = coalesce("counter_volume", raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        failing_samples = samples.repartition(4).withColumn(
            "counter_volume", failing_volume
        )
        archiving.archive_samples(failing_samples, str(tmp_path))

    stats = archiving.archive_samples(samples, str(tmp_path))
    assert_rows(
        stats, [("cpu_util", at(-60), 2, 1, 2.0), ("cpu_util", at(), 1, 1, 0.0)]
    )
    assert (
        tmp_path / "archive/meter=cpu_util/year=2024/month=12/day=31/hour=23"
    ).is_dir()
    assert spark.read.parquet(f"{tmp_path}/sample_quarantine").count() == 1


def test_compaction_keeps_earliest_duplicate_and_is_idempotent(spark, table, tmp_path):
    original = sample(None, None, at())
    rows = [
        original,
        original,
        {**original, "recorded_at": NEXT_DAY},
        sample(None, 2.0, at()),
    ]
    archiving.store_samples(table("samples", rows), f"{tmp_path}/hourly")
    archiving.store_flows(table("flows", [flow(MAC, MAC)]), f"{tmp_path}/hourly")
    partition_key = ("cpu_util", date(2025, 1, 1))
    first_stats = archiving.compact_samples(
        spark, all_paths(f"{tmp_path}/hourly"), str(tmp_path)
    )
    assert_rows(first_stats, [(*partition_key, 4, 2, 2.0, at())])
    daily_paths = all_paths(f"{tmp_path}/daily_archive")
    second_stats = archiving.compact_samples(spark, daily_paths, f"{tmp_path}/again")
    assert_rows(second_stats, [(*partition_key, 2, 2, 2.0, at())])


def test_invalid_flows_are_quarantined_with_first_validation_error(
    spark, table, tmp_path
):
    rows = [
        flow(MAC, MAC, None),
        flow(None, "x", ts=None),
        flow(None, "x"),
        flow(MAC, f"{MAC} "),
    ]
    for _ in range(2):
        stats = archiving.load_flows(table("flows", rows), str(tmp_path))
    error_counts = [("no_time", 1), ("no_mac", 1), ("bad_mac", 1)]
    assert_rows(stats.select("status", "row_count"), [("ok", 1), *error_counts])
    quarantine = spark.read.parquet(f"{tmp_path}/flows/area=quarantine")
    assert_rows(quarantine.groupBy("status").count(), error_counts)
    assert_rows(
        read_flows(spark, f"{tmp_path}/flows/area=archive"), [(MAC, MAC, None, at())]
    )


def test_named_batch_appends_late_rows_to_partition_once(table, tmp_path):
    for batch_name, value in (("monday", 1.0), ("tuesday", 2.0), ("tuesday", 2.0)):
        samples = table("samples", [sample("a", value, at())])
        flows = table("flows", [flow(MAC, MAC, value)])
        hourly_stats = archiving.archive_samples(samples, str(tmp_path), batch_name)
        daily_stats = archiving.load_flows(flows, str(tmp_path), batch_name)
    assert_rows(hourly_stats, [("cpu_util", at(), 2, 1, 3.0)])
    assert_rows(daily_stats, [(at(), "ok", 2, 3.0)])


@pytest.mark.parametrize("name", [None, "mon+day 50%/é"])
@pytest.mark.parametrize(
    ("load", "log", "row"),
    [
        (archiving.archive_samples, "samples", lambda value: sample("a", value, at())),
        (archiving.load_flows, "flows", lambda value: flow(MAC, MAC, value)),
    ],
)
def test_load_rejects_overwrite_that_would_lose_rows(
    table, tmp_path, name, load, log, row
):
    def load_and_count(rows, batch_name) -> int:
        return load(table(log, rows), str(tmp_path), batch_name).first().row_count

    assert load_and_count([row(1.0)] * 100, name) == 100
    with pytest.raises(FileExistsError, match="100 rows"):
        load_and_count([row(2.0)], name)
    assert load_and_count([row(1.0)] * 100 + [row(2.0)], name) == 101
    assert load_and_count([row(3.0)], "late") == 102


def test_partial_day_compaction_preserves_existing_rows(spark, table, tmp_path):
    rows = [sample("a", 1.0, at(60 * hour)) for hour in range(10)]
    archiving.store_samples(table("samples", rows), f"{tmp_path}/hourly")
    hourly_paths = all_paths(f"{tmp_path}/hourly")
    for paths, input_count in ((hourly_paths, 10), (f"{hourly_paths}/*/*/*/hour=3", 1)):
        stats = archiving.compact_samples(spark, paths, str(tmp_path))
        assert_rows(stats.select("rows_before", "rows_after"), [(input_count, 10)])


def test_compaction_counts_hourly_rows_in_one_pass(spark, table, tmp_path, monkeypatch):
    rows = [
        sample(None, None, at()),
        sample("a", 1.0, at()),
        sample("a", 2.0, NEXT_DAY),
    ] * 2
    archiving.store_samples(
        table("samples", [*rows, sample("a", 1.0, None)]), f"{tmp_path}/hourly"
    )
    rows_read = spark.sparkContext.accumulator(0)
    read_all_meters = archiving.read_all_meters

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_counter(*arguments):
        hourly_df = read_all_meters(*arguments)
        return hourly_df.mapInArrow(count_rows, hourly_df.schema)

    monkeypatch.setattr(archiving, "read_all_meters", read_with_row_counter)
    expected = [(at().date(), 4, 2, 1.0), (NEXT_DAY.date(), 2, 1, 2.0)]
    for run_count in (1, 2):
        stats = archiving.compact_samples(
            spark, all_paths(f"{tmp_path}/hourly"), str(tmp_path)
        )
        assert_rows(stats.drop("counter_name", "last_recorded_at"), expected)
        # One scan to count and one to merge. Data that fits in a single task needs no
        # extra scan to compute range partition boundaries.
        assert rows_read.value == run_count * 2 * len(rows)


def test_interrupted_overwrite_preserves_previous_file(spark, tmp_path):
    storage = Storage(spark)
    path = f"{tmp_path}/report.txt"
    for text in ("first", "second"):
        storage.write_text(path, text)
    with pytest.raises(InterruptedError), storage.publish(path) as stream:
        stream.write(b"thi")
        stop()
    assert storage.read_text(path) == "second"


def test_hourly_cpu_upsert_resumes_from_uncommitted_batch(
    spark, table, tmp_path, monkeypatch
):
    initial_rows = [sample("a", 10.0, at(1)), sample("a", 5.0, at(61))]
    late_rows = [sample("a", None, at(2), recorded_at=NEXT_DAY)]
    upserts.update_hourly_cpu(table("samples", initial_rows), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "rename", stop)
        upserts.update_hourly_cpu(
            table("samples", initial_rows + late_rows), str(tmp_path)
        )
    committed = upserts.hourly_cpu_table(spark, str(tmp_path)).table.read()
    assert_rows(committed.select("sample_count"), [(1,), (1,)])

    for _ in range(2):
        stats = upserts.update_hourly_cpu(
            table("samples", initial_rows + late_rows), str(tmp_path)
        )
        assert_rows(
            stats, [("a", at(), 2, 5.0, 0.0, 10.0), ("a", at(60), 1, 5.0, 5.0, 5.0)]
        )


def test_late_flow_does_not_overwrite_newer_flow(table, tmp_path):
    rows = [flow("a", "b", 1.0, at(5)), flow("a", "b", 2.0, at(5))]
    rows.append(flow("a", "b", 9.0, at(), recorded_at=NEXT_DAY))
    history = upserts.update_link_history(table("flows", rows), str(tmp_path))
    assert_rows(history, [("a", "b", at(), at(5), 3, 2.0)])


def test_incomplete_day_is_deferred_to_next_run(table, tmp_path):
    partial = [flow("a", "b", ts=at(-1)), flow("a", "b", ts=at(1))]
    history = upserts.update_link_history(
        table("flows", partial), str(tmp_path), as_of=at(2)
    )
    assert_rows(history.select("reading_count"), [(1,)])
    full_day = table("flows", [*partial, flow("a", "b", ts=at(3))])
    history = upserts.update_link_history(full_day, str(tmp_path), as_of=NEXT_DAY)
    assert_rows(history.select("reading_count"), [(3,)])


def test_current_day_is_not_committed_and_committed_days_are_immutable(table, tmp_path):
    rows = [
        flow("a", "b"),
        flow("a", "b", ts=datetime.now(UTC) + timedelta(minutes=10)),
    ]
    history = upserts.update_link_history(table("flows", rows), str(tmp_path))
    assert_rows(history.select("reading_count"), [(1,)])
    with pytest.raises(
        upserts.DeliveryChangedError, match="2025-01-01 had 1 rows and now has 2"
    ):
        upserts.update_link_history(
            table("flows", [*rows, flow("a", "b")]), str(tmp_path)
        )


def test_small_merges_write_few_rows_and_supersede_old_layers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_LAYERS", 3)
    target = MergeTable(
        spark, str(tmp_path), "id long", add_up=lambda df: df.distinct()
    )
    target.add(0, spark.range(50_000))
    for version in range(1, 9):
        target.add(version, spark.range(-version, 1 - version))
        assert spark.read.parquet(f"{tmp_path}/data/{version}").count() <= version
    superseded = target.superseded_folders()
    assert len(superseded) >= 5
    assert not any(
        f"{dir_uri[5:]}/" in file
        for dir_uri in superseded
        for file in target.read().inputFiles()
    )
    assert target.read().count() == 50_008


def test_append_log_handles_batch_spanning_thousands_of_days(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "ts timestamp", "ts")
    days = spark.range(2000).select(timestamp_seconds(col("id") * 86_400).alias("ts"))
    log.append(0, days.filter(unix_seconds("ts") % (50 * 86_400) == 0))
    log.append(1, days)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 2000
    )


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    target = MergeTable(
        spark, str(tmp_path), "id long, rid string", partition=col("id") % 2
    )
    target.upsert(900, table("rid_to_id", [(1, "a"), (2, "b"), (3, "c")]), ["id"])
    target.upsert(3000, table("rid_to_id", [(1, "new")]), ["id"])
    target.upsert(3000, table("rid_to_id", [(1, "repeated")]), ["id"])
    assert_rows(target.read(), [(1, "new"), (2, "b"), (3, "c")])
    assert target.superseded_folders() == [f"file:{tmp_path}/data/900/part=1"]
    with pytest.raises(ValueError, match="newer update"):
        target.upsert(2000, table("rid_to_id", [(1, "overtaken")]), ["id"])


def test_append_log_deduplicates_across_batches_and_retries(spark, table, tmp_path):
    log = AppendLog(spark, str(tmp_path), "counter_volume double, ts timestamp", "ts")
    batches = [(0, [None, 1.0, 1.0]), (1, [None, 2.0]), (1, [None, 2.0]), (2, [])]
    for batch_id, volumes in batches:
        batch_df = table("samples", [sample("a", volume, at()) for volume in volumes])
        log.append(batch_id, batch_df.select("counter_volume", "ts"))
    assert_rows(log.read(), [(None, at()), (1.0, at()), (2.0, at())])


READINGS = [(f"vm{i}", at(minute)) for minute in range(0, 120, 20) for i in range(50)]


def readings_by_file(root) -> list[list[tuple]]:
    """Return each file's (resource_id, ts) rows in stored order, with files sorted by first row."""
    files = (
        pq.ParquetFile(path).read().to_pylist() for path in root.rglob("*.parquet")
    )
    return sorted([(row["resource_id"], row["ts"]) for row in rows] for rows in files)


@pytest.mark.usefixtures("either_key_size")
def test_compaction_writes_sorted_range_partitioned_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "ROWS_PER_FILE", 200)
    rows = [
        sample(rid, 1.0, ts, recorded_at=at(m))
        for m in (300, 200)
        for rid, ts in READINGS
    ]
    archiving.store_samples(table("samples", rows), f"{tmp_path}/hourly")
    stats = archiving.compact_samples(
        spark, all_paths(f"{tmp_path}/hourly"), str(tmp_path)
    )
    assert_rows(stats, [("cpu_util", at().date(), 600, 300, 300.0, at(200))])
    assert all(file == sorted(file) for file in readings_by_file(tmp_path / "hourly"))
    files = readings_by_file(tmp_path / "daily_archive")
    assert len(files) == 3
    assert [reading for file in files for reading in file] == sorted(READINGS)


@pytest.mark.usefixtures("either_key_size")
def test_append_log_writes_sorted_range_partitioned_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS_PER_FILE", 200)
    schema = "resource_id string, ts timestamp"
    log = AppendLog(spark, str(tmp_path), schema, "ts")
    for batch_id in range(2):
        log.append(batch_id, spark.createDataFrame(READINGS * 2, schema).coalesce(2))
    files = readings_by_file(tmp_path)
    assert len(files) == 3
    assert [reading for file in files for reading in file] == sorted(READINGS)
