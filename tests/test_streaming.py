"""Tests for streaming jobs across micro-batches, failures and restarts."""

from __future__ import annotations

import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.times import HOUR, SECOND
from fleetgauge.plans.catalog import equivalent_sql
from fleetgauge.plans.live import queries as plans
from fleetgauge.sinks.append_log import AppendLog
from fleetgauge.sinks.merge_table import MergeTable
from fleetgauge.sources.schemas import LOG_TABLES, SchemaError
from fleetgauge.storage import Storage
from fleetgauge.streaming import replay
from fleetgauge.streaming.catalog import LIVE_JOBS, build_job
from tests import odd_cloud
from tests.builders import (
    arrow_table,
    at,
    append_log_file,
    flow,
    packet,
    sample,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows

PLAN_BY_JOB = {
    "sample_ingest": plans.stream_sample_ingest,
    "cpu_hour_average": plans.stream_cpu_hour_avg,
    "latest_readings": plans.stream_latest_readings,
    "silent_vms": plans.stream_silent_vms,
    "vm_links": plans.stream_vm_edges,
    "link_sessions": plans.stream_link_sessions,
    "flood_alerts": plans.stream_rate_alerts,
    "content_alerts": plans.stream_content_alerts,
    "syn_cpu_impact": plans.stream_syn_cpu_impact,
}
UNTIMELY_FEEDS = {
    "cpu_hour_average": ["samples"],
    "silent_vms": ["samples"],
    "link_sessions": ["flows"],
    "flood_alerts": ["packets"],
    "syn_cpu_impact": ["packets", "samples"],
}


def fail_after_next_write(patch: pytest.MonkeyPatch) -> None:
    """Inject a failure after the sink write but before the micro-batch is committed."""

    def with_failure(write):
        def write_then_fail(*args):
            write(*args)
            raise InterruptedError

        return write_then_fail

    patch.setattr(MergeTable, "replace", with_failure(MergeTable.replace))
    patch.setattr(MergeTable, "add", with_failure(MergeTable.add))
    patch.setattr(AppendLog, "append", with_failure(AppendLog.append))


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends rows, runs a job from its checkpoint and returns its output."""

    def run(job_name: str, log_table: str, rows: list[dict]):
        append_log_file(tmp_path, log_table, rows)
        job = build_job(LIVE_JOBS[job_name], spark, str(tmp_path), f"{tmp_path}/out")
        job.process_available()
        return job.read()

    return run


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    tables = odd_cloud.generate_tables()
    out_dir = f"{tmp_path}/out"

    def create_job():
        return build_job(
            LIVE_JOBS[name], spark, odd_dir, out_dir, feed_dir=str(tmp_path)
        )

    # These boundaries split packet bursts across batches.
    batch_boundaries = [at(-10_000), at(-300, 2), at(-60, 2), at(10_000)]
    for batch_index, (start, end) in enumerate(pairwise(batch_boundaries)):
        for log_table in LOG_TABLES:
            batch_rows = [
                row for row in tables[log_table] if start <= row["recorded_at"] < end
            ]
            append_log_file(tmp_path, log_table, batch_rows)
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_next_write(patch)
                create_job().process_available()
        else:
            create_job().process_available()

    assert_matches_sql(create_job().read(), equivalent_sql(PLAN_BY_JOB[name]), odd_dir)
    for log_table in UNTIMELY_FEEDS.get(name, ()):
        delays = [
            abs(row["ts"] - row["recorded_at"])
            for row in tables[log_table]
            if row["ts"]
        ]
        untimely_count = len(tables[log_table]) - sum(delay <= HOUR for delay in delays)
        assert (
            spark.read.parquet(f"{out_dir}/untimely_{log_table}").count()
            == untimely_count
        )
    assert not spark.streams.active


def configure_delivery_count(
    monkeypatch, spark, log_path: str, num_deliveries: int
) -> None:
    bytes_per_delivery = os.path.getsize(log_path) / num_deliveries + 1
    bytes_per_core = bytes_per_delivery / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "DELIVERY_BYTES_PER_CORE", bytes_per_core)


def test_state_is_bounded_by_batch_size_and_watermark(spark, tmp_path, monkeypatch):
    state_metrics = []
    original_stop = StreamingQuery.stop

    def collect_metrics_and_stop(query):
        state_metrics.extend(
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", collect_metrics_and_stop)
    packets = [packet(minute, at(minute)) for minute in reversed(range(24 * 60))]
    data_dir = write_tables(tmp_path, packets=packets)
    configure_delivery_count(monkeypatch, spark, f"{data_dir}/packets.parquet", 8)
    assert plans.stream_rate_alerts(spark, data_dir).isEmpty()
    dedupe_metrics = [op for op in state_metrics if op.operatorName == "dedupe"]
    assert sum(op.numRowsUpdated for op in dedupe_metrics) == len(packets)
    # State covers two three-hour batches plus the two-hour watermark delay.
    assert max(op.numRowsTotal for op in dedupe_metrics) < 8.5 * 60
    assert all("rocksdbGetCount" in op.customMetrics for op in state_metrics)


@pytest.mark.parametrize("volume", [None, pa.array(["80"])])
def test_schema_mismatch_in_new_file_fails_job(spark, tmp_path, volume):
    append_log_file(tmp_path, "samples", [sample("a", None, at())])
    job = build_job(
        LIVE_JOBS["latest_readings"], spark, str(tmp_path), f"{tmp_path}/out"
    )
    job.process_available()
    rows = arrow_table("samples", [sample("b", 1.0, at())]).drop_columns(
        "counter_volume"
    )
    rows = rows if volume is None else rows.append_column("counter_volume", volume)
    pq.write_table(rows, tmp_path / "samples.parquet/later.parquet")
    with pytest.raises(SchemaError, match="later.parquet.*counter_volume"):
        job.process_available()
    assert_rows(job.read(), [("a", "cpu_util", at(), 0.0)])


def test_backfill_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    configure_delivery_count(monkeypatch, spark, f"{odd_dir}/flows.parquet", 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch)
        plans.stream_link_sessions(spark, odd_dir, str(tmp_path))
    sessions_df = plans.stream_link_sessions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(sessions_df, equivalent_sql(plans.stream_link_sessions), odd_dir)


def test_invalid_samples_are_quarantined_with_a_reason(spark, feed, tmp_path):
    rows = [sample("a", 1.0, at()), sample(None, 1.0, at()), sample("a", 1.0, None)]
    assert_rows(feed("sample_ingest", "samples", rows), [("a", "cpu_util", at(), 1.0)])
    reasons_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select("reason")
    assert_rows(reasons_df, [("no_resource",), ("no_time",)])


def test_open_reporting_gap_is_emitted_then_corrected_by_new_samples(feed):
    open_gaps_df = feed(
        "silent_vms", "samples", [sample("a", 1.0, at()), sample("b", 1.0, at(31))]
    )
    assert_rows(open_gaps_df, [("a", at(), None)])
    assert_rows(
        feed("silent_vms", "samples", [sample("a", 1.0, at(50))]), [("a", at(), at(50))]
    )
    assert feed(
        "silent_vms", "samples", [sample("a", 1.0, at(30), recorded_at=at(51))]
    ).isEmpty()


def test_out_of_order_flow_merges_two_sessions(feed):
    initial_flows = [flow("a", "b", 3.0, at(-15)), flow("a", "b", 6.0, at(15))]
    assert feed("link_sessions", "flows", initial_flows).count() == 2
    merged_df = feed(
        "link_sessions", "flows", [flow("a", "b", None, at(), recorded_at=at(20))]
    )
    assert_rows(merged_df, [("a", "b", at(-15), at(15), 3, 3.0)])


def test_running_job_picks_up_new_files(spark, tmp_path):
    append_log_file(tmp_path, "samples", [sample("a", 1.0, at())])
    job = build_job(
        LIVE_JOBS["latest_readings"], spark, str(tmp_path), f"{tmp_path}/out"
    )
    with job.running(every=SECOND) as (query,):
        query.processAllAvailable()
        append_log_file(
            tmp_path, "samples", [sample("a", 2.0, at(1)), sample("a", 9.0, at(-1))]
        )
        query.processAllAvailable()
    assert_rows(job.read(), [("a", "cpu_util", at(1), 2.0)])


FLEET_ROWS = 360_000


@pytest.fixture(scope="module")
def fleet_dir(spark, table, tmp_path_factory):
    """Write data for one SYN-flooded VM and 45,000 synthetic VMs with eight late samples each."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("fleet"),
        packets=[packet(packet_id) for packet_id in range(11)],
        mac_to_rid=[("m1", "a")],
    )
    base_df = table("samples", [sample("a", 50.0, at())])
    resource_id = expr("md5(string(id div 120000 * 15000 + id % 15000))")
    recorded_at = expr("ts + make_dt_interval(1, id div 120000)")
    late_df = spark.range(FLEET_ROWS, numPartitions=1).crossJoin(broadcast(base_df))
    late_df = late_df.withColumns(
        {"resource_id": resource_id, "recorded_at": recorded_at}
    ).drop("id")
    base_df.union(late_df).coalesce(1).write.parquet(
        f"{data_dir}/samples.parquet", mode="overwrite"
    )
    return data_dir


def test_backfill_stages_large_fleet_compactly(spark, fleet_dir, tmp_path):
    windows_df = plans.stream_cpu_hour_avg(spark, fleet_dir, str(tmp_path))
    assert_rows(windows_df, [("a", at(-10 * step), 1, 50.0) for step in range(6)])
    assert Storage(spark).size(f"{tmp_path}/replay_inbox") < 8 * FLEET_ROWS


def test_backfill_stages_two_logs_compactly_in_multiple_batches(
    spark, fleet_dir, tmp_path, monkeypatch
):
    storage = Storage(spark)
    inbox_dir = f"{tmp_path}/replay_inbox"
    bytes_per_core = storage.size(fleet_dir) / 3 / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(replay, "DELIVERY_BYTES_PER_CORE", bytes_per_core)
    impact_df = plans.stream_syn_cpu_impact(spark, fleet_dir, str(tmp_path))
    assert_rows(impact_df, [("a", at(), 11, 50.0)])
    assert len(storage.glob(f"{inbox_dir}/samples.parquet/*")) > 1
    assert storage.size(inbox_dir) < 8 * FLEET_ROWS


def test_streaming_job_stores_late_samples_compactly(spark, fleet_dir, tmp_path):
    assert plans.stream_silent_vms(spark, fleet_dir, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/untimely_samples").count() == FLEET_ROWS
    assert Storage(spark).size(f"{tmp_path}/untimely_samples") < 8 * FLEET_ROWS


def test_batch_avoids_mac_lookup_shuffle_and_keeps_one_state_row_per_vm_hour(
    spark, tmp_path, tmp_path_factory, without_broadcasts, capsys
):
    lookup_dir = write_tables(
        tmp_path_factory.mktemp("vms"), mac_to_rid=[("m1", "a"), ("m1", "b")]
    )
    append_log_file(
        tmp_path,
        "samples",
        [sample("a", float(step), at(10 * step)) for step in range(6)],
    )
    append_log_file(
        tmp_path, "packets", [packet(packet_id, at(20)) for packet_id in range(6)]
    )
    job = build_job(
        LIVE_JOBS["syn_cpu_impact"], spark, lookup_dir, f"{tmp_path}/out", str(tmp_path)
    )
    with job.running(every=SECOND) as (query, *_):
        query.processAllAvailable()
        append_log_file(
            tmp_path,
            "packets",
            [packet(n, at(20 if n < 11 else 59)) for n in range(23)],
        )
        query.processAllAvailable()
        query.explain()
        state_metrics = {
            op.operatorName: op for op in query.lastProgress.stateOperators
        }
    assert_rows(
        job.read(),
        [
            ("a", at(20), 11, 2.0),
            ("a", at(50), 12, 5.0),
            ("b", at(20), 11, None),
            ("b", at(50), 12, None),
        ],
    )
    assert capsys.readouterr().out.count("Exchange hashpartitioning(dst_mac") == 1
    assert state_metrics["stateStoreSave"].numRowsTotal == 2


def test_hourly_state_older_than_watermark_is_evicted(
    spark, tmp_path, tmp_path_factory
):
    lookup_dir = write_tables(tmp_path_factory.mktemp("vms"), mac_to_rid=[("m1", "a")])
    for run_index in range(2):
        append_log_file(
            tmp_path,
            "samples",
            [sample("a", 1.0, at(minute)) for minute in (600 * run_index, 600)],
        )
        append_log_file(tmp_path, "packets", [packet(run_index, at(600))])
        job = build_job(
            LIVE_JOBS["syn_cpu_impact"],
            spark,
            lookup_dir,
            f"{tmp_path}/out",
            str(tmp_path),
        )
        with job.running(every=SECOND) as (query, *_):
            query.processAllAvailable()
            state_metrics = {
                op.operatorName: op for op in query.lastProgress.stateOperators
            }
        assert state_metrics["stateStoreSave"].numRowsTotal == 2 - run_index
