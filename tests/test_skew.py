"""Tests for skew-handling operators against plain Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from fleetgauge.functions.times import MINUTE, SECOND
from fleetgauge.operators import ordered, percentiles, skew
from tests.builders import MICROSECOND, at, packet, sample
from tests.compare import assert_rows


def random_readings(seed: int, count: int = 240) -> list[tuple]:
    """Generate (key, timestamp, value) tuples skewed towards one hot key.

    Many timestamps are equal or one microsecond apart.
    """
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "b", "c"]),
            at(0, 5 * rng.randrange(-30, 30)) + rng.choice([0, 0, 1]) * MICROSECOND,
            float(rng.choice([rng.randrange(-5, 100), 0])),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def frame(table):
    def build(readings: list[tuple]):
        samples = table(
            "samples", [sample(key, value, ts) for key, ts, value in readings]
        )
        return samples.select("resource_id", "ts", "counter_volume").toDF(
            "key", "ts", "value"
        )

    return build


@pytest.mark.parametrize("max_listed", [0, 1])
def test_split_by_size_routes_each_key_to_one_branch(frame, monkeypatch, max_listed):
    monkeypatch.setattr(skew, "MAX_FILTER_VALUES", max_listed)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 2)
    df = frame([(key, at(), 1.0) for key in ("a", "a", "a", "b", "b")])
    result = skew.split_by_size(
        df,
        "key",
        ordinary=lambda branch_df: branch_df.select("key", lit(False).alias("crowded")),
        crowded=lambda branch_df: branch_df.select("key", lit(True).alias("crowded")),
    )
    assert_rows(result, [("a", True)] * 3 + [("b", False)] * 2)


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 1000)
    df = session.range(200_000, numPartitions=8).withColumn("key", key)
    joined = skew.join_skewed(df, df.groupBy("key").count(), "key")
    totals = joined.groupBy("key").agg(F.sum(col("id") * col("count")))
    assert len(totals.collect()) == 100
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("sliced", [False, True])
def test_trailing_sums_support_per_key_window_lengths(frame, sliced):
    readings = [*random_readings(1), ("hot", at(-1), math.inf), ("b", at(-1), 1e300)]
    windows = {"hot": 45, "b": 5, "c": 600}
    seconds = coalesce(
        *(when(col("key") == key, length) for key, length in windows.items())
    )
    result = ordered.with_trailing_sums(
        frame(readings), ["key"], seconds, sliced, total=col("value")
    )

    def sum_window(key, end):
        start = end - windows[key] * SECOND
        return sum(
            value for k, ts, value in readings if k == key and start <= ts <= end
        )

    assert_rows(
        result, [(key, ts, value, sum_window(key, ts)) for key, ts, value in readings]
    )


@pytest.mark.usefixtures("either_key_size")
def test_as_of_join_matches_latest_reading_within_tolerance(frame):
    readings = random_readings(2, count=25)
    left_rows = [*random_readings(3), ("new", at(), 0.0)]
    left_df = frame(left_rows).drop("value")
    result = ordered.join_as_of(left_df, frame(readings), "key", "value", MINUTE)

    def get_latest_reading(key, ts):
        candidates = [
            row[1:] for row in readings if row[0] == key and ts - MINUTE <= row[1] <= ts
        ]
        return max(candidates, default=(None, None))

    expected = [(key, ts, *get_latest_reading(key, ts)) for key, ts, _ in left_rows]
    assert_rows(result.select("key", col("ts").alias("asked_at"), "latest.*"), expected)


@pytest.mark.usefixtures("either_key_size")
def test_nan_ranks_above_every_number(frame):
    readings = frame(
        [("a", at(), value) for value in (math.nan, -math.inf, math.inf, 1.0)]
    )
    quartiles = {f"p{percent}": percent for percent in (25, 50, 75, 100)}
    result = percentiles.exact_percentiles(readings, "key", "value", quartiles)
    assert_rows(result, [("a", 4, -math.inf, 1.0, math.inf, math.nan)])


@pytest.mark.usefixtures("either_key_size")
def test_percentiles_and_median_absolute_deviation_are_exact(frame):
    readings = [*random_readings(4), ("single", at(), 3.0), ("hot", at(), math.inf)]
    values_by_key = defaultdict(list)
    for key, _, value in readings:
        values_by_key[key].append(value)

    def percentile(vals, percent):
        return sorted(vals)[math.ceil(percent * len(vals) / 100) - 1]

    percents = {"p1": 1, "p50": 50, "p95": 95, "top": 100}
    assert_rows(
        percentiles.exact_percentiles(frame(readings), "key", "value", percents),
        [
            (
                key,
                len(vals),
                *(percentile(vals, percent) for percent in percents.values()),
            )
            for key, vals in values_by_key.items()
        ],
    )
    assert_rows(
        percentiles.median_and_spread(frame(readings), "key", "value"),
        [
            (
                k,
                percentile(vals, 50),
                percentile([abs(x - percentile(vals, 50)) for x in vals], 50),
            )
            for k, vals in values_by_key.items()
        ],
    )


def rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("either_key_size")
def test_trailing_average_partitions_scale_with_row_count(run_plan, monkeypatch):
    monkeypatch.setattr(ordered, "TRAILING_ROWS_PER_TASK", 50)
    samples = [sample(f"vm{i % 500}", 1.0, at(0, i)) for i in range(1000)]
    counts = rows_per_partition(run_plan("cpu_trailing_hour", samples=samples))
    assert sum(counts) == 1000
    assert max(counts) <= 100


def test_rate_alert_partitions_scale_with_packet_and_rule_counts(run_plan, monkeypatch):
    monkeypatch.setattr(ordered, "TRAILING_ROWS_PER_TASK", 200)
    packets = [packet(i, src_ip=f"10.0.{i // 250}.{i % 250}") for i in range(1000)]
    match_all_rule = {"rule_action": "alert", "rate_count": 0, "rate_seconds": 5}
    rules = [{"sid": sid, **match_all_rule} for sid in range(4)]
    counts = rows_per_partition(
        run_plan("rate_alerts", packets=packets, inspect_rules=rules)
    )
    assert sum(counts) == 4000
    assert max(counts) <= 300
