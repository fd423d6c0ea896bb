"""Tests for time series operators on meter readings, using hand-computed expected values."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from statistics import correlation, mean

import pytest

from fleetgauge.operators import series
from fleetgauge.operators.correlation import cohosted_cpu_correlation
from tests.builders import at, sample
from tests.compare import assert_rows


@pytest.fixture
def readings(table):
    def build(*points: tuple, meter: str = "cpu_util"):
        return table(
            "samples",
            [sample("a", value, at(minute), meter) for minute, value in points],
        )

    return build


@pytest.mark.usefixtures("either_key_size")
def test_trailing_hour_includes_both_bounds_and_tied_timestamps(readings):
    samples = readings((0, 10.0), (60, 20.0), (60, None), (61, 40.0))
    expected = [("a", at(0), 1, 10.0), ("a", at(60), 3, 10.0), ("a", at(61), 3, 20.0)]
    assert_rows(series.cpu_trailing_average(samples), expected)


@pytest.mark.usefixtures("either_key_size")
def test_counter_decrease_is_treated_as_reset(readings):
    points = (0, 100.0), (1, 150.0), (1, 160.0), (2, None), (3, 30.0)
    rates = series.counter_rates(readings(*points, meter="net_out_bytes"))
    expected = [(at(1), 60.0, False, 60.0, 1.0), (at(3), 120.0, True, 30.0, 0.25)]
    assert_rows(rates.drop("resource_id", "counter_name"), expected)


def test_resampling_interpolates_only_short_gaps(readings):
    resampled = series.cpu_regular_series(
        readings((5, 0.0), (35, 30.0), (66, 1.0), (70, 7.0))
    )
    interpolated = [(at(10), 5.0, True), (at(20), 15.0, True), (at(30), 25.0, True)]
    assert_rows(resampled.drop("resource_id"), [*interpolated, (at(70), 7.0, False)])


def test_resampling_shuffles_non_skewed_data_once(readings, capsys):
    series.cpu_regular_series(readings((5, 0.0), (35, 30.0))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.usefixtures("either_key_size")
@pytest.mark.parametrize(("step", "max_gap"), [(10, 30), (7, 25), (60, 5), (10, 0)])
def test_resampling_is_correct_across_block_boundaries(
    table, monkeypatch, step, max_gap
):
    monkeypatch.setattr(series, "GAPS_PER_BLOCK", 2)
    rng, volumes = random.Random(6), defaultdict(list)
    rows = [
        sample(None, 1.0, at()),
        sample("a", 1.0, None),
        sample("a", 1.0, at(), "CPU_Util"),
    ]
    for minute in rng.choices(range(-900, 900), k=150):
        for volume in rng.choices([None, 5.0, 5.0, 80.0], k=rng.randint(1, 3)):
            rows += [sample(rid, volume, at(minute)) for rid in "aA"]
            volumes[minute].append(volume or 0.0)

    points = {minute: (mean(values), False) for minute, values in volumes.items()}
    for start, end in pairwise(sorted(volumes)):
        if end - start <= max_gap:
            y0, slope = points[start][0], (points[end][0] - points[start][0]) / (
                end - start
            )
            points |= {
                m: (y0 + slope * (m - start), True) for m in range(start + 1, end)
            }
    grid = [minute for minute in points if at(minute).timestamp() % (60 * step) == 0]
    intervals = timedelta(minutes=step), timedelta(minutes=max_gap)
    resampled = series.cpu_regular_series(table("samples", rows), *intervals)
    assert_rows(
        resampled,
        [(rid, at(minute), *points[minute]) for rid in "aA" for minute in grid],
    )


def test_overload_episode_ends_on_low_reading_or_data_gap(readings):
    sustained = (0, 90.0), (15, 10.0), (15, 96.0), (20, 99.0), (21, 89.9)
    with_dip = (22, 95.0), (35, 95.0), (46, 5.0), (47, 95.0)
    with_gap = (100, 95.0), (110, 95.0), (126, 95.0)
    episodes = series.cpu_overload_episodes(readings(*sustained, *with_dip, *with_gap))
    assert_rows(episodes, [("a", at(0), at(20), 3, 95.0)])


def test_outliers_require_nonzero_median_absolute_deviation(readings):
    zero_mad = readings(*enumerate([5.0, 5.0, 5.0, 99.0]))
    assert series.cpu_outliers(zero_mad).isEmpty()
    nonzero_mad = readings(*enumerate([4.0, 5.0, 6.0, 99.0]))
    assert_rows(
        series.cpu_outliers(nonzero_mad), [("a", at(3), 99.0, 5.0, 0.6745 * 94)]
    )


def test_blockwise_correlation_matches_full_pairwise_comparison(table):
    rng = random.Random(5)
    hourly = {
        f"vm{i:02}": {
            hour: (hour + i % 3) % 6 * 10 + rng.uniform(0, 30)
            for hour in rng.sample(range(24), rng.randint(11, 24))
        }
        for i in range(30)
    }
    expected = []
    for vm_a, vm_b in combinations(hourly, 2):
        shared_hours = hourly[vm_a].keys() & hourly[vm_b].keys()
        if len(shared_hours) >= 12:
            x, y = ([hourly[vm][hour] for hour in shared_hours] for vm in (vm_a, vm_b))
            expected.append(("host", vm_a, vm_b, len(shared_hours), correlation(x, y)))

    hourly["flat"] = dict.fromkeys(range(24), 0.1)
    rows = [
        sample(vm, cpu, at(60 * hour))
        for vm in hourly
        for hour, cpu in hourly[vm].items()
    ]
    vm_info = table("vm_info", [{"rid": vm, "hostname": "host"} for vm in hourly])
    pairs = cohosted_cpu_correlation(table("samples", rows), vm_info, block_size=7)
    assert_rows(pairs, [pair for pair in expected if pair[-1] >= 0.7])
