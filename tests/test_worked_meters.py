"""Tests for metering and maintenance plans on small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

from tests.builders import MICROSECOND, at, flow, sample, vm
from tests.compare import assert_rows

EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)


def test_meter_profile_averages_gauges_and_takes_max_of_counters(run_plan):
    samples = [
        *[sample("a", 30.0, at())] * 2,
        sample("a", None, at(60) - MICROSECOND),
        *(sample("a", volume, at(), "net_out_bytes") for volume in (5.0, 9.0, None)),
        sample("a", None, at(60), "memory_used"),
        sample("a", None, at(60), "disk_write_bytes"),
        sample("a", 1.0, at(120), "CPU_Util"),
        sample(None, 1.0, at()),
        sample("a", 1.0, None),
    ]
    assert_rows(
        run_plan("vm_meter_profile", samples=samples),
        [("a", at(), 20.0, None, 9.0, None), ("a", at(60), None, 0.0, None, None)],
    )


def test_cpu_rollup_weights_vms_equally(run_plan):
    samples = [
        *[sample("a", 10.0, at())] * 3,
        sample("b", 50.0, at()),
        sample("c", None, at()),
    ]
    vm_info = [
        *[vm("a", "p", user_name="u")] * 2,
        vm("b", "p"),
        vm("c"),
        vm("silent", "p"),
    ]
    assert_rows(
        run_plan(
            "cpu_owner_rollup",
            samples=[*samples, sample("x", 9.0, at())],
            vm_info=vm_info,
        ),
        [
            ("user", "p", "u", 1, 3, 10.0),
            ("user", "p", None, 1, 1, 50.0),
            ("user", None, None, 1, 1, 0.0),
            ("project", "p", None, 2, 4, 30.0),
            ("project", None, None, 1, 1, 0.0),
            ("all", None, None, 3, 5, 20.0),
        ],
    )


def test_hourly_host_load_includes_only_active_vms(run_plan):
    samples = [
        sample("a", 100.0, at()),
        sample("a", None, at(59)),
        sample("b", 80.0, at()),
    ]
    samples += [sample("b", 80.0, at(60)), sample("homeless", 80.0, at())]
    vm_info = [
        *[vm("a", hostname="h", vcpus=4)] * 2,
        vm("b", hostname="h"),
        vm("homeless", vcpus=2),
    ]
    assert_rows(
        run_plan("host_load_hourly", samples=samples, vm_info=vm_info),
        [("h", at(), 2, 4, 2.0), ("h", at(60), 1, 0, 0.0)],
    )


def test_usage_statement_aggregates_hours_and_counter_deltas_by_date(run_plan):
    samples = [sample("a", volume, at()) for volume in (100.0, None, math.nan)]
    samples += [sample("a", 25.0, at(60)), sample("unlisted", 50.0, at())]
    readings = [(-1, 100.0), (0, 130.0), (0, 120.0), (1, None), (2, math.inf), (3, 7.0)]
    samples += [
        sample("a", volume, at(minute), "net_out_bytes") for minute, volume in readings
    ]
    samples += [
        sample("b", None, at(), "disk_write_bytes"),
        sample("b", math.nan, at(-1)),
    ]
    vm_info = [*[vm("a", "p", vcpus=4)] * 2, vm("b", "q")]
    assert_rows(
        run_plan("project_usage_statement", samples=samples, vm_info=vm_info),
        [
            ("p", EVE, 0, 0, 0.0, 0.0, 0.0),
            ("p", NEW_YEAR, 2, 8, 3.0, 37.0, 0.0),
            ("q", NEW_YEAR, 0, 0, 0.0, 0.0, 0.0),
            (None, NEW_YEAR, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_top_five_vms_rank_at_six_decimals_and_break_ties_by_rid(run_plan):
    cpu_by_rid = {"a": 50.0, "B": 50.0, "c": 50.0000001, "d": 90.0, "e": 1.0, "f": None}
    samples = [sample(rid, cpu_util, at()) for rid, cpu_util in cpu_by_rid.items()]
    samples += [sample("f", 7.0, at() - MICROSECOND), sample("unowned", 99.0, at())]
    vm_info = [*(vm(rid, "p") for rid in cpu_by_rid), vm("unowned")]
    ranked_rows = [
        ("p", NEW_YEAR, rank, rid, cpu_by_rid[rid])
        for rank, rid in enumerate("dBace", 1)
    ]
    assert_rows(
        run_plan("busiest_vms_per_project", samples=samples, vm_info=vm_info),
        [*ranked_rows, ("p", EVE, 1, "f", 7.0)],
    )


def test_idle_vms_are_below_both_cpu_and_traffic_thresholds(run_plan):
    cpu_by_rid = {"mute": None, "quiet": 2.9, "rounds_to_3": 2.9999999, "sender": 1.0}
    result = run_plan(
        "idle_vms",
        samples=[sample(rid, cpu_util, at()) for rid, cpu_util in cpu_by_rid.items()],
        flows=[flow("quiet", "mute", 99.9), flow("sender", None, 100.0, ts=None)],
        mac_to_rid=zip(cpu_by_rid, cpu_by_rid),
        vm_info=[vm(rid, "p") for rid in cpu_by_rid],
    )
    assert_rows(
        result, [("mute", "p", None, 0.0, 0.0), ("quiet", "p", None, 2.9, 99.9)]
    )


def test_recommended_vcpu_counts_are_powers_of_two(run_plan):
    vm_loads = {
        "oversized": (8, 5.0),
        "full": (4, 400.0),
        "right": (4, 50.0),
        "unsized": (None, 5.0),
    }
    result = run_plan(
        "vm_resize_advice",
        samples=[
            sample(rid, cpu_util, at()) for rid, (_, cpu_util) in vm_loads.items()
        ],
        vm_info=[vm(rid, vcpus=vcpus) for rid, (vcpus, _) in vm_loads.items()],
    )
    assert_rows(result, [("oversized", None, 8, 5.0, 1), ("full", None, 4, 400.0, 8)])


def test_correlation_requires_six_hours_and_nonzero_variance(run_plan):
    samples = [sample("line", math.inf, at()), sample("line", 0.0, at(600))]
    flows = []
    for rid, hours, slope in (("line", 6, -2.0), ("flat", 6, 0.0), ("brief", 5, 1.0)):
        for hour in range(hours):
            samples.append(sample(rid, 50 + slope * 2 * hour, at(60 * hour)))
            flows += [
                flow(src_mac, rid, float(hour), at(60 * hour))
                for src_mac in ("x", "y", None)
            ]
    mac_to_rid = [(rid, rid) for rid in ("line", "flat", "brief")]
    result = run_plan(
        "cpu_traffic_correlation", samples=samples, flows=flows, mac_to_rid=mac_to_rid
    )
    assert_rows(result, [("line", 6, -1.0, -2.0), ("flat", 6, None, None)])


LOOKUPS = {
    "vm_info": [*[vm("a", "p", hostname="h")] * 2, vm("b")],
    "rid_to_id": [(9, "a"), (2, "a"), (5, "c")],
    "mac_to_rid": [("m", "a"), ("M", "a"), ("m", "c"), ("m", None), ("spare", None)],
}


def test_inventory_audit_reports_each_lookup_issue(run_plan):
    assert_rows(
        run_plan("inventory_audit", **LOOKUPS),
        [
            ("repeated_info", "a", 2),
            ("several_ids", "a", 2),
            ("no_id", "b", 0),
            ("no_mac", "b", 0),
            ("no_info", "c", 0),
            ("shared_mac", "m", 2),
            ("unattached_mac", "spare", 0),
        ],
    )


def test_sample_audit_flags_only_values_strictly_beyond_thresholds(run_plan):
    samples = [
        sample("a", 0.0, at(), recorded_at=at(10)),
        sample("a", 100.0, at(), recorded_at=at(10) + MICROSECOND),
        sample("A", 100.1, at() + MICROSECOND, recorded_at=at()),
        sample(None, -0.1, None),
        sample("a", None, at()),
        sample("a", 900.0, at(60), "memory_used"),
    ]
    assert_rows(
        run_plan("sample_quality_audit", samples=samples, vm_info=[vm("a")] * 2),
        [
            ("cpu_util", at(), 5, 1, 1, 1, 1, 2, 1, 1),
            ("memory_used", at(60), 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_hourly_report_excludes_samples_arriving_after_hour_end(run_plan):
    samples = [sample(rid, 10.0, at(), recorded_at=at(60)) for rid in ("a", "punctual")]
    samples += [
        sample(rid, None, at(59), recorded_at=at(60) + MICROSECOND)
        for rid in ("a", "b")
    ]
    assert_rows(
        run_plan("late_sample_impact", samples=samples),
        [("a", at(), 2, 1, 10.0, 5.0), ("b", at(), 1, 1, None, 0.0)],
    )


def test_on_time_sample_falls_in_six_sliding_windows(run_plan):
    samples = [
        sample("a", 30.0, at(), recorded_at=at(60)),
        sample("a", None, at(10), recorded_at=at(-50)),
        sample("a", 99.0, at(), recorded_at=at(60) + MICROSECOND),
    ]
    two_sample_windows = [("a", at(minute), 2, 15.0) for minute in range(-40, 10, 10)]
    assert_rows(
        run_plan("stream_cpu_hour_avg", samples=samples),
        [("a", at(-50), 1, 30.0), *two_sample_windows, ("a", at(10), 1, 0.0)],
    )
