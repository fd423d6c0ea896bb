"""Tests for traffic plans on small inputs with hand-computed results."""

from __future__ import annotations

from tests.builders import MICROSECOND, at, flow, sample, vm
from tests.compare import assert_rows

# Inclusive bounds of the plans' lookback window, which ends at 00:30.
FIRST, LAST = at(-90), at(30)

INVENTORY_TABLES = {
    "mac_to_rid": [
        ("a1", "a"),
        ("a2", "a"),
        ("b1", "b"),
        ("c1", "c"),
        ("d1", "d"),
        ("e1", "e"),
    ],
    "rid_to_id": [(1, "a"), (2, "b"), (3, "c"), (4, "d")],
    "vm_info": [
        *[vm("a", "p", hostname="h1", region_name="east")] * 2,
        vm("b", "p", hostname="h1", region_name="east"),
        vm("c", None, hostname="h2", region_name="east"),
        vm("e", "q", hostname="h3", region_name="west"),
    ],
}


def test_vm_neighbors_are_symmetric(run_plan):
    flows = [
        flow("a1", "b1", 4.0, FIRST),
        flow("a1", "b1", None, LAST),
        flow("a2", "b1", 1.0),
    ]
    flows += [flow("a1", "a2", 7.0), flow("a1", "stranger"), flow("a1", "e1")]
    flows += [
        flow("b1", "a1", ts=ts)
        for ts in (FIRST - MICROSECOND, LAST + MICROSECOND, None)
    ]
    assert_rows(
        run_plan("vm_neighbors", flows=flows, **INVENTORY_TABLES),
        [(1, 2, 3.0, None), (2, 1, None, 3.0), (1, 1, 7.0, 7.0)],
    )


def test_edge_adds_vertices_only_when_both_endpoints_have_ids(run_plan):
    flows = [flow("b1", "00-00-00-00-01-0A"), flow("c1", "malformed"), flow("d1", None)]
    flows += [flow("0000.0000.0200", "e1"), flow("c1", "d1", ts=LAST + MICROSECOND)]
    samples = [sample("a", 8.0, FIRST), sample("a", None, LAST), sample("d", 1.0, at())]
    assert_rows(
        run_plan("vm_vertices", flows=flows, samples=samples, **INVENTORY_TABLES),
        [(1, "a", 4.0, "p", None, "h1"), (2, *[None] * 5), (0x10A, *[None] * 5)],
    )


def test_boundary_timestamp_belongs_to_later_window(run_plan):
    flows = [flow("a1", "b1", 1.0, FIRST), flow("b1", "a1", 2.0, FIRST - MICROSECOND)]
    flows += [flow("a1", "a2", None, at(-210)), flow("a2", "a1", 4.0, LAST)]
    assert_rows(
        run_plan(
            "link_changes",
            flows=[*flows, flow("c1", "a1", ts=at(-210) - MICROSECOND)],
            **INVENTORY_TABLES,
        ),
        [(1, 2, "new", None, 1.0), (2, 1, "gone", 2.0, None), (1, 1, "kept", 0.0, 4.0)],
    )


def test_top_peer_sums_both_directions_and_breaks_ties_by_lowest_id(run_plan):
    flows = [
        flow("a1", "b1", 2.0, None),
        flow("b1", "a2", 3.0),
        flow("a1", "c1", 5.0000001),
    ]
    assert_rows(
        run_plan(
            "vm_traffic_totals", flows=[*flows, flow("d1", "d1")], **INVENTORY_TABLES
        ),
        [
            (1, 2, 1, 1, 7.0000001, 3.0, 2),
            (2, 1, 1, 1, 3.0, 2.0, 1),
            (3, 0, 1, 0, 0.0, 5.0000001, 1),
            (4, 0, 0, 0, 0.0, 0.0, None),
        ],
    )


def test_link_with_null_layer_key_is_excluded_from_that_layer_only(run_plan):
    flows = [
        flow("a1", "b1", 1.0),
        flow("a2", "b1", 2.0),
        flow("a1", "c1", 4.0),
        flow("a1", "d1"),
    ]
    assert_rows(
        run_plan("layered_connection_graph", flows=flows, **INVENTORY_TABLES),
        [
            ("host", "h1", "h1", 1, 3.0),
            ("host", "h1", "h2", 1, 4.0),
            ("project", "p", "p", 1, 3.0),
            ("region", "east", "east", 2, 7.0),
        ],
    )


def test_host_failure_impact_counts_known_senders_on_other_hosts(run_plan):
    flows = [flow("e1", "a1", 1.0), flow("e1", "b1", 2.0), flow("c1", "a2", 4.0)]
    flows += [flow("a1", "b1", 8.0), flow("d1", "a1", 16.0)]
    assert_rows(
        run_plan("host_failure_impact", flows=flows, **INVENTORY_TABLES),
        [("h1", 2, 2, 1, 7.0), ("h2", 1, 0, 0, 0.0), ("h3", 1, 0, 0, 0.0)],
    )


def test_link_is_classified_by_first_matching_locality(run_plan):
    flows = [flow("a1", mac) for mac in ("a2", "b1", "c1", "d1", "e1")]
    flows += [
        flow("d1", "d1", 2.0),
        flow("a1", "b1", None, at(60)),
        flow("a1", "b1", ts=None),
    ]
    cross_vm_rows = [
        (at(), locality, 1, 1.0)
        for locality in ("same_host", "same_region", "unknown", "cross_region")
    ]
    assert_rows(
        run_plan("traffic_locality_hourly", flows=flows, **INVENTORY_TABLES),
        [(at(), "same_vm", 2, 3.0), *cross_vm_rows, (at(60), "same_host", 1, 0.0)],
    )


def test_bandwidth_p95_includes_zero_traffic_intervals(run_plan):
    flows = [flow(None, None, ts=at(5 * slot)) for slot in range(20)]
    flows += [
        flow("a1", "x", 3.0, at(5) - MICROSECOND),
        flow("b1", "x", 4.0),
        flow("a1", "x", 5.0, at(5)),
    ]
    flows += [flow("e1", "x", 9.0), flow("e1", None, 99.0), flow("c1", "x")]
    assert_rows(
        run_plan("project_bandwidth_p95", flows=flows, **INVENTORY_TABLES),
        [("p", 2, 5.0, 7.0), ("q", 1, 0.0, 9.0)],
    )


def test_graph_coverage_reports_first_missing_lookup(run_plan):
    flows = [flow("a1", mac, 2.0) for mac in ("b1", "c1", "d1", "e1", "stranger", None)]
    samples = [sample("a", None, FIRST), sample("b", 1.0, FIRST - MICROSECOND)]
    missing_lookup_rows = [
        ("complete", status, 1, 2.0) for status in ("no_info", "no_id", "unlisted")
    ]
    assert_rows(
        run_plan("graph_coverage", flows=flows, samples=samples, **INVENTORY_TABLES),
        [("complete", "no_cpu", 2, 4.0), *missing_lookup_rows],
    )
