"""Tests for security plans on a few synthetic packets with hand-computed results."""

from __future__ import annotations

from tests.builders import MICROSECOND, at, packet, sample, vm
from tests.compare import assert_rows


def packet_burst(first_id: int, count: int, ts, **overrides) -> list[dict]:
    return [packet(first_id + offset, ts, **overrides) for offset in range(count)]


def test_alerts_up_to_one_minute_apart_merge_into_one_incident(run_plan):
    after_gap_ts = at(2) + MICROSECOND
    packets = [
        *packet_burst(0, 10, at(0, -2)),
        *packet_burst(10, 1, at(), dst_ip=None) * 2,
    ]
    packets += [
        *packet_burst(100, 12, at(1)),
        *packet_burst(200, 11, after_gap_ts),
        *packet_burst(300, 10, at(9)) * 2,
    ]
    assert_rows(
        run_plan("syn_flood_incidents", packets=packets),
        [
            ("192.0.2.1", at(), at(1), 13, 12, 1),
            ("192.0.2.1", after_gap_ts, after_gap_ts, 11, 11, 1),
        ],
    )


def test_precision_is_malicious_fraction_of_labelled_matches(run_plan):
    rules = [
        {"sid": sid, "rule_action": "alert", "match_text": text, "ignore_case": False}
        for sid, text in ((1, "50%"), (2, "never"), (3, None))
    ]
    packets = [
        *packet_burst(1, 3, at(), payload="a 50% cut") * 2,
        packet(4, payload="500"),
    ]
    labels = [(1, 1), (2, 0), (4, 1)]
    assert_rows(
        run_plan(
            "content_rule_precision",
            packets=packets,
            inspect_rules=rules,
            packet_labels=labels,
        ),
        [(1, "alert", "50%", 3, 2, 0.5), (2, "alert", "never", 0, 0, None)],
    )


def test_request_target_is_url_decoded_exactly_once(run_plan):
    targets = ["/%49nject+%0A", "/?page_id=20", "/%2569nject", "/ inject"]
    packets = [
        packet(n, payload=f"GET {target} HTTP/1.1") for n, target in enumerate(targets)
    ]
    packets += [packets[0], packet(9, payload="get /inject HTTP/1.1")]
    assert_rows(
        run_plan("encoded_request_matches", packets=packets),
        [
            (0, 5000002, "GET", targets[0], "/Inject+%0A", True),
            (1, 5000001, "GET", targets[1], targets[1], False),
        ],
    )


def test_port_scan_requires_twenty_targets_within_one_hour(run_plan):
    packets = [packet(n, src_ip="ports", dst_port=n) for n in range(20)] * 2
    packets += [
        packet(100 + n, src_ip="hosts", dst_ip=f"10.0.0.{n}") for n in range(20)
    ]
    packets += [
        packet(200 + n, at(-1 + n), src_ip="slow", dst_port=n) for n in range(20)
    ]
    packets += [
        packet(300, src_ip="hosts", dst_port=22),
        packet(301, src_ip="slow", dst_port=None),
    ]
    assert_rows(
        run_plan("port_scans", packets=packets),
        [("ports", at(), 20, 1, 20), ("hosts", at(), 2, 20, 21)],
    )


def test_packet_is_counted_once_per_matching_rule(run_plan):
    rules = [(1, 7, "tcp", 80, 80, "192.0.2.99/24"), (2, 7), (3, 7, None, 81), (4, 8)]
    packets = [packet(1), packet(1), packet(2, None), packet(3, at(5), dst_port=None)]
    result = run_plan(
        "allow_rule_usage",
        packets=[*packets, packet(4, at(9), dst_mac="M1")],
        allow_rules=[*rules, (5, 7, None, None, None, "192.0.2.0/33")],
        mac_to_rid=[("m1", "a"), ("m1", "b")],
        vm_groups=[("a", 7), ("a", 7), ("b", 7)],
    )
    unused_rules = [(3, 7, 0, None), (4, 8, 0, None), (5, 7, 0, None)]
    assert_rows(result, [(1, 7, 2, at()), (2, 7, 3, at(5)), *unused_rules])


def test_port_is_exposed_when_cidr_includes_external_addresses(run_plan):
    rules = [
        (1, 7, "tcp", 22, 22, "10.0.0.0/7"),
        (2, 7, None, None, 3305, "10.1.2.3/0"),
        (3, 8, "tcp", 3306, None, "11.0.0.1/32"),
        (4, 8, "tcp", None, None, "10.9.9.9/8"),
        (5, 8, "udp"),
        (6, 8, "tcp", None, None, "anywhere"),
    ]
    groups = [("a", 7), ("a", 7), ("b", 8)]
    assert_rows(
        run_plan(
            "exposed_vms",
            allow_rules=rules,
            vm_groups=groups,
            vm_info=[vm("a", "p")] * 2,
        ),
        [("a", 22, 2, True, "p"), ("b", 3306, 1, False, None)],
    )


def test_streaming_flood_window_excludes_end_boundary_and_late_packets(run_plan):
    packets = [
        *packet_burst(0, 10, at()) * 2,
        packet(10, at(0, 2) - MICROSECOND),
        packet(11, at(0, 2)),
    ]
    packets += [
        packet(12, recorded_at=at(60) + MICROSECOND),
        packet(13, tcp_flags="SA"),
    ]
    assert_rows(
        run_plan("stream_rate_alerts", packets=packets), [("192.0.2.1", at(), 11)]
    )


def test_content_alert_is_emitted_for_each_vm_mapped_to_dst_mac(run_plan):
    packets = [packet(1, payload="INJECT")] * 2 + [
        packet(3, payload="inject", dst_port=81)
    ]
    packets += [packet(2, None, payload="page_id=2", dst_mac="spare", src_ip=None)]
    mac_to_rid = [("m1", "a"), ("m1", "b"), ("m1", None), ("spare", None)]
    assert_rows(
        run_plan(
            "stream_content_alerts",
            packets=packets,
            mac_to_rid=mac_to_rid,
            vm_info=[vm("a", "p")],
        ),
        [
            (1, 5000002, "a", "p", "192.0.2.1", at()),
            (1, 5000002, "b", None, "192.0.2.1", at()),
            (2, 5000001, None, None, None, None),
        ],
    )


def test_syn_burst_is_reported_with_window_cpu_when_available(run_plan):
    packets = [
        *packet_burst(0, 11, at(10) - MICROSECOND),
        *packet_burst(100, 11, at(10)),
        *packet_burst(200, 10, at(20)) * 2,
    ]
    samples = [
        sample("a", 80.0, at()),
        sample("a", None, at(9)),
        sample("a", 5.0, at(20)),
    ]
    assert_rows(
        run_plan(
            "stream_syn_cpu_impact",
            packets=packets,
            samples=samples,
            mac_to_rid=[("m1", "a")],
        ),
        [("a", at(), 11, 40.0), ("a", at(10), 11, None)],
    )
