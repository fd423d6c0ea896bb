"""Tests for firewall rules and security groups. All addresses and attack payloads are synthetic."""

from __future__ import annotations

import random

import pytest

from fleetgauge.jobs import packet_checks
from fleetgauge.security import content, policy, probes, rates, rules
from fleetgauge.sources.tables import read_tables
from tests.builders import MICROSECOND, at, packet
from tests.compare import assert_rows, collect_rows


def test_eleventh_syn_in_two_seconds_is_dropped_and_logged_once(spark, table, tmp_path):
    first_ten = [packet(packet_id) for packet_id in range(10)]
    eleventh = packet(10, at(0, 2), tcp_flags="S", payload="page_id=20 INJECT")
    other_packets = [
        packet(11, at(0, 2) + MICROSECOND),
        packet(12, payload="InJect"),
        packet(13, payload="inject", dst_port=8080),
    ]
    packets = table(
        "packets", [*first_ten, *first_ten, eleventh, eleventh, *other_packets]
    )
    for _ in range(2):
        verdicts = packet_checks.run_firewall(packets, str(tmp_path))
    passed = [(packet_id, "pass", "") for packet_id in (*range(10), 11, 13)]
    blocked = [(10, "drop", "5000000,5000001,5000002"), (12, "reject", "5000002")]
    assert_rows(verdicts, passed + blocked)
    alerts = spark.read.parquet(f"{tmp_path}/firewall_alerts").select(
        "packet_id", "rule_action"
    )
    assert_rows(alerts, [(10, "drop"), (10, "reject"), (10, "reject"), (12, "reject")])


@pytest.mark.usefixtures("either_key_size")
def test_rate_rules_count_packets_independently(table):
    inspect_rules = [
        {
            "sid": 1,
            "rule_action": "drop",
            "dst_port": 22,
            "rate_count": 1,
            "rate_seconds": 60,
        },
        {"sid": 2, "rule_action": "alert", "rate_count": 1, "rate_seconds": 1},
    ]
    packets = [
        packet(1, dst_port=22),
        packet(2, dst_port=None),
        packet(3, at(1), dst_port=22),
    ]
    alerts = rates.rate_alerts(
        table("packets", packets * 2), table("inspect_rules", inspect_rules)
    )
    expected = [(1, 3, 2), (2, 1, 2), (2, 2, 2)]
    assert_rows(alerts.select("sid", "packet_id", "window_count"), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (10, False)])
def test_rules_broadcast_only_within_size_limit(
    table, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(rules, "MAX_BROADCAST_RULE_BYTES", limit)
    inspect_rules = [
        {"sid": 1, "match_text": "a%B", "ignore_case": True},
        {"sid": 2, "match_text": "a%B", "protocol": "tcp"},
    ]
    packets = [packet(1, payload="\U0001f600A%b a%B"), packet(2, payload="a-B")]
    matches = content.rule_matches(
        table("packets", packets), table("inspect_rules", inspect_rules)
    )
    matches.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows(
        matches.select("sid", "packet_id", "first_position"), [(1, 1, 2), (2, 1, 6)]
    )


def test_content_rules_match_across_tcp_segment_boundaries(table):
    rng, packets, expected = random.Random(8), [], []
    for port in range(200):
        text = "".join(
            rng.choices(["inJ", "ect", "page_", "id=2", "\n", "x" * 20], k=12)
        )
        boundaries = [0, *sorted(rng.sample(range(1, len(text)), 10)), len(text)]
        segments = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
        seq = -(2 ** rng.randrange(50))
        for segment in segments:
            seq += 2 ** rng.randrange(55)
            packets.append(
                packet(len(packets), src_port=port, tcp_seq=seq, payload=segment)
            )
        packets.append(
            packet(len(packets), src_port=port, tcp_seq=seq, payload="inject again")
        )
        for rule in rules.CONTENT_RULES:
            if rule.text in text.lower():
                in_single_segment = any(
                    rule.text in segment.lower() for segment in segments
                )
                expected.append((port, rule.sid, len(segments), not in_single_segment))
    matches = content.reassembled_matches(
        table("packets", rng.sample(packets, len(packets)))
    )
    assert_rows(matches.drop("src_ip", "dst_ip"), expected)


def test_ack_completes_syns_from_previous_five_seconds(table):
    syn_times = (at(0, -3) - MICROSECOND, at(0, -3), at(0, 2), at(0, 2) + MICROSECOND)
    packets = [packet(packet_id, ts) for packet_id, ts in enumerate(syn_times)]
    packets.append(packet(9, at(0, 2), tcp_flags="A"))
    counts = probes.half_open_connections(table("packets", packets)).drop(
        "dst_ip", "dst_port"
    )
    assert_rows(counts, [(at(-60), 2, 1, 1), (at(), 2, 1, 1)])


def test_packet_requires_allow_rule_for_destination_vm(spark, table, tmp_path, caplog):
    allow_rules = [(1, 1, "icmp"), (2, 1, "tcp", 3306, 3306, "10.0.0.0/8")]
    allow_rules.append({"rule_id": 3, "group_id": 1, "remote_ip_prefix": "anywhere"})
    packets = [
        packet(1, protocol="icmp", dst_port=None),
        packet(2, dst_port=3306, src_ip="10.255.255.255"),
        packet(3, dst_port=3306, src_ip="11.0.0.0"),
        packet(4, dst_port=None, src_ip="10.0.0.1"),
        packet(5, dst_mac="unlisted"),
    ]
    violations = packet_checks.check_policy(
        table("packets", packets * 2),
        table("mac_to_rid", [("m1", "database"), ("m1", "ungrouped")]),
        table("vm_groups", [("database", 1), ("database", 2)]),
        table("allow_rules", allow_rules),
        str(tmp_path),
    )
    expected = [
        (3, "database"),
        (4, "database"),
        *((i, "ungrouped") for i in range(1, 5)),
    ]
    assert_rows(violations.select("packet_id", "rid"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/malformed_rules").select("rule_id"), [(3,)]
    )
    assert "malformed prefix" in caplog.text


def test_tightened_rules_still_allow_previously_allowed_packets(spark, odd_dir):
    *input_tables, allow_rules = read_tables(
        spark, odd_dir, "packets", "mac_to_rid", "vm_groups", "allow_rules"
    )
    tightened = policy.tightened_rules(*input_tables, allow_rules).drop("packet_count")
    assert not tightened.subtract(allow_rules).isEmpty()
    original_violations = policy.violations(*input_tables, allow_rules)
    assert_rows(
        policy.violations(*input_tables, tightened), collect_rows(original_violations)
    )


def test_removing_redundant_rules_preserves_verdicts(table):
    rng = random.Random(9)
    ports = [None, 0, 21, 22, 23, 127, 128, 65535]
    prefixes = [None, "0.0.0.0/0", "10.0.0.0/8", "10.1.0.0/16", "10.1.0.1/32"]
    allow_rules = [
        (
            rule_id,
            rule_id % 20,
            protocol,
            *rng.choices(ports, k=2),
            rng.choice(prefixes),
        )
        for rule_id, protocol in enumerate(rng.choices([None, "tcp"], k=200))
    ]
    headers = [
        {"protocol": protocol, "dst_port": port, "src_ip": src_ip}
        for protocol in ("tcp", "udp", None)
        for port in (*ports, 100)
        for src_ip in ("10.1.0.1", "10.1.9.9", "10.9.0.0", "192.0.2.1", None)
    ]
    input_tables = (
        table(
            "packets",
            [packet(packet_id, **header) for packet_id, header in enumerate(headers)],
        ),
        table("mac_to_rid", [("m1", f"vm{group_id}") for group_id in range(20)]),
        table("vm_groups", [(f"vm{group_id}", group_id) for group_id in range(20)]),
    )
    all_rules = table("allow_rules", allow_rules)
    redundant_ids = {row.rule_id for row in policy.redundant_rules(all_rules).collect()}
    pruned = table(
        "allow_rules", [rule for rule in allow_rules if rule[0] not in redundant_ids]
    )
    assert len(redundant_ids) > 20
    assert policy.redundant_rules(pruned).isEmpty()
    original_violations = policy.violations(*input_tables, all_rules)
    assert_rows(
        policy.violations(*input_tables, pruned), collect_rows(original_violations)
    )
