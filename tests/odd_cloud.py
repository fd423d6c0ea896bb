"""Generate a small cloud dataset with edge cases and data quality issues.

All names, addresses and payloads are synthetic test data, including the malicious and
deliberately corrupted ones. Timestamps cluster around window boundaries, and the rows are
skewed toward one VM and one source.
"""

from __future__ import annotations

import math
import random
from datetime import datetime
from itertools import count

from fleetgauge.functions.times import HOUR, MINUTE, SECOND
from fleetgauge.plans.defaults import SHARED_PROXY, WEB_SERVER
from tests.builders import MICROSECOND, at, flow, packet, sample

RIDS = [
    WEB_SERVER,
    SHARED_PROXY,
    *(f"{index % 16:x}-vm{index}" for index in range(2, 24)),
]
MACS = [f"02:00:00:00:00:{index:02x}" for index in range(30)]
ATTACKER_IP = "203.0.113.77"

_EDGE_CASE_MACS = [
    "02:00:00:00:00:0A",
    "02-00-00-00-00-0a",
    "0200.0000.000a",
    "00:00:00:00:00:03",
    "ff:ff:ff:ff:ff:ff",
    "02:00:00:00:00:01\n",
    " 02:00:00:00:00:01",
    "02:00:00",
    "",
]
_SOURCE_IPS = [
    "10.0.0.9",
    "010.1.2.3",
    "10.255.0.1",
    "192.0.2.7",
    "10.0.0.256",
    "2001:db8::1",
    "",
]
_PAYLOADS = [
    "GET /?PAGE_ID=20 HTTP/1.1",
    "GET /%69nj%45ct?a=%2569+%zz%0A% HTTP/1.1",
    "POST /page%5Fid%3d2/inject HTTP/1.0\r\n",
    "get /inject HTTP/1.1",
    "İNJECT \U0001f600 50%_off \\ $(x)",
    "page_",
    "id=2",
    "in",
    "J",
    "ect and a long tail after it",
    "x" * 70_000 + "InJeCt",
    "",
]
_FIRST_MINUTE, _LAST_MINUTE = -16 * 60, 60


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    packets = _inject_data_issues(rng, _generate_packets(rng), "packet_id")
    return {
        "samples": _inject_data_issues(
            rng, _generate_samples(rng), "counter_name", resend=True
        ),
        "flows": _inject_data_issues(rng, _generate_flows(rng), resend=True),
        "packets": packets,
        "packet_labels": [
            (packet_id, packet_id % 2) for packet_id in range(0, len(packets), 3)
        ],
        **_generate_inventory(rng),
        **_rules(rng),
    }


def _inject_data_issues(
    rng: random.Random, rows: list[dict], *non_null_columns: str, resend: bool = False
) -> list:
    """Inject nulls, shifted arrival times and duplicates, then shuffle the rows."""
    delays = [SECOND] * 30 + [
        10 * MINUTE,
        HOUR,
        HOUR + MICROSECOND,
        5 * HOUR,
        -HOUR,
        -2 * HOUR,
    ]
    for row in rows:
        row["recorded_at"] += rng.choice(delays)
        for column in row:
            if column not in (*non_null_columns, "recorded_at") and rng.random() < 0.02:
                row[column] = None
    duplicates = rng.choices(rows, k=len(rows) // 20)
    if resend:
        duplicates += [
            {**row, "recorded_at": row["recorded_at"] + 20 * HOUR}
            for row in duplicates[::2]
        ]
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _jittered_timestamp(rng: random.Random, minute: int) -> datetime:
    return at(minute) + rng.choice(
        [0 * MICROSECOND, 0 * MICROSECOND, MICROSECOND, -MICROSECOND, 30 * SECOND]
    )


def _generate_samples(rng: random.Random) -> list[dict]:
    rows = []
    for index, rid in enumerate([*RIDS, WEB_SERVER.upper(), "volume-1"]):
        step = 1 if rid == SHARED_PROXY else 10
        end_minute = -5 * 60 if index == 5 else _LAST_MINUTE
        for minute in range(_FIRST_MINUTE, end_minute, step):
            if (minute // 40 + index) % 11 == 0:
                continue
            wave = 60 + 45 * math.sin(minute / 90 + index % 3) + rng.uniform(-4, 4)
            baseline = {6: 1.5, 7: rng.uniform(0, 2), 8: 20 + rng.random()}.get(
                index, wave
            )
            outliers = (
                [math.nan, math.inf, -math.inf] if index == 9 else [-1.0, 0.0, 130.0]
            )
            volume = rng.choice(outliers) if rng.random() < 0.02 else round(baseline, 2)
            rows.append(
                sample(rid, volume, _jittered_timestamp(rng, minute - minute % 2))
            )
            if minute % (6 * step) == 0:
                meter = rng.choice(["memory_used", "net_out_bytes", "disk_write_bytes"])
                rows.append(
                    sample(
                        rid,
                        float(minute % 500),
                        _jittered_timestamp(rng, minute),
                        meter,
                    )
                )
    return rows + [
        sample(WEB_SERVER, 1.0, at(), meter) for meter in ("CPU_Util", "a/b =*", "")
    ]


def _generate_flows(rng: random.Random) -> list[dict]:
    pairs = [
        (rng.choice(MACS[:6] + MACS[8:14]), rng.choice(MACS[:14])) for _ in range(30)
    ]
    pairs += [
        (mac, MACS[1]) for mac in MACS[:6] + MACS[8:14] + MACS[24:] + _EDGE_CASE_MACS
    ]
    pairs += [(MACS[0], mac) for mac in MACS[:6] + _EDGE_CASE_MACS[:4]]
    pairs += [(replica, backend) for replica in MACS[14:17] for backend in MACS[17:20]]
    rows = [
        flow(*pair, round(rng.uniform(0, 900), 1), _jittered_timestamp(rng, minute))
        for pair in pairs
        for start in rng.sample(range(_FIRST_MINUTE, _LAST_MINUTE, 30), 12)
        for minute in range(start, start + 16, 5)
    ]
    outliers = (math.nan, math.inf, 1e15, -5.0, 0.0)
    return rows + [
        flow(MACS[20], MACS[21], value, at(-70 * n)) for n, value in enumerate(outliers)
    ]


def _generate_packets(rng: random.Random) -> list[dict]:
    ids, rows = count(), []
    for minute in (-300, -299, -60, 0):
        for port in range(60):
            ts = (
                at(minute, rng.choice([-1, 0, 0, 0.5, 1, 2, 3]))
                + rng.randint(0, 1) * MICROSECOND
            )
            target = {"dst_port": port} if minute else {"dst_ip": f"10.0.1.{port}"}
            rows.append(
                packet(
                    next(ids), ts, src_ip=ATTACKER_IP, dst_mac=MACS[port % 2], **target
                )
            )
    for _ in range(150):
        start = at(rng.randrange(-180, 60, 20), -2)
        connection = {
            "src_ip": rng.choice(_SOURCE_IPS),
            "src_port": rng.randrange(40000, 40008),
            "dst_port": rng.choice([80, 80, 80, 22, 443, 3306, 0, 65535]),
            "dst_mac": rng.choice(MACS + _EDGE_CASE_MACS[:2]),
            "protocol": rng.choice(["tcp"] * 6 + ["udp", "icmp", "TCP", "*"]),
        }
        rows.append(packet(next(ids), start, **connection))
        for _ in range(rng.randrange(5)):
            ts = start + rng.choice(
                [-MICROSECOND, 0 * MICROSECOND, 5 * SECOND, 5 * SECOND + MICROSECOND]
            )
            segment = {
                "payload": rng.choice(_PAYLOADS),
                "tcp_seq": 16 ** rng.randrange(10),
            }
            rows.append(packet(next(ids), ts, **connection, **segment))
    return rows


def _generate_inventory(rng: random.Random) -> dict[str, list]:
    projects = ["web", "web", "web", "Web", "web ", 'say "h\\i" é', None]
    vm_info = [
        {
            "rid": rid,
            "project": rng.choice(projects),
            "user_name": rng.choice(["user-a", "user-b", None]),
            "hostname": rng.choice(["host-1", "host-1", "host-2", "host-3", None]),
            "region_name": rng.choice(["east", "east", "west", None]),
            "vcpus": rng.choice([1, 4, 8, None]),
            "image": rng.choice(["web", "db", None]),
        }
        for rid in RIDS
        if rid != RIDS[3]
    ]
    ids = [
        (device_id, rid)
        for device_id, rid in enumerate(RIDS, start=-1)
        if rid != RIDS[4]
    ]
    secondary_nics = [
        (MACS[24], WEB_SERVER),
        (MACS[25], SHARED_PROXY),
        (MACS[2], RIDS[10]),
    ]
    return {
        "vm_info": vm_info + vm_info[:4],
        "rid_to_id": ids + [(2**40, WEB_SERVER), (101, RIDS[11]), (102, "ghost")],
        "mac_to_rid": [
            *zip(MACS, RIDS[:-1]),
            *secondary_nics,
            (MACS[26], None),
            (MACS[1], None),
        ],
    }


def _rules(rng: random.Random) -> dict[str, list]:
    port_ranges = [
        (None, None),
        (22, 22),
        (80, 80),
        (80, 443),
        (None, 80),
        (443, None),
        (0, 65535),
    ]
    prefixes = [
        None,
        "0.0.0.0/0",
        "10.9.9.9/8",
        "10.0.0.0/7",
        "10.0.0.9/32",
        "10.0.0.0/33",
        "",
    ]
    allow_rules = [
        (
            rule_id,
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            rng.choice([None, "tcp", "tcp", "udp", "*"]),
            *rng.choice([*port_ranges, (90, 80)]),
            rng.choice(prefixes),
        )
        for rule_id in range(60)
    ]
    return {
        "allow_rules": allow_rules
        + [(100 + rule[0], *rule[1:]) for rule in allow_rules[:8]],
        "vm_groups": [
            (rng.choice([*RIDS, "ghost"]), rng.randint(1, 7)) for _ in range(40)
        ],
        "inspect_rules": [
            (1, "reject", "tcp", 80, None, "INJECT", True, None, None, "folded"),
            (2, "alert", None, None, None, "inject", None, None, None, None),
            (3, "alert", None, None, "PA", "%_off \\ $(", False, None, None, "signs"),
            (4, "alert", None, None, None, "", True, 30, 3600, "empty text"),
            (5, "drop", "tcp", None, "S", None, None, 10, 2, "flood"),
            (6, "drop", None, 22, None, "in", False, 0, 1, "both kinds"),
            (7, "drop", None, None, None, None, None, 1, 0, "no window"),
        ],
    }
