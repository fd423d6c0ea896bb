"""Test links, connection graphs and their JSON documents against hand-computed results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, lit

from fleetgauge.functions.times import TimeWindow
from fleetgauge.graph import ego
from fleetgauge.jobs import connection_graphs
from fleetgauge.operators import links, skew
from fleetgauge.operators.inventory import mac_ids
from fleetgauge.plans.staging import stage_archive
from fleetgauge.session import session_setting
from fleetgauge.sinks.documents import write_document
from fleetgauge.sources.tables import Inventory
from tests.builders import at, flow, sample
from tests.compare import assert_rows

WINDOW = TimeWindow(at(-120), at())

# 1 to 5 are VMs; 88 and 99 have an id but report no CPU; 7 has an interface but no id.
VMS, IDS = range(1, 6), (1, 2, 3, 4, 5, 88, 99)
LINKS = [
    (1, 2, 1.0),
    (2, 1, 2.0),
    (3, 1, 3.0),
    (2, 3, 4.0),
    (3, 4, 5.0),
    (1, 99, 6.0),
    (1, 1, 7.0),
]
MEMBERS = {
    1: [1, 2, 3],
    2: [1, 2, 3],
    3: [1, 2, 3, 4],
    4: [3, 4],
    5: [5],
    88: [],
    99: [1],
}


def links_among(members: list[int]) -> list[tuple]:
    return sorted(link for link in LINKS if link[0] in members and link[1] in members)


def expected_document(members: list[int]) -> dict:
    metadata = {"project": None, "user": 'a "b" \\ é', "hostname": "host"}
    return {
        "vms": [
            {"id": n, "vmid": f"vm{n}", "cpu_utilization": n / 2, **metadata}
            for n in members
        ],
        "links": [dict(zip(ego.LINK_COLUMNS, link)) for link in links_among(members)],
    }


@pytest.fixture(scope="module")
def cloud(table):
    inventory = Inventory(
        table("vm_info", [(f"vm{n}", None, 'a "b" \\ é', "host") for n in (*IDS, 1)]),
        table("rid_to_id", [(n, f"vm{n}") for n in IDS]),
        table("mac_to_rid", [(f"m{n}", f"vm{n}") for n in (*IDS, 7)]),
    )
    traffic = [*LINKS, (88, 88, 9.0), (7, 1, 8.0)]
    return (
        table("samples", [sample(f"vm{n}", n / 2, at()) for n in VMS]),
        table(
            "flows",
            [flow(f"m{src}", f"m{dst}", bandwidth) for src, dst, bandwidth in traffic],
        ),
        inventory,
    )


def test_link_bandwidth_is_sum_of_mac_pair_means(table):
    known_flows = [("a", "c", 10.0), ("a", "c", 20.0), ("b", "c", 5.0), ("c", "a", 4.0)]
    unmatched_flows = [("00:00:00:00:00:ff", "c", 9.0), ("no address", "c", 1.0)]
    mac_to_id = mac_ids(
        table("mac_to_rid", [("a", "vm1"), ("b", "vm1"), ("c", "vm2")]),
        table("rid_to_id", [(1, "vm1"), (2, "vm2")]),
    )
    edges = links.device_links(
        links.pair_means(table("flows", known_flows + unmatched_flows)), mac_to_id
    )
    assert_rows(edges.drop("link_type"), [(1, 2, 20.0), (2, 1, 4.0), (255, 2, 9.0)])


@pytest.mark.parametrize("centre", [1, 5, 88, 99, 7])
def test_ego_graph_contains_adjacent_vms_and_induced_links(cloud, centre):
    members = MEMBERS.get(centre, [])
    graph = ego.build_connection_graph(*cloud, f"vm{centre}", WINDOW)
    assert_rows(graph.vms.select("id"), [(member,) for member in members])
    assert_rows(graph.links, links_among(members))


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("limit", [0, 2])
def test_graph_is_unchanged_when_filter_pushdown_limit_is_exceeded(
    cloud, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_FILTER_VALUES", limit)
    assert_rows(
        ego.build_connection_graph(*cloud, "vm1", WINDOW).links, links_among(MEMBERS[1])
    )


def test_fleet_wide_graphs_match_per_vm_graphs(cloud):
    expected = [
        (centre, *link) for centre in IDS for link in links_among(MEMBERS[centre])
    ]
    assert_rows(ego.build_all_connection_graphs(*cloud, WINDOW).links, expected)


@pytest.mark.parametrize("centre", [1, 88])
def test_output_is_compact_json_preserving_nulls_and_empty_arrays(
    spark, cloud, tmp_path, centre
):
    samples, flows, inventory = cloud
    output_path = tmp_path / f"connection_vm{centre}.json"
    output_path.write_text("earlier" * 1000)
    paths = stage_archive(samples, "cpu_util", WINDOW, flows)
    connection_graphs.publish_vm_graph(
        spark, paths, f"vm{centre}", inventory, str(tmp_path), at()
    )
    expected = json.dumps(
        expected_document(MEMBERS[centre]), separators=(",", ":"), ensure_ascii=False
    )
    assert output_path.read_text(encoding="utf-8") == expected


def test_multi_partition_document_is_complete_and_ordered(spark, cloud, tmp_path):
    vms = ego.build_connection_graph(*cloud, "vm5", WINDOW).vms
    chain = (
        spark.range(500).select("id", col("id") + 1, lit(1.0)).toDF(*ego.LINK_COLUMNS)
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_document(ego.ConnectionGraph(vms, chain), str(tmp_path / "graph.json"))
    document = json.loads((tmp_path / "graph.json").read_text(encoding="utf-8"))
    assert [link["source"] for link in document["links"]] == list(range(500))


def test_rerun_overwrites_both_datasets(spark, cloud, tmp_path):
    for vmid in ("vm1", "vm4"):
        graph = ego.build_connection_graph(*cloud, vmid, WINDOW)
        connection_graphs.publish_graph_datasets(graph, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/vms").select("id"), [(3,), (4,)])
    assert_rows(spark.read.parquet(f"{tmp_path}/links"), [(3, 4, 5.0)])


@pytest.mark.parametrize(("items_per_piece", "most_pieces"), [(100, 1), (3, 4)])
def test_pieces_reassemble_into_full_document(
    spark, cloud, tmp_path, items_per_piece, most_pieces
):
    connection_graphs.publish_fleet_documents(
        *cloud, str(tmp_path), at(), items_per_piece
    )
    rows = (
        spark.read.parquet(f"{tmp_path}/connection_documents")
        .orderBy("piece")
        .collect()
    )
    assert max(row.piece_count for row in rows) == most_pieces
    for centre, members in MEMBERS.items():
        pieces = [row for row in rows if row.vmid == f"vm{centre}"]
        assert [row.piece for row in pieces] == list(
            range(1, pieces[0].piece_count + 1)
        )
        for field, expected in expected_document(members).items():
            actual = [
                item for row in pieces for item in json.loads(row.document)[field]
            ]
            assert sorted(actual, key=lambda item: tuple(item.values())[:2]) == expected
