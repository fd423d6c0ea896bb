from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from fleetgauge.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_links,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    collect_multiset,
    apply_random_edits,
    frame,
    edge_case_documents,
    prose,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def near_duplicate_clusters(values, max_distance: int) -> set[frozenset]:
    return connected_components(
        values,
        ((a, b) for a in values for b in values if (a ^ b).bit_count() <= max_distance),
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    originals = [prose(rng, 400) for _ in range(8)]
    texts = [
        apply_random_edits(rng, text, edits)
        for text in originals
        for edits in (0, 0, 1, 1, 2, 3, 40)
    ]
    return [*enumerate(texts), *edge_case_documents()]


def test_groups_match_brute_force(documents, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    expected = Counter()
    for cluster in near_duplicate_clusters({value for _, value in fingerprints}, 3):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in cluster
        ]
        min_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, to_signed_int64(value), min_id) for doc_id, value in members
        )
    groups_df = find_near_duplicate_groups(
        documents(rows, "fingerprint", "component_id", "text_hash")
    )
    assert (
        collect_multiset(groups_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert (
        len({min_id for *_, min_id in expected})
        < len({value for _, value in fingerprints}) - 8
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprint_links_form_expected_connected_components(
    spark, either_key_size, distance
):
    rng, values = random.Random(distance), {0, 7, 2**64 - 1, 2**63, 7 << 61}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    values |= {0xABCDEF << 20 ^ low_bits for low_bits in range(64)}
    fingerprints_df = frame(
        spark, {"fingerprint": "int64"}, [(to_signed_int64(value),) for value in values]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in build_fingerprint_links(fingerprints_df, 5000, distance).collect()
    ]
    assert connected_components(values, edges) == near_duplicate_clusters(
        values, distance
    )


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    text = prose(random.Random(2), 50)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (None, text),
        (8, None),
        (7, ""),
        (None, "on its own"),
    ]
    deduped_df = drop_near_duplicates(documents(rows, "finding", "count"))
    assert collect_multiset(deduped_df) == Counter(
        (*row, "extra", "extra") for row in (rows[1], rows[5], rows[6])
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).count() == 0
