from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from fleetgauge.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_sequences,
)
from fleetgauge.llm.tokens import default_tokenizer_file
from tests.llm.corpora import collect_multiset, frame, edge_case_documents, prose


def gapless_sequences(chunks, capacity: int) -> dict:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length)):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence), initial=0
        )
        assert [chunk.offset for chunk in sequence] == offsets
        assert total_length <= capacity
    return sequences


def test_best_fit_selects_fullest_bin_with_capacity():
    assert best_fit([6, 7, 3, 4, 2, 9], 10) == ([0, 1, 1, 0, 4, 5], [0, 0, 7, 6, 0, 0])


@pytest.mark.parametrize(("group_items", "waste"), [(100_000, 1.005), (60, 1.03)])
def test_packs_all_items_within_waste_limit(spark, group_items, waste):
    rng = random.Random(10)
    rows = [(n, min(512, int(rng.expovariate(1 / 90)))) for n in range(1500)]
    items_df = frame(
        spark, {"n": "int64", "length": "int64"}, rows, ["item", "offset", "bin"]
    )
    packed = pack_sequences(items_df, 512, group_items=group_items, fan_in=3).collect()
    assert sorted((row.n, row.length, row.item) for row in packed) == [
        (*r, "extra") for r in rows
    ]
    assert (
        len(gapless_sequences(packed, 512))
        <= waste * sum(length for _, length in rows) / 512
    )


def test_merges_underfull_bins_across_groups(spark):
    items_df = frame(spark, {"length": "int32"}, [(1,)] * 100)
    assert (
        len(
            gapless_sequences(
                pack_sequences(items_df, 100, group_items=12, fan_in=3).collect(), 100
            )
        )
        == 1
    )


def test_unpackable_rows_get_null_sequence_id_and_offset(spark):
    packed_df = pack_sequences(
        frame(spark, {"length": "int64"}, [(None,), (-1,), (11,)]), 10
    )
    assert collect_multiset(packed_df, "sequence_id", "offset") == {(None, None): 3}


def test_sequences_contain_all_document_chunks(documents, tokenizer):
    rng = random.Random(11)
    rows = [
        (n, prose(rng, rng.randrange(60))) for n in range(60)
    ] + edge_case_documents()
    rows += [(100 + n_words, " a" * n_words) for n_words in (62, 63, 64, 127)]
    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "").ids + [0]
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            expected[
                doc_id, chunk_index, max(0, stop - 64), *ids[max(0, stop - 64) : stop]
            ] += 1
    packed_df = pack_sequences(
        chunk_documents(documents(rows, "length"), default_tokenizer_file(), 64), 64
    )
    chunks = packed_df.collect()
    actual = (
        (c.doc_id, c.piece, c.start, *np.frombuffer(c.ids, "<u4").tolist())
        for c in chunks
    )
    assert Counter(actual) == expected
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(chunk.ids for chunk in sequence)
        for sequence_id, sequence in gapless_sequences(chunks, 64).items()
    }


def test_empty_input_returns_no_rows(documents):
    assert (
        pack_sequences(
            chunk_documents(documents([]), default_tokenizer_file(), 64), 64
        ).count()
        == 0
    )
