from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from fleetgauge.llm.top_k import quantise, top_k_inner_products
from tests.llm.corpora import collect_multiset, frame

COLUMNS = {"vec_id": "int64", "vector": pa.list_(pa.int64())}


def brute_force_top_k(queries, candidates, k: int) -> Counter:
    expected = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        expected.update(
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        )
    return expected


@pytest.mark.parametrize(
    ("largest", "block_rows"), [(1, 10_000), (100, 150), (2**28, 10_000)]
)
def test_top_k_matches_brute_force(spark, largest, block_rows):
    rng = random.Random(largest)
    centroids = [[rng.randint(-largest, largest) for _ in range(37)] for _ in range(12)]
    vectors = [
        [x + rng.randint(-1, 1) for x in rng.choice(centroids)] for _ in range(300)
    ]
    vectors += [[rng.randint(-largest, largest) for _ in range(37)] for _ in range(100)]
    rows = list(enumerate([*vectors, *[centroids[0]] * 150, [0] * 37]))
    rng.shuffle(rows)
    queries = [row for row in rows if row[0] % 10 == 0]
    input_dfs = (frame(spark, COLUMNS, input_rows) for input_rows in (queries, rows))
    result = top_k_inner_products(*input_dfs, 5, block_rows, block_dimensions=8)
    assert collect_multiset(result) == brute_force_top_k(queries, rows, 5)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, 5, 9]), (4, [-1, 5, 9])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1, 1]), (7, [2**40, 1])]
    vectors_df = frame(
        spark, COLUMNS, valid_rows + invalid_rows, ["row", "score", "rank"]
    )
    assert collect_multiset(
        top_k_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(valid_rows, valid_rows, 9)


def test_quantise_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, None, math.nan, math.inf, -math.inf, 1e30]
    vectors_df = frame(spark, {"v": pa.list_(pa.float32())}, [(values,)])
    assert vectors_df.select(quantise("v", 256)).first()[0] == [128, -1, *[None] * 5]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = frame(spark, COLUMNS, [(1, [1])])
    empty_df = frame(spark, COLUMNS, [])
    assert top_k_inner_products(vectors_df, empty_df, 5).count() == 0
    assert top_k_inner_products(empty_df, vectors_df, 5).count() == 0
