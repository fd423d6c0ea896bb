"""Tests for the predefined corpus queries, run against the test tables."""

from __future__ import annotations

import base64
import hashlib
import html
import math
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from tests.llm.corpora import collect_multiset
from tests.llm.test_packing import gapless_sequences
from tests.llm.test_simhash import near_duplicate_clusters, reference_fingerprint
from tests.llm.test_suffix_tree import tokens
from tests.llm.test_top_k import brute_force_top_k
from tests.llm.test_winnowing import brute_force_window_matches


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_stored_rows(data_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def token_ids(texts, tokenizer):
    encodings = tokenizer.encode_batch(
        [text for _, text in texts], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 0] for (doc_id, _), encoding in zip(texts, encodings)
    }


def test_simhash_groups(spark, data_dir, texts):
    rows = queries.simhash_groups(spark, data_dir).collect()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = []
    for cluster in near_duplicate_clusters(set(fingerprints.values()), 3):
        members = [doc_id for doc_id, value in fingerprints.items() if value in cluster]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(members)) for doc_id in members
        ]
    assert sorted(rows) == sorted(expected)


def test_archived_pages(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "html")
    response_id_by_html = {page: page_id for page_id, page in pages}
    expected = Counter()
    for page_id, page in pages:
        digest = base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
        record_fields = (
            ("response", None)
            if response_id_by_html[page] == page_id
            else ("revisit", response_id_by_html[page])
        )
        expected[page_id, len(page.encode()), digest, *record_fields] += 1
    assert collect_multiset(queries.archived_pages(spark, data_dir)) == expected


def test_stored_token_ids(spark, data_dir, token_ids):
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (n, start, len(ids), token_ids_crc32(ids))
        for (n, ids), start in zip(token_ids.items(), starts)
    ]
    assert sorted(queries.stored_token_ids(spark, data_dir).collect()) == expected


def test_deduplicated_lines_have_unique_word_sets(spark, data_dir, texts):
    rows = sorted(queries.texts_without_repeated_lines(spark, data_dir).collect())
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in texts]
    word_sets = [
        frozenset(line.lower().split())
        for row in rows
        for line in row.text.splitlines()
    ]
    assert (
        len(set(word_sets))
        == len(word_sets)
        == sum(r.n_lines - r.n_same - r.n_similar for r in rows)
    )
    assert any(row.n_similar for row in rows)


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_data_dir):
    labels_df = queries.read_corpus_table(spark, large_data_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_data_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.held_out == (hash_bucket(row.doc_id, 4) == 2) for row in rows)
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )


def test_nearest_embeddings(spark, data_dir):
    embeddings = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert collect_multiset(queries.nearest_embeddings(spark, data_dir)) == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    rows = sorted(queries.language_model_scores(spark, data_dir).collect())
    train_counts = Counter(
        token for n, text in texts if hash_bucket(n, 10) for token in tokens(text)
    )
    total = train_counts.total()
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        counts = np.array([train_counts[token] for token in tokens(text)])
        unigram_score = np.log10(
            (counts + 0.1) / (total + 0.1 * (len(train_counts) + 1))
        ).sum()
        assert row[:5] == (
            doc_id,
            not hash_bucket(doc_id, 10),
            len(counts),
            (counts > 0).sum(),
            total,
        )
        assert row.base_score == pytest.approx(unigram_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_contamination(spark, data_dir, texts):
    matches = brute_force_window_matches(
        texts, read_stored_rows(data_dir, "benchmark", "item_id", "text")
    )
    expected = Counter()
    for doc_id, n_words, n_hit, _, item_ids in matches:
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0] += 1
    assert (
        collect_multiset(queries.benchmark_contamination(spark, data_dir)) == expected
    )


def test_page_texts_match_article_content(spark, data_dir):
    expected = Counter()
    for page_id, url, page in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, data_dir)) == expected


def test_packed_pieces(spark, data_dir, token_ids):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        c.ids_crc32 == token_ids_crc32(token_ids[c.doc_id][c.start :][: c.length])
        for c in chunks
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len(gapless_sequences(chunks, 2048)) <= math.ceil(total_tokens / 2048) + 1
