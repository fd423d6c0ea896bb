from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm import suffix_tree
from fleetgauge.llm.branches import encode_histories
from fleetgauge.llm.contexts import (
    DISCOUNT,
    find_frequent_keys,
    find_frequent_candidates,
    count_pairs,
    tokenize_texts,
)
from fleetgauge.llm.key_index import KeyIndex
from fleetgauge.llm.suffix_tree import INTERPOLATION_WEIGHTS, fit_suffix_tree
from tests.llm.corpora import VOCABULARY, edge_case_documents, prose

END = b""


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


class ReferenceSuffixTree:
    """Reference implementation of the suffix tree model, storing all contexts in dictionaries."""

    def __init__(self, texts, depth: int) -> None:
        self.depth = depth
        self.after = defaultdict(Counter)
        self.trust = {}
        for text in texts:
            for history, token in self.positions(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        for context in sorted(self.after, key=len)[1:]:
            if self.totals[context] >= 5:
                gain, weight = max(
                    (self.gain(context, weight), weight)
                    for weight in INTERPOLATION_WEIGHTS
                )
                self.trust[context] = weight if gain >= 3 else 0

    def positions(self, text):
        padded = [END, *tokens(text)]
        return [
            (tuple(padded[max(0, i - self.depth) : i]), padded[i])
            for i in range(1, len(padded))
        ]

    def gain(self, context, weight: float) -> float:
        self.trust[context] = weight
        return sum(
            count
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, count in self.after[context].items()
        )

    def chance(self, context, token, n_held_out: int = 0) -> float:
        if context and not self.trust.get(context):
            return self.chance(context[1:], token, n_held_out)
        counts = self.after[context]
        total = self.totals[context] - n_held_out
        count = counts[token] - n_held_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff_mass = DISCOUNT * (len(counts) - (n_held_out and not count)) / total
        backoff_prob = self.chance(context[1:], token, n_held_out)
        weight = self.trust[context]
        context_prob = max(count - DISCOUNT, 0) / total + backoff_mass * backoff_prob
        return weight * context_prob + (1 - weight) * backoff_prob

    def describe(self, text) -> tuple:
        positions = self.positions(text)
        return (
            len(positions),
            sum(token in self.after[()] for _, token in positions),
            sum(math.log10(self.chance((), token)) for _, token in positions),
            sum(math.log10(self.chance(*position)) for position in positions),
        )


def random_text_with_phrases(rng: random.Random) -> str:
    """Interleave random words with phrases whose last word depends on the word three tokens back."""
    phrases = ["cats in the house", "Fish in the water", "the the the"]
    return " ".join(
        f"{prose(rng, 2, VOCABULARY[:40])} {rng.choice(phrases)}" for _ in range(6)
    )


@pytest.mark.parametrize(("min_share", "fan_in"), [(1e-5, 256), (0.01, 3), (1.0, 256)])
def test_scores_match_reference_model(documents, monkeypatch, min_share, fan_in):
    monkeypatch.setattr(suffix_tree, "FAN_IN", fan_in)
    rng = random.Random(8)
    train_rows = [
        (n, random_text_with_phrases(rng)) for n in range(150)
    ] + edge_case_documents(200)
    eval_rows = [
        (n, f"{random_text_with_phrases(rng)} unseen-word-of-many-bytes")
        for n in range(20)
    ] + edge_case_documents()
    reference = ReferenceSuffixTree([text for _, text in train_rows], 4)
    assert reference.trust[b"cats", b"in", b"the"] > 0.5
    assert 0 in reference.trust.values()

    model = fit_suffix_tree(documents(train_rows, "count"), min_share=min_share)
    assert model.train_tokens == reference.totals[()]
    n_branch_contexts = sum(
        row.contexts for df in model.branches.values() for row in df.collect()
    )
    assert (model.tree.trust > 0).sum() + n_branch_contexts == sum(
        map(bool, reference.trust.values())
    )
    actual = sorted(
        map(tuple, model.score(documents(eval_rows, "score")).collect()), key=str
    )
    expected = sorted(
        ((doc_id, *reference.describe(text)) for doc_id, text in eval_rows), key=str
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_learns_rare_contexts_in_large_corpus(documents):
    # Synthetic corpus of 700,000 tokens with two phrases, each below 1e-5 relative frequency.
    phrases = ["cats in the house", "fish in the water"]
    train_texts = ["tick tock " * 3500] * 100 + phrases * 5
    eval_texts = [*phrases, "cats in the water"]
    reference = ReferenceSuffixTree(train_texts, 4)

    model = fit_suffix_tree(documents(list(enumerate(train_texts))))
    actual = [
        row.score
        for row in sorted(model.score(documents(list(enumerate(eval_texts)))).collect())
    ]
    assert actual[0] > actual[2] + 1
    assert actual == pytest.approx(
        [reference.describe(text)[3] for text in eval_texts], rel=1e-9
    )
    empty_text_row = model.score(documents([(1, "")])).first()
    assert empty_text_row.score == pytest.approx(reference.describe("")[3], rel=1e-9)


def test_scores_match_reference_across_multiple_branch_waves(
    spark, documents, monkeypatch
):
    rng = random.Random(10)
    texts = [random_text_with_phrases(rng) for _ in range(150)]
    reference = ReferenceSuffixTree(texts, 4)
    tokens_per_shard = reference.totals[()] // (
        2 * spark.sparkContext.defaultParallelism + 1
    )
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", tokens_per_shard)

    docs_df = documents(list(enumerate(texts)))
    model = fit_suffix_tree(docs_df, min_share=0.05)
    assert len(model.branches) == 3
    actual = [row.score for row in sorted(model.score(docs_df).collect())]
    assert actual == pytest.approx(
        [reference.describe(text)[3] for text in texts], rel=1e-9
    )


@pytest.mark.parametrize(("sieve_bytes", "is_full"), [(1 << 20, False), (1, True)])
def test_prefilters_reduce_shuffle_without_false_negatives(
    documents, monkeypatch, sieve_bytes, is_full
):
    monkeypatch.setattr(suffix_tree, "MAX_SIEVE_BYTES", sieve_bytes)
    rng = random.Random(11)
    texts = [random_text_with_phrases(rng) for _ in range(150)]
    reference = ReferenceSuffixTree(texts, 4)
    docs_df = documents(list(enumerate(texts)))

    model = fit_suffix_tree(docs_df, min_share=1.0)
    actual = [row.score for row in sorted(model.score(docs_df).collect())]
    assert actual == pytest.approx(
        [reference.describe(text)[3] for text in texts], rel=1e-9
    )
    unseen_tokens, _ = tokenize_texts(
        pa.array([" ".join(f"unseen{n}" for n in range(5000))])
    )
    lookups = encode_histories(
        unseen_tokens, model.tree, 4, list(model.branches), model.sieves
    )
    assert (sum(len(positions) for _, positions, _ in lookups) > 50) == is_full


@pytest.mark.parametrize("size", [0, 1, 5000, 200_000])
def test_key_index_finds_only_indexed_keys(size):
    keys = np.random.default_rng(12).integers(0, 2**64, 2 * size + 1, np.uint64)
    assert KeyIndex(keys[:size]).find(keys).tolist() == [
        *range(size),
        *[-1] * (size + 1),
    ]


def test_next_token_probabilities_sum_to_one():
    rng = random.Random(9)
    reference = ReferenceSuffixTree(
        [random_text_with_phrases(rng) for _ in range(50)], 3
    )
    for context in reference.trust:
        probs = (
            reference.chance(context, token)
            for token in [*reference.after[()], b"unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_handles_empty_input(documents):
    model = fit_suffix_tree(documents([]))
    assert model.train_tokens == 0
    assert model.score(documents([])).count() == 0
    assert tuple(model.score(documents([(1, "a b")])).first()) == (1, 3, 0, 0.0, 0.0)


def test_branch_waves_share_one_input_scan(spark, documents, monkeypatch):
    rng = random.Random(13)
    rows_read = spark.sparkContext.accumulator(0)
    texts = [random_text_with_phrases(rng) for _ in range(150)]
    tokens_per_shard = sum(map(len, map(tokens, texts))) // (
        2 * spark.sparkContext.defaultParallelism + 1
    )
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", tokens_per_shard)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(list(enumerate(texts)))
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    model = fit_suffix_tree(docs_df, min_share=0.05)
    assert len(model.branches) == 3
    assert rows_read.value == 2 * len(texts)
    assert len(model.score(docs_df).collect()) == len(texts)
    assert rows_read.value == 3 * len(texts)


@pytest.fixture
def shuffled(monkeypatch):
    """Capture every shuffled payload as a deserialized Arrow table."""
    tables = []
    original_by_shard = suffix_tree._by_shard

    def by_shard_spy(payloads_df, shards):
        tables.extend(
            map(suffix_tree._deserialize_table, payloads_df.toArrow()["parcel"])
        )
        return original_by_shard(payloads_df, shards)

    monkeypatch.setattr(suffix_tree, "_by_shard", by_shard_spy)
    return tables


def test_fit_shuffles_each_branch_shard_once(documents, shuffled):
    rng = random.Random(15)
    model = fit_suffix_tree(
        documents([(n, random_text_with_phrases(rng)) for n in range(150)]),
        min_share=1.0,
    )
    n_shards = sum(df.count() for df in model.branches.values())
    assert sum("anchors" in table.column_names for table in shuffled) == n_shards > 0


def test_only_out_of_vocabulary_words_are_shuffled_as_hashes(
    documents, shuffled, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MAX_VOCABULARY_WORDS", 10)
    rng = random.Random(16)
    rows = [
        (n, random_text_with_phrases(rng)) for n in range(150)
    ] + edge_case_documents(200)
    reference = ReferenceSuffixTree([text for _, text in rows], 4)
    docs_df = documents(rows)

    model = fit_suffix_tree(docs_df, min_share=0.02)
    actual = sorted(row.score for row in model.score(docs_df).collect())
    assert actual == pytest.approx(
        sorted(reference.describe(text)[3] for _, text in rows), rel=1e-9
    )
    oov_batches = [
        table["rare"][0].as_py() for table in shuffled if "rare" in table.column_names
    ]
    oov_hashes = set().union(*oov_batches)
    vocab_hashes = model.vocabulary.value.words[1:].tolist()
    assert len(vocab_hashes) == 10
    assert oov_hashes and oov_hashes.isdisjoint(vocab_hashes)


def test_lookups_exclude_ids_and_edge_case_scores_match_reference(documents, shuffled):
    rng = random.Random(17)
    rows = [
        (n, random_text_with_phrases(rng)) for n in range(50)
    ] + edge_case_documents(200) * 2
    reference = ReferenceSuffixTree([text for _, text in rows], 4)
    docs_df = documents(rows)

    model = fit_suffix_tree(docs_df, min_share=1.0)
    actual = sorted(map(tuple, model.score(docs_df).collect()), key=str)
    expected = sorted(
        ((doc_id, *reference.describe(text)) for doc_id, text in rows), key=str
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]
    assert not any(
        {"doc_id", "text_hash"} & set(table.column_names) for table in shuffled
    )


@pytest.mark.parametrize("count", [127, 128, 2**15 - 1, 2**15, 2**31 - 1, 2**31])
def test_downcast_counts_sum_without_overflow(count):
    partial = count_pairs(np.array([7], np.uint64), np.array([200]), np.array([count]))
    merged = count_pairs(
        *(column.to_numpy() for column in pa.concat_tables([partial, partial]).columns)
    )
    assert merged.to_pylist() == [{"token": 7, "node": 200, "count": 2 * count}]


@pytest.mark.parametrize("size", [0, 3, 5000])
@pytest.mark.parametrize("floor", [0.01, 2, 4.5, 5])
def test_candidate_filter_retains_all_frequent_keys(size, floor):
    keys = np.random.default_rng(14).integers(0, 2000, size, np.uint64)
    frequent_keys, counts = find_frequent_keys(
        keys[find_frequent_candidates(keys, floor)], floor
    )
    expected = [
        item for item in sorted(Counter(keys.tolist()).items()) if item[1] >= floor
    ]
    assert list(zip(frequent_keys.tolist(), counts.tolist())) == expected
