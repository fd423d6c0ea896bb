from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fleetgauge.llm.winnowing import benchmark_overlap, drop_contaminated, winnow
from fleetgauge.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.corpora import collect_multiset, frame, edge_case_documents, prose

ITEMS = {"item_id": "int64", "text": "string"}


def tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_window_matches(rows, items) -> Counter:
    item_ids_by_window = defaultdict(set)
    expected = Counter()
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 9)) if words else ():
            item_ids_by_window[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (window := words[start : start + length]) in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window] - {None}
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            frozenset(hit_positions),
            tuple(sorted(matched_ids)),
        ] += 1
    return expected


@pytest.mark.parametrize("gram_words", [2, 6, 10])
def test_benchmark_overlap_matches_brute_force(spark, documents, gram_words):
    rng = random.Random(gram_words)
    items = [(n, prose(rng, rng.choice([2, 5, 7, 9, 10, 11, 40]))) for n in range(40)]
    items += [
        (50, items[0][1]),
        (50, "la " * 14),
        (51, "One!"),
        (None, "a-b"),
        (52, None),
        (53, "?"),
    ]
    items += [items[1], (54, prose(rng, 60, ["x", "y"]))]
    rows = [
        (1000, "LA, " * 300),
        (1001, prose(rng, 300, ["x", "y"])),
        *edge_case_documents(),
    ]
    for doc_id in range(150):
        passage = rng.choice(items[:40])[1].split()[rng.choice([0, 0, 1]) :][
            : rng.randint(8, 25)
        ]
        padding = (prose(rng, rng.choice([0, 1, 20])) for _ in range(2))
        rows.append(
            (
                doc_id,
                f" {rng.choice([' ', ', ', '_']).join(passage)} ".join(padding).strip(),
            )
        )
    benchmark = frame(spark, ITEMS, items, ["length"])
    overlap = benchmark_overlap(
        documents(rows, "n_hit", "item_id"), benchmark, 10, gram_words
    )
    actual = Counter()
    for row in overlap.collect():
        hit_positions = frozenset(
            position for span in row.spans for position in range(*span)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, hit_positions, tuple(row.item_ids)
        ] += 1
    assert actual == brute_force_window_matches(rows, items)


def test_winnow_selects_about_one_third_of_k_grams():
    words = Words.split(pa.array([prose(random.Random(1), 30_000)]), ALPHANUMERIC_TABLE)
    _, positions, _ = winnow(words, words.hashes(), 10, 6)
    assert len(set(positions)) == pytest.approx(10_000, rel=0.05)


def test_drops_contaminated_rows_and_preserves_columns(spark, documents):
    rows = [
        (1, "the answer is 42."),
        (1, "the answer"),
        (2, "is 42"),
        (None, "Answer is 42"),
        (3, None),
    ]
    clean_df = drop_contaminated(
        documents(rows, "finding"), frame(spark, ITEMS, [(1, "answer is 42")])
    )
    assert collect_multiset(clean_df) == Counter((*rows[n], "extra") for n in (1, 2, 4))


def test_empty_tables(spark, documents):
    assert (
        drop_contaminated(documents([(1, "a")]), frame(spark, ITEMS, [])).count() == 1
    )
    assert (
        benchmark_overlap(documents([]), frame(spark, ITEMS, [(1, "a")])).count() == 0
    )
