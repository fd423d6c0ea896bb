from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from fleetgauge.llm import line_dedup, tasks
from fleetgauge.llm.arrow_word_sets import ARROW_BACKEND
from fleetgauge.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpora import (
    VOCABULARY,
    collect_multiset,
    apply_random_edits,
    edge_case_documents,
    prose,
)


def brute_force_line_dedup(rows, threshold: Fraction) -> Counter:
    seen_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, n_same, n_similar = [], 0, 0
        for line in text.split("\n") if text else ():
            words = set(re.findall(r"[^ \t-\r]+", line.lower()))
            if words and words in seen_sets:
                n_same += 1
            elif words and any(
                len(words & s) >= threshold * len(words | s) for s in seen_sets
            ):
                n_similar += 1
            else:
                kept_lines.append(line)
            seen_sets.append(words)
        results[doc_id, text] = (
            text and "\n".join(kept_lines),
            len(kept_lines) + n_same + n_similar,
            n_same,
            n_similar,
        )
    return Counter((row[0], *results[row]) for row in rows)


@pytest.fixture(params=[None, ARROW_BACKEND], ids=["built_in", "arrow"])
def steps(request):
    return request.param


@pytest.mark.parametrize(
    ("threshold", "family_sets"), [("4/5", 64), ("4/5", 2), ("1/2", 8)]
)
def test_line_dedup_matches_brute_force(
    documents, monkeypatch, steps, threshold, family_sets
):
    monkeypatch.setattr(line_dedup, "FAMILY_SETS", family_sets)
    monkeypatch.setattr(line_dedup, "_WORDS_PER_TURN", 3000)
    rng = random.Random(4)
    originals = [
        prose(rng, rng.choice([1, 3, 4, 5, 9, 10, 25, 400])) for _ in range(60)
    ]
    lines = [
        apply_random_edits(rng, line, rng.choice([0, 1, 2, 30]))
        for line in rng.choices(originals, k=500)
    ]
    lines += [prose(rng, rng.randrange(12), VOCABULARY[:9]) for _ in range(200)]
    rng.shuffle(lines)
    rows = [(1000 - i, "\n".join(lines[i : i + 7])) for i in range(0, len(lines), 7)]
    rows += edge_case_documents()
    result = remove_duplicate_lines(
        documents(rows), float(Fraction(threshold)), True, steps
    )
    assert collect_multiset(result) == brute_force_line_dedup(rows, Fraction(threshold))


def test_threshold_is_inclusive_and_removed_lines_still_match(
    documents, without_broadcasts
):
    rows = [
        (1, "a b c d"),
        (2, "a b c d e\n\nD  C\tB A\nx y z"),
        (3, "a b c d e f\nx y z w\nx y z"),
    ]
    result = remove_duplicate_lines(documents(rows, "line", "finding", "text_hash"))
    assert result.columns == ["doc_id", "text", "line", "finding", "text_hash"]
    assert collect_multiset(result, "doc_id", "text", "finding") == Counter(
        [(1, "a b c d", "extra"), (2, "\nx y z", "extra"), (3, "x y z w", "extra")]
    )


def test_near_duplicate_cluster_scales_linearly_without_python_udfs(
    documents, monkeypatch
):
    saved = []

    def save_spy(df, **metrics):
        saved.append(
            (tasks.save(df, **metrics), df._jdf.queryExecution().optimizedPlan())
        )
        return saved[-1][0]

    monkeypatch.setattr(line_dedup, "save", save_spy)
    rng = random.Random(5)
    original = prose(rng, 60)
    rows = [(doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(3000)]
    assert collect_multiset(
        remove_duplicate_lines(documents(rows)).where("text != ''")
    ) == {rows[0]: 1}
    assert max(step.count for step, _ in saved) < 10 * len(rows)
    assert not any(
        re.search("Python|Pandas|Arrow", plan.toString()) for _, plan in saved
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_input_without_words_is_unchanged(documents, steps, rows):
    assert collect_multiset(
        remove_duplicate_lines(documents(rows), steps=steps)
    ) == Counter(rows)


def test_word_sets_match_across_bands_without_retokenizing(
    documents, monkeypatch, without_broadcasts
):
    plans = []

    def save_spy(df, **metrics):
        if df.columns == ["src_set_id", "dst_set_id"]:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return tasks.save(df, **metrics)

    monkeypatch.setattr(line_dedup, "save", save_spy)
    # For each size, pair one set with its smallest subset that meets the threshold, and a
    # disjoint set with a subset that is one word too short.
    lines = [
        " ".join(f"{size}-{shortfall}-{word}" for word in range(length))
        for size in range(1, 170)
        for shortfall in (0, 1)
        for length in (size, -(-4 * size // 5) - shortfall)
    ]
    rows = list(enumerate(lines))
    result = remove_duplicate_lines(documents(rows), with_counts=True)
    assert collect_multiset(result) == brute_force_line_dedup(rows, Fraction(4, 5))
    assert plans
    assert not any("split(" in plan for plan in plans)


def test_joining_results_to_documents_avoids_sort(documents, without_broadcasts):
    result = remove_duplicate_lines(documents([(1, "a b"), (2, "b a\nc")]))
    assert collect_multiset(result) == Counter([(1, "a b"), (2, "c")])
    assert "Sort" not in result._jdf.queryExecution().executedPlan().toString()
