"""Tests for toxicity scoring. The insults and surrounding text are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.abuse_evidence import Lexicon
from fleetgauge.llm.term_matcher import SUFFIX_WILDCARD, TermMatcher, allowed_edits
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpora import collect_multiset, frame, edge_case_documents, prose

LABELS = {"doc_id": "int64", "toxic": "int32"}
HANDCRAFTED_MODEL = ToxicityModel(
    Lexicon({"idiot": 0.95, "nincompoop": 0.95}, frozenset())
)


def edit_distance(term: str, word: str) -> int:
    row = list(range(len(word) + 1))
    for term_char in term.removesuffix(SUFFIX_WILDCARD):
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (term_char != word_char),
                )
            )
    return min(row) if term.endswith(SUFFIX_WILDCARD) else row[-1]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.sets(
        st.from_regex(f"[abé]{{3,11}}{SUFFIX_WILDCARD}?", fullmatch=True), max_size=8
    ),
    st.lists(st.text("abéx", min_size=1, max_size=16), max_size=40),
)
def test_term_matcher_matches_reference_edit_distance(terms, words):
    words += [term[1:4] + "x" + term[4:].rstrip(SUFFIX_WILDCARD) for term in terms]
    expected = {
        w: {t: n for t in terms if (n := edit_distance(t, w)) <= allowed_edits(t)}
        for w in words
    }
    assert TermMatcher(terms).match(words) == {
        word: matches for word, matches in expected.items() if matches
    }


def test_drops_misspelled_abuse_and_keeps_quotations(documents):
    abusive = [
        "You IDIOT!",
        "what an idi0t",
        "such an id*ot",
        "ninkompop",
        "I said you are an idiot",
        'He read "a book" and the idiot read "another"',
        "it's the idiot that's wrong",
        "fine words. " * 20_000 + "idiot",
    ]
    harmless = [
        'She shouted "you idiot" and left',
        "Er rief „idiot“ und ging",
        "The word idiot comes from Greek",
        "> you idiot\nPlease do not write like that.",
        "an idyllic riot",
        "",
        None,
    ]
    rows = list(enumerate(abusive + harmless))
    filtered_df = HANDCRAFTED_MODEL.drop_toxic(documents(rows, "verdict", "score"), 0.3)
    assert collect_multiset(filtered_df, "text", "verdict", "score") == Counter(
        (t, "extra", "extra") for t in harmless
    )


def test_learns_terms_stems_and_benign_near_matches(spark, documents):
    rng = random.Random(6)
    shared_text = prose(rng, 30, [f"bystander{n}" for n in range(30)])
    clean = [prose(rng, 40) + " crown" * (n % 9 == 0) for n in range(300)]
    toxic = [
        f"{prose(rng, 40)} {rng.choice(['clown', 'dimwit', f'grok{n}x'])}"
        for n in range(90)
    ]
    toxic += [f"{shared_text} dimwit {n}" for n in range(6)]
    rows = list(enumerate(clean + toxic))
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows]
    labels += [labels[-1], (None, 1), (1, None), (9000, 1), (10**9, 1)]
    model = fit_toxicity(
        documents(rows + edge_case_documents(), "toxic"), frame(spark, LABELS, labels)
    )
    assert set(model.lexicon.weights) == {"clown", "dimwit", f"grok{SUFFIX_WILDCARD}"}
    unseen_texts = [
        "a clown",
        "a dimwitt",
        "groknew",
        "a crown",
        "a blown fuse",
        shared_text,
    ]
    flagged_df = model.score(documents(enumerate(unseen_texts))).filter("score >= 0.3")
    assert collect_multiset(flagged_df, "doc_id") == {(0,): 1, (1,): 1, (2,): 1}


def test_edge_case_rows_score_as_clean_without_labels(spark, documents):
    docs_df = documents(edge_case_documents(), "terms")
    scores_df = fit_toxicity(docs_df, frame(spark, LABELS, [])).score(docs_df)
    assert collect_multiset(
        scores_df.filter("score BETWEEN 0 AND 0.1"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_empty_input_returns_no_rows(spark, documents):
    model = fit_toxicity(documents([]), frame(spark, LABELS, [(1, 1)]))
    assert model.score(documents([])).count() == 0


@pytest.mark.parametrize(
    ("term", "edits"), [("scum", 0), ("idiot", 1), ("worthless", 2)]
)
def test_longer_terms_allow_more_edits(term, edits):
    assert allowed_edits(term) == allowed_edits(term + SUFFIX_WILDCARD) == edits
