"""Score lexicon matches in a text as evidence of abuse, weighted by spelling and context."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from math import prod

import numpy as np

from fleetgauge.llm.term_matcher import TermMatcher

# Only the top-scoring hits are kept, so that text length alone adds no evidence.
MAX_TOP_HITS = 3

# Symbols inside a word, as in "st*pid", are treated as misspellings rather than word boundaries.
WORD_PATTERN = re.compile(r"\w+(?:[*@$]+\w+)*")

_MISSPELLING_WEIGHT = 0.75
_QUOTATION_WEIGHT = 0.3
_REPORTED_SPEECH_WEIGHT = 0.4
_WINDOW_WORDS = 4
_WINDOW_CHARACTERS = 200

# Words that mark what follows as reported or discussed, and words that address a person directly.
_REPORTING_WORDS = frozenset(
    "said says wrote writes called calling calls shouted quoted quote word words term insult slur "
    "sagte schrieb nannte wort écrit traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself u du dich dein tu toi vous tú eres usted".split()
)

_QUOTATION_PATTERN = re.compile(
    r"""(?<!\w)(?:"(?=\S)[^"\n]*"|'(?=\S)[^\n]*?'(?!\w)"""
    r"|[“„][^“”\n]*[”“]|«[^»\n]*»|‘[^\n]*?’(?!\w))|^>.*",
    re.MULTILINE,
)
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]")


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms with the probability that each makes a text toxic.

    `innocent` holds benign words within a small edit distance of a term. They are never treated as
    misspellings, and the more of them a term has, the lower the weight of its fuzzy matches.
    """

    weights: Mapping[str, float]
    innocent: frozenset[str] = field(default_factory=frozenset)


def distinct_words(text: str) -> set[str]:
    return set(WORD_PATTERN.findall(text.lower()))


def context_score(text: str, start: int, stop: int) -> float:
    """Return the context weight of the word at `start:stop` in a lower-case text.

    The weight is reduced if the word is quoted. It is also reduced if a reporting word occurs
    shortly before it in the same sentence, unless the sentence addresses someone directly.
    """
    window_start = max(0, start - _WINDOW_CHARACTERS)
    window = text[window_start : stop + _WINDOW_CHARACTERS]
    start, stop = start - window_start, stop - window_start
    is_quoted = any(
        match.start() < start < match.end()
        for match in _QUOTATION_PATTERN.finditer(window)
    )
    before = WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(window[:start])[-1])[
        -_WINDOW_WORDS:
    ]
    after = WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(window[stop:])[0])[
        :_WINDOW_WORDS
    ]
    is_addressed = not is_quoted and not _SECOND_PERSON_WORDS.isdisjoint(before + after)
    is_reported = not is_addressed and not _REPORTING_WORDS.isdisjoint(before)
    return (_QUOTATION_WEIGHT if is_quoted else 1.0) * (
        _REPORTED_SPEECH_WEIGHT if is_reported else 1.0
    )


class EvidenceFinder:
    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._matcher = TermMatcher(lexicon.weights)
        self._innocent_near = defaultdict(int)
        for terms in self._matcher.match(list(lexicon.innocent)).values():
            for term in terms:
                self._innocent_near[term] += 1

    def find(self, texts: Sequence[str]) -> tuple[np.ndarray, list[list[str]]]:
        """Return each text's top hit scores in descending order, and the matched words."""
        vocabularies = [distinct_words(text) for text in texts]
        matches = self._matcher.match(list(set().union(*vocabularies)))
        weights = {word: self._weight(word, terms) for word, terms in matches.items()}
        flagged_words = {word for word, weight in weights.items() if weight >= 0.05}
        scores = np.zeros((len(texts), MAX_TOP_HITS))
        words = []
        for row, (text, vocabulary) in enumerate(zip(texts, vocabularies)):
            hits = (
                []
                if flagged_words.isdisjoint(vocabulary)
                else self._hits(text.lower(), flagged_words, weights)
            )
            top_hits = sorted(hits, reverse=True)[:MAX_TOP_HITS]
            scores[row, : len(top_hits)] = [score for score, _ in top_hits]
            words.append([word for _, word in top_hits])
        return scores, words

    def _weight(self, word: str, edit_distances: Mapping[str, int]) -> float:
        weights = self._lexicon.weights
        if exact_matches := [
            term for term, edits in edit_distances.items() if not edits
        ]:
            return 1 - prod(1 - weights[term] for term in sorted(exact_matches))
        if word in self._lexicon.innocent:
            return 0.0
        return max(
            weights[term]
            * _MISSPELLING_WEIGHT**edits
            / (1 + self._innocent_near[term]) ** 2
            for term, edits in edit_distances.items()
        )

    @staticmethod
    def _hits(
        text: str, flagged_words: set[str], weights: Mapping[str, float]
    ) -> Iterable[tuple]:
        for match in WORD_PATTERN.finditer(text):
            if (word := match.group()) in flagged_words:
                yield weights[word] * context_score(text, *match.span()), word
