"""Fuzzy matching of words against a lexicon.

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the characters read so far, each with its minimum edit distance. States are built
lazily and cached in a transition table, which advances many words in one vectorized step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

# A term that ends in this character is a stem and matches words with any suffix.
SUFFIX_WILDCARD = "…"
MAX_EDITS = 2

_MAX_TRANSITIONS = 1 << 24
_DEAD, _START, _UNKNOWN = 0, 1, -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance allowed for `term`.

    Short terms must match exactly, since almost any single edit turns them into another word.
    """
    length = len(term.removesuffix(SUFFIX_WILDCARD))
    return min(MAX_EDITS, max(0, length - 1) // 4)


@dataclass(eq=False, slots=True)
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    ending: _TrieNode | None = None
    is_ending: bool = False
    term: str | None = None
    edits: int = 0


class TermMatcher:
    def __init__(self, terms: Iterable[str]) -> None:
        terms = list(terms)
        code_points = sorted({ord(char) for term in terms for char in term})
        self._symbols = np.zeros(max(code_points, default=0) + 2, np.int32)
        self._symbols[code_points] = np.arange(1, len(code_points) + 1)
        self._alphabet = len(code_points) + 1
        # After this many characters, a word has either matched a stem or cannot match at all.
        self._decided_after = max(map(len, terms), default=0) + MAX_EDITS + 1
        self._root = _TrieNode()
        for term in terms:
            self._insert(term)
        self._forget_states()

    def match(self, words: Sequence[str]) -> dict[str, dict[str, int]]:
        """Return {word: {term: edit distance}} for the words that match at least one term."""
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        width = self._decided_after
        code_points = np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)
        states = np.full(len(words), _START, np.int32)
        active = np.arange(len(words))
        for column in code_points.T:
            active = active[(column[active] != 0) & (states[active] != _DEAD)]
            symbols = self._symbols.take(column[active], mode="clip")
            states[active] = self._step_all(states[active], symbols)
        is_accepting = np.array(list(map(bool, self._matches)))
        return {
            words[i]: self._matches[states[i]]
            for i in np.flatnonzero(is_accepting[states]).tolist()
        }

    def _insert(self, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(SUFFIX_WILDCARD):
            path.append(
                path[-1].children.setdefault(int(self._symbols[ord(char)]), _TrieNode())
            )
        if term.endswith(SUFFIX_WILDCARD):
            path[-1].ending = _TrieNode(is_ending=True)
            path.append(path[-1].ending)
        path[-1].term = term
        for node in path:
            node.edits = max(node.edits, allowed_edits(term))

    def _forget_states(self) -> None:
        self._numbers, self._states, self._matches = {}, [], []
        self._table = np.full((64, self._alphabet), _UNKNOWN, np.int32)
        self._number([])
        self._number([(self._root, 0)])

    def _step_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            next_state = self._number(self._step(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    @staticmethod
    def _step(state: frozenset, symbol: int) -> list[tuple[_TrieNode, int]]:
        reachable = []
        for node, edits in state:
            reachable.append((node, edits if node.is_ending else edits + 1))
            if symbol in node.children:
                reachable.append((node.children[symbol], edits))
            if edits < node.edits:
                reachable += ((child, edits + 1) for child in node.children.values())
        return reachable

    def _number(self, reachable: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the state ID for these nodes' epsilon closure (deletions and wildcards)."""
        min_edits = {}
        while reachable:
            node, edits = reachable.pop()
            if edits < min_edits.get(node, node.edits + 1):
                min_edits[node] = edits
                if node.ending:
                    reachable.append((node.ending, edits))
                if edits < node.edits:
                    reachable += (
                        (child, edits + 1) for child in node.children.values()
                    )
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terms = ((node.term, edits) for node, edits in state if node.term)
            self._matches.append(
                {term: n for term, n in terms if n <= allowed_edits(term)}
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
