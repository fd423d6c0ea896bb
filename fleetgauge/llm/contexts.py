"""Task-local, array-backed data structures for a probabilistic suffix tree."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetgauge.llm.key_index import KeyIndex
from fleetgauge.llm.tasks import split_batches_by_size, run_starts
from fleetgauge.llm.words import WHITESPACE_TABLE, Words

ROOT_NODE = 0

# End-of-text token. Within a context, it marks the start of a text.
END_TOKEN = np.uint64(1)

# The root uses additive smoothing, and all other contexts use absolute discounting.
ROOT_PSEUDO_COUNT = 0.1
DISCOUNT = 0.75

INTERPOLATION_WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0)

# Process text and tokens in chunks whose arrays fit in one core's CPU cache.
_CHUNK_BYTES = 1 << 18
CHUNK_TOKENS = 1 << 15


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with `END_TOKEN` after each text, and the token count per text."""
    tokens, counts = [], []
    for batch in split_batches_by_size(
        [pa.record_batch({"text": texts})], _CHUNK_BYTES
    ):
        words = Words.split(batch["text"], WHITESPACE_TABLE)
        tokens.append(np.insert(words.hashes(), words.bounds[1:], END_TOKEN))
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def extend_key(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each context's rolling hash by one word. A single word's key is its own hash."""
    extended = keys * np.uint64(0x9E3779B97F4A7C15)
    extended += words
    return extended


def entry_keys(tokens: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the key of each (token, node ID) pair. At the root, the key is the token itself."""
    return extend_key(nodes.astype(np.uint64), tokens)


def find_frequent_keys(
    keys: np.ndarray, min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys that occur at least `min_count` times, and their counts."""
    keys = np.sort(keys)
    lag = max(0, math.ceil(min_count) - 1)
    shifted = keys[lag:]
    shifted = shifted[shifted == keys[: len(shifted)]]
    starts = run_starts(shifted)
    return shifted[starts], np.diff(starts, append=len(shifted)) + lag


def find_frequent_candidates(keys: np.ndarray, min_count: float) -> np.ndarray:
    """Return the indices of keys that may occur at least `min_count` times.

    Hash collisions can cause false positives, but there are no false negatives.
    """
    slots = keys * np.uint64(0x94D049BB133111EB)
    slots >>= np.uint64(64 - (len(keys) // 3 + 1).bit_length())
    slots = slots.view(np.int64)
    return np.flatnonzero((np.bincount(slots) >= min_count).take(slots))


def find_frequent_contexts(
    tokens: np.ndarray, max_depth: int, min_count: float
) -> Iterator[pa.RecordBatch]:
    """Yield key, parent, depth and count for the root and contexts with count >= `min_count`."""

    def build_batch(
        keys: np.ndarray, parents: np.ndarray, depth: int, counts
    ) -> pa.RecordBatch:
        columns = [
            keys.view(np.int64),
            parents.view(np.int64),
            np.full(len(keys), depth),
            counts,
        ]
        return pa.record_batch(columns, ["key", "parent", "depth", "count"])

    positions, suffix_keys = np.arange(len(tokens)), np.zeros(len(tokens), np.uint64)
    yield build_batch(suffix_keys[:1], suffix_keys[:1], 0, [len(tokens)])
    for depth in range(1, max_depth + 1):
        words = tokens[positions - depth]
        keys = extend_key(suffix_keys, words)
        if depth > 1:
            candidates = find_frequent_candidates(keys, min_count)
            positions, suffix_keys, words, keys = (
                a[candidates] for a in (positions, suffix_keys, words, keys)
            )
        distinct, counts = find_frequent_keys(keys, min_count)
        indices = KeyIndex(distinct).find(keys)
        parents = np.empty(len(distinct) + 1, np.uint64)
        parents[indices] = suffix_keys
        yield build_batch(distinct, parents[:-1], depth, counts)
        active = np.flatnonzero((indices >= 0) & (words != END_TOKEN))
        positions, suffix_keys = positions[active], keys[active]


@dataclass(frozen=True)
class ContextTree:
    """A suffix tree of contexts, with node IDs assigned in order of depth from the root.

    A node's parent is the same context without its oldest token. `totals` and `distinct` hold each
    context's total and distinct next-token counts. `trust` is the interpolation weight of its own
    distribution against its parent's; a weight of zero means the context is not retained.
    """

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray | None = None
    distinct: np.ndarray | None = None
    trust: np.ndarray | None = None

    @cached_property
    def _levels(self) -> list[tuple[int, KeyIndex]]:
        """The first node ID and a key index for each depth, starting at depth 1."""
        offsets = np.searchsorted(
            self.depths, np.arange(1, max(1, self.depths[-1]) + 2)
        ).tolist()
        return [
            (start, KeyIndex(self.keys[start:stop]))
            for start, stop in pairwise(offsets)
        ]

    @cached_property
    def words(self) -> np.ndarray:
        """The keys of the root and single-word contexts. Their node IDs are the word codes."""
        return self.keys[: np.searchsorted(self.depths, 2)]

    @cached_property
    def _last_words(self) -> np.ndarray:
        codes = np.where(self.depths > 1, self.parents, np.arange(len(self.keys)))
        for _ in range(self.depths[-1]):
            codes = codes[codes]
        return codes.astype(np.min_scalar_type(len(self.words)))

    @cached_property
    def opens_text(self) -> np.ndarray:
        """A boolean mask of the contexts that begin at the start of a text."""
        return self.keys == extend_key(self.keys[self.parents], END_TOKEN)

    def codes(self, contexts: np.ndarray) -> np.ndarray:
        """Derive token codes from `longest_contexts`. Tokens not in `words` get `ROOT_NODE`."""
        return np.roll(self._last_words.take(contexts), -1)

    def decoded(self, codes: np.ndarray, rare_hashes: np.ndarray) -> np.ndarray:
        """Decode token codes to hashes, using `rare_hashes` for tokens that have no code."""
        tokens = self.words.take(codes)
        tokens[np.flatnonzero(codes == ROOT_NODE)] = rare_hashes
        return tokens

    def longest_contexts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the longest matching context before each token, treating `tokens` as circular."""
        nodes = np.zeros(len(tokens), np.min_scalar_type(len(self.keys)))
        (first_word_id, word_index), *deeper_levels = self._levels
        for start in range(0, len(tokens), CHUNK_TOKENS):
            keys = tokens[start : start + CHUNK_TOKENS]
            indices = word_index.find(keys)
            nodes[start : start + len(keys)] = first_word_id + indices
            found = np.flatnonzero(indices >= 0)
            positions = start + found
            for lag, (first_node_id, level_index) in enumerate(deeper_levels, 1):
                keys = extend_key(
                    keys[found], tokens.take(positions - lag, mode="wrap")
                )
                indices = level_index.find(keys)
                found = np.flatnonzero(indices >= 0)
                positions = positions[found]
                nodes[positions] = first_node_id + indices[found]
        return np.roll(nodes, 1)

    @cached_property
    def states(self) -> np.ndarray:
        """The longest retained suffix of each context, which may be the context itself."""
        states = np.where(
            self.trust > 0, np.arange(len(self.keys)), self.parents
        ).astype(np.int32)
        for _ in range(self.depths[-1]):
            states = states[states]
        return states

    @cached_property
    def suffixes(self) -> np.ndarray:
        """The longest retained suffix of each context, excluding the context itself."""
        return self.states[self.parents]

    @cached_property
    def backoffs(self) -> np.ndarray:
        """The log10 backoff weight of each context."""
        mass = 1 - DISCOUNT * self.distinct / np.maximum(self.totals, 1)
        return np.log10(1 - self.trust * mass)

    def root_probabilities(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        mass = (
            self.totals[ROOT_NODE]
            - left_out
            + ROOT_PSEUDO_COUNT * (self.distinct[ROOT_NODE] + 1)
        )
        return (counts - left_out + ROOT_PSEUDO_COUNT) / mass

    def own_estimates(
        self, nodes: np.ndarray, counts: np.ndarray, left_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted relative frequencies of `counts` and each node's total mass."""
        totals = self.totals[nodes] - left_out
        distinct = self.distinct[nodes] - left_out * (counts == 1)
        frequency = np.maximum(counts - left_out - DISCOUNT, 0) / totals
        return frequency, 1 - DISCOUNT * distinct / totals

    def retaining(
        self, is_candidate: np.ndarray, gains: np.ndarray, min_divergence: float
    ) -> ContextTree:
        """Return a copy that retains the candidates whose gain is at least `min_divergence`.

        Each retained candidate gets the interpolation weight that maximizes its gain.
        """
        gains = gains.round(6)
        is_retained = is_candidate & (gains.max(axis=0) >= min_divergence)
        best_weights = np.take(INTERPOLATION_WEIGHTS, gains.argmax(axis=0))
        return replace(self, trust=np.where(is_retained, best_weights, self.trust))


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the most frequent words outside the tree, by rank. Rank 0 is out-of-vocabulary."""

    words: np.ndarray

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.words)

    def coded(self, hashes: np.ndarray) -> dict[str, np.ndarray]:
        """Encode word hashes as `ranks`, storing out-of-vocabulary hashes in `rare`."""
        ranks = np.maximum(self._index.find(hashes), 0).astype(
            np.min_scalar_type(len(self.words))
        )
        return {"ranks": ranks, "rare": hashes.compress(ranks == 0)}

    def decoded(self, arrays: Mapping[str, pa.Array]) -> np.ndarray:
        """Decode the output of `coded` back to the original hashes."""
        ranks = arrays["ranks"].to_numpy()
        hashes = self.words.take(ranks)
        hashes[np.flatnonzero(ranks == 0)] = arrays["rare"].to_numpy()
        return hashes


class CountShard:
    """A shard of (token, context, count) entries, sorted by token and then by context.

    Setting `left_out` to 1 gives leave-one-out probabilities. Singleton entries then have no
    probability of their own and are only counted per context.
    """

    def __init__(self, table: pa.Table, left_out: int = 0) -> None:
        tokens, nodes, counts = (column.to_numpy() for column in table.columns)
        rows = np.flatnonzero(counts > left_out) if left_out else slice(None)
        self.tokens = tokens[rows]
        self.nodes = nodes[rows]
        self.counts = counts[rows]
        self._left_out = left_out
        self._singles = np.bincount(nodes.compress(counts == left_out))

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(entry_keys(self.tokens, self.nodes))

    def find(self, tokens: np.ndarray, nodes: np.ndarray | None = None) -> np.ndarray:
        """Return each (token, node) entry's index, or -1 if absent. Nodes default to the root."""
        return self._index.find(tokens if nodes is None else entry_keys(tokens, nodes))

    def root_probabilities(self, tree: ContextTree) -> np.ndarray:
        """Return the unigram probability P(token | root) for each entry."""
        root_rows = np.flatnonzero(self.nodes == ROOT_NODE)
        probs = tree.root_probabilities(self.counts[root_rows], self._left_out)
        return np.repeat(probs, np.diff(root_rows, append=len(self.nodes)))

    def probabilities(self, tree: ContextTree, root_probs: np.ndarray) -> np.ndarray:
        """Return smoothed P(token | context) per entry, using `root_probs` for pruned contexts."""
        probs = root_probs.copy()
        depths = (tree.depths * (tree.trust > 0)).take(self.nodes)
        for depth in range(1, depths.max(initial=0) + 1):
            rows = np.flatnonzero(depths == depth)
            nodes = self.nodes[rows].astype(np.intp)
            frequency, mass = tree.own_estimates(
                nodes, self.counts[rows], self._left_out
            )
            weights = tree.trust[nodes]
            suffix_probs = self._of_suffixes(tree, rows, probs)
            probs[rows] = weights * frequency + (1 - weights * mass) * suffix_probs
        return probs

    def gains(
        self, tree: ContextTree, is_candidate: np.ndarray, root_probs: np.ndarray
    ) -> np.ndarray:
        """Return each context's log-likelihood gain over its suffix, per interpolation weight."""
        rows = np.flatnonzero(is_candidate.take(self.nodes))
        suffix_probs = self._of_suffixes(
            tree, rows, self.probabilities(tree, root_probs)
        )
        # All singletons of a context incur the same loss, regardless of their suffix probability.
        singleton_nodes = np.flatnonzero(
            self._singles * is_candidate[: len(self._singles)]
        )
        nodes = np.append(self.nodes[rows], singleton_nodes)
        counts = self.counts[rows]
        frequency, mass = tree.own_estimates(
            nodes, np.append(counts, np.ones_like(singleton_nodes)), 1
        )
        frequency[: len(rows)] /= suffix_probs
        change = frequency - mass
        occurrences = np.append(counts, self._singles[singleton_nodes])
        gains = (
            occurrences * np.log1p(weight * change) for weight in INTERPOLATION_WEIGHTS
        )
        return np.array([np.bincount(nodes, gain, len(tree.keys)) for gain in gains])

    def lifts(
        self, tree: ContextTree, root_probs: np.ndarray
    ) -> Callable[..., np.ndarray]:
        """Return a function from (tokens, states) to log10(P(token | state) / P(token | root))."""
        return partial(
            self._lifts,
            tree,
            np.log10(self.probabilities(tree, root_probs) / root_probs),
        )

    def _lifts(
        self,
        tree: ContextTree,
        entry_lifts: np.ndarray,
        tokens: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        lifts = np.zeros(len(tokens))
        rows = np.flatnonzero(states != ROOT_NODE)
        nodes = states[rows]
        while len(rows):
            entries = self.find(tokens[rows], nodes)
            increments = tree.backoffs.take(nodes)
            seen = np.flatnonzero(entries >= 0)
            increments[seen] = entry_lifts[entries[seen]]
            lifts[rows] += increments
            nodes = tree.suffixes.take(nodes)
            unseen = np.flatnonzero((entries < 0) & (nodes != ROOT_NODE))
            rows, nodes = rows[unseen], nodes[unseen]
        return lifts

    def _of_suffixes(
        self, tree: ContextTree, rows: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Return P(token | suffix) for the entries at `rows`.

        If the root has no entries, as in a branch shard, fall back to `probs[rows]`, which still
        holds the root probabilities.
        """
        entries = self.find(self.tokens[rows], tree.suffixes.take(self.nodes[rows]))
        return probs[np.where(entries < 0, rows, entries)]


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each hash's shard ID, splitting the hash space into `num_shards` equal ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)


def count_pairs(
    tokens: np.ndarray, nodes: np.ndarray, counts: np.ndarray | None = None
) -> pa.Table:
    """Sum `counts` by (token, node) and return a sorted table. Counts default to 1 per entry."""
    if (tokens[1:] < tokens[:-1]).any():
        symbols, vocabulary = pd.factorize(tokens, sort=True)
    else:
        starts = run_starts(tokens)
        symbols = np.repeat(starts, np.diff(starts, append=len(tokens)))
        vocabulary = tokens
    return _count_symbol_pairs(symbols, vocabulary, nodes, counts)


def count_encoded_pairs(
    tree: ContextTree, codes: np.ndarray, rare_hashes: np.ndarray, nodes: np.ndarray
) -> pa.Table:
    """Count (token, node) pairs like `count_pairs`, but for dictionary-encoded tokens."""
    symbol_ids, vocabulary = pd.factorize(np.append(tree.words, rare_hashes), sort=True)
    symbols = symbol_ids.take(codes)
    symbols[np.flatnonzero(codes == ROOT_NODE)] = symbol_ids[len(tree.words) :]
    return _count_symbol_pairs(symbols, vocabulary, nodes, None)


def _count_symbol_pairs(
    symbols: np.ndarray,
    vocabulary: np.ndarray,
    nodes: np.ndarray,
    counts: np.ndarray | None,
) -> pa.Table:
    pairs = symbols << 32 | nodes
    if counts is None:
        pairs.sort()
        starts = run_starts(pairs)
        pairs, counts = pairs[starts], np.diff(starts, append=len(pairs))
    else:
        order = np.argsort(pairs, kind="stable")
        starts = run_starts(pairs[order])
        pairs = pairs[order[starts]]
        counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
    nodes = downcast_integers(pairs.astype(np.int32))
    counts = downcast_integers(counts)
    return pa.table({"token": vocabulary[pairs >> 32], "node": nodes, "count": counts})


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - int(values.max(initial=0))))
