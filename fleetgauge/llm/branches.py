"""Task-local processing of contexts that are too infrequent for the broadcast tree.

A branch is a context one level below the tree, plus all longer contexts that have it as a suffix.
Branches are sharded by the hash of their shortest context, so a single task can count and evaluate
a whole branch. No branch is a hot key, because frequent contexts are already in the tree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetgauge.llm.contexts import (
    END_TOKEN,
    ROOT_NODE,
    CHUNK_TOKENS,
    ContextTree,
    CountShard,
    Vocabulary,
    extend_key,
    find_frequent_keys,
    find_frequent_candidates,
    downcast_integers,
    assign_shards,
    count_pairs,
)
from fleetgauge.llm.key_index import KeyIndex
from fleetgauge.llm.tasks import sizes_to_offsets, run_starts

_TREE_FIELDS = [column.name for column in fields(ContextTree)]
_COUNT_COLUMNS = ["token", "node", "count"]


@dataclass(frozen=True)
class ShardWave:
    """One of `total` groups of branches, selected by last word and hashed into `shards` shards."""

    number: int
    total: int
    shards: int

    @property
    def shard_range(self) -> tuple[int, int]:
        """The first and last shard IDs of this wave. IDs are global across all waves."""
        return self.number * self.shards, (self.number + 1) * self.shards - 1


@dataclass(frozen=True)
class TokenHistories:
    """Token histories that extend beyond `nodes`, their longest matching contexts in the tree.

    History i is `words[bounds[i]:bounds[i + 1]]`: the token itself, followed by the words that
    precede its context, nearest first.
    """

    nodes: np.ndarray
    bounds: np.ndarray
    words: np.ndarray

    @classmethod
    def decoded(
        cls,
        chunks: Sequence[Mapping[str, pa.Array]],
        tree: ContextTree,
        vocabulary: Vocabulary,
    ) -> TokenHistories:
        """Decode chunks from `encode_histories` whose hashes were encoded with `vocabulary`."""
        nodes = np.concatenate([chunk["nodes"].to_numpy() for chunk in chunks])
        offsets = sizes_to_offsets(
            np.concatenate([chunk["lengths"].to_numpy() for chunk in chunks])
        )
        words, start = np.empty(offsets[-1], np.uint64), 0
        for chunk in chunks:
            codes = chunk["codes"].to_numpy()
            words[start : start + len(codes)] = tree.decoded(
                codes, vocabulary.decoded(chunk)
            )
            start += len(codes)
        return cls(nodes, offsets, words)

    def tokens(self, rows: np.ndarray) -> np.ndarray:
        return self.words.take(self.bounds.take(rows))

    def go_beyond(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return indices into `rows` of the histories that extend past `positions` in `words`."""
        has_more = positions + 1 < self.bounds[1:].take(rows)
        return np.flatnonzero(has_more & (self.words.take(positions) != END_TOKEN))


def encode_histories(
    tokens: np.ndarray,
    tree: ContextTree,
    max_depth: int,
    waves: Sequence[ShardWave],
    bloom_filters: np.ndarray | None = None,
    contexts: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray, dict[str, np.ndarray]]]:
    """Yield (shard ID, token positions, encoded histories) for each shard of consecutive waves.

    The positions are those of the tokens that follow the shard's branches. Words in the tree are
    dictionary-encoded, and the rest are stored as hashes. If `bloom_filters` is given, with one
    `BranchShard.sieve` row per shard, each history is truncated where no longer retained context
    can match. Pass `contexts` to reuse a precomputed `tree.longest_contexts(tokens)`.
    """
    contexts = tree.longest_contexts(tokens) if contexts is None else contexts
    token_codes = tree.codes(contexts)
    depth_limits = downcast_integers((max_depth - tree.depths) * ~tree.opens_text)
    last_words = np.roll(tokens.astype(np.uint16), 1)
    chunks_by_shard = defaultdict(list)
    step = CHUNK_TOKENS * waves[0].total // len(waves)
    for start in range(0, len(tokens), step):
        wave_ids = last_words[start : start + step] * np.int32(waves[0].total) >> 16
        selected = np.flatnonzero(
            (wave_ids >= waves[0].number) & (wave_ids <= waves[-1].number)
        )
        positions = start + selected
        nodes = contexts.take(positions).astype(np.intp)
        preceding = positions - tree.depths.take(nodes) - 1
        keys = extend_key(tree.keys.take(nodes), tokens.take(preceding, mode="wrap"))
        shards = assign_shards(keys, waves[0].shards).view(np.int64)
        shards += wave_ids[selected] * waves[0].shards
        depths = depth_limits.take(nodes)
        if bloom_filters is not None:
            depths = _filtered_context_depths(
                tokens, preceding, keys, depths, shards, bloom_filters
            )
        rows = np.flatnonzero(depths > 0)
        shards = shards.astype(np.min_scalar_type(waves[-1].shard_range[1]))
        rows = rows[np.argsort(shards[rows], kind="stable")]
        positions, lengths = positions[rows], (depths[rows] + 1).astype(
            np.min_scalar_type(max_depth + 1)
        )
        nodes = nodes[rows].astype(np.min_scalar_type(len(tree.keys)))
        offsets = sizes_to_offsets(lengths)
        indices = _history_indices(positions, preceding[rows], offsets)
        codes = token_codes.take(indices, mode="wrap")
        rare_indices = np.flatnonzero(codes == ROOT_NODE)
        starts = run_starts(shards[rows])
        rare_hashes, splits = tokens.take(
            indices[rare_indices], mode="wrap"
        ), np.append(starts, len(rows))
        parts = [
            _split_at_offsets(column, splits) for column in (positions, nodes, lengths)
        ]
        parts += _split_at_offsets(codes, offsets[splits]), _split_at_offsets(
            rare_hashes, rare_indices.searchsorted(offsets[splits])
        )
        for shard, *chunk in zip(shards[rows[starts]].tolist(), *parts):
            chunks_by_shard[shard].append(chunk)
    for shard, chunks in chunks_by_shard.items():
        positions, *columns = map(np.concatenate, zip(*chunks))
        yield shard, positions, dict(
            zip(["nodes", "lengths", "codes", "rare"], columns)
        )


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]


def _history_indices(
    positions: np.ndarray, preceding: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Fill each `offsets` range with its token position, then indices from `preceding` down."""
    steps = np.full(offsets[-1], -1)
    ends = preceding + 2 - np.diff(offsets)
    steps[offsets[:-1]] = positions - np.append(0, ends)[:-1]
    steps[1:][offsets[:-1]] = preceding - positions
    return steps.cumsum(out=steps)


def _filtered_context_depths(
    tokens: np.ndarray,
    preceding: np.ndarray,
    keys: np.ndarray,
    depth_limits: np.ndarray,
    shards: np.ndarray,
    bloom_filters: np.ndarray,
) -> np.ndarray:
    """Count the successively longer contexts that pass their shard's Bloom filter.

    Counting starts with the contexts in `keys` and is capped at `depth_limits`.
    """
    depths = np.zeros_like(depth_limits)
    rows = np.flatnonzero(depth_limits > 0)
    keys, level = keys[rows], 1
    while len(rows):
        byte_offsets, bit_masks = _bloom_filter_bits(keys, bloom_filters.shape[1])
        is_set = (
            bloom_filters.take(shards[rows] * bloom_filters.shape[1] + byte_offsets)
            & bit_masks
            != 0
        )
        passing = np.flatnonzero(is_set & (depth_limits[rows] >= level))
        rows = rows[passing]
        depths[rows] = level
        keys = extend_key(
            keys[passing], tokens.take(preceding[rows] - level, mode="wrap")
        )
        level += 1
    return depths


def _bloom_filter_bits(
    keys: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's byte offset and bit mask in a Bloom filter of `num_bytes` bytes.

    Only the lower 32 bits are used, because the upper 32 already determine the shard.
    """
    bit_indices = assign_shards(keys << np.uint64(32), 8 * num_bytes).view(np.int64)
    return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)


@dataclass(frozen=True)
class BranchShard:
    """The branches of one shard, with next-token counts for their contexts.

    The root of `contexts` represents the broadcast tree, and depths are relative to it. `anchors`
    holds each context's longest retained suffix in that tree. After pruning, `paths` holds the keys
    of the retained contexts and all their suffixes outside the tree. These keys are only used to
    build the Bloom filter in `sieve` and are not serialized by `arrays`.
    """

    contexts: ContextTree
    counts: pa.Table
    anchors: np.ndarray
    paths: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @classmethod
    def counted(
        cls, histories: TokenHistories, tree: ContextTree, min_count: int
    ) -> BranchShard:
        """Build a shard of the contexts outside `tree` that occur at least `min_count` times."""
        keys = tree.keys.take(histories.nodes)
        rows = np.arange(len(keys), dtype=np.int32)
        nodes, cursors, num_nodes = (
            np.zeros(len(rows), np.int32),
            histories.bounds[:-1],
            1,
        )
        levels, token_node_pairs = [(tree.keys[:1], [ROOT_NODE], [0], [ROOT_NODE])], []
        while len(rows):
            level, cursors = len(levels), cursors + 1
            keys = extend_key(keys, histories.words.take(cursors))
            if level > 1:
                candidates = find_frequent_candidates(keys, min_count)
                rows, keys, nodes, cursors = (
                    a[candidates] for a in (rows, keys, nodes, cursors)
                )
            distinct, _ = find_frequent_keys(keys, min_count)
            indices = KeyIndex(distinct).find(keys)
            found = np.flatnonzero(indices >= 0)
            indices = indices[found].astype(np.int32)
            examples = np.empty(len(distinct), np.intp)
            examples[indices] = found
            anchors = tree.states[histories.nodes[rows[examples]]]
            levels.append(
                (distinct, nodes[examples], np.full(len(distinct), level), anchors)
            )
            rows, keys, nodes, cursors = (
                rows[found],
                keys[found],
                num_nodes + indices,
                cursors[found],
            )
            token_node_pairs.append((histories.tokens(rows), nodes))
            active = histories.go_beyond(rows, cursors)
            num_nodes = num_nodes + len(distinct)
            rows, keys, nodes, cursors = (
                rows[active],
                keys[active],
                nodes[active],
                cursors[active],
            )
        del histories
        token_node_pairs = [np.concatenate(column) for column in zip(*token_node_pairs)]
        counts = count_pairs(*token_node_pairs)
        keys, parents, depths, anchors = map(np.concatenate, zip(*levels))
        nodes = counts["node"].to_numpy()
        totals = np.bincount(nodes, counts["count"], num_nodes).astype(np.int64)
        distinct = np.bincount(nodes, minlength=num_nodes)
        contexts = ContextTree(
            keys, parents, depths, totals, distinct, np.zeros(num_nodes)
        )
        return cls(contexts, counts, anchors)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, pa.Array]) -> BranchShard:
        contexts = ContextTree(*(arrays[name].to_numpy() for name in _TREE_FIELDS))
        counts = pa.table({name: arrays[name] for name in _COUNT_COLUMNS})
        return cls(contexts, counts, arrays["anchors"].to_numpy())

    def arrays(self) -> dict[str, np.ndarray]:
        return {
            **{name: getattr(self.contexts, name) for name in _TREE_FIELDS},
            **{name: self.counts[name].to_numpy() for name in _COUNT_COLUMNS},
            "anchors": self.anchors,
        }

    def questions(self, left_out: int) -> pa.Table:
        """Return each entry's (token, state) lookup key into the broadcast tree, in entry order."""
        shard = CountShard(self.counts, left_out)
        return pa.table(
            {
                "token": shard.tokens,
                "state": downcast_integers(self.anchors).take(shard.nodes),
            }
        )

    def retained(
        self, tree_probs: np.ndarray, min_divergence: float
    ) -> tuple[BranchShard, int]:
        """Return the shard pruned by `min_divergence` and the token count of surviving branches.

        `tree_probs` holds the leave-one-out probability for each row of `questions`.
        """
        contexts = self.contexts
        shard = CountShard(self.counts, 1)
        for depth in range(1, contexts.depths[-1] + 1):
            is_candidate = contexts.depths == depth
            gains = shard.gains(contexts, is_candidate, tree_probs)
            contexts = contexts.retaining(is_candidate, gains, min_divergence)
        on_path = contexts.trust > 0
        for _ in range(contexts.depths[-1]):
            on_path[contexts.parents[on_path]] = True
        pruned = replace(
            self, contexts=contexts, paths=contexts.keys[on_path][1:]
        )._pruned()
        return pruned, int(contexts.totals[on_path & (contexts.depths == 1)].sum())

    def sieve(self, num_bytes: int) -> bytes:
        """Build a single-hash Bloom filter of `num_bytes` bytes from the keys in `paths`."""
        bloom_filter = np.zeros(num_bytes, np.uint8)
        np.bitwise_or.at(bloom_filter, *_bloom_filter_bits(self.paths, num_bytes))
        return bloom_filter.tobytes()

    def _pruned(self) -> BranchShard:
        states = self.contexts.states
        is_retained = states == np.arange(len(states))
        new_ids = np.cumsum(is_retained, dtype=np.int32) - 1
        nodes = self.counts["node"].to_numpy()
        columns = {
            name: getattr(self.contexts, name)[is_retained] for name in _TREE_FIELDS
        }
        columns["parents"] = new_ids[states[columns["parents"]]]
        rows = np.flatnonzero(is_retained.take(nodes))
        counts = self.counts.take(rows).set_column(
            1, "node", pa.array(new_ids.take(nodes[rows]))
        )
        return BranchShard(
            ContextTree(**columns), counts, self.anchors[is_retained], self.paths
        )

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.contexts.keys)

    def longest_contexts(
        self, histories: TokenHistories, tree: ContextTree
    ) -> np.ndarray:
        """Return each history's longest matching suffix in this shard, defaulting to the root."""
        rows = np.arange(len(histories.nodes))
        keys = tree.keys.take(histories.nodes)
        nodes = np.zeros(len(rows), np.int32)
        cursors = histories.bounds[:-1] + 1
        # A miss does not end the search, since a context may be retained without its suffix.
        while len(rows):
            keys = extend_key(keys, histories.words.take(cursors))
            indices = self._index.find(keys)
            found = np.flatnonzero(indices >= 0)
            nodes[rows[found]] = indices[found]
            active = histories.go_beyond(rows, cursors)
            rows = rows[active]
            keys = keys[active]
            cursors = cursors[active] + 1
        return nodes
