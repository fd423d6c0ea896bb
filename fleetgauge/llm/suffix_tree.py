"""Language model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Every context that occurs at least `min_count` times is a candidate. Candidates that precede at
least a `min_share` fraction of the training tokens form a broadcast tree with at most about
2 / `min_share` contexts per depth. Their next-token counts grow with the corpus, so they stay in
Spark, sharded by next token. This co-locates a token's counts for all suffixes of a context and
limits skew: no token, however frequent, has more entries than the tree has contexts.

The remaining candidates are the tree's branches. Their number grows with the corpus, so they are
counted, tested and looked up in a table sharded by context hash. `min_share` therefore controls
where a context is stored and does not affect the scores. The token histories shuffled to the
branches are larger than the input texts, so a large corpus is processed in a few waves, each of
which cleans up its shuffle files before the next starts. The tree's probabilities for each fitted
branch's tokens are precomputed and co-partitioned with the branch during scoring. Size-bounded
Bloom filters (`sieves`) drop most non-matching histories before that shuffle.

A candidate is retained if its next-token distribution diverges enough from that of its suffix. The
divergence is a leave-one-out estimate, since sparse counts would otherwise make every context look
informative. The same estimate selects the interpolation weight for smoothing toward the suffix.

Texts are tokenized and matched against the tree once, then checkpointed for reuse by all waves. The
encoding holds the longest context before each token, which also identifies the previous word, and
the hashes of the words outside the tree.

Counts, lookup requests and responses are shuffled as binary payloads (the `parcel` column):
compressed Arrow tables, one per batch and destination shard. Histories and lookups encode common
words by frequency rank and identify documents by their checkpointed row ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
)

from fleetgauge.llm.branches import (
    BranchShard,
    TokenHistories,
    ShardWave,
    encode_histories,
)
from fleetgauge.llm.contexts import (
    ROOT_NODE,
    INTERPOLATION_WEIGHTS,
    ContextTree,
    CountShard,
    Vocabulary,
    find_frequent_contexts,
    downcast_integers,
    assign_shards,
    count_pairs,
    count_encoded_pairs,
    tokenize_texts,
)
from fleetgauge.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    repartition_if_small,
)
from fleetgauge.llm.tasks import (
    Batches,
    split_batches_by_size,
    map_batches,
    sizes_to_offsets,
    run_starts,
    save,
)
from fleetgauge.llm.words import extend_hash
from fleetgauge.session import session_settings
from fleetgauge.workspace import Checkpoint, checkpoint

MAX_BROADCAST_CONTEXTS = 10_000_000

# Maximum number of words outside the tree to broadcast. The rest are shuffled as hashes.
MAX_VOCABULARY_WORDS = 1 << 18

# Number of input partitions whose counts are merged at a time.
FAN_IN = 256

# Total size limit for all shards' Bloom filters. Saturated filters cost time but never lose a match.
MAX_SIEVE_BYTES = 32 << 20

_BLOOM_BYTES_PER_SHARD = 32 << 10
_TOKENS_PER_SHARD = 3_000_000
_SHARDS_PER_SUM = 6
_MAX_WAVES = 3
_WAVE_LOADS_PER_PASS = 1.2
_ROWS_PER_CHUNK = 1_000_000
_MAX_HOT_SHARDS = 100_000
_BATCH_BYTES = 8 << 20
_PAYLOAD_SCHEMA = "shard int, part int, is_request boolean, parcel binary"

# Payloads are a few large rows of hashes or compressed bytes, which Parquet cannot compress further.
_PAYLOAD_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model, with frequent contexts in `tree` and additional words in `vocabulary`.

    `counts` has one row for each of the `shards` token hash ranges. `branches` holds the remaining
    retained contexts as one DataFrame per wave, with one row per context hash range. `sieves` holds
    the Bloom filters for those rows, and `sent_share` is the estimated fraction of tokens that pass
    them. `of_tree` holds payloads with the tree's probabilities for the branches' tokens.
    """

    tree: ContextTree
    vocabulary: Broadcast[Vocabulary]
    counts: DataFrame
    branches: Mapping[ShardWave, DataFrame]
    of_tree: DataFrame
    shards: int
    max_depth: int
    sieves: np.ndarray
    sent_share: float

    @property
    def train_tokens(self) -> int:
        return int(self.tree.totals[ROOT_NODE])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known, base_score and score for every row of `docs`.

        `score` is the log10 probability of the whole text, with each token predicted from the
        longest retained suffix before it. base_score uses only the root (unigram) distribution, and
        n_known counts the tokens seen in training.

        A null or empty text is scored as just the end token. Null and duplicate IDs are preserved,
        and each row is scored independently. Empty input gives an empty result, and extra columns
        are ignored.
        """
        tree = docs.sparkSession.sparkContext.broadcast(self.tree)
        texts = repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS)
        # Checkpoint the nondeterministic row IDs before use so task retries cannot reassign them.
        with _encode_texts(
            texts.withColumn("row", monotonically_increasing_id()), tree
        ) as encoded:
            partial_dfs = [
                _extract_document_metadata(encoded.rows),
                *self._tree_scores(encoded.rows, tree),
                *self._branch_scores(encoded.rows, tree),
            ]
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_dfs
        )
        sums = (
            F.sum(name).alias(name)
            for name in ("n_tokens", "n_known", "base_score", "score")
        )
        return (
            combined_df.groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *sums)
            .drop("row")
        )

    def _tree_scores(
        self, encoded_df: DataFrame, tree: Broadcast[ContextTree]
    ) -> Iterator[DataFrame]:
        """Yield tree-only document scores, half the shards at a time if there are multiple waves."""
        counts, copies = _replicate_hot_shards(
            self.counts, self.shards, self.train_tokens
        )
        metrics_schema = "n_known long, base_score double, score double"
        num_passes = min(2, len(self.branches))
        for start, stop in pairwise(
            self.shards * i // num_passes for i in range(num_passes + 1)
        ):
            shard_range = range(start, stop)
            request_fn = partial(
                _build_requests, tree, self.vocabulary, self.shards, shard_range, copies
            )
            stored_df = counts.where(col("shard").between(start, stop - 1))
            sharded_df = _by_shard(
                map_batches(encoded_df, request_fn, _PAYLOAD_SCHEMA).union(stored_df),
                stop - start,
            )
            score_fn = partial(_score_requests, tree, self.vocabulary)
            yield save(
                _sum_by_document(sharded_df, self.shards, score_fn, metrics_schema)
            ).rows

    def _branch_scores(
        self, encoded_df: DataFrame, tree: Broadcast[ContextTree]
    ) -> Iterator[DataFrame]:
        """Yield the branches' adjustments to each document's tree-only score.

        The more selective the Bloom filters, the more waves share one pass over the texts. Each
        pass is checkpointed so that its shuffle files are removed before the next writes its own.
        """
        bloom_filters = encoded_df.sparkSession.sparkContext.broadcast(self.sieves)
        waves_per_pass = int(
            _WAVE_LOADS_PER_PASS / max(self.sent_share, 1 / _MAX_WAVES)
        )
        for start in range(0, len(self.branches), waves_per_pass):
            waves = list(self.branches)[start : start + waves_per_pass]
            route_fn = partial(
                _route_histories,
                tree,
                self.vocabulary,
                self.max_depth,
                waves,
                bloom_filters,
            )
            stored_df = reduce(DataFrame.union, (self.branches[wave] for wave in waves))
            in_pass = col("shard").between(
                waves[0].shard_range[0], waves[-1].shard_range[1]
            )
            stored_df = _to_payload_rows(stored_df).union(self.of_tree.where(in_pass))
            payloads_df = map_batches(encoded_df, route_fn, _PAYLOAD_SCHEMA).union(
                stored_df
            )
            sharded_df = _by_shard(payloads_df, sum(wave.shards for wave in waves))
            score_fn = partial(_score_histories, tree, self.vocabulary)
            yield save(
                _sum_by_document(sharded_df, self.shards, score_fn, "score double")
            ).rows


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_share: float = 1e-5,
    min_count: int = 5,
    min_divergence: float = 3.0,
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts in `docs`, without deduplicating them.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
    Tokens are identified by a 64-bit hash. A context of up to `max_depth` tokens is retained if it
    occurs at least `min_count` times and its count times its Kullback-Leibler divergence from its
    suffix is at least `min_divergence` nats. Contexts that precede a `min_share` fraction of all
    tokens are broadcast and the rest are sharded, which does not affect the scores. With empty
    input, the model treats every token as the single unknown symbol, with probability 1.
    """
    if min_count < 2:
        raise ValueError("contexts must occur twice")
    if 2 * max_depth > min_share * MAX_BROADCAST_CONTEXTS:
        raise ValueError(
            f"min_share must give at most {MAX_BROADCAST_CONTEXTS} frequent contexts"
        )
    sc = docs.sparkSession.sparkContext
    texts = repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS).select("text")
    tree, vocabulary, num_tokens = _build_candidate_tree(
        texts, max_depth, min_share, min_count
    )
    shards = max(sc.defaultParallelism, -(-num_tokens // _TOKENS_PER_SHARD))
    num_waves = min(_MAX_WAVES, -(-shards // sc.defaultParallelism))
    shards_per_wave = max(sc.defaultParallelism, -(-shards // num_waves))
    waves = [ShardWave(i, num_waves, shards_per_wave) for i in range(num_waves)]
    tree_bc, vocabulary_bc = sc.broadcast(tree), sc.broadcast(vocabulary)
    with _encode_texts(texts, tree_bc) as encoded:
        with _checkpoint_payloads(
            _count_tokens(encoded.rows, tree_bc, shards)
        ) as token_counts:
            tree = _retain_contexts(token_counts.rows, tree, min_count, min_divergence)
            tree_bc = sc.broadcast(tree)
            prune_fn = partial(_prune_counts, tree_bc)
            schema = "shard int, tokens long, parcel binary"
            pruned = _checkpoint_payloads(
                map_batches(token_counts.rows, prune_fn, schema)
            )
        candidates = [
            _count_branches(
                encoded.rows, tree_bc, vocabulary_bc, max_depth, wave, min_count
            )
            for wave in waves
        ]
    query_tree = partial(_query_tree, tree_bc, pruned.rows, shards)
    retained, bloom_filters = _retain_branches(
        candidates, query_tree, num_waves * shards_per_wave, min_divergence
    )
    fitted_df = retained.rows.select("shard", "contexts", "parcel")
    tree_probs_df = _checkpoint_payloads(
        query_tree(_to_payload_rows(fitted_df), 0)
    ).rows
    match_rate = (retained.figures["tokens"] or 0) / max(1, num_tokens)
    pass_rate = (
        match_rate + (1 - match_rate) * np.bitwise_count(bloom_filters).mean() / 8
    )
    branches = {
        wave: fitted_df.where(col("shard").between(*wave.shard_range)) for wave in waves
    }
    return SuffixTreeModel(
        tree,
        vocabulary_bc,
        pruned.rows,
        branches,
        tree_probs_df,
        shards,
        max_depth,
        bloom_filters,
        pass_rate,
    )


def _build_candidate_tree(
    texts: DataFrame, max_depth: int, min_share: float, min_count: int
) -> tuple[ContextTree, Vocabulary, int]:
    """Return a superset of the frequent contexts, the next most common words, and the token count.

    Each batch emits the contexts whose local frequency reaches half of `min_share`. The omitted
    counts total less than that half overall, so no frequent context is missed. Within each depth,
    the most frequent contexts get the lowest node IDs, which compress best.
    """

    def emit_frequent_contexts(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            tokens, _ = tokenize_texts(batch["text"])
            yield from find_frequent_contexts(
                tokens, max_depth, min_share / 2 * len(tokens)
            )

    batch_counts_df = map_batches(
        texts, emit_frequent_contexts, "key long, parent long, depth long, count long"
    )
    totals_df = batch_counts_df.groupBy("depth", "key", "parent").agg(
        F.sum("count").alias("count")
    )
    with save(totals_df, tokens=F.max("count")) as totals:
        num_tokens = totals.figures["tokens"] or 0
        threshold = max(min_count, min_share * num_tokens) - min_share / 2 * num_tokens
        table = totals.rows.where(
            (col("count") >= threshold) & (col("depth") > 0)
        ).toArrow()
        other_words_df = totals.rows.where(
            (col("count") < threshold) & (col("depth") == 1)
        )
        top_words_df = other_words_df.orderBy(desc("count"), "key").limit(
            MAX_VOCABULARY_WORDS
        )
        words = np.append(0, top_words_df.select("key").toArrow()["key"].to_numpy())
    table = table.sort_by(
        [("depth", "ascending"), ("count", "descending"), ("key", "ascending")]
    )
    depths, keys, parents = (
        np.append(0, table[n].to_numpy()) for n in ("depth", "key", "parent")
    )
    tree = ContextTree(
        keys.view(np.uint64), pd.Index(keys).get_indexer(parents), depths
    )
    return tree, Vocabulary(words.view(np.uint64)), num_tokens


def _encode_texts(texts: DataFrame, tree: Broadcast[ContextTree]) -> Checkpoint:
    """Checkpoint two payloads per batch: non-text columns plus n_tokens, and the encoded tokens."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            tokens, counts = tokenize_texts(batch["text"])
            nodes = tree.value.longest_contexts(tokens)
            rare_tokens = tokens.compress(np.roll(nodes, -1) == ROOT_NODE)
            documents = (
                pa.table(batch).drop_columns("text").append_column("n_tokens", [counts])
            )
            arrays = {"nodes": nodes, "rare": rare_tokens}
            yield pa.record_batch(
                [
                    [_serialize_table(documents)],
                    [_serialize_arrays(arrays, compression=None)],
                ],
                ["documents", "parcel"],
            )

    return _checkpoint_payloads(
        map_batches(texts, encode_batches, "documents binary, parcel binary")
    )


def _iter_encoded_texts(
    batches: Batches,
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch's documents, longest context per token, and rare token hashes."""
    for batch in batches:
        for documents, payload in zip(batch["documents"], batch["parcel"]):
            tokens = _table_to_arrays(_deserialize_table(payload))
            yield _deserialize_table(documents), tokens["nodes"].to_numpy(), tokens[
                "rare"
            ].to_numpy()


def _extract_document_metadata(encoded_df: DataFrame) -> DataFrame:
    """Checkpoint each document's row, doc_id and n_tokens separately from its tokens."""

    def deserialize_metadata(batches: Batches) -> Batches:
        for batch in batches:
            for documents in batch["documents"]:
                yield from _deserialize_table(documents).select(
                    ["row", "doc_id", "n_tokens"]
                ).to_batches()

    schema = "row long, doc_id long, n_tokens long"
    return save(
        map_batches(encoded_df.select("documents"), deserialize_metadata, schema)
    ).rows


def _count_tokens(
    encoded_df: DataFrame, tree: Broadcast[ContextTree], shards: int
) -> DataFrame:
    """Return one payload per shard with exact counts for each (token, context) pair."""

    def count_batches(batches: Batches) -> Batches:
        for _, nodes, rare_tokens in _iter_encoded_texts(batches):
            counts = count_encoded_pairs(
                tree.value, tree.value.codes(nodes), rare_tokens, nodes
            )
            shard_tables = _split_by_token(counts, shards)
            partition_id = TaskContext.get().partitionId()
            yield _build_payload_batch(
                (shard, partition_id, False, _serialize_table(table))
                for shard, table in shard_tables
            )

    payloads_df = map_batches(encoded_df, count_batches, _PAYLOAD_SCHEMA)
    is_final_merge = False
    num_parts = max(1, encoded_df.rdd.getNumPartitions())
    while not is_final_merge:
        num_parts = -(-num_parts // FAN_IN)
        is_final_merge = num_parts == 1
        sharded_df = _by_shard(
            payloads_df.withColumn("part", expr(f"int(part div {FAN_IN})")), shards
        )
        payloads_df = map_batches(
            sharded_df, partial(_merge_counts, tree, is_final_merge), _PAYLOAD_SCHEMA
        )
    return payloads_df


def _merge_counts(
    tree: Broadcast[ContextTree], credit_suffixes: bool, batches: Batches
) -> Batches:
    def merge_tables(tables: list[pa.Table]) -> pa.Table:
        return count_pairs(
            *(column.to_numpy() for column in _concat_tables(tables).columns)
        )

    for (shard, part), payloads in _group_payloads(batches):
        tables = []
        for chunk in _iter_chunks(table for _, table in payloads):
            tables = [merge_tables([*tables, chunk])]
        while (
            credit_suffixes
            and (rows := np.flatnonzero(tables[-1]["node"].to_numpy())).size
        ):
            tokens, nodes, counts = (
                column.to_numpy()[rows] for column in tables[-1].columns
            )
            tables.append(count_pairs(tokens, tree.value.parents[nodes], counts))
        yield _build_payload_batch(
            [(shard, part, False, _serialize_table(merge_tables(tables)))]
        )


def _retain_contexts(
    counts: DataFrame, tree: ContextTree, min_count: int, min_divergence: float
) -> ContextTree:
    """Return the tree with count totals and interpolation weights for its divergent contexts."""
    totals, distinct = (
        _sum_by_context(counts, tree, _compute_totals, 2).round().astype(np.int64)
    )
    tree = replace(tree, totals=totals, distinct=distinct, trust=np.zeros(len(totals)))
    is_candidate = totals >= min_count
    for depth in np.unique(tree.depths[is_candidate])[1:]:
        tested = is_candidate & (tree.depths == depth)
        gains = _sum_by_context(
            counts,
            tree,
            partial(_compute_divergences, tested),
            len(INTERPOLATION_WEIGHTS),
        )
        tree = tree.retaining(tested, gains, min_divergence)
    return tree


def _sum_by_context(
    counts: DataFrame, tree: ContextTree, metric_fn, num_metrics: int
) -> np.ndarray:
    """Sum `metric_fn` over all shards, giving one row per metric and one column per context."""
    tree_bc = counts.sparkSession.sparkContext.broadcast(tree)
    names = [f"f{n}" for n in range(num_metrics)]

    def compute_shard_metrics(batches: Batches) -> Batches:
        for batch in batches:
            for payload in batch["parcel"]:
                values = np.array(
                    metric_fn(tree_bc.value, _deserialize_table(payload)), np.float64
                )
                nodes = np.flatnonzero(values.any(axis=0))
                yield pa.record_batch([nodes, *values[:, nodes]], ["node", *names])

    schema = ", ".join(["node long", *(f"{name} double" for name in names)])
    sums_df = (
        map_batches(counts.select("parcel"), compute_shard_metrics, schema)
        .groupBy("node")
        .sum(*names)
    )
    nodes, *columns = (column.to_numpy() for column in sums_df.toArrow().columns)
    result = np.zeros((num_metrics, len(tree.keys)))
    result[:, nodes] = columns
    return result


def _compute_totals(tree: ContextTree, table: pa.Table) -> list[np.ndarray]:
    nodes = table["node"].to_numpy()
    return [
        np.bincount(nodes, weights, len(tree.keys))
        for weights in (table["count"], None)
    ]


def _compute_divergences(
    tested: np.ndarray, tree: ContextTree, table: pa.Table
) -> np.ndarray:
    """Return each tested context's log-likelihood gain over its suffix, per interpolation weight."""
    shard = CountShard(table, 1)
    return shard.gains(tree, tested, shard.root_probabilities(tree))


def _prune_counts(tree: Broadcast[ContextTree], batches: Batches) -> Batches:
    for batch in batches:
        for shard, payload in zip(batch["shard"], batch["parcel"]):
            table = _deserialize_table(payload)
            nodes = table["node"].to_numpy()
            num_tokens = table["count"].to_numpy()[nodes == ROOT_NODE].sum()
            pruned_payload = _serialize_table(
                table.filter(tree.value.states[nodes] == nodes)
            )
            yield pa.record_batch(
                {"shard": [shard], "tokens": [num_tokens], "parcel": [pruned_payload]}
            )


def _count_branches(
    encoded_df: DataFrame,
    tree: Broadcast[ContextTree],
    words: Broadcast[Vocabulary],
    max_depth: int,
    wave: ShardWave,
    min_count: int,
) -> Checkpoint:
    """Count the candidates outside the tree and checkpoint one payload per shard of `wave`."""

    def decode_histories(parcels: Iterator[tuple[bool, pa.Table]]) -> TokenHistories:
        histories = TokenHistories.decoded(
            [_table_to_arrays(table) for _, table in parcels], tree.value, words.value
        )
        # Counting is the most memory-intensive step and cannot reuse memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return histories

    def count_candidates(batches: Batches) -> Batches:
        for (shard, _), payloads in _group_payloads(batches):
            branches = BranchShard.counted(
                decode_histories(payloads), tree.value, min_count
            )
            if branches.counts.num_rows:
                yield _build_payload_batch(
                    [(shard, 0, False, _serialize_arrays(branches.arrays()))]
                )

    route_fn = partial(_route_histories, tree, words, max_depth, [wave], None)
    histories_df = map_batches(encoded_df, route_fn, _PAYLOAD_SCHEMA)
    return _checkpoint_payloads(
        map_batches(
            _by_shard(histories_df, wave.shards), count_candidates, _PAYLOAD_SCHEMA
        )
    )


def _query_tree(
    tree: Broadcast[ContextTree],
    counts: DataFrame,
    shards: int,
    branches: DataFrame,
    left_out: int,
) -> DataFrame:
    """Look up the tree probabilities each shard of `branches` needs and return them as payloads."""
    counts, copies = _replicate_hot_shards(
        counts, shards, int(tree.value.totals[ROOT_NODE])
    )

    def build_lookups(batches: Batches) -> Batches:
        for shard, branch_shard, _, _ in _iter_branch_shards(batches):
            payloads = []
            for target_shard, request in _split_by_token(
                branch_shard.questions(left_out), shards
            ):
                arrays = {
                    name: request[name].to_numpy() for name in request.column_names
                }
                payload = _serialize_arrays(
                    {**arrays, "asker": [shard], "number": [target_shard]}
                )
                payloads.append(
                    (target_shard, shard % copies.get(target_shard, 1), True, payload)
                )
            yield _build_payload_batch(payloads)

    def resolve_lookups(batches: Batches) -> Batches:
        for shard_counts, requests in _iter_count_shards(batches):
            shard = CountShard(shard_counts, left_out)
            payloads = []
            probs = shard.probabilities(
                tree.value, shard.root_probabilities(tree.value)
            )
            for request in map(_table_to_arrays, requests):
                entries = shard.find(
                    request["token"].to_numpy(), request["state"].to_numpy()
                )
                arrays = {"number": request["number"], "probability": probs[entries]}
                payloads.append(
                    (request["asker"][0].as_py(), 0, False, _serialize_arrays(arrays))
                )
            yield _build_payload_batch(payloads)

    requests_df = map_batches(branches, build_lookups, _PAYLOAD_SCHEMA)
    return map_batches(
        _by_shard(requests_df.union(counts), shards), resolve_lookups, _PAYLOAD_SCHEMA
    )


def _iter_branch_shards(
    batches: Batches,
) -> Iterator[tuple[int, BranchShard, np.ndarray, Iterator[pa.Table]]]:
    """Yield (shard, branches, ordered tree probabilities, requests) for each shard with branches."""
    for (shard, _), payloads in _group_payloads(batches):
        groups = groupby(payloads, itemgetter(0))
        is_request, first_group = next(groups)
        if not is_request:
            branches, tree_probs = _load_branches_and_responses(
                _table_to_arrays(table) for _, table in first_group
            )
            yield shard, branches, tree_probs, (
                table for _, requests in groups for _, table in requests
            )


def _load_branches_and_responses(
    payloads: Iterable[Mapping[str, pa.Array]],
) -> tuple[BranchShard, np.ndarray]:
    """Split a shard's payloads into its branches and its lookup responses, in request order."""
    responses = {}
    for arrays in payloads:
        if "probability" in arrays:
            responses[arrays["number"][0].as_py()] = arrays["probability"].to_numpy()
        else:
            branches = BranchShard.from_arrays(arrays)
    return branches, np.concatenate(
        [np.empty(0), *(responses[n] for n in sorted(responses))]
    )


def _retain_branches(
    candidates: Sequence[Checkpoint],
    query_tree: Callable,
    shards: int,
    min_divergence: float,
) -> tuple[Checkpoint, np.ndarray]:
    """Checkpoint divergent contexts, build per-shard Bloom filters, and discard `candidates`."""
    filter_bytes = max(1, min(_BLOOM_BYTES_PER_SHARD, MAX_SIEVE_BYTES // shards))
    names = ["shard", "contexts", "tokens", "sieve", "parcel"]

    def prune_branches(batches: Batches) -> Batches:
        for shard, branches, tree_probs, _ in _iter_branch_shards(batches):
            pruned, num_tokens = branches.retained(tree_probs, min_divergence)
            payload = _serialize_arrays(pruned.arrays())
            row = (
                np.int32(shard),
                len(pruned.contexts.keys) - 1,
                num_tokens,
                pruned.sieve(filter_bytes),
                payload,
            )
            yield pa.record_batch([[value] for value in row], names)

    candidates_df = reduce(
        DataFrame.union, (wave_checkpoint.rows for wave_checkpoint in candidates)
    )
    sharded_df = _by_shard(query_tree(candidates_df, 1).union(candidates_df), shards)
    schema = "shard int, contexts long, tokens long, sieve binary, parcel binary"
    try:
        retained = _checkpoint_payloads(
            map_batches(sharded_df, prune_branches, schema), tokens=F.sum("tokens")
        )
    finally:
        for wave_checkpoint in candidates:
            wave_checkpoint.discard()
    bloom_filters = np.zeros((shards, filter_bytes), np.uint8)
    for shard, bloom_filter in retained.rows.select("shard", "sieve").collect():
        bloom_filters[shard] = np.frombuffer(bloom_filter, np.uint8)
    return retained, bloom_filters


def _route_histories(
    tree: Broadcast[ContextTree],
    words: Broadcast[Vocabulary],
    max_depth: int,
    waves: Sequence[ShardWave],
    sieves: Broadcast[np.ndarray] | None,
    batches: Batches,
) -> Batches:
    """Route token histories that extend beyond the tree to their branch shards.

    If Bloom filters (`sieves`) are given, apply them and include document row IDs and token counts.
    """
    for documents, nodes, rare_tokens in _iter_encoded_texts(batches):
        tokens = tree.value.decoded(tree.value.codes(nodes), rare_tokens)
        payloads = []
        row_indices, bloom_filters = (
            (_token_row_indices(documents), sieves.value) if sieves else (None, None)
        )
        shard_histories = encode_histories(
            tokens, tree.value, max_depth, waves, bloom_filters, nodes
        )
        for shard, positions, arrays in shard_histories:
            arrays |= words.value.coded(arrays["rare"])
            if sieves:
                arrays |= _count_document_tokens(documents, row_indices.take(positions))
            payloads.append((shard, 0, True, _serialize_arrays(arrays)))
        yield _build_payload_batch(payloads)


def _score_histories(
    tree: Broadcast[ContextTree], words: Broadcast[Vocabulary], batches: Batches
) -> Iterator[pa.Table]:
    for _, branches, tree_probs, requests in _iter_branch_shards(batches):
        lift_fn = CountShard(branches.counts).lifts(branches.contexts, tree_probs)
        for arrays in map(_table_to_arrays, requests):
            histories = TokenHistories.decoded([arrays], tree.value, words.value)
            nodes = branches.longest_contexts(histories, tree.value)
            score_deltas = lift_fn(histories.words.take(histories.bounds[:-1]), nodes)
            sums = np.add.reduceat(score_deltas, _document_offsets(arrays))
            if (changed := np.flatnonzero(sums)).size:
                yield pa.table(
                    {"row": arrays["row"].take(changed), "score": sums[changed]}
                )


def _replicate_hot_shards(
    counts: DataFrame, shards: int, tokens: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the counts as payload rows, and the replica count of each replicated shard.

    To reduce skew, shards with very frequent tokens are replicated, and each replica serves a
    subset of the requests.
    """
    num_replicas = floor(col("tokens") * shards / max(1, tokens)).alias("copies")
    hot_shards_df = (
        counts.select("shard", num_replicas).where("copies > 1").orderBy(desc("copies"))
    )
    part = explode(sequence(lit(0), greatest(num_replicas, lit(1)).cast("int") - 1))
    return counts.select("shard", part, lit(False), "parcel"), dict(
        hot_shards_df.take(_MAX_HOT_SHARDS)
    )


def _token_row_indices(documents: pa.Table) -> np.ndarray:
    counts = documents["n_tokens"].to_numpy()
    return np.repeat(
        np.arange(len(counts), dtype=np.min_scalar_type(len(counts))), counts
    )


def _count_document_tokens(
    documents: pa.Table, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Run-length encode `row_indices` as document row IDs and token counts."""
    starts = run_starts(row_indices)
    counts = downcast_integers(np.diff(starts, append=len(row_indices)))
    return {
        "row": documents["row"].to_numpy().take(row_indices[starts]),
        "counts": counts,
    }


def _document_offsets(documents: Mapping[str, pa.Array]) -> np.ndarray:
    return sizes_to_offsets(documents["counts"].to_numpy())[:-1]


def _build_requests(
    tree: Broadcast[ContextTree],
    words: Broadcast[Vocabulary],
    shards: int,
    asked: range,
    copies: Mapping[int, int],
    batches: Batches,
) -> Batches:
    """Build lookup requests with tokens, contexts and document row IDs for the shards in `asked`."""
    for documents, nodes, rare_tokens in _iter_encoded_texts(batches):
        codes = tree.value.codes(nodes)
        row_indices = _token_row_indices(documents)
        tokens = tree.value.decoded(codes, rare_tokens)
        shard_ids = assign_shards(tokens, shards).astype(np.min_scalar_type(shards))
        selected = np.flatnonzero((shard_ids >= asked.start) & (shard_ids < asked.stop))
        selected = selected[np.argsort(shard_ids[selected], kind="stable")]
        salt = documents["text_hash"][0].as_py()
        payloads = []
        for positions in np.split(selected, run_starts(shard_ids[selected]))[1:]:
            shard = int(shard_ids[positions[0]])
            shard_codes = codes.take(positions)
            rare_arrays = words.value.coded(
                tokens[positions.compress(shard_codes == ROOT_NODE)]
            )
            arrays = {"nodes": nodes[positions], "codes": shard_codes, **rare_arrays}
            payload = _serialize_arrays(
                arrays | _count_document_tokens(documents, row_indices.take(positions))
            )
            payloads.append((shard, salt % copies.get(shard, 1), True, payload))
        yield _build_payload_batch(payloads)


def _sum_by_document(
    parcels: DataFrame, shards: int, score: Callable, metrics_schema: str
) -> DataFrame:
    """Apply `score` to payloads sorted by shard and sum the resulting metrics per document."""
    shards = max(
        parcels.sparkSession.sparkContext.defaultParallelism, shards // _SHARDS_PER_SUM
    )
    partial_scores_df = map_batches(
        parcels, partial(_emit_partial_scores, score, shards), _PAYLOAD_SCHEMA
    )
    return map_batches(
        _by_shard(partial_scores_df, shards),
        _sum_partial_scores,
        f"row long, {metrics_schema}",
    )


def _emit_partial_scores(score: Callable, shards: int, batches: Batches) -> Batches:
    """Yield each shard's partial document scores, hash-partitioned by row ID."""
    for partial_scores in _iter_chunks(score(batches)):
        hashes = extend_hash(
            partial_scores["row"].to_numpy().view(np.uint64), np.uint64(0)
        )
        shard_tables = _split_by_shard(partial_scores, hashes, shards)
        yield _build_payload_batch(
            (shard, 0, False, _serialize_table(table)) for shard, table in shard_tables
        )


def _sum_partial_scores(batches: Batches) -> Batches:
    for _, payloads in _group_payloads(batches):
        totals = []
        for chunk in _iter_chunks(table for _, table in payloads):
            by_document = pa.concat_tables([*totals, chunk]).group_by(
                "row", use_threads=False
            )
            sums = by_document.aggregate(
                [(name, "sum") for name in chunk.column_names[1:]]
            )
            totals = [sums.rename_columns(chunk.column_names)]
        yield from totals[0].to_batches()


def _score_requests(
    tree: Broadcast[ContextTree], words: Broadcast[Vocabulary], batches: Batches
) -> Iterator[pa.Table]:
    for shard_counts, requests in _iter_count_shards(batches):
        shard = CountShard(shard_counts)
        root_probs = shard.root_probabilities(tree.value)
        lift_fn = shard.lifts(tree.value, root_probs)
        # Unseen tokens have entry index -1, which selects the probability appended at the end.
        root_probs = np.log10(np.append(root_probs, tree.value.root_probabilities(0)))
        for request in map(_table_to_arrays, requests):
            tokens = tree.value.decoded(
                request["codes"].to_numpy(), words.value.decoded(request)
            )
            entries = shard.find(tokens)
            sum_per_document = partial(
                np.add.reduceat, indices=_document_offsets(request)
            )
            base_score = sum_per_document(root_probs[entries])
            score_deltas = sum_per_document(
                lift_fn(tokens, tree.value.states.take(request["nodes"].to_numpy()))
            )
            sums = {
                "n_known": sum_per_document(entries >= 0, dtype=np.int64),
                "base_score": base_score,
                "score": base_score + score_deltas,
            }
            yield pa.table({"row": request["row"], **sums})


def _iter_count_shards(
    batches: Batches,
) -> Iterator[tuple[pa.Table, Iterator[pa.Table]]]:
    """Yield each shard's counts and the requests routed to it."""
    for _, payloads in _group_payloads(batches):
        is_request, first = next(payloads)
        remaining = (table for _, table in payloads)
        if is_request:
            yield count_pairs(np.empty(0, np.uint64), np.empty(0, np.int32)), chain(
                [first], remaining
            )
        else:
            yield first, remaining


def _to_payload_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr("shard", "0 AS part", "false AS is_request", "parcel")


def _checkpoint_payloads(parcels: DataFrame, **metrics: Column) -> Checkpoint:
    with session_settings(parcels.sparkSession, _PAYLOAD_SETTINGS):
        return checkpoint(parcels, **metrics)


def _by_shard(parcels: DataFrame, shards: int) -> DataFrame:
    partitioned_df = parcels.repartitionById(
        shards, expr(f"int(pmod(shard + 7919L * part, {shards}))")
    )
    return partitioned_df.sortWithinPartitions("shard", "part", "is_request")


def _group_payloads(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], Iterator[tuple[bool, pa.Table]]]]:
    """Group sorted payloads by (shard, part), deserializing them lazily."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_pylist() for column in batch.columns[:3]), batch["parcel"]
        )
    )
    for key, group in groupby(rows, itemgetter(0, 1)):
        yield key, (
            (is_request, _deserialize_table(payload))
            for _, _, is_request, payload in group
        )


def _iter_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += table.num_rows
        if num_rows >= _ROWS_PER_CHUNK:
            yield _concat_tables(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield _concat_tables(buffer)


def _concat_tables(tables: Sequence[pa.Table]) -> pa.Table:
    """Concatenate tables, promoting integer columns whose widths differ."""
    return pa.concat_tables(tables, promote_options="permissive")


def _split_by_token(table: pa.Table, shards: int) -> Iterator[tuple[int, pa.Table]]:
    return _split_by_shard(table, table["token"].to_numpy(), shards)


def _split_by_shard(
    table: pa.Table, hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, pa.Table]]:
    """Partition a table into shards by hash range, preserving row order within each shard."""
    shard_ids = assign_shards(hashes, shards)
    shard_ids = shard_ids.astype(np.min_scalar_type(shards))
    if (shard_ids[1:] < shard_ids[:-1]).any():
        order = np.argsort(shard_ids, kind="stable")
        table = table.take(order)
        shard_ids = shard_ids.take(order)
    starts = run_starts(shard_ids).tolist()
    for start, stop in zip(starts, [*starts[1:], len(shard_ids)]):
        yield int(shard_ids[start]), table[start:stop]


def _build_payload_batch(
    rows: Iterable[tuple[int, int, bool, bytes]],
) -> pa.RecordBatch:
    row_type = pa.struct(
        {"shard": "int32", "part": "int32", "is_request": "bool", "parcel": "binary"}
    )
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), row_type))


def _serialize_table(table: pa.Table, compression: str | None = "zstd") -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(parcel.as_buffer(), options=options).read_all()


def _serialize_arrays(
    arrays: Mapping[str, np.ndarray | pa.Array], compression: str | None = "zstd"
) -> bytes:
    """Serialize arrays of different lengths as a single row of list columns."""
    lists = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    return _serialize_table(pa.table(lists, list(arrays)), compression)


def _table_to_arrays(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].chunk(0).values for name in table.column_names}
