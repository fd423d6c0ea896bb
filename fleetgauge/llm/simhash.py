"""Near-duplicate document detection using SimHash and a meet-in-the-middle Hamming ball search.

Two fingerprints are within Hamming distance r if and only if some variant is within r // 2 bits
of one and (r + 1) // 2 bits of the other. Each distinct fingerprint therefore emits every variant
in its Hamming ball, and fingerprints that collide on a variant are verified and linked.

A ball of radius 2 has 2,081 variants, so expansion is deferred until after the shuffle. The
shuffle key is a variant's bit prefix; all variants of a fingerprint with the same prefix are sent
as one row and expanded by the receiving task. This shuffles 25 times fewer rows for a million
documents, and 4 times fewer for ten billion.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fleetgauge.graph.connectivity import connected_components
from fleetgauge.graph.topology import Topology
from fleetgauge.llm.documents import (
    KEY_COLUMNS,
    keep_documents,
    select_keyed_texts,
    repartition_if_small,
)
from fleetgauge.llm.tasks import Batches, find_sorted, map_batches, save, ship_library
from fleetgauge.operators.skew import join_skewed, split_by_size

MAX_DISTANCE = 6
_ROWS_PER_SHARD = 16_000
_VARIANTS_PER_BATCH = 1 << 17


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return doc_id, text_hash and the 64-bit SimHash fingerprint for each row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. Text shorter than `shingle_words`
    words is treated as one shingle. Text that is null or has no words gets a fingerprint of zero.
    """
    return map_batches(
        repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS),
        partial(_fingerprint_batches, shingle_words, seed),
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return doc_id, text_hash, fingerprint, component_id and is_first for each row.

    Fingerprints within Hamming distance `max_distance` are linked. component_id is the smallest
    doc_id in the connected component, or null if all its ids are null. is_first flags the group's
    document with that id, with ties broken by the smallest text hash.

    Texts are not truncated. Null and empty texts have fingerprint zero and are linked as usual.
    Duplicate input rows produce duplicate output rows. Empty input returns an empty result, and
    columns other than doc_id and text are ignored.
    """
    fingerprints = save(compute_fingerprints(docs, shingle_words)).rows
    sort_key = struct(isnull("doc_id").alias("no_id"), *KEY_COLUMNS)
    distinct = save(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    links = save(
        build_fingerprint_links(distinct.rows, distinct.count, max_distance)
    ).rows

    vertices = links.select(explode(array("src_id", "dst_id")).alias("id")).distinct()
    components = connected_components(Topology(vertices, links))
    components = components.select(col("id").alias("fingerprint"), "component_id")
    min_keys = components.join(distinct.rows, "fingerprint").groupBy("component_id")
    min_keys = min_keys.agg(F.min("first").alias("group_first"))
    canonical = join_skewed(components, min_keys, "component_id").select(
        "fingerprint", "group_first"
    )
    canonical = distinct.rows.join(canonical, "fingerprint", "left")
    canonical = canonical.select(
        "fingerprint", coalesce("group_first", "first").alias("first")
    )
    return join_skewed(fingerprints, canonical, "fingerprint").select(
        *KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one full row per `find_near_duplicate_groups` group, keeping its first document."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical = save(
        groups.filter("is_first").groupBy(KEY_COLUMNS).count(),
        most_repeats=F.max("count"),
    )
    canonical_docs = keep_documents(docs, canonical.rows)
    return (
        canonical_docs
        if canonical.figures["most_repeats"] == 1
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def build_fingerprint_links(
    distinct_df: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return enough (src_id, dst_id) edges to connect all fingerprints within `max_distance`.

    `count` is the number of distinct fingerprints. Shards skewed by a dense cluster of fingerprints
    are expanded before the shuffle and repartitioned by full variant. The number of rows per
    variant is bounded by the Hamming ball size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    ship_library(distinct_df.sparkSession)
    radius = (max_distance + 1) // 2
    prefix_bits = next(
        n
        for n in range(1, 64)
        if count * _hamming_ball_size(n, radius) <= _ROWS_PER_SHARD << n
    )
    suffix_bits = 64 - prefix_bits
    fingerprint = col("fingerprint")
    variant = col("variant")
    prefix_mask = explode(
        _mask_array_literal(
            _hamming_ball_masks(prefix_bits, radius) << np.uint64(suffix_bits)
        )
    )
    sharded_df = (
        distinct_df.select(fingerprint, prefix_mask.alias("flips"))
        .select(fingerprint, fingerprint.bitwiseXOR(col("flips")).alias("variant"))
        .withColumn("shard", shiftrightunsigned(variant, suffix_bits))
    )

    def link_shards(df: DataFrame, bits: int) -> DataFrame:
        def link_shard(shard: pa.Table) -> pa.Table:
            return _spanning_links(_find_colliding_pairs(shard, bits, max_distance))

        return df.groupBy("shard").applyInArrow(link_shard, "src_id long, dst_id long")

    def link_skewed_shards(df: DataFrame) -> DataFrame:
        masks_by_distance = array(
            *(
                _mask_array_literal(_hamming_ball_masks(suffix_bits, radius - n))
                for n in range(radius + 1)
            )
        )
        suffix_mask = explode(
            masks_by_distance[bit_count(fingerprint.bitwiseXOR(variant))]
        )
        expanded_df = df.withColumn("rest", suffix_mask).withColumn(
            "variant", expr("variant ^ rest")
        )
        num_shards = count * _hamming_ball_size(64, radius) // _VARIANTS_PER_BATCH + 1
        return link_shards(
            expanded_df.withColumn("shard", pmod(xxhash64(variant), lit(num_shards))), 0
        )

    return split_by_size(
        sharded_df, "shard", partial(link_shards, bits=suffix_bits), link_skewed_shards
    ).distinct()


def _fingerprint_batches(shingle_words: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = b"".join(
            _fingerprint(text.as_py(), shingle_words, seed) for text in texts
        )
        yield batch.select(KEY_COLUMNS).append_column(
            "fingerprint", pa.array(np.frombuffer(fingerprints, "<i8"))
        )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, distance) for distance in range(radius + 1))


@cache
def _hamming_ball_masks(bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most `radius` of the lowest `bits` bits."""
    bit_masks = [1 << bit for bit in range(bits)]
    masks = [
        sum(subset)
        for size in range(radius + 1)
        for subset in combinations(bit_masks, size)
    ]
    return np.array(masks, np.uint64)


def _mask_array_literal(masks: np.ndarray) -> Column:
    return from_json(lit(str(masks.view(np.int64).tolist())), "array<long>")


def _expand_variants(shard: pa.Table, bits: int, radius: int):
    """Yield bounded (fingerprints, variants) batches for a shard, one row of variants per fingerprint."""
    fingerprints, base_variants = (
        shard[name].to_numpy().view(np.uint64) for name in ("fingerprint", "variant")
    )
    distances = np.bitwise_count(fingerprints ^ base_variants)
    for distance in range(radius + 1):
        row_idx = np.flatnonzero(distances == distance)
        masks = _hamming_ball_masks(bits, radius - distance)
        for batch_idx in np.array_split(
            row_idx, len(row_idx) * len(masks) // _VARIANTS_PER_BATCH + 1
        ):
            yield fingerprints[batch_idx], base_variants[batch_idx, None] ^ masks


def _find_colliding_pairs(shard: pa.Table, bits: int, max_distance: int) -> np.ndarray:
    """Return verified fingerprint pairs that collide in this shard, deduplicated per batch.

    For each variant, one fingerprint within `max_distance // 2` bits is chosen as its
    representative. Every other fingerprint that emits the variant is within `max_distance` of the
    representative, so linking only to it preserves connectivity.
    """
    inner_batches = list(_expand_variants(shard, bits, max_distance // 2))
    inner_variants, first_idx = np.unique(
        np.concatenate([v.ravel() for _, v in inner_batches]), True
    )
    representatives = np.concatenate(
        [np.repeat(fingerprints, v.shape[1]) for fingerprints, v in inner_batches]
    )[first_idx]
    prefilter = np.zeros(1 << 20, bool)
    prefilter[inner_variants.view(np.int64) & (len(prefilter) - 1)] = True

    pairs = []
    for fingerprints, variants in _expand_variants(
        shard, bits, (max_distance + 1) // 2
    ):
        flat_variants = variants.ravel()
        candidate_idx = np.flatnonzero(
            prefilter[flat_variants.view(np.int64) & (len(prefilter) - 1)]
        )
        found, match_idx = find_sorted(inner_variants, flat_variants[candidate_idx])
        collisions = np.column_stack(
            [
                fingerprints[candidate_idx[found] // variants.shape[1]],
                representatives[match_idx],
            ]
        )
        collisions = np.unique(collisions[collisions[:, 0] != collisions[:, 1]], axis=0)
        pairs.append(
            collisions[
                np.bitwise_count(collisions[:, 0] ^ collisions[:, 1]) <= max_distance
            ]
        )
    return np.concatenate(pairs)


def _spanning_links(pairs: np.ndarray) -> pa.Table:
    """Reduce a shard's pairs to one edge from each fingerprint to the minimum of its component."""
    vertices, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(vertices))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    non_roots = np.flatnonzero(parents != np.arange(len(vertices)))
    vertices = vertices.view(np.int64)
    return pa.table(
        {"src_id": vertices[non_roots], "dst_id": vertices[parents[non_roots]]}
    )
