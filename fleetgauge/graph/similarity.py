"""Find vertices with similar neighbour sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from fleetgauge.graph.topology import Topology, with_peer_values
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import Checkpoint, checkpoint

# A neighbour in more prefixes than this is a hub; sharing it is not enough to form a candidate pair.
HUB_DEGREE_THRESHOLD = 32

# Probability of missing a pair that lies exactly on the threshold and shares only hub neighbours.
FALSE_NEGATIVE_RATE = 0.01

_HASHES_PER_BAND = 4
_MAX_BANDS = 48

# Prevents floating-point error from filtering out a pair that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 - 1e-12


def find_similar_vertices(
    graph: Topology, threshold: float = 0.6, min_degree: int = 3
) -> DataFrame:
    """Return pairs id_a < id_b whose neighbour sets have a Jaccard similarity of at least `threshold`.

    Identical sets are deduplicated to one representative, and all their vertex pairs are returned.
    Other similar sets must share one of their rarest members (prefix filtering; Xiao, Wang, Lin and
    Yu, 2008), so a hub linked to every vertex generates no candidates. If even the rarest members
    are hubs, as for clients of shared services, a pair must also match in a MinHash band, and is
    missed with probability at most `FALSE_NEGATIVE_RATE`. All returned metrics are exact.
    """
    with checkpoint(graph.adjacency()) as adjacency:
        sets = checkpoint(group_by_neighbour_set(adjacency.rows)).rows
        with generate_candidate_pairs(
            adjacency.rows, sets, threshold, min_degree
        ) as candidates:
            similar_pairs = checkpoint(
                _verify_candidates(candidates.rows, adjacency.rows, threshold)
            ).rows

    duplicates = sets.filter(
        (col("id") != col("first")) & (col("degree") >= min_degree)
    )
    identical_pairs = (
        duplicates.select("first", "degree")
        .distinct()
        .select("first", "first", "degree", lit(1.0))
    )
    pairs = similar_pairs.union(identical_pairs)
    for side in ("small", "large"):
        pairs = join_skewed(
            pairs, sets.select("first", "id").toDF(side, f"{side}_id"), side
        )
    is_canonical_pair = (col("small") != col("large")) | (
        col("small_id") < col("large_id")
    )
    return pairs.filter(is_canonical_pair).select(
        least("small_id", "large_id").alias("id_a"),
        greatest("small_id", "large_id").alias("id_b"),
        "shared_peers",
        "similarity",
    )


def group_by_neighbour_set(adjacency: DataFrame) -> DataFrame:
    """Return id, degree and `first`, the smallest id with the same 128-bit neighbour set digest."""
    digest_columns = (
        bit_xor(xxhash64(lit(seed), "peer")).alias(f"digest_{seed}") for seed in (0, 1)
    )
    digests = adjacency.groupBy("id").agg(count("*").alias("degree"), *digest_columns)
    group_keys = digests.columns[1:]
    representatives = digests.groupBy(group_keys).agg(F.min("id").alias("first"))
    return join_skewed(digests, representatives, group_keys).select(
        "id", "degree", "first"
    )


def generate_candidate_pairs(
    adjacency: DataFrame, sets: DataFrame, threshold: float, min_degree: int
) -> Checkpoint:
    """Return candidate pairs (small, large) of distinct neighbour sets, with their degrees."""
    representatives = sets.filter(
        (col("id") == col("first")) & (col("degree") >= min_degree)
    )
    links = join_skewed(adjacency, representatives.select("id"), "id", "left_semi")
    peers = with_peer_values(
        links, sets.select("id", col("degree").alias("peer_degree"))
    )
    with checkpoint(_prefix_filter_peers(peers, threshold)) as prefixes:
        hub_flags = prefixes.rows.groupBy("peer").agg(
            (count("*") > HUB_DEGREE_THRESHOLD).alias("popular")
        )
        flagged = join_skewed(prefixes.rows, hub_flags, "peer")
        prefix_keys = checkpoint(flagged, popular=count_if("popular"))
    with prefix_keys:
        blocking_keys = prefix_keys.rows.filter(~col("popular")).withColumn(
            "band", lit(0)
        )
        if prefix_keys.figures["popular"]:
            hub_keys = prefix_keys.rows.filter("popular")
            links_to_hash = join_skewed(
                adjacency, hub_keys.select("id"), "id", "left_semi"
            )
            banded = join_skewed(
                hub_keys, _compute_minhash_bands(links_to_hash, threshold), "id"
            )
            blocking_keys = blocking_keys.unionByName(
                banded.withColumn("band", explode("band"))
            )

        # The smaller set needs a higher overlap ratio, so a shorter prefix is sufficient.
        min_overlap_ratio = 2 * threshold / (1 + threshold) * _TOLERANCE_FACTOR
        small_keys = blocking_keys.filter(
            col("at_least_as_common") >= col("degree") * min_overlap_ratio
        )
        return checkpoint(
            join_skewed(
                _select_join_side(small_keys, "small"),
                _select_join_side(blocking_keys, "large"),
                ["peer", "band"],
            )
            .filter(array("small_degree", "small") < array("large_degree", "large"))
            .filter(
                col("small_degree")
                >= col("large_degree") * threshold * _TOLERANCE_FACTOR
            )
            .drop("peer", "band")
            .distinct()
        )


def _prefix_filter_peers(peers: DataFrame, threshold: float) -> DataFrame:
    """Drop each vertex's most common neighbours, which alone could not reach `threshold`.

    Neighbours of equal degree are kept or dropped together, so a hub only requires sorting a degree
    histogram rather than all of its neighbours.
    """
    vertex_window = Window.partitionBy("id")
    histogram = peers.groupBy("id", "peer_degree").count()
    prefix_degrees = histogram.select(
        "id",
        "peer_degree",
        F.sum("count").over(vertex_window).alias("degree"),
        F.sum("count")
        .over(vertex_window.orderBy(desc("peer_degree")))
        .alias("at_least_as_common"),
    ).filter(
        (col("at_least_as_common") >= col("degree") * threshold * _TOLERANCE_FACTOR)
        & (col("peer_degree") > 1)
    )
    return join_skewed(peers, prefix_degrees, ["id", "peer_degree"]).drop("peer_degree")


def _compute_minhash_bands(adjacency: DataFrame, threshold: float) -> DataFrame:
    """Return id and the array `band` of MinHash signatures, each as wide as `_MAX_BANDS` allows."""
    for band_width in range(_HASHES_PER_BAND, 0, -1):
        num_bands = math.ceil(
            math.log(FALSE_NEGATIVE_RATE)
            / math.log1p(-(threshold**band_width) * _TOLERANCE_FACTOR)
        )
        if num_bands <= _MAX_BANDS:
            break
    band_exprs = [
        ", ".join(f"min(hash({b}, {n}, peer))" for n in range(band_width))
        for b in range(num_bands)
    ]
    signatures = ", ".join(f"hash({minhashes})" for minhashes in band_exprs)
    return adjacency.groupBy("id").agg(expr(f"array({signatures})").alias("band"))


def _verify_candidates(
    candidates: DataFrame, adjacency: DataFrame, threshold: float
) -> DataFrame:
    small_peers = join_skewed(candidates, adjacency.toDF("small", "peer"), "small")
    shared_peers = join_skewed(
        small_peers, adjacency.toDF("large", "peer"), ["large", "peer"]
    )
    similarity = col("count") / (
        col("small_degree") + col("large_degree") - col("count")
    )
    verified = (
        shared_peers.groupBy(*candidates.columns)
        .count()
        .filter(similarity >= threshold)
    )
    return verified.select(
        "small",
        "large",
        col("count").alias("shared_peers"),
        similarity.alias("similarity"),
    )


def _select_join_side(keys: DataFrame, side: str) -> DataFrame:
    return keys.select("peer", "band", "id", "degree").toDF(
        "peer", "band", side, f"{side}_degree"
    )
