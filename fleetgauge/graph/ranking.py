"""Per-vertex metrics: PageRank, k-core numbers, community detection and approximate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    struct,
    when,
)

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.graph.topology import (
    PeerJoin,
    Topology,
    degrees,
    peer_join,
    with_peer_values,
)
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import checkpoint

_ITERATIONS_PER_CHECKPOINT = 5

# Below this fraction of changed vertices, incremental updates are cheaper than a pass over all links.
_INCREMENTAL_UPDATE_RATIO = 0.02
_SMALL_GRAPH_PASSES = 3


def pagerank(graph: Topology, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return id and PageRank score. Dangling mass is redistributed evenly, and scores sum to 1."""
    score = col("score")
    out_degree = col("out_degree")
    dangling_mass = null_to_zero(F.sum(when(out_degree.isNull(), score)))
    contribution = (damping * score / out_degree).alias("score")
    score_aggs = [F.max(out_degree).alias("out_degree"), F.sum(score).alias("score")]

    with peer_join(graph.directed().toDF("peer", "id")) as links:
        out_degrees = links.rows.groupBy("peer").count().toDF("id", "out_degree")
        # Scores are kept at a mean of 1 and normalised at the end.
        initial_scores = graph.vertices.join(out_degrees, "id", "left").withColumn(
            "score", lit(1.0)
        )
        state = checkpoint(initial_scores, unspent=dangling_mass)
        if not state.count:
            return state.rows.select("id", score)
        for _ in range(iterations):
            base_score = 1 - damping + damping * state.figures["unspent"] / state.count
            contributions = links.with_values(state.rows.select("id", contribution))
            score_terms = state.rows.withColumn("score", lit(base_score)).unionByName(
                contributions, allowMissingColumns=True
            )
            state = state.advance(
                score_terms.groupBy("id").agg(*score_aggs), unspent=dangling_mass
            )
    return state.rows.select("id", (score / state.count).alias("score"))


def core_numbers(graph: Topology) -> DataFrame:
    """Return id and core_number, the largest k for which the vertex belongs to a k-core.

    Each vertex's upper bound starts at its degree and is repeatedly replaced by the h-index of its
    neighbours' bounds. Bounds never increase and converge to the core numbers (Lü, Zhou, Zhang and
    Stanley, 2016). Neighbours are counted per distinct bound first, so a hub sorts a small histogram.

    Once few bounds are still changing in a large graph, only their neighbours are recomputed and only
    decreased bounds are written. Small graphs are faster with several full passes per checkpoint.
    """
    change_count = count_if("changed")
    with peer_join(graph.adjacency()) as links:
        initial_bounds = (
            degrees(links.rows).toDF("id", "bound").withColumn("changed", lit(True))
        )
        snapshot = checkpoint(initial_bounds, changes=change_count)
        incremental_threshold, passes = (
            (0, _SMALL_GRAPH_PASSES)
            if links.is_small
            else (_INCREMENTAL_UPDATE_RATIO * snapshot.count, 1)
        )
        while snapshot.figures["changes"] > incremental_threshold:
            bounds = snapshot.rows.drop("changed")
            for _ in range(passes):
                bounds = _compute_h_indexes(links.with_values(bounds))
            snapshot = snapshot.advance(
                _flag_changed_bounds(bounds, snapshot.rows), changes=change_count
            )

        updates = checkpoint(snapshot.rows.filter("changed"), changes=change_count)
        while updates.figures["changes"]:
            updates = updates.advance(
                _propagate_changes(links, snapshot.rows, updates.rows),
                changes=change_count,
            )
    return _with_current_bounds(
        graph.vertices.select("id"), snapshot.rows, updates.rows
    ).select("id", null_to_zero("bound").cast("int").alias("core_number"))


def _propagate_changes(
    links: PeerJoin, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute the neighbours of changed vertices and return the accumulated updates to `snapshot`."""
    affected = (
        links.with_values(updates.filter("changed").select("id"))
        .select("id")
        .distinct()
    )
    neighbour_bounds = _with_current_bounds(
        links.with_values(affected), snapshot, updates
    )
    bounds = _compute_h_indexes(
        neighbour_bounds.select(col("peer").alias("id"), "bound")
    )
    decreased_bounds = _flag_changed_bounds(
        bounds, _with_current_bounds(affected, snapshot, updates)
    ).filter("changed")
    updates_by_id = (
        updates.withColumn("changed", lit(False)).union(decreased_bounds).groupBy("id")
    )
    return updates_by_id.agg(
        F.min("bound").alias("bound"), F.max("changed").alias("changed")
    )


def _with_current_bounds(
    df: DataFrame, snapshot: DataFrame, updates: DataFrame
) -> DataFrame:
    for name, table in (("older", snapshot), ("newer", updates)):
        df = join_skewed(df, table.select("id", col("bound").alias(name)), "id", "left")
    return df.withColumn("bound", coalesce("newer", "older")).drop("newer", "older")


def _compute_h_indexes(neighbour_bounds: DataFrame) -> DataFrame:
    """Return each vertex's id and new bound, the h-index of its neighbours' bounds."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("bound"))
    )
    candidates = (
        neighbour_bounds.groupBy("id", "bound")
        .count()
        .withColumn("h", least("bound", cumulative_count))
    )
    return candidates.groupBy("id").agg(F.max("h").alias("bound"))


def _flag_changed_bounds(bounds: DataFrame, previous_bounds: DataFrame) -> DataFrame:
    joined = bounds.join(previous_bounds.selectExpr("id", "bound AS earlier"), "id")
    return joined.selectExpr("id", "bound", "bound < earlier AS changed")


def detect_communities(graph: Topology, iterations: int = 10) -> DataFrame:
    """Return id, community_id and community_size using synchronous label propagation.

    Each vertex takes the most frequent label among itself and its neighbours. Ties are broken
    by the smallest label, so the result does not depend on partitioning.
    """
    labels = graph.vertices.select("id", col("id").alias("community_id"))
    sort_key = struct(-col("count"), "community_id")
    most_frequent_label = min_by("community_id", sort_key).alias("community_id")
    labels_checkpoint = None
    with peer_join(_adjacency_with_self_loops(graph)) as adjacency:
        for iteration in range(1, iterations + 1):
            label_counts = (
                adjacency.with_values(labels).groupBy("id", "community_id").count()
            )
            labels = label_counts.groupBy("id").agg(most_frequent_label)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels_checkpoint = (
                    labels_checkpoint.advance(labels)
                    if labels_checkpoint
                    else checkpoint(labels)
                )
                labels = labels_checkpoint.rows
    sizes = labels.groupBy("community_id").agg(count("*").alias("community_size"))
    return join_skewed(labels, sizes, "community_id").select(
        "id", "community_id", "community_size"
    )


def approximate_reach(
    graph: Topology, max_hops: int = 3, sketch_bits: int = 11
) -> DataFrame:
    """Return id and reach_1 to reach_<max_hops>: the vertex count within n hops, including itself.

    reach_1 is exact. The rest are estimated by merging neighbours' HyperLogLog sketches (Boldi, Rosa
    and Vigna, 2011), so a hub sends a fixed-size sketch instead of its neighbour list. The standard
    error is 1.04 / sqrt(2 ** sketch_bits), 2.3% by default.
    """
    adjacency = checkpoint(_adjacency_with_self_loops(graph)).rows
    sketches = adjacency.groupBy("id").agg(
        hll_sketch_agg("peer", sketch_bits).alias("sketch"), count("*").alias("reach_1")
    )
    is_self_loop = col("id") == col("peer")
    for hops in range(2, max_hops + 1):
        previous_reach_columns = [f"reach_{distance}" for distance in range(1, hops)]
        sketches = (
            with_peer_values(adjacency, sketches)
            .groupBy("id")
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                *(
                    F.max(when(is_self_loop, col(name))).alias(name)
                    for name in previous_reach_columns
                ),
            )
            .withColumn(
                f"reach_{hops}",
                greatest(previous_reach_columns[-1], hll_sketch_estimate("sketch")),
            )
        )
    return sketches.drop("sketch")


def _adjacency_with_self_loops(graph: Topology) -> DataFrame:
    return graph.adjacency().union(graph.vertices.select("id", "id"))
