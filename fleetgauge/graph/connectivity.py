"""Graph connectivity: connected components, hop distances and circular dependencies.

The algorithms run to convergence regardless of path length. Each iteration ends in a
checkpoint, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fleetgauge.graph.topology import (
    Topology,
    assign_group_ids,
    peer_join,
    with_peer_values,
)
from fleetgauge.operators.links import explode_endpoints, join_endpoints
from fleetgauge.operators.skew import join_skewed
from fleetgauge.workspace import Checkpoint, checkpoint, small_broadcasts


def connected_components(graph: Topology) -> DataFrame:
    """Return each vertex's id, component_id (the component's smallest id) and component_size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the member
    of its neighbourhood with the lowest hash. Each iteration removes a constant fraction of the
    vertices, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    links = checkpoint(graph.directed())
    contractions = []
    while links.count:
        candidates = explode_endpoints(links.rows, "id").select(
            "id", explode(array("id", "peer")).alias("label")
        )
        priority = xxhash64("label", lit(len(contractions)))
        min_hash_label = min_by("label", priority).alias("label")
        contraction = checkpoint(
            links.in_few_tasks(candidates.groupBy("id").agg(min_hash_label))
        )
        contractions.append(contraction)
        contracted_links = join_endpoints(links.rows, contraction.rows, "id").select(
            least("src_label", "dst_label").alias("src_id"),
            greatest("src_label", "dst_label").alias("dst_id"),
        )
        remaining_links = contracted_links.filter(
            col("src_id") != col("dst_id")
        ).distinct()
        links = links.advance(links.in_few_tasks(remaining_links))

    initial_labels = graph.vertices.select("id", col("id").alias("label"))
    label_mappings = [
        initial_labels,
        *(contraction.rows for contraction in contractions),
    ]
    labels = reduce(
        lambda acc, mapping: _relabel(mapping, acc), reversed(label_mappings)
    )
    labels_checkpoint = links.advance(labels)
    for contraction in contractions:
        contraction.discard()
    return assign_group_ids(labels_checkpoint.rows, "component")


def _relabel(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Map each label through a later contraction, leaving unmatched labels unchanged."""
    joined = join_skewed(
        labels, later_labels.toDF("label", "later_label"), "label", "left"
    )
    return joined.select("id", coalesce("later_label", "label").alias("label"))


def hop_distances(graph: Topology, sources: DataFrame) -> DataFrame:
    """Return id, hops and via_id for all vertices reachable from `sources`, by breadth-first search.

    via_id is the smallest neighbour one hop closer to a source. Recent BFS levels share one table.
    Once they cover over half of the remaining vertices, they are archived and the links into them
    are pruned. This keeps the many small levels along a chain cheap, regardless of graph size.
    """
    hops = col("hops")
    vertex_count = approx_count_distinct("id")
    initial_level = sources.select(
        "id", lit(0).alias("hops"), lit(None).cast("long").alias("via_id")
    )
    recent_levels = checkpoint(initial_level, depth=F.max(hops))
    unexplored = checkpoint(graph.adjacency(), vertices=vertex_count)
    archived_levels = []
    for depth in count():
        if recent_levels.figures["depth"] != depth:
            break
        should_prune = 2 * recent_levels.count > unexplored.figures["vertices"]
        if should_prune:
            remaining_links = join_skewed(
                unexplored.rows, recent_levels.rows, "id", "left_anti"
            )
            unexplored = unexplored.advance(remaining_links, vertices=vertex_count)
            archived_levels.append(recent_levels)
        candidates = with_peer_values(
            unexplored.rows, recent_levels.rows.filter(hops == depth).select("id")
        )
        candidates = candidates.select(
            "id", lit(depth + 1).alias("hops"), col("peer").alias("via_id")
        )
        if should_prune:
            recent_levels = checkpoint(
                _select_shortest_routes(candidates, depth), depth=F.max(hops)
            )
        else:
            recent_levels = recent_levels.advance(
                _select_shortest_routes(candidates.union(recent_levels.rows), depth),
                depth=F.max(hops),
            )
    distances = recent_levels.advance(
        reduce(
            DataFrame.union,
            (levels.rows for levels in [*archived_levels, recent_levels]),
        )
    )
    for stale_checkpoint in (unexplored, *archived_levels):
        stale_checkpoint.discard()
    return distances.rows


def _select_shortest_routes(routes: DataFrame, depth: int) -> DataFrame:
    """Keep each id's existing route of at most `depth` hops, or else its best new candidate."""
    min_hops = F.min("hops")
    existing_via_id = F.min(when(col("hops") <= depth, col("via_id")))
    via_id = when(min_hops <= depth, existing_via_id).otherwise(F.min("via_id"))
    return routes.groupBy("id").agg(min_hops.alias("hops"), via_id.alias("via_id"))


def dependency_cycles(graph: Topology) -> DataFrame:
    """Return id, cycle_id (smallest id) and cycle_size for strongly connected components of size 2+.

    Each vertex is labelled with the lowest-hash vertex reachable forwards and the one reachable
    backwards. If the two match, it belongs to that vertex's component. A link whose endpoints have
    different labels is on no cycle and is dropped, splitting the remaining graph for the next pass.
    """
    links = checkpoint(graph.directed())
    resolved_labels = [
        graph.vertices.select("id", col("id").alias("label")).filter(lit(False))
    ]
    pass_checkpoints = []
    for seed in count():
        if not links.count:
            break
        directions = {"reaches": col("outgoing"), "reached_by": ~col("outgoing")}
        label_aggs = (
            coalesce(F.max(when(direction, col("label"))), "id").alias(name)
            for name, direction in directions.items()
        )
        min_labels = _propagate_min_labels(links.rows, seed)
        reachability = min_labels.advance(
            min_labels.rows.groupBy("id").agg(*label_aggs)
        )
        pass_checkpoints.append(reachability)
        resolved_vertices = reachability.rows.filter(
            col("reaches") == col("reached_by")
        )
        resolved_labels.append(resolved_vertices.select("id", "reaches"))
        unresolved_links = join_endpoints(links.rows, reachability.rows, "id").filter(
            (col("src_reaches") == col("dst_reaches"))
            & (col("src_reached_by") == col("dst_reached_by"))
            & (col("src_reaches") != col("src_reached_by"))
        )
        with small_broadcasts(unresolved_links.sparkSession):
            links = links.advance(unresolved_links.select("src_id", "dst_id"))
    labels = links.advance(reduce(DataFrame.union, resolved_labels))
    for reachability in pass_checkpoints:
        reachability.discard()
    return assign_group_ids(labels.rows, "cycle").filter(col("cycle_size") > 1)


def _propagate_min_labels(links: DataFrame, seed: int) -> Checkpoint:
    """Return id, outgoing and label: the lowest-hash vertex reachable from id in each direction.

    Each vertex receives its neighbours' updated labels and also looks up the label of its own label.
    This pointer jumping propagates a label along a chain in far fewer iterations than its length.
    """
    label = col("label")
    group_keys = ["id", "outgoing"]
    min_hash_label = min_by(label, xxhash64(label, lit(seed)))
    label_aggs = [
        min_hash_label.alias("label"),
        (~min_hash_label.eqNullSafe(F.max("held"))).alias("changed"),
    ]
    change_count = count_if("changed")

    with peer_join(explode_endpoints(links, "id")) as adjacency:
        initial_candidates = adjacency.rows.withColumn(
            "label", explode(array("id", "peer"))
        )
        initial_candidates = initial_candidates.withColumn(
            "held", lit(None).cast("long")
        )
        labels = checkpoint(
            initial_candidates.groupBy(*group_keys).agg(*label_aggs),
            changes=change_count,
        )
        while labels.figures["changes"]:
            changed_labels = labels.rows.filter("changed").withColumnRenamed(
                "outgoing", "way"
            )
            neighbour_labels = adjacency.with_values(changed_labels).filter(
                col("outgoing") == col("way")
            )
            # A vertex with no links in a direction has no row for it, so its label defaults to its id.
            jumped_labels = join_skewed(
                labels.rows.withColumnRenamed("label", "held"),
                labels.rows.select(col("id").alias("held"), "outgoing", label),
                ["held", "outgoing"],
                "left",
            ).withColumn("label", coalesce(label, "held"))
            candidates = jumped_labels.unionByName(
                neighbour_labels, allowMissingColumns=True
            )
            labels = labels.advance(
                candidates.groupBy(*group_keys).agg(*label_aggs), changes=change_count
            )
    return labels
