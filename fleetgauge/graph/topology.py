"""Network topology without timestamps or bandwidths, used as input to the whole-graph metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetgauge.operators import skew
from fleetgauge.operators.inventory import mac_ids
from fleetgauge.operators.links import explode_endpoints, join_endpoints
from fleetgauge.operators.skew import Transform, join_skewed
from fleetgauge.workspace import checkpoint, small_broadcasts


@dataclass(frozen=True)
class Topology:
    """Unique `vertices` (id) and their `links` (src_id, dst_id), which may repeat or be self loops."""

    vertices: DataFrame
    links: DataFrame

    @classmethod
    def from_flows(
        cls, flows: DataFrame, mac_to_rid: DataFrame, rid_to_id: DataFrame
    ) -> Topology:
        """Build a graph of all registered ids, linking those with a flow between their MACs."""
        pairs = flows.select("src_mac", "dst_mac").distinct()
        return cls(
            rid_to_id.select("id"),
            join_endpoints(pairs, mac_ids(mac_to_rid, rid_to_id), "mac"),
        )

    def directed(self) -> DataFrame:
        """Return the distinct (src_id, dst_id) links, excluding self loops."""
        return self._without_loops().distinct()

    def adjacency(self) -> DataFrame:
        """Return the distinct (id, peer) pairs in both directions, excluding self loops."""
        return (
            explode_endpoints(self._without_loops(), "id")
            .select("id", "peer")
            .distinct()
        )

    def _without_loops(self) -> DataFrame:
        return self.links.select("src_id", "dst_id").filter(
            col("src_id") != col("dst_id")
        )


def degrees(adjacency: DataFrame) -> DataFrame:
    """Return id and degree for each vertex that has neighbours."""
    return adjacency.groupBy("id").agg(count("*").alias("degree"))


def with_peer_values(adjacency: DataFrame, values: DataFrame) -> DataFrame:
    """Join a table with one row per id to the `peer` side of an adjacency."""
    return join_skewed(adjacency, values.withColumnRenamed("id", "peer"), "peer")


class PeerJoin(NamedTuple):
    """A checkpointed adjacency, `with_peer_values` bound to it, and whether it can be broadcast."""

    rows: DataFrame
    with_values: Transform
    is_small: bool


@contextmanager
def peer_join(adjacency: DataFrame) -> Iterator[PeerJoin]:
    """Prepare an adjacency for a loop that joins it to new values on each iteration.

    An adjacency too large to broadcast is partitioned and sorted once, so each iteration shuffles
    only the values. A hub's links are salted into buckets of bounded size, and its value is
    replicated to each bucket. Results needed afterwards must be checkpointed before the block exits.

    `small_broadcasts` is active inside the block, so links and values stay on the executors.
    """
    checkpointed = checkpoint(adjacency)
    is_small = checkpointed.fits_broadcast()
    with checkpointed, small_broadcasts(adjacency.sparkSession):
        if is_small:
            yield PeerJoin(
                checkpointed.rows, partial(with_peer_values, checkpointed.rows), True
            )
            return

        required_salts = ceil(count("*") / skew.CROWDED_ROWS).alias("shares")
        hubs = checkpoint(
            checkpointed.rows.groupBy("peer")
            .agg(required_salts)
            .filter(col("shares") > 1)
        )
        num_salts = coalesce("shares", lit(1))
        join_keys = ["peer", "share"]

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = join_skewed(df, hubs.rows, "peer", "left")
            return with_salt_counts.withColumn("share", salt).drop("shares")

        salted = with_salt(checkpointed.rows, pmod(xxhash64("id"), num_salts))
        links = (
            salted.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
        )
        all_salts = explode(sequence(lit(0), num_salts - 1))

        def join_values(values: DataFrame) -> DataFrame:
            replicated = with_salt(values.withColumnRenamed("id", "peer"), all_salts)
            return links.join(replicated, join_keys).drop("share")

        try:
            yield PeerJoin(checkpointed.rows, join_values, False)
        finally:
            links.unpersist()
            hubs.discard()


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Convert id and label to id, <prefix>_id (the smallest id with that label) and <prefix>_size."""
    groups = labels.groupBy("label").agg(
        F.min("id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return join_skewed(labels, groups, "label").select(
        "id", f"{prefix}_id", f"{prefix}_size"
    )
