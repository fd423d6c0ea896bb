"""Pack documents into training sequences using hierarchical residual best-fit bin packing.

Groups of chunks are packed in parallel, and nearly full bins are finalized. Underfull bins become
the items of the next level, where several groups are merged, until one group remains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from fleetgauge.llm.documents import (
    KEY_COLUMNS,
    select_keyed_texts,
    repartition_if_small,
    unique_column_name,
)
from fleetgauge.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    save,
    ship_library,
)
from fleetgauge.llm.tokens import encoder_for, ids_as_bytes, broadcast_vocabulary

_PLACEMENT_SCHEMA = "group long, item long, bin long, offset long, residual_load long"


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize and chunk documents, returning doc_id, piece, start, length and ids per chunk.

    Each document is encoded as its token ids followed by `end_id`; `ids` stores them as
    little-endian unsigned 32-bit integers. Only documents longer than `capacity` are split, and
    only their first chunk may be shorter than `capacity`. A null or empty text produces one chunk
    with one id. Rows are chunked independently, regardless of doc_id or duplicates. Other columns
    are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    return map_batches(
        repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS),
        partial(_chunk_batches, vocabulary, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_items: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a sequence_id and an offset within that sequence, based on its `length`.

    A sequence holds at most `capacity` tokens and has no gaps. Each task packs about `group_items`
    items at every level: a group carries at most `group_items // fan_in` of its emptiest bins to
    the next level and finalizes the rest. Since best-fit leaves at most one bin per group half
    empty, finalizing them costs at most one sequence per group.

    Duplicate rows are packed as separate items. Rows whose length is null, negative or above
    `capacity` are kept with a null sequence_id and offset. Existing sequence_id and offset columns
    are replaced, and other columns are preserved. Empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("at least two groups must merge at each level")
    ship_library(chunks.sparkSession)
    item_column = unique_column_name(chunks, "item")
    length = col("length")
    is_partial = length.between(0, capacity - 1)
    indexed_chunks = save(
        chunks.drop("sequence_id", "offset").withColumn(
            item_column, monotonically_increasing_id()
        ),
        partial=count_if(is_partial),
    )
    num_groups = max(1, -(-indexed_chunks.figures["partial"] // group_items))
    items = indexed_chunks.rows.filter(is_partial).select(
        pmod(xxhash64(item_column), lit(num_groups)).alias("group"),
        col(item_column).alias("item"),
        length,
    )

    levels = []
    while num_groups:
        max_residual_bins = max(1, group_items // fan_in) if num_groups > 1 else 0
        pack_group = _make_group_packer(
            capacity, fill_threshold * capacity, max_residual_bins
        )
        levels.append(
            save(
                items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
            ).rows
        )
        items = (
            levels[-1]
            .filter(isnotnull("residual_load"))
            .selectExpr(
                f"`group` div {fan_in} AS `group`",
                "bin AS item",
                "residual_load AS length",
            )
        )
        num_groups = -(-num_groups // fan_in) if max_residual_bins else 0

    placements = reduce(
        _resolve_placements,
        (level.select("item", "bin", "offset") for level in levels[::-1]),
    )
    is_full = length == capacity
    return (
        indexed_chunks.rows.join(
            placements.toDF(item_column, "sequence_id", "offset"), item_column, "left"
        )
        .withColumn(
            "sequence_id", when(is_full, col(item_column)).otherwise(col("sequence_id"))
        )
        .withColumn("offset", when(is_full, 0).otherwise(col("offset")))
        .drop(item_column)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return sequence_id, n_tokens, doc_ids, offsets and the concatenated ids for each sequence."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin it fits, and return the bins and offsets.

    A bin is identified by the index of its first item.
    """
    bins = []
    offsets = []
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    for index, length in enumerate(lengths):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            free_capacity, bin_id = capacity, index
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bins.append(bin_id)
        offsets.append(capacity - free_capacity)
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bins, offsets


def _make_group_packer(capacity: int, load_threshold: float, max_residual_bins: int):
    """Return a function that packs one group using best-fit decreasing.

    A bin carried to the next level has its load stored in the residual_load of its first item.
    """

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = items["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        loads = np.bincount(bins, lengths, len(lengths)).astype(np.int64)
        used_bins = np.unique(bins)
        underfull_bins = used_bins[loads[used_bins] < load_threshold]
        is_final = np.ones(len(lengths), bool)
        is_final[
            underfull_bins[
                np.argsort(loads[underfull_bins], kind="stable")[:max_residual_bins]
            ]
        ] = False
        return pa.table(
            {
                "group": items["group"],
                "item": items["item"],
                "bin": items["item"].take(bins),
                "offset": offsets,
                "residual_load": pa.array(loads, mask=is_final),
            }
        )

    return pack_group


def _resolve_placements(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Resolve the final bin and offset of a level's items from the placements one level up."""
    return lower.join(
        upper.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
    ).select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
    )


def _chunk_batches(
    vocabulary: Broadcast[str], capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch, ids, doc_offsets in encoder_for(vocabulary.value, end_id).encode_batches(
        batches
    ):
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = -(-doc_lengths // capacity)
        row_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_index = (
            np.arange(len(row_index)) - sizes_to_offsets(chunk_counts)[row_index]
        )
        stop = (
            doc_lengths[row_index]
            - (chunk_counts[row_index] - 1 - chunk_index) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": ids_as_bytes(ids, sizes_to_offsets(stop - start)),
            }
        )
