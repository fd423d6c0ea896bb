"""NumPy backend for the per-word steps of `line_dedup`, for clusters that allow Python workers.

Spark interprets the lambdas of its higher-order array functions, which makes those steps the most
expensive part of the native backend. Both backends share the join, its filters and the verification,
and produce the same results.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower

from fleetgauge.llm.documents import KEY_COLUMNS
from fleetgauge.llm.line_dedup import (
    CLUSTER_HASHES,
    LARGE_SET_THRESHOLD,
    WordSetBackend,
)
from fleetgauge.llm.tasks import (
    Batches,
    split_batches_by_size,
    map_batches,
    sizes_to_offsets,
    run_starts,
    chunk_ranges,
)
from fleetgauge.llm.words import WHITESPACE_TABLE, Words, binary_array, text_bytes

# Lines are processed in batches of this many bytes, so their indices fit in 20 bits of a sort key.
_BATCH_BYTES = 1 << 19
_HASH_BITS_IN_KEY = np.uint64(44)

_COUNTERS_PER_STRIPE = 4096


def _build_word_sets(texts: DataFrame) -> DataFrame:
    return map_batches(
        texts.withColumn("text", lower("text")),
        _tokenize_batches,
        "doc_id long, text_hash long, line int, words binary, set_id long, size int, "
        "bitmap long, half_bitmap long, family int",
    )


def _with_prefixes(lines: DataFrame, prefix_size: Column, counters: int) -> DataFrame:
    sc = lines.sparkSession.sparkContext
    schema = "stripe long, counts binary"
    # Each core builds one array of partial counts, and the arrays are then summed per stripe.
    words = lines.select("words").coalesce(sc.defaultParallelism)
    stripes = map_batches(words, partial(_count_words, counters), schema).groupBy(
        "stripe"
    )
    totals = b"".join(
        row.counts for row in sorted(stripes.applyInArrow(_add_up, schema).collect())
    )
    log_counts = (16 * np.log2(np.frombuffer(totals, np.int64) + 1)).astype(np.uint16)
    return map_batches(
        lines.withColumn("prefix_size", prefix_size),
        partial(_add_prefixes, sc.broadcast(log_counts)),
        f"{lines.drop('words').schema.toDDL()}, prefix array<int>",
    )


ARROW_BACKEND = WordSetBackend(_build_word_sets, _with_prefixes)


def _tokenize_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        line_lists = pc.split_pattern(batch["text"], "\n")
        lines = line_lists.flatten()
        parent_indices = pc.list_parent_indices(line_lists).to_numpy()
        for start, stop in chunk_ranges(
            pc.binary_length(lines).to_numpy() + 1, 2 * _BATCH_BYTES
        ):
            words = Words.split(lines[start:stop], WHITESPACE_TABLE)
            nonblank_indices = start + np.flatnonzero(words.counts)
            row_indices = parent_indices[nonblank_indices]
            line_numbers = (
                nonblank_indices - line_lists.offsets.to_numpy()[row_indices]
            ).astype(np.int32)
            line_keys = {
                **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
                "line": line_numbers,
            }
            yield pa.record_batch({**line_keys, **_summarise_word_sets(words)})


def _summarise_word_sets(words: Words) -> dict[str, np.ndarray | pa.Array]:
    """Return the distinct word hashes and set summary columns for each non-blank line."""
    line_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    hashes = words.hashes()
    hashes = hashes[
        np.argsort(line_indices << _HASH_BITS_IN_KEY | hashes >> 64 - _HASH_BITS_IN_KEY)
    ]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (line_indices[1:] != line_indices[:-1])
    hashes = hashes[is_first].view(np.int64)
    starts = run_starts(line_indices[is_first])
    offsets = np.append(starts, len(hashes))
    hash_cumsum = sizes_to_offsets(hashes)
    sizes = np.diff(offsets)
    hashes32 = hashes.astype(np.int32)
    bits = 1 << (hashes & 63)
    half_bitmap = np.bitwise_xor.reduceat(bits * (hashes32 < 0), starts)
    return {
        "words": binary_array(hashes32, 4 * offsets).cast(pa.binary()),
        "set_id": np.diff(hash_cumsum[offsets]),
        "size": sizes.astype(np.int32),
        "bitmap": np.bitwise_xor.reduceat(bits, starts),
        "half_bitmap": pa.array(half_bitmap, mask=sizes < LARGE_SET_THRESHOLD),
        "family": (
            hash_cumsum[starts + np.minimum(sizes, CLUSTER_HASHES)]
            - hash_cumsum[starts]
        ).astype(np.int32),
    }


def _count_words(counters: int, batches: Batches) -> Batches:
    counts = np.zeros(counters, np.int64)
    for batch in batches:
        np.add.at(
            counts, text_bytes(batch["words"])[0].view(np.uint32) & (counters - 1), 1
        )
    stripes = [
        stripe.tobytes()
        for stripe in np.split(counts, -(-counters // _COUNTERS_PER_STRIPE))
    ]
    yield pa.record_batch({"stripe": range(len(stripes)), "counts": stripes})


def _add_up(stripes: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(counts.as_buffer(), np.int64) for counts in stripes["counts"]
    )
    return pa.table({"stripe": stripes["stripe"][:1], "counts": [total.tobytes()]})


def _add_prefixes(steps: Broadcast[np.ndarray], batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, _BATCH_BYTES, "words"):
        word_hashes = text_bytes(batch["words"])[0].view(np.uint32)
        sizes = batch["size"].to_numpy()
        prefix_sizes = batch["prefix_size"].to_numpy()
        log_counts = steps.value[word_hashes & (len(steps.value) - 1)].astype(np.int64)
        sorted_keys = np.sort(
            np.repeat(np.arange(len(sizes)) << 42, sizes)
            | log_counts << 32
            | word_hashes
        )
        offsets = sizes_to_offsets(prefix_sizes)
        index_shifts = np.repeat((sizes_to_offsets(sizes) - offsets)[:-1], prefix_sizes)
        prefix_hashes = sorted_keys[np.arange(offsets[-1]) + index_shifts].astype(
            np.int32
        )
        prefixes = pa.ListArray.from_arrays(offsets.astype(np.int32), prefix_hashes)
        yield batch.drop_columns(["words", "prefix_size"]).append_column(
            "prefix", prefixes
        )
