"""Detect benchmark contamination in training documents using winnowing.

In each sliding window of `window_words` words, the k-gram with the minimum hash is selected as the
fingerprint (Schleimer, Wilkerson and Aiken, 2003). Selection depends only on the window, so a
document and a benchmark item that share a window also share its fingerprint. Candidates from a join
on fingerprint are expanded to the full windows that could have selected them, then verified by
exact word match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
    when,
)

from fleetgauge.llm.documents import (
    KEY_COLUMNS,
    drop_documents,
    select_keyed_texts,
    repartition_if_small,
)
from fleetgauge.llm.tasks import (
    Batches,
    split_batches_by_size,
    map_batches,
    run_starts,
    save,
)
from fleetgauge.llm.words import ALPHANUMERIC_TABLE, Words, extend_hash
from fleetgauge.operators.skew import join_skewed

# Size cap (32 MiB) for the bitmap that filters out most clean-document fingerprints before the join.
MAX_FILTER_BITS = 1 << 28
_BATCH_BYTES = 1 << 19


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Return doc_id, text_hash, n_words, n_hit, spans and item_ids for every row of `docs`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item, or the whole item if it is shorter.
    `n_hit` counts the document words covered by any matching window, `spans` lists the merged
    matches as start and stop word offsets, and `item_ids` lists the matched items, ascending.

    Null and empty texts have no words in either input. Long texts are not truncated. Rows with the
    same item_id count as one item; an item with a null id produces matches but is not listed.
    Documents with null or duplicate ids are evaluated on their own text. An empty benchmark
    matches nothing, and an empty `docs` gives an empty result. Only id and text columns are used.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("a k-gram must have from one word to a whole window")
    items = benchmark.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    windows = save(
        map_batches(
            items,
            partial(_item_windows, window_words, gram_words),
            f"item_id {id_type}, fingerprint long, lead int, length int, passage string",
        ),
        lengths=collect_set("length"),
    )
    fingerprint_filter = _build_fingerprint_filter(windows.rows, windows.count)
    scanned_docs = save(
        map_batches(
            repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS),
            partial(
                _scan_documents,
                fingerprint_filter,
                sorted(windows.figures["lengths"]),
                gram_words,
            ),
            "doc_id long, text_hash long, n_words long, anchors array<struct<"
            "fingerprint long, length int, position long, first long, context string>>",
        )
    ).rows.withColumn("document", struct(*KEY_COLUMNS))

    anchors = scanned_docs.select("document", inline("anchors"))
    gram_offsets = windows.rows.select("fingerprint", "length", "lead").distinct()
    start = col("position") - col("lead")
    offset = (start - col("first")).cast("int")
    passage = when(offset >= 0, F.slice(split("context", " "), offset + 1, "length"))
    candidates = join_skewed(anchors, gram_offsets, ["fingerprint", "length"]).select(
        "document",
        start.alias("start"),
        "length",
        array_join(passage, " ").alias("passage"),
    )
    passage_items = windows.rows.groupBy(
        "passage", "length", pmod(F.hash("item_id"), lit(16))
    )
    passage_items = passage_items.agg(collect_set("item_id").alias("item_ids"))
    matches = join_skewed(
        candidates,
        passage_items.select("passage", "length", "item_ids"),
        ["passage", "length"],
    )

    span = struct("start", (col("start") + col("length")).alias("stop"))
    matches_by_doc = matches.groupBy("document").agg(
        sort_array(collect_set(span)).alias("windows"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    spans = coalesce("spans", array())
    merged_spans = map_batches(
        matches_by_doc,
        _merge_windows,
        f"document struct<doc_id long, text_hash long>, item_ids array<{id_type}>, "
        "spans array<struct<start long, stop long>>",
    )
    return scanned_docs.join(merged_spans, "document", "left").select(
        *KEY_COLUMNS,
        "n_words",
        aggregate(
            spans, lit(0).cast("long"), lambda acc, s: acc + s.stop - s.start
        ).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Drop the documents in which `benchmark_overlap` finds a match, preserving all columns."""
    overlap = benchmark_overlap(docs, benchmark, window_words, gram_words)
    return drop_documents(
        docs, save(overlap.filter(col("n_hit") > 0).select(KEY_COLUMNS).distinct()).rows
    )


def winnow(
    words: Words, hashes: np.ndarray, window_words: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start index, the start index of its minimum-hash k-gram, and that hash.

    Windows that cross a text boundary are excluded.
    """
    count = len(hashes) - window_words + 1
    gram_words = min(gram_words, window_words)
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    gram_hashes = hashes
    for offset in range(1, gram_words):
        gram_hashes = extend_hash(gram_hashes[:-1], hashes[offset:])
    min_hashes = gram_hashes[:count]
    min_offsets = np.zeros(count, np.int32)
    for offset in range(1, window_words - gram_words + 1):
        candidates = gram_hashes[offset : offset + count]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, candidates)
    text_stops = np.repeat(words.bounds[1:], words.counts)[:count]
    starts = np.flatnonzero(np.arange(window_words, count + window_words) <= text_stops)
    return starts, starts + min_offsets[starts], min_hashes[starts]


def _item_windows(window_words: int, gram_words: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        words = Words.split(batch["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts, positions, fingerprints = winnow(words, hashes, length, gram_words)
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            selected = np.flatnonzero(lengths[rows] == length)
            passages = [
                b" ".join(words.between(start, start + length))
                for start in starts[selected]
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows[selected]),
                    "fingerprint": fingerprints[selected].view(np.int64),
                    "lead": (positions - starts)[selected].astype(np.int32),
                    "length": np.full(len(selected), length, np.int32),
                    "passage": pa.array(passages, pa.string()),
                }
            )


def _build_fingerprint_filter(
    windows: DataFrame, window_count: int
) -> Broadcast[np.ndarray]:
    """Build and broadcast a bitmap indexed by the low bits of each fingerprint.

    Collisions only cause false positives, which let extra candidates into the join.
    """
    num_bits = min(MAX_FILTER_BITS, 4096 << window_count.bit_length())
    word_index = shiftright(col("fingerprint").bitwiseAND(num_bits - 1), 6).alias(
        "word"
    )
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    nonzero_words = (
        windows.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _scan_documents(
    known: Broadcast[np.ndarray],
    lengths: Sequence[int],
    gram_words: int,
    batches: Batches,
) -> Batches:
    int_fields = {
        "fingerprint": "int64",
        "length": "int32",
        "position": "int64",
        "first": "int64",
    }
    anchor_type = pa.list_(pa.struct({**int_fields, "context": "string"}))
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        words = Words.split(batch["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        anchors = [[] for _ in range(batch.num_rows)]
        for length in lengths:
            for row, anchor in _find_anchors(
                words, hashes, known.value, length, gram_words
            ):
                anchors[row].append(anchor)
        word_counts = batch.select(KEY_COLUMNS).append_column(
            "n_words", pa.array(words.counts)
        )
        yield word_counts.append_column("anchors", pa.array(anchors, anchor_type))


def _find_anchors(
    words: Words, hashes: np.ndarray, known: np.ndarray, length: int, gram_words: int
) -> Iterator[tuple[int, tuple]]:
    """Yield each fingerprint in the `known` bitmap with the text of the windows that selected it."""
    starts, positions, fingerprints = winnow(words, hashes, length, gram_words)
    run_bounds = np.append(run_starts(positions), len(positions))
    run_hashes = fingerprints[run_bounds[:-1]].view(np.int64)
    hits = np.flatnonzero(
        known[(run_hashes >> 3) & (len(known) - 1)] >> (run_hashes & 7) & 1
    )
    begin = run_bounds[hits]
    end = run_bounds[hits + 1] - 1
    rows = np.searchsorted(words.bounds, starts[begin], "right") - 1
    columns = (
        rows,
        words.bounds[rows],
        run_hashes[hits],
        positions[begin],
        starts[begin],
        starts[end],
    )
    for row, doc_start, fingerprint, position, first, last in zip(
        *(c.tolist() for c in columns)
    ):
        context = b" ".join(words.between(first, last + length))
        yield row, (
            fingerprint,
            length,
            position - doc_start,
            first - doc_start,
            context,
        )


def _merge_windows(batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct({"start": "int64", "stop": "int64"}))
    for batch in batches:
        merged = []
        for windows in batch["windows"]:
            starts, stops = (column.to_numpy() for column in windows.values.flatten())
            max_stops = np.maximum.accumulate(stops)
            has_gap = starts[1:] > max_stops[:-1]
            merged.append(
                list(
                    zip(
                        starts[np.append(True, has_gap)],
                        max_stops[np.append(has_gap, True)],
                    )
                )
            )
        yield batch.drop_columns("windows").append_column(
            "spans", pa.array(merged, span_type)
        )
