"""Store a corpus as Simple-8b encoded token ids, in files range-partitioned by doc_id.

Each file consists of little-endian 64-bit integers:

    words          the encoded token ids of all documents, in blocks with a fixed token count
    block offsets  the index of each block's first word, followed by the total word count
    documents      per document: doc_id, a null flag (1 if doc_id is null), and the token count
    footer         the word, block, document and token counts, the block size, and `MAGIC`
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.llm import simple8b
from fleetgauge.llm.documents import KEY_COLUMNS, select_keyed_texts
from fleetgauge.llm.files import create_output_folder, list_files, open_file, task_file
from fleetgauge.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    save,
    chunk_ranges,
)
from fleetgauge.llm.tokens import encoder_for, ids_as_bytes, broadcast_vocabulary
from fleetgauge.storage import Storage, literal

SUFFIX = ".s8b"
MAGIC = int.from_bytes(b"S8BTOK01", "little")
_SUCCESS_MARKER = "_SUCCESS"
_IDS_PER_READ = 1 << 20


class Footer(NamedTuple):
    words: int
    blocks: int
    documents: int
    ids: int
    block_size: int
    magic: int = MAGIC

    @property
    def file_bytes(self) -> int:
        return 8 * (self.words + self.blocks + 1 + 3 * self.documents + len(self))


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_size: int = 1024,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids to a new or empty folder.

    Returns file, documents and n_tokens for each file. Each task streams one range of doc_ids.

    A null or empty text is encoded as just `end_id`, and long texts are not truncated. Null doc_ids
    sort first. Rows with duplicate doc_ids are all written, ordered by text hash. Empty input
    produces no token files, and columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    output_folder = create_output_folder(spark, folder)
    sorted_df = (
        select_keyed_texts(docs)
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    vocabulary = broadcast_vocabulary(spark, tokenizer_file)
    write_fn = partial(_write_partition, output_folder, vocabulary, end_id, block_size)
    manifest = save(
        map_batches(sorted_df, write_fn, "file string, documents long, n_tokens long")
    )
    Storage(spark).write_text(f"{output_folder}/{_SUCCESS_MARKER}", "")
    return manifest.rows


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (the global token offset), n_tokens and ids for each document.

    `ids` holds little-endian unsigned 32-bit integers. Reading fails if the folder has no success
    marker or a file is truncated.
    """
    if not Storage(spark).exists(f"{folder}/{_SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    files_df = list_files(spark, literal(folder), f"*{SUFFIX}").select("file")
    token_counts = save(map_batches(files_df, _count_ids, "file string, n_tokens long"))
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    offsets_df = token_counts.rows.select(
        "file", start_offset.alias("start")
    ).repartition(max(1, token_counts.count))
    return map_batches(
        offsets_df, _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file that decodes only the requested blocks."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        num_integers = file.size() // 8
        num_fields = len(Footer._fields)
        if num_integers < num_fields:
            raise ValueError("not a whole token file")
        self.footer = Footer(
            *self._integers(num_integers - num_fields, num_fields).tolist()
        )
        if self.footer.magic != MAGIC or self.footer.file_bytes != file.size():
            raise ValueError("not a whole token file")

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the doc_id and token count of each document."""
        start = self.footer.words + self.footer.blocks + 1
        doc_ids, is_null, token_counts = (
            self._integers(start, 3 * self.footer.documents).reshape(-1, 3).T
        )
        return pa.array(doc_ids, mask=is_null == 1), token_counts

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop) in this file."""
        block_size = self.footer.block_size
        start_block = start // block_size
        stop_block = -(-stop // block_size)
        offsets = self._integers(
            self.footer.words + start_block, stop_block - start_block + 1
        )
        words = self._integers(offsets[0], offsets[-1] - offsets[0]).view("<u8")
        return simple8b.decode(words)[
            start - start_block * block_size : stop - start_block * block_size
        ]

    def _integers(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * int(count), 8 * int(start)), "<i8")


def _write_partition(
    folder: str,
    vocabulary: Broadcast[str],
    end_id: int,
    block_size: int,
    batches: Batches,
) -> Batches:
    for first_batch in batches:
        encoded_batches = encoder_for(vocabulary.value, end_id).encode_batches(
            chain([first_batch], batches)
        )
        with task_file(folder, SUFFIX) as (uri, stream):
            footer = _write_file(stream, encoded_batches, block_size)
        summary = {"file": uri, "documents": footer.documents, "n_tokens": footer.ids}
        yield pa.RecordBatch.from_pylist([summary])


def _write_file(
    stream: pa.NativeFile, encoded_batches: Iterable, block_size: int
) -> Footer:
    block_lengths = []
    doc_entries = []
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(token_ids: np.ndarray) -> None:
        chunk_size = block_size * 2048
        for start in range(0, len(token_ids), chunk_size):
            words, offsets = simple8b.encode(
                token_ids[start : start + chunk_size], block_size
            )
            stream.write(words.astype("<u8", copy=False))
            block_lengths.append(np.diff(offsets, append=len(words)))

    for batch, token_ids, doc_offsets in encoded_batches:
        doc_ids = batch["doc_id"]
        doc_entries.append(
            np.column_stack(
                [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(doc_offsets)]
            )
        )
        token_ids = np.concatenate([pending_ids, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % block_size
        write_blocks(token_ids[:aligned_length])
        pending_ids = token_ids[aligned_length:].copy()
    write_blocks(pending_ids)

    offsets = sizes_to_offsets(np.concatenate(block_lengths))
    doc_table = np.concatenate(doc_entries)
    footer = Footer(
        offsets[-1], len(offsets) - 1, len(doc_table), doc_table[:, 2].sum(), block_size
    )
    stream.write(np.concatenate([offsets, doc_table.ravel(), footer]).astype("<i8"))
    return footer


def _count_ids(batches: Batches) -> Batches:
    for batch in batches:
        for uri in batch["file"].to_pylist():
            with open_file(uri) as file:
                token_count = TokenFile(file).footer.ids
            yield pa.record_batch({"file": [uri], "n_tokens": [token_count]})


def _read_files(batches: Batches) -> Batches:
    for file_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(file_row["file"]) as file:
            reader = TokenFile(file)
            doc_ids, token_counts = reader.documents()
            doc_offsets = sizes_to_offsets(token_counts)
            for start, stop in chunk_ranges(token_counts, _IDS_PER_READ):
                offsets = doc_offsets[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": file_row["start"] + offsets[:-1],
                        "n_tokens": token_counts[start:stop],
                        "ids": ids_as_bytes(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
