"""Tokenize texts without truncation, using a `tokenizers` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetgauge.llm.tasks import (
    Batches,
    split_batches_by_size,
    sizes_to_offsets,
    chunk_ranges,
)
from fleetgauge.llm.words import binary_array, text_bytes

MAX_VOCABULARY_BYTES = 64 << 20

# Larger batches contain more duplicate words, so they need fewer tokenizer calls overall.
_BATCH_BYTES = 16 << 20
_BYTES_PER_CALL = 4 << 10

_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+\z"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = "".join(
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """Read a vocabulary file on the driver and broadcast its contents to the executors."""
    if os.path.getsize(tokenizer_file) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_file} is too large for a vocabulary")
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def ids_as_bytes(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as little-endian unsigned 32-bit integers."""
    return binary_array(token_ids.astype("<u4", copy=False), 4 * offsets).cast(
        pa.binary()
    )


class Encoder:
    """Encodes texts without special tokens and appends `end_id` to each.

    Byte-level BPE never merges a word with the whitespace or punctuation after it, so texts are
    split at those boundaries and the fragments are deduplicated per batch before encoding. A
    fragment that is a single plain word skips pre-tokenization and is passed directly to the
    tokenizer's model. For other tokenizer types, texts are not split.
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(vocabulary))
        self._end_id = end_id

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the `text` column, yielding (batch, token ids, offsets) per size-limited batch."""
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            yield batch, *self.encode(batch["text"])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = text_bytes(texts)
        is_boundary = (
            _find_safe_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_each(fragments.dictionary)
        end_token = pa.array([[self._end_id]], encoded.type)
        first_fragment_indices = np.searchsorted(boundaries, text_offsets)
        indices = np.insert(
            fragments.indices.to_numpy(), first_fragment_indices[1:], len(encoded)
        )
        token_ids, offsets = _gather(pa.concat_arrays([encoded, end_token]), indices)
        return (
            token_ids,
            offsets[first_fragment_indices + np.arange(len(first_fragment_indices))],
        )

    def _encode_each(self, fragments: pa.Array) -> pa.LargeListArray:
        texts = fragments.cast(pa.large_string())
        is_word = pc.and_(
            pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN), self._by_word
        )
        id_chunks = [np.empty(0, np.uint32)]
        token_counts = []
        for mask, encode_fn in (
            (pc.invert(is_word), self._text_ids),
            (is_word, self._word_ids),
        ):
            selected = texts.filter(mask)
            for start, stop in chunk_ranges(
                pc.binary_length(selected).to_numpy(), _BYTES_PER_CALL
            ):
                id_lists = encode_fn(
                    selected[start:stop].to_numpy(zero_copy_only=False).tolist()
                )
                token_counts += map(len, id_lists)
                id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        encoded = pa.LargeListArray.from_arrays(
            sizes_to_offsets(token_counts), np.concatenate(id_chunks)
        )
        return encoded.take(pc.subtract(pc.rank(is_word, tiebreaker="first"), 1))

    def _text_ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        byte_level_text, _ = codecs.charmap_decode(
            "\0".join(words).encode(), "strict", _BYTE_ALPHABET
        )
        return [
            [token.id for token in tokenize(word)]
            for word in byte_level_text.split(_BYTE_ALPHABET[0])
        ]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str, end_id: int) -> Encoder:
    """Return a cached `Encoder`, shared by tasks in the same worker process."""
    return Encoder(vocabulary, end_id)


def _gather(
    id_lists: pa.LargeListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists at `indices` into values and offsets, in chunks to limit memory use."""
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy()[indices])
    values = np.empty(offsets[-1], np.uint32)
    chunk_size = 1 << 16
    for start in range(0, len(indices), chunk_size):
        chunk = id_lists.take(indices[start : start + chunk_size]).values.to_numpy()
        values[offsets[start] : offsets[start] + len(chunk)] = chunk
    return values, offsets


def _encodes_word_by_word(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[^\s.,!]+>", token["content"]) and not token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 byte offsets where a byte-level tokenizer always starts a new token.

    Boundaries fall before a space or line feed that follows a visible character, between such a
    line feed and a Latin letter, and between a Latin letter and sentence punctuation.
    """
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    # Latin-1 letters are two-byte sequences starting with C3, excluding the times and division signs.
    is_accented_start = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_punctuation = (data == ord(".")) | (data == ord(",")) | (data == ord("!"))
    is_line_feed = data == ord("\n")

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data == ord(" ")) | is_line_feed)[1:] & (data[:-1] > ord(" "))
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - 0xE1 > 2
    is_boundary[1:-1] |= (
        is_boundary[:-2] & is_line_feed[:-1] & (is_ascii_letter | (data == 0xC3))[1:]
    )
    is_boundary[1:-1] |= is_ascii_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_accented_start[:-1] & is_punctuation[2:]
    return is_boundary
