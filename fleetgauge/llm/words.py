"""Vectorized word tokenization and hashing for Arrow batches of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII `separators` to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as offsets into a shared byte buffer.

    Text i contains the words from index bounds[i] up to, but excluding, bounds[i + 1].
    """

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        raw, text_bounds = text_bytes(texts)
        data = raw.tobytes().translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, stops, np.searchsorted(starts, text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range [start, stop), which must be within one text."""
        return self.data[self.starts[start] : self.stops[stop - 1]].split()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two integers."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.stops - self.starts
        head = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = extend_hash(lengths.view(np.uint64), head)
        over_8_bytes = np.flatnonzero(lengths > 8)
        tail = uint64_view[self.starts[over_8_bytes] + 8]
        tail &= _LOW_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
        hashes[over_8_bytes] = extend_hash(hashes[over_8_bytes], tail)
        over_16_bytes = np.flatnonzero(lengths > 16)
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.stops[over_16_bytes].tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:stop]) for start, stop in spans
        )
        hashes[over_16_bytes] = np.fromiter(digests, np.uint64, len(over_16_bytes))
        return hashes


def extend_hash(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value to get the hash of the extended sequence."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += values
    # SplitMix64 finalizer.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
