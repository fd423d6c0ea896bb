"""Simple-8b (Anh and Moffat, 2010): pack as many integers as fit into each 64-bit word.

A word's top four bits are a selector that defines the layout of its 60-bit payload. One selector
is an escape: its word stores only the top four bits of the integer in the previous word. Words are
therefore self-describing, and all words with the same selector are decoded in one vectorized pass.

Integers are encoded in word-aligned blocks, so decoding can start at any block.
"""

from __future__ import annotations

import numpy as np

from fleetgauge.llm.tasks import sizes_to_offsets

# Integers per word and bits per integer, indexed by selector. The last selector is the escape.
COUNTS = np.array([120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 4])
SINGLE, ESCAPE = 14, 15

_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers, returning the packed words and each block's word offset."""
    selector_at = _densest_selectors(values, block_size)
    starts = _word_starts(selector_at, block_size)
    selectors = selector_at[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][offsets].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_idx] |= payload & _PAYLOAD_MASK

    single_idx = np.flatnonzero(selectors == SINGLE)
    overflow_idx = single_idx[values[starts[single_idx]] > _PAYLOAD_MASK]
    if len(overflow_idx):
        escapes = (
            np.uint64(ESCAPE) << _PAYLOAD_BITS
            | values[starts[overflow_idx]] >> _PAYLOAD_BITS
        )
        words = np.insert(words, overflow_idx + 1, escapes)
    block_offsets = np.searchsorted(starts, np.arange(0, len(values), block_size))
    return words, block_offsets + np.searchsorted(overflow_idx, block_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of one or more complete blocks into unsigned integers."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        payload = words[word_idx]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[slot:][offsets] = payload >> np.uint64(slot * width) & np.uint64(
                (1 << width) - 1
            )
        if selector == ESCAPE:
            values[offsets - 1] |= payload << _PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most integers from each position within its block."""
    num_blocks = -(-len(values) // block_size)
    # `min_selector` is the first selector wide enough for all of the next `span` integers.
    min_selector = np.zeros(num_blocks * block_size, np.uint8)
    min_selector[len(values) :] = ESCAPE
    for width in WIDTHS[:SINGLE].tolist():
        min_selector[: len(values)] += values >= 1 << width
    min_selector = min_selector.reshape(num_blocks, block_size)
    span = 1
    best = np.full((num_blocks, block_size), SINGLE, np.uint8)
    for selector in reversed(range(SINGLE)):
        step = COUNTS[selector] - span
        min_selector = np.maximum(min_selector[:, :-step], min_selector[:, step:])
        span = span + step
        fits = min_selector <= selector
        if not fits.any():
            break
        best[:, : fits.shape[1]] -= fits
    return best.ravel()[: len(values)]


def _word_starts(selector_at: np.ndarray, block_size: int) -> np.ndarray:
    """Return the positions where greedy packing starts a new word, vectorized across blocks."""
    is_start = np.zeros(len(selector_at), bool)
    positions = np.arange(0, len(selector_at), block_size)
    ends = np.minimum(positions + block_size, len(selector_at))
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selector_at[positions]]
        unfinished = positions < ends
        positions = positions[unfinished]
        ends = ends[unfinished]
    return np.flatnonzero(is_start)
