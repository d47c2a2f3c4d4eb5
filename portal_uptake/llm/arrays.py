"""Vectorised helpers for batches of text: word splitting, hashing and run detection."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The golden ratio and the first multiplier of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_STRING_BYTES = 32


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and the word count per text, after lowercasing A-Z and splitting on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return hash_strings(words.filter(non_empty)), np.bincount(
        text_indices, minlength=len(texts)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return 64-bit hashes. Short strings are hashed in vectorised 8-byte steps, the few long ones individually."""
    data, offsets = get_bytes_and_offsets(strings)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = np.diff(offsets)
    hashes, pending = lengths.astype(np.uint64), np.arange(len(lengths))
    for byte_offset in range(0, _SHORT_STRING_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        block = uint64_windows[offsets[pending] + byte_offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = hash_columns([hashes[pending], block], len(block))
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in pending
    ]
    return hashes


def hash_columns(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine 64-bit integer columns into one 64-bit hash per row."""
    hashes = np.full(num_rows, _STEP)
    for column in columns:
        hashes ^= column.view(np.uint64)
        hashes *= _SCRAMBLE
        hashes ^= hashes >> np.uint64(32)
    hashes *= _STEP
    return hashes ^ (hashes >> np.uint64(29))


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` symbols."""
    num_windows = max(len(symbols) - width + 1, 0)
    return hash_columns(
        (symbols[shift : shift + num_windows] for shift in range(width)), num_windows
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Sorting keys packed with their indices is several times faster than a plain argsort. Keys of up to 16 bits use
    NumPy's radix sort instead. Keys too wide to pack are sorted by their high bits, then a merge sort finishes the
    nearly sorted result.
    """
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    dropped_bits = max(key_bits + index_bits - 63, 0)
    order = (keys >> dropped_bits).astype(
        np.int64, copy=False
    ) << index_bits | np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order
