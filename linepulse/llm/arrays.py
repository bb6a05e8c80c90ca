"""Vectorised text primitives that run on executors: tokenisation, rolling hashes and sliding-window minima.

A batch of texts is stored as one flat array. ``offsets`` holds the start of each text, followed by the total length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_SPAN = 64
# Number of windows per batch when computing minima, chosen to keep the arrays in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


class Spans(NamedTuple):
    """Half-open ranges ``[starts, ends)`` in a flat array. ``offsets`` groups the ranges by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Minimizers(NamedTuple):
    """Selected n-grams in text order. Each is the minimum of windows ``first`` through ``last`` of its text."""

    offsets: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    first: np.ndarray
    last: np.ndarray


def slice_by_bytes(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split the rows into slices of about ``target_bytes`` each. Individual texts are never split."""
    starts = offsets_of(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(group_offsets(starts // target_bytes).tolist())
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], target_bytes)
        )


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def window_counts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of ``width`` items in each text."""
    return np.maximum(np.diff(offsets) - width + 1, 0)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and flat bytes. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, and their offsets. Invalid UTF-8 decodes to replacement characters."""
    decoded = [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32), offsets_of(
        [len(text) for text in decoded]
    )


def runs(
    mask: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> Spans:
    """Find the maximal runs of true values, splitting them at text boundaries and ``split_points``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    if split_points is not None:
        continues_run[split_points] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans of words delimited by ASCII whitespace."""
    return runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, and the offsets that group the hashes by text."""
    data, offsets = flatten_bytes(texts)
    word_spans = find_word_spans(data, offsets)
    return span_hashes(data, word_spans.starts, word_spans.ends), word_spans.offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multipliers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``. Short spans are hashed in vectorised eight-byte steps."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts * data.itemsize, (ends - starts) * data.itemsize

    hashes = mix64(
        sizes.astype(np.uint64) * _HASH_BASE
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        span_bytes = padded[starts[index] : starts[index] + sizes[index]]
        hashes[index] = int.from_bytes(
            hashlib.blake2b(span_bytes, digest_size=8).digest()
        )
    return hashes


def rolling_hashes(
    values: np.ndarray, width: int, base: int = _HASH_BASE
) -> np.ndarray:
    """Compute the bit-mixed Karp-Rabin hash of every ``width`` consecutive values, growing the width by doubling."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(base, current_width, 1 << 64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + values[current_width:]
            current_width += 1
    return mix64(hashes)


def find_minimizers(
    values: np.ndarray, offsets: np.ndarray, ngram_size: int, window: int
) -> Minimizers:
    """Select the lowest-hash n-gram from every ``window`` consecutive n-grams of a text, the rightmost on a tie."""
    span_length = ngram_size + window - 1
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    previous_position = -1
    for batch_start in range(0, len(values) - span_length + 1, _WINDOW_BATCH_SIZE):
        hashes = rolling_hashes(
            values[batch_start : batch_start + _WINDOW_BATCH_SIZE + span_length - 1],
            ngram_size,
        )
        first, min_positions = _rightmost_minima(hashes, window)
        is_new = min_positions + batch_start != previous_position
        chunks.append(
            (
                hashes[min_positions[is_new]],
                min_positions[is_new] + batch_start,
                first[is_new] + batch_start,
            )
        )
        previous_position = min_positions[-1] + batch_start
    hashes, positions, first = map(np.concatenate, zip(*chunks))
    last = np.append(first[1:], len(values)) - 1

    # The windows above can cross text boundaries. Keep only those contained in a single text.
    counts = window_counts(offsets, span_length)
    start_indices = np.searchsorted(first, offsets[:-1], "right") - 1
    sizes = np.where(
        counts > 0, np.searchsorted(first, offsets[:-1] + counts) - start_indices, 0
    )
    indices = concat_ranges(start_indices, sizes)
    text_starts = np.repeat(offsets[:-1], sizes)
    first = np.maximum(first[indices] - text_starts, 0)
    last = np.minimum(last[indices] - text_starts, np.repeat(counts - 1, sizes))
    return Minimizers(
        offsets_of(sizes),
        hashes[indices],
        positions[indices] - text_starts,
        first,
        last,
    )


def _rightmost_minima(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the minimum changes, and the position of each new minimum.

    The low bits of each hash are overwritten to encode its position, so ties resolve to the rightmost.
    """
    position_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + window).bit_length()) - 1)
    minima = (hashes | position_mask) - np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < window:
        step = min(current_width, window - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    first_windows = group_offsets(minima)[:-1]
    return first_windows, (
        position_mask - (minima[first_windows] & position_mask)
    ).astype(np.int64)
