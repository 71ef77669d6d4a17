"""Vectorized word tokenization and 64-bit hashing of words and n-grams for batches of texts.

Ragged arrays are stored as flat values plus offsets (*bounds*): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans:
    """UTF-8 byte offsets of the words in a batch of texts.

    Attributes:
        data: Concatenated bytes of all texts, each followed by a newline.
        text_bounds: Byte offsets delimiting each text.
        starts: Start byte offset of each word (inclusive).
        ends: End byte offset of each word (exclusive).
        bounds: Word offsets delimiting each text.
        counts: Word count of each text.
    """

    def __init__(self, texts: pa.Array):
        empty_string = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        self.data, self.text_bounds = flatten_bytes(
            pc.binary_join_element_wise(texts, empty_string, newline)
        )
        self._in_word = ~is_white_space(self.data)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, end_marks: bool = False) -> pa.Array:
        """Return the words as strings. If ``end_marks`` is set, append an empty string after each text's words."""
        lengths = self.ends - self.starts
        offsets = counts_to_bounds(
            np.insert(lengths, self.bounds[1:], 0) if end_marks else lengths
        ).astype(np.int32)
        word_bytes = self.data[self._in_word]
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``width``-word window within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)


def is_white_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace in an unsigned array of bytes or code points."""
    return (codes == 32) | (codes - 9 < 5)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. Booleans are summed as integers."""
    totals = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. At least one element of each pair must already be a hash."""
    return mix64(
        first.astype(np.uint64, copy=False) * _GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = blocks[starts[span_indices] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[span_indices] - offsets, mode="clip"
    )
    hashes[long_spans] += segment_sums(
        combine(offsets, mix64(tail_blocks)), counts_to_bounds(tail_counts)
    )
    return combine(lengths, hashes)


def rolling_reduce(values: np.ndarray, width: int, reduce_fn=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values (by default to a hash), doubling the window size per step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values
