"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in common]
    left, right = [left[position] for position in positions], [
        item for item in right if item in common
    ]
    if left == right:
        return positions
    return [
        positions[position] for position in _align(np.array(left), np.array(right), 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    if np.array_equal(left, right[: len(left)]) or (
        len(left) == 1 and left[0] in right
    ):
        yield from range(offset, offset + len(left))
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths
