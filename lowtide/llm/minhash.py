"""Word shingling, MinHash signatures, and exact Jaccard verification of candidates within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lowtide.llm.words import (
    WordSpans,
    counts_to_bounds,
    combine,
    concat_ranges,
    mix64,
    rolling_reduce,
    segment_sums,
)
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Signature agreement may fall this many standard deviations below the threshold before a pair is pruned.
_SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) for finding similar texts.

    A pair at the threshold shares no band with probability ``(1 - threshold ** band_rows) ** bands``.
    This false negative rate is five in a million by default, and far lower above the threshold.

    Attributes:
        threshold: Minimum Jaccard similarity between shingle sets for two texts to be linked.
        shingle_words: Words per shingle. ASCII letters are lowercased; a shorter text yields one shingle.
        bands: Number of LSH bands, each giving a text one bucket key.
        band_rows: Number of MinHash values per band.
        seed: Random seed for the hash functions.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands cannot be empty."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, for integer comparisons without rounding error."""
        return Fraction(str(self.threshold)).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds."""
        words = WordSpans(pc.ascii_lower(texts))
        # Zero-pad each text so that a short one still yields one full shingle.
        padded_bounds = counts_to_bounds(words.counts + self.shingle_words - 1)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = rolling_reduce(padded, self.shingle_words)[
            concat_ranges(padded_bounds[:-1], counts)
        ]
        bounds = counts_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[bounds[:-1][counts > 0]] = True
        return shingles[is_new], counts_to_bounds(segment_sums(is_new, bounds))

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using hashes ``(a * x + b) mod 2**32``. Empty sets get zeros."""
        num_hashes = self.bands * self.band_rows
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_hashes), dtype=np.uint32
        )
        nonempty_idx = np.flatnonzero(np.diff(bounds))
        keys = shingles.astype(np.uint32)
        starts = bounds[nonempty_idx]
        hashed = np.empty_like(keys)
        min_hashes = np.empty((num_hashes, len(nonempty_idx)), np.uint32)
        for multiplier, offset, row in zip(multipliers | 1, offsets, min_hashes):
            np.add(np.multiply(keys, multiplier, out=hashed), offset, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(bounds) - 1, num_hashes), np.uint32)
        signatures[nonempty_idx] = min_hashes.T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature to one LSH bucket key per band."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = combine(keys, signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def spanning_links(
        self,
        components: Sequence[int],
        shingle_sets: Sequence[np.ndarray],
        signatures: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Merge ``components`` with similar texts, returning ``(old_id, min_connected_id)`` for each changed id.

        Texts that are already connected are not compared. Signatures prune most other pairs, and the
        rest are verified by exact Jaccard similarity in descending order of signature agreement.
        """
        min_agreement = self._min_agreement()
        ratio = self.ratio
        labels = np.array(components)
        for i in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            candidates = candidates[
                np.argsort(-agreement)[: np.count_nonzero(agreement >= min_agreement)]
            ]
            batch_size = 1
            while len(candidates):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                intersection, union = _intersection_union_sizes(
                    shingle_sets[i], [shingle_sets[j] for j in batch]
                )
                for j in batch[
                    intersection * ratio.denominator >= union * ratio.numerator
                ]:
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
                candidates = candidates[labels[candidates] != labels[i]]
                batch_size = batch_size * 8
        return (
            (old_id, new_id)
            for old_id, new_id in dict(zip(components, labels.tolist())).items()
            if old_id != new_id
        )

    def _min_agreement(self) -> float:
        expected = self.bands * self.band_rows * self.threshold
        return expected - _SIGNATURE_MARGIN * math.sqrt(expected * (1 - self.threshold))


def hash_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Return a 16-byte digest identifying each shingle set."""
    return [
        pair.tobytes()
        for pair in np.column_stack(
            [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)]
        )
    ]


def _intersection_union_sizes(
    query: np.ndarray, candidates: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(candidate) for candidate in candidates])
    flat = np.concatenate(candidates)
    intersection = segment_sums(
        query.take(np.searchsorted(query, flat), mode="clip") == flat,
        counts_to_bounds(sizes),
    )
    return intersection, len(query) + sizes - intersection
