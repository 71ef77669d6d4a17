"""Vectorized application of byte-pair encoding (BPE) merges to a batch of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lowtide.llm.words import counts_to_bounds, parent_indices, concat_ranges
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)


class MergeTable:
    """Lookup table of BPE merges, given in rank order as ``(left_id, right_id, merged_id)`` tuples.

    A merge must come after the merges that produce its inputs. ``reach`` is the maximum token length in symbols.
    """

    def __init__(self, merges: Sequence[tuple[int, int, int]], reach: int):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        self._no_merge = len(keys)
        self._ranks = np.append(np.argsort(keys), self._no_merge).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        self._reach = reach

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words given as flat symbols and positive lengths, returning flat tokens and per-word counts.

        Each iteration merges all occurrences of each word's lowest-ranked pair. Finished words are removed
        from the working arrays, and ranks are recomputed only for pairs adjacent to a merge.
        """
        output_offsets = counts_to_bounds(lengths)[:-1]
        tokens = np.empty(len(symbols), np.int32)
        token_counts = np.zeros(len(lengths), np.int64)
        active_words = np.arange(len(lengths))
        symbols = symbols.astype(np.int64)
        ranks = np.empty(len(symbols), np.int32)
        stale = np.ones(len(symbols), bool)
        while len(active_words):
            bounds = counts_to_bounds(lengths)
            stale_idx = np.flatnonzero(stale[:-1])
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[bounds[1:] - 1] = self._no_merge
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = min_ranks == self._no_merge
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != self._no_merge
            tokens[concat_ranges(output_offsets[active_words[done]], lengths[done])] = (
                symbols[~keep_mask]
            )
            token_counts[active_words[done]] = lengths[done]

            merge_idx = self._places_to_merge(ranks, target_ranks, lengths)
            symbols[merge_idx] = self._results[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[merge_idx] = True
            lengths = lengths - np.bincount(
                parent_indices(lengths)[merge_idx], minlength=len(lengths)
            )
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            stale = stale[keep_idx]
            active_words = active_words[~done]
            lengths = lengths[~done]
            stale[:-1] |= stale[1:].copy()
        return tokens[concat_ranges(output_offsets, token_counts)], token_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        key_idx = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[key_idx] == keys, self._ranks[key_idx], self._no_merge
        )

    def _places_to_merge(
        self, ranks: np.ndarray, target_ranks: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs that no lower-ranked merge can preempt, resolving overlaps left to right."""
        if lengths.max() > 3 * self._reach:
            # No merge spans more than the longest token, so distant parts of a long word can merge in parallel.
            block_min = np.pad(
                np.minimum.reduceat(ranks, np.arange(0, len(ranks), self._reach)),
                1,
                "edge",
            )
            local_min = np.minimum(
                np.minimum(block_min[:-2], block_min[2:]), block_min[1:-1]
            )
            target_ranks = np.maximum(
                target_ranks, np.repeat(local_min, self._reach)[: len(ranks)]
            )
        candidate_idx = np.flatnonzero(
            (ranks == target_ranks) & (ranks != self._no_merge)
        )
        run_start = np.maximum.accumulate(
            np.where(np.diff(candidate_idx, prepend=-2) > 1, candidate_idx, 0)
        )
        deferred = ranks[run_start - 1] == ranks[run_start]
        return candidate_idx[((candidate_idx - run_start) % 2 == 0) & ~deferred]
