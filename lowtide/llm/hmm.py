"""A hidden Markov model over small integer symbols, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lowtide.llm.words import counts_to_bounds, concat_ranges, segment_sums
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Start with a high self-transition probability so evidence accumulates over many tokens and states separate in a few iterations.
_INITIAL_SWITCH_RATE = 0.002
_INITIAL_SPREAD = 0.5
_TRANSITION_PRIOR = 0.1
# Smoothing pseudocount per symbol, distributed across states in proportion to overall state frequency.
_EMISSION_PRIOR = 1.0


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, ``transition[from, to]`` and ``emission[symbol, state]`` probabilities.

    Sequences are passed as a flat symbol array with boundary offsets and must be non-empty.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, masses: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model with random emissions roughly proportional to the symbol ``masses``."""
        emission = masses[:, None] * np.random.default_rng(seed).lognormal(
            0, _INITIAL_SPREAD, (len(masses), num_states)
        )
        transition = (1 - _INITIAL_SWITCH_RATE) * np.eye(
            num_states
        ) + _INITIAL_SWITCH_RATE / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            emission / emission.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, masses: np.ndarray) -> HiddenMarkovModel:
        """Re-estimate the model (M-step) from summed ``expected_counts`` and smoothed symbol frequencies."""
        emission_counts = counts[: len(masses)]
        transition_counts = counts[len(masses) :] + _TRANSITION_PRIOR
        state_frequencies = transition_counts.sum(axis=0) / transition_counts.sum()
        joint = masses[:, None] * _normalize_counts(
            emission_counts + _EMISSION_PRIOR * state_frequencies
        )
        return cls(
            _normalize_counts(transition_counts[-1]),
            _normalize_counts(transition_counts[:-1]),
            joint / joint.sum(axis=0),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the count matrix: a row per symbol, a row per source state and a start row, with a column per state."""
        return len(self.emission) + len(self.start) + 1, len(self.start)

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        positions, steps = _time_major_layout(bounds)
        _, scales = self._forward(
            self.emission.take(_reorder_symbols(symbols, positions), axis=0), steps
        )
        return segment_sums(np.log10(scales).take(positions), bounds)

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute the Baum-Welch expected counts (E-step) in the layout described by ``counts_shape``."""
        positions, steps = _time_major_layout(bounds)
        symbols = _reorder_symbols(symbols, positions)
        likelihoods = self.emission.take(symbols, axis=0)
        state_probs, scales = self._forward(likelihoods.copy(), steps)
        likelihoods /= scales
        transition_weights = np.zeros_like(self.transition)
        transposed_transition = self.transition.T.copy()
        for (start, end), (prev_start, _) in pairwise(reversed(steps)):
            prev_step = slice(prev_start, prev_start + end - start)
            transition_weights += state_probs[prev_step].T.dot(likelihoods[start:end])
            beta = likelihoods[start:end].dot(transposed_transition)
            likelihoods[prev_step] *= beta
            state_probs[prev_step] *= beta
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, weights, len(self.emission))
                for weights in state_probs.T
            ]
        )
        return np.vstack(
            [
                emission_counts,
                transition_weights * self.transition,
                state_probs[: len(bounds) - 1].sum(axis=0),
            ]
        )

    def _forward(
        self, state_probs: np.ndarray, steps: list[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert emission likelihoods to filtered state probabilities in place. The scales are P(token | past)."""
        scales = np.empty((len(state_probs), 1))
        ones = np.ones((len(self.start), 1))
        predicted = self.start[None]
        for start, end in steps:
            alpha = state_probs[start:end]
            alpha *= predicted[: end - start]
            alpha /= alpha.dot(ones, scales[start:end])
            predicted = alpha.dot(self.transition)
        return state_probs, scales


def _time_major_layout(bounds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return each token's position in time-major order and the index range of each time step.

    Each step is sorted by descending sequence length, so the active sequences are a prefix of the previous step.
    """
    lengths = np.diff(bounds)
    step_bounds = counts_to_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    return step_bounds.take(concat_ranges(0, lengths)) + np.repeat(
        ranks, lengths
    ), list(pairwise(step_bounds.tolist()))


def _reorder_symbols(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    reordered = np.empty(len(symbols), np.intp)
    reordered[positions] = symbols
    return reordered


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
