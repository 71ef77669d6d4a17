"""Column expressions for probabilities and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, exp, lit, log, sort_array, when

# Clipping margins that keep scores away from 0 and 1. The full job uses the wide one, all others the narrow one.
WIDE_CLIP = 1e-6
NARROW_CLIP = 1e-7

# Customers are flagged as at risk at or above this probability.
RISK_THRESHOLD = 0.5

# Blended scores equal to this many decimal places are ties; smaller differences are floating-point noise.
TIE_DECIMALS = 12


def is_probability(score: Column) -> Column:
    """Return true for a score in [0, 1] and false for null, NaN and error codes such as -1."""
    return score.isNotNull() & score.between(0.0, 1.0)


def clip(score: Column, margin: float) -> Column:
    """Clamp to ``[margin, 1 - margin]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(score < margin, margin)
        .when(score > 1 - margin, 1 - margin)
        .otherwise(score)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-log_odds))


def predicted_label(score: Column, threshold: float = RISK_THRESHOLD) -> Column:
    """Return 1 if the score is at or above the threshold and 0 if it is below."""
    return (score >= threshold).cast("int")


def row_log_loss(label: Column, score: Column, margin: float = NARROW_CLIP) -> Column:
    """Compute per-row log loss. Clipping keeps the loss of confident mispredictions finite, so they still count."""
    probability = clip(score, margin)
    return -log(when(label == 1, probability).otherwise(1.0 - probability))


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced expression tree, which stays shallow even with hundreds of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    mid = len(terms) // 2
    return balanced_sum(terms[:mid]) + balanced_sum(terms[mid:])


def weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Compute the weighted sum of the named columns."""
    return balanced_sum(
        [col(column) * weight for column, weight in zip(columns, weights, strict=True)]
    )


def mean_score(columns: Sequence[str], rounded: bool = True) -> Column:
    """Compute the unweighted mean score, summing in ascending order so the result is independent of column order.

    Stored scores have few decimal places, so their means are ``rounded`` to preserve ties.
    """
    total = aggregate(
        sort_array(array(*columns)), lit(0.0), lambda acc, score: acc + score
    )
    return (
        F.round(total / len(columns), TIE_DECIMALS) if rounded else total / len(columns)
    )
