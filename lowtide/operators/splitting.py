"""Class counts, class weights and stratified splits."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    md5,
    substring,
    when,
)

from lowtide.operators.ordering import add_row_number
from lowtide.schema import ID, LABEL

IN_HOLDOUT = "in_holdout"
HOLDOUT_SHARE = Fraction(1, 5)
FOLD = "fold"
FOLDS = 5
SEED = 42

_DIGITS_PER_PASS = 3


def count_classes(df: DataFrame) -> dict[int, int]:
    """Count the rows with label 0 and label 1. Raise ``ValueError`` for any other label."""
    label = col(LABEL)
    row_count, negatives, positives = df.agg(
        F.count("*"), count_if(label == 0), count_if(label == 1)
    ).first()
    if negatives + positives != row_count:
        raise ValueError(
            f"{row_count - negatives - positives} rows have a {LABEL} other than 0 or 1."
        )
    return {0: negatives, 1: positives}


def balanced_weight(class_counts: Mapping[int, int]) -> Column:
    """Return a sample weight such that each class's weights sum to half the row count."""
    row_count = sum(class_counts.values())
    return _lookup_by_label(
        {
            label: row_count / (2 * count)
            for label, count in class_counts.items()
            if count
        }
    ).cast("double")


def add_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes equal total weight in training."""
    return df.withColumn("weight", balanced_weight(count_classes(df)))


def stratified_split(
    df: DataFrame, fraction: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add an ``in_holdout`` flag using ``build_holdout_condition``."""
    return df.withColumn(IN_HOLDOUT, build_holdout_condition(df, fraction, seed))


def build_holdout_condition(
    df: DataFrame, fraction: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> Column:
    """Build a predicate on id and label that selects exactly ``fraction`` of the rows, stratified by class.

    Each row gets a sort key from the MD5 of the seed and its id, and the lowest keys in each class
    are selected, so the split is independent of row order and partitioning. The cutoff key is found
    a few digits at a time by counting keys per prefix. No input rows are sorted or shuffled, and
    applying the split is a plain filter.
    """
    sort_key = _hash_sort_key(seed)
    quotas = {
        label: quota
        for label, quota in _allocate_holdout_counts(
            count_classes(df), fraction
        ).items()
        if quota
    }
    cutoff_prefixes = dict.fromkeys(quotas, "")
    prefix_length = 0
    while quotas:
        prefix_length += _DIGITS_PER_PASS
        candidates_df = df.filter(
            sort_key.startswith(
                _lookup_by_label({label: cutoff_prefixes[label] for label in quotas})
            )
        )
        prefix_counts = sorted(
            candidates_df.groupBy(LABEL, substring(sort_key, 1, prefix_length))
            .count()
            .collect()
        )
        remaining_quotas = {}
        for label, prefix, row_count in prefix_counts:
            if 0 < quotas[label] <= row_count:
                cutoff_prefixes[label] = prefix
                if quotas[label] < row_count and len(prefix) == prefix_length:
                    remaining_quotas[label] = quotas[label]
            quotas[label] -= row_count
        quotas = remaining_quotas
    cutoff = _lookup_by_label(cutoff_prefixes).cast("string")
    return coalesce(left(sort_key, length(cutoff)) <= cutoff, lit(False))


def assign_stratified_folds(
    df: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each id with its ``fold``, assigned round-robin by label and hash key to spread classes evenly."""
    numbered_df = add_row_number(
        df.select(ID, LABEL, _hash_sort_key(seed).alias("ticket")),
        LABEL,
        "ticket",
        "number",
    )
    position = col("number") + _lookup_by_label({0: 0, 1: count_classes(df)[0]})
    return numbered_df.select(ID, (position % num_folds).cast("int").alias(FOLD))


def _hash_sort_key(seed: int) -> Column:
    return concat(md5(concat(lit(f"{seed}:"), col(ID))), F.hex(col(ID).cast("string")))


def _allocate_holdout_counts(
    class_counts: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate holdout rows to classes by the largest remainder method. Ties go to the lower label."""
    row_count = sum(class_counts.values())
    holdout_size = math.ceil(row_count * fraction)
    exact_quotas = {
        label: Fraction(holdout_size * count, row_count)
        for label, count in class_counts.items()
        if count
    }
    quotas = {
        label: math.floor(exact_quota) for label, exact_quota in exact_quotas.items()
    }
    labels_by_remainder = sorted(
        exact_quotas, key=lambda label: (quotas[label] - exact_quotas[label], label)
    )
    for label in labels_by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _lookup_by_label(values: Mapping[int, object]) -> Column:
    return when(col(LABEL) == 0, values.get(0)).when(col(LABEL) == 1, values.get(1))
