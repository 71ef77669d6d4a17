"""Test gradient boosting on small synthetic datasets with known ground truth."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from lowtide.models.ensemble import fit_ensemble
from lowtide.operators.encoding import with_out_of_fold_rates
from lowtide.schema import ID, LABEL
from tests.support import expit, rows

NUM_ROWS = 8000

_rng = np.random.default_rng(11)
FEATURES = np.vstack([_rng.normal(size=(5, NUM_ROWS)), np.zeros(NUM_ROWS)])
TRUE_LOG_ODDS = 3 * (FEATURES[0] > 0.5) * (FEATURES[1] < 0) + FEATURES[2] ** 2 - 3
LABELS = (_rng.random(NUM_ROWS) < expit(TRUE_LOG_ODDS)).astype(int)
HOLDOUT_MASK = np.arange(NUM_ROWS) % 4 == 0


def problem(spark, row_mask, features=FEATURES):
    pdf = pd.DataFrame(
        {ID: np.arange(NUM_ROWS), LABEL: LABELS, "features": features.T.tolist()}
    )[row_mask]
    df = spark.createDataFrame(pdf, f"{ID} long, {LABEL} int, features array<double>")
    return df.withColumn("features", array_to_vector("features"))


def predict_probabilities(booster, df) -> np.ndarray:
    return np.array([p for _, p in rows(booster.transform(df, "p").select(ID, "p"))])


def fit_reference_tree(
    features: np.ndarray, targets: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree on all rows using exhaustive split search and return its fitted values."""
    if depth == 0:
        return np.full(len(targets), targets.mean())
    splits = [
        values <= threshold
        for values in features
        for threshold in np.unique(values)[:-1]
    ]
    left_mask = max(
        splits,
        key=lambda split: sum(
            targets[mask].sum() ** 2 / mask.sum() for mask in (split, ~split)
        ),
    )
    fitted = np.empty(len(targets))
    for mask in (left_mask, ~left_mask):
        fitted[mask] = fit_reference_tree(features[:, mask], targets[mask], depth - 1)
    return fitted


def record_fit_events(spark, monkeypatch, num_cores: int) -> list[tuple[str, int]]:
    """Patch the default parallelism to ``num_cores`` and record the start and end of each fit with its tree count."""
    events = []

    def spy_fit(estimator, dataset):
        events.append(("begun", estimator.getMaxIter()))
        model = super(GBTClassifier, estimator).fit(dataset)
        events.append(("complete", estimator.getMaxIter()))
        return model

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return events


def test_out_of_fold_rates_encode_rare_levels_without_target_leakage(spark):
    level_expr = "CASE WHEN id < 8 THEN 'rare' WHEN id < 10 THEN string(id) END AS c"
    train = spark.range(100).selectExpr(
        "string(id) AS id", level_expr, f"int(id < 9) AS {LABEL}"
    )
    rates = with_out_of_fold_rates(train, ["c"], "_rate").collect()
    assert all(row.c_rate > 0.6 for row in rates if row.c == "rare")
    assert [row.c_rate for row in rates if row.c in ("8", "9")] == pytest.approx(
        [0.09, 0.09]
    )
