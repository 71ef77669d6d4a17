"""Exact single-node logistic regression baseline, used as a reference for the distributed implementation."""

import numpy as np
import pandas as pd

from lowtide.schema import LABEL, TEXT_COLUMNS
from tests.support import expit, newton_logistic


def raw_input(snapshots: pd.DataFrame, feature: str, fill_value: float) -> np.ndarray:
    """Return the unscaled values of one scorecard feature, after one-hot encoding or imputation."""
    column, has_level, level = feature.partition("=")
    if has_level and column in TEXT_COLUMNS:
        return (snapshots[column] == level).to_numpy(float)
    if feature in snapshots and feature not in TEXT_COLUMNS:
        values = snapshots[feature].to_numpy(float)
        return np.where(np.isfinite(values), values, fill_value)
    return np.full(len(snapshots), fill_value)


def scaled_inputs(snapshots: pd.DataFrame, terms: pd.DataFrame) -> np.ndarray:
    """Return the scaled feature matrix, one column per scorecard term. ``terms`` must be indexed by feature."""
    return np.column_stack(
        [
            (raw_input(snapshots, term.Index, term.fill_value) - term.center)
            / term.spread
            for term in terms.itertuples()
        ]
    )


class ExactBaseline:
    def __init__(self, train: pd.DataFrame, penalty: float = 1.0):
        numeric_features = train.drop(columns=[LABEL, *TEXT_COLUMNS]).astype(float)
        fill_values = {
            name: np.median(x[np.isfinite(x)]) if np.isfinite(x).any() else 0.0
            for name, x in numeric_features.items()
        }
        fill_values |= {
            f"{name}={level}": 0.0
            for name in TEXT_COLUMNS
            for level in sorted(train[name].dropna().unique())[1:]
        }
        raw_inputs = {
            feature: raw_input(train, feature, fill_value)
            for feature, fill_value in fill_values.items()
        }
        scaling_params = [
            (fill_values[feature], x.mean(), x.std() if np.ptp(x) else 1.0)
            for feature, x in raw_inputs.items()
        ]
        self.terms = pd.DataFrame(
            scaling_params,
            index=list(fill_values),
            columns=["fill_value", "center", "spread"],
        )
        labels = train[LABEL].to_numpy(int)
        self.problem = (
            scaled_inputs(train, self.terms),
            labels,
            len(labels) / (2 * np.bincount(labels)[labels]),
        )
        self.coefficients = newton_logistic(*self.problem, penalty)

    def predict(self, snapshots: pd.DataFrame) -> np.ndarray:
        return expit(
            self.coefficients[0]
            + scaled_inputs(snapshots, self.terms) @ self.coefficients[1:]
        )
