"""Result comparison helpers and brute-force reference implementations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def read_frame(data_dir, name: str) -> pd.DataFrame:
    """Read a table from ``data_dir`` into a pandas DataFrame indexed by its first column."""
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0])


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


@contextmanager
def unreadable(files):
    """Temporarily overwrite files with null bytes so that any attempt to parse them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def assert_same_table(
    actual: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert list(map(_normalize_type, actual_table.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        for column, a, b in zip(actual_table.column_names, actual_row, expected_row):
            assert _values_close(
                a, b, tolerance
            ), f"{column} of {actual_row[:3]}: {a!r} != {b!r}"


def _normalize_type(data_type: pa.DataType):
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def _row_sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, list)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    return list(
        zip(
            *(
                column.to_pylist()
                for column in table.sort_by([(key, "ascending") for key in sort_keys])
            )
        )
    )


def _values_close(a, b, tolerance: float) -> bool:
    if a == b:
        return True
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isnan(a)
            and math.isnan(b)
            or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        )
    return False


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def mean_log_loss(labels, scores, eps: float = 1e-7) -> float:
    labels = np.asarray(labels)
    scores = np.clip(scores, eps, 1 - eps)
    return float(-np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores)))


def logistic_objective(features, labels, sample_weights, coefficients) -> float:
    """Return the summed weighted log loss plus an L2 penalty of half the sum of squared coefficients.

    The first coefficient is the intercept, which is not regularized.
    """
    log_odds = coefficients[0] + features @ coefficients[1:]
    return float(
        sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        + coefficients[1:] @ coefficients[1:] / 2
    )


def newton_logistic(
    features, labels, sample_weights, l2_strength: float = 1.0
) -> np.ndarray:
    """Minimize ``logistic_objective`` with Newton's method, scaling the L2 penalty by ``l2_strength``."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [l2_strength] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        p = expit(design @ coefficients)
        hessian = design.T * (sample_weights * p * (1 - p)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - labels)) + penalty @ coefficients
        )
        candidates = [coefficients - step / 2**halvings for halvings in range(8)]
        coefficients = min(
            candidates,
            key=lambda coef: logistic_objective(features, labels, sample_weights, coef),
        )
    return coefficients


def expit(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
