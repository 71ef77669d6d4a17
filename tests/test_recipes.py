"""Test the accuracy, blending and outputs of the boosted models and end-to-end pipelines."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from lowtide.queries import (
    evaluation,
    evaluation_sql,
    preparation_sql,
    scoring,
    scoring_sql,
    training,
)
from lowtide.queries.common import load
from lowtide.schema import ID, LABEL
from lowtide.sources.runs import get_latest_run
from tests.support import (
    expit,
    mean_log_loss,
    newton_logistic,
    pairwise_auc,
    read_frame,
    run_sql,
)

# AUC achievable with 2,000 training rows; the random baseline is 0.5.
MIN_AUC = 0.72

TREES, PATIENCE = 12, 4


def to_pandas_by_id(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


def get_current_output_path(spark, output_dir, name: str) -> str:
    """Return the path of the named output in a job's latest run."""
    return f"{get_latest_run(spark, str(output_dir))}/{name}"


def get_input_paths(data_dir):
    return [
        f"{data_dir}/{name}.parquet"
        for name in ("train_snapshots", "test_snapshots", "score_template")
    ]


def auc_on_outcomes(scores: pd.Series, data_dir) -> float:
    outcomes = read_frame(data_dir, "test_outcomes").query("target_rauc in (0, 1)")
    labelled_scores = outcomes.join(scores.rename("score"), how="inner")
    return pairwise_auc(labelled_scores.target_rauc, labelled_scores.score)


def assert_blend(actual, expected, eps=1e-7, tolerance=1e-12):
    np.testing.assert_allclose(
        actual, np.clip(expected, eps, 1 - eps), rtol=0, atol=tolerance
    )


def fit_reference_stacker(data_dir, models):
    holdout = read_frame(data_dir, "holdout_scores")
    weights = newton_logistic(
        holdout[models].to_numpy(), holdout[LABEL].to_numpy(), np.ones(len(holdout))
    )
    # Avoid matrix multiplication: it can round identical rows differently in the last bit, breaking ties.
    return lambda pdf: expit(
        weights[0] + (pdf[models].to_numpy() * weights[1:]).sum(axis=1)
    )


def read_requested_predictions(data_dir, models):
    predictions = (
        run_sql(scoring_sql.STACK_PREDICTIONS, data_dir)
        .to_pandas()
        .set_index(ID)[models]
        .dropna()
    )
    return predictions[
        predictions.index.isin(read_frame(data_dir, "score_template").index)
    ].sort_index()


def test_boosted_model_reaches_higher_auc_with_20k_rows(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert (
        auc_on_outcomes(
            to_pandas_by_id(training.fit_boosted(spark, data_dir)).probability, data_dir
        )
        > 0.79
    )


@pytest.mark.parametrize(
    "query", [training.fit_boosted_early_stop, training.fit_boosted_subsampled]
)
def test_early_stopping_boosters_predict_the_stratified_holdout(
    spark, sample_dir, query
):
    result = to_pandas_by_id(query(spark, sample_dir))
    holdout = run_sql(
        f"FROM ({preparation_sql.STRATIFIED_SPLIT}) WHERE in_holdout", sample_dir
    )
    assert list(result.index) == sorted(holdout[ID].to_pylist())
    assert result.best_iter.nunique() == 1
    assert pairwise_auc(result[LABEL], result.probability) > MIN_AUC


def test_ensemble_members_exceed_min_auc_with_distinct_predictions(spark, sample_dir):
    result = (
        training.fit_ensemble(spark, sample_dir)
        .toPandas()
        .set_index(["source_table", ID])
    )
    holdout = result.loc["holdout"]
    test = result.loc["test"]
    assert test[LABEL].isna().all() and not test.T.duplicated().any()
    for model in ("p1", "p2", "p3"):
        assert (
            min(
                pairwise_auc(holdout[LABEL], holdout[model]),
                auc_on_outcomes(test[model], sample_dir),
            )
            > MIN_AUC
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_publishes_two_model_blend_from_stored_predictions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = ["p1", "p2"]
    predictions = read_requested_predictions(data_dir, models)
    result = to_pandas_by_id(scoring.publish_full_scores(spark, data_dir))
    best_weight = (
        run_sql(evaluation_sql.SEARCH_RANK_BLEND, data_dir)
        .to_pandas()
        .query("best_auc")
        .w.item()
    )
    assert result.index.equals(predictions.index) and set(result.w) == {best_weight}
    assert_blend(
        result.target_logloss,
        fit_reference_stacker(data_dir, models)(predictions),
        1e-6,
        tolerance=1e-6,
    )
    assert_blend(
        result.target_rauc,
        predictions.rank(pct=True) @ [best_weight, 1 - best_weight],
        1e-6,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_publishes_three_model_blend_from_stored_predictions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = ["p1", "p2", "p3"]
    predictions = read_requested_predictions(data_dir, models)
    result = to_pandas_by_id(scoring.publish_ensemble_scores(spark, data_dir))
    best_blend = (
        run_sql(evaluation_sql.SEARCH_RANK_WEIGHTS, data_dir)
        .to_pandas()
        .query("chosen")
    )
    weights_in_tenths = best_blend.iloc[0, :3].to_numpy(float)
    mean_scores = predictions.mean(axis=1).round(12)
    assert result.index.equals(predictions.index)
    assert_blend(
        result.target_logloss,
        fit_reference_stacker(data_dir, models)(predictions),
        tolerance=1e-6,
    )
    assert_blend(
        result.target_rauc, predictions.rank(pct=True) @ weights_in_tenths / 10
    )
    assert_blend(result.alt_logloss, 0.6 * result.target_logloss + 0.4 * mean_scores)
    assert_blend(
        result.alt_rauc, 0.5 * result.target_rauc + 0.5 * mean_scores.rank(pct=True)
    )


def test_metrics_report(spark, odd_dir):
    holdout = read_frame(odd_dir, "holdout_scores")
    report = to_pandas_by_id(evaluation.metrics_report(spark, odd_dir))
    scores = {
        "p1": holdout.p1,
        "p2": holdout.p2,
        "stacked": fit_reference_stacker(odd_dir, ["p1", "p2"])(holdout),
    }
    expected = {
        name: [
            np.nan,
            pairwise_auc(holdout[LABEL], p),
            mean_log_loss(holdout[LABEL], p, 1e-6),
        ]
        for name, p in scores.items()
    }
    for blend_type, sql in [
        ("linear", evaluation_sql.SEARCH_PROBABILITY_BLEND),
        ("rank", evaluation_sql.SEARCH_RANK_BLEND),
    ]:
        candidates = run_sql(sql, odd_dir).to_pandas()
        expected |= {
            f"{blend_type}_{objective}": candidates.query(objective)[list(report)]
            .iloc[0]
            .tolist()
            for objective in ("best_auc", "best_logloss")
        }
    assert list(report.index) == sorted(expected)
    np.testing.assert_allclose(
        report, [expected[entry] for entry in report.index], atol=1e-7
    )
