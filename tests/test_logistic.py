"""Test the logistic baseline, stacker and permutation importance against exact solutions."""

import hashlib
import math
import time

import numpy as np
import pandas as pd
import pytest

from lowtide.models import importance, scorecard
from lowtide.models.scorecard import Scorecard, Term
from lowtide.operators import encoding
from lowtide.queries import evaluation, preparation_sql, scoring, scoring_sql, training
from lowtide.queries.common import load
from lowtide.schema import ID, LABEL, TEXT_COLUMNS
from tests.baseline import ExactBaseline, scaled_inputs
from tests.support import (
    assert_same_table,
    logistic_objective,
    newton_logistic,
    read_frame,
    rows,
    run_sql,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_holdout_probabilities_match_the_exact_optimum(spark, data_dir):
    train = read_frame(data_dir, "train_snapshots")
    in_holdout = (
        run_sql(preparation_sql.STRATIFIED_SPLIT, data_dir)
        .to_pandas()
        .set_index(ID)
        .in_holdout[train.index]
    )
    result = training.fit_logistic(spark, data_dir).toPandas().set_index(ID)

    assert sorted(result.index) == sorted(train.index[in_holdout])
    expected = ExactBaseline(train[~in_holdout]).predict(train.loc[result.index])
    assert np.abs(result.probability - expected).mean() < 0.005
    assert (result.predicted == (result.probability >= 0.5)).all()


def test_refit_uses_training_rows_and_known_outcomes(spark, data_dir):
    outcomes = (
        read_frame(data_dir, "test_outcomes")
        .query("target_rauc in (0, 1)")
        .target_rauc.rename(LABEL)
    )
    labelled_test = read_frame(data_dir, "test_snapshots").join(outcomes, how="inner")
    exact = ExactBaseline(
        pd.concat([read_frame(data_dir, "train_snapshots"), labelled_test])
    )
    result = training.refit_full(spark, data_dir).toPandas().set_index("feature")

    assert sorted(result.index) == sorted(["intercept", *exact.terms.index])
    assert result.loc["intercept", ["fill_value", "center", "spread"]].tolist() == [
        1,
        0,
        1,
    ]
    np.testing.assert_allclose(
        result.loc[exact.terms.index, exact.terms.columns],
        exact.terms,
        rtol=1e-9,
        atol=1e-12,
    )
    actual_loss = logistic_objective(
        *exact.problem, result.weight[["intercept", *exact.terms.index]].to_numpy()
    )
    assert actual_loss <= 1.005 * logistic_objective(*exact.problem, exact.coefficients)


def test_stacker_matches_the_exact_optimum(spark, data_dir):
    holdout = read_frame(data_dir, "holdout_scores")
    expected = newton_logistic(
        holdout[["p1", "p2", "p3"]].to_numpy(),
        holdout[LABEL].to_numpy(),
        np.ones(len(holdout)),
    )
    terms, weights = zip(*rows(evaluation.fit_stacker(spark, data_dir)))
    assert terms == ("intercept", "p1", "p2", "p3")
    np.testing.assert_allclose(weights, expected, atol=1e-5)


def test_extreme_inputs_saturate_without_nan(spark):
    model = Scorecard((Term("x", 0.0, 0.0, 1e-3, 5.0), Term("y", 0.0, 0.0, 1e-3, -4.0)))
    extreme_rows = [
        ("both", 1.7e308, 1.7e308),
        ("down", 0.0, 1e300),
        ("missing", math.nan, None),
    ]
    scored = model.transform(
        spark.createDataFrame(extreme_rows, "id string, x double, y double")
    )
    assert rows(scored.drop("x", "y")) == [
        ("both", 1.0, 1),
        ("down", 0.0, 0),
        ("missing", 0.5, 1),
    ]


def test_scorecard_round_trips_through_table(spark, tmp_path):
    model = Scorecard(
        (Term("age", 1.5, 2.0, 3.0, 0.1), Term("region=a=b", 0.0, 0.25, 0.5, -1 / 3))
    )
    assert Scorecard.from_table(model.save(spark, f"{tmp_path}/scorecard")) == model


def test_permutation_importance_approximates_all_pairs_reference(spark, data_dir):
    train = read_frame(data_dir, "train_snapshots")
    scorecard_pdf = read_frame(data_dir, "scorecard")
    result = (
        training.permutation_importance(spark, data_dir).toPandas().set_index("feature")
    )
    contributions = (
        scaled_inputs(train, scorecard_pdf) * scorecard_pdf.weight.to_numpy()
    )
    log_odds = contributions.sum(axis=1)[:, None]
    is_positive = train[LABEL].to_numpy()[:, None] == 1
    n = len(train)
    base_accuracy = np.mean((log_odds >= 0) == is_positive)

    assert sorted(result.index) == sorted(scorecard_pdf.index.drop("intercept"))
    assert result.base_accuracy.to_numpy() == pytest.approx(base_accuracy)
    assert list(result.sort_values("place").index) == sorted(
        result.index, key=lambda f: (-result.importance[f], f)
    )
    assert (result.importance[scorecard_pdf.weight == 0] == 0).all()
    for feature in result.index:
        original = contributions[:, scorecard_pdf.index.get_loc(feature)]
        replacements, counts = np.unique(original, return_counts=True)
        predicted = log_odds + (replacements - original[:, None]) >= 0
        expected = base_accuracy - ((predicted == is_positive) @ counts).sum() / n**2
        flip_rate = ((predicted != (log_odds >= 0)) @ counts).sum() / n**2
        assert (
            abs(result.importance[feature] - expected)
            <= 2 * math.sqrt(flip_rate / n) + 1 / n
        ), feature


def test_permutation_importance_permutes_all_rows_without_broadcast(spark, monkeypatch):
    plans = []
    original_checkpointed = importance.checkpointed
    monkeypatch.setattr(
        importance,
        "checkpointed",
        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
        or original_checkpointed(df),
    )
    columns = (
        "string(id) AS id",
        "id % 7 - 3D AS x",
        "id % 5 - 2D AS y",
        "id % 3 - 1D AS z",
        f"int(id % 2) AS {LABEL}",
    )
    train = spark.range(300).selectExpr(*columns)
    model = Scorecard(tuple(Term(name, 0.0, 0.0, 1.0, 1.0) for name in "xyz"))
    actual = dict(
        importance.permutation_importance(model, train, repeats=1)
        .select("feature", "importance")
        .collect()
    )

    permuted, original = (
        train.selectExpr("*", f"xxhash64(42, {n}, id) AS draw").sort("draw").toPandas()
        for n in (0, 1)
    )
    log_odds = original.x + original.y + original.z
    for name in "xyz":
        base_accuracy, permuted_accuracy = (
            ((log_odds - original[name] + source[name] >= 0) == original[LABEL]).mean()
            for source in (original, permuted)
        )
        assert actual[name] == pytest.approx(
            base_accuracy - permuted_accuracy, abs=1e-12
        )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_baseline_top_features_are_ranked_by_importance(spark, sample_dir):
    top_features = (
        training.baseline_top_features(spark, sample_dir)
        .toPandas()
        .sort_values("place")
    )
    columns = read_frame(sample_dir, "train_snapshots").columns

    assert top_features.place.tolist() == list(range(1, 26))
    assert (
        top_features.importance.is_monotonic_decreasing
        and top_features.importance.iloc[0] > 0
    )
    assert all(
        name in columns or name.partition("=")[0] in TEXT_COLUMNS
        for name in top_features.feature
    )


def test_lookup_table_levels_match_inline_scores_and_importance(
    spark, odd_dir, monkeypatch
):
    expected = training.permutation_importance(spark, odd_dir).toArrow()
    for module in (scorecard, encoding):
        monkeypatch.setattr(module, "MAX_INLINE_LEVELS", 0)
    assert Scorecard.from_table(load(spark, odd_dir, "scorecard")).levels is not None
    assert_same_table(
        scoring.score_snapshots(spark, odd_dir),
        run_sql(scoring_sql.SCORE_SNAPSHOTS, odd_dir),
    )
    assert_same_table(training.permutation_importance(spark, odd_dir), expected)
