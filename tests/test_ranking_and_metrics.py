"""Test ranks, AUC and blend searches against brute-force references, covering ties, skew and missing classes."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lowtide.functions.scores import clip, mean_score
from lowtide.operators import metrics
from lowtide.operators.ordering import add_row_number, top_k
from lowtide.operators.ranking import rank_normalize
from lowtide.queries import evaluation
from lowtide.schema import ID, LABEL
from tests.support import pairwise_auc, read_frame, rows

MODELS = ["p1", "p2", "p3"]


def create_holdout_df(spark, labels, **scores):
    pdf = pd.DataFrame(
        {ID: [f"r{i}" for i in range(len(labels))], LABEL: labels, **scores}
    )
    return spark.createDataFrame(
        pdf,
        ", ".join(
            [f"{ID} string", f"{LABEL} int", *(f"{name} double" for name in scores)]
        ),
    )


@pytest.fixture(scope="module")
def awkward():
    """Return labels and three score distributions: all distinct, concentrated near 0, and half tied on one value."""
    rng = np.random.default_rng(1)
    labels = (rng.random(6000) < 0.1).astype(int)
    p1 = rng.random(6000) * 0.8 + 0.2 * labels
    return labels, {
        "p1": p1,
        "p2": p1**200,
        "p3": np.where(rng.random(6000) < 0.5, 0.25, p1.round(2)),
    }


def test_ties_get_average_rank_and_missing_scores_get_null(spark):
    scores = [0.1, 0.4, 0.4, 0.9, None, math.nan]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    ranks = [
        rank for _, rank in rows(rank_normalize(df, {"score": "rank"}).drop("score"))
    ]
    assert ranks == [0.25, 0.625, 0.625, 1.0, None, None]


def test_infinities_and_signed_zeros_are_ranked(spark):
    df = spark.createDataFrame(
        list(enumerate([-math.inf, -0.0, 0.0, 5e-324, math.inf])),
        "id int, score double",
    )
    assert [row[2] for row in rows(rank_normalize(df, {"score": "rank"}))] == [
        0.2,
        0.5,
        0.5,
        0.8,
        1.0,
    ]


@pytest.mark.parametrize(("exact", "error"), [(True, 1e-15), (False, 0.0015)])
def test_ranks_match_pandas_on_skewed_scores(spark, many_tasks, awkward, exact, error):
    labels, scores = awkward
    ranked = rank_normalize(
        create_holdout_df(spark, labels, **scores),
        {m: f"rank_{m}" for m in MODELS},
        exact,
    ).toPandas()
    for model in MODELS:
        assert (
            np.abs(ranked[f"rank_{model}"] - ranked[model].rank(pct=True)).max()
            <= error
        )
        assert ranked.sort_values(model)[f"rank_{model}"].is_monotonic_increasing
        assert ranked.groupby(model)[f"rank_{model}"].nunique().max() == 1


def test_ranking_spreads_hot_key_across_partitions(spark, many_tasks, awkward):
    labels, scores = awkward
    ranked_df = rank_normalize(
        create_holdout_df(spark, labels, p3=scores["p3"]), {"p3": "rank"}
    )
    row_fractions = (
        ranked_df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
    )
    assert row_fractions.max() < 0.3


def test_metrics_match_hand_computed_values(spark):
    holdout_df = create_holdout_df(
        spark, [0, 0, 1, 0, 1, 1], p=[0.1, 0.4, 0.4, 0.5, 0.8, 0.9]
    )
    result = metrics.compute_model_metrics(holdout_df, ["p"]).first()
    assert (result.auc, result.logloss) == pytest.approx((0.833333, 0.425688), abs=1e-6)
    assert rows(metrics.compute_confusion_matrix(holdout_df, ["p"])) == [
        ("p", 0, 0, 2),
        ("p", 0, 1, 1),
        ("p", 1, 0, 1),
        ("p", 1, 1, 2),
    ]


def test_auc_matches_pairwise_reference_on_skewed_scores(spark, many_tasks, awkward):
    labels, scores = awkward
    df = create_holdout_df(spark, labels, **scores)
    expected = [pairwise_auc(labels, scores[m]) for m in MODELS]
    assert [
        row[4] for row in rows(metrics.compute_model_metrics(df, MODELS))
    ] == pytest.approx(expected, abs=1e-14)
    assert [row[3] for row in rows(metrics.estimate_auc(df, MODELS))] == pytest.approx(
        expected, abs=0.0015
    )


def test_approx_ranks_and_auc_are_within_tolerance_on_sample_holdout(spark, sample_dir):
    holdout = read_frame(sample_dir, "holdout_scores")
    ranks = (
        evaluation.approx_rank_normalize(spark, sample_dir)
        .toPandas()
        .set_index(ID)
        .loc[holdout.index]
    )
    assert (
        np.abs(ranks.to_numpy() - holdout[MODELS].rank(pct=True).to_numpy()).max()
        <= 0.0015
    )
    for model, positives, negatives, approx_auc in rows(
        evaluation.approx_roc_auc(spark, sample_dir)
    ):
        assert (positives, positives + negatives) == (
            holdout[LABEL].sum(),
            len(holdout),
        )
        assert approx_auc == pytest.approx(
            pairwise_auc(holdout[LABEL], holdout[model]), abs=0.0015
        )


def test_auc_handles_pair_counts_exceeding_64_bits(spark):
    count = 6 * 10**9
    ranges = [
        ("m", 0, 0, count, 0, 0.0),
        ("m", 1, 2 * count, 0, 0, 0.0),
        ("m", 2, 0, 2 * count, 0, 0.0),
    ]
    schema = "model string, range_no int, positive_halves long, negatives long, pair_halves long, loss double"
    assert metrics.combine_range_metrics(
        spark.createDataFrame(ranges, schema), ["model"]
    ).first().auc == pytest.approx(1 / 3)


def test_clip_preserves_nulls_and_mean_score_ignores_column_order(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, None)], "id int, p double")
    assert rows(df.select("id", clip(col("p"), 1e-6))) == [
        (1, 1e-6),
        (2, 1 - 1e-6),
        (3, None),
    ]
    scores_df = spark.createDataFrame([(0.1, 0.2, 0.3)], MODELS)
    assert rows(scores_df.select(mean_score(MODELS), mean_score(MODELS[::-1]))) == [
        (0.2, 0.2)
    ]


def test_row_number_and_top_k_across_partitions(spark, many_tasks):
    df = spark.range(1000).selectExpr(
        "if(id < 900, 'big', 'small') AS group", "-id AS value"
    )
    numbered = add_row_number(df, "group", "value", "number").toPandas()
    assert (numbered.number == numbered.groupby("group").value.rank() - 1).all()
    assert rows(top_k(df, [-col("value")], 2)) == [("big", -1, 2), ("big", 0, 1)]
