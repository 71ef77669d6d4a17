"""Check physical plans for scalability problems that small test tables would not otherwise reveal."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lowtide.operators import features, joins
from lowtide.operators.ledger import channel_rollup
from lowtide.queries import (
    deliveries,
    evaluation,
    preparation,
    profiling,
    scoring,
    stopping,
)
from lowtide.queries.common import load
from lowtide.runtime.sizing import spread
from tests.support import rows

QUERIES = [
    deliveries.delivery_monthwise_stats,
    profiling.feature_densities,
    preparation.one_hot_encode,
    stopping.best_iteration,
    evaluation.rank_normalize,
    evaluation.metrics_by_group,
    evaluation.calibration_report,
    evaluation.search_rank_weights,
    scoring.mean_blend,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES)
def test_no_cross_join_global_window_or_row_wise_udf(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.search_probability_blend,
        evaluation.search_rank_blend,
        evaluation.search_rank_weights,
    ],
)
def test_blend_searches_use_no_python_operators(spark, odd_dir, plan_of, query):
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", plan_of(query(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "query", [preparation.stratified_split, evaluation.approx_rank_normalize]
)
def test_fitted_transforms_do_not_shuffle(spark, odd_dir, plan_of, query):
    assert "Exchange" not in plan_of(query(spark, odd_dir))


def test_selecting_one_feature_prunes_columns_without_shuffle(spark, odd_dir, plan_of):
    wide_df = features.build_features(load(spark, odd_dir, "train_snapshots"))
    plan = plan_of(wide_df.select("deposit_agents__std6"), "formatted")
    assert "Exchange" not in plan
    assert re.search("ReadSchema: .*", plan)[0].count("double") == 6


def test_large_lookup_uses_salted_join_for_skewed_key(
    spark, many_tasks, monkeypatch, request
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    skewed_df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    )
    lookup = spark.range(400).selectExpr("id AS key", "-id AS value")

    joined = joins.join_lookup(skewed_df, lookup, ["key"], spread_by="id")
    assert rows(joined) == rows(skewed_df.join(lookup, "key", "left"))
    assert (
        max(
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000 / 4
    )


def test_only_medium_sized_inputs_are_repartitioned(spark, plan_of):
    shuffled = [
        "Exchange" in plan_of(spread(spark.range(count), "id"))
        for count in (10, 200_000, 10**12)
    ]
    assert shuffled == [False, True, False]
