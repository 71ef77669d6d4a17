"""Test against hand-computed results on small synthetic datasets covering ties, nulls and boundary values."""

import math
from datetime import datetime

import pytest
from pyspark.sql.types import StructType
from lowtide.operators import drift, metrics, profiling, score_log, validation
from lowtide.operators.columns import dictionary_schema
from lowtide.runtime.sizing import create_small_dataframe
from lowtide.schema import DELIVERY_LINES_SCHEMA, LABEL, LEDGER_SCHEMA, SCORE_LOG_SCHEMA
from tests.support import rows

NAN = math.nan
INF = math.inf
NOON = datetime(2025, 1, 1, 12)

DELIVERIES = {
    1: [
        "ID,Age,region,arpu,note,age",
        "a, +40 ,North,1e3,7,junk",
        '" b",7,"1,5", 12.5 ,9223372036854775808,1',
        "c,1d,2,-inf,NA,1",
        "",
        "d,1",
        'e,"1,x,1,1,1',
        "NA,x,x,x,x,x",
    ],
    2: ['"broken', "a,1"],
    3: ["arpu, id,region,age", "1,a,x,2"],
    4: ["region,arpu,AGE,id"],
}


@pytest.fixture(scope="module")
def lines(spark):
    data = [
        (delivery_id, line_no, NOON, line)
        for delivery_id, csv_lines in DELIVERIES.items()
        for line_no, line in enumerate(csv_lines, 1)
    ]
    return create_small_dataframe(spark, data + data[:4], DELIVERY_LINES_SCHEMA)


@pytest.fixture(scope="module")
def schema(spark) -> StructType:
    entries = [
        (1, "id", "string", "key"),
        (2, "age", "int64", "who"),
        (3, "region", "object", "who"),
    ]
    schema_ddl = (
        "column_no int, column_name string, data_type string, feature_group string"
    )
    return dictionary_schema(
        create_small_dataframe(
            spark, [*entries, (4, "arpu", "float64", "money")], schema_ddl
        )
    )


def test_validation_accepts_boundary_values_and_flags_violations(spark):
    volume, total, highest, agents = (
        f"m1_deposit_{m}" for m in ("volume", "total_value", "highest_amount", "agents")
    )
    columns = [
        "age",
        "x_90_d_activity_rate",
        volume,
        total,
        highest,
        agents,
        "m1_daily_avg_bal",
    ]
    data = [
        ("edge", 0, 1, 2, 5, 5, 2, -9),
        ("gaps", None, NAN, None, -INF, 5, 2, None),
        ("over", -1, 1.5, 0, 4, 5, 1, INF),
    ]
    snapshots_df = create_small_dataframe(
        spark, data, ", ".join(["id string", *(f"{name} double" for name in columns)])
    )
    assert rows(validation.find_violations(snapshots_df)) == [
        ("gaps", total, "not_finite"),
        ("gaps", "x_90_d_activity_rate", "not_finite"),
        ("over", "age", "negative"),
        ("over", "m1_daily_avg_bal", "not_finite"),
        ("over", agents, "parties_above_volume"),
        ("over", highest, "highest_above_total"),
        ("over", total, "value_without_volume"),
        ("over", "x_90_d_activity_rate", "rate_range"),
    ]


@pytest.fixture(scope="module")
def gappy(spark):
    schema_ddl = "id string, b double, a double, full double, region string"
    train_rows = [
        ("1", NAN, None, INF, ""),
        ("2", INF, NAN, 1, "Unknown"),
        ("3", None, 2, 1, None),
    ]
    test_rows = [("4", None, None, 1, "unknown"), ("5", 3, 2, 1, "Unknown")]
    return create_small_dataframe(
        spark, train_rows, schema_ddl
    ), create_small_dataframe(spark, test_rows, schema_ddl)


def test_missing_report_counts_only_null_and_nan_and_breaks_ties_by_name(gappy):
    assert rows(profiling.build_missing_report(gappy[0])) == [
        ("a", 2, 1),
        ("b", 2, 2),
        ("region", 1, 3),
    ]
    assert rows(profiling.build_missing_report(gappy[0], k=1)) == [("a", 2, 1)]


def test_imputation_skips_only_columns_without_finite_training_values(gappy):
    assert rows(profiling.count_missing_cells(*gappy)) == [
        ("test", 8, 2, 1),
        ("train", 12, 5, 2),
    ]


def test_category_levels_require_exact_match(gappy):
    assert rows(profiling.build_category_level_report(*gappy, ["region"])) == [
        ("region", "", 1, 0, "train"),
        ("region", "Unknown", 1, 1, "both"),
        ("region", "unknown", 0, 1, "test"),
    ]


def test_drift_includes_missing_values_and_bins_empty_in_one_dataset(gappy):
    def psi(*bin_proportions):
        return pytest.approx(sum((b - a) * math.log(b / a) for a, b in bin_proportions))

    assert rows(drift.feature_drift(*gappy)) == [
        ("a", 2, psi((2 / 3, 1 / 2), (1 / 3, 1 / 2))),
        ("b", 2, psi((1, 1 / 2), (1e-6, 1 / 2))),
        ("full", 2, psi((1 / 3, 1e-6), (2 / 3, 1))),
        ("region", 4, psi((1 / 3, 1e-6), (1 / 3, 1e-6), (1 / 3, 1 / 2), (1e-6, 1 / 2))),
    ]
    assert drift.feature_drift(gappy[0], gappy[1].limit(0)).isEmpty()


def test_histogram_raises_when_bin_count_overflows_bigint(spark):
    def compute_bin_count(outlier: float) -> int:
        return profiling.compute_histograms(
            create_small_dataframe(
                spark, zip([0, 0, 0, 0, 1, 1, 1, outlier]), "arpu double"
            )
        ).first()[2]

    assert compute_bin_count(1.5 * 2**62) == 3 << 61
    with pytest.raises(ValueError, match="no bigint"):
        compute_bin_count(1e30)


@pytest.fixture(scope="module")
def log(spark):
    scores = [
        ("a", "p1", 0),
        ("a", "p2", 1),
        ("b", "p1", 0.5),
        ("b", "p1", 0.5),
        ("b", "p2", -1),
        ("b", "p2", INF),
    ]
    scores += [("c", "P1", NAN), ("c", "P1", None)]
    return create_small_dataframe(
        spark, [(*score, NOON) for score in scores], SCORE_LOG_SCHEMA
    )


def test_score_range_includes_finite_out_of_range_values(log):
    assert rows(score_log.compute_score_range(log)) == [
        ("P1", 2, 2, None, None),
        ("p1", 3, 0, 0, 0.5),
        ("p2", 3, 2, -1, 1),
    ]


def test_reconciliation_reports_only_incomplete_ids(spark, log):
    snapshots_df, template_df = (
        create_small_dataframe(spark, zip(ids), "id string") for ids in ("abd", "abA")
    )
    outcomes_df = create_small_dataframe(
        spark, [("a", 0), ("b", 1), ("d", None), ("e", 2)], "id string, target_rauc int"
    )
    assert rows(
        score_log.reconcile_ids(
            snapshots_df, template_df, log, outcomes_df, ["p1", "p2"]
        )
    ) == [
        ("A", False, True, 0, False),
        ("b", True, True, 1, True),
        ("c", False, False, 0, False),
        ("d", True, False, 0, False),
        ("e", False, False, 0, False),
    ]


@pytest.fixture(scope="module")
def holdout(spark):
    data = [("a", 1, 0.5), ("b", 0, 0.5), ("c", 0, 0.25), ("d", 1, 0.0), ("e", 1, 1.0)]
    return create_small_dataframe(spark, data, f"id string, {LABEL} int, p double")


def test_group_metrics_count_ties_as_half_and_clip_only_for_log_loss(spark, holdout):
    data = [("a", None, 0), ("b", "Unknown", 1), ("c", None, 1), ("d", "north", 0)]
    snapshots_df = create_small_dataframe(
        spark, data, f"id string, region string, {LABEL} int"
    )
    metrics_df = metrics.compute_metrics_by_level(
        holdout, ["p"], snapshots_df, ["region"]
    )
    assert rows(
        metrics_df.select("level_name", "row_count", "positives", "auc", "logloss")
    ) == [
        ("Unknown", 3, 1, 0.75, pytest.approx(-math.log(0.5 * 0.5 * 0.75) / 3)),
        ("north", 1, 1, None, pytest.approx(-math.log(1e-7))),
    ]


def test_tied_scores_fall_in_same_calibration_bin(holdout):
    assert rows(metrics.build_calibration_report(holdout, ["p"])) == [
        ("p", 1, 1, 1, 1.0, 1.0, 1.0, 1 / 3),
        ("p", 3, 2, 1, 0.5, 0.5, 0.5, 2 / 3),
        ("p", 7, 1, 0, 0.25, 0.25, 0.0, 2 / 3),
        ("p", 9, 1, 1, 0.0, 0.0, 1.0, 1.0),
    ]
    negatives_only_report = metrics.build_calibration_report(
        holdout.filter(f"{LABEL} = 0"), ["p"]
    )
    assert {row.captured for row in negatives_only_report.collect()} == {None}
