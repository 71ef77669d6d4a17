"""Test feature engineering, statistics, cleaning, encoding and splitting on small hand-written DataFrames."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from lowtide.functions import sql
from lowtide.operators import (
    cleaning,
    columns,
    encoding,
    features,
    joins,
    profiling,
    splitting,
)
from lowtide.queries.profiling import approx_medians
from lowtide.schema import (
    LABEL,
    categorical_columns,
    feature_columns,
    numeric_columns,
    snapshot_schema,
)
from tests.support import read_frame, rows

NAN, INF = math.nan, math.inf

SERIES_CASES = [
    ([60, 50, 40, 30, 20, 10], [35, 18.708287, 10, 60, 50, 50, 20, 30, 2.380952]),
    ([None, 2, 4, NAN, None, 6], [4, 2, 2, 6, None, 3, 6, -3, 3 / 7]),
    ([-1, -2, -3, -4, -5, -6], [-3.5, 1.870829, -6, -1, 5, -2, -5, 3, -1 / 3]),
    ([5] + [None] * 5, [5, None, 5, 5, None, 5, None, None, None]),
    ([None] * 6, [None] * 9),
    ([1, 2, 3, INF, 5, 6], [None, None, 1, None, -5, 2, None, None, 0]),
    ([1e12 + 1] * 6, [1e12 + 1, 0, 1e12 + 1, 1e12 + 1, 0, 1e12 + 1, 1e12 + 1, 0, 1]),
]


def test_monthly_statistics_in_wide_and_long_format(spark):
    data = [
        (str(n), *(None if x is None else float(x) for x in months))
        for n, (months, _) in enumerate(SERIES_CASES)
    ]
    df = spark.createDataFrame(
        data, "id string, " + ", ".join(f"m{month}_x double" for month in range(1, 7))
    )
    for result in (features.build_features(df), features.monthwise_stats(df)):
        for row, (_, expected) in zip(rows(result), SERIES_CASES, strict=True):
            assert list(row[-9:]) == pytest.approx(expected, abs=1e-6)


def test_incomplete_feature_families_are_sliced_by_position_or_skipped(spark):
    df = spark.createDataFrame(
        [("a", 3, 1, 2, 7, 7, 7)],
        ["id", "m6_a.b", "m1_a.b", "m4_a.b", "m1_y", "m2_y", "m7_y"],
    )
    wide_df = features.build_features(df)
    assert wide_df.columns == [*df.columns, *features.statistic_columns(["a.b"])]
    assert (
        rows(wide_df)[0][-9:]
        == rows(features.monthwise_stats(df))[0][-9:]
        == (2, 1, 1, 3, -2, 2, None, None, None)
    )
    assert rows(features.monthly_series(df)) == [
        ("a", "a.b", 1, None, None, 2, None, 3, 3)
    ]


def test_feature_counts_and_flow_features_with_missing_input(spark):
    snapshots = spark.createDataFrame([], snapshot_schema())
    assert (len(categorical_columns(snapshots)), len(numeric_columns(snapshots))) == (
        5,
        177,
    )
    assert (
        len(feature_columns(features.build_features(snapshots, flow_trends=False)))
        == 467
    )
    assert len(feature_columns(features.build_features(snapshots))) == 503
    remaining_columns = features.derived_columns(
        snapshots.drop("m2_deposit_volume").columns
    )
    skipped_columns = set(features.derived_columns(snapshots.columns)) - set(
        remaining_columns
    )
    assert skipped_columns == {"m2_net_volume", "m2_inflow_to_outflow_volume_ratio"}


def test_safe_divide_always_smooths_the_denominator(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 0.0), (2, 10.0, -4.0), (3, None, 1.0)], "id int, a double, b double"
    )
    assert rows(df.selectExpr("id", sql.safe_divide("a", "b"))) == [
        (1, 10),
        (2, 2),
        (3, None),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_medians_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train = read_frame(data_dir, "train_snapshots")
    estimates = rows(approx_medians(spark, data_dir))
    assert len(estimates) == 177
    for name, count, estimate in estimates:
        values = train[name][np.isfinite(train[name])]
        assert count == len(values) and (estimate is None) == (count == 0)
        assert (
            count == 0
            or max((values < estimate).sum(), (values > estimate).sum())
            <= 0.501 * count + 1
        )


def test_imputation_and_scaling_fit_on_training_data_only(spark):
    schema = "id string, x bigint, flat double, empty double"
    train = spark.createDataFrame(
        [(str(x), x, 0.1, NAN) for x in (1, 2, 3, 10)], schema
    )
    test = spark.createDataFrame(
        [("a", None, INF, None), ("b", 1000, 2.1, 7.0)], schema
    )
    numeric_cols = numeric_columns(train)
    assert rows(cleaning.impute_median(train, test, numeric_cols)) == [
        ("a", 2.5, 0.1, None),
        ("b", 1000, 2.1, 7),
    ]
    scaled = rows(cleaning.standardize(train, test, numeric_cols))
    assert scaled == [
        ("a", None, None, None),
        ("b", pytest.approx(996 / 12.5**0.5), 2.0, None),
    ]


def test_cleaning_preserves_types_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", None, None, -INF), ("b", "", -(2**63), NAN)],
        "id string, c string, n bigint, x double",
    )
    cleaned = cleaning.clean_features(df)
    assert cleaned.dtypes == df.dtypes
    assert (
        rows(cleaned)
        == rows(cleaning.clean_features(cleaned))
        == [("a", "Unknown", 0, 0), ("b", "", -(2**63), 0)]
    )


def test_strings_are_coerced_to_finite_numbers(spark):
    expected = {"M": 0, " 1.5 ": 1.5, "1e3": 1000, "1d": 0, "": 0, "inf": 0, None: 0}
    df = spark.createDataFrame([(text,) for text in expected], "c string")
    assert dict(cleaning.coerce_numeric(df, ["c"], "_number").collect()) == expected


@pytest.mark.parametrize("path", ["inline", "broadcast", "salted"])
def test_encodings_match_across_lookup_strategies(spark, many_tasks, monkeypatch, path):
    if path != "inline":
        monkeypatch.setattr(encoding, "MAX_INLINE_LEVELS", 1)
    if path == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    train = spark.createDataFrame(
        [("1", "b", 1), ("2", "b", 1), ("3", "a", 0), ("4", None, 0)],
        ["id", "c", LABEL],
    )
    test = spark.createDataFrame(
        [("1", "a"), ("2", "b"), ("3", "b"), ("4", None), ("5", "z")], ["id", "c"]
    )

    ordinal_rows = rows(encoding.fit_ordinal_encoding(train, ["c"]).apply(test))
    target_encoded_rows = rows(encoding.fit_target_encoding(train, ["c"]).apply(test))
    one_hot_rows = rows(encoding.one_hot_encode(train, test, ["c"]))
    assert [code for _, code in ordinal_rows] == [1, 2, 2, 0, 3]
    assert [rate for _, rate in target_encoded_rows] == [
        0.25,
        2.5 / 3,
        2.5 / 3,
        0.25,
        0.5,
    ]
    assert [row[1:] for row in one_hot_rows] == [
        ("c_b", flag) for flag in (0, 1, 1, 0, 0)
    ]


def test_assembled_features_include_names_in_metadata(spark):
    train = spark.createDataFrame(
        [("1", NAN, "b", 1), ("2", 2.5, "a", 0)], ["id", "x", "c", LABEL]
    )
    assembled = encoding.assemble_features(train, train.select(LABEL, "c", "x", "id"))
    assert rows(assembled) == [(0, "2", [2.5, 0]), (1, "1", [0, 1])]
    assert assembled.schema["features"].metadata == {
        "feature_names": ["x", "c"],
        "categorical_positions": [1],
    }


def test_schema_diff_column_alignment_and_feature_join(spark):
    train = spark.createDataFrame([("a", 1.5, 2, 1)], ["id", "x", "y", LABEL])
    test = spark.createDataFrame([("b", 9, 8), ("a", 7, 6)], ["id", "extra", "y"])
    assert columns.schema_diff(train, test) == (["x"], ["extra"])
    assert rows(columns.align_columns(test, train)) == [("a", 0, 6), ("b", 0, 8)]
    assert rows(columns.select_features(train, ["y", "x"])) == [("a", 2, 1.5, 1)]
    assert rows(joins.attach_features(test.select("id"), train.select("id", "x"))) == [
        ("a", 1.5),
        ("b", None),
    ]
    with pytest.raises(ValueError, match="missing from the snapshots to score: x"):
        columns.select_features(test, feature_columns(train))


def test_conform_to_dictionary_enforces_schema(spark):
    entries = [
        (4, "absent", "float64", "b"),
        (3, "x", "float64", "b"),
        (1, "id", "string", "key"),
        (2, "n", "int64", "b"),
    ]
    dictionary = spark.createDataFrame(
        entries, ["column_no", "column_name", "data_type", "feature_group"]
    )
    df = spark.createDataFrame(
        [("1d", 3.0, "NA", 0), ("2.5", 3.5, "b", 0)], ["x", "n", "id", "extra"]
    )
    conformed = columns.conform_to_dictionary(df, dictionary)
    assert conformed.dtypes == [
        ("id", "string"),
        ("n", "bigint"),
        ("x", "double"),
        ("absent", "double"),
    ]
    assert conformed.schema["id"].metadata == {"feature_group": "key"}
    assert rows(conformed) == rows(columns.conform_to_dictionary(conformed, dictionary))
    assert rows(conformed) == [("NA", 3, None, None), ("b", None, 2.5, None)]


def test_histograms_with_fixed_bins_and_constant_or_missing_columns(spark):
    df = spark.createDataFrame([(x, 7.0) for x in (0.0, 1.0, 4.0, NAN)], ["x", "flat"])
    assert rows(profiling.compute_histograms(df, ["x", "absent"], bins=2)) == [
        ("x", 0, 2, 0, 2, 2),
        ("x", 1, 2, 2, 4, 1),
    ]
    assert rows(profiling.compute_histograms(df, ["flat"])) == [("flat", 0, 1, 7, 7, 4)]
    assert (
        rows(profiling.estimate_densities(df, ["flat"]))
        == rows(profiling.compute_histograms(df, ["absent"]))
        == []
    )


@pytest.mark.parametrize(
    ("negatives", "positives", "quotas"),
    [(9000, 1001, (1801, 200)), (1, 1, (1, 0)), (0, 6, (0, 2)), (0, 0, (0, 0))],
)
def test_holdout_selects_lowest_hashes_per_class(spark, negatives, positives, quotas):
    df = spark.range(negatives + positives).selectExpr(
        "concat('é', id) AS id", f"int(id >= {negatives}) AS {LABEL}"
    )
    expected = []
    for class_indices, quota in zip(
        [range(negatives), range(negatives, negatives + positives)], quotas
    ):
        hashed_ids = sorted(
            (hashlib.md5(f"42:é{number}".encode()).hexdigest(), f"é{number}")
            for number in class_indices
        )
        expected += [key for _, key in hashed_ids[:quota]]
    holdout_df = splitting.stratified_split(df.repartition(3)).where("in_holdout")
    assert sorted(row.id for row in holdout_df.collect()) == sorted(expected)


def test_stratified_split_accepts_custom_fraction_and_rejects_invalid_labels(spark):
    df = spark.range(10).selectExpr("string(id) AS id", f"int(id % 2) AS {LABEL}")
    assert (
        splitting.stratified_split(df, Fraction(1), seed=1).where("in_holdout").count()
        == 10
    )
    with pytest.raises(ValueError, match="other than 0 or 1"):
        splitting.stratified_split(df.replace(1, 2, LABEL))
