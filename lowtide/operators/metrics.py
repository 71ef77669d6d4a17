"""Model evaluation metrics: exact and approximate AUC, log loss and threshold metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    stack,
    struct,
    try_divide,
    when,
)

from lowtide.functions.scores import (
    NARROW_CLIP,
    RISK_THRESHOLD,
    predicted_label,
    row_log_loss,
)
from lowtide.operators.ordering import add_running_total, range_partition_and_sort
from lowtide.operators.ranking import bucket_of, bucket_scores
from lowtide.runtime.sizing import create_small_dataframe, spread
from lowtide.schema import ID, LABEL, UNKNOWN_CATEGORY

# The cells of a confusion matrix as (true label, predicted label).
CONFUSION_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "false_neg": (1, 0),
    "true_neg": (0, 0),
}


def score_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), eps: float = NARROW_CLIP
) -> DataFrame:
    """Compute the exact ROC AUC and log loss of ``score`` against the label for each group.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting half. After one range sort, a row's position gives the number of preceding negatives. Each
    positive is exploded into two half-weight rows, sorted just before and just after the negatives with
    the same score, which handles ties without grouping by score. Groups and ties may span any number of tasks.

    Returns ``group_cols``, ``row_count``, ``positives``, ``negatives``, ``auc`` and ``logloss``.
    """
    tie_breakers = when(col(LABEL) == 1, array(lit(-1), lit(1))).otherwise(
        array(lit(0))
    )
    exploded_df = scored.select(
        *group_cols,
        "score",
        F.hash(ID).alias("spread"),
        explode(tie_breakers).alias("side"),
    )
    is_positive = col("side") != 0
    loss = row_log_loss(is_positive.cast("int"), col("score"), eps) * when(
        is_positive, 0.5
    ).otherwise(1.0)
    positive_halves = count_if(is_positive)
    positive_rank_sum = F.sum(
        when(is_positive, col("row_no")).otherwise(0)
    ) - positive_halves * F.min("row_no")
    min_rank_sum = shiftright(positive_halves * (positive_halves - 1), 1)
    range_stats_df = (
        range_partition_and_sort(exploded_df, [*group_cols, "score", "side", "spread"])
        .groupBy(*group_cols, "range_no")
        .agg(
            positive_halves.alias("positive_halves"),
            count_if(~is_positive).alias("negatives"),
            (positive_rank_sum - min_rank_sum).alias("pair_halves"),
            F.sum(loss).alias("loss"),
        )
    )
    return combine_range_metrics(range_stats_df, group_cols)


def combine_range_metrics(
    range_stats: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Combine partial aggregates over ascending score ranges into metrics per group.

    Each input row has a ``range_no``, twice its positive count as ``positive_halves``, its ``negatives``,
    twice its concordant pair count as ``pair_halves``, and its summed ``loss``.
    """
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*group_cols).orderBy("range_no")
    ) - col("negatives")
    # Use decimal because pair counts overflow 64 bits at a few billion rows.
    pair_halves = col("positive_halves").cast("decimal(18,0)") * negatives_below + col(
        "pair_halves"
    )
    positives = shiftright(F.sum("positive_halves"), 1)
    negatives = F.sum("negatives")
    return (
        range_stats.withColumn("pair_halves", pair_halves)
        .groupBy(*group_cols)
        .agg(
            (positives + negatives).alias("row_count"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(
                F.sum("pair_halves").cast("double"), 2.0 * positives * negatives
            ).alias("auc"),
            try_divide(F.sum("loss"), positives + negatives).alias("logloss"),
        )
    )


def _melt_predictions(
    predictions: DataFrame, models: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    score_structs = [
        struct(lit(model).alias("model_name"), col(model).alias("score"))
        for model in models
    ]
    return predictions.select(*id_cols, LABEL, inline(array(*score_structs)))


def _fill_missing_models(
    metrics: DataFrame, models: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    models_df = create_small_dataframe(
        metrics.sparkSession, zip(models), "model_name string"
    )
    return models_df.join(metrics, "model_name", "left").fillna(0, list(count_cols))


def compute_model_metrics(
    predictions: DataFrame, models: Sequence[str], eps: float = NARROW_CLIP
) -> DataFrame:
    """Compute ``score_metrics`` for each score column named in ``models``."""
    metrics_df = score_metrics(
        _melt_predictions(predictions, models, [ID]), ["model_name"], eps
    )
    return _fill_missing_models(
        metrics_df, models, ["row_count", "positives", "negatives"]
    )


def compute_metrics_by_level(
    predictions: DataFrame,
    models: Sequence[str],
    snapshots: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Compute ``score_metrics`` for each model and each level of the snapshots' categorical ``columns``."""
    joined_df = spread(predictions, ID).join(
        snapshots.select(ID, *columns).fillna(UNKNOWN_CATEGORY, list(columns)), ID
    )
    levels_df = joined_df.unpivot(
        [ID, LABEL, *models], list(columns), "column_name", "level_name"
    )
    scored_df = _melt_predictions(levels_df, models, [ID, "column_name", "level_name"])
    return score_metrics(scored_df, ["level_name", "model_name", "column_name"])


def estimate_auc(
    predictions: DataFrame, models: Sequence[str], error: float = 0.0015
) -> DataFrame:
    """Estimate each model's AUC to within ``error`` from label counts in quantile buckets of its score.

    Pairs within a bucket count as ties. Only the counts are shuffled, not the input rows.
    """
    bucketed_df = bucket_scores(
        predictions.select(LABEL, *models), models, math.ceil(1.5 / error)
    )
    melted_df = _melt_predictions(
        bucketed_df.select(LABEL, *(col(bucket_of(m)).alias(m) for m in models)), models
    )
    positives = count_if(col(LABEL) == 1)
    negatives = count_if(col(LABEL) == 0)
    range_stats_df = melted_df.groupBy(
        "model_name", col("score").alias("range_no")
    ).agg(
        (2 * positives).alias("positive_halves"),
        negatives.alias("negatives"),
        (positives.cast("decimal(18,0)") * negatives).alias("pair_halves"),
        lit(None).cast("double").alias("loss"),
    )
    estimates_df = _fill_missing_models(
        combine_range_metrics(range_stats_df, ["model_name"]),
        models,
        ["positives", "negatives"],
    )
    return estimates_df.select(
        "model_name", "positives", "negatives", col("auc").alias("auc_estimate")
    )


def build_calibration_report(
    predictions: DataFrame, models: Sequence[str], num_bands: int = 10
) -> DataFrame:
    """Report each model's predicted and observed stress rates and cumulative recall by risk ``band``.

    Band 1 holds the highest scores. Equal scores share a band, so bands may be uneven, and empty ones
    are omitted. ``captured`` is the fraction of all positive rows in this band and the preceding ones.
    """
    row_count = F.sum("rows")
    positives = F.sum("positives")
    grouped_scores = _melt_predictions(predictions, models).groupBy(
        "model_name", "score"
    )
    counts_df = grouped_scores.agg(
        count("*").alias("rows"), count_if(col(LABEL) == 1).alias("positives")
    )
    ranked_df = add_running_total(
        counts_df.withColumn("safety", -col("score")),
        "model_name",
        "safety",
        "rows",
        "higher",
    )
    band = expr(
        f"int({num_bands:d} * higher div {max(predictions.count(), 1)}) + 1"
    ).alias("band")
    report_df = ranked_df.groupBy("model_name", band).agg(
        row_count.alias("row_count"),
        positives.alias("positives"),
        F.min("score").alias("min_score"),
        (F.sum(col("score") * col("rows")) / row_count).alias("mean_score"),
        (positives / row_count).alias("stress_rate"),
    )
    model_window = Window.partitionBy("model_name")
    cumulative_positives = positives.over(model_window.orderBy("band"))
    return report_df.withColumn(
        "captured", try_divide(cumulative_positives, positives.over(model_window))
    )


def in_confusion_cell(cell: str, threshold: float = RISK_THRESHOLD) -> Column:
    """Return whether a row's label and ``score`` fall in the given confusion matrix cell."""
    actual, predicted = CONFUSION_CELLS[cell]
    return (col(LABEL) == actual) & (
        predicted_label(col("score"), threshold) == predicted
    )


def _count_confusion_cells(
    predictions: DataFrame, models: Sequence[str], threshold: float
) -> DataFrame:
    cell_counts = [
        count_if(in_confusion_cell(cell, threshold)).alias(cell)
        for cell in CONFUSION_CELLS
    ]
    return _fill_missing_models(
        _melt_predictions(predictions, models).groupBy("model_name").agg(*cell_counts),
        models,
        CONFUSION_CELLS,
    )


def compute_confusion_matrix(
    predictions: DataFrame, models: Sequence[str], threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Count each model's rows by true and predicted label, including empty cells."""
    cell_structs = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(cell).alias("row_count"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return _count_confusion_cells(predictions, models, threshold).select(
        "model_name", inline(array(*cell_structs))
    )


def build_classification_report(
    predictions: DataFrame, models: Sequence[str], threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages. 0/0 gives 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def compute_class_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
        f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
        return [safe_divide(tp, tp + fp), safe_divide(tp, tp + fn), f1]

    true_pos, false_pos, false_neg, true_neg = map(col, CONFUSION_CELLS)
    negatives = true_neg + false_pos
    positives = true_pos + false_neg
    row_count = negatives + positives
    neg_metrics = compute_class_metrics(true_neg, false_neg, false_pos)
    pos_metrics = compute_class_metrics(true_pos, false_pos, false_neg)
    report_rows = {
        "0": [*neg_metrics, negatives],
        "1": [*pos_metrics, positives],
        "accuracy": [*[safe_divide(true_pos + true_neg, row_count)] * 3, row_count],
        "macro_avg": [
            *((a + b) / 2 for a, b in zip(neg_metrics, pos_metrics)),
            row_count,
        ],
        "weighted_avg": [
            *(
                safe_divide(a * negatives + b * positives, row_count)
                for a, b in zip(neg_metrics, pos_metrics)
            ),
            row_count,
        ],
    }
    stack_args = [
        arg for entry, metrics in report_rows.items() for arg in (lit(entry), *metrics)
    ]
    report = stack(lit(len(report_rows)), *stack_args)
    return _count_confusion_cells(predictions, models, threshold).select(
        "model_name",
        report.alias("entry", "precision_score", "recall_score", "f1_score", "support"),
    )
