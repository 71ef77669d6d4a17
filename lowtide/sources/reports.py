"""Human-readable reports: nested JSON summaries and tab-separated training logs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lowtide.runtime.sizing import collect_bounded, create_small_dataframe
from lowtide.sources.csv import write_csv

MAX_REPORT_ROWS = 10_000


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows of a summary DataFrame as dictionaries for a report."""
    return [
        row.asDict()
        for row in collect_bounded(
            summary_df, MAX_REPORT_ROWS, "rows in a report section"
        )
    ]


def write_report(spark: SparkSession, report: Mapping[str, Any], path: str) -> None:
    """Write the report as a single JSON file in a new directory."""
    report_df = create_small_dataframe(
        spark, [(json.dumps(report, indent=2, ensure_ascii=False),)], "document string"
    )
    report_df.write.text(path)


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON report written by ``write_report``."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def write_training_logs(curve_df: DataFrame, output_dir: str) -> None:
    """Write a learning curve as a training log and a holdout log, both tab-separated."""
    sorted_df = curve_df.orderBy("iter")
    training_df = sorted_df.select("iter", col("learn_logloss").alias("Logloss"))
    holdout_df = sorted_df.select(
        "iter", col("valid_auc").alias("AUC"), col("valid_logloss").alias("Logloss")
    )
    write_csv(training_df, f"{output_dir}/training_log", separator="\t")
    write_csv(holdout_df, f"{output_dir}/holdout_log", separator="\t")
