"""Command-line interface: ``python -m lowtide JOB --input ... --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lowtide.models.scorecard import Scorecard
from lowtide.plans import intake, publishing, recipes, training, wallets
from lowtide.runtime.session import build_session
from lowtide.runtime.workspace import ScratchDirectory
from lowtide.schema import (
    DELIVERY_LINES_SCHEMA,
    LABEL,
    LEDGER_SCHEMA,
    OUTCOME_SCHEMA,
    SCORE_LOG_SCHEMA,
    snapshot_schema,
)
from lowtide.sources.inputs import read_dictionary, read_score_table, read_snapshots
from lowtide.streaming import scores as score_streams
from lowtide.streaming import snapshots as snapshot_streams
from lowtide.streaming import wallets as wallet_streams
from lowtide.streaming.job import StreamingJob
from lowtide.streaming.runner import read_stream


class JobOption(NamedTuple):
    """A job's CLI option: its help text and a loader that converts the raw argument to the parameter value."""

    help: str
    load: Callable[[SparkSession, str, argparse.Namespace], Any] = (
        lambda spark, text, args: text
    )


def _table_option(description: str) -> JobOption:
    return JobOption(
        f"{description} (Parquet)", lambda spark, path, args: spark.read.parquet(path)
    )


def _snapshots_option(description: str) -> JobOption:
    help_text = f"{description} (Parquet or CSV)"
    return JobOption(
        help_text,
        lambda spark, path, args: read_snapshots(spark, path, args.label, args.scratch),
    )


def _scores_option(description: str) -> JobOption:
    return JobOption(
        f"{description} (Parquet or CSV)",
        lambda spark, path, args: read_score_table(spark, path),
    )


def _stream_option(description: str, schema: StructType | str) -> JobOption:
    help_text = f"folder in which {description} arrive as Parquet files"
    return JobOption(
        help_text,
        lambda spark, path, args: read_stream(
            spark, path, schema, args.files_per_batch
        ),
    )


def _date_option(help_text: str) -> JobOption:
    return JobOption(help_text, lambda spark, text, args: date.fromisoformat(text))


def _load_dictionary(
    spark: SparkSession, path: str, args: argparse.Namespace
) -> DataFrame:
    return read_dictionary(spark, path, args.label)


def _parse_dates(
    spark: SparkSession, text: str, args: argparse.Namespace
) -> list[date]:
    return [date.fromisoformat(date_str) for date_str in text.split(",")]


# Options for all jobs, keyed by parameter name.
OPTIONS = {
    "train": _snapshots_option("labelled snapshots"),
    "test": _snapshots_option("snapshots to score"),
    "snapshots": _snapshots_option("customer snapshots"),
    "labelled": _snapshots_option("labelled snapshots"),
    "template": _scores_option("the ids for which scores are wanted"),
    "scores": _scores_option("published scores"),
    "outcomes": _scores_option("true labels, in the column of the rank score"),
    "holdout": _table_option(
        "labelled predictions p1, p2, ... of rows that the models have not seen"
    ),
    "predictions": _table_option("predictions p1, p2, ... per id"),
    "ledger": _table_option("the transaction ledger"),
    "increment": _table_option("newly posted transactions"),
    "profiles": _table_option("customer profiles"),
    "lines": _table_option("the lines of CSV deliveries"),
    "dictionary": JobOption("the column dictionary (Parquet or CSV)", _load_dictionary),
    "scorecard": JobOption(
        "a stored scorecard",
        lambda spark, path, args: Scorecard.from_table(spark.read.parquet(path)),
    ),
    "model": JobOption(
        "the output folder of a job that stored boosted models, or one run's model folder"
    ),
    "as_of": _date_option("the as-of date, such as 2025-09-01"),
    "cutoff": _date_option("count only what was posted before this date"),
    "dates": JobOption("as-of dates, separated by commas", _parse_dates),
    "interval": JobOption(
        "keep running, with a batch every so often, such as '1 minute'"
    ),
    "keep_versions": JobOption(
        "remove this run's table versions but the last few",
        lambda spark, text, args: int(text),
    ),
    "output": JobOption("the folder to write into"),
}

# Recipes load their own inputs from paths; streaming jobs read their inputs as streams.
RECIPE_OPTIONS = {
    **OPTIONS,
    **{name: JobOption(OPTIONS[name].help) for name in ("train", "test", "template")},
}
STREAM_OPTIONS = {
    **OPTIONS,
    "transactions": _stream_option("transactions", LEDGER_SCHEMA),
    "snapshots": _stream_option("snapshots", snapshot_schema(labelled=False)),
    "lines": _stream_option("delivered lines", DELIVERY_LINES_SCHEMA),
    "log": _stream_option("model scores", SCORE_LOG_SCHEMA),
    "outcomes": _stream_option("true outcomes", OUTCOME_SCHEMA),
}

JOBS = {
    "full": (recipes.run_full, RECIPE_OPTIONS),
    "ensemble": (recipes.run_ensemble, RECIPE_OPTIONS),
    "fast": (recipes.run_fast, RECIPE_OPTIONS),
    "baseline": (recipes.run_baseline, RECIPE_OPTIONS),
    "predict": (training.predict_with_stored, OPTIONS),
    "train": (training.train_and_store, OPTIONS),
    "score-deliveries": (training.score_deliveries, OPTIONS),
    "tune-baseline": (training.tune_baseline, OPTIONS),
    "refit": (training.refit_full, OPTIONS),
    "explain": (training.explain_scorecard, OPTIONS),
    "learning-curve": (training.record_learning_curve, OPTIONS),
    "publish-full": (publishing.publish_full_scores, OPTIONS),
    "publish-ensemble": (publishing.publish_ensemble_scores, OPTIONS),
    "publish-fast": (publishing.publish_fast_scores, OPTIONS),
    "publish-default": (publishing.publish_default_scores, OPTIONS),
    "metrics-report": (publishing.metrics_report, OPTIONS),
    "calibration": (publishing.report_calibration, OPTIONS),
    "evaluate": (publishing.evaluate_published, OPTIONS),
    "ingest-ledger": (wallets.ingest_ledger, OPTIONS),
    "merge-transactions": (wallets.merge_transactions, OPTIONS),
    "backfill": (wallets.backfill_rollups, OPTIONS),
    "snapshot": (wallets.store_snapshot, OPTIONS),
    "score-wallets": (wallets.score_wallets, OPTIONS),
    "train-and-score-wallets": (wallets.train_and_score_wallets, OPTIONS),
    "ingest-deliveries": (intake.ingest_deliveries, OPTIONS),
    "merge-deliveries": (intake.merge_deliveries, OPTIONS),
    "validate": (intake.validate_snapshots, OPTIONS),
    "profile": (intake.profile_snapshots, OPTIONS),
    "drift": (intake.report_drift, OPTIONS),
    "features": (intake.store_features, OPTIONS),
    "stream-rollup": (wallet_streams.channel_rollup, STREAM_OPTIONS),
    "stream-cashflow": (wallet_streams.daily_cashflow, STREAM_OPTIONS),
    "stream-balances": (wallet_streams.wallet_balance, STREAM_OPTIONS),
    "stream-activity": (wallet_streams.activity_rate, STREAM_OPTIONS),
    "stream-deliveries": (snapshot_streams.snapshot_deliveries, STREAM_OPTIONS),
    "stream-features": (snapshot_streams.snapshot_features, STREAM_OPTIONS),
    "stream-alerts": (snapshot_streams.score_snapshots, STREAM_OPTIONS),
    "stream-scores": (score_streams.current_scores, STREAM_OPTIONS),
    "stream-metrics": (score_streams.outcome_metrics, STREAM_OPTIONS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="lowtide", description="Customer risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in options:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, help=options[parameter.name].help
                )
        subparser.add_argument(
            "--label", default=LABEL, help="name of the label column in labelled inputs"
        )
        if options is STREAM_OPTIONS:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files of a source in one batch",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lowtide").setLevel(logging.INFO)
    spark = spark or build_session()
    job, options = JOBS[args.job]
    raw_options = {
        name: text
        for name, text in vars(args).items()
        if name in options and text is not None
    }
    with ScratchDirectory(spark) as args.scratch:
        job_kwargs = {"spark": spark, "label": args.label}
        job_kwargs |= {
            name: options[name].load(spark, text, args)
            for name, text in raw_options.items()
        }
        result = job(
            **{
                name: value
                for name, value in job_kwargs.items()
                if name in inspect.signature(job).parameters
            }
        )
        if isinstance(result, StreamingJob):
            result.finish()
