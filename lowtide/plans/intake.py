"""Snapshot ingestion jobs: load deliveries, merge corrections, and validate and profile the result.

The load and merge jobs write new table versions (see ``sources.versioned``). The other jobs fully
overwrite their outputs (see ``sources.runs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from lowtide.operators import deliveries
from lowtide.operators.cleaning import fill_numeric
from lowtide.operators.columns import dictionary_schema, melt_finite, union_tables
from lowtide.operators.deliveries import LINE_KEY, VERSION_ORDER
from lowtide.operators.drift import feature_drift
from lowtide.operators.features import build_features
from lowtide.operators.joins import join_lookup, upsert_rows
from lowtide.operators.profiling import preview, profile_table
from lowtide.operators.statistics import exact_medians
from lowtide.operators.validation import find_violations
from lowtide.runtime.session import run_concurrently
from lowtide.runtime.sizing import spread
from lowtide.runtime.workspace import checkpointed
from lowtide.schema import ID, numeric_columns
from lowtide.sources.reports import write_report
from lowtide.sources.runs import new_run
from lowtide.sources.tables import write_table
from lowtide.sources.versioned import VersionedTable


def get_quarantine_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of rejected lines, with their raw text and rejection reason."""
    return VersionedTable(spark, f"{output}/quarantine", LINE_KEY)


def ingest_deliveries(
    lines: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Upsert complete deliveries into the typed ``records`` table and their rejected lines into ``quarantine``.

    Both are keyed by delivery and line, so reloading a delivery is idempotent. Returns all records.
    """
    spark = lines.sparkSession
    schema = dictionary_schema(dictionary)
    records_table = VersionedTable(spark, f"{output}/records", LINE_KEY)
    with deliveries.classify_once(lines.distinct(), schema) as classified_lines:
        run_concurrently(
            spark,
            lambda: records_table.upsert(
                deliveries.typed_records(classified_lines, schema).drop("delivered_at")
            ),
            lambda: get_quarantine_table(spark, output).upsert(
                deliveries.rejected_lines(classified_lines)
            ),
        )
    return records_table.read()


def merge_deliveries(
    train: DataFrame, lines: DataFrame, dictionary: DataFrame, output: str
) -> DataFrame:
    """Write a new version of ``training``: ``train`` upserted with the latest labelled record per id.

    ``corrections`` stores the latest record per id across all merges, so deliveries can arrive in any
    order or batching and can be replayed. ``train`` itself is not modified. Records without a valid
    label go to ``quarantine``. Returns the merged table with each row's ``merge_action``.
    """
    spark = lines.sparkSession
    schema = dictionary_schema(dictionary)
    corrections_table = VersionedTable(spark, f"{output}/corrections", [ID])
    training_table = VersionedTable(spark, f"{output}/training", [ID])
    with deliveries.classify_once(lines, schema) as parsed_lines:
        classified_lines = deliveries.require_label(parsed_lines, schema)
        latest_records = deliveries.typed_records(
            deliveries.newest_versions(classified_lines), schema
        )
        run_concurrently(
            spark,
            lambda: corrections_table.upsert_newer(latest_records, VERSION_ORDER),
            lambda: get_quarantine_table(spark, output).upsert(
                deliveries.rejected_lines(classified_lines)
            ),
        )
    corrections = corrections_table.read().drop(*VERSION_ORDER)
    training_table.replace(upsert_rows(spread(train, ID), corrections, [ID]))

    action = when(col("existed"), "updated").otherwise("inserted").alias("merge_action")
    actions = corrections.join(
        train.select(ID, lit(True).alias("existed")), ID, "left"
    ).select(ID, action)
    merged = join_lookup(
        training_table.read(), checkpointed(actions), [ID], spread_by=ID
    )
    return merged.withColumn("merge_action", coalesce("merge_action", lit("kept")))


def validate_snapshots(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Run the data quality checks on both tables and write the failures to ``violations``."""
    violations = union_tables(train=find_violations(train), test=find_violations(test))
    with new_run(train.sparkSession, output) as run_dir:
        return write_table(violations, f"{run_dir}/violations")


def profile_snapshots(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Write a column ``profile`` of both tables and a ``preview`` of their first rows, and return the profile."""
    profiles = union_tables(train=profile_table(train), test=profile_table(test))
    with new_run(train.sparkSession, output) as run_dir:
        saved_profiles, _ = run_concurrently(
            train.sparkSession,
            lambda: write_table(profiles, f"{run_dir}/profile"),
            lambda: write_table(
                union_tables(train=preview(train), test=preview(test)),
                f"{run_dir}/preview",
            ),
        )
    return saved_profiles


def report_drift(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Write the ``drift`` of every feature between the training and scoring snapshots."""
    with new_run(train.sparkSession, output) as run_dir:
        return write_table(feature_drift(train, test), f"{run_dir}/drift")


def impute_snapshots(train: DataFrame, test: DataFrame, output: str) -> DataFrame:
    """Return both tables with their numeric columns imputed using the training medians.

    Also writes a ``report`` of the values still missing. These can only occur in columns with no finite
    training value, so only those columns are counted.
    """
    columns = numeric_columns(train)
    medians = exact_medians(train, columns)
    unimputed_columns = [column for column in columns if column not in medians]

    def count_missing(df: DataFrame) -> int:
        return (
            df.count() * len(unimputed_columns)
            - melt_finite(df, unimputed_columns).count()
            if unimputed_columns
            else 0
        )

    report = {
        "still_missing": {"train": count_missing(train), "test": count_missing(test)},
        "medians": medians,
    }
    with new_run(train.sparkSession, output) as run_dir:
        write_report(train.sparkSession, report, f"{run_dir}/report")
    return fill_numeric(
        union_tables(train=train, test=test),
        {column: medians.get(column) for column in columns},
    )


def store_features(snapshots: DataFrame, output: str) -> DataFrame:
    """Write the ``features`` table, with one column per raw or derived feature."""
    with new_run(snapshots.sparkSession, output) as run_dir:
        return write_table(build_features(spread(snapshots, ID)), f"{run_dir}/features")
