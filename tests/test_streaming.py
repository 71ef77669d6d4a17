"""Test that streaming results are independent of arrival order, batch boundaries, restarts and batch replays."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lowtide.models.scorecard import Scorecard
from lowtide.queries import ledger_sql, streams_sql
from lowtide.queries.common import compact_features, load
from lowtide.queries.features import compact_derived
from lowtide.queries.streams import SCHEMAS
from lowtide.schema import ID, LEDGER_SCHEMA, snapshot_schema
from lowtide.sources.versioned import VersionedTable
from lowtide.streaming import runner, scores, snapshots, wallets
from tests.support import assert_same_table, rows, run_sql, unreadable

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    """Return a function that runs a job on shuffled input batches, restarting it for each to simulate a crash."""

    def run_in_batches(job, *table_names):
        for name in table_names:
            (tmp_path / name).mkdir()
        for batch_id in range(NUM_BATCHES):
            for name in table_names:
                table = pq.read_table(f"{odd_dir}/{name}.parquet")
                row_indices = np.array_split(
                    np.random.default_rng(2).permutation(len(table)), NUM_BATCHES
                )[batch_id]
                pq.write_table(
                    table.take(row_indices), tmp_path / name / f"{batch_id}.parquet"
                )
            if batch_id == NUM_BATCHES - 1:
                delete_last_commits(tmp_path / "out")
            streams = [
                runner.read_stream(
                    spark, str(tmp_path / name), SCHEMAS[name], files_per_batch=1
                )
                for name in table_names
            ]
            result_df = job(*streams, str(tmp_path / "out")).finish()
        return result_df

    return run_in_batches


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("checkpoint/**/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_channel_rollup(spark, feed, odd_dir):
    assert_same_table(
        feed(wallets.channel_rollup, "wallet_txns"),
        run_sql(streams_sql.STREAM_CHANNEL_ROLLUP, odd_dir),
    )
    assert all(spark.conf.get(name, None) is None for name in runner.STATE_SETTINGS)


def test_daily_cashflow_and_late_data_output(spark, feed, odd_dir, tmp_path):
    assert_same_table(
        feed(wallets.daily_cashflow, "wallet_txns"),
        run_sql(streams_sql.STREAM_DAILY_CASHFLOW, odd_dir),
    )
    late_txns = run_sql(
        f"SELECT txn_id FROM {ledger_sql.VALID_TRANSACTIONS} WHERE posted_at > ts + INTERVAL 72 HOUR",
        odd_dir,
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out" / "too_late")).select("txn_id"),
        late_txns,
    )


def test_wallet_balance(spark, feed, odd_dir):
    profiles_df = load(spark, odd_dir, "wallet_profiles")
    result_df = feed(
        lambda stream, output_dir: wallets.wallet_balance(
            stream, profiles_df, output_dir
        ),
        "wallet_txns",
    )
    assert_same_table(result_df, run_sql(streams_sql.STREAM_WALLET_BALANCE, odd_dir))


def test_activity_rate(spark, feed, odd_dir, tmp_path):
    result_df = feed(wallets.activity_rate, "wallet_txns")
    assert_same_table(result_df, run_sql(streams_sql.STREAM_ACTIVITY_RATE, odd_dir))
    oldest_date_partition, _ = min(
        VersionedTable(spark, str(tmp_path / "out" / "active_days")).partitions()
    )
    assert (
        result_df.first().window_end - date(1970, 1, 1)
    ).days - 32 * oldest_date_partition < 90 + 32


def test_inactive_customers_expire_from_sliding_window(spark, tmp_path):
    def process_batch(*transactions):
        data = [
            (
                0,
                customer_id,
                datetime(2025, 1, event_day),
                datetime(2025, 1, posted_day),
                "deposit",
                1,
                Decimal(1),
                None,
            )
            for customer_id, event_day, posted_day in transactions
        ]
        spark.createDataFrame(data, LEDGER_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        stream = runner.read_stream(spark, str(tmp_path / "in"), LEDGER_SCHEMA)
        return [
            row[:3]
            for row in rows(
                wallets.activity_rate(stream, str(tmp_path / "out"), days=3).finish()
            )
        ]

    jan_3, jan_4 = date(2025, 1, 3), date(2025, 1, 4)
    assert process_batch() == []
    assert process_batch((1, 1, 1), (2, 3, 3), (3, 4, 3)) == [
        (1, jan_3, 1),
        (2, jan_3, 1),
    ]
    assert process_batch((2, 2, 2)) == [(1, jan_3, 1), (2, jan_3, 2)]
    assert process_batch((None, 1, 4)) == [(2, jan_4, 2), (3, jan_4, 1)]


def test_snapshot_features(feed, odd_dir):
    schema = snapshot_schema(labelled=False)
    result_df = feed(snapshots.snapshot_features, "test_snapshots").select(
        ID, *compact_features(schema), *compact_derived(schema.names)
    )
    assert_same_table(result_df, run_sql(streams_sql.STREAM_SNAPSHOT_FEATURES, odd_dir))


def test_alerts_and_scores(spark, feed, odd_dir, tmp_path):
    model = Scorecard.from_table(load(spark, odd_dir, "scorecard"))
    alerts_df = feed(
        lambda stream, output_dir: snapshots.score_snapshots(stream, model, output_dir),
        "test_snapshots",
    )
    assert_same_table(alerts_df, run_sql(streams_sql.STREAM_SCORE_SNAPSHOTS, odd_dir))
    scores_df = VersionedTable(spark, str(tmp_path / "out" / "scores")).read()
    assert rows(scores_df.select(ID)) == rows(
        load(spark, odd_dir, "test_snapshots").select(ID)
    )


def test_current_scores(feed, odd_dir):
    assert_same_table(
        feed(scores.current_scores, "model_scores"),
        run_sql(streams_sql.STREAM_CURRENT_SCORES, odd_dir),
    )


def test_outcome_metrics(feed, odd_dir):
    result_df = feed(scores.outcome_metrics, "model_scores", "test_outcomes")
    assert_same_table(result_df, run_sql(streams_sql.STREAM_OUTCOME_METRICS, odd_dir))


def test_single_row_batch_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    def process_batch(score_rows, outcome_rows):
        streams = []
        for name, data in (
            ("model_scores", score_rows),
            ("test_outcomes", outcome_rows),
        ):
            spark.createDataFrame(data, SCHEMAS[name]).write.mode("append").parquet(
                str(tmp_path / name)
            )
            streams.append(
                runner.read_stream(spark, str(tmp_path / name), SCHEMAS[name])
            )
        return scores.outcome_metrics(*streams, str(tmp_path / "out")).finish().first()

    ids = [str(i) for i in range(100)]
    initial_ts = datetime(2025, 1, 1)
    update_ts = datetime(2025, 1, 2)
    process_batch(
        [(key, "p1", 0.9, initial_ts) for key in ids],
        [(key, 1, initial_ts) for key in ids],
    )
    state = VersionedTable(spark, str(tmp_path / "out" / "known"))
    bucket_files = state.read(
        partitions=state.partitions_of(state.read().filter("id = '7'"))
    ).inputFiles()
    with unreadable(
        Path(file.removeprefix("file:"))
        for file in state.read().inputFiles()
        if file not in bucket_files
    ):
        totals = process_batch([("7", "p1", 0.1, update_ts)], [])

    assert (totals.matched, totals.true_pos, totals.false_neg) == (100, 99, 1)
    assert len(list(tmp_path.glob("out/known/0000000001-*/*=*"))) == 1


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    def append_score(score: float, day: int) -> None:
        score_df = spark.createDataFrame(
            [("a", "p1", score, datetime(2025, 1, day))], SCHEMAS["model_scores"]
        )
        score_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    append_score(0.1, day=1)
    stream = runner.read_stream(spark, str(tmp_path / "in"), SCHEMAS["model_scores"])
    job = scores.current_scores(stream, str(tmp_path / "out"), interval="1 second")
    try:
        for score, day, expected_score in [(0.3, 3, 0.3), (0.2, 2, 0.3)]:
            append_score(score, day)
            job.queries[0].processAllAvailable()
            assert job.result().first().score == expected_score
    finally:
        job.stop()
    assert job.finish().count() == 1
