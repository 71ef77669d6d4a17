"""Test that every job can be invoked from the CLI."""

import inspect

import pytest

from lowtide import cli
from lowtide.queries import ledger_sql, streams_sql
from lowtide.sources.versioned import VersionedTable
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_required_parameter_has_an_option(name, capsys):
    job, _ = cli.JOBS[name]
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    required = [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty and p.name != "spark"
    ]
    assert all("--" + parameter.replace("_", "-") in usage for parameter in required)


def test_monthly_scoring_run(spark, odd_dir, tmp_path):
    tables = {
        "ledger": "wallet_txns",
        "profiles": "wallet_profiles",
        "scorecard": "scorecard",
    }
    options = [
        f"--{option}={odd_dir}/{table}.parquet" for option, table in tables.items()
    ]
    cli.main(
        ["score-wallets", *options, "--as-of=2025-09-01", f"--output={tmp_path}"], spark
    )
    output_df = spark.read.parquet(f"{tmp_path}/as_of=2025-09-01/run-000001/scores")
    assert_same_table(output_df, run_sql(ledger_sql.SCORE_WALLETS, odd_dir))


def test_streaming_job_runs_to_completion(spark, odd_dir, tmp_path):
    cli.main(
        [
            "stream-scores",
            f"--log={odd_dir}/model_scores.parquet",
            f"--output={tmp_path}",
        ],
        spark,
    )
    output_df = VersionedTable(spark, f"{tmp_path}/current_scores").read()
    assert_same_table(output_df, run_sql(streams_sql.STREAM_CURRENT_SCORES, odd_dir))
