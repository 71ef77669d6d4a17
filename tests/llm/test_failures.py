"""Test that Python-based operators return the same results after task retries, on executors without this package."""

import pytest

from lowtide.llm import queries
from lowtide.runtime.sizing import create_small_dataframe
from tests.flaky_run import run_with_failures
from tests.llm.corpus import replace_random_words, generate_text, table
from tests.support import rows

QUERIES = [
    queries.quality_classifier,
    queries.language_scores,
    queries.html_extraction,
    queries.bpe_round_trip,
    queries.quality_rules,
    queries.substring_dedup,
]


def all_values(spark, data_dir: str) -> list:
    results = (query(spark, data_dir).drop("removed_spans") for query in QUERIES)
    return [value for df in results for row in rows(df) for value in row]


def test_task_retries_do_not_change_results(spark, tmp_path):
    texts = [
        replace_random_words(generate_text(i % 10, 160, 80), i, 1) for i in range(20)
    ]
    pages = [
        (i, f"http://a.example/{i}", f"<div>Menu</div><p>{text}")
        for i, text in enumerate(texts)
    ]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels = create_small_dataframe(
        spark, [(i, i % 2) for i in range(20)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    values, n_failures = run_with_failures(all_values, str(tmp_path), tmp_path)
    assert n_failures >= 15
    assert values == pytest.approx(all_values(spark, str(tmp_path)))
