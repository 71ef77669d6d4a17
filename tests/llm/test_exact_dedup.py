"""Test exact deduplication against a Python reference implementation."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import lit

from lowtide.llm import exact_dedup, queries, queries_sql
from lowtide.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, table, split_words
from tests.support import assert_same_table, rows, run_sql


def reference_exact_dedup(documents) -> dict:
    groups = defaultdict(list)
    for doc_id, text, *_ in documents:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return {
        doc_id: (
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    }


def test_sample_matches_sql(spark, sample_dir):
    assert_same_table(
        queries.exact_dedup(spark, sample_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, sample_dir),
    )


def test_edge_cases_and_skewed_duplicate_group(spark, many_tasks):
    duplicates = [
        (100 + i, "the  same" if i in (700, 900) else "the same") for i in range(1_000)
    ]
    documents = (
        EDGE_CASE_ROWS + duplicates + [(50, "the\xa0same"), (51, "🙂 b"), (52, "🙂b\n")]
    )
    actual = find_exact_duplicates(table(spark, documents), salts=2)
    assert collect_by_id(
        actual, "keep_id", "group_size", "kept", "text_sha256"
    ) == reference_exact_dedup(documents)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda content: lit(b"same"))
    actual = collect_by_id(
        find_exact_duplicates(table(spark, EDGE_CASE_ROWS)),
        "keep_id",
        "group_size",
        "kept",
    )
    assert actual == {
        doc_id: expected[:3]
        for doc_id, expected in reference_exact_dedup(EDGE_CASE_ROWS).items()
    }


def test_null_ids_and_duplicate_rows(spark):
    docs = table(
        spark, [(None, "a"), (9, "a"), (1, "b"), (1, "b"), (1, "c"), (None, "d")]
    )
    actual = find_exact_duplicates(docs).drop("text_sha256")
    assert rows(actual) == [
        (1, 1, 1, True),
        (1, 1, 2, False),
        (1, 1, 2, True),
        (9, 9, 2, True),
        (None, 9, 2, False),
        (None, None, 1, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id", "text")) == [
        (1, "b"),
        (1, "c"),
        (9, "a"),
        (None, "d"),
    ]


def test_empty_table(spark):
    assert drop_exact_duplicates(table(spark, [])).count() == 0
