"""Test source mixing against budget redistribution and sort-based sampling in Python."""

from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col

from lowtide.llm import mixing, queries
from lowtide.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from lowtide.runtime.sizing import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    load_sample_rows,
    table,
    split_words,
)
from tests.support import rows


def reference_mix_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if rate * weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def check_mix(plan, documents) -> None:
    actual = collect_by_id(plan, "size", "source_size", "target", "taken")
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in documents:
        source_sizes[source] += len(split_words(text))
        sampled_sizes[source] += actual[doc_id][3]
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_mix_targets(source_sizes)
    for doc_id, text, source in documents:
        size = len(split_words(text))
        assert actual[doc_id][:3] == (
            size,
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[doc_id][3] in (0, size, 2 * size)
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= (max_doc_sizes[source] + 1) / 2
        )


def test_sample_meets_source_targets(spark, sample_dir):
    check_mix(queries.source_mix(spark, sample_dir), load_sample_rows(sample_dir))


def test_edge_case_rows_and_sources(spark):
    documents = EDGE_CASE_ROWS + [
        (100, None, "wordless"),
        (101, "a b", ""),
        (102, "c", "Z"),
        (103, "d e f", "é"),
    ]
    docs = table(spark, documents)
    check_mix(plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), 1.5, 2), documents)


def test_threshold_samples_are_nested_prefixes_of_hash_order(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 9 + 1)) AS text", "'hot' AS source"
    )
    sorted_ids = [
        row[0]
        for row in docs.select("doc_id", mixing._hash_position(0))
        .orderBy("position")
        .collect()
    ]
    prefix_sums = [0, *accumulate(doc_id % 9 + 1 for doc_id in sorted_ids)]
    for share in (0.3, 0.7):
        count = min(
            range(len(prefix_sums)),
            key=lambda n: (abs(prefix_sums[n] - round(share * prefix_sums[-1])), -n),
        )
        plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), share)
        assert set(collect_by_id(plan.filter(col("copies") > 0), "copies")) == set(
            sorted_ids[:count]
        )


def test_mix_upsamples_rows_and_excludes_sources_with_zero_or_missing_weight(spark):
    docs = table(
        spark,
        [
            (None, "a", "web"),
            (1, "b", "web"),
            (1, "b", "web"),
            (2, "c", "spam"),
            (3, "d", "other"),
        ],
    )
    weights = create_small_dataframe(
        spark, [("web", 1.0), ("spam", 0.0)], "source string, weight double"
    )
    mixed = mix_sources(docs, weights, budget_share=10, max_copies=2)
    assert mixed.columns == docs.columns
    assert rows(mixed.select("doc_id")) == [(1,)] * 4 + [(None,)] * 2


def test_empty_table(spark):
    docs = table(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
