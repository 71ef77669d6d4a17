"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from lowtide.llm import near_dedup, queries
from lowtide.llm.components import connected_components
from lowtide.llm.groups import with_group_aggregates
from lowtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from lowtide.llm.scratch import CorpusScratch
from lowtide.runtime.sizing import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    replace_random_words,
    generate_text,
    load_sample_rows,
    shingles,
    find_similarity_components,
    find_connected_components,
    table,
)
from tests.support import rows


def reference_near_dedup(documents) -> dict:
    components = find_similarity_components({row[0]: row[1] for row in documents})
    return {
        row[0]: (
            len(shingles(row[1])),
            components[row[0]],
            components[row[0]] == row[0],
        )
        for row in documents
    }


def test_sample_matches_brute_force(spark, sample_dir):
    actual = collect_by_id(
        queries.near_dedup(spark, sample_dir), "n_shingles", "component_id", "kept"
    )
    assert actual == reference_near_dedup(load_sample_rows(sample_dir))


def test_edge_cases_and_similarity_threshold_boundary(spark):
    at_words = generate_text("at", 104).split()
    below_words = generate_text("below", 104).split()
    pairs = [
        (100, " ".join(at_words)),
        (101, " ".join(at_words[:79])),
        (102, " ".join(below_words)),
        (103, " ".join(below_words[:78])),
    ]
    actual = collect_by_id(
        find_near_duplicates(table(spark, EDGE_CASE_ROWS + pairs)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert actual == reference_near_dedup(EDGE_CASE_ROWS + pairs)
    assert (actual[101], actual[103]) == ((75, 100, False), (74, 103, True))


@pytest.mark.parametrize("block_texts", [2, 16])
def test_candidate_groups_exceeding_block_size_match_brute_force(
    spark, many_tasks, block_texts
):
    base = generate_text("base", 150)
    passage = generate_text("passage", 70)
    texts = [replace_random_words(base, i, i % 7) for i in range(50)] + [base] * 300
    for i in range(15):
        overlapping_text = f"{passage} {generate_text(i, 25)}"
        texts += [overlapping_text, replace_random_words(overlapping_text, i, 2)]
    random.Random(0).shuffle(texts)
    documents = list(enumerate(texts))
    actual = find_near_duplicates(table(spark, documents), block_texts=block_texts)
    assert collect_by_id(
        actual, "n_shingles", "component_id", "kept"
    ) == reference_near_dedup(documents)


def test_large_group_of_edited_copies_avoids_all_pairs_comparison(spark, monkeypatch):
    def add_typos(seed: int, n_edits: int) -> str:
        typo_positions = random.Random(seed).sample(range(55), 3)[:n_edits]
        return " ".join(
            f"typo{seed}" if position in typo_positions else word
            for position, word in enumerate(words)
        )

    # The typos are synthetic. Most copies with two or three typos have no near duplicate.
    words = generate_text("original", 55).split()
    texts = [add_typos(i, 1 + i % 3) for i in range(900)] + [" ".join(words)]
    texts += [add_typos(i, 2) for i in range(2, 60, 3)]
    texts += [add_typos(i, 3).rsplit(" ", 9)[0] for i in range(62, 120, 3)]
    input_counts = []
    compare = near_dedup._links_within_cells
    monkeypatch.setattr(
        near_dedup,
        "_links_within_cells",
        lambda cells, *args: input_counts.append(cells.count())
        or compare(cells, *args),
    )
    documents = list(enumerate(texts))
    actual = find_near_duplicates(table(spark, documents), block_texts=16)
    assert collect_by_id(
        actual, "n_shingles", "component_id", "kept"
    ) == reference_near_dedup(documents)
    assert input_counts[-1] < 10 * len(documents)


def test_null_ids_and_duplicate_rows(spark):
    text = generate_text(1, 100)
    docs = table(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, replace_random_words(text, 0, 1)),
            (3, None),
            (4, None),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id")) == [(1,), (3,), (4,), (None,)]


def test_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 700)),
        (50, 50),
        (61, 60),
        (60, 61),
    ]
    edges_df = create_small_dataframe(spark, edges, "a long, b long")
    with CorpusScratch(edges_df) as scratch:
        actual = collect_by_id(connected_components(edges_df, scratch), "component")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_group_aggregates_spread_skewed_key_across_partitions(spark, many_tasks):
    skewed = spark.range(0, 30_000, numPartitions=10).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 3) AS key"
    )
    totals = with_group_aggregates(skewed, "key", n=count("*"))
    assert rows(totals.groupBy("n").count()) == [(2, 20_000), (10_000, 10_000)]
    assert (
        totals.groupBy(spark_partition_id())
        .agg(count("n").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
        < 4_000
    )
