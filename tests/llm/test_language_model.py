"""Test the language model using brute-force path enumeration, reference SQL and held-out likelihood."""

import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from lowtide.llm import queries, queries_sql
from lowtide.llm.hmm import HiddenMarkovModel
from lowtide.llm.language_model import LanguageModelConfig, score_language
from lowtide.llm.words import counts_to_bounds
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, table
from tests.support import assert_same_table, rows, run_sql


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 1]]
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for sequence in sequences:
        path_probabilities = {
            path: model.start[path[0]]
            * math.prod(model.transition[transition] for transition in pairwise(path))
            * math.prod(model.emission[emission] for emission in zip(sequence, path))
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            for index in [
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (7, path[0]),
            ]:
                counts[index] += probability / likelihoods[-1]
    batch = np.concatenate(sequences), counts_to_bounds(
        [len(sequence) for sequence in sequences]
    )
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*batch) == pytest.approx(counts)


def test_sample_matches_sql_and_beats_baseline_on_held_out_texts(spark, sample_dir):
    scores = queries.language_scores(spark, sample_dir)
    assert_same_table(
        scores.drop("score"), run_sql(queries_sql.UNIGRAM_SCORES, sample_dir)
    )
    gain = (
        scores.filter("held_out")
        .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
        .first()[0]
    )
    assert gain > 0.15


def test_edge_case_scores_are_independent_of_head_vocabulary_size(spark, tmp_path):
    docs = table(spark, EDGE_CASE_ROWS)
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    small_head_scores, large_head_scores = (
        score_language(
            docs,
            held_out,
            LanguageModelConfig(iterations=1, own_symbols=5, head_words=head_words),
        )
        for head_words in (5, 100_000)
    )
    assert_same_table(
        small_head_scores.drop("score"), run_sql(queries_sql.UNIGRAM_SCORES, tmp_path)
    )
    assert collect_by_id(small_head_scores, "score") == pytest.approx(
        collect_by_id(large_head_scores, "score")
    )
    assert all(
        -math.inf < score < 0
        for score in collect_by_id(small_head_scores, "score").values()
    )


def test_single_state_single_class_model_matches_baseline(spark):
    docs = table(spark, [(None, "a b"), (1, "a c a"), (1, "a c a"), (2, "a unseen")])
    config = LanguageModelConfig(states=1, classes=1, own_symbols=1, iterations=1)
    scores = score_language(docs, col("doc_id") == 2, config)
    assert rows(scores.drop("base_score", "score")) == [
        (1, False, 4, 4, 11),
        (1, False, 4, 4, 11),
        (2, True, 3, 2, 11),
        (None, False, 3, 3, 11),
    ]
    assert all(row.score == pytest.approx(row.base_score) for row in scores.collect())


def test_empty_training_set(spark):
    config = LanguageModelConfig(iterations=1)
    assert score_language(table(spark, []), config=config).collect() == []
    (row,) = score_language(table(spark, [(1, "a b")]), lit(True), config).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )
