"""Test the quality classifier on held-out labels and the quality rules against a Python reference implementation."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lowtide.llm import queries
from lowtide.llm.crf import LinearChainCRF
from lowtide.llm.quality_classifier import (
    ClassifierConfig,
    fit_classifier,
    score_quality,
)
from lowtide.llm.quality_rules import (
    RULE_MODEL,
    assess_quality,
    filter_by_quality,
    fit_line_model,
)
from lowtide.runtime.sizing import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
    load_sample_rows,
    table,
    split_words,
)
from tests.support import pairwise_auc, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_menu_text(seed, n_words: int) -> str:
    """Generate synthetic boilerplate that resembles a navigation bar."""
    return generate_text(seed, n_words, line_words=10).replace(" ", " | ")


def test_classifier_on_held_out_labels(spark, sample_dir):
    labels = dict(load_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    scored = queries.quality_classifier(spark, sample_dir).collect()
    assert len(scored) == len(load_sample_rows(sample_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auc(
            [labels[row.doc_id] for row in held_out], [row.score for row in held_out]
        )
        > 0.9
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.9


def test_sharded_classifier_with_edge_case_rows(spark):
    documents = [
        (100 + i, generate_text(i, 60) if i % 2 else generate_menu_text(i, 60))
        for i in range(80)
    ]
    labels = create_small_dataframe(
        spark,
        [*((100 + i, i % 2) for i in range(60)), (-3, 0), (0, None), (None, 1), (1, 7)],
        LABEL_SCHEMA,
    )
    docs = table(spark, [*documents, *EDGE_CASE_ROWS, (None, "one")])
    model = fit_classifier(
        docs,
        labels,
        config=ClassifierConfig(shard_rows=20, bucket_bits=12, min_steps=200),
    )
    scores = collect_by_id(score_quality(docs, model), "score")
    assert all((scores[100 + i] > 0.5) == i % 2 for i in range(60, 80))
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[-3] == scores[-2] == scores[-1]
        and scores[None] == scores[0]
        and scores[9] == scores[10]
    )
    assert collect_by_id(score_quality(docs.repartition(7), model), "score") == scores


def test_empty_labels_and_empty_table(spark):
    docs = table(spark, [(1, "a"), (1, "a")])
    empty_docs = table(spark, [])
    labels = create_small_dataframe(spark, [], LABEL_SCHEMA)
    model = fit_classifier(docs, labels)
    assert rows(score_quality(docs, model)) == [(1, 0.5), (1, 0.5)]
    assert fit_line_model(docs, labels) == RULE_MODEL
    assert (
        score_quality(empty_docs, model).collect()
        == filter_by_quality(empty_docs).collect()
        == []
    )


def test_rules_match_reference_metrics_and_sample_labels(spark, sample_dir):
    report = collect_by_id(
        queries.quality_rules(spark, sample_dir), *METRIC_COLUMNS, "kept"
    )
    assert {doc_id: values[:-1] for doc_id, values in report.items()} == {
        doc_id: reference_quality_metrics(text)
        for doc_id, text, _ in load_sample_rows(sample_dir)
    }
    assert not any(failed and kept for *_, failed, kept in report.values())
    labels = load_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    confusion_matrix = Counter(
        (label, report[doc_id][-1])
        for doc_id, label in labels
        if not report[doc_id][-2]
    )
    assert (
        confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )


def test_metrics_for_edge_case_rows(spark):
    phrase = generate_text("half", 15).rstrip(".")
    boundary_rows = [
        (100, generate_text(0, 49)),
        (101, generate_text(0, 50)),
        (102, f"{phrase} {generate_text(1, 30)} {phrase}"),
        (103, "a b a b a #<>"),
    ]
    actual = collect_by_id(
        assess_quality(table(spark, EDGE_CASE_ROWS + boundary_rows)), *METRIC_COLUMNS
    )
    assert actual == {
        row[0]: reference_quality_metrics(row[1])
        for row in EDGE_CASE_ROWS + boundary_rows
    }
    assert [actual[doc_id][-1] for doc_id in (100, 101, 102)] == [True, False, False]


def test_filters_by_content_share(spark):
    mostly_prose = f"{generate_menu_text(0, 20)}\n{generate_text(1, 100, 20)}"
    mostly_menu = f"{generate_menu_text(0, 100)}\n{generate_text(1, 20)}"
    docs = table(
        spark,
        [
            (1, mostly_prose),
            (1, mostly_prose),
            (None, mostly_prose),
            (2, mostly_menu),
            (3, None),
        ],
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert rows(filtered) == rows(docs.filter(docs.text == mostly_prose))
    assert assess_quality(docs).filter("doc_id = 1").first().content_share == 100 / 138


@given(st.lists(st.integers(-4, 4), max_size=8), st.integers(-1, 4))
def test_viterbi_finds_optimal_label_sequence(emission_scores, switch_cost):
    def score(labels) -> float:
        return np.dot(labels, emission_scores) - switch_cost * np.count_nonzero(
            np.diff(labels)
        )

    best_score = max(map(score, product([False, True], repeat=len(emission_scores))))
    assert (
        score(LinearChainCRF((1.0,), switch_cost).decode(emission_scores)) == best_score
    )


def test_crf_training_recovers_true_parameters():
    rng = np.random.default_rng(0)
    label_sequences = np.array(list(product([0, 1], repeat=5)))
    features = rng.normal(size=(6_000, 5, 2))
    scores = (features @ [1.5, -0.7]) @ label_sequences.T - 1.2 * np.count_nonzero(
        np.diff(label_sequences), axis=1
    )
    labels = label_sequences[np.argmax(scores + rng.gumbel(size=scores.shape), axis=1)]
    fitted = LinearChainCRF((0.0, 0.0), 0.0).refined(features, labels, penalty=0.1)
    assert [*fitted.weights, fitted.switch_cost] == pytest.approx(
        [1.5, -0.7, 1.2], abs=0.06
    )
