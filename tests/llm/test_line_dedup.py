"""Test deduplication of repeated line sequences against a single-pass Python reference implementation."""

from lowtide.llm import queries
from lowtide.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    load_sample_rows,
    table,
    split_words,
)
from tests.support import rows


def reference_line_dedup(documents) -> dict:
    seen, results = set(), {}
    for doc_id, text, *_ in sorted(documents, key=lambda row: row[0]):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i].strip(" \t\r\x0b\x0c") for i in window_indices)
            if window in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = (remaining_text, len(lines), len(removed), sorted(removed))
    return results


def collect_results(df) -> dict:
    return collect_by_id(df, "text", "n_lines", "n_removed_lines", "removed_lines")


def test_sample_matches_brute_force(spark, sample_dir):
    assert collect_results(
        queries.line_dedup(spark, sample_dir)
    ) == reference_line_dedup(load_sample_rows(sample_dir))


def test_merges_overlapping_windows(spark):
    docs = table(
        spark,
        [(2, "x\nb\n\n c\r\nd\ne\ny"), (1, "a\nb\nc\nd\ne"), (3, "a\nb\nz\nd\ne")],
    )
    assert collect_by_id(remove_repeated_lines(docs), "text") == {
        1: "a\nb\nc\nd\ne",
        2: "x\ny",
        3: "a\nb\nz\nd\ne",
    }


def test_edge_cases_long_document_and_shared_footer(spark, many_tasks):
    footer_rows = [(100 + i, f"own {i}\nabout\ncontact\nterms") for i in range(600)]
    documents = [
        *EDGE_CASE_ROWS,
        *footer_rows,
        (99, "\n".join(str(i % 60_000) for i in range(100_000))),
    ]
    assert collect_results(
        remove_repeated_lines(table(spark, documents))
    ) == reference_line_dedup(documents)


def test_null_ids_and_duplicate_rows(spark):
    docs = table(
        spark,
        [
            (None, "a\nb\nc"),
            *[(1, "a\nb\nc")] * 2,
            *[(2, "a\nb\nc")] * 2,
            (2, "p\nq\nr"),
        ],
    )
    assert rows(remove_repeated_lines(docs).select("doc_id", "text")) == [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, ""),
        (2, ""),
        (2, "p\nq\nr"),
        (None, "a\nb\nc"),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(table(spark, [])).collect() == []
