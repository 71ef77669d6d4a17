"""Test substring deduplication against a single-pass Python reference implementation."""

from lowtide.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    split_lowercase_words,
    generate_text,
    load_sample_rows,
    find_similarity_components,
    table,
    split_words,
)
from tests.support import rows


def reference_substring_dedup(documents) -> dict:
    paragraphs = {}
    for doc_id, text, *_ in documents:
        position = 0
        for line in (text or "").split("\n"):
            if (n_words := len(split_words(line))) >= 50:
                paragraphs[doc_id, position, n_words] = line
            position += n_words
    duplicate_keys = [
        key
        for key, canonical_key in find_similarity_components(paragraphs).items()
        if key != canonical_key
    ]

    seen, results = set(), {}
    for doc_id, text, *_ in sorted(documents, key=lambda row: row[0]):
        words = split_lowercase_words(text)
        windows = [
            " ".join(words[start : start + 50]) for start in range(len(words) - 49)
        ]
        spans = [(start, 50) for start, window in enumerate(windows) if window in seen]
        spans += [
            (start, n_words)
            for paragraph_doc_id, start, n_words in duplicate_keys
            if paragraph_doc_id == doc_id
        ]
        removed = {
            position
            for start, n_words in spans
            for position in range(start, start + n_words)
        }
        results[doc_id] = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        ]
        seen.update(windows)
    return results


def test_sample_and_edge_cases_match_brute_force(spark, sample_dir):
    passage = generate_text("everywhere", 55)
    passage_rows = [
        (
            5_000 + i,
            f"{generate_text(i, 1 + i % 40)} {passage} {generate_text(-i - 0.5, 30)}",
        )
        for i in range(300)
    ]
    documents = (
        EDGE_CASE_ROWS
        + [(100 + row[0], row[1]) for row in load_sample_rows(sample_dir)[:300]]
        + passage_rows
    )
    actual = collect_by_id(
        remove_repeated_passages(table(spark, documents)),
        "text",
        "n_removed_words",
        "removed_spans",
    )
    assert {
        doc_id: split_words(text) for doc_id, (text, _, _) in actual.items()
    } == reference_substring_dedup(documents)
    for doc_id, original, *_ in documents:
        text, n_removed_words, spans = actual[doc_id]
        assert (
            sum(len(split_words(original[start:end])) for start, end in spans)
            == n_removed_words
        )
        assert len(split_words(original)) - len(split_words(text)) == n_removed_words
        assert spans or text == (original or "")


def test_removes_near_duplicate_paragraphs_and_repeated_passages(spark):
    paragraph = generate_text("paragraph", 120)
    words = paragraph.split()
    near_duplicate = " ".join(
        "changed" if position in (40, 80) else word
        for position, word in enumerate(words)
    )
    documents = [
        (1, f"Title\n{paragraph}"),
        (2, f"Été\n{near_duplicate}\nEnd"),
        (3, f"before {' '.join(words[10:30])}\n{' '.join(words[30:60])} after"),
        (4, f"before {' '.join(words[60:109])} after"),
    ]
    actual = collect_by_id(
        remove_repeated_passages(table(spark, documents)),
        "text",
        "n_removed_paragraphs",
    )
    assert actual == {
        1: (documents[0][1], 0),
        2: ("Été\nEnd", 1),
        3: ("before after", 0),
        4: (documents[3][1], 0),
    }


def test_null_ids_and_duplicate_rows(spark):
    text = generate_text(1, 60)
    docs = table(
        spark, [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "other")]
    )
    assert rows(remove_repeated_passages(docs).select("doc_id", "text")) == [
        (1, text),
        (1, text),
        (2, ""),
        (2, ""),
        (2, "other"),
        (None, text),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
