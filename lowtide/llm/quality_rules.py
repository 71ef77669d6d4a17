"""Quality filters for documents that are too short, too repetitive, or mostly boilerplate.

A few language-independent features are extracted from each line. A linear-chain conditional random field
(CRF) labels each line as content or boilerplate, taking neighbouring lines into account. A document is kept
if enough of its words are in content lines. Scoring does not require a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64

from lowtide.llm.batches import Columns, explode_texts, map_texts, split_batches
from lowtide.llm.crf import LinearChainCRF
from lowtide.llm.documents import DOC_ID, TEXT, sample_labelled_documents, clean_text
from lowtide.llm.words import (
    WordSpans,
    to_list_array,
    combine,
    hash_spans,
    parent_indices,
    concat_ranges,
    rolling_reduce,
    segment_sums,
)
from lowtide.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

# Line features and their default weights before training. Positive weights favour the content label.
RULE_WEIGHTS = {
    "constant": 1.0,
    "log_words": 0.5,
    "ends_sentence": 1.0,
    "repeats_earlier_line": -2.0,
    "share_of_repeated_words": -2.0,
    "share_of_doubled_words": -4.0,
    "share_of_symbols": -50.0,
    "share_of_capitals": -5.0,
    "share_of_digits": -5.0,
    "share_of_exclamations": -10.0,
}
RULE_MODEL = LinearChainCRF(tuple(RULE_WEIGHTS.values()), switch_cost=1.5)

# Byte classes counted per line. The last class is the UTF-8 continuation bytes.
_BYTE_CLASSES = (
    SYMBOLS,
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b"!",
    range(0x80, 0xC0),
)
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = list(b".?!\"')")

_RUN_LINES = 4
_SEQUENCE_LINES = 16
_PRIOR_STRENGTH = 0.1
_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, content_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet to be kept.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by trigrams that repeat within the text.
        min_content_share: Minimum fraction of words in lines that ``line_model`` labels as content.
        line_model: Line classifier. Defaults to hand-tuned weights; use ``fit_line_model`` to train it.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5
    line_model: LinearChainCRF = RULE_MODEL


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, quality metrics and pass/fail flags for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` and ``content_share``. ``base_failed`` is true if
    the text is too short or too repetitive. ``kept`` is true if it passes both checks and has enough content.

    All metrics are 0 for null or blank text. Rows with a null id and duplicate rows get no special handling.
    Texts are never truncated, and other columns are ignored.
    """
    return map_texts(docs, [DOC_ID], partial(_compute_report, rules), _REPORT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, preserving all columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *_, keep_mask, _ = _compute_report(rules, batch[TEXT])
            yield batch.filter(keep_mask)

    other_columns = [
        docs[position] for position, name in enumerate(docs.columns) if name != TEXT
    ]
    aliased_df = docs.select(
        clean_text().alias(TEXT),
        *(column.alias(f"c{n}") for n, column in enumerate(other_columns)),
    )
    aliases = iter(aliased_df.columns[1:])
    output_columns = [
        TEXT if name == TEXT else col(next(aliases)).alias(name)
        for name in docs.columns
    ]
    return aliased_df.mapInArrow(filter_batches, aliased_df.schema).select(
        *output_columns
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 40_000,
) -> LinearChainCRF:
    """Train the line classifier on document-level labels, starting from the default weights.

    Each line inherits its document's label. Short runs of lines from different documents are concatenated
    in random order so that the model also learns label transitions. Up to ``max_lines`` lines from up to
    ``max_documents`` documents are sampled by hash. Returns the default model if they cannot fill one sequence.
    """
    sampled_docs = sample_labelled_documents(docs, labels, label_column, max_documents)
    lines_df = explode_texts(
        sampled_docs,
        [DOC_ID, "label"],
        _extract_line_features,
        "line bigint, features array<double>",
    )
    run_hash = xxhash64(DOC_ID, floor(col("line") / _RUN_LINES))
    sampled_lines = lines_df.orderBy(run_hash, "line").limit(max_lines).toArrow()
    sampled_lines = sampled_lines.slice(
        0, len(sampled_lines) - len(sampled_lines) % _SEQUENCE_LINES
    )
    if not len(sampled_lines):
        return RULE_MODEL
    features = (
        sampled_lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _SEQUENCE_LINES, len(RULE_WEIGHTS))
    )
    return RULE_MODEL.refined(
        features,
        sampled_lines["label"].to_numpy().reshape(-1, _SEQUENCE_LINES),
        _PRIOR_STRENGTH,
    )


class _LineStats:
    """Statistics for each non-blank line. ``bounds`` holds the line offsets of each text."""

    def __init__(self, texts: pa.Array):
        words = WordSpans(texts)
        ends = np.flatnonzero(words.data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])
        word_bounds = np.searchsorted(words.starts, starts)
        non_blank = np.flatnonzero(np.diff(word_bounds))
        starts = starts[non_blank]
        ends = ends[non_blank]
        word_bounds = np.append(word_bounds[non_blank], len(words.starts))
        self.bounds = np.searchsorted(starts, words.text_bounds)
        self.words = np.diff(word_bounds)

        classes = _BYTE_TO_CLASS.take(words.data)
        match_indices = np.flatnonzero(classes != 0)
        classes, match_bounds = classes[match_indices], np.searchsorted(
            match_indices, np.append(starts, len(words.data))
        )
        *self.marks, continuation_counts = (
            segment_sums(classes == i + 1, match_bounds)
            for i in range(len(_BYTE_CLASSES))
        )
        self.characters = (
            segment_sums(words.ends - words.starts, word_bounds) - continuation_counts
        )
        self.ends_sentence = np.isin(
            words.data[words.ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
        )

        self.is_repeat = np.ones(len(starts), bool)
        line_keys = combine(
            parent_indices(np.diff(self.bounds)), hash_spans(words.data, starts, ends)
        )
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False

        hashes = words.hashes() + parent_indices(words.counts).astype(np.uint64)
        self.doubled_words = segment_sums(
            np.diff(hashes, prepend=~hashes[:1]) == 0, word_bounds
        )
        _, window_starts = words.window_starts(REPEAT_WINDOW_WORDS)
        self.repeated_words = segment_sums(
            _in_repeated_window(hashes, window_starts), word_bounds
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``RULE_WEIGHTS`` order."""
        word_ratios = [
            counts / self.words for counts in (self.repeated_words, self.doubled_words)
        ]
        char_ratios = [counts / self.characters for counts in self.marks]
        base_features = [
            np.ones(len(self.words)),
            np.log(self.words),
            self.ends_sentence,
            self.is_repeat,
        ]
        return np.column_stack([*base_features, *word_ratios, *char_ratios])


def _in_repeated_window(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    window_hashes = rolling_reduce(hashes, REPEAT_WINDOW_WORDS)[starts]
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _extract_line_features(texts: pa.Array) -> Columns:
    stats = _LineStats(texts)
    line_counts = np.diff(stats.bounds)
    features = stats.features()
    vectors = to_list_array(
        features.ravel(), np.arange(len(features) + 1) * len(RULE_WEIGHTS)
    )
    return parent_indices(line_counts), concat_ranges(0, line_counts), vectors


def _compute_report(rules: QualityRules, texts: pa.Array) -> Columns:
    stats, model = _LineStats(texts), rules.line_model
    emission_scores = (stats.features() @ model.weights).tolist()
    labels = (
        model.decode(emission_scores[start:end])
        for start, end in pairwise(stats.bounds.tolist())
    )
    is_content = np.fromiter(chain.from_iterable(labels), bool, len(emission_scores))

    counts = (
        stats.words,
        stats.characters,
        stats.marks[0],
        stats.is_repeat,
        stats.repeated_words,
    )
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        segment_sums(values, stats.bounds) for values in counts
    )
    content_share = segment_sums(stats.words * is_content, stats.bounds) / np.maximum(
        n_words, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    keep_mask = ~base_failed & (content_share >= rules.min_content_share)
    return (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        keep_mask,
        content_share,
    )
