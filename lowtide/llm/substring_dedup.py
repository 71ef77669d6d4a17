"""Substring deduplication of long passages, covering both exact and near duplicates.

MinHash LSH banding finds candidate paragraph pairs, which are verified by exact Jaccard similarity and
clustered into connected components. Only the first paragraph of each component is kept.

Paragraph similarity misses passages embedded in otherwise different paragraphs, so an exact-match pass
also removes every window of ``min_words`` words that occurs in an earlier document. To avoid shuffling one
row per window, each window gets an *anchor*, its minimum n-gram hash (winnowing; Schleimer et al., 2003), and
consecutive windows with the same anchor are shuffled as a single row, called a *run*. A run that occurs in an
earlier document is removed entirely. Individual windows are compared only where runs with the same anchor
differ, which happens at the boundaries of shared passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowtide.llm.batches import Columns, explode_texts, split_batches
from lowtide.llm.documents import DOC_ID, TEXT, document_key, clean_text
from lowtide.llm.groups import with_group_aggregates
from lowtide.llm.minhash import MinHash
from lowtide.llm.near_dedup import cluster_similar_texts
from lowtide.llm.scratch import CorpusScratch
from lowtide.llm.text_joins import join_texts
from lowtide.llm.words import WordSpans, rolling_reduce, segment_sums
from lowtide.runtime.session import register_pickle_by_value
from lowtide.runtime.workspace import checkpointed

register_pickle_by_value(__name__)

MIN_WORDS = 50
# This banding gives 99.95% recall at the similarity threshold, and 99.997% at a similarity of 0.8.
PARAGRAPH_MINHASH = MinHash(bands=20, band_rows=4)

_KEY_SCHEMA = "key struct<id:bigint,text_hash:bigint>"
_RESULT_SCHEMA = (
    f"{DOC_ID} bigint, {TEXT} string, n_removed_words bigint, n_removed_paragraphs bigint,"
    " removed_spans array<struct<start:bigint,end:bigint>>"
)
_BLANK = re.compile(rb"\s*")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for each row.

    A paragraph is a line of at least ``min_words`` words. Among near-duplicate paragraphs, the first by id
    and position is kept. Any ``min_words`` consecutive words that occur in a document with a smaller id are
    also removed, ignoring whitespace differences and ASCII case. ``removed_spans`` holds half-open code point
    ranges, ``n_removed_words`` counts the words in them, and ``n_removed_paragraphs`` counts the
    near-duplicate paragraphs removed.

    Null text is treated as empty, and short texts are unchanged. Rows with a null id are also unchanged and
    do not affect other rows. Duplicate rows all get the same result. Texts are never truncated, and other
    columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A passage needs at least one word.")
    texts = docs.select(col(DOC_ID).cast("long"), TEXT).select(
        document_key().alias("key"), clean_text().alias(TEXT)
    )
    texts_with_id = texts.where("key.id IS NOT NULL")
    paragraph_spans = _find_duplicate_paragraphs(
        texts_with_id, min_words, minhash
    ).withColumn("is_paragraph", lit(True))
    with CorpusScratch(docs) as scratch:
        spans = paragraph_spans.union(
            _find_duplicate_windows(texts_with_id, min_words, scratch).withColumn(
                "is_paragraph", lit(False)
            )
        )
        merged_spans = checkpointed(_merge_spans_by_document(spans))
    joined_df = join_texts(texts, merged_spans, "key", TEXT).select(
        "key.id", TEXT, "starts", "ends", "paragraphs"
    )
    return joined_df.mapInArrow(
        partial(
            _remove_spans_from_batches,
            to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA)),
        ),
        _RESULT_SCHEMA,
    )


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per ``key`` into ``starts`` and ``ends`` arrays, with a count of ``paragraphs``."""
    sorted_offsets = [
        sort_array(collect_list(column)).alias(f"{column}s")
        for column in ("start", "end")
    ]
    return (
        spans.groupBy("key")
        .agg(*sorted_offsets, count_if("is_paragraph").alias("paragraphs"))
        .selectExpr(
            "key",
            "filter(starts, (start, n) -> coalesce(get(ends, n - 1) < start, true)) AS starts",
            "filter(ends, (end, n) -> coalesce(get(starts, n + 1) > end, true)) AS ends",
            "paragraphs",
        )
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """Return ``key`` and the ``start``/``end`` byte offsets of all but the first paragraph in each component."""
    with CorpusScratch(texts) as scratch:
        extracted_df = explode_texts(
            texts,
            ["key"],
            partial(_extract_paragraphs, min_words),
            "start int, end int, paragraph string",
        )
        indexed_df = extracted_df.withColumnRenamed("paragraph", TEXT).withColumn(
            "id", monotonically_increasing_id()
        )
        paragraphs = scratch.table(indexed_df)
        clusters = cluster_similar_texts(
            paragraphs.select("id", TEXT), minhash, scratch
        )
        clustered_df = scratch.shuffled(
            paragraphs.join(clusters, "id").select("component", "key", "start", "end")
        )
        sort_key = struct("key.id", "start")
        duplicates = with_group_aggregates(
            clustered_df, "component", origin=F.min(sort_key)
        ).where(sort_key > col("origin"))
        return checkpointed(duplicates.select("key", "start", "end"))


def _extract_paragraphs(min_words: int, texts: pa.Array) -> Columns:
    words = WordSpans(texts)
    bounds = np.searchsorted(
        words.starts, np.concatenate([[0], np.flatnonzero(words.data == ord("\n"))])
    )
    long_lines = np.flatnonzero(np.diff(bounds) >= min_words)
    starts = words.starts[bounds[long_lines]]
    ends = words.ends[bounds[long_lines + 1] - 1]
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    paragraphs = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
    return (
        text_indices,
        starts - words.text_bounds[text_indices],
        ends - words.text_bounds[text_indices],
        paragraphs,
    )


def _find_duplicate_windows(
    texts: DataFrame, width: int, scratch: CorpusScratch
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of spans covering all windows that occur in an earlier document."""
    schema = "anchor bigint, digest bigint, start int, end int"
    runs = scratch.table(
        explode_texts(texts, ["key"], partial(_extract_anchored_runs, width), schema)
    )
    aggregates = {
        "origin": F.min("key.id"),
        "last": F.max("key.id"),
        "low": F.min("digest"),
        "high": F.max("digest"),
    }
    candidate_runs = with_group_aggregates(runs, "anchor", **aggregates).where(
        "origin < last"
    )
    candidate_runs = scratch.shuffled(
        candidate_runs.selectExpr(
            "key", "anchor", "digest", "start", "end", "low < high AS varies"
        )
    )
    runs_with_origin = scratch.shuffled(
        with_group_aggregates(candidate_runs, "digest", origin=F.min("key.id"))
    )

    variant_runs = runs_with_origin.where("varies AND key.id = origin")
    unresolved_anchors = scratch.table(
        variant_runs.groupBy("key").agg(collect_set("anchor").alias("anchors"))
    )
    candidate_texts = join_texts(texts, unresolved_anchors, "key", TEXT, "inner")
    candidate_windows = candidate_texts.mapInArrow(
        partial(_extract_candidate_windows, width),
        f"{_KEY_SCHEMA}, digest bigint, start bigint, end bigint",
    )
    windows_with_origin = with_group_aggregates(
        scratch.table(candidate_windows), "digest", origin=F.min("key.id")
    )
    columns = ["key", "start", "end", "origin"]
    return (
        runs_with_origin.select(columns)
        .union(windows_with_origin.select(columns))
        .where("key.id > origin")
        .drop("origin")
    )


class _Windows(NamedTuple):
    """Sliding windows over a batch of texts: text index, anchor hash, window hash and byte offsets within the text."""

    origins: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _build_windows(texts: pa.Array, width: int) -> _Windows:
    words = WordSpans(pc.ascii_lower(texts))
    hashes, (text_indices, window_starts) = words.hashes(), words.window_starts(width)
    ngram_size = max(width // 3, 1)
    anchors = rolling_reduce(
        rolling_reduce(hashes, ngram_size), width - ngram_size + 1, np.minimum
    )
    offsets = words.text_bounds[text_indices]
    return _Windows(
        text_indices,
        anchors[window_starts].view(np.int64),
        rolling_reduce(hashes, width)[window_starts].view(np.int64),
        words.starts[window_starts] - offsets,
        words.ends[window_starts + width - 1] - offsets,
    )


def _extract_anchored_runs(width: int, texts: pa.Array) -> Columns:
    text_indices, anchors, digests, starts, ends = _build_windows(texts, width)
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (text_indices[1:] != text_indices[:-1]) | (
        anchors[1:] != anchors[:-1]
    )
    bounds = np.flatnonzero(is_boundary)
    first, last = bounds[:-1], bounds[1:] - 1
    return (
        text_indices[first],
        anchors[first],
        segment_sums(digests, bounds),
        starts[first],
        ends[last],
    )


def _extract_candidate_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        text_indices, anchors, *columns = _build_windows(batch[TEXT], width)
        is_candidate = pc.is_in(anchors, batch["anchors"].flatten()).to_numpy(
            zero_copy_only=False
        )
        arrays = [
            batch["key"].take(text_indices[is_candidate]),
            *(column[is_candidate] for column in columns),
        ]
        yield pa.RecordBatch.from_arrays(arrays, ["key", "digest", "start", "end"])


def _remove_spans_from_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = zip(
            batch[TEXT].cast(pa.binary()).to_pylist(),
            batch["starts"].to_pylist(),
            batch["ends"].to_pylist(),
        )
        texts, removed_word_counts, spans = zip(
            *(_remove_spans(*row) if row[1] else (row[0], 0, []) for row in rows)
        )
        columns = [
            batch["id"],
            texts,
            removed_word_counts,
            batch["paragraphs"].fill_null(0),
            spans,
        ]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(*column_and_type)
                for column_and_type in zip(columns, schema.types)
            ],
            schema=schema,
        )


def _remove_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove the spans and return the remaining text, the removed word count and the merged spans in code points.

    Text on either side of a span is joined with a newline if the adjacent whitespace had one, otherwise a space.
    """
    boundaries = [0]
    for start, end in zip(starts, ends):
        if len(boundaries) > 1 and _BLANK.fullmatch(text, boundaries[-1], start):
            boundaries[-1] = end
        else:
            boundaries += [start, end]
    parts = [
        text[start:end] for start, end in zip(boundaries, [*boundaries[1:], len(text)])
    ]
    char_offsets = np.cumsum([len(part.decode()) for part in parts]).tolist()

    output_parts = [parts[0]]
    for after in parts[2::2]:
        before = output_parts.pop()
        left, right = before.rstrip(), after.lstrip()
        whitespace = before[len(left) :] + after[: len(after) - len(right)]
        output_parts += [
            left,
            (b"\n" if b"\n" in whitespace else b" ") if left and right else b"",
            right,
        ]
    n_removed_words = sum(len(part.split()) for part in parts[1::2])
    return (
        b"".join(output_parts),
        n_removed_words,
        list(zip(char_offsets[::2], char_offsets[1::2])),
    )
