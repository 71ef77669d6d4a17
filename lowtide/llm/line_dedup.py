"""Deduplicate sequences of consecutive lines across the corpus.

Only digests of the line windows are shuffled, and windows shared by very many documents use partial
aggregation to avoid skew. A single final join matches each text to its list of lines to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    md5,
    nullif,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from lowtide.llm.documents import DOC_ID, TEXT, WHITE_SPACE, document_key, clean_text
from lowtide.llm.groups import with_group_aggregates
from lowtide.llm.text_joins import join_texts
from lowtide.runtime.workspace import ScratchDirectory, checkpointed

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines``, ``n_removed_lines`` and ``removed_lines`` per row.

    Compares sliding windows of ``window_lines`` consecutive lines, trimming each line and skipping blank ones.
    The first occurrence of a window, ordered by id and then position, is kept. All lines spanned by a later
    occurrence are removed, including blank ones. ``removed_lines`` holds their zero-based indices.

    Null text is treated as empty, and texts with too few lines are unchanged. Rows with a null id are also
    unchanged and do not affect other rows. Duplicate rows all get the same result. Texts are never
    truncated, and other columns are ignored.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    texts = docs.select(document_key().alias("key"), clean_text().alias(TEXT))
    with ScratchDirectory(docs.sparkSession) as scratch:
        windows = scratch.table(
            _build_line_windows(texts.filter("key.id IS NOT NULL"), window_lines)
        )
        position = struct("key.id", "first_line")
        duplicates = with_group_aggregates(
            windows, "digest", origin=F.min(position)
        ).filter(position > col("origin"))
        removed_indices = array_distinct(
            flatten(collect_list(sequence("first_line", "last_line")))
        )
        removals = checkpointed(
            duplicates.groupBy("key").agg(
                sort_array(removed_indices).alias("removed_lines")
            )
        )

    joined = join_texts(texts, removals, "key", TEXT).withColumns(
        {
            "lines": split(TEXT, "\n"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )
    remaining_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    return joined.select(
        col("key.id").alias(DOC_ID),
        array_join(
            transform(remaining_indices, lambda index: col("lines")[index]), "\n"
        ).alias(TEXT),
        size("lines").cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def _build_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``key``, ``digest``, ``first_line`` and ``last_line`` of every sliding window."""

    def hash_line(line: Column, index: Column) -> Column:
        content = nullif(btrim(line, lit(WHITE_SPACE)), lit(""))
        return struct(index.alias("number"), md5(content).alias("digest"))

    non_blank_lines = F.filter(
        transform(split(TEXT, "\n"), hash_line), lambda line: line["digest"].isNotNull()
    )
    line_digests = texts.select("key", non_blank_lines.alias("lines"))
    slices = transform(
        "lines", lambda _, position: F.slice("lines", position + 1, window_lines)
    )
    windows = line_digests.select("key", explode(slices).alias("run")).filter(
        size("run") == window_lines
    )
    return windows.select(
        "key",
        unhex(md5(array_join("run.digest", ""))).alias("digest"),
        array_min("run.number").alias("first_line"),
        array_max("run.number").alias("last_line"),
    )
