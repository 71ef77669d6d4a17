"""Extract article text from web pages by diffing each page against a neighbour on the same host.

Pages with adjacent paths on a host nearly always use the same template, so their common subsequence of
lines is treated as the template. The diff shuffles only line hashes, range-partitioned by URL, so large
hosts are spread across many tasks.

Diffing misses boilerplate that varies between pages, such as adverts and comments, and can wrongly match
a sentence shared by two articles. Markup heuristics handle these cases afterwards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    rtrim,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)

from lowtide.llm.alignment import lcs_positions
from lowtide.llm.batches import Columns, map_texts, split_batches
from lowtide.llm.documents import TEXT, document_key, clean_text
from lowtide.llm.html_lines import Line, parse_lines
from lowtide.llm.text_joins import join_texts
from lowtide.runtime.session import register_pickle_by_value, get_shuffle_partitions
from lowtide.runtime.workspace import ScratchDirectory, checkpointed

register_pickle_by_value(__name__)

# Captures the host and path of a URL. The scheme is optional.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("n_chars", "n_template_lines", "n_marked_lines")
_PAGES_PER_BATCH = 500
# Article elements holding less than this fraction of the remaining text are teasers, not the main content.
_MIN_ARTICLE_SHARE = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text`` (the article's blocks in page order, joined by single spaces),
    ``n_chars``, ``n_template_lines`` (blocks removed because the neighbouring page shares them) and
    ``n_marked_lines`` (blocks removed based on their markup).

    Null HTML is treated as empty, and a page without an article yields empty text. A page with no URL, or
    with no other page on its host, is cleaned using markup only. Pages with the same path and duplicate pages
    are never compared with each other. Null ids and duplicate rows get no special handling. Pages are never
    truncated, and other columns are ignored.
    """
    key = struct(
        document_key("page_id", "html").alias("page"), xxhash64("url").alias("url_hash")
    ).alias("key")
    rows = pages.select(key, "page_id", "url", clean_text("html").alias(TEXT))
    with ScratchDirectory(pages.sparkSession) as scratch:
        paired = _with_neighbours(scratch.table(_build_outlines(rows)), scratch)
        schema = paired.select("key", array().cast("array<int>").alias("shared")).schema
        diffs = paired.mapInArrow(_diff_pages, schema).filter(size("shared") > 0)
        templates = checkpointed(
            diffs.groupBy("key").agg(F.max("shared").alias("shared"))
        )

    joined = join_texts(rows, templates, "key", TEXT).select(
        "page_id", "url", TEXT, "shared"
    )
    count_columns = dict.fromkeys(_COUNT_COLUMNS, lit(0).cast("long"))
    return joined.mapInArrow(
        _extract_text_batches, joined.drop("shared").withColumns(count_columns).schema
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return ``key``, ``host`` and an ``outline`` of the path, all line hashes and the longest non-boilerplate line's hash."""

    def hash_line(line: Line | None) -> int:
        return xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 if line else 0

    def hash_pages(htmls: pa.Array) -> Columns:
        parsed_pages = [parse_lines(html) for html in htmls.to_pylist()]
        content_lines = (
            [line for line in lines if not line.is_furniture] for lines in parsed_pages
        )
        longest_hashes = [
            hash_line(max(lines, key=lambda line: len(line.text), default=None))
            for lines in content_lines
        ]
        return [list(map(hash_line, lines)) for lines in parsed_pages], longest_hashes

    host, path = (
        regexp_extract(clean_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    passthrough_columns = [
        "key",
        lower(host).alias("host"),
        rtrim(path, lit("/")).alias("path"),
    ]
    outlines = map_texts(
        pages.filter(host != ""),
        passthrough_columns,
        hash_pages,
        "lines array<bigint>, longest bigint",
    )
    return outlines.select(
        "key", "host", struct("path", "lines", "longest").alias("outline")
    )


def _with_neighbours(outlines: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add the previous (``before``) and next (``after``) outlines on each page's host, ordered by path.

    Neighbours are first resolved within each range partition. A second window over the host's boundary
    rows fills in the rest, so the result does not depend on the partition boundaries.
    """
    sort_columns = ["outline.path", "key"]
    partitioned = outlines.repartitionByRange(
        get_shuffle_partitions(outlines.sparkSession), "host", *sort_columns
    )
    partitioned = scratch.table(partitioned.withColumn("range", spark_partition_id()))
    range_window = Window.partitionBy("range", "host").orderBy(*sort_columns)
    host_window = Window.partitionBy("host").orderBy(*sort_columns)
    neighbour_exprs = {"before": lag("outline"), "after": lead("outline")}
    paired = partitioned.withColumns(
        {name: expr.over(range_window) for name, expr in neighbour_exprs.items()}
    )
    is_boundary = isnull("before") | isnull("after")
    boundary_exprs = {
        name: coalesce(name, expr.over(host_window))
        for name, expr in neighbour_exprs.items()
    }
    return (
        paired.filter(~is_boundary)
        .union(paired.filter(is_boundary).withColumns(boundary_exprs))
        .select("key", "outline", *neighbour_exprs)
    )


def _diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            rows = batch.slice(start, _PAGES_PER_BATCH)
            shared_indices = map(
                _find_template_lines,
                *(
                    rows[column].to_pylist()
                    for column in ("outline", "before", "after")
                ),
            )
            yield rows.select(["key"]).append_column(
                "shared", pa.array(list(shared_indices), pa.list_(pa.int32()))
            )


def _find_template_lines(own: dict, *neighbours: dict | None) -> list[int]:
    """Return indices of lines shared with one neighbour, preferring an apparently different article, then the closest path."""

    def score_neighbour(other: dict) -> tuple[bool, int]:
        return own["longest"] not in other["lines"], len(
            commonprefix([own["path"], other["path"]])
        )

    candidates = [
        other
        for other in neighbours
        if other and all(other[field] != own[field] for field in ("path", "lines"))
    ]
    return (
        lcs_positions(own["lines"], max(candidates, key=score_neighbour)["lines"])
        if candidates
        else []
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        results = []
        for html, shared_indices in zip(
            batch[TEXT].to_pylist(), batch["shared"].to_pylist()
        ):
            lines = parse_lines(html)
            non_template_lines = _remove_template_lines(
                lines, set(shared_indices or ())
            )
            article_lines = _remove_boilerplate(non_template_lines)
            text = " ".join(line.text for line in article_lines)
            results.append(
                (
                    text,
                    len(text),
                    len(lines) - len(non_template_lines),
                    len(non_template_lines) - len(article_lines),
                )
            )
        columns = [batch["page_id"], batch["url"], *map(pa.array, zip(*results))]
        yield pa.RecordBatch.from_arrays(
            columns, ["page_id", "url", TEXT, *_COUNT_COLUMNS]
        )


def _remove_template_lines(lines: list[Line], shared_indices: set[int]) -> list[Line]:
    """Remove shared lines unless they are part of the article.

    A shared non-boilerplate line is kept if it is inside an article element. It is also kept in the container
    with the most page-specific text, provided it is a paragraph or falls between two page-specific lines.
    """
    content_lines = [
        (index, line)
        for index, line in enumerate(lines)
        if index not in shared_indices and not line.is_furniture
    ]
    chars_by_container: Counter[int] = Counter()
    for _, line in content_lines:
        chars_by_container[line.container] += len(line.text)
    body_id = max(chars_by_container, key=chars_by_container.get, default=None)
    body_indices = [index for index, line in content_lines if line.container == body_id]

    def is_article_line(index: int, line: Line) -> bool:
        in_body = line.container == body_id and (
            body_indices[0] < index < body_indices[-1]
            or (line.is_paragraph and body_id > 0)
        )
        return not line.is_furniture and (line.in_article or in_body)

    return [
        line
        for index, line in enumerate(lines)
        if index not in shared_indices or is_article_line(index, line)
    ]


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    content_lines = [
        line
        for line in lines
        if not line.is_furniture and (line.in_article or not line.is_links)
    ]
    article_lines = [line for line in content_lines if line.in_article]
    is_main = sum(len(line.text) for line in article_lines) >= _MIN_ARTICLE_SHARE * sum(
        len(line.text) for line in content_lines
    )
    return article_lines if is_main else content_lines
