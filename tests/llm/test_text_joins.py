"""Tests for text joins when the lookup table is too large to broadcast."""

import pytest
from pyspark.sql.functions import col, lit

from lowtide.llm import text_joins
from lowtide.llm.exact_dedup import drop_exact_duplicates
from lowtide.llm.html_extraction import extract_main_text
from lowtide.llm.line_dedup import remove_repeated_lines
from lowtide.llm.near_dedup import drop_near_duplicates
from lowtide.llm.substring_dedup import remove_repeated_passages
from lowtide.operators import joins
from tests.llm.corpus import collect_by_id, replace_random_words, generate_text, table
from tests.llm.test_html_extraction import PAGE_SCHEMA, make_non_semantic_page
from tests.support import rows


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "max_bits", [1 << 20, 4_000, 8], ids=["sparse", "crowded", "too_small"]
)
def test_join_texts_matches_plain_join_for_any_bitmap_size(
    spark, monkeypatch, how, max_bits
):
    monkeypatch.setattr(text_joins, "MAX_BITMAP_BITS", max_bits)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    texts = spark.range(9_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id - 4000, 1)) AS key", "string(id) AS text"
    )
    lookup = spark.range(3_000).selectExpr(
        "nullif((id div 2) * 5 - 3000, 5) AS key", "id AS verdict"
    )
    actual = text_joins.join_texts(texts, lookup, "key", "text", how)
    expected = texts.join(lookup, "key", how)
    assert actual.columns == expected.columns
    assert rows(actual) == rows(expected)


def test_most_unmatched_texts_skip_the_shuffle(spark, monkeypatch):
    shuffled_counts = []

    def spy_salted_join(texts, *args):
        shuffled_counts.append(texts.count())
        return joins.salted_join(texts, *args)

    monkeypatch.setattr(text_joins, "salted_join", spy_salted_join)
    texts = spark.range(100_000).selectExpr("struct(id) AS key", "string(id) AS text")
    lookup = texts.filter("key.id % 20 = 0").select("key", lit(True).alias("verdict"))
    joined = text_joins.join_texts(texts, lookup, "key", "text")
    assert rows(joined.groupBy("verdict").count()) == [(True, 5_000), (None, 95_000)]
    assert 5_000 <= shuffled_counts[0] < 9_000


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="same type"):
        text_joins.join_texts(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id", "id"
        )


def test_drops_exact_duplicates(spark):
    docs = table(
        spark,
        [(1, "ab"), (2, "a b"), (2, "a b"), (3, "c"), (4, None), (5, ""), (None, "d")],
    )
    assert rows(drop_exact_duplicates(docs).select("doc_id")) == [
        (2,),
        (3,),
        (4,),
        (None,),
    ]


def test_drops_near_duplicates(spark):
    text = generate_text(1, 100)
    docs = table(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, replace_random_words(text, 0, 1)),
            (3, None),
            (4, generate_text(2, 80)),
        ],
    )
    deduplicated = drop_near_duplicates(
        docs.withColumn("doc_id", col("doc_id").cast("int"))
    )
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated.select("doc_id")) == [(1,), (3,), (4,), (None,)]


def test_removes_repeated_lines(spark):
    docs = table(
        spark, [(1, "a\nb\nc"), (2, "x\na\nb\nc"), (3, None), (None, "a\nb\nc")]
    )
    assert collect_by_id(remove_repeated_lines(docs), "text") == {
        1: "a\nb\nc",
        2: "x",
        3: "",
        None: "a\nb\nc",
    }


def test_removes_repeated_passages(spark):
    paragraph = generate_text("paragraph", 120)
    text_with_excerpt = f"before {' '.join(paragraph.split()[10:65])} after"
    docs = table(
        spark,
        [
            (1, paragraph),
            (2, f"Title\n{replace_random_words(paragraph, 0, 2)}"),
            (3, text_with_excerpt),
            (4, None),
        ],
    )
    assert collect_by_id(remove_repeated_passages(docs), "text") == {
        1: paragraph,
        2: "Title",
        3: "before after",
        4: "",
    }


def test_detects_page_template_lines(spark):
    pages = [
        (
            n,
            f"http://site{n // 3}.example/{n}",
            make_non_semantic_page("news", generate_text(n, 30)),
        )
        for n in range(4)
    ]
    assert collect_by_id(
        extract_main_text(table(spark, pages, PAGE_SCHEMA)), "n_template_lines"
    ) == {0: 3, 1: 3, 2: 3, 3: 0}
