"""Queries that run the text operators with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from lowtide.llm.bpe import TOKEN_IDS, Tokenizer, encode_texts
from lowtide.llm.documents import DOC_ID, in_holdout_fold
from lowtide.llm.exact_dedup import find_exact_duplicates
from lowtide.llm.html_extraction import extract_main_text
from lowtide.llm.language_model import score_language
from lowtide.llm.line_dedup import remove_repeated_lines
from lowtide.llm.mixing import assign_cyclic_weights, plan_mix
from lowtide.llm.near_dedup import find_near_duplicates
from lowtide.llm.quality_classifier import fit_classifier, score_quality
from lowtide.llm.quality_rules import QualityRules, assess_quality, fit_line_model
from lowtide.llm.substring_dedup import remove_repeated_passages
from lowtide.queries.common import load, load_tables, table_path
from lowtide.runtime.sizing import spread
from lowtide.sources.files import glob_exists

MIN_QUALITY_SCORE = 0.3
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"


def load_production_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def build_production_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Build the quality rules, training the line model if ``data_dir`` contains a labels table."""
    if not glob_exists(spark, table_path(data_dir, "labels")):
        return QualityRules()
    return QualityRules(
        line_model=fit_line_model(*load_tables(spark, data_dir, "documents", "labels"))
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the 20% of labels that are ``held_out``."""
    is_holdout = in_holdout_fold(CLASSIFIER_FOLDS)
    documents, labels = load_tables(spark, data_dir, "documents", "labels")
    scores = score_quality(
        spread(documents), fit_classifier(documents, labels.filter(~is_holdout))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        DOC_ID, is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    documents = load(spark, data_dir, "documents")
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_COPIES,
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on the 90% that are not ``held_out``."""
    return score_language(
        spread(load(spark, data_dir, "documents")),
        in_holdout_fold(LANGUAGE_MODEL_FOLDS),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(spread(load(spark, data_dir, "pages")))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(spread(load(spark, data_dir, "documents")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        spread(load(spark, data_dir, "documents")),
        load_production_tokenizer(),
        with_decoded=True,
    )
    return encoded.select(
        DOC_ID,
        size(TOKEN_IDS).cast("long").alias("n_tokens"),
        sha2(array_join(col(TOKEN_IDS).cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and pass/fail flags under the quality rules."""
    return assess_quality(
        spread(load(spark, data_dir, "documents")),
        build_production_rules(spark, data_dir),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence."""
    return remove_repeated_passages(spread(load(spark, data_dir, "documents")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, keeping the first occurrence."""
    return remove_repeated_lines(load(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))
