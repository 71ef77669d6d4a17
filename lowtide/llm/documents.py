"""Document table schema, shared column expressions, and helpers for sampling and filtering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    first,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from lowtide.llm.text_joins import join_texts
from lowtide.runtime.workspace import checkpointed

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"

# Words are delimited by these six ASCII whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(column: str = TEXT) -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(id_column: str = DOC_ID, text_column: str = TEXT) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def in_holdout_fold(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds``. False for null ids."""
    return coalesce(crc32(col(DOC_ID).cast("string")) % num_folds == 0, lit(False))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash and return their id, ``label`` and text.

    Labels other than 0 and 1 are ignored. If a document has conflicting labels, the lower one is used.
    """
    valid_labels = labels.select(
        DOC_ID, col(label_column).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    # Prefilter to a modest oversample so the final selection does not process all labels in a single task.
    sample_key = xxhash64(DOC_ID) / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        sample_key <= (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled = (
        candidates.groupBy(DOC_ID)
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, DOC_ID)
        .limit(max_rows)
    )
    return (
        docs.select(DOC_ID, TEXT)
        .join(broadcast(sampled), DOC_ID)
        .select(DOC_ID, "label", clean_text().alias(TEXT))
    )


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, key: Column
) -> DataFrame:
    """Drop rows of ``docs`` flagged for removal and deduplicate by id and text, preserving all columns.

    ``keep_flags`` must have one row with ``key`` and ``kept`` for each row of ``docs``.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = checkpointed(
        key_stats.filter("key IS NOT NULL AND (NOT kept OR n > 1)").drop("n")
    )
    rows = docs.select(key.alias("key"), struct("*").alias("row"))
    flagged = join_texts(rows, affected_keys, "key", spread_by=f"row.{DOC_ID}")
    unaffected = flagged.filter("kept IS NULL").select("row.*")
    if affected_keys.filter("kept").isEmpty():
        return unaffected
    deduplicated = (
        flagged.filter("kept")
        .groupBy(document_key(f"row.{DOC_ID}", f"row.{TEXT}"))
        .agg(first("row").alias("row"))
    )
    return unaffected.union(deduplicated.select("row.*"))
