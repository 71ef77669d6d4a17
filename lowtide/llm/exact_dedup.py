"""Whitespace-insensitive exact deduplication using only Spark built-in functions.

Rows with a unique digest are resolved without shuffling their text. To avoid skew from heavily duplicated
texts, the remaining rows are aggregated in three stages: per partition, per salted digest, and then
across salts. Every stage groups by the full content as well as the digest, so a hash collision cannot
cause a false match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from lowtide.llm.documents import (
    DOC_ID,
    TEXT,
    WHITE_SPACE,
    document_key,
    filter_kept_documents,
    clean_text,
)
from lowtide.llm.groups import with_group_aggregates
from lowtide.llm.scratch import CorpusScratch
from lowtide.llm.text_joins import join_texts
from lowtide.runtime.workspace import checkpointed

NUM_SALTS = 64


def find_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed with all whitespace removed. Exactly one row is kept per duplicate group:
    the one with the longest original text, with ties broken by the smallest id.

    Null and blank texts are treated as empty. Null ids sort last, and repeated rows each count as a
    duplicate. Texts are never truncated, and other columns are ignored.
    """
    keep_flags = _flag_duplicates(docs, salts)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return keep_flags.select(
        col("key.id").alias(DOC_ID), "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(docs, _flag_duplicates(docs, salts), document_key())


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _flag_duplicates(docs: DataFrame, salts: int) -> DataFrame:
    with CorpusScratch(docs) as scratch:
        digests = scratch.table(
            docs.select(
                document_key().alias("key"),
                _digest(_remove_whitespace(clean_text())).alias("digest"),
            )
        )
        counted = scratch.shuffled(
            with_group_aggregates(digests, "digest", group_size=count("*"))
        )
        unique_rows = counted.filter("group_size = 1").withColumns(
            {"keep_id": col("key.id"), "kept": lit(True)}
        )

        candidate_keys = scratch.shuffled(
            counted.filter("group_size > 1").select("key", "digest").distinct()
        )
        candidates = join_texts(
            docs.select(document_key().alias("key"), TEXT),
            candidate_keys,
            "key",
            TEXT,
            "inner",
        )
        local_groups = scratch.table(_group_within_partitions(candidates))
        return checkpointed(
            unique_rows.unionByName(
                _explode_members(
                    local_groups, _select_canonical_rows(local_groups, salts)
                )
            )
        )


def _group_within_partitions(candidates: DataFrame) -> DataFrame:
    """Return one row per partition and content, with a unique ``group_no`` and ``members`` ranked best first."""
    sort_key = struct(
        (-length(clean_text())).alias("brevity"),
        isnull("key.id").alias("nameless"),
        "key",
    )
    rows = candidates.withColumns(
        {
            "part": spark_partition_id(),
            "content": _remove_whitespace(clean_text()),
            "member": sort_key,
        }
    )
    groups = rows.groupBy("digest", "part", "content").agg(
        sort_array(collect_list("member")).alias("members")
    )
    return groups.withColumn("group_no", monotonically_increasing_id())


def _select_canonical_rows(local_groups: DataFrame, salts: int) -> DataFrame:
    """Return the global canonical row (``best``) and total group size for each partition-local group."""
    salted = local_groups.groupBy(
        "digest", pmod("part", lit(salts)).alias("salt"), "content"
    ).agg(
        F.min(struct(col("members")[0].alias("member"), "group_no")).alias("best"),
        F.sum(size("members")).alias("group_size"),
        collect_list("group_no").alias("groups"),
    )
    combined = salted.groupBy("digest", "content").agg(
        F.min("best").alias("best"),
        F.sum("group_size").alias("group_size"),
        flatten(collect_list("groups")).alias("groups"),
    )
    return combined.select(explode("groups").alias("group_no"), "best", "group_size")


def _explode_members(local_groups: DataFrame, canonical_rows: DataFrame) -> DataFrame:
    groups = local_groups.select("group_no", "digest", "members").join(
        canonical_rows, "group_no"
    )
    rows = groups.select("*", posexplode("members").alias("place", "member"))
    is_canonical = (col("place") == 0) & (col("group_no") == col("best.group_no"))
    keep_id = col("best.member.key.id").alias("keep_id")
    return rows.select(
        "member.key", "digest", "group_size", keep_id, is_canonical.alias("kept")
    )
