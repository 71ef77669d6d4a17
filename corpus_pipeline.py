"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. All stages except the last preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from lowtide.llm import queries
from lowtide.llm.bpe import TOKEN_IDS, encode_texts
from lowtide.llm.exact_dedup import drop_exact_duplicates
from lowtide.llm.mixing import assign_cyclic_weights, mix_sources
from lowtide.llm.near_dedup import drop_near_duplicates
from lowtide.llm.quality_rules import filter_by_quality
from lowtide.queries.common import load
from lowtide.runtime.sizing import spread
from lowtide.runtime.workspace import ScratchDirectory, materialize_as_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or mostly boilerplate."""
    return filter_by_quality(
        spread(docs), queries.build_production_rules(spark, sf_dir)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as repeated rows."""
    return mix_sources(
        docs,
        assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.BUDGET_SHARE,
        queries.MAX_COPIES,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row of the mix."""
    return encode_texts(docs, queries.load_production_tokenizer()).withColumn(
        "n_tokens", size(TOKEN_IDS).cast("long")
    )


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))
