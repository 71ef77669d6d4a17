"""Sample the sources of a corpus to target mixture weights without sorting documents.

Each document is hashed to a deterministic position. A source's target is split into full passes and a
remainder, which is filled by the documents below a threshold position. A histogram of word counts by
position locates the bucket containing the threshold, and only that bucket is refined until it holds one
document. Samples are nested: a larger budget selects a superset of what a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from lowtide.llm.documents import DOC_ID, SOURCE, WORD_PATTERN, clean_text
from lowtide.operators.joins import join_lookup
from lowtide.runtime.workspace import ScratchDirectory, checkpointed

_POSITION_BITS = 60
_BUCKET_BITS = 12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, repeating ``cycle`` over the sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last(SOURCE))) - 1
    weight = array(*(lit(float(weight)) for weight in cycle))[source_idx % len(cycle)]
    return docs.select(SOURCE).distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` for each row.

    Sizes are word counts. The budget, ``budget_share`` of all words, is allocated by ``weights``, a table of
    ``source`` and ``weight``. Targets are capped at ``max_copies`` times the source size, with the excess
    redistributed by weight. Documents are never split, so a source misses its target by at most half a document.
    ``taken`` is ``size`` times ``copies``. The result depends on the ids and the seed, not on row order.

    Null is treated as a regular source. A source with no words or no positive weight is not sampled. A null text
    has size 0. Within a source, rows with the same id, including null, are selected or dropped together.
    Other columns are ignored.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(_measure_documents(docs, seed))
        with_quotas = join_lookup(
            doc_sizes,
            _compute_quotas(doc_sizes, weights, budget_share, max_copies, scratch),
            ["group"],
            "position",
        )
        sampled_words = (col("size") * _num_copies()).alias("taken")
        copies = _num_copies().alias("copies")
        return checkpointed(
            with_quotas.select(
                DOC_ID, "size", "source_size", "target", sampled_words, copies, SOURCE
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once per copy that ``plan_mix`` assigns to it."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        quotas = _compute_quotas(
            scratch.table(_measure_documents(docs, seed)),
            weights,
            budget_share,
            max_copies,
            scratch,
        )
    keyed_docs = docs.select(
        _source_key(), _hash_position(seed), struct("*").alias("row")
    )
    with_quotas = join_lookup(keyed_docs, quotas, ["group"], "position")
    return with_quotas.select(
        "row", explode(array_repeat(lit(0), _num_copies().cast("int")))
    ).select("row.*")


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(SOURCE).cast("string").alias(SOURCE)).alias("group")


def _hash_position(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), DOC_ID), 64 - _POSITION_BITS).alias(
        "position"
    )


def _num_copies() -> Column:
    return col("passes") + (col("position") < col("threshold")).cast("long")


def _measure_documents(docs: DataFrame, seed: int) -> DataFrame:
    word_count = regexp_count(clean_text(), lit(WORD_PATTERN)).cast("long")
    return docs.select(
        DOC_ID, SOURCE, _source_key(), _hash_position(seed), word_count.alias("size")
    )


def _compute_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute each source's size, target, number of full ``passes``, and ``threshold`` for the partial pass."""
    if budget_share < 0 or max_copies < 1:
        raise ValueError(
            "budget_share cannot be negative, and max_copies must be at least 1."
        )
    target_words = F.round("target").cast("long")
    remainder = coalesce(try_mod(target_words, "source_size"), lit(0))
    passes = coalesce(try_divide(target_words - remainder, "source_size"), lit(0)).cast(
        "long"
    )
    targets = _allocate_budget(doc_sizes, weights, budget_share, max_copies)
    targets = scratch.table(
        targets.withColumns({"passes": passes, "wanted": remainder})
    )
    thresholds = _find_sampling_thresholds(
        doc_sizes.filter("size > 0"), targets.filter("wanted > 0"), scratch
    )
    return checkpointed(
        targets.drop("wanted")
        .join(thresholds, "group", "left")
        .fillna({"threshold": 0})
    )


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling. The unpartitioned windows see only one row per source.

    Sources reach their caps in order of size per weight. Assuming all earlier sources are capped, each row
    gives a rate of words per unit weight for the remaining ones. The highest rate exhausts the budget.
    """
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        try_divide("source_size", weight).asc_nulls_last(), "group"
    )
    capped_words = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(budget_share) - capped_words
    )
    rates = sources.withColumn(
        "rate",
        when(
            weight > 0, remaining_budget / greatest(remaining_weight, weight)
        ).otherwise(0.0),
    )
    target = least(cap, weight * F.max("rate").over(global_window))
    return rates.select("group", "source_size", target.alias("target"))


def _find_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Find, for each source, the position below which the total word count is closest to ``wanted``."""
    search_ranges = targets.select(
        "group", "wanted", lit(0).alias("low"), lit(1 << _POSITION_BITS).alias("high")
    )
    for shift in range(_POSITION_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        docs_in_range = join_lookup(
            doc_sizes, search_ranges, ["group"], "position", "inner"
        ).filter("position BETWEEN low AND high")
        histogram = docs_in_range.groupBy(
            "group", "wanted", shiftright("position", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("group").orderBy("bucket")
        ) - col("words")
        remainders = histogram.select(
            "group",
            (col("wanted") - preceding_words).alias("wanted"),
            "low",
            "high",
            "words",
        )
        search_ranges = scratch.table(
            remainders.filter("wanted >= 0 AND wanted < words")
        )
        if search_ranges.filter("low < high").isEmpty():
            break
    return search_ranges.selectExpr(
        "group", "low + if(2 * wanted >= words, 1, 0) AS threshold"
    )
