"""Near-duplicate clustering with MinHash LSH.

1. Texts with identical shingle sets are linked up front, and only the smallest id is processed further.
2. Each text is hashed to one bucket per band. Buckets with the same minimum id form a *candidate group*
   (the ``circle`` column), so two texts that collide in any band share a group.
3. Each group is shuffled to one task, which compares signatures and then full shingle sets, and emits at
   most one edge per text. Candidate pairs are never materialized.
4. A group too large for one task is split into overlapping blocks that all contain its most representative
   text, which connects a large cluster of near duplicates with linear work. Only the texts outside its
   largest component (the *core*) are then compared blockwise with the whole group, so no edge is lost.
5. If there are many non-core texts, prefix filtering (Xiao et al., 2008) first regroups the texts by their
   rarest shingles, one of which any two similar texts share. This prunes texts that only resemble a cluster.
6. The large-star/small-star algorithm computes connected components from the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from lowtide.llm.batches import Columns, explode_texts, map_texts, split_batches
from lowtide.llm.components import connected_components
from lowtide.llm.documents import DOC_ID, TEXT, filter_kept_documents, clean_text
from lowtide.llm.groups import with_group_aggregates
from lowtide.llm.minhash import MinHash, hash_shingle_sets
from lowtide.llm.scratch import CorpusScratch
from lowtide.llm.text_joins import join_texts
from lowtide.llm.words import to_list_array, parent_indices
from lowtide.operators.joins import join_lookup
from lowtide.runtime.session import register_pickle_by_value, get_shuffle_partitions
from lowtide.runtime.workspace import checkpointed

register_pickle_by_value(__name__)

TEXTS_PER_BLOCK = 256
# Shingles per slot of block capacity, so a long text occupies several slots.
_SHINGLES_PER_SLOT = 4_000
_LINKS_PER_BATCH = 10_000
_CELL_KEYS = ("circle", "block", "partner_block")
_MEMBER_COLUMNS = ("circle", "id", "component", "places")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their shingle sets meet the similarity threshold. ``component_id`` is the smallest id
    in the connected component, and that document is kept. ``block_texts`` bounds task memory without losing matches.

    A null or wordless text has no shingles and is never linked. A row with a null id is never linked either,
    and is kept with a null component. Rows that share an id count as one document and get the same result.
    Texts are never truncated, and other columns are ignored.
    """
    with CorpusScratch(docs) as scratch:
        texts = docs.select(col(DOC_ID).cast("long").alias("id"), TEXT)
        clusters = cluster_similar_texts(texts, minhash, scratch, block_texts)
        report = clusters.withColumn("kept", col("id").eqNullSafe(col("component")))
        return checkpointed(report.toDF(DOC_ID, "n_shingles", "component_id", "kept"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns. Repeated rows are deduplicated."""
    keep_flags = find_near_duplicates(docs, minhash).select(
        col(DOC_ID).alias("key"), "kept"
    )
    return filter_kept_documents(docs, keep_flags, col(DOC_ID).cast("long"))


def cluster_similar_texts(
    texts: DataFrame,
    minhash: MinHash,
    scratch: CorpusScratch,
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Cluster a table of ``id`` and ``text``, returning ``id``, ``n_shingles`` and ``component`` for each row."""
    sketches = scratch.table(_compute_sketches(texts, minhash))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    by_digest = scratch.shuffled(
        with_group_aggregates(valid_sketches, "digest", first_id=F.min("id")).drop(
            "digest"
        )
    )
    members = _build_candidate_groups(by_digest.filter("id = first_id"), scratch)

    edges = _links_within_cells(
        _assign_overlapping_cells(members, block_texts), texts, minhash, scratch
    )
    components = connected_components(
        edges.union(by_digest.select("id", "first_id")), scratch
    )

    oversized = members.filter(col("circle_places") > block_texts)
    if not oversized.isEmpty():
        oversized = scratch.shuffled(_with_component(oversized, components))
        cells = _assign_non_core_cells(
            _find_unresolved_groups(oversized, texts, minhash, block_texts, scratch),
            block_texts,
            scratch,
        )
        missed_edges = scratch.shuffled(
            _links_within_cells(cells, texts, minhash, scratch)
        )
        if not missed_edges.isEmpty():
            components = connected_components(components.union(missed_edges), scratch)
    return _with_component(sketches.select("id", "n_shingles"), components)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        shingles, bounds = minhash.shingle_sets(batch)
        keys = minhash.band_keys(minhash.signatures(shingles, bounds))
        buckets = to_list_array(keys.ravel(), np.arange(len(batch) + 1) * minhash.bands)
        return np.diff(bounds), hash_shingle_sets(shingles, bounds), buckets

    return map_texts(
        texts,
        ["id"],
        sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _build_candidate_groups(sketches: DataFrame, scratch: CorpusScratch) -> DataFrame:
    """Return each colliding text's ``id``, group (``circle``), slots (``places``) and group slots (``circle_places``).

    ``collisions`` is the total size of the text's buckets within the group.
    """
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    bucketed = sketches.select("id", slots, explode("buckets").alias("bucket"))
    aggregates = {"circle": F.min("id"), "last": F.max("id"), "size": count("*")}
    colliding = with_group_aggregates(bucketed, "bucket", **aggregates).filter(
        "circle < last"
    )
    members = scratch.shuffled(
        colliding.groupBy("circle", "id", "places").agg(
            F.sum("size").alias("collisions")
        )
    )
    return scratch.shuffled(
        with_group_aggregates(members, "circle", circle_places=F.sum("places"))
    )


def _assign_overlapping_cells(members: DataFrame, block_texts: int) -> DataFrame:
    """Assign a small group to one cell, and each text of a large group to two random cells so that they overlap.

    The text with the most collisions is replicated to every cell, as edited copies may match only their original.
    """
    group_size = col("circle_places")
    num_blocks = when(group_size <= block_texts, 1).otherwise(
        ceil(2 * group_size / block_texts)
    )
    assigned_block = explode(
        array_distinct(
            array(_random_block(num_blocks, 1), _random_block(num_blocks, 2))
        )
    )
    oversized = members.filter(group_size > block_texts).withColumn(
        "total", F.sum("collisions").over(Window.partitionBy("id"))
    )
    representatives = oversized.groupBy("circle", group_size).agg(
        F.max(struct("total", "id"))["id"].alias("id")
    )
    replicated = representatives.select(
        "id", "circle", explode(sequence(lit(0), num_blocks - 1))
    )
    cells = members.select("id", "circle", assigned_block.alias("block")).union(
        replicated
    )
    return cells.withColumns({"component": col("id"), "partner_block": col("block")})


def _find_unresolved_groups(
    oversized: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_texts: int,
    scratch: CorpusScratch,
) -> DataFrame:
    """Return groups covering all edges still missing from oversized groups; no such edge has both ends ``in_core``."""
    members = _with_core_flag(oversized, array("component"), scratch)
    to_compare = members.filter(col("outer_places") <= block_texts)
    to_regroup = members.filter(col("outer_places") > block_texts)
    if to_regroup.isEmpty():
        return to_compare.select(*_MEMBER_COLUMNS, "in_core")

    distinct_members = scratch.shuffled(
        to_regroup.groupBy("id", "component").agg(F.max("places").alias("places"))
    )
    prefix_groups = _group_by_rare_shingles(
        join_texts(texts, distinct_members, "id", TEXT, "inner"), minhash, scratch
    )
    # Like texts in one component, ``is_guest`` texts need no comparison with each other, so they share a null subgroup.
    buckets = _with_core_flag(
        prefix_groups,
        expr("if(is_guest, array(component, NULL), array(component))"),
        scratch,
    )
    buckets = scratch.shuffled(
        buckets.select(*_MEMBER_COLUMNS, "in_core").withColumnRenamed(
            "circle", "bucket"
        )
    )
    groups = with_group_aggregates(
        buckets, "bucket", circle=F.min(when(~col("in_core"), col("id")))
    )
    regrouped = groups.groupBy(*_MEMBER_COLUMNS).agg(
        bool_and("in_core").alias("in_core")
    )
    return scratch.shuffled(
        to_compare.select(*_MEMBER_COLUMNS, "in_core").union(regrouped)
    )


def _with_core_flag(
    members: DataFrame, subgroups: Column, scratch: CorpusScratch
) -> DataFrame:
    """Add ``in_core``, which is true if any of a text's ``subgroups`` is the largest in its group.

    Also adds ``outer_places``, the group's slot count outside that core. Groups with no non-core texts are dropped.
    """
    sizes = members.select(
        "circle", "places", posexplode(subgroups).alias("number", "part")
    ).groupBy("circle", "part")
    sizes = sizes.agg(
        F.sum("places").alias("places"),
        expr("sum(if(number = 0, places, 0)) AS counted_once"),
    )
    cores = sizes.groupBy("circle").agg(
        F.max(struct("places", "part"))["part"].alias("core"),
        (F.sum("counted_once") - F.max("places")).alias("outer_places"),
    )
    joined = join_lookup(
        members,
        scratch.shuffled(cores.filter("outer_places > 0")),
        ["circle"],
        "id",
        "inner",
    )
    return joined.withColumn(
        "in_core", exists(subgroups, lambda subgroup: subgroup.eqNullSafe(col("core")))
    )


def _group_by_rare_shingles(
    texts: DataFrame, minhash: MinHash, scratch: CorpusScratch
) -> DataFrame:
    """Apply prefix filtering so any two similar texts share a group in which the smaller is not flagged ``is_guest``.

    That group is keyed by their rarest shared shingle and the smaller text's size. Their overlap is at most ``rest``,
    the number of shingles from that one on, so a text joins a group only if that bound can meet the threshold.
    """

    def explode_shingles(batch: pa.Array) -> Columns:
        shingles, bounds = minhash.shingle_sets(batch)
        row_idx = parent_indices(np.diff(bounds))
        return row_idx, shingles.view(np.int64), np.diff(bounds)[row_idx]

    def can_meet_threshold(other_size_col: str) -> Column:
        union = col("size") + col(other_size_col) - col("rest")
        return (
            col("rest") * minhash.ratio.denominator >= union * minhash.ratio.numerator
        )

    passthrough_cols = ["id", "component", "places", xxhash64(TEXT).alias("text_hash")]
    shingles = scratch.table(
        explode_texts(
            texts, passthrough_cols, explode_shingles, "shingle bigint, size bigint"
        )
    )
    frequency_window = Window.partitionBy("id", "text_hash").orderBy(
        desc("holders"), "shingle"
    )
    with_doc_freq = with_group_aggregates(shingles, "shingle", holders=count("*"))
    ranked = with_doc_freq.withColumn(
        "rest", dense_rank().over(frequency_window).cast("long")
    )
    prefix_shingles = scratch.shuffled(
        ranked.filter((col("holders") > 1) & can_meet_threshold("rest")).drop(
            "text_hash", "holders"
        )
    )
    sizes = prefix_shingles.groupBy("shingle").agg(
        collect_set(when(can_meet_threshold("size"), col("size"))).alias("sizes"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    group_keys = scratch.shuffled(
        sizes.filter("is_mixed").select("shingle", explode("sizes").alias("host_size"))
    )
    candidates = join_lookup(
        prefix_shingles, group_keys, ["shingle"], "id", "inner"
    ).filter("host_size <= size")
    candidates = candidates.withColumn("rest", least("rest", "host_size")).filter(
        can_meet_threshold("host_size")
    )
    members = candidates.withColumns(
        {
            "circle": xxhash64("shingle", "host_size"),
            "is_guest": expr("host_size < size"),
        }
    )
    return scratch.shuffled(members.select(*_MEMBER_COLUMNS, "is_guest"))


def _assign_non_core_cells(
    members: DataFrame, block_texts: int, scratch: CorpusScratch
) -> DataFrame:
    """Assign cells so that each non-core text is compared with every text in its group.

    Non-core texts occupy the first blocks and core texts the rest. A cell pairs a non-core block with
    itself or a later block.
    """
    block_counts = members.groupBy("circle").agg(
        ceil(expr("sum(if(in_core, 0, places))") / block_texts).alias("outer_blocks"),
        ceil(expr("sum(if(in_core, places, 0))") / block_texts).alias("core_blocks"),
    )
    joined = join_lookup(
        members, scratch.shuffled(block_counts), ["circle"], "id", "inner"
    )
    non_core_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    in_core = col("in_core")
    assigned_block = when(
        in_core, non_core_blocks + _random_block(core_blocks, 3)
    ).otherwise(_random_block(non_core_blocks, 3))
    other_block = explode(
        sequence(
            lit(0),
            when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
        )
    )
    block_pairs = joined.select(
        "id",
        "component",
        "circle",
        assigned_block.alias("own"),
        other_block.alias("met"),
    )
    return block_pairs.selectExpr(
        "id",
        "component",
        "circle",
        "least(own, met) AS block",
        "greatest(own, met) AS partner_block",
    )


def _random_block(num_blocks: Column, salt: int) -> Column:
    return pmod(xxhash64("id", "circle", lit(salt)), num_blocks)


def _links_within_cells(
    cells: DataFrame, texts: DataFrame, minhash: MinHash, scratch: CorpusScratch
) -> DataFrame:
    """Repartition texts by cell and return edges between components that have similar texts in the same cell."""

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingles, bounds = minhash.shingle_sets(batch[TEXT])
            cell_keys = zip(*(batch[column].to_pylist() for column in _CELL_KEYS))
            shingle_sets = np.split(shingles, bounds[1:-1])
            yield from zip(
                cell_keys,
                batch["component"].to_pylist(),
                shingle_sets,
                minhash.signatures(shingles, bounds),
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, cell in groupby(iter_records(batches), itemgetter(0)):
            _, components, shingle_sets, signatures = zip(*cell)
            yield from minhash.spanning_links(
                components, shingle_sets, np.array(signatures)
            )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays(
                list(np.array(chunk, np.int64).T), ["id", "other"]
            )

    joined = join_texts(texts, scratch.table(cells), "id", TEXT, "inner")
    cell_texts = joined.select(*_CELL_KEYS, "component", clean_text().alias(TEXT))
    partitioned = cell_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *_CELL_KEYS
    ).sortWithinPartitions(*_CELL_KEYS)
    return partitioned.mapInArrow(iter_edge_batches, "id bigint, other bigint")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
