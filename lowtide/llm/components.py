"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from lowtide.llm.groups import find_hot_keys, with_group_aggregates
from lowtide.llm.scratch import CorpusScratch


def connected_components(edges: DataFrame, scratch: CorpusScratch) -> DataFrame:
    """Map each vertex ``id`` to its ``component``, identified by the component's minimum id.

    ``edges`` has two id columns in either order; self-loops, duplicates and nulls are ignored. The minimum
    vertex of each component is omitted from the result. Iteration continues until every component is a
    star. Each iteration is materialized, so executor loss only recomputes part of one iteration.
    """
    valid_edges = edges.toDF("a", "b").filter("a <> b")
    directed_edges = scratch.shuffled(
        valid_edges.select(
            greatest("a", "b").alias("id"), least("a", "b").alias("other")
        )
    )
    while True:
        # Large-star preserves each vertex's number of smaller neighbours, so the hot keys are unchanged.
        directed_edges = scratch.shuffled(
            _small_star(
                _large_star(directed_edges), find_hot_keys(directed_edges, "id")
            ).distinct()
        )
        if directed_edges.filter("NOT was_in_star").isEmpty():
            return directed_edges.select("id", col("other").alias("component"))


def _large_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of its neighbourhood, including itself."""
    symmetric_edges = directed_edges.select("id", "other").union(
        directed_edges.select("other", "id")
    )
    larger_neighbours = with_group_aggregates(
        symmetric_edges, "id", lowest=F.min("other")
    ).filter("other > id")
    return larger_neighbours.select(
        "other", least("id", "lowest"), expr("id < lowest")
    ).toDF("id", "other", "was_in_star")


def _small_star(directed_edges: DataFrame, hot_keys: pa.Table) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    return with_group_aggregates(
        directed_edges, "id", hot_keys, lowest=F.min("other")
    ).selectExpr(
        "if(other = lowest, id, other) AS id",
        "lowest AS other",
        "was_in_star AND other = lowest AS was_in_star",
    )
