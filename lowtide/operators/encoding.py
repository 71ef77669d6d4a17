"""Ordinal, target and one-hot encoding of categorical features.

Levels are matched exactly and sorted by code point. They are fitted on the training table only, so a
level is encoded the same way in every table. An encoding is a lookup table: it is inlined as a map
literal at low cardinality, and otherwise stays distributed and is joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    substr,
    try_element_at,
    xxhash64,
)

from lowtide.functions import sql
from lowtide.functions.constants import collection_literal
from lowtide.operators.cleaning import fill_categories
from lowtide.operators.joins import join_lookup
from lowtide.operators.ordering import add_row_number
from lowtide.runtime.sizing import collect_if_small, create_small_dataframe
from lowtide.runtime.workspace import checkpointed
from lowtide.schema import (
    ID,
    LABEL,
    UNKNOWN_CATEGORY,
    categorical_columns,
    feature_columns,
)

MAX_INLINE_LEVELS = 500
RATE_FOLDS = 5


@dataclass(frozen=True)
class Encoding:
    """A mapping from ``column_name`` and ``level_name`` to ``value``, with per-column defaults for ``unseen`` levels.

    Null is treated as the level ``missing``, or as an unseen level if ``missing`` is None.
    """

    levels: DataFrame
    unseen: Mapping[str, float]
    missing: str | None = UNKNOWN_CATEGORY

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Encode the columns in place, or as new columns if a suffix is given."""
        value_type = self.levels.schema["value"].dataType.simpleString()
        collected = collect_if_small(self.levels, MAX_INLINE_LEVELS)
        temp_columns, encoded = [], {}
        for index, (column, default) in enumerate(self.unseen.items()):
            level = coalesce(col(sql.quoted(column)), lit(self.missing))
            if collected is not None:
                mapping = {
                    row.level_name: row.value
                    for row in collected
                    if row.column_name == column
                }
                value = try_element_at(
                    collection_literal(mapping, f"map<string,{value_type}>"), level
                )
            else:
                key_col = f"_level{index}"
                value_col = f"_value{index}"
                lookup = self.levels.filter(col("column_name") == column).select(
                    "level_name", "value"
                )
                df = join_lookup(
                    df.withColumn(key_col, level),
                    lookup.toDF(key_col, value_col),
                    [key_col],
                    spread_by=ID,
                )
                temp_columns += [key_col, value_col]
                value = col(value_col)
            encoded[column + suffix] = coalesce(value, lit(default).cast(value_type))
        return df.withColumns(encoded).drop(*temp_columns)


def melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into rows of ``keep``, ``column_name`` and ``level_name``."""
    structs = [
        struct(lit(column), col(sql.quoted(column)).cast("string"))
        for column in columns
    ]
    return df.select(
        *keep,
        inline(
            array(*structs).cast("array<struct<column_name:string,level_name:string>>")
        ),
    )


def _index_levels(
    train: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Mapping[str, int]]:
    """Return the non-null levels with their sorted index as ``value``, and each column's cardinality."""
    levels = melt_categories(train, columns).dropna().distinct()
    collected = collect_if_small(levels, MAX_INLINE_LEVELS)
    if collected is None:
        indexed = add_row_number(levels, "column_name", "level_name", "value")
        counts = Counter(dict(indexed.groupBy("column_name").count().collect()))
        return indexed.withColumn("value", col("value").cast("int")), counts
    counts, rows = Counter(), []
    for column, level in sorted(collected):
        rows.append((column, level, counts[column]))
        counts[column] += 1
    return (
        create_small_dataframe(
            train.sparkSession, rows, "column_name string, level_name string, value int"
        ),
        counts,
    )


def fit_ordinal_encoding(train: DataFrame, columns: Sequence[str]) -> Encoding:
    """Map each level to its index among the sorted training levels. Unseen levels get the next index."""
    levels, counts = _index_levels(fill_categories(train, columns), columns)
    return Encoding(levels, {column: counts[column] for column in columns})


def fit_target_encoding(
    train: DataFrame, columns: Sequence[str], smoothing: float = 1.0
) -> Encoding:
    """Map each level to its training stress rate, shrunk towards the overall rate by ``smoothing`` pseudo-counts.

    Sorting levels by this rate lets a tree treat them as unordered: any good grouping takes a single split.
    """
    prior = train.agg(avg(LABEL)).first()[0]
    rate = (F.sum(LABEL) + smoothing * lit(prior)) / (count("*") + smoothing)
    melted = melt_categories(fill_categories(train, columns), columns, [LABEL])
    levels = melted.groupBy("column_name", "level_name").agg(rate.alias("value"))
    collected = collect_if_small(levels, MAX_INLINE_LEVELS)
    schema = "column_name string, level_name string, value double"
    levels = (
        checkpointed(levels)
        if collected is None
        else create_small_dataframe(train.sparkSession, collected, schema)
    )
    return Encoding(levels, dict.fromkeys(columns, prior))


def with_out_of_fold_rates(
    train: DataFrame, columns: Sequence[str], suffix: str, smoothing: float = 1.0
) -> DataFrame:
    """Add out-of-fold target encodings to the training rows, smoothed as in ``fit_target_encoding``.

    This avoids target leakage: a rare level's in-sample rate mostly reflects its own rows' labels, so a tree
    would overfit to it.
    """
    prior = train.agg(avg(LABEL)).first()[0]
    fold = pmod(xxhash64(ID), lit(RATE_FOLDS))
    keys = {
        c + suffix: concat(fold, coalesce(col(sql.quoted(c)), lit(UNKNOWN_CATEGORY)))
        for c in columns
    }
    keyed = train.withColumns(keys)
    grouped = melt_categories(keyed, list(keys), [LABEL]).groupBy(
        "column_name", "level_name"
    )
    counts = grouped.agg(F.sum(LABEL).alias("positives"), count("*").alias("rows"))
    level_window = Window.partitionBy("column_name", substr("level_name", lit(2)))
    oof_positives, oof_count = (
        F.sum(name).over(level_window) - col(name) for name in ("positives", "rows")
    )
    rate = (oof_positives + smoothing * lit(prior)) / (oof_count + smoothing)
    levels = checkpointed(
        counts.select("column_name", "level_name", rate.alias("value"))
    )
    return Encoding(levels, dict.fromkeys(keys, prior)).apply(keyed)


def one_hot_encode(
    train: DataFrame, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (ID,)
) -> DataFrame:
    """One-hot encode as a 0/1 ``flag`` per row and ``flag_name``, dropping each column's first training level.

    The result is in long format because levels may differ only in case, which column names cannot. Null,
    the first level and unseen levels encode as all zeros. ``keep`` must include the id.
    """
    levels, _ = _index_levels(train, columns)
    flags = levels.filter("value > 0").select(
        "column_name", col("level_name").alias("flagged_level")
    )
    joined = join_lookup(
        melt_categories(df, columns, keep),
        flags,
        ["column_name"],
        spread_by=ID,
        how="inner",
    )
    return joined.select(
        *keep,
        concat_ws("_", "column_name", "flagged_level").alias("flag_name"),
        col("level_name").eqNullSafe(col("flagged_level")).cast("int").alias("flag"),
    )


def assemble_features(train: DataFrame, df: DataFrame) -> DataFrame:
    """Assemble each row's training features into a ``features`` array, with categories ordinal-encoded.

    The column's metadata lists the ``feature_names`` and the ``categorical_positions``.
    """
    names = feature_columns(train)
    categorical = categorical_columns(train)
    metadata = {
        "feature_names": names,
        "categorical_positions": [names.index(column) for column in categorical],
    }
    passthrough = [sql.quoted(column) for column in df.columns if column not in names]
    encoded = fit_ordinal_encoding(train, categorical).apply(df)
    features = expr(
        sql.array(sql.finite_or(sql.as_double(name), sql.number(0)) for name in names)
    )
    return encoded.select(*passthrough, features.alias("features", metadata=metadata))
