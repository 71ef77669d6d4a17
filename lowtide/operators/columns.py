"""Column selection, casting, schema alignment and reshaping for wide tables. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from pyspark.sql.types import DataType, StructField, StructType

from lowtide.functions import fields, sql
from lowtide.functions.constants import literal_element_at
from lowtide.runtime.sizing import collect_bounded
from lowtide.schema import DICTIONARY_TYPES, ID, LABEL, feature_columns

MAX_COLUMNS = 10_000

# Narrow enough for whole-stage code generation, which Spark turns off beyond 100 fields.
COLUMNS_PER_SCAN = 24


def normalize_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase the column names, then apply ``renames`` case-insensitively."""
    lookup = {old.lower(): new for old, new in (renames or {}).items()}
    names = [lookup.get(name.lower(), name.lower()) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Fail fast if ``df`` lacks a required column. ``description`` identifies the table in the error."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Columns missing from {description}: {', '.join(missing)}")


def schema_diff(left_df: DataFrame, right_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the feature columns found only in ``left_df`` and those found only in ``right_df``."""
    left = feature_columns(left_df)
    right = feature_columns(right_df)
    return [name for name in left if name not in right], [
        name for name in right if name not in left
    ]


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select the id, the given features in order, and the label, which is null if ``df`` has none."""
    require_columns(df, features, "the snapshots to score")
    label = f"int({LABEL if LABEL in df.columns else 'NULL'})"
    return df.selectExpr(ID, *map(sql.quoted, features), sql.alias(label, LABEL))


def align_columns(df: DataFrame, reference: DataFrame, fill: int = 0) -> DataFrame:
    """Align ``df`` to the features of ``reference``, setting missing ones to ``fill`` and dropping extras."""
    present = set(df.columns)
    types = dict(reference.dtypes)
    aligned = [
        (
            sql.quoted(name)
            if name in present
            else sql.alias(f"CAST({fill:d} AS {types[name]})", name)
        )
        for name in feature_columns(reference)
    ]
    return df.selectExpr(ID, *aligned)


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace multiple columns in place with SQL expressions, in a single projection."""
    return df.selectExpr(
        *(sql.alias(exprs[c], c) if c in exprs else sql.quoted(c) for c in df.columns)
    )


def union_tables(**tables: DataFrame) -> DataFrame:
    """Union the tables by column name, with each one's keyword as ``source_table``. Missing columns are null."""
    tagged = [
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def dictionary_schema(dictionary: DataFrame) -> StructType:
    """Build the schema declared by a data dictionary, with each column's feature group as metadata."""
    entries = dictionary.select(
        "column_no", "column_name", "data_type", "feature_group"
    )
    return StructType(
        [
            StructField(
                name, DICTIONARY_TYPES[data_type], metadata={"feature_group": group}
            )
            for _, name, data_type, group in sorted(
                collect_bounded(entries, MAX_COLUMNS, "dictionary entries")
            )
        ]
    )


def conform_to_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Cast and reorder columns to match the data dictionary. Missing columns and invalid values become null."""
    schema = dictionary_schema(dictionary)
    present = set(df.columns)
    actual_types = {field.name: field.dataType for field in df.schema}
    to_cast = StructType(
        [field for field in schema if actual_types.get(field.name) != field.dataType]
    )
    keep = [name for name in schema.names if name not in to_cast.names]
    strings = [
        f"string({sql.quoted(name) if name in present else 'NULL'})"
        for name in to_cast.names
    ]
    typed = parse_fields(
        df.selectExpr(*map(sql.quoted, keep), sql.alias(sql.array(strings), "fields")),
        to_cast,
        keep,
    )
    return typed.to(schema)


def parse_fields(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``fields``, an array with one string per column of ``schema``, into typed columns.

    Fields of the same type share one parsing expression, so the plan does not grow with the table's width.
    """
    types = [field.dataType for field in schema]

    def parse_type(data_type: DataType) -> Column:
        type_mask = [other == data_type for other in types]
        strings = F.filter(
            "fields",
            lambda _, position: literal_element_at(type_mask, position, "boolean"),
        )
        return transform(
            strings, lambda text: fields.cast_field(text, data_type)
        ).alias(f"_{data_type.typeName()}")

    passthrough = [sql.quoted(name) for name in keep]
    columns = [
        sql.alias(
            f"get(_{field.dataType.typeName()}, {types[:position].count(field.dataType)})",
            field.name,
        )
        for position, field in enumerate(schema)
    ]
    return df.select(*passthrough, *map(parse_type, dict.fromkeys(types))).selectExpr(
        *passthrough, *columns
    )


def melt(
    df: DataFrame,
    values: Sequence[str],
    keep: Sequence[str] = (),
    per_scan: int = COLUMNS_PER_SCAN,
) -> DataFrame:
    """Unpivot the SQL expressions in ``values`` into rows of ``keep``, ``position`` and ``value``.

    The expressions are split across several narrow scans. On a columnar source these read no more data
    than one wide scan, but retain vectorization and code generation, which is several times faster.
    """

    def melt_chunk(start: int) -> DataFrame:
        chunk = sql.array(values[start : start + per_scan])
        exploded = df.selectExpr(*keep, f"posexplode({chunk}) AS (position, value)")
        return exploded.selectExpr(*keep, f"position + {start} AS position", "value")

    return reduce(DataFrame.union, map(melt_chunk, range(0, len(values), per_scan)))


def melt_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the finite values of numeric columns into ``position`` in ``columns`` and a double ``value``."""
    return melt(
        df, [sql.as_double(name) for name in columns] or [sql.number(None)]
    ).filter(sql.is_finite("value"))
