"""Data quality checks for snapshot values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lowtide.functions import sql
from lowtide.functions.constants import literal_element_at
from lowtide.operators.columns import COLUMNS_PER_SCAN, melt
from lowtide.schema import ACTIVITY_RATE, CHANNELS, ID, MONTHS, numeric_columns

_MEASURES = ("volume", "total", "highest", "parties")

# Each rule is (rule name, field to report the violation on, SQL predicate that is true on violation).
_CHANNEL_RULES = (
    *(("negative", measure, f"{measure} < 0") for measure in _MEASURES),
    ("highest_above_total", "highest", "highest > total"),
    ("parties_above_volume", "parties", "parties > volume"),
    ("value_without_volume", "total", "total > 0 AND volume = 0"),
)
_PROFILE_RULES = (
    ("negative", "age", "age < 0"),
    ("rate_range", "rate", "rate < 0 OR rate > 1"),
)


def find_violations(snapshots: DataFrame) -> DataFrame:
    """Return one row per id, ``column_name`` and violated ``rule_name``.

    NaN and infinite values violate only ``not_finite``. Nulls and missing columns violate no rules.
    """
    channel_month_groups = [
        channel.columns(month) for channel in CHANNELS for month in MONTHS
    ]
    profile_columns = ["age", ACTIVITY_RATE]
    covered_columns = {
        column
        for columns in [profile_columns, *channel_month_groups]
        for column in columns
    }
    other_groups = [
        [column]
        for column in numeric_columns(snapshots)
        if column not in covered_columns
    ]
    violations = _apply_rules(
        snapshots, _MEASURES, channel_month_groups, _CHANNEL_RULES
    )
    violations = violations.union(
        _apply_rules(snapshots, ["age", "rate"], [profile_columns], _PROFILE_RULES)
    )
    return (
        violations.union(_apply_rules(snapshots, ["number"], other_groups, ()))
        if other_groups
        else violations
    )


def _apply_rules(
    snapshots: DataFrame,
    fields: Sequence[str],
    column_groups: Sequence[Sequence[str]],
    rules: Sequence[tuple],
) -> DataFrame:
    """Apply the same rules to each column group, mapping its columns to ``fields`` by position."""
    existing_columns = set(snapshots.columns)
    structs = [
        sql.struct(
            **{
                field: sql.as_double(c) if c in existing_columns else sql.number(None)
                for field, c in zip(fields, group)
            }
        )
        for group in column_groups
    ]
    rules = [
        *rules,
        *(
            ("not_finite", field, f"NOT {sql.is_finite(f'value.{field}')}")
            for field in fields
        ),
    ]
    predicates = [predicate for _, _, predicate in rules]
    violations = (
        melt(snapshots, structs, [ID], COLUMNS_PER_SCAN // len(fields))
        .selectExpr(
            "*",
            *(sql.alias(sql.finite_or(f"value.{field}"), field) for field in fields),
        )
        .filter(" OR ".join(predicates))
        .selectExpr(
            ID, "position", f"posexplode({sql.array(predicates)}) AS (rule, is_broken)"
        )
        .filter("is_broken")
    )
    reported_columns = [
        group[fields.index(field)] for group in column_groups for _, field, _ in rules
    ]
    return violations.select(
        ID,
        literal_element_at(
            reported_columns, col("position") * len(rules) + col("rule")
        ).alias("column_name"),
        literal_element_at([name for name, _, _ in rules], "rule").alias("rule_name"),
    )
