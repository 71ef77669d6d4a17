"""A logistic model stored as a table of terms, applied with built-in expressions only."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, substr, substring_index, when

from lowtide.functions import sql
from lowtide.functions.scores import balanced_sum, predicted_label, sigmoid
from lowtide.operators.columns import MAX_COLUMNS
from lowtide.operators.encoding import MAX_INLINE_LEVELS, Encoding
from lowtide.runtime.sizing import (
    collect_bounded,
    collect_if_small,
    create_small_dataframe,
)
from lowtide.schema import categorical_columns, numeric_columns
from lowtide.sources.tables import write_table

INTERCEPT = "intercept"

_SCHEMA = (
    "feature string, fill_value double, center double, spread double, weight double"
)
_EFFECT = "__effect"

# Terms are scaled by this factor before summing, so that huge values of opposite sign cancel
# instead of overflowing into NaN. It is a power of two, so other results are unaffected.
_HEADROOM = 2.0**-64


class Term(NamedTuple):
    """A model term that adds ``weight * (x - center) / spread`` to the log odds.

    If ``feature`` names a numeric column, x is its value, or ``fill_value`` where that is not finite.
    For ``column=level``, x is 1 where the categorical column equals the level and 0 elsewhere. For any
    other feature, such as the intercept, x is always ``fill_value``.
    """

    feature: str
    fill_value: float
    center: float
    spread: float
    weight: float

    def at(self, x: float) -> float:
        """Return the term's contribution to the log odds for the value ``x``."""
        return (x - self.center) * (self.weight / self.spread)


@dataclass(frozen=True)
class Scorecard:
    """A logistic model together with the imputation, encoding and scaling of its inputs.

    Each of the ``terms`` becomes an expression. The number of categorical terms grows with the data, so
    at high cardinality they stay in the ``levels`` lookup table instead.
    """

    terms: tuple[Term, ...]
    levels: DataFrame | None = None

    @classmethod
    def from_table(cls, table: DataFrame) -> Scorecard:
        """Load a scorecard. Its terms are sorted, so the table's row order cannot affect a score."""
        table = table.select(*Term._fields)
        is_level = col("feature").contains("=")
        levels = None
        rows = collect_if_small(table, MAX_INLINE_LEVELS)
        if rows is None:
            rows, levels = collect_bounded(
                table.filter(~is_level), MAX_COLUMNS, "numeric terms"
            ), table.filter(is_level)
        return cls(tuple(sorted(Term(*row) for row in rows)), levels)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a DataFrame with one row per term."""
        terms = create_small_dataframe(spark, self.terms, _SCHEMA)
        return terms if self.levels is None else terms.union(self.levels)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the scorecard to ``path`` and return the stored table."""
        return write_table(self.table(spark), path)

    def with_weights(self, weights: list[float]) -> Scorecard:
        """Return a scorecard with the same ``terms`` and the given weights."""
        return Scorecard(
            tuple(
                term._replace(weight=float(w))
                for term, w in zip(self.terms, weights, strict=True)
            )
        )

    def contributions(self, snapshots: DataFrame) -> list[Column]:
        """Build an expression over ``snapshots`` for each term's contribution to the log odds."""
        numeric = set(numeric_columns(snapshots))
        categorical = set(categorical_columns(snapshots))

        def build_contribution(term: Term) -> Column:
            if term.feature in numeric:
                x = sql.as_double(term.feature)
                scaled = f"({x} - {sql.number(term.center)}) * {sql.number(term.weight / term.spread)}"
                return expr(
                    f"if({sql.is_finite(x)}, {scaled}, {sql.number(term.at(term.fill_value))})"
                )
            column, has_level, level = term.feature.partition("=")
            if has_level and column in categorical:
                return when(col(sql.quoted(column)) == level, term.at(1.0)).otherwise(
                    term.at(0.0)
                )
            return lit(term.at(term.fill_value))

        return [build_contribution(term) for term in self.terms]

    def level_effects(
        self, snapshots: DataFrame
    ) -> tuple[DataFrame, float, dict[str, Column]]:
        """Look up each row's categorical effects in the ``levels`` table.

        Returns the snapshots with helper columns, the log-odds offset when all one-hot flags are 0, and
        for each categorical column the effect of the row's level relative to that offset.
        """
        if self.levels is None:
            return snapshots, 0.0, {}
        categorical = categorical_columns(snapshots)
        column = substring_index("feature", "=", 1)
        slope = col("weight") / col("spread")
        x = when(column.isin(categorical), 0.0).otherwise(col("fill_value"))
        offset = self.levels.agg(F.sum((x - col("center")) * slope)).first()[0] or 0.0
        level = substr("feature", length(column) + 2)
        effects = self.levels.select(
            column.alias("column_name"), level.alias("level_name"), slope.alias("value")
        )
        encoded = Encoding(
            effects, dict.fromkeys(categorical, 0.0), missing=None
        ).apply(snapshots, _EFFECT)
        return (
            encoded,
            offset,
            {name: col(sql.quoted(name + _EFFECT)) for name in categorical},
        )

    def transform(self, snapshots: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the 0/1 flag ``predicted``."""
        encoded, offset, effects = self.level_effects(snapshots)
        scaled = self.with_weights([term.weight * _HEADROOM for term in self.terms])
        log_odds = balanced_sum(
            [
                balanced_sum(scaled.contributions(snapshots)) / _HEADROOM + offset,
                *effects.values(),
            ]
        )
        scored = encoded.withColumn("probability", sigmoid(log_odds)).drop(
            *(name + _EFFECT for name in effects)
        )
        return scored.withColumn("predicted", predicted_label(col("probability")))
