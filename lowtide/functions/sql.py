"""SQL expression string builders for projections over hundreds of columns.

A feature table needs tens of thousands of expression nodes. SQL strings cost one JVM call per column,
whereas ``Column`` objects would cost one per node. Unless stated otherwise, arguments and results are
SQL strings for use with ``selectExpr``. String values from the data are never passed to these builders.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def alias(expr: str, column: str) -> str:
    """Alias ``expr`` to the given column name."""
    return f"{expr} AS {quoted(column)}"


def as_double(column: str) -> str:
    """Cast the named column to double."""
    return f"double({quoted(column)})"


def number(value: float | None) -> str:
    """Format a Python number as a double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(exprs: Iterable[str]) -> str:
    """Build an array from the expressions."""
    return f"array({', '.join(exprs)})"


def struct(**fields: str) -> str:
    """Build a struct with the given field names."""
    return f"struct({', '.join(alias(expr, name) for name, expr in fields.items())})"


def is_finite(expr: str) -> str:
    """Check whether ``expr`` is finite. NaN gives false, as Spark orders it above infinity; null gives null."""
    return f"(abs({expr}) < double('inf'))"


def finite_or(expr: str, fallback: str = "NULL") -> str:
    """Return ``expr`` if it is finite, otherwise ``fallback``."""
    return f"if({is_finite(expr)}, {expr}, {fallback})"


def fill_non_finite(expr: str, fill: float | None = None) -> str:
    """Like ``finite_or``, but reference ``expr`` only once, which halves the generated code.

    Modulo infinity leaves finite values unchanged and turns non-finite values into NaN.
    """
    result = nan_as_null(f"({expr}) % double('inf')")
    return result if fill is None else f"coalesce({result}, {number(fill)})"


def nan_as_null(expr: str) -> str:
    """Replace NaN with null, since Spark does not treat NaN as missing."""
    return f"nanvl({expr}, double(NULL))"


def safe_divide(numerator: str, denominator: str, smoothing: float = 1.0) -> str:
    """Compute ``numerator / (|denominator| + smoothing)``, which stays finite and stable for inactive months."""
    return f"({numerator} / (abs({denominator}) + {number(smoothing)}))"


def row_sum(exprs: Sequence[str]) -> str:
    """Sum across columns, treating null as 0."""
    return "(" + (" + ".join(f"coalesce({expr}, 0D)" for expr in exprs) or "0D") + ")"


def row_count(exprs: Sequence[str]) -> str:
    """Count the non-null values across columns, as a double."""
    return (
        "("
        + (" + ".join(f"double({expr} IS NOT NULL)" for expr in exprs) or "0D")
        + ")"
    )


def row_mean(exprs: Sequence[str]) -> str:
    """Average the non-null values across columns, or return null if there are none."""
    return f"try_divide({row_sum(exprs)}, {row_count(exprs)})"


def row_stddev(exprs: Sequence[str], mean: str, count: str) -> str:
    """Compute the row-wise sample standard deviation given ``mean`` and ``count``; null for fewer than two values."""
    sum_of_squares = row_sum([f"pow({expr} - {mean}, 2D)" for expr in exprs])
    return f"sqrt({sum_of_squares} / if({count} > 1D, {count} - 1D, double(NULL)))"
