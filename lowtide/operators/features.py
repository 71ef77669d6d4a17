"""Trend and cash-flow features of customer snapshots.

Columns that differ only in their month prefix form a family, such as ``deposit_volume``. Every
feature is computed across the months of one row, so no shuffle is needed, and the wide-format
operations also work on streams. Null and NaN are treated as missing and skipped. Infinities propagate
through the arithmetic, and non-finite results become null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import product, zip_longest

from pyspark.sql import DataFrame

from lowtide.functions import sql
from lowtide.functions.constants import literal_element_at
from lowtide.operators.columns import COLUMNS_PER_SCAN, melt
from lowtide.schema import CHANNELS, ID, MONTHS, numeric_columns

MIN_MONTHS = 3
RECENT_MONTHS = 3
MONTHLY_COLUMN = re.compile(r"m([1-6])_(.+)")
MONTH_COLUMNS = [f"m{month}" for month in MONTHS]

# The statistics of a monthly series, in output order.
STATISTICS = (
    "mean6",
    "std6",
    "min6",
    "max6",
    "m1_m6_diff",
    "recent3_mean",
    "old3_mean",
    "recent_old_gap",
    "recent_old_ratio",
)

# For each channel measure, the names of its monthly net flow and of its inflow-to-outflow ratio.
FLOWS = {
    "total_value": ("net_total_value", "inflow_to_outflow_value_ratio"),
    "volume": ("net_volume", "inflow_to_outflow_volume_ratio"),
}
FLOW_FAMILIES = [net for net, _ in FLOWS.values()] + [
    ratio for _, ratio in FLOWS.values()
]


def find_families(
    columns: Iterable[str], min_months: int = MIN_MONTHS
) -> dict[str, dict[int, str]]:
    """Group columns by family and month, newest month first. Families are in order of first appearance."""
    families: dict[str, dict[int, str]] = {}
    for match in filter(None, map(MONTHLY_COLUMN.fullmatch, columns)):
        families.setdefault(match[2], {})[int(match[1])] = match[0]
    return {
        name: dict(sorted(months.items()))
        for name, months in families.items()
        if len(months) >= min_months
    }


def statistic_columns(families: Iterable[str]) -> list[str]:
    """Return the names of the statistic columns that ``build_features`` creates for these families."""
    return [f"{family}__{statistic}" for family in families for statistic in STATISTICS]


def flow_columns(columns: Iterable[str]) -> dict[str, str]:
    """Build SQL for the monthly net flows and ratios, keyed by name. Months missing a channel are skipped."""
    present = set(columns)
    flows = {}
    for month, (measure, (net, ratio)) in product(MONTHS, FLOWS.items()):
        inputs = {
            f"m{month}_{channel.name}_{measure}": channel.inflow for channel in CHANNELS
        }
        if present.issuperset(inputs):
            inflow = sql.row_sum(
                [
                    _double_or_null(column)
                    for column, is_inflow in inputs.items()
                    if is_inflow
                ]
            )
            outflow = sql.row_sum(
                [
                    _double_or_null(column)
                    for column, is_inflow in inputs.items()
                    if not is_inflow
                ]
            )
            flows[f"m{month}_{net}"] = f"({inflow} - {outflow})"
            flows[f"m{month}_{ratio}"] = sql.safe_divide(inflow, outflow)
    return flows


def derived_columns(numeric: Sequence[str], flow_trends: bool = True) -> list[str]:
    """Return the names of the columns that ``build_features`` adds to a table with these numeric columns."""
    flows = flow_columns(numeric)
    return [
        *flows,
        *statistic_columns(_all_families(numeric, flows if flow_trends else ())),
    ]


def build_features(
    snapshots: DataFrame, flow_trends: bool = True, fill: float | None = None
) -> DataFrame:
    """Add the monthly flows and nine statistics per family to the input columns.

    With ``flow_trends`` the flows count as four more families, expanding a standard snapshot's 182
    features to 503 instead of 467. ``fill`` replaces non-finite derived values.
    """
    numeric = numeric_columns(snapshots)
    flows = flow_columns(numeric)
    families = _all_families(numeric, flows if flow_trends else ())
    exprs = {
        column: _double_or_null(column)
        for months in families.values()
        for column in months.values()
    }
    exprs |= {column: sql.nan_as_null(value) for column, value in flows.items()}
    aliases = {column: f"_cell{index}" for index, column in enumerate(exprs)}
    prepared = snapshots.selectExpr(
        "*", *(sql.alias(value, aliases[column]) for column, value in exprs.items())
    )
    keep = [sql.quoted(column) for column in snapshots.columns if column not in flows]
    keep += [
        sql.alias(sql.fill_non_finite(aliases[column], fill), column)
        for column in flows
    ]
    series = {
        f"{name}__": [aliases[column] for column in months.values()]
        for name, months in families.items()
    }
    return _summarize(
        prepared,
        keep,
        {prefix: (values, values[-1]) for prefix, values in series.items()},
        fill,
    )


def monthly_series(snapshots: DataFrame) -> DataFrame:
    """Return one row per id and family, with a column per month and the count of non-missing months."""
    families = find_families(numeric_columns(snapshots))
    structs = [
        sql.struct(
            **{
                f"m{m}": _double_or_null(months[m]) if m in months else sql.number(None)
                for m in MONTHS
            }
        )
        for months in families.values()
    ]
    melted = _melt_by_family(snapshots, list(families), structs)
    return melted.selectExpr(
        "*", f"int({sql.row_count(MONTH_COLUMNS)}) AS months_present"
    )


def monthwise_stats(snapshots: DataFrame) -> DataFrame:
    """Compute the nine statistics in long format, with one row per id and family."""
    return _long_stats(snapshots, find_families(numeric_columns(snapshots)))


def monthly_cashflow(snapshots: DataFrame) -> DataFrame:
    """Compute net flows and inflow-to-outflow ratios per id and month, by value and by transaction count."""
    flows = flow_columns(numeric_columns(snapshots))
    names = [name for pair in FLOWS.values() for name in pair]
    structs = [
        sql.struct(
            **{name: flows.get(f"m{m}_{name}", sql.number(None)) for name in names}
        )
        for m in MONTHS
    ]
    metrics = [sql.alias(sql.finite_or(f"value.{name}"), name) for name in names]
    return melt(snapshots, structs, [ID], per_scan=1).selectExpr(
        ID, "position + 1 AS month_index", *metrics
    )


def cashflow_trends(snapshots: DataFrame) -> DataFrame:
    """Compute the nine statistics of each id's net flows and ratios, in long format."""
    flows = flow_columns(numeric_columns(snapshots))
    monthly = snapshots.selectExpr(
        ID, *(sql.alias(value, column) for column, value in flows.items())
    )
    return _long_stats(monthly, _flow_families(flows))


def series_stats(series: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute the nine statistics for a DataFrame with one series per row.

    ``m1`` to ``m6`` hold the series' values, newest first, without NaN and padded with null
    if it is shorter; ``oldest`` repeats its last value.
    """
    return _summarize(series, keep, {"": (MONTH_COLUMNS, "oldest")})


def _double_or_null(column: str) -> str:
    return sql.nan_as_null(sql.as_double(column))


def _flow_families(flows: Iterable[str]) -> dict[str, dict[int, str]]:
    families = find_families(flows)
    return {name: families[name] for name in FLOW_FAMILIES if name in families}


def _all_families(
    numeric: Iterable[str], flows: Iterable[str]
) -> dict[str, dict[int, str]]:
    return find_families(numeric) | _flow_families(flows)


def _long_stats(df: DataFrame, families: Mapping[str, Mapping[int, str]]) -> DataFrame:
    structs = []
    for months in families.values():
        values = [_double_or_null(column) for column in months.values()]
        padded = zip_longest(MONTH_COLUMNS, values, fillvalue=sql.number(None))
        structs.append(sql.struct(**dict(padded), oldest=values[-1]))
    return series_stats(_melt_by_family(df, list(families), structs), [ID, "family"])


def _melt_by_family(
    df: DataFrame, names: Sequence[str], structs: Sequence[str]
) -> DataFrame:
    if not names:
        raise ValueError(
            f"The table has no family of at least {MIN_MONTHS} monthly columns."
        )
    melted = melt(df, structs, [ID], COLUMNS_PER_SCAN // len(MONTHS))
    return melted.select(
        ID, literal_element_at(names, "position").alias("family"), "value.*"
    )


def _summarize(
    df: DataFrame,
    keep: Sequence[str],
    series: Mapping[str, tuple[Sequence[str], str]],
    fill: float | None = None,
) -> DataFrame:
    """Select ``keep`` and the statistics of each series.

    ``series`` maps an output column prefix to (values ordered newest first, oldest value). The means are
    reused several times, so they are computed in a separate projection.
    """
    shared_exprs, stat_exprs = [], []
    for index, (prefix, (values, oldest)) in enumerate(series.items()):
        count, mean, recent, old = (
            f"_{part}{index}" for part in ("count", "mean", "recent", "old")
        )
        shared_exprs += [
            sql.alias(sql.row_count(values), count),
            sql.alias(sql.row_mean(values), mean),
            sql.alias(sql.row_mean(values[:RECENT_MONTHS]), recent),
            sql.alias(sql.row_mean(values[RECENT_MONTHS:]), old),
        ]
        formulas = (
            mean,
            sql.row_stddev(values, mean, count),
            f"least({', '.join(values)})",
            f"greatest({', '.join(values)})",
            f"{values[0]} - {oldest}",
            recent,
            old,
            f"{recent} - {old}",
            sql.safe_divide(recent, old),
        )
        for name, value in zip(STATISTICS, formulas, strict=True):
            stat_exprs.append(
                sql.alias(sql.fill_non_finite(value, fill), prefix + name)
            )
    return df.selectExpr("*", *shared_exprs).selectExpr(*keep, *stat_exprs)
