"""Expressions for splitting CSV lines and parsing fields as strings or numbers.

Spark's built-in casts are too lenient for delivered files: they parse ``1d`` as 1 and keep ``NA`` as a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

# Strings that represent missing values in files exported by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|inf) *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(field: Column) -> Column:
    """Check whether the field is a missing-value marker."""
    return field.isin(*MISSING_MARKERS)


def is_number(field: Column) -> Column:
    """Check whether the field is an optionally signed decimal number or ``inf``, ignoring surrounding spaces."""
    return field.rlike(_NUMBER_PATTERN)


def normalize_infinity(field: Column) -> Column:
    """Normalize common spellings of infinity, including Spark's, to ``inf`` or ``-inf``."""
    aliases = ("Infinity", "infinity", "INFINITY", "Inf", "INF")
    positive = [*aliases, *(f"+{alias}" for alias in aliases)]
    negative = [f"-{alias}" for alias in aliases]
    return (
        when(field.isin(positive), "inf")
        .when(field.isin(negative), "-inf")
        .otherwise(field)
    )


def is_long(field: Column) -> Column:
    """Check whether the field is an integer literal that fits in 64 bits."""
    return field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()


def to_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is a missing-value marker."""
    return when(~is_missing(field), field)


def to_double(field: Column) -> Column:
    """Parse the field as a double, allowing infinities. Return null if it is not numeric."""
    return when(is_number(field), field.try_cast("double"))


def to_long(field: Column) -> Column:
    """Parse the field as a 64-bit integer in any notation (``3.0``, ``1e3``), or return null if it is not one.

    Integrality is checked on the digits, because casting through a double would lose precision for large values.
    """
    digits = regexp_replace(field, r"[eE].*|[^0-9]", "")
    num_significant_digits = length(rtrim(digits, lit("0")))
    num_integer_digits = length(regexp_extract(field, r"\A *[+-]?([0-9]*)", 1))
    exponent = when(
        field.rlike("[eE]"), regexp_extract(field, "[eE](.*)", 1).try_cast("double")
    )
    is_integral = num_significant_digits <= num_integer_digits + coalesce(
        exponent, lit(0.0)
    )
    # Check the magnitude first so that an extreme exponent never reaches the decimal cast.
    has_safe_magnitude = F.abs(to_double(field)) < 1e19
    return (
        when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))
        .when(has_safe_magnitude & (num_significant_digits == 0), lit(0))
        .when(
            has_safe_magnitude & is_integral,
            field.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def to_label(field: Column) -> Column:
    """Parse the field as a binary label. Return null unless it equals 0 or 1."""
    value = to_long(field)
    return when(value.isin(0, 1), value).cast("int")


def cast_field(field: Column, data_type: DataType) -> Column:
    """Parse the field as one of the four snapshot types; ``int`` denotes the binary label."""
    parsers = {
        StringType(): to_text,
        DoubleType(): to_double,
        LongType(): to_long,
        IntegerType(): to_label,
    }
    return parsers[data_type](field)


# Column dictionary types, from narrowest to widest. A missing value requires at least a float.
INFERRED_TYPES = ("int64", "float64", "object")


def infer_type_index(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the field."""
    return (
        when(is_long(field), 0)
        .when(field.isNull() | is_number(field) | is_missing(field), 1)
        .otherwise(2)
    )
