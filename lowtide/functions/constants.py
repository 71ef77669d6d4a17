"""Literal columns built from small Python collections."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or dict. Constant folding ensures it is parsed only once."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_element_at(
    values: Sequence[Any], index: Column | str, element_type: str = "string"
) -> Column:
    """Return the element of a literal array at a zero-based index, or null if out of bounds."""
    return get(collection_literal(list(values), f"array<{element_type}>"), index)
