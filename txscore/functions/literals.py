"""Identifiers and literals for use in Spark expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal_sql(value: float) -> str:
    """Return ``value`` as a SQL double literal without losing precision."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal of any length, sent to the JVM in one call and constant-folded."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_by_index(
    values: Iterable[Any], element_type: str, index: str | Column
) -> Column:
    """Return the element of ``values`` at each row's zero-based ``index``."""
    return get(array_literal(values, element_type), index)
