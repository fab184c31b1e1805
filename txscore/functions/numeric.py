"""Numeric cleanup expressions that never raise, whether or not ANSI mode is enabled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from txscore.functions.literals import double_literal_sql, quoted

_LONG_RANGE = double_literal_sql(2.0**63)


def finite_sql(name: str) -> str:
    """Build SQL that replaces NaN and infinities with null. Spark sorts NaN above infinity."""
    column = quoted(name)
    return f"IF(abs(double({column})) < double('inf'), {column}, NULL)"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null."""
    return expr(finite_sql(name))


def truncate_to_long(name: str) -> Column:
    """Truncate a floating-point column toward zero; return null if it does not fit in a long."""
    column = quoted(name)
    in_range = f"{column} >= -{_LONG_RANGE} AND {column} < {_LONG_RANGE}"
    return expr(f"IF({in_range}, bigint({column}), NULL)")


def whole_or_zero(name: str) -> Column:
    """Truncate a boolean or number of any size toward zero as a double; 0 if null or non-finite."""
    value = f"double({quoted(name)})"
    return expr(f"""CASE WHEN abs({value}) < {_LONG_RANGE} THEN double(bigint({value}))
                 WHEN abs({value}) < double('inf') THEN {value}
                 ELSE 0D END""")
