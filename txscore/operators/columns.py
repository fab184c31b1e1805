"""Column validation, projections and type conversions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    isnull,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from txscore.errors import MissingColumnsError
from txscore.functions.literals import quoted
from txscore.functions.numeric import finite_sql, truncate_to_long
from txscore.functions.timestamps import parse_utc_timestamp
from txscore.schema import LABEL


def require_columns(
    rows: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise `MissingColumnsError` unless ``rows`` has all of ``names``."""
    present = set(rows.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise MissingColumnsError(table_name, missing)


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(rows, names)
    return rows.selectExpr(*map(quoted, names))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, this raises if a column is missing."""
    require_columns(rows, names)
    return rows.drop(*names)


def columns_of_type(rows: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of ``types``, in schema order."""
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression without re-evaluating it in downstream filters.

    Predicate pushdown would inline the expression into every filter on the column. Wrapping it in
    a single-row generator prevents this.
    """
    return rows.withColumn(name, explode(array(expr)))


def filter_labelled(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep the rows labelled genuine (0) or fraud (1)."""
    return rows.filter(f"{quoted(label)} IN (0, 1)")


def non_finite_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = columns_of_type(rows, DoubleType, FloatType)
    return rows.selectExpr(
        *(
            (
                f"{finite_sql(name)} AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in rows.columns
        )
    )


def numeric_to_double(rows: DataFrame) -> DataFrame:
    """Cast numeric columns to double, with non-finite values as null. Strings are never cast."""
    numeric_cols = columns_of_type(rows, NumericType)
    return rows.withColumns(
        {name: F.expr(f"double({finite_sql(name)})") for name in numeric_cols}
    )


def numeric_to_long(rows: DataFrame) -> DataFrame:
    """Cast numeric columns to long, truncating toward zero. Values that overflow become null."""
    float_cols = columns_of_type(rows, DoubleType, FloatType)
    return rows.withColumns(
        {
            name: (
                truncate_to_long(name)
                if name in float_cols
                else rows[quoted(name)].try_cast("long")
            )
            for name in columns_of_type(rows, NumericType)
        }
    )


def feature_label_split(
    rows: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, ``features`` as one array of doubles, and ``label``.

    Features and label stay in the same row, since Spark has no row index to align them by.
    """
    require_columns(rows, [*keep, *features, label])
    features_sql = ", ".join(f"double({finite_sql(name)})" for name in features)
    return rows.selectExpr(
        *map(quoted, keep),
        f"array({features_sql}) AS features",
        f"{quoted(label)} AS label",
    )


def parse_timestamps(
    rows: DataFrame,
    input_col: str = "tx_ts",
    output_col: str = "tx_time",
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` and add an ``outcome`` of ok, missing or unreadable.

    With ``strict``, the first unparseable value fails the Spark job and is included in the error
    message. Missing timestamps never raise.
    """
    is_missing = coalesce(trim(input_col), lit("")) == ""
    timestamp = parse_utc_timestamp(input_col)
    if strict:
        parse_error = raise_error(
            concat(lit(f"unreadable time in {input_col}: "), input_col)
        )
        timestamp = when(~is_missing, coalesce(timestamp, parse_error))
    outcome = (
        when(is_missing, "missing")
        .when(isnull(output_col), "unreadable")
        .otherwise("ok")
    )
    return rows.withColumn(output_col, timestamp).withColumn("outcome", outcome)
