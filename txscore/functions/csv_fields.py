"""Expressions that split CSV lines into fields and parse them as typed values.

Spark's CSV reader assumes one column order for all files, supports only one null token, and
silently repairs malformed quotes. Sender files need more control, so lines are split with regexes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Field values that are treated as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"

_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_TYPE_PATTERNS = {
    "double": r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+",
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "boolean": r"(?i:true|false)",
}
_LABEL_PATTERN = r"[01]"


def clean_line(col_name: str) -> Column:
    """Strip a leading BOM and one trailing carriage return; return null if nothing is left."""
    line = col(col_name)
    has_bom = line.startswith(_BYTE_ORDER_MARK)
    has_cr = line.endswith("\r")
    bom_length = has_bom.cast("int")
    stripped = substr(
        line, bom_length + 1, length(line) - bom_length - has_cr.cast("int")
    )
    return when(has_content(col_name), when(has_bom | has_cr, stripped).otherwise(line))


def has_content(col_name: str) -> Column:
    """Check whether a line contains more than a BOM and a carriage return."""
    return ~col(col_name).isin("", "\r", _BYTE_ORDER_MARK, _BYTE_ORDER_MARK + "\r")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; return null if a quoted field is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def unless_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def safe_cast_sql(expr: str, sql_type: str, is_label: bool = False) -> str:
    """Build SQL that casts ``expr`` to ``sql_type``, returning null if its format is invalid."""
    if sql_type == "string":
        return expr
    pattern = _LABEL_PATTERN if is_label else _TYPE_PATTERNS[sql_type]
    return rf"IF({expr} RLIKE r'\A{pattern}\z', try_cast({expr} AS {sql_type}), NULL)"


def strip_zero_fraction_sql(expr: str) -> str:
    """Build SQL that turns ``5411.0`` (how some tools write nullable integers) into ``5411``."""
    return rf"regexp_replace({expr}, r'(?<=[0-9])\.0*+ *+\z', '')"


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
