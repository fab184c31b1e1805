"""Parse multiple CSV files at once, each using its own header.

The input is a DataFrame of lines (``file_name``, ``line_no``, ``line_text``). Only the headers are
aggregated; they are joined back to the lines, which are parsed in their input partitions. No task
needs to load an entire file, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    expr,
    get,
    min_by,
    size,
    transform,
    when,
)

from txscore.functions.csv_fields import (
    has_content,
    clean_line,
    split_fields,
    safe_cast_sql,
    unless_missing,
    strip_zero_fraction_sql,
)
from txscore.functions.literals import array_literal, quoted, string_literal_sql
from txscore.operators.columns import with_column_computed_once
from txscore.operators.enrich import lookup_join
from txscore.runtime import materialize, materialize_summary
from txscore.schema import LABEL, csv_name


@dataclass(frozen=True)
class ValidatedRecords:
    """Typed records with a rejection ``reason``, which is null for valid records."""

    rows: DataFrame
    columns: tuple[str, ...]

    def stored(self) -> ValidatedRecords:
        """Materialize the records to avoid reparsing on each read of `accepted` or `rejected`."""
        df = self.rows.withColumn(
            "line_text", expr("IF(reason IS NULL, NULL, line_text)")
        )
        return ValidatedRecords(materialize(df, "records"), self.columns)

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter("reason IS NULL").select(
            "file_name", "line_no", *map(quoted, self.columns)
        )

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line_text", "reason", "column_name"
        )


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files: their ``lines``, and their ``headers`` as one row per file.

    A file's header is its first non-empty line. If it is missing or has malformed quoting, the
    file has no columns.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> CsvFiles:
        """Create an instance by extracting each file's header from ``lines_df``."""
        non_empty_line_no = when(has_content("line_text"), col("line_no"))
        header_lines_df = lines_df.groupBy("file_name").agg(
            F.min(non_empty_line_no).alias("header_line_no"),
            min_by("line_text", non_empty_line_no).alias("line_text"),
        )
        header = coalesce(
            split_fields(clean_line("line_text")), array_literal([], "string")
        )
        return cls(
            lines_df,
            materialize_summary(
                header_lines_df.withColumn("header", header).drop("line_text")
            ),
        )

    def missing_columns(self, required: Sequence[str]) -> DataFrame:
        """Return each file's ``missing_columns`` as sorted CSV header names."""
        return self.headers.select(
            "file_name", _missing_columns(required).alias("missing_columns")
        )

    def having(self, required: Sequence[str]) -> CsvFiles:
        """Filter to the files whose header contains all ``required`` columns."""
        return CsvFiles(
            self.lines, self.headers.filter(size(_missing_columns(required)) == 0)
        )

    def read(
        self,
        columns: Mapping[str, str],
        spelling: Callable[[str], str] = csv_name,
        *,
        lenient: bool = False,
    ) -> ValidatedRecords:
        """Parse records into typed ``columns``; ``spelling`` maps column names to header names.

        Null markers, missing columns and the missing fields of a short record become null. The
        rejection reason is the first of ``bad_quote``, ``too_many_fields`` and ``bad_value`` that
        applies; for ``bad_value``, ``column_name`` is the first column that fails to cast. If
        ``lenient``, integers may have a zero fraction (``1.0``), and a label may be any integer.
        """
        # Avoid a higher-order function here: Spark evaluates this during planning, where a lambda
        # variable would be shared by the threads that write accepted and rejected records.
        header_names = (string_literal_sql(spelling(name)) for name in columns)
        positions_sql = ", ".join(
            f"int(array_position(header, {name})) - 1" for name in header_names
        )
        positions = expr(f"array({positions_sql}) AS places")
        raw_values = transform("places", lambda pos: unless_missing(get("fields", pos)))
        records_df = with_column_computed_once(
            self.records(positions), "texts", raw_values
        )

        cast_exprs = []
        error_cases = ["WHEN fault IS NOT NULL THEN string(NULL)"]
        for i, (name, sql_type) in enumerate(columns.items()):
            field_sql = f"texts[{i}]"
            field_sql = (
                strip_zero_fraction_sql(field_sql)
                if lenient and sql_type in ("int", "bigint")
                else field_sql
            )
            cast_sql = safe_cast_sql(
                field_sql, sql_type, is_label=name == LABEL and not lenient
            )
            cast_exprs.append(f"{cast_sql} AS {quoted(name)}")
            if sql_type != "string":
                cast_failed = f"texts[{i}] IS NOT NULL AND {cast_sql} IS NULL"
                error_cases.append(
                    f"WHEN {cast_failed} THEN {string_literal_sql(name)}"
                )
        validated_df = with_column_computed_once(
            records_df, "column_name", expr(f"CASE {' '.join(error_cases)} END")
        )
        reason_sql = "IF(column_name IS NULL, fault, 'bad_value') AS reason"
        typed_df = validated_df.selectExpr(
            "file_name", "line_no", "line_text", reason_sql, "column_name", *cast_exprs
        )
        return ValidatedRecords(typed_df, tuple(columns))

    def infer_types(self) -> DataFrame:
        """Infer the narrowest type that fits all values, for each file and column.

        Tries ``long`` (only if no value is missing), then ``double``, ``boolean`` and ``string``.
        Records with malformed quoting or too many fields are skipped.
        """
        values_df = (
            self.records()
            .filter("fault IS NULL")
            .selectExpr(
                "file_name", "fields", "explode(sequence(1, width)) AS column_no"
            )
            .selectExpr("file_name", "column_no", "get(fields, column_no - 1) AS field")
            .withColumn("text", unless_missing(col("field")))
        )
        type_cases = " ".join(
            f"WHEN {safe_cast_sql('text', sql_type)} IS NOT NULL THEN '{sql_type}'"
            for sql_type in ("bigint", "double", "boolean")
        )
        column_stats_df = (
            with_column_computed_once(values_df, "kind", expr(f"CASE {type_cases} END"))
            .groupBy("file_name", "column_no")
            .agg(
                expr("count(text) AS n_present"),
                expr("count(*) - count(text) AS n_missing"),
                expr("""CASE WHEN count_if(kind = 'bigint') = count(*) THEN 'long'
                            WHEN count_if(kind IN ('bigint', 'double')) = count(text) THEN 'double'
                            WHEN count_if(kind = 'boolean') = count(text) THEN 'boolean'
                            ELSE 'string' END AS inferred_type"""),
            )
        )
        return lookup_join(
            column_stats_df, self.headers, "file_name", history=self.lines
        ).selectExpr(
            "file_name",
            "column_no",
            "element_at(header, column_no) AS column_name",
            "n_present",
            "n_missing",
            "inferred_type",
        )

    def records(self, *per_file_columns: Column) -> DataFrame:
        """Return the non-empty data lines with parsed ``fields`` and any structural ``fault``."""
        layouts_df = self.headers.select(
            "file_name",
            "header_line_no",
            size("header").alias("width"),
            *per_file_columns,
        )
        data_lines_df = (
            lookup_join(
                self.lines.filter(has_content("line_text")), layouts_df, "file_name"
            )
            .filter("line_no > header_line_no")
            .withColumn("content", clean_line("line_text"))
        )
        return with_column_computed_once(
            data_lines_df, "fields", split_fields(col("content"))
        ).selectExpr(
            "*",
            """CASE WHEN fields IS NULL THEN 'bad_quote'
                    WHEN size(fields) > width THEN 'too_many_fields' END AS fault""",
        )


def _missing_columns(required: Sequence[str]) -> Column:
    return array_except(
        array_literal(sorted(map(csv_name, required)), "string"), "header"
    )
