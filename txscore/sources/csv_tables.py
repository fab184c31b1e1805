"""Load tables from CSV files with headers, using a declared or inferred schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, when

from txscore.errors import InputError, MissingColumnsError
from txscore.functions.literals import quoted
from txscore.operators.columns import select_columns
from txscore.operators.enrich import lookup_join
from txscore.runtime import collect_bounded, create_local_df
from txscore.schema import TABLE_SCHEMAS, csv_name
from txscore.settings import MAX_CSV_COLUMNS, QUARANTINE_BAD_RECORDS
from txscore.sources.csv_files import ValidatedRecords, CsvFiles
from txscore.sources.lines import read_lines, read_named_files
from txscore.sources.outputs import Outputs

log = logging.getLogger(__name__)

# Lineage columns that identify a training row's source. They are not present in the CSV files.
_LINEAGE_COLUMNS = ("row_no", "source_file")

# A row number packs the file number into the high bits and the line number into this many low bits.
_LINE_BITS = 40


class CsvTable:
    """An input table loaded from CSV files in a folder, in the order given.

    Only requested columns are validated, so bad values in other columns never reject a row. A
    malformed record or an invalid value in a requested column fails the job. If
    `QUARANTINE_BAD_RECORDS` is enabled, it goes to ``quarantine_<name>`` in ``outputs`` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        files: Sequence[str],
        outputs: Outputs,
    ):
        self._spark = spark
        self._name = name
        self._outputs = outputs
        self._files = CsvFiles.of(read_named_files(spark, folder, files))
        self._numbers = create_local_df(
            spark, enumerate(files), "file_no bigint, file_name string"
        )
        self._loaded: DataFrame | None = None

    @cached_property
    def undeclared(self) -> dict[str, str]:
        """Columns present in the files but not in the table schema, with their inferred types."""
        declared = {name.lower() for name in TABLE_SCHEMAS[self._name]}
        inferred = infer_common_types(self._files)
        return {
            name: sql_type
            for name, sql_type in inferred.items()
            if name and name.lower() not in declared
        }

    @property
    def columns(self) -> list[str]:
        """The declared columns present in every file, followed by the undeclared columns."""
        missing_df = self._files.missing_columns(list(TABLE_SCHEMAS[self._name]))
        missing = missing_df.select(explode("missing_columns")).distinct().collect()
        declared = [
            name
            for name in TABLE_SCHEMAS[self._name]
            if (csv_name(name),) not in missing
        ]
        return [*declared, *self.undeclared]

    def select(self, columns: Sequence[str]) -> DataFrame:
        """Select ``columns``; raise `MissingColumnsError` if any file's header lacks one."""
        loaded_columns = self._loaded.columns if self._loaded else []
        if not set(columns) <= set(loaded_columns):
            self._loaded = self._load(
                [
                    name
                    for name in (*loaded_columns, *columns)
                    if name not in _LINEAGE_COLUMNS
                ]
            )
        return select_columns(self._loaded, columns)

    def _load(self, columns: Sequence[str]) -> DataFrame:
        missing_df = self._files.missing_columns(columns)
        if invalid_file := missing_df.filter("size(missing_columns) > 0").first():
            raise MissingColumnsError(
                invalid_file.file_name, invalid_file.missing_columns
            )
        declared = TABLE_SCHEMAS[self._name]
        schema = {
            c: declared.get(c) or self.undeclared.get(c, "double") for c in columns
        }
        records = self._files.read(schema, lenient=True).stored()
        if first_rejected := records.rejected.orderBy("file_name", "line_no").first():
            self._set_aside(records.rejected, first_rejected)
        accepted_df = lookup_join(records.accepted, self._numbers, "file_name")
        row_no_sql = f"shiftleft(file_no, {_LINE_BITS}) + line_no AS row_no"
        return accepted_df.selectExpr(
            row_no_sql, "file_name AS source_file", *map(quoted, schema)
        )

    def _set_aside(self, rejected_df: DataFrame, first_row: Row) -> None:
        if not QUARANTINE_BAD_RECORDS.of(self._spark):
            column_detail = (
                f" in {csv_name(first_row.column_name)}"
                if first_row.column_name
                else ""
            )
            raise InputError(
                f"{first_row.file_name}, line {first_row.line_no}: {first_row.reason}{column_detail}. Repair it, or"
                f" set {QUARANTINE_BAD_RECORDS.name} to go on without {rejected_df.count()} records"
            )
        quarantine_table = f"quarantine_{self._name}"
        n_rejected = self._outputs.write_table(rejected_df, quarantine_table).count()
        log.warning(
            "%d records went to %s in %s",
            n_rejected,
            quarantine_table,
            self._outputs.path,
        )


def infer_common_types(files: CsvFiles) -> dict[str, str]:
    """Map each header name to the narrowest type compatible with all files."""

    def all_types_in(*types: str) -> Column:
        return bool_and((col("n_present") == 0) | col("inferred_type").isin(*types))

    common_type = (
        when(bool_and(col("inferred_type") == "long"), "bigint")
        .when(all_types_in("long", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
        .otherwise("string")
    )
    types_df = (
        files.infer_types().groupBy("column_name").agg(F.min("column_no"), common_type)
    )
    rows = collect_bounded(types_df, MAX_CSV_COLUMNS, "columns")
    return {
        name: sql_type
        for _, name, sql_type in sorted(
            (pos, name, sql_type) for name, pos, sql_type in rows
        )
    }


def read_inferred(
    spark: SparkSession, folder: str, prefix: str = ""
) -> ValidatedRecords:
    """Read CSV files, keeping their header names and inferring a schema common to all files."""
    files = CsvFiles.of(read_lines(spark, folder, prefix))
    return files.read(infer_common_types(files), spelling=str)
