"""Join raw CSV files to the master tables, preserving each file's own columns and types.

The files have no common schema, so each record remains an array of strings until it is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from txscore.functions.csv_fields import safe_cast_sql, unless_missing
from txscore.functions.literals import array_literal, quoted
from txscore.operators.enrich import MasterList, enrich, lookup_join
from txscore.operators.profile import describe_groups
from txscore.runtime import run_in_parallel, materialize, materialize_summary
from txscore.schema import csv_name
from txscore.sources.csv_files import CsvFiles
from txscore.sources.outputs import Outputs

# Maximum number of per-schema tables written concurrently.
_MAX_CONCURRENT_WRITES = 8


class RawTables:
    """Records from the ``files`` that contain every join key column, joined to the ``masters``.

    For duplicate header names, the first occurrence is used. If a file and a master table share a
    column name, the file's column gets the suffix ``_x`` and the master table's gets ``_y``.
    """

    def __init__(self, files: CsvFiles, masters: Sequence[MasterList]):
        self._files = files
        self._keys = [master.key for master in masters]
        joinable_files = files.having(self._keys)
        key_positions = [
            array_position("header", csv_name(key)).alias(key) for key in self._keys
        ]
        self._records = materialize(
            joinable_files.records(*key_positions).select(
                "file_name",
                "line_no",
                F.expr("IF(fault IS NULL, NULL, line_text) AS line_text"),
                col("fault").alias("reason"),
                transform("fields", unless_missing).alias("texts"),
                *self._keys,
            ),
            "records",
        )
        keyed_df = self._records.filter("reason IS NULL").selectExpr(
            "struct(file_name, texts) AS _record",
            *(f"get(texts, int({key}) - 1) AS {key}" for key in self._keys),
        )
        enriched_df = enrich(keyed_df, masters).drop(*self._keys)
        self._attributes = enriched_df.drop("_record").schema
        joined_df = enriched_df.select(
            "_record.*", F.expr("struct(* EXCEPT (_record)) AS attributes")
        )
        self._schemas = materialize_summary(_schemas(joinable_files.infer_types()))
        self._joined = materialize(
            lookup_join(
                joined_df,
                self._schemas.drop("columns"),
                "file_name",
                history=self._records,
            ),
            "joined",
            ["schema_id"],
        )

    @property
    def left_out(self) -> DataFrame:
        """Lines rejected for malformed quoting or more fields than the header, with the ``reason``."""
        return self._records.filter("reason IS NOT NULL").drop("texts", *self._keys)

    @property
    def set_aside(self) -> DataFrame:
        """The files that were not joined, each with the ``reason``."""
        missing_keys_df = self._files.missing_columns(self._keys)
        reason_sql = """CASE WHEN size(header) = 0 THEN 'no readable header'
                         WHEN size(missing_columns) = 0 THEN 'no records'
                         ELSE concat_ws(' ', 'lacks', missing_columns) END AS reason"""
        skipped_df = self._files.headers.join(self._schemas, "file_name", "left_anti")
        return skipped_df.join(missing_keys_df, "file_name").selectExpr(
            "file_name", reason_sql
        )

    def profile(self) -> DataFrame:
        """Return value and missing counts per file and column, plus statistics for numeric columns."""
        attribute_names = array_literal(self._attributes.names, "string")

        def build_cell(name: Column, is_numeric: Column, value: Column) -> Column:
            number = when(is_numeric, value.try_cast("double")).when(
                value.isNotNull(), 0.0
            )
            return struct(
                name.alias("column_name"),
                is_numeric.alias("is_numeric"),
                number.alias("number"),
            )

        def build_file_cell(column: Column) -> Column:
            name = _suffix_on_collision(column["name"], attribute_names, "_x")
            is_numeric = column["type"].isin("bigint", "double")
            return build_cell(name, is_numeric, get("texts", column["place"]))

        master_cells = [
            build_cell(
                _suffix_on_collision(lit(field.name), col("columns.name"), "_y"),
                lit(is_numeric := isinstance(field.dataType, NumericType)),
                col("attributes")[field.name].cast(
                    "double" if is_numeric else "string"
                ),
            )
            for field in self._attributes
        ]
        cells_df = lookup_join(
            self._joined, self._schemas.drop("schema_id"), "file_name"
        ).select(
            "file_name",
            inline(concat(transform("columns", build_file_cell), array(*master_cells))),
        )
        group_keys = ["file_name", "column_name", "is_numeric"]
        summary_df = describe_groups(cells_df, "number", group_keys)
        stat_columns = summary_df.drop(*group_keys, "n_values", "n_missing").columns
        return summary_df.withColumns(
            {c: when(col("is_numeric"), col(c)) for c in stat_columns}
        )

    def write(self, outputs: Outputs, name: str) -> DataFrame:
        """Overwrite the folder ``name`` with one table per schema, partitioned by ``file_name``.

        Returns the ``path`` of each file's table. This mapping is also written to ``<name>_files``.
        """
        root = outputs.child(name)
        # Overwrite with an empty DataFrame to delete the tables of a previous run.
        self._schemas.select("file_name").limit(0).write.mode("overwrite").parquet(root)
        schemas = (
            self._schemas.select("schema_id", "columns").distinct().toLocalIterator()
        )
        for schema_batch in batched(schemas, _MAX_CONCURRENT_WRITES):
            writes = (
                partial(self._write_table, root, *schema) for schema in schema_batch
            )
            run_in_parallel(self._joined.sparkSession, *writes)
        path = concat(lit(f"{root}/"), "schema_id").alias("path")
        return outputs.write_table(
            self._schemas.select("file_name", path), f"{name}_files"
        )

    def _write_table(self, root: str, schema_id: str, columns: list[Row]) -> None:
        colliding_names = {column.name for column in columns} & set(
            self._attributes.names
        )
        column_specs = [
            *(
                (c.name, "_x", safe_cast_sql(f"get(texts, {c.place})", c.type))
                for c in columns
            ),
            *(
                (name, "_y", f"attributes.{quoted(name)}")
                for name in self._attributes.names
            ),
        ]
        output_names = [
            name + suffix * (name in colliding_names)
            for name, suffix, _ in column_specs
        ]
        records_df = self._joined.filter(col("schema_id") == schema_id)
        typed_df = records_df.selectExpr(
            "file_name", *(expr for *_, expr in column_specs)
        )
        output_df = typed_df.toDF(*_sanitize_column_names(["file_name", *output_names]))
        output_df.write.parquet(f"{root}/{schema_id}", partitionBy="file_name")


def _schemas(types_df: DataFrame) -> DataFrame:
    """Return each file's ``columns`` as (place, name, type) and their hash as ``schema_id``."""
    column_sql = """struct(column_no - 1 AS place, column_name AS name,
                       replace(inferred_type, 'long', 'bigint') AS type)"""
    deduplicate_sql = (
        "filter(columns, c -> array_position(columns.name, c.name) = c.place + 1)"
    )
    return (
        types_df.groupBy("file_name")
        .agg(F.expr(f"sort_array(collect_list({column_sql})) AS columns"))
        .withColumn("columns", F.expr(deduplicate_sql))
        .withColumn(
            "schema_id", F.expr("'schema-' || left(sha2(to_json(columns), 256), 16)")
        )
    )


def _suffix_on_collision(name: Column, other_names: Column, suffix: str) -> Column:
    return concat(name, when(array_contains(other_names, name), suffix).otherwise(""))


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Replace empty names and number case-insensitive duplicates, as Spark cannot write either."""
    used_names: dict[str, str] = {}
    for name in names:
        candidates = ((name or "unnamed") + f"_{n}" * (n > 1) for n in count(1))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())
