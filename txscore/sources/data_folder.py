"""Read the input tables of a data folder, stored as Parquet or as CSV files with headers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from txscore.errors import InputError
from txscore.files import Folder, escape_glob
from txscore.functions.literals import quoted
from txscore.operators.columns import filter_labelled, require_columns, select_columns
from txscore.operators.enrich import MasterList, enrich
from txscore.runtime import estimate_size_bytes, run_in_parallel
from txscore.schema import JOIN_KEYS, LABEL, MASTER_KEYS, TABLE_SCHEMAS, TEST, TRAIN
from txscore.sources.csv_files import CsvFiles
from txscore.sources.csv_tables import CsvTable
from txscore.sources.lines import read_lines
from txscore.sources.outputs import Outputs

# Every micro-batch re-reads the master tables, so a backlog is split into batches of this multiple
# of their size. This keeps the master table overhead a fixed fraction of the total work.
_BATCH_BYTES_PER_MASTER_BYTE = 4

# Minimum join cost of a master table in bytes per row, regardless of how well it compresses.
_MIN_MASTER_ROW_BYTES = 16

# Maximum number of batches per backlog. Small master tables pass through the driver on every
# batch, so a larger backlog increases the batch size instead of the batch count.
_BACKLOG_BATCHES = 8


class DataFolder:
    """Reader for a folder of tables stored as ``<name>.parquet``, falling back to ``<name>.csv``.

    CSV training transactions are loaded, in name order, from all files prefixed with the table
    name; see `CsvTable` for malformed record handling. Only the requested columns are required, and
    a missing one raises a descriptive error. Columns outside the declared schema can be requested too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        outputs: Outputs | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self._files_per_batch = files_per_batch
        self._folder = Folder(spark, path)
        self._outputs = outputs
        self._parquet_tables: dict[str, DataFrame | None] = {}
        self._csv_tables: dict[str, CsvTable] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists as either Parquet or CSV."""
        return self._folder.has(f"{name}.parquet") or bool(self._csv_names(name))

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read ``columns`` (default: all declared). Undeclared ones use stored or inferred types."""
        parquet_df = self._parquet(name)
        if parquet_df is None:
            return self._csv(name).select(_resolve_columns(name, columns))
        return _cast_to_schema(parquet_df, name, columns)

    def as_held(self, name: str, key: str) -> DataFrame:
        """Read exactly the columns present in a table, declared or not; ``key`` is required."""
        parquet_df = self._parquet(name)
        return self.table(
            name, key, *(self._csv(name) if parquet_df is None else parquet_df).columns
        )

    def undeclared(self, name: str) -> list[str]:
        """Return the columns of a table that are not in its declared schema."""
        parquet_df = self._parquet(name)
        source_columns = (
            self._csv(name).undeclared if parquet_df is None else parquet_df.columns
        )
        return [
            column for column in source_columns if column not in TABLE_SCHEMAS[name]
        ]

    def train(self, *columns: str) -> DataFrame:
        return self.table(TRAIN, *columns)

    def test(self, *columns: str) -> DataFrame:
        return self.table(TEST, *columns)

    def masters(self, attributes: Sequence[str] | None = None) -> list[MasterList]:
        """Return the master tables in join order, each with its key and any ``attributes`` it has."""

        def read_master(name: str, key: str) -> MasterList:
            columns = (
                TABLE_SCHEMAS[name]
                if attributes is None
                else self._share(name, attributes)
            )
            return MasterList(name, key, self.table(name, key, *columns))

        self.open(*MASTER_KEYS)
        return [read_master(name, key) for name, key in MASTER_KEYS.items()]

    def enriched(self, name: str, *columns: str) -> DataFrame:
        """Join a transaction table to the master tables and select ``columns`` (default: all)."""
        self.open(name, *MASTER_KEYS)
        return self._enrich(
            self.table(name, *self._needed_to_enrich(name, columns)), columns
        )

    def training_rows(self, *columns: str) -> DataFrame:
        """Return ``columns`` and the label for the enriched training rows labelled 0 or 1."""
        self.open(TRAIN, *MASTER_KEYS)
        columns = (*columns, LABEL)
        return self._enrich(
            filter_labelled(self.train(*self._needed_to_enrich(TRAIN, columns))),
            columns,
        )

    def inbox(self, prefix: str) -> CsvFiles:
        """Return the raw files whose names start with ``prefix``.

        Reads from the ``csv_lines`` table if it exists, otherwise from the folder.
        """
        if self._parquet("csv_lines") is None:
            return CsvFiles.of(read_lines(self.spark, self._folder.path, prefix))
        return CsvFiles.of(
            self.table("csv_lines").filter(col("file_name").startswith(prefix))
        )

    def stream(self, name: str, *columns: str) -> DataFrame:
        """Stream the existing and newly added files of a Parquet table.

        Each micro-batch reads at most ``files_per_batch`` files (default: one per core).
        """
        return self._stream(name, columns, self._files_per_batch)

    def enriched_stream(self, name: str, *columns: str) -> DataFrame:
        """Return `enriched` as a `stream`, using the existing rows to detect skewed join keys.

        Unless ``files_per_batch`` is set, the batch size scales with the backlog and master tables.
        """
        self.open(name, *MASTER_KEYS)
        required_columns = self._needed_to_enrich(name, columns)
        attributes = (
            [column for column in columns if column not in required_columns]
            if columns
            else None
        )
        n_files = self._files_per_batch or self._files_worth_a_join(name, attributes)
        stream_df = self._stream(name, required_columns, n_files)
        return self._enrich(stream_df, columns, history=self.table(name, *JOIN_KEYS))

    def open(self, *names: str) -> None:
        """Load the schemas of several tables in parallel, which is faster than sequentially."""
        if uncached_names := [
            name for name in names if name not in self._parquet_tables
        ]:
            run_in_parallel(
                self.spark, *(partial(self._parquet, name) for name in uncached_names)
            )

    def _stream(
        self, name: str, columns: Sequence[str], files_per_batch: int | None
    ) -> DataFrame:
        entry = f"{name}.parquet"
        reader = file_stream_reader(self.spark, files_per_batch).schema(
            self._backlog(name).schema
        )
        # A streaming source path must be a directory or a glob, so match a single file with a glob.
        pattern = entry if self._folder.has_folder(entry) else f"{{{entry}}}"
        return _cast_to_schema(
            reader.parquet(f"{escape_glob(self._folder.path)}/{pattern}"), name, columns
        )

    def _backlog(self, name: str) -> DataFrame:
        parquet_df = self._parquet(name)
        if parquet_df is None:
            raise InputError(f"{self._folder.child(name)}.parquet does not exist")
        return parquet_df

    def _files_worth_a_join(self, name: str, attributes: Sequence[str] | None) -> int:
        """Choose files per batch to amortize the joins, cap the batch count and use every core."""
        backlog_df = self._backlog(name)
        n_files = len(backlog_df.inputFiles())
        n_cores = self.spark.sparkContext.defaultParallelism
        if n_files <= n_cores:
            return n_cores
        master_bytes = sum(
            max(
                estimate_size_bytes(master.rows),
                _MIN_MASTER_ROW_BYTES * master.rows.count(),
            )
            for master in self.masters(attributes)
        )
        fraction = min(
            _BATCH_BYTES_PER_MASTER_BYTE
            * master_bytes
            / max(estimate_size_bytes(backlog_df), 1),
            1,
        )
        fraction = max(fraction, 1 / _BACKLOG_BATCHES)
        return max(math.ceil(fraction * n_files), n_cores)

    def _enrich(
        self, df: DataFrame, columns: Sequence[str], history: DataFrame | None = None
    ) -> DataFrame:
        attributes = [column for column in columns if column not in df.columns]
        enriched_df = enrich(df, self.masters(attributes if columns else None), history)
        return (
            select_columns(enriched_df, list(dict.fromkeys(columns)))
            if columns
            else enriched_df
        )

    def _share(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the ``columns`` that a table has, inspecting its files only for undeclared ones."""
        table_columns = [column for column in TABLE_SCHEMAS[name] if column in columns]
        if unknown := set(columns).difference(
            *(TABLE_SCHEMAS[table] for table in (TRAIN, *MASTER_KEYS))
        ):
            table_columns += [
                column for column in self.undeclared(name) if column in unknown
            ]
        return table_columns

    def _needed_to_enrich(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the table's subset of ``columns`` plus join keys, or [] (all) if none are given."""
        return [*self._share(name, columns), *JOIN_KEYS] if columns else []

    def _parquet(self, name: str) -> DataFrame | None:
        if name not in self._parquet_tables:
            entry = f"{name}.parquet"
            path = escape_glob(self._folder.child(entry))
            exists = self._folder.has(entry)
            self._parquet_tables[name] = (
                self.spark.read.parquet(path) if exists else None
            )
        return self._parquet_tables[name]

    def _csv(self, name: str) -> CsvTable:
        if name not in self._csv_tables:
            folder = self._folder.path
            file_names = self._csv_names(name)
            if not file_names:
                raise InputError(f"{folder} has neither {name}.parquet nor {name}.csv")
            outputs = self._outputs or Outputs(self.spark)
            self._csv_tables[name] = CsvTable(
                self.spark, name, folder, file_names, outputs
            )
        return self._csv_tables[name]

    def _csv_names(self, name: str) -> list[str]:
        if name == TRAIN:
            return self._folder.file_names(prefix=name)
        return [f"{name}.csv"] if self._folder.has(f"{name}.csv") else []


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that splits a backlog into batches, so a restart replays only the last."""
    max_files = files_per_batch or spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxFilesPerTrigger", max_files)


def _resolve_columns(name: str, columns: Sequence[str]) -> list[str]:
    """Deduplicate ``columns``, defaulting to all of the table's declared columns if empty."""
    return list(dict.fromkeys(columns or TABLE_SCHEMAS[name]))


def _cast_to_schema(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    def build_cast_sql(column: str) -> str:
        data_type = TABLE_SCHEMAS[name].get(column)
        return (
            f"CAST({quoted(column)} AS {data_type}) AS {quoted(column)}"
            if data_type
            else quoted(column)
        )

    columns = _resolve_columns(name, columns)
    require_columns(df, columns, name)
    return df.selectExpr(*map(build_cast_sql, columns))
