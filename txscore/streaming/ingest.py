"""Streaming ingestion of raw CSV files from an inbox folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txscore.files import escape_glob, join_path
from txscore.runtime import run_in_parallel, materialize_summary
from txscore.schema import LABELLED_PAYMENT_SCHEMA, to_ddl
from txscore.sources.csv_files import CsvFiles
from txscore.sources.data_folder import file_stream_reader
from txscore.sources.lines import decoded_file_name, read_named_files
from txscore.sources.stored_table import AppendOnlyTable
from txscore.streaming.job import StreamJob, for_each_batch

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"


def ingest_lines(
    lines_df: DataFrame, read_all_lines: Callable[[], DataFrame], folder: str
) -> StreamJob:
    """Ingest a stream of numbered lines. Each file must be complete when it arrives.

    A file's lines may still span several micro-batches. The batch containing its first line loads
    the whole file using ``read_all_lines``, which returns all lines received so far.
    """

    def get_first_lines(df: DataFrame) -> DataFrame:
        return df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))

    def read_complete_files(batch_df: DataFrame) -> DataFrame:
        batch_files_df = materialize_summary(get_first_lines(batch_df))
        name_range = batch_files_df.agg(F.min("file_name"), F.max("file_name")).first()
        candidates_df = read_all_lines().filter(col("file_name").between(*name_range))
        new_files_df = materialize_summary(
            get_first_lines(candidates_df).join(
                batch_files_df, ["file_name", "line_no"], "semi"
            )
        )
        return candidates_df.join(new_files_df, "file_name", "semi")

    return _build_ingest_job(
        lines_df.select("file_name", "line_no"), read_complete_files, folder
    )


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    prefix: str,
    folder: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Ingest each file in ``inbox`` whose name starts with ``prefix`` exactly once, as it arrives.

    The stream contains only the names of new files, whose lines are then read in parallel.
    """
    files_df = (
        file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("pathGlobFilter", escape_glob(prefix) + "*")
        .load(escape_glob(str(inbox)))
    )

    def read_batch_lines(batch_df: DataFrame) -> DataFrame:
        return read_named_files(spark, inbox, [name for (name,) in batch_df.collect()])

    return _build_ingest_job(
        files_df.select(decoded_file_name()), read_batch_lines, folder
    )


def quarantine_table(spark: SparkSession, folder: str) -> AppendOnlyTable:
    """Return the table of lines rejected by the ingest job in ``folder``."""
    schema = f"{_LINE_KEY_SCHEMA}, line_text string, reason string, column_name string"
    return AppendOnlyTable(spark, join_path(folder, "quarantine"), schema)


def _build_ingest_job(
    stream_df: DataFrame,
    read_batch_lines: Callable[[DataFrame], DataFrame],
    folder: str,
) -> StreamJob:
    spark = stream_df.sparkSession
    table = AppendOnlyTable(
        spark,
        join_path(folder, "table"),
        f"{_LINE_KEY_SCHEMA}, {to_ddl(LABELLED_PAYMENT_SCHEMA)}",
    )
    quarantine = quarantine_table(spark, folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = (
            CsvFiles.of(read_batch_lines(batch_df))
            .read(LABELLED_PAYMENT_SCHEMA)
            .stored()
        )
        run_in_parallel(
            spark,
            lambda: table.add(records.accepted, batch_id),
            lambda: quarantine.add(records.rejected, batch_id),
        )

    return StreamJob(
        for_each_batch(stream_df, ingest_batch),
        folder,
        lambda: table.read().drop("step"),
    )
