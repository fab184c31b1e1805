"""Writers for a job's tables, reports and score files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col
from pyspark.sql.types import ArrayType

from txscore.files import escape_glob, join_path
from txscore.operators.columns import columns_of_type
from txscore.runtime import coalesce_if_local, new_scratch_folder
from txscore.schema import LABEL, csv_name

log = logging.getLogger(__name__)

# Standard CSV quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def select_submission_columns(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Select the submission columns: ``tx_id``, and ``score_col`` aliased to the label name."""
    return scored_df.select("tx_id", col(score_col).cast("double").alias(LABEL))


class Outputs:
    """A job's output folder; defaults to a new scratch folder in shared storage if ``path`` is None.

    Each output has its own subfolder, so rewriting it overwrites only that subfolder. Returned
    DataFrames read from the written files, which avoids recomputing the result.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self.path = (
            new_scratch_folder(spark, "output").path if path is None else str(path)
        )

    def child(self, *names: str) -> str:
        return join_path(self.path, *names)

    def write_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to ``<name>.parquet``, following the data folder naming convention."""
        path = self.child(f"{name}.parquet")
        coalesce_if_local(df).write.mode("overwrite").parquet(path)
        log.info("wrote %s", path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def write_report(self, df: DataFrame, name: str) -> None:
        """Write a human-readable report to ``reports/<name>`` as CSV with a header."""
        array_strings = {
            column: array_join(column, " ") for column in columns_of_type(df, ArrayType)
        }
        self._write_csv(df.withColumns(array_strings), self.child("reports", name))

    def write_scores(self, scored_df: DataFrame, score_col: str) -> DataFrame:
        """Write ``TX_ID,TX_FRAUD`` to ``scores`` as CSV with a header, one file per task."""
        submission_df = select_submission_columns(scored_df, score_col)
        path = self.child("scores")
        self._write_csv(submission_df.toDF(*map(csv_name, submission_df.columns)), path)
        reader = self._spark.read.schema(submission_df.schema).options(
            multiLine=True, **_CSV_OPTIONS
        )
        return reader.csv(escape_glob(path))

    def _write_csv(self, df: DataFrame, path: str) -> None:
        coalesce_if_local(df).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
        log.info("wrote %s", path)
