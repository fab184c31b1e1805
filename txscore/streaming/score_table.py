"""A table of the latest score per transaction ID, updated incrementally from batches of files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct

from txscore.files import join_path
from txscore.operators.enrich import MasterList, enrich, lookup_join
from txscore.runtime import coalesce_if_local, materialize_summary
from txscore.schema import LABEL
from txscore.sources.stored_table import AppendOnlyTable, VersionedTable
from txscore.tree.model import DecisionTree

log = logging.getLogger(__name__)

_SCORES_SCHEMA = f"tx_id string, row_no bigint, source_file string, {LABEL} int, score double, n_versions bigint"
_FILES_SCHEMA = "source_file string, n_rows bigint, n_without_id bigint"
_MISSING_ID_SCHEMA = "source_file string, row_no bigint"


class ScoreTable:
    """A table of the latest row, its score and the version count for each ``tx_id``.

    Each batch writes its audit tables before its scores, and audit rows become visible only once the
    scores are committed. An interrupted merge therefore has no visible effect and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = AppendOnlyTable(spark, join_path(folder, "files"), _FILES_SCHEMA)
        self._without_id = AppendOnlyTable(
            spark, join_path(folder, "rows_without_id"), _MISSING_ID_SCHEMA
        )
        self._scores = VersionedTable(
            spark, join_path(folder, "scores"), _SCORES_SCHEMA, _latest_per_id
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def merged_files(self) -> DataFrame:
        """Return every merged file with its ``n_rows``, ``n_without_id`` and commit ``step``."""
        return self._committed(self._files)

    def rows_without_id(self) -> DataFrame:
        """Return the input rows excluded from the table because their ``tx_id`` is null."""
        return self._committed(self._without_id)

    def merge(
        self, batch_df: DataFrame, masters: Sequence[MasterList], tree: DecisionTree
    ) -> None:
        """Score and upsert rows from the new files in ``batch_df``. Each file must be complete."""
        merged_files_df = materialize_summary(self.merged_files().select("source_file"))
        joined_df = lookup_join(
            batch_df, merged_files_df, "source_file", matched="was_merged"
        )
        new_rows_df = joined_df.filter("NOT was_merged").drop("was_merged")
        file_stats_df = materialize_summary(
            new_rows_df.groupBy("source_file").agg(
                count("*").alias("n_rows"),
                count_if(isnull("tx_id")).alias("n_without_id"),
            )
        )
        n_files, n_without_id = (
            coalesce_if_local(file_stats_df)
            .selectExpr("count(*)", "sum(n_without_id)")
            .first()
        )
        if n_files:
            step = (self._scores.last_step() or 0) + 1
            self._files.add(file_stats_df, step)
            self._without_id.add(
                new_rows_df.filter("tx_id IS NULL").select("source_file", "row_no"),
                step,
            )
            self._scores.upsert(_score_latest_rows(new_rows_df, masters, tree), step)
            log.info(
                "merged %d files; %d of their rows have no tx_id", n_files, n_without_id
            )

    def _committed(self, table: AppendOnlyTable) -> DataFrame:
        return table.read().filter(col("step") <= (self._scores.last_step() or 0))


def _score_latest_rows(
    df: DataFrame, masters: Sequence[MasterList], tree: DecisionTree
) -> DataFrame:
    """Score the latest row per ``tx_id``, keeping the highest score if the joins fan out."""
    latest_df = _latest_per_id(
        df.filter("tx_id IS NOT NULL").selectExpr("*", "1L AS n_versions")
    )
    return (
        tree.transform(enrich(latest_df, masters, history=df))
        .groupBy("tx_id", "row_no", "source_file", LABEL, "n_versions")
        .agg(F.max("p1").alias("score"))
        .select("tx_id", "row_no", "source_file", LABEL, "score", "n_versions")
    )


def _latest_per_id(versions: DataFrame) -> DataFrame:
    value_columns = [
        name for name in versions.columns if name not in ("tx_id", "n_versions")
    ]
    return (
        versions.groupBy("tx_id")
        .agg(
            max_by(struct(*value_columns), "row_no").alias("latest"),
            F.sum("n_versions").alias("n_versions"),
        )
        .select("tx_id", "latest.*", "n_versions")
    )
