"""Streaming jobs that score transactions and raise alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txscore.files import escape_glob, join_path
from txscore.perceptron.model import Perceptron
from txscore.schema import LABEL
from txscore.sources.stored_table import VersionedTable
from txscore.streaming.job import StreamJob, for_each_batch
from txscore.tree.model import DecisionTree


def score_stream(enriched_df: DataFrame, tree: DecisionTree, folder: str) -> StreamJob:
    """Append each incoming row's ``tx_id``, score and predicted label to a Parquet table."""
    scores_df = tree.transform(enriched_df).select(
        "tx_id", col("p1").alias(LABEL), "predicted"
    )
    path = join_path(folder, "table")

    def read_result() -> DataFrame:
        return enriched_df.sparkSession.read.schema(scores_df.schema).parquet(
            escape_glob(path)
        )

    return StreamJob(
        scores_df.writeStream.format("parquet").option("path", path),
        folder,
        read_result,
    )


def alert_stream(
    transactions_df: DataFrame, model: Perceptron, folder: str
) -> StreamJob:
    """Maintain one alert per flagged ``tx_id``, with its max ``activation`` and ``n_flagged`` count.

    A transaction can be resent arbitrarily late, so no watermark could safely expire its state.
    The stream is therefore stateless, and each batch is upserted directly into the alert table.
    """
    flagged_df = (
        model.transform(transactions_df.filter("tx_id IS NOT NULL"))
        .filter("predicted = 1")
        .selectExpr("tx_id", "activation", "1L AS n_flagged")
    )
    table = VersionedTable(
        transactions_df.sparkSession,
        join_path(folder, "table"),
        flagged_df.schema,
        _aggregate_alerts,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_aggregate_alerts(batch_df), batch_id)

    return StreamJob(for_each_batch(flagged_df, upsert_batch), folder, table.read)


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("tx_id").agg(
        F.max("activation").alias("activation"), F.sum("n_flagged").alias("n_flagged")
    )
