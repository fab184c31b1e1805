"""Running statistics and decision tree performance metrics for a transaction stream.

Each job's state is only a few counters per class, feature, leaf or day. No watermark is needed,
so late-arriving rows are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from txscore.files import join_path
from txscore.functions.metrics import accuracy_pct, confusion_cells, hard_label_auc
from txscore.functions.timestamps import to_utc_date, parse_utc_timestamp
from txscore.operators.balance import compute_class_weights
from txscore.operators.columns import filter_labelled
from txscore.operators.profile import running_profile
from txscore.operators.summaries import for_every_feature
from txscore.schema import LABEL
from txscore.sources.stored_table import VersionedTable
from txscore.streaming.job import StreamJob, evaluated, for_each_batch, publish_summary
from txscore.tree.model import DecisionTree
from txscore.tree.reports import leaf_counts, refreshed_leaves


def track_class_weights(transactions_df: DataFrame, folder: str) -> StreamJob:
    """Publish the running row count and balanced weight of each class."""
    return publish_summary(compute_class_weights(transactions_df), folder)


def track_feature_profile(
    enriched_df: DataFrame, features: Sequence[str], folder: str
) -> StreamJob:
    """Publish the running counts, mean, dispersion, minimum and maximum of each feature."""
    profile_df = running_profile(enriched_df, features)
    return publish_summary(
        profile_df, folder, partial(for_every_feature, features=features)
    )


def track_leaves(enriched_df: DataFrame, tree: DecisionTree, folder: str) -> StreamJob:
    """Publish each leaf's fraud probability, re-estimated from the labelled rows seen so far."""
    return publish_summary(
        leaf_counts(tree, enriched_df), folder, partial(refreshed_leaves, tree)
    )


def track_daily_metrics(
    enriched_df: DataFrame, tree: DecisionTree, folder: str
) -> StreamJob:
    """Track the tree's confusion matrix, accuracy and ROC AUC per UTC transaction date.

    Each batch upserts only the days it updated. Unparseable timestamps are grouped under a null day.
    """
    metric_args = col(LABEL), col("predicted"), lit(1)
    metrics_df = (
        tree.transform(filter_labelled(enriched_df))
        .groupBy(to_utc_date(parse_utc_timestamp("tx_ts")).alias("tx_day"))
        .agg(
            *confusion_cells(*metric_args),
            accuracy_pct(*metric_args).alias("accuracy_pct"),
            hard_label_auc(*metric_args).alias("auc"),
        )
    )
    table = VersionedTable(
        enriched_df.sparkSession,
        join_path(folder, "table"),
        metrics_df.schema,
        _latest_per_day,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(evaluated(batch_df), batch_id)

    return StreamJob(
        for_each_batch(metrics_df, upsert_batch, "update"), folder, table.read
    )


def _latest_per_day(versions: DataFrame) -> DataFrame:
    """Return each day's latest version, which has the highest total because counts only increase."""
    latest_record = max_by(struct("*"), expr("tp + fp + tn + fn"))
    return versions.groupBy("tx_day").agg(latest_record.alias("day")).select("day.*")
