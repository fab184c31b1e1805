"""Jobs that evaluate the saved models on the labelled transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txscore.functions import metrics
from txscore.operators.columns import filter_labelled
from txscore.operators.curves import compute_threshold_curves, compute_roc_auc
from txscore.operators.evaluation import per_group_and_overall
from txscore.perceptron.inputs import INPUT_COLUMNS
from txscore.plans.saved_models import (
    load_saved_perceptron,
    saved_tree,
    score_with_both_models,
    score_with_tree,
)
from txscore.schema import LABEL, MASTER_KEYS, TRAIN
from txscore.sources.data_folder import DataFolder
from txscore.tree.reports import leaf_counts, node_report

# The column that holds each model's raw score.
_RAW_SCORES = {"tree": "p1", "perceptron": "activation"}


def accuracy_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved perceptron's accuracy per training file and overall.

    The overall row has a null ``source_file``.
    """
    data = DataFolder(spark, data_dir)
    labelled_df = filter_labelled(data.train("source_file", *INPUT_COLUMNS, LABEL))
    label = col("label")
    predicted = col("predicted")
    count = col("count")
    return per_group_and_overall(
        load_saved_perceptron(data).transform(labelled_df),
        "source_file",
        metrics.rows_where(lit(True), count).alias("n_rows"),
        metrics.rows_where(label == predicted, count).alias("n_correct"),
        metrics.accuracy_pct(label, predicted, count).alias("accuracy_pct"),
    )


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree's confusion matrix and hard-label ROC AUC.

    Results are reported per training file and overall.
    """
    scored_df = score_with_tree(
        DataFolder(spark, data_dir), TRAIN, "source_file", LABEL
    )
    outcome_cols = col("label"), col("predicted"), col("count")
    return per_group_and_overall(
        filter_labelled(scored_df),
        "source_file",
        *metrics.confusion_cells(*outcome_cols),
        metrics.hard_label_auc(*outcome_cols).alias("auc"),
    )


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each saved model's raw scores."""
    scored_df = score_with_both_models(DataFolder(spark, data_dir), TRAIN, LABEL)
    return compute_roc_auc(scored_df, _RAW_SCORES, rounded=["perceptron"])


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's true and false positives at every score threshold."""
    scored_df = score_with_both_models(DataFolder(spark, data_dir), TRAIN, LABEL)
    return compute_threshold_curves(scored_df, _RAW_SCORES, rounded=list(_RAW_SCORES))


def tree_node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weighted class counts, impurity and predicted class for each node of the saved tree.

    The statistics are computed from the current labelled rows.
    """
    data = DataFolder(spark, data_dir)
    data.open("saved_tree", TRAIN, *MASTER_KEYS)
    tree = saved_tree(data)
    return node_report(tree, leaf_counts(tree, data.training_rows(*tree.features)))
