"""Jobs that score transactions with the saved decision tree and perceptron."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators.risk import build_review_queue, aggregate_merchant_risk
from txscore.perceptron.inputs import INPUT_COLUMNS
from txscore.perceptron.reports import compute_contributions
from txscore.plans.saved_models import (
    load_saved_perceptron,
    saved_tree,
    score_with_both_models,
    score_with_tree,
)
from txscore.schema import LABEL, MASTER_KEYS, TEST, TRAIN
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs
from txscore.tree.reports import decision_paths


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched test transaction's leaf, class probabilities and predicted class."""
    scored_df = score_with_tree(DataFolder(spark, data_dir), TEST, "tx_id")
    return scored_df.select("tx_id", "node_path", "p0", "p1", "predicted")


def scores_csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test transactions with the saved tree and write the two-column score file."""
    outputs = Outputs(spark, output_dir)
    scored_df = score_with_tree(DataFolder(spark, data_dir, outputs), TEST, "tx_id")
    return outputs.write_scores(scored_df, "p1")


def tree_decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved tree's decision path for each flagged test transaction."""
    data = DataFolder(spark, data_dir)
    data.open("saved_tree", TEST, *MASTER_KEYS)
    tree = saved_tree(data)
    return decision_paths(tree, data.enriched(TEST, "tx_id", *tree.features))


def top_risk_transactions(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Return the highest-risk test transactions, ranked for manual review."""
    scored_df = score_with_tree(DataFolder(spark, data_dir), TEST, "tx_id", "tx_amount")
    return build_review_queue(scored_df, length)


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores, known fraud and false positives per merchant over the training set."""
    data = DataFolder(spark, data_dir)
    return aggregate_merchant_risk(
        score_with_tree(data, TRAIN, "merchant_id", "customer_id", LABEL)
    )


def perceptron_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved perceptron's activation and predicted label for each test transaction."""
    data = DataFolder(spark, data_dir)
    scored_df = load_saved_perceptron(data).transform(
        data.test("tx_id", *INPUT_COLUMNS)
    )
    return scored_df.select("tx_id", "activation", "predicted")


def perceptron_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions for each test transaction the saved perceptron flags."""
    data = DataFolder(spark, data_dir)
    return compute_contributions(
        load_saved_perceptron(data), data.test("tx_id", *INPUT_COLUMNS)
    )


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test transactions that exactly one of the two saved models flags."""
    return (
        score_with_both_models(DataFolder(spark, data_dir), TEST, "tx_id")
        .filter("tree_class != predicted")
        .selectExpr(
            "tx_id",
            "p1",
            "activation",
            "IF(tree_class = 1, 'tree', 'perceptron') AS flagged_by",
        )
    )
