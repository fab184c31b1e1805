"""Load previously trained models from a data folder and score transactions with them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from txscore.perceptron.inputs import INPUT_COLUMNS
from txscore.perceptron.model import Perceptron, read_weights
from txscore.runtime import create_local_df
from txscore.schema import MASTER_KEYS
from txscore.sources.data_folder import DataFolder
from txscore.tree.model import DecisionTree


def saved_tree(data: DataFolder) -> DecisionTree:
    return DecisionTree.from_table(data.table("saved_tree"))


def load_saved_perceptron(data: DataFolder) -> Perceptron:
    return Perceptron.from_table(data.table("saved_weights", "feature", "weight"))


def load_saved_weight_table(data: DataFolder) -> DataFrame:
    """Load the saved ``feature`` and ``weight`` pairs; the result is empty if no model is saved."""
    if not data.has("saved_weights"):
        return create_local_df(data.spark, [], "feature string, weight double")
    return data.table("saved_weights", "feature", "weight")


def saved_weights(data: DataFolder) -> dict[str, Fraction]:
    """Return the weights from `load_saved_weight_table`, keyed by feature name."""
    return read_weights(load_saved_weight_table(data))


def score_with_tree(data: DataFolder, table: str, *columns: str) -> DataFrame:
    """Enrich a transaction table and score it with the saved tree, retaining ``columns``."""
    data.open("saved_tree", table, *MASTER_KEYS)
    tree = saved_tree(data)
    return tree.transform(data.enriched(table, *columns, *tree.features))


def score_with_both_models(data: DataFolder, table: str, *columns: str) -> DataFrame:
    """Apply `score_with_tree`, then the perceptron; the tree's prediction is ``tree_class``."""
    data.open("saved_weights", "saved_tree", table, *MASTER_KEYS)
    tree_scored_df = score_with_tree(data, table, *columns, *INPUT_COLUMNS)
    return load_saved_perceptron(data).transform(
        tree_scored_df.withColumnRenamed("predicted", "tree_class")
    )
