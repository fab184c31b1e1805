"""Tree and perceptron ``pyspark.ml`` estimators, for Spark ML workflows and `kfold_predictions`."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.model import Perceptron
from txscore.perceptron.shards import shard_by_hash, shard_by_column
from txscore.perceptron.training import Schedule, fit_mixed
from txscore.schema import LABEL
from txscore.tree.growth import TreeSettings, fit_tree
from txscore.tree.model import DecisionTree


class BalancedTreeModel(Model):
    """A fitted tree that adds ``node_path``, ``p0``, ``p1`` and ``predicted`` columns."""

    def __init__(self, tree: DecisionTree):
        super().__init__()
        self.tree = tree

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tree.transform(dataset)


class BalancedTreeClassifier(Estimator):
    """A class-balanced Gini tree grown best-first to a leaf budget, which MLlib does not offer."""

    def __init__(self, settings: TreeSettings = TreeSettings()):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BalancedTreeModel:
        return BalancedTreeModel(fit_tree(dataset, self.settings))


class PerceptronModel(Model):
    """A fitted perceptron that adds ``activation`` and ``predicted`` columns."""

    def __init__(self, perceptron: Perceptron):
        super().__init__()
        self.perceptron = perceptron

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.perceptron.transform(dataset, any_size=True)


class PerceptronClassifier(Estimator):
    """A perceptron trained by parameter mixing.

    Args:
        start: the initial model (input layout and weights). Defaults to zero weights over the
            categories found in the training data.
        shard_by: the column to shard by, with one shard per distinct value, processed in ``key``
            order. If None, rows are hash-partitioned on ``key`` into evenly sized shards.
    """

    def __init__(
        self,
        schedule: Schedule = Schedule(),
        start: Perceptron | None = None,
        *,
        shard_by: str | None = "source_file",
        key: str = "row_no",
        label: str = LABEL,
    ):
        super().__init__()
        self.schedule, self.start = schedule, start
        self.shard_by = shard_by
        self.key = key
        self.label = label

    def _fit(self, dataset: DataFrame) -> PerceptronModel:
        initial_model = self.start or Perceptron.zeros(InputLayout.fit(dataset))
        layout = initial_model.layout
        if self.shard_by is None:
            shards = shard_by_hash(
                dataset, layout, self.key, dataset.count(), label=self.label
            )
        else:
            shards = shard_by_column(
                dataset, layout, self.shard_by, self.key, label=self.label
            )
        return PerceptronModel(fit_mixed(shards, initial_model, self.schedule))
