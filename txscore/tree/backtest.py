"""Out-of-time backtesting: evaluate trees on payments later than their training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, pmod, when

from txscore.functions.literals import array_literal, lookup_by_index
from txscore.functions.metrics import confusion_cells, hard_label_auc, rows_where
from txscore.operators.columns import filter_labelled
from txscore.runtime import create_local_df
from txscore.schema import LABEL
from txscore.tree.growth import TreeSettings, grow_trees, prepare_training_data
from txscore.tree.model import DecisionTree
from txscore.tree.validation import GROUPS_AT_ONCE, outcomes

_BACKTEST_SCHEMA = "period string, n_train bigint, tp bigint, fp bigint, tn bigint, fn bigint, auc double"


class ConfusionMatrix(NamedTuple):
    """True and false positives and negatives. Fraud is the positive class."""

    tp: int
    fp: int
    tn: int
    fn: int

    @property
    def auc(self) -> Fraction | None:
        """The exact mean recall of the two classes, or None if a class is absent."""
        fraud = self.tp + self.fn
        genuine = self.tn + self.fp
        if not (fraud and genuine):
            return None
        return (Fraction(self.tp, fraud) + Fraction(self.tn, genuine)) / 2


def compute_confusion_matrices(
    df: DataFrame, trees: Mapping[str, DecisionTree]
) -> dict[str, ConfusionMatrix]:
    """Compute each named tree's confusion matrix on the labelled rows of ``df`` in one scan."""
    agg_exprs = [
        array(
            *confusion_cells(
                col(LABEL), tree.outputs(tree.leaf_no())["predicted"], lit(1)
            )
        )
        for tree in trees.values()
    ]
    return {
        name: ConfusionMatrix(*counts)
        for name, counts in zip(trees, filter_labelled(df).agg(*agg_exprs).first())
    }


def backtest_periods(materialized_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """For each ``period`` but the first, how the tree of all earlier periods does on its rows.

    ``stored`` is a stored table of labelled rows, whose ``period`` is a text that sorts in time
    order. The trees of many periods grow in the same scans.
    """
    periods = (
        materialized_df.select("period")
        .distinct()
        .sort("period")
        .offset(1)
        .toLocalIterator()
    )
    period_batches = batched((period for (period,) in periods), GROUPS_AT_ONCE)
    empty_df = create_local_df(materialized_df.sparkSession, [], _BACKTEST_SCHEMA)
    return reduce(
        DataFrame.union,
        (_run_backtest(materialized_df, batch, settings) for batch in period_batches),
        empty_df,
    )


def _run_backtest(
    materialized_df: DataFrame, periods: Sequence[str], settings: TreeSettings
) -> DataFrame:
    """Backtest a batch of periods. Each period is one part; all earlier rows form the last part."""
    history_part = len(periods)
    period = col("period")
    position = array_position(array_literal(periods, "string"), period)
    part = pmod(position - 1, lit(history_part + 1)).cast("int")
    with prepare_training_data(
        materialized_df.filter(period <= periods[-1]), settings, part, history_part + 1
    ) as search:
        trees = grow_trees(
            search,
            [[*range(test_part), history_part] for test_part in range(history_part)],
            settings,
        )
        counts_df = outcomes(
            materialized_df.sparkSession, search, trees, [settings.max_leaves]
        )
    is_train = col("side") == "train"
    holdout_cols = col("label"), col("predicted"), when(~is_train, col("count"))
    return counts_df.groupBy(
        lookup_by_index(periods, "string", "part").alias("period")
    ).agg(
        rows_where(is_train, col("count")),
        *confusion_cells(*holdout_cols),
        hard_label_auc(*holdout_cols),
    )
