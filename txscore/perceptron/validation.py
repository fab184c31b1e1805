"""Perceptron cross-validation. All folds are trained together from the same initial weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from txscore.operators.enrich import lookup_join
from txscore.operators.evaluation import with_mean_accuracy
from txscore.operators.folds import training_splits
from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.model import Perceptron
from txscore.perceptron.shards import RUN_ROWS, shard_by_hash, shard_by_column
from txscore.perceptron.training import Schedule, fit_mixed_models, fit_model_table
from txscore.runtime import create_local_df, materialize_summary
from txscore.schema import LABEL


def count_held_out_outcomes(
    folds_df: DataFrame, folds: int, initial_model: Perceptron, schedule: Schedule
) -> DataFrame:
    """The ``count`` of held-out rows per ``fold``, true ``label`` and ``predicted`` label.

    Each fold's model is mixed over the source files of the other folds.
    """
    layout = initial_model.layout
    encoded_df = layout.encode(folds_df)
    splits_df = training_splits(encoded_df, folds)
    shards = shard_by_column(
        splits_df, layout, "source_file", "row_no", ["held_out_fold"]
    )
    models = fit_mixed_models(shards, initial_model, schedule)

    scored_df = encoded_df.withColumn("predicted", lit(None))
    for fold in range(folds):
        scored_df = models.get((fold,), initial_model).with_activation(
            scored_df, any_size=True
        )
        prediction_sql = f"IF(fold = {fold}, int(activation >= 0), predicted)"
        scored_df = scored_df.withColumn("predicted", expr(prediction_sql))
    counts_df = scored_df.groupBy(
        "fold", col(LABEL).alias("label"), "predicted"
    ).count()
    zero_counts = [(fold, 0, 0, 0) for fold in range(folds)]
    return counts_df.union(
        create_local_df(folds_df.sparkSession, zero_counts, counts_df.schema)
    )


def fit_per_group_and_fold(
    folds_df: DataFrame,
    group_col: str,
    folds: int,
    initial_model: Perceptron,
    schedule: Schedule = Schedule(),
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Train one model per group and ``fold`` on the group's other folds.

    ``folds_df`` is the result of `assign_random_folds` within ``group_col``. Returns the ``slot``,
    ``feature`` and ``weight`` rows of each model.
    """
    shards = shard_by_hash(
        training_splits(folds_df, folds),
        initial_model.layout,
        key="row_no",
        n_rows=folds_df.count() * (folds - 1),
        models=[group_col, "held_out_fold"],
        model_rows=col("group_size") * (folds - 1) / folds,
        run_rows=run_rows,
    )
    return fit_model_table(shards, initial_model, schedule).withColumnRenamed(
        "held_out_fold", "fold"
    )


def accuracy_per_group_and_fold(
    folds_df: DataFrame, group_col: str, layout: InputLayout, weights_df: DataFrame
) -> DataFrame:
    """Evaluate each model from `fit_per_group_and_fold` on its held-out and training rows."""
    models_df = materialize_summary(
        weights_df.groupBy(group_col, col("fold").alias("held_out_fold")).agg(
            expr("sort_array(collect_list((slot, weight))).weight AS weights")
        )
    )
    encoded_df = layout.encode(folds_df.filter("fold IS NOT NULL"))
    is_held_out = col("fold") == col("held_out_fold")
    is_correct = (layout.weighted_sum("weights") >= 0) == (col(LABEL) == 1)
    counts_df = (
        lookup_join(encoded_df, models_df, group_col, history=folds_df)
        .groupBy(group_col, "held_out_fold")
        .agg(
            count_if(is_held_out).alias("n_rows"),
            count_if(is_held_out & is_correct).alias("n_correct"),
            count_if(~is_held_out & is_correct).alias("n_train_correct"),
        )
    )
    fold_metrics_df = counts_df.join(
        models_df, [group_col, "held_out_fold"]
    ).selectExpr(
        group_col,
        "held_out_fold AS fold",
        "n_rows",
        "weights",
        "n_correct",
        "n_train_correct",
        "100D * n_correct / n_rows AS accuracy_pct",
    )
    return with_mean_accuracy(fold_metrics_df, by=[group_col])
