"""Jobs that train and evaluate perceptrons.

Training defaults to 500 ``epochs`` at a learning ``rate`` of 0.01. Jobs that use evenly sized
shards train on each chunk of ``run_rows`` rows independently and average the results, so
``run_rows`` also affects the learned weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txscore.estimators import PerceptronClassifier
from txscore.functions.literals import lookup_by_index
from txscore.operators.columns import filter_labelled, parse_timestamps
from txscore.operators.enrich import lookup_join
from txscore.operators.evaluation import (
    Learner,
    compare_models,
    fold_accuracies,
    kfold_predictions,
)
from txscore.operators.folds import find_undersized_groups, assign_random_folds
from txscore.perceptron.inputs import INPUT_COLUMNS, InputLayout, build_input_table
from txscore.perceptron.model import Perceptron, align_weights, read_weights
from txscore.perceptron.resumable import (
    WeightJournal,
    file_progress,
    fit_resumably,
    train_file_by_file,
)
from txscore.perceptron.shards import RUN_ROWS, shard_by_hash, shard_by_column
from txscore.perceptron.training import (
    EPOCHS,
    RATE,
    Schedule,
    fit_full_batch,
    fit_best_round,
    fit_model_table,
)
from txscore.perceptron.validation import (
    accuracy_per_group_and_fold,
    fit_per_group_and_fold,
    count_held_out_outcomes,
)
from txscore.plans.saved_models import load_saved_weight_table, saved_weights
from txscore.runtime import (
    run_in_parallel,
    create_local_df,
    materialize,
    scratch_scope,
    materialize_summary,
)
from txscore.schema import CATEGORICALS, LABEL, TRAIN, TREE_FEATURES
from txscore.sources.data_folder import DataFolder
from txscore.sources.outputs import Outputs
from txscore.tree.growth import TreeSettings
from txscore.tree.validation import (
    DEFAULT_LEAF_BUDGET,
    FOLDS,
    fold_outcomes,
    tree_folds,
)

# Enough to compare folds and learners; kept low because each epoch is a full distributed pass.
FEW_EPOCHS = 5

_TRAINING_COLUMNS = ("row_no", "source_file", *INPUT_COLUMNS, LABEL)


def per_file_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 2,
    seed: int = 1,
    rate: float = RATE,
    epochs: int = EPOCHS,
    run_rows: int = RUN_ROWS,
    start_from: str | None = None,
) -> DataFrame:
    """Cross-validate a perceptron within each training file and return the accuracy per fold.

    Writes every model to ``weights`` by feature name, and reports ``unreadable_times`` (whose rows
    are kept) and ``files_too_small``. Each fold is initialised with zeros, or from the model table
    at the path ``start_from``. Folds never share trained weights, as that would leak held-out rows.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    in_training_file = col("source_file").startswith(TRAIN)
    train_df = data.training_rows(*_TRAINING_COLUMNS).filter(in_training_file)
    raw_df = data.train("source_file", "row_no", "tx_ts", *CATEGORICALS)
    invalid_timestamps_df = (
        parse_timestamps(raw_df.filter(in_training_file))
        .filter("outcome = 'unreadable'")
        .select("source_file", "row_no", "tx_ts")
    )
    folds_df, layout, _ = run_in_parallel(
        spark,
        lambda: assign_random_folds(
            train_df, "row_no", folds, seed, within=["source_file"]
        ),
        lambda: InputLayout.fit(raw_df),
        lambda: outputs.write_report(invalid_timestamps_df, "unreadable_times"),
    )
    undersized_df = find_undersized_groups(
        folds_df, "source_file", folds, expected=raw_df.filter(in_training_file)
    )
    outputs.write_report(undersized_df, "files_too_small")

    initial_weights = read_weights(spark.read.parquet(start_from)) if start_from else {}
    initial_model = Perceptron.by_name(layout, initial_weights)
    schedule = Schedule(rate, epochs)
    models_df = fit_per_group_and_fold(
        folds_df, "source_file", folds, initial_model, schedule, run_rows
    )
    weights_df = outputs.write_table(models_df, "weights")
    return accuracy_per_group_and_fold(folds_df, "source_file", layout, weights_df)


def perceptron_carry_over(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs: int = EPOCHS,
    run_rows: int = 32,
) -> DataFrame:
    """Train the saved perceptron incrementally, file by file, and report the changes per file.

    Rerunning with the same output folder resumes from the first unfinished file.
    ``run_rows`` is small by default because the model keeps learning across files.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train_df = data.train(*_TRAINING_COLUMNS)
    initial_model = Perceptron.by_name(InputLayout.fit(train_df), saved_weights(data))
    journal = WeightJournal(spark, outputs.child("weights_by_file"))
    model = train_file_by_file(
        train_df, initial_model, journal, Schedule(rate, epochs), run_rows
    )
    _save_model(model, spark, outputs)
    return file_progress(train_df, initial_model.layout, journal)


def perceptron_fit_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs: int = EPOCHS,
    epochs_per_round: int = 100,
) -> DataFrame:
    """Train on all labelled transactions and predict a label for every test transaction.

    Writes the model to ``saved_weights`` and the predictions to the ``scores`` file.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train_df = data.train(*_TRAINING_COLUMNS)
    test_df = data.test("tx_id", *INPUT_COLUMNS)
    model = PerceptronClassifier(Schedule(rate, epochs, epochs_per_round)).fit(train_df)
    scored_df = model.transform(test_df).select(
        "tx_id", "activation", col("predicted").alias(LABEL)
    )
    run_in_parallel(
        spark,
        lambda: _save_model(model.perceptron, spark, outputs),
        lambda: outputs.write_scores(scored_df, LABEL),
    )
    return scored_df


def perceptron_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Train on all files in parallel, averaging weights after every epoch, and save the model."""
    outputs = Outputs(spark, output_dir)
    train_df = DataFolder(spark, data_dir, outputs).train(*_TRAINING_COLUMNS)
    return _save_model(
        PerceptronClassifier(Schedule(rate, epochs)).fit(train_df).perceptron,
        spark,
        outputs,
    )


def perceptron_fit_sharded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs: int = EPOCHS,
    epochs_per_round: int = 50,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Train on evenly sized shards instead of files, so a large file cannot overload one task.

    Weights are averaged after each round, and those with the fewest misclassifications are saved.
    """
    outputs = Outputs(spark, output_dir)
    train_df = DataFolder(spark, data_dir, outputs).train(
        "row_no", *INPUT_COLUMNS, LABEL
    )
    initial_model = Perceptron.zeros(InputLayout.fit(train_df))
    shards = shard_by_hash(
        train_df, initial_model.layout, "row_no", train_df.count(), run_rows=run_rows
    )
    model = fit_best_round(
        shards, initial_model, Schedule(rate, epochs, epochs_per_round)
    )
    return _save_model(model, spark, outputs)


def perceptron_fit_per_file(
    spark: SparkSession, data_dir: str, *, rate: float = RATE, epochs: int = EPOCHS
) -> DataFrame:
    """Train a separate perceptron on each file, row by row in load order."""
    train_df = DataFolder(spark, data_dir).train(*_TRAINING_COLUMNS)
    layout = InputLayout.fit(train_df)
    shards = shard_by_column(
        train_df, layout, "source_file", "row_no", models=["source_file"]
    )
    return fit_model_table(shards, Perceptron.zeros(layout), Schedule(rate, epochs))


def perceptron_fit_batch(
    spark: SparkSession, data_dir: str, *, rate: float = RATE, epochs: int = EPOCHS
) -> DataFrame:
    """Train with full-batch updates and return each epoch's weights and misclassification count."""
    train_df = DataFolder(spark, data_dir).train(*INPUT_COLUMNS, LABEL)
    history = fit_full_batch(
        train_df, Perceptron.zeros(InputLayout.fit(train_df)), Schedule(rate, epochs)
    )
    history_rows = [
        (epoch, slot, feature, float(weight), n_errors)
        for epoch, (model, n_errors) in enumerate(history, start=1)
        for slot, (feature, weight) in enumerate(model.named.items())
    ]
    schema = "epoch int, slot int, feature string, weight double, n_mistakes bigint"
    return create_local_df(spark, history_rows, schema)


def perceptron_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rate: float = RATE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Continue training from the saved weights, checkpointing after every epoch.

    Rerunning with the same output folder resumes from the last checkpoint.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train_df = data.train(*_TRAINING_COLUMNS)
    schedule = Schedule(rate, epochs)
    layout = InputLayout.fit(train_df)
    initial_model = Perceptron.by_name(layout, saved_weights(data)).rounded(rate)
    journal = WeightJournal(spark, outputs.child("weights_by_epoch"))
    shards = shard_by_column(train_df, layout, "source_file", "row_no")
    weights_df = _save_model(
        fit_resumably(shards, initial_model, journal, schedule), spark, outputs
    )
    start_weight = lookup_by_index(journal.model(0, layout).floats, "double", "slot")
    return weights_df.select(
        "slot", "feature", start_weight.alias("start_weight"), "weight"
    )


def model_table_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the saved weights with the current features by name and write the model table."""
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    with scratch_scope():
        aligned_df = align_weights(
            build_input_table(data.train(*CATEGORICALS)), load_saved_weight_table(data)
        )
        # Materialize first, because the write may overwrite the source table.
        return outputs.write_table(materialize_summary(aligned_df), "saved_weights")


def kfold_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 2,
    seed: int = 1,
    learner: Learner | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for every labelled row, using random folds.

    ``learner`` defaults to a perceptron. Reports per-fold and mean accuracy as ``fold_accuracy``.
    """
    outputs = Outputs(spark, output_dir)
    data = DataFolder(spark, data_dir, outputs)
    train_df = data.train() if learner else data.train(*_TRAINING_COLUMNS)
    if learner is None:
        learner = PerceptronClassifier(
            Schedule(epochs=FEW_EPOCHS),
            start=Perceptron.zeros(InputLayout.fit(train_df)),
        )
    predictions_df = kfold_predictions(
        filter_labelled(train_df), learner, "row_no", folds, seed
    )
    predictions_df = materialize(predictions_df, "predictions")
    accuracy_df = materialize_summary(fold_accuracies(predictions_df))
    outputs.write_report(accuracy_df, "fold_accuracy")
    return lookup_join(
        predictions_df, accuracy_df.select("fold", "accuracy_pct"), "fold"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    max_leaves: int = DEFAULT_LEAF_BUDGET,
    epochs: int = FEW_EPOCHS,
) -> DataFrame:
    """Cross-validate the tree and perceptron on the same folds and compare accuracy and ROC AUC."""
    data = DataFolder(spark, data_dir)
    train_df = data.training_rows(*_TRAINING_COLUMNS, *TREE_FEATURES)
    initial_model = Perceptron.zeros(InputLayout.fit(data.train(*CATEGORICALS)))
    with scratch_scope():
        folds_df = tree_folds(train_df)
        tree_outcomes_df, perceptron_outcomes_df = run_in_parallel(
            spark,
            lambda: fold_outcomes(folds_df, FOLDS, TreeSettings(max_leaves)).filter(
                "side = 'valid'"
            ),
            lambda: materialize_summary(
                count_held_out_outcomes(
                    folds_df, FOLDS, initial_model, Schedule(epochs=epochs)
                )
            ),
        )
    return compare_models(
        {"tree": tree_outcomes_df, "perceptron": perceptron_outcomes_df}
    )


def _save_model(model: Perceptron, spark: SparkSession, outputs: Outputs) -> DataFrame:
    return outputs.write_table(model.to_table(spark), "saved_weights")
