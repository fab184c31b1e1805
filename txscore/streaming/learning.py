"""Online training of a single perceptron on a stream of labelled transactions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from txscore.files import join_path
from txscore.operators.columns import filter_labelled
from txscore.operators.encoding import Vocabulary
from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.model import Perceptron
from txscore.perceptron.resumable import WeightJournal
from txscore.perceptron.shards import RUN_ROWS, shard_by_hash
from txscore.perceptron.training import Schedule, fit_best_round
from txscore.streaming.job import StreamJob, for_each_batch


def train_on_stream(
    transactions_df: DataFrame,
    initial_model: Perceptron,
    batch_schedule: Schedule,
    folder: str,
    run_rows: int = RUN_ROWS,
) -> StreamJob:
    """Train on each micro-batch using ``batch_schedule`` and checkpoint the model by batch ID.

    Each batch is sharded across the cluster, and an update is accepted only if it performs at least
    as well on that batch. Unseen categories are added with an initial weight of 0. The job's result
    is the current model table.
    """
    spark = transactions_df.sparkSession
    journal = WeightJournal(spark, join_path(folder, "weights"))
    categorical_columns = list(initial_model.layout.vocabulary.categories)

    def load_latest_model() -> Perceptron:
        last_step = journal.last_step()
        if last_step is None:
            return initial_model
        weights = journal.weights(last_step)
        layout = InputLayout.from_names(
            weights, initial_model.layout.numbers, categorical_columns
        )
        return Perceptron.by_name(layout, weights)

    def train_batch(batch_df: DataFrame, batch_id: int) -> None:
        if journal.has(batch_id):
            return
        model = load_latest_model()
        vocabulary = model.layout.vocabulary.union(
            Vocabulary.fit(batch_df, categorical_columns)
        )
        expanded_model = Perceptron.by_name(
            replace(model.layout, vocabulary=vocabulary), model.named
        )
        shards = shard_by_hash(
            batch_df,
            expanded_model.layout,
            "row_no",
            batch_df.count(),
            run_rows=run_rows,
        )
        journal.save(batch_id, fit_best_round(shards, expanded_model, batch_schedule))

    writer = for_each_batch(filter_labelled(transactions_df), train_batch)
    return StreamJob(writer, folder, lambda: load_latest_model().to_table(spark))
