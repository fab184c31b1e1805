"""Training that checkpoints its weights and resumes from them after an interruption."""

from __future__ import annotations

from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    split,
    transform,
)

from txscore.functions.literals import array_literal
from txscore.operators.columns import filter_labelled
from txscore.operators.enrich import lookup_join
from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.model import Perceptron
from txscore.perceptron.shards import RUN_ROWS, Shards, GroupShardStore
from txscore.perceptron.training import Schedule, train_round
from txscore.runtime import (
    coalesce_if_local,
    materialize,
    scratch_scope,
    materialize_summary,
)
from txscore.schema import LABEL
from txscore.sources.journal import Journal


class WeightJournal(Journal):
    """A journal that stores a full model at each step, as exact weights keyed by feature name."""

    def save(self, step: int, model: Perceptron, **metadata: Any) -> None:
        self.write(
            step,
            {**metadata, "weights": {name: str(w) for name, w in model.named.items()}},
        )

    def weights(self, step: int) -> dict[str, Fraction]:
        return {
            name: Fraction(text) for name, text in self.read(step)["weights"].items()
        }

    def model(self, step: int, layout: InputLayout) -> Perceptron:
        return Perceptron.by_name(layout, self.weights(step))

    def history(self, layout: InputLayout) -> DataFrame:
        """Return every ``step`` with its ``source_file``, if any, and ``weights`` in slot order."""

        def parse_weight(name: Column) -> Column:
            fraction = coalesce(col("weights")[name], lit("0"))
            parts = split(fraction, "/").cast("array<double>")
            return parts[0] / coalesce(get(parts, 1), lit(1.0))

        journal_df = self.table("source_file string, weights map<string, string>")
        feature_names = array_literal(layout.names, "string")
        return journal_df.withColumn("weights", transform(feature_names, parse_weight))

    def resume(self, initial_model: Perceptron) -> tuple[int, Perceptron]:
        """Return the last completed step and its model, saving ``initial_model`` as step 0 if empty."""
        last_step = self.last_step()
        if last_step is None:
            self.save(0, initial_model)
            return 0, initial_model
        return last_step, self.model(last_step, initial_model.layout)


def fit_resumably(
    shards: Shards,
    initial_model: Perceptron,
    journal: WeightJournal,
    schedule: Schedule = Schedule(),
) -> Perceptron:
    """Run the rounds of ``schedule`` not yet recorded in ``journal``, checkpointing after each."""
    last_step, model = journal.resume(initial_model)
    with shards.kept_for(schedule.epochs_per_round) as cached_shards:
        for step, epochs in enumerate(schedule.rounds[last_step:], start=last_step + 1):
            model = train_round(cached_shards, model, schedule.rate, epochs)
            journal.save(step, model)
    return journal.model(len(schedule.rounds), initial_model.layout)


def train_file_by_file(
    df: DataFrame,
    initial_model: Perceptron,
    journal: WeightJournal,
    file_schedule: Schedule = Schedule(),
    run_rows: int = RUN_ROWS,
) -> Perceptron:
    """Train one model on the files not yet recorded in ``journal``, in file name order.

    Files must be processed sequentially, but each is sharded across the cluster. A file's shards
    depend only on its own rows, so a resumed job produces the same weights as an uninterrupted one.
    """
    df = filter_labelled(df)
    last_step, model = journal.resume(initial_model)
    with scratch_scope():
        file_counts_df = df.groupBy("source_file").agg(count("*").alias("file_rows"))
        processed_files_df = journal.table("source_file string")
        pending_files_df = materialize_summary(
            file_counts_df.join(processed_files_df, "source_file", "left_anti")
        )
        pending_df = lookup_join(df, pending_files_df, "source_file").filter(
            "file_rows IS NOT NULL"
        )
        n_pending_rows = pending_files_df.agg(F.sum("file_rows")).first()[0] or 0
        shard_store = GroupShardStore(
            pending_df,
            initial_model.layout,
            "row_no",
            "source_file",
            col("file_rows"),
            run_rows,
            n_pending_rows,
        )
        for file_name, n_rows in (
            coalesce_if_local(pending_files_df).sort("source_file").toLocalIterator()
        ):
            model = train_round(
                shard_store.shards(file_name, n_rows),
                model,
                file_schedule.rate,
                file_schedule.epochs,
            )
            last_step += 1
            journal.save(last_step, model, source_file=file_name)
    return model


def file_progress(
    df: DataFrame, layout: InputLayout, journal: WeightJournal
) -> DataFrame:
    """Return each journaled file's resulting weights and correct counts before and after training."""
    steps_df = _file_steps(journal.history(layout))
    joined_df = lookup_join(
        layout.encode(filter_labelled(df)), steps_df, "source_file", history=df
    )

    def count_correct(weights_column: str) -> Column:
        return count_if((layout.weighted_sum(weights_column) >= 0) == (col(LABEL) == 1))

    counts_df = (
        joined_df.filter("step_no IS NOT NULL")
        .groupBy("step_no")
        .agg(
            count("*").alias("n_rows"),
            count_correct("incoming").alias("n_correct_before"),
            count_correct("weights").alias("n_correct_after"),
        )
    )
    return counts_df.join(steps_df, "step_no").select(
        "source_file",
        "step_no",
        "n_rows",
        "weights",
        "n_correct_before",
        "n_correct_after",
    )


def _file_steps(history_df: DataFrame) -> DataFrame:
    after_df = history_df.selectExpr("source_file", "step AS step_no", "weights")
    before_df = history_df.selectExpr("step + 1 AS step_no", "weights AS incoming")
    return materialize(after_df.join(before_df, "step_no"), "file-steps")
