"""Distributed perceptron training.

The online update rule is distributed by iterative parameter mixing (McDonald, Hall and Mann, 2010):
in each round every shard trains independently from the current weights, and the results are
averaged. With a single shard this is the standard online perceptron. Full-batch training instead
updates the weights once per epoch using all rows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from txscore.errors import InputError
from txscore.functions.literals import lookup_by_index
from txscore.operators.columns import filter_labelled
from txscore.perceptron.kernel import PIECE_BITS
from txscore.perceptron.model import Perceptron, to_fraction, nearest_whole
from txscore.perceptron.shards import Shards
from txscore.runtime import cached, materialize, scratch_scope
from txscore.schema import LABEL

RATE = 0.01
EPOCHS = 500

_ERROR = "_label - int(activation >= 0)"


@dataclass(frozen=True)
class Schedule:
    """Learning rate, total epochs and, for round-based trainers, epochs per round."""

    rate: float = RATE
    epochs: int = EPOCHS
    epochs_per_round: int = 1

    def __post_init__(self):
        if to_fraction(self.rate) <= 0 or self.epochs < 0 or self.epochs_per_round < 1:
            raise InputError(
                f"training needs a positive rate and numbers of epochs: {self}"
            )

    @property
    def rounds(self) -> list[int]:
        """The number of epochs in each round."""
        offsets = range(0, self.epochs, self.epochs_per_round)
        return [min(self.epochs_per_round, self.epochs - offset) for offset in offsets]


def train_round(
    shards: Shards, model: Perceptron, rate: float, epochs: int
) -> Perceptron:
    """Run one round of parameter mixing over the shards of a single model."""
    steps = model.in_steps(rate)
    for delta in shards.mean_changes(epochs, steps).values():
        steps = _apply_mean_change(steps, delta)
    return model.with_steps(steps, rate)


def fit_mixed(
    shards: Shards, initial_model: Perceptron, schedule: Schedule = Schedule()
) -> Perceptron:
    """Train a single model by running all rounds of parameter mixing over its shards."""
    return fit_mixed_models(shards, initial_model, schedule).get((), initial_model)


def fit_best_round(
    shards: Shards, initial_model: Perceptron, schedule: Schedule = Schedule()
) -> Perceptron:
    """Train like `fit_mixed`, but return the most accurate of the initial and per-round models.

    If the data is not linearly separable, the weights never converge and the final model may not
    detect any fraud. Keeping the best model is Gallant's pocket algorithm (1990). The classes are
    so imbalanced that predicting no fraud is highly accurate, so a model with correct predictions
    in both classes is never replaced by one without.
    """

    def evaluate(model: Perceptron) -> tuple[int, int]:
        correct_df = model.with_activation(shards.rows).filter(f"{_ERROR} = 0")
        class_counts = correct_df.selectExpr(
            "count_if(_label = 0)", "count_if(_label = 1)"
        ).first()
        return sum(class_counts), sum(map(bool, class_counts))

    with shards.cached():
        best_model, best_metrics, model = (
            initial_model,
            evaluate(initial_model),
            initial_model,
        )
        for epochs in schedule.rounds:
            model = train_round(shards, model, schedule.rate, epochs)
            if all(map(operator.ge, metrics := evaluate(model), best_metrics)):
                best_model, best_metrics = model, metrics
    return best_model


def fit_mixed_models(
    shards: Shards, initial_model: Perceptron, schedule: Schedule = Schedule()
) -> dict[tuple, Perceptron]:
    """Train a few models, such as one per fold, from ``initial_model`` in shared data passes."""
    initial_steps = initial_model.in_steps(schedule.rate)
    model_steps: dict[tuple, Sequence[Fraction]] = {}
    with shards.kept_for(schedule.epochs_per_round) as persisted_shards:
        for epochs in schedule.rounds:
            deltas = persisted_shards.mean_changes(epochs, initial_steps, model_steps)
            model_steps = {
                key: _apply_mean_change(model_steps.get(key, initial_steps), delta)
                for key, delta in deltas.items()
            }
    return {
        key: initial_model.with_steps(steps, schedule.rate)
        for key, steps in model_steps.items()
    }


def fit_model_table(
    shards: Shards, initial_model: Perceptron, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train models in one round and return their ``slot``, ``feature`` and ``weight`` rows.

    The weights are never collected to the driver, so this supports any number of models, such as
    one per file.
    """
    step_size = to_fraction(schedule.rate)
    mean_delta = expr("sum(double(piece) * pow(2, shift)) / sum(n_runs)")
    deltas_df = (
        shards.train(schedule.epochs, initial_model.in_steps(schedule.rate))
        .groupBy(*shards.models, "slot")
        .agg(
            (F.round(mean_delta) * step_size.numerator / step_size.denominator).alias(
                "change"
            )
        )
    )
    return deltas_df.select(
        *shards.models,
        "slot",
        lookup_by_index(initial_model.layout.names, "string", "slot").alias("feature"),
        (lookup_by_index(initial_model.floats, "double", "slot") + col("change")).alias(
            "weight"
        ),
    )


def fit_full_batch(
    df: DataFrame,
    initial_model: Perceptron,
    schedule: Schedule = Schedule(),
    label: str = LABEL,
) -> list[tuple[Perceptron, int]]:
    """Run full-batch training and return each epoch's updated model and misclassified row count.

    Row order does not matter, so duplicate rows are counted once up front, and each epoch is one
    aggregation over the distinct rows. Updates stop after an epoch with no errors.
    """
    layout = initial_model.layout
    model = initial_model
    history = []
    encoded_df = layout.encode(filter_labelled(df, label)).withColumnRenamed(
        label, "_label"
    )
    counts_df = encoded_df.groupBy(*layout.encoded_columns, "_label").count()
    with scratch_scope(), cached(
        materialize(counts_df, "distinct-rows")
    ) as distinct_df:
        n_errors = None
        for _ in range(schedule.epochs):
            if n_errors != 0:
                steps, n_errors = model.in_steps(schedule.rate), 0
                for slot, shift, piece, n_rows in _compute_batch_updates(
                    distinct_df, model
                ).collect():
                    steps[slot] += int(piece) << shift
                    n_errors += n_rows if slot == 0 else 0
                model = model.with_steps(steps, schedule.rate)
            history.append((model, n_errors))
    return history


def _compute_batch_updates(distinct_df: DataFrame, model: Perceptron) -> DataFrame:
    """Compute the exact sum of ``error * input`` per slot over the misclassified rows.

    An input too large for 64 bits is summed as an integer ``piece`` times ``2**shift``.
    """
    layout = model.layout
    shift_sql = f"IF(abs(input) < pow(2, {PIECE_BITS}), 0, int(log2(abs(input))) - {PIECE_BITS - 2})"
    piece_sql = (
        "CAST(bigint(input / pow(2, shift)) AS decimal(19, 0)) * (error * count)"
    )
    return (
        model.with_activation(distinct_df, any_size=True)
        .withColumn("error", expr(_ERROR))
        .filter("error != 0")
        .selectExpr("error", "count", f"inline({layout.entries_sql})")
        .filter(f"slot < {layout.width}")
        .withColumn("shift", expr(shift_sql))
        .groupBy("slot", "shift")
        .agg(expr(f"sum({piece_sql}) AS piece"), expr("sum(count) AS n_rows"))
    )


def _apply_mean_change(
    steps: Sequence[Fraction], mean_delta: Sequence[Fraction]
) -> list[Fraction]:
    """Apply the mean shard update, rounded so each weight moves by an integer number of steps."""
    return [
        weight - nearest_whole(weight) + nearest_whole(nearest_whole(weight) + delta)
        for weight, delta in zip(steps, mean_delta)
    ]
