"""Load, save and apply perceptron weights."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from txscore.functions.literals import array_literal, double_literal_sql
from txscore.functions.numeric import finite_or_null
from txscore.operators.columns import select_columns, with_column_computed_once
from txscore.operators.enrich import lookup_join
from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.kernel import EXACT_DOUBLE_LIMIT, LARGEST_DOUBLE, nearest_double
from txscore.runtime import collect_bounded, create_local_df
from txscore.settings import MAX_WEIGHTS

# Weights whose common denominator exceeds this are summed as unscaled doubles.
_MAX_SCALE = 10**6

# A rounded sum of at least this fraction of its terms' total magnitude has eleven correct digits.
_RELATIVE_MARGIN = 1e-4

# Digits of this many bits can be multiplied, and thousands of the products added, without rounding.
_DIGIT_BITS = 20


def to_fraction(number: float | None) -> Fraction:
    """Convert a float by its decimal value, so 0.01 is 1/100. Return 0 if null or non-finite."""
    return (
        Fraction(str(number))
        if number is not None and math.isfinite(number)
        else Fraction(0)
    )


def nearest_whole(number: Fraction) -> int:
    """Round ``number`` to the nearest integer, with ties away from zero."""
    magnitude = math.floor(abs(number) + Fraction(1, 2))
    return magnitude if number >= 0 else -magnitude


def read_weights(model_df: DataFrame) -> dict[str, Fraction]:
    """Collect a model table's weights by feature name. Null and non-finite weights become 0."""
    weights_df = select_columns(model_df, ["feature", "weight"])
    rows = collect_bounded(weights_df, MAX_WEIGHTS, "saved weights")
    return {feature: to_fraction(weight) for feature, weight in rows}


def align_weights(inputs_df: DataFrame, saved_df: DataFrame) -> DataFrame:
    """Add each feature's saved ``weight`` (or 0) and ``was_saved`` to a `build_input_table` result."""
    joined_df = lookup_join(
        inputs_df, saved_df.select("feature", "weight"), "feature", matched="was_saved"
    )
    return joined_df.withColumn("weight", coalesce(finite_or_null("weight"), lit(0.0)))


@dataclass(frozen=True)
class Perceptron:
    """A perceptron model with one exact weight for each input in its layout."""

    layout: InputLayout
    weights: tuple[Fraction, ...]

    @classmethod
    def by_name(
        cls, layout: InputLayout, weights_by_name: Mapping[str, Fraction]
    ) -> Perceptron:
        """Build a model from named weights. Missing weights are 0, and unknown names are ignored."""
        return cls(
            layout,
            tuple(Fraction(weights_by_name.get(name, 0)) for name in layout.names),
        )

    @classmethod
    def zeros(cls, layout: InputLayout) -> Perceptron:
        return cls.by_name(layout, {})

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Perceptron:
        """Load a saved model, inferring its indicator inputs from the feature names."""
        weights_by_name = read_weights(model_df)
        return cls.by_name(InputLayout.from_names(weights_by_name), weights_by_name)

    @property
    def named(self) -> dict[str, Fraction]:
        return dict(zip(self.layout.names, self.weights))

    @property
    def floats(self) -> list[float]:
        return [float(weight) for weight in self.weights]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as the ``slot``, ``feature``, ``weight`` table that `from_table` reads."""
        rows = zip(range(self.layout.width), self.layout.names, self.floats)
        return create_local_df(spark, rows, "slot int, feature string, weight double")

    def in_steps(self, learning_rate: float) -> list[Fraction]:
        """Return the weights as multiples of the learning rate."""
        step_size = to_fraction(learning_rate)
        return [weight / step_size for weight in self.weights]

    def with_steps(
        self, steps: Iterable[Fraction | int], learning_rate: float
    ) -> Perceptron:
        """Return a model whose weights are the given multiples of the learning rate."""
        step_size = to_fraction(learning_rate)
        return Perceptron(self.layout, tuple(count * step_size for count in steps))

    def rounded(self, learning_rate: float) -> Perceptron:
        """Return a model with each weight rounded to the nearest multiple of the learning rate."""
        return self.with_steps(
            map(nearest_whole, self.in_steps(learning_rate)), learning_rate
        )

    def transform(self, df: DataFrame, *, any_size: bool = False) -> DataFrame:
        """Add ``activation`` and ``predicted`` (1.0 if the activation is at least 0, else 0.0).

        ``df`` may be a streaming DataFrame. See `with_activation` for ``any_size``.
        """
        return (
            self.with_activation(self.layout.encode(df), any_size=any_size)
            .withColumn(
                "predicted", expr("double(activation >= 0 AND NOT isnan(activation))")
            )
            .drop(*self.layout.encoded_columns)
        )

    def with_activation(
        self, encoded_df: DataFrame, *, any_size: bool = False
    ) -> DataFrame:
        """Add the weighted sum of each encoded row as ``activation``, computed in the JVM.

        Weights are scaled to integers first, so a sum that should be 0 is exactly 0. With
        ``any_size`` this also holds beyond the range in which doubles are exact: rows whose terms
        are that large and nearly cancel fall back to multiprecision arithmetic.
        """
        scale = math.lcm(*(weight.denominator for weight in self.weights))
        scale = scale if any_size or scale <= _MAX_SCALE else 1
        scaled_weights = [weight * scale for weight in self.weights]
        constants = {
            "_weights": array_literal(map(nearest_double, scaled_weights), "double")
        }
        total = self.layout.weighted_sum("_weights")
        if any_size:
            digits = [_to_signed_digits(int(weight)) for weight in scaled_weights]
            constants["_digits"] = array_literal(digits, "array<double>")
            magnitude = expr(
                " + ".join(f"abs({term})" for term in self.layout.terms_sql("_weights"))
            )
            is_accurate = (magnitude < LARGEST_DOUBLE) & (
                F.abs(total) >= _RELATIVE_MARGIN * magnitude
            )
            total = when(
                (magnitude < EXACT_DOUBLE_LIMIT) | is_accurate, total
            ).otherwise(
                _multiprecision_sum(self.layout, "_digits", max(map(len, digits)))
            )
        summed_df = encoded_df.withColumns(constants).withColumn(
            "_sum", total / nearest_double(scale)
        )
        return with_column_computed_once(
            summed_df.drop(*constants), "activation", col("_sum")
        ).drop("_sum")


def _to_signed_digits(value: int) -> list[int]:
    """Split an integer into signed base ``2**_DIGIT_BITS`` digits, least significant first."""
    shifts = range(0, max(value.bit_length(), 1), _DIGIT_BITS)
    return [
        (-1 if value < 0 else 1) * ((abs(value) >> shift) % 2**_DIGIT_BITS)
        for shift in shifts
    ]


def _multiprecision_sum(
    layout: InputLayout, digits_column: str, n_digits: int
) -> Column:
    """Compute an encoded row's weighted sum digit by digit, most significant first.

    The running total is exact until it is too large for the remaining digits to cancel it.
    """
    base = f"{2**_DIGIT_BITS}D"
    max_double = double_literal_sql(LARGEST_DOUBLE)
    max_input_position = f"int(log2(abs(term.input) + 1) / {_DIGIT_BITS})"
    product = f"""bigint(term.input / pow(2, {_DIGIT_BITS} * own) % {base})
                  * coalesce(get(get({digits_column}, term.slot), place - own), 0D)"""
    max_position = f"array_max(transform({layout.entries_sql}, term -> {max_input_position})) + {n_digits}"
    total = f"""
        aggregate(sequence({max_position}, 0), 0D, (higher, place) -> higher * {base} +
            aggregate({layout.entries_sql}, 0D, (others, term) ->
                aggregate(sequence(0, {max_input_position}), others, (so_far, own) -> so_far + {product})))
    """
    return expr(f"greatest(-{max_double}, least({max_double}, {total}))")
