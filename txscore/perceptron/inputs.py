"""Perceptron input features and their slots (indices) in the weight vector."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, concat, expr, lit

from txscore.functions.literals import array_literal, lookup_by_index
from txscore.functions.numeric import whole_or_zero
from txscore.operators.columns import require_columns
from txscore.operators.encoding import (
    Vocabulary,
    indicator_name,
    build_vocabulary_table,
)
from txscore.operators.ranking import with_running_totals
from txscore.runtime import create_local_df
from txscore.schema import AMOUNTS, CATEGORICALS, RECURRING

BIAS = "bias"
NUMBERS = (*AMOUNTS, RECURRING)

# Transaction columns required by the default layout.
INPUT_COLUMNS = (*NUMBERS, *CATEGORICALS)


@dataclass(frozen=True)
class InputLayout:
    """Feature layout: a bias of 1 in slot 0, then ``numbers``, then the ``vocabulary`` indicators.

    Numeric features are truncated toward zero, and null or non-finite values become 0. All inputs
    are therefore integer-valued, which allows exact arithmetic during training.
    """

    vocabulary: Vocabulary
    numbers: tuple[str, ...] = NUMBERS

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str] = NUMBERS,
        categorical_cols: Sequence[str] = CATEGORICALS,
    ) -> InputLayout:
        """Fit a one-hot layout to ``df``, dropping the first category of each column."""
        return cls(
            Vocabulary.fit(df, categorical_cols).drop_first(), tuple(numeric_cols)
        )

    @classmethod
    def from_names(
        cls,
        names: Iterable[str],
        numeric_cols: Sequence[str] = NUMBERS,
        categorical_cols: Sequence[str] = CATEGORICALS,
    ) -> InputLayout:
        """Build a layout from the categories found in a saved model's feature names."""
        names = list(names)
        prefixes = {column: indicator_name(column, "") for column in categorical_cols}
        categories_by_column = {
            column: [
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            ]
            for column, prefix in prefixes.items()
        }
        return cls(Vocabulary.of(categories_by_column), tuple(numeric_cols))

    @property
    def names(self) -> list[str]:
        """Feature names in slot order."""
        return [BIAS, *self.numbers, *self.vocabulary.names]

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def number_columns(self) -> list[str]:
        """Output columns of `encode` that hold the numeric features."""
        return [f"_number{i}" for i in range(len(self.numbers))]

    @property
    def slot_columns(self) -> list[str]:
        """Output columns of `encode` that hold each categorical feature's active slot."""
        return [f"_slot{i}" for i in range(len(self.vocabulary.categories))]

    @property
    def encoded_columns(self) -> list[str]:
        return self.number_columns + self.slot_columns

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the features in sparse form. Categories without an indicator map to slot `width`."""
        require_columns(df, [*self.numbers, *self.vocabulary.categories])
        encoded_cols = dict(zip(self.number_columns, map(whole_or_zero, self.numbers)))
        offset = 1 + len(self.numbers)
        for name, (column, categories) in zip(
            self.slot_columns, self.vocabulary.categories.items()
        ):
            slots = [self.width, *range(offset, offset + len(categories))]
            encoded_cols[name] = lookup_by_index(
                slots, "int", self.vocabulary.position(column)
            )
            offset += len(categories)
        return df.withColumns(encoded_cols)

    def dense(self) -> Column:
        """Return a transaction's features as a dense array in slot order."""
        bias_and_numeric = array(lit(1.0), *map(whole_or_zero, self.numbers))
        return concat(bias_and_numeric, self.vocabulary.indicators())

    @property
    def entries_sql(self) -> str:
        """SQL array of an encoded row's (``slot``, ``input``) structs, including slot `width`."""
        pairs = [(0, "1D"), *enumerate(self.number_columns, start=1)]
        pairs += [(name, "1D") for name in self.slot_columns]
        structs = ", ".join(
            f"struct({slot} AS slot, {value} AS input)" for slot, value in pairs
        )
        return f"array({structs})"

    def terms_sql(self, weights_col: str) -> list[str]:
        """Return SQL terms multiplying each encoded input by its weight in array ``weights_col``.

        Numeric features come first so that large terms cancel before small ones are added.
        """
        terms = [
            f"{weights_col}[{i}] * {name}"
            for i, name in enumerate(self.number_columns, start=1)
        ]
        terms += [
            f"coalesce(get({weights_col}, {name}), 0D)" for name in self.slot_columns
        ]
        return [*terms, f"{weights_col}[0]"]

    def weighted_sum(self, weights_col: str) -> Column:
        """Return the dot product of inputs and weights by summing `terms_sql`."""
        return expr(" + ".join(self.terms_sql(weights_col)))


def build_input_table(
    df: DataFrame,
    numeric_cols: Sequence[str] = NUMBERS,
    categorical_cols: Sequence[str] = CATEGORICALS,
) -> DataFrame:
    """Build the same ``slot`` to ``feature`` mapping as `InputLayout.fit`, at any cardinality."""
    fixed_slots = enumerate([BIAS, *numeric_cols])
    fixed_slots_df = create_local_df(
        df.sparkSession, fixed_slots, "slot int, feature string"
    )
    indicators_df = with_running_totals(
        build_vocabulary_table(df, categorical_cols).filter("feature IS NOT NULL"),
        {"number": lit(1)},
        [
            array_position(
                array_literal(categorical_cols, "string"), col("column_name")
            ),
            "ordinal",
        ],
    )
    return fixed_slots_df.union(
        indicators_df.selectExpr(f"int(number + {len(numeric_cols)})", "feature")
    )
